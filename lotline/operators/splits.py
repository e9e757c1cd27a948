"""Exact-size folds and holdout sets that depend only on row keys, never on row order or partitioning."""

import logging
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, month, struct, when, xxhash64

from lotline.functions.seasons import in_fourth_quarter
from lotline.operators.ordering import RowNumbering
from lotline.operators.outliers import IQR_MULTIPLIER, Fences
from lotline.schema import SALE_KEY

log = logging.getLogger(__name__)

NUM_FOLDS = 3
Q4_HOLDOUT_FRACTION = 0.3


def fold_starts(row_count: int, num_folds: int) -> list[int]:
    """Return the start offset of each fold after the first. Sizes differ by at most one, larger folds first."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    fold_size, remainder = divmod(row_count, num_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)]


def contiguous_fold(
    df: DataFrame, num_folds: int = NUM_FOLDS, key: Sequence[str] = SALE_KEY
) -> Column:
    """Return each row's fold index, splitting the rows into contiguous ranges in key order."""
    numbering = RowNumbering(df.select(*key), key)
    return numbering.cuts_passed(fold_starts(numbering.count, num_folds), struct(*key))


def with_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add a ``fold`` column that assigns the sales to contiguous folds."""
    return df.withColumn("fold", contiguous_fold(df, num_folds))


def exact_sample_mask(
    df: DataFrame, fraction: float, seed: int, key: Sequence[str] = SALE_KEY
) -> Column:
    """Return a mask selecting exactly ``fraction`` of the rows, rounded up, by lowest seeded key hash."""
    sort_key = struct(xxhash64(lit(seed), *key).alias("hash"), *key)
    numbering = RowNumbering(
        df.select(sort_key.alias("lot")).select("lot.*"), ["hash", *key]
    )
    sample_size = math.ceil(Fraction(str(fraction)) * numbering.count)
    return numbering.cuts_passed([sample_size], sort_key) == 0


def random_split(df: DataFrame, fraction: float = 0.2, seed: int = 1) -> Column:
    """Assign a random ``fraction`` of the rows to 'holdout' and the rest to 'train'."""
    return when(exact_sample_mask(df, fraction, seed), "holdout").otherwise("train")


def fourth_quarter_split(
    sales: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    fraction: float = Q4_HOLDOUT_FRACTION,
    seed: int = 1,
) -> Column:
    """Assign a random ``fraction`` of Q4 sales to 'holdout' and all other sales to 'train', or 'trimmed' if outliers.

    The holdout keeps its outliers to match the data at prediction time, and is not used to fit the outlier bounds.
    """
    is_q4 = in_fourth_quarter(month("transactiondate"))
    is_holdout = is_q4 & exact_sample_mask(sales.filter(is_q4), fraction, seed)
    fences = Fences.of_quartiles(sales.filter(~is_holdout), iqr_multiplier)
    return (
        when(is_holdout, "holdout").when(fences.inside(), "train").otherwise("trimmed")
    )


def log_split_counts(df: DataFrame) -> dict[str, int]:
    """Log and return the number of rows for each value of ``split``."""
    counts = {"train": 0, "holdout": 0} | dict(df.groupBy("split").count().collect())
    log.info("rows by split: %s", counts)
    return counts
