"""Pearson correlations for many column pairs in one scan, using pairwise-complete observations.

Spark ML's correlation matrix cannot drop nulls pairwise, and a thousand pairs as SQL aggregates are too many
for code generation. Each task therefore computes partial moments for each pair, and Spark merges them.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    sqrt,
    substring_index,
    try_divide,
    when,
)

from lotline.functions.numeric import clip
from lotline.session import materialize, create_small_dataframe
from lotline.shipping import ship_package

# Number of Arrow batches aggregated together: about 50,000 rows at Spark's default batch size.
BATCHES_PER_CHUNK = 5

# A difference smaller than this fraction of its operands has lost too much precision to cancellation.
CANCELLATION_THRESHOLD = 1e-4

_MOMENTS = ("rows", "equal", "mean_a", "mean_b", "aa", "bb", "ab")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count``, ``equal_count`` and ``correlation`` per column pair, with names in code-point order.

    NaN and infinities are treated as missing. The correlation is null for fewer than two rows or a constant column.
    """
    return compute_pair_correlations(df, list(combinations(sorted(columns), 2)))


def compute_grouped_correlations(
    df: DataFrame, groups: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Like ``compute_correlations``, but within each ``feature_group`` of named expressions, still in one scan."""
    group_exprs = {
        group: {f"{group}/{name}": expr for name, expr in groups[group].items()}
        for group in groups
    }
    features_df = df.select(
        *[
            expr.alias(name)
            for exprs in group_exprs.values()
            for name, expr in exprs.items()
        ]
    )
    corr_df = compute_pair_correlations(
        features_df,
        [
            pair
            for exprs in group_exprs.values()
            for pair in combinations(sorted(exprs), 2)
        ],
    )
    names = {side: substring_index(side, "/", -1) for side in ("column_a", "column_b")}
    return corr_df.select(
        substring_index("column_a", "/", 1).alias("feature_group"), "*"
    ).withColumns(names)


def compute_pair_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Like ``compute_correlations``, but only for the given column pairs."""
    spark = df.sparkSession
    columns = sorted({name for pair in pairs for name in pair})
    pair_indices = np.array([[columns.index(name) for name in pair] for pair in pairs])
    ship_package(spark)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            values = np.array(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            moments = _compute_moments(values, pair_indices)
            (nonempty_pairs,) = np.nonzero(moments[0])
            yield pa.record_batch(
                [nonempty_pairs, *moments[:, nonempty_pairs]], names=["pair", *_MOMENTS]
            )

    numeric_df = df.selectExpr(*[f"double(`{name}`) AS `{name}`" for name in columns])
    moments_df = numeric_df.mapInArrow(
        compute_partial_moments,
        ", ".join(["pair bigint", *(f"{name} double" for name in _MOMENTS)]),
    )
    pair_rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = create_small_dataframe(
        spark, pair_rows, "pair bigint, column_a string, column_b string"
    )
    return (
        pairs_df.join(_merge_moments(moments_df), "pair", "left")
        .drop("pair")
        .fillna(0, ["pair_count", "equal_count"])
    )


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge per-chunk moments into each pair's counts and correlation (Chan et al., 1983)."""
    moments_df = materialize(moments_df)
    count = col("rows")
    means = {side: col(f"mean_{side}") for side in "ab"}
    overall_means = [
        (F.sum(count * mean) / F.sum(count)).alias(f"overall_{side}")
        for side, mean in means.items()
    ]
    # Safe to broadcast: the aggregate has one row per column pair.
    moments_df = moments_df.join(
        broadcast(moments_df.groupBy("pair").agg(*overall_means)), "pair"
    )
    mean_deltas = {side: mean - col(f"overall_{side}") for side, mean in means.items()}
    aa, bb, ab = (
        F.sum(col(x + y) + count * col(x) * col(y)) for x, y in ("aa", "bb", "ab")
    )
    a_varies, b_varies = (
        (F.max(side * 2) > 0) | (F.min(mean) < F.max(mean))
        for side, mean in means.items()
    )
    correlation = clip(try_divide(ab, sqrt(aa) * sqrt(bb)), -1.0, 1.0)
    return (
        moments_df.withColumns(mean_deltas)
        .groupBy("pair")
        .agg(
            F.sum(count).cast("bigint").alias("pair_count"),
            F.sum("equal").cast("bigint").alias("equal_count"),
            when(a_varies & b_varies, correlation).alias("correlation"),
        )
    )


def _compute_moments(values: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return a matrix with one row per ``_MOMENTS`` entry and one column per pair. ``values`` has one row per variable.

    Each variable is shifted by one of its own values, so a constant has a sum of squares of exactly 0. If that value
    is far from those in a pair's complete observations, precision is lost and the pair is recomputed on those alone.
    """
    (a, b), is_finite = pairs.T, np.isfinite(values)
    origin = np.nan_to_num(
        values[np.arange(len(values)), is_finite.argmax(axis=1)], posinf=0, neginf=0
    )
    shifted = np.where(is_finite, values - origin[:, None], 0)
    mask = is_finite.astype(float)
    counts = mask @ mask.T
    sums = shifted @ mask.T
    sum_sq = np.square(shifted) @ mask.T
    deltas = sums / np.maximum(counts, 1)
    means = origin[:, None] + deltas
    m2 = sum_sq - sums * deltas
    comoments = shifted @ shifted.T - sums * deltas.T
    equal_counts = [
        np.count_nonzero((values[i] == values[j]) & is_finite[i]) for i, j in pairs
    ]
    moments = np.array(
        [
            counts[a, b],
            equal_counts,
            means[a, b],
            means[b, a],
            m2[a, b],
            m2[b, a],
            comoments[a, b],
        ]
    )
    is_imprecise = (m2 < CANCELLATION_THRESHOLD * sum_sq) & (counts < values.shape[1])
    for pair_id in np.flatnonzero(is_imprecise[a, b] | is_imprecise[b, a]):
        complete_cases = values[
            np.ix_(pairs[pair_id], is_finite[a[pair_id]] & is_finite[b[pair_id]])
        ]
        moments[:, [pair_id]] = _compute_moments(complete_cases, np.array([[0, 1]]))
    return moments
