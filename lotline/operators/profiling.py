"""Column profiling: nulls, NaNs, infinities and value ranges. Each operator scans the table once."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnan,
    lit,
    posexplode,
    try_divide,
    when,
)

from lotline.functions.numeric import is_finite
from lotline.session import create_small_dataframe

# A column is flagged as nearly empty if its null fraction exceeds this threshold.
NEARLY_EMPTY_THRESHOLD = 0.99


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the column means as a dict for ``fillna``, omitting all-null columns."""
    means = df.selectExpr(*[f"avg(`{name}`)" for name in columns]).first()
    return {
        name: mean
        for name, mean in zip(columns, means, strict=True)
        if mean is not None
    }


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: null, NaN, infinite and valid counts, and the min, max and mean of finite numbers."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    exprs = [
        (
            f"if(`{name}` IS NULL, NULL, 0D)"
            if name in string_cols
            else f"double(`{name}`)"
        )
        for name in columns
    ]
    value = col("value")
    finite_value = when(is_finite(value), value)
    counts = {
        "row_count": count("*"),
        "null_count": count_if(value.isNull()),
        "nan_count": count_if(isnan(value)),
        "infinite_count": count_if(F.abs(value) == math.inf),
        "value_count": count(finite_value),
    }
    stats = {
        "min_value": F.min(finite_value),
        "max_value": F.max(finite_value),
        "mean_value": avg(finite_value),
    }
    profile_df = (
        df.selectExpr(f"posexplode(array({', '.join(exprs)})) AS (index, value)")
        .groupBy("index")
        .agg(*[aggregate.alias(name) for name, aggregate in (counts | stats).items()])
    )
    metadata = [
        (index, name, name not in string_cols) for index, name in enumerate(columns)
    ]
    metadata_df = create_small_dataframe(
        df.sparkSession, metadata, "index int, column_name string, numeric boolean"
    )
    return (
        metadata_df.join(profile_df, "index", "left")
        .fillna(0, list(counts))
        .select(
            "column_name",
            *counts,
            *[when(col("numeric"), col(name)).alias(name) for name in stats],
        )
    )


def missing_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count and null fraction, ranked from fewest to most nulls."""
    counts = [
        f"struct(count(*) - count(`{name}`) AS missing_count, '{name}' AS column_name)"
        for name in columns
    ]
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"sort_array(array({', '.join(counts)})) AS ranked"
    )
    null_fraction = try_divide("col.missing_count", "row_count")
    return counts_df.select("row_count", posexplode("ranked")).select(
        "col.column_name",
        "col.missing_count",
        null_fraction.alias("missing_share"),
        coalesce(null_fraction > NEARLY_EMPTY_THRESHOLD, lit(False)).alias(
            "nearly_empty"
        ),
        (col("pos") + 1).alias("position"),
    )


def nonfinite_cells(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per NaN or infinite cell, with the source row's keys, ``column_name`` and ``problem``."""
    return _find_invalid_cells(df, keys, columns, "abs({}) >= double('inf')")


def unusable_cells(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like ``nonfinite_cells``, but also report nulls, covering every value that a model cannot train on."""
    return _find_invalid_cells(
        df, keys, columns, "coalesce(abs({}) >= double('inf'), true)"
    )


def has_null_or_nonfinite(columns: Sequence[str]) -> Column:
    """Return whether any column is null, NaN or infinite. Any finite number times 0 is 0, so one sum checks all."""
    return ~expr(" + ".join(f"`{name}` * 0D" for name in columns)).eqNullSafe(0)


def _find_invalid_cells(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], predicate: str
) -> DataFrame:
    """Return the cells matching the SQL template ``predicate``. Only rows with a match are unpivoted."""
    invalid_df = df.filter(
        " OR ".join(predicate.format(f"`{name}`") for name in columns)
    )
    cells = invalid_df.unpivot(
        list(keys), list(columns), "column_name", "value"
    ).filter(predicate.format("value"))
    value = col("value")
    infinity_label = when(value > 0, "positive_infinity").otherwise("negative_infinity")
    problem = (
        when(value.isNull(), "null").when(isnan(value), "nan").otherwise(infinity_label)
    )
    return cells.select(*keys, "column_name", problem.alias("problem"))
