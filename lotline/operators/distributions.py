"""Aggregations for distribution charts: summary statistics, box plots, histograms, densities and 2D histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    inline,
    last_day,
    lit,
    sequence,
    stddev_samp,
    struct,
    trunc,
    when,
)

from lotline.functions.aggregates import pearson
from lotline.functions.numeric import bin_index, clip, normal_density, zero_if_null
from lotline.operators.lookup import Lookup
from lotline.operators.quantiles import group_quantiles, quantiles

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Box plot whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_FACTOR = 1.5

# Distance, in bandwidths, at which a Gaussian kernel underflows to exactly 0 in double precision.
KERNEL_CUTOFF = 39

# Densities below this are reported as 0.
MIN_DENSITY = 1e-12

Range = tuple[float, float]


def describe(df: DataFrame, column: str, percents: Sequence[int]) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact percentiles ``pNN``."""
    percentiles = quantiles(df, column, [percent / 100 for percent in percents])
    return df.agg(
        F.count(column).alias("value_count"),
        avg(column).alias(f"mean_{column}"),
        stddev_samp(column).alias(f"std_{column}"),
        F.min(column).alias(f"min_{column}"),
        *[
            _double_literal(value).alias(f"p{percent:02d}")
            for percent, value in zip(percents, percentiles, strict=True)
        ],
        F.max(column).alias(f"max_{column}"),
    )


def group_summary(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the ``count``, ``mean``, exact ``median`` and sample standard deviation ``std`` per non-null key."""
    df = df.filter(col(key).isNotNull())
    moments_df = df.groupBy(key).agg(
        F.count(column).alias("count"),
        avg(column).alias("mean"),
        stddev_samp(column).alias("std"),
    )
    medians_df = group_quantiles(df, [key], column, {"median": 0.5})
    return moments_df.join(medians_df, key, "left").select(
        key, "count", "mean", "median", "std"
    )


def monthly_summary(df: DataFrame, date_col: str, column: str) -> DataFrame:
    """Return ``group_summary`` by ``month_end`` for every month in the data's date range, including empty months."""
    months = sequence(
        trunc(F.min(date_col), "month"),
        trunc(F.max(date_col), "month"),
        expr("INTERVAL 1 MONTH"),
    )
    calendar_df = df.agg(months.alias("months")).select(
        explode("months").alias("month")
    )
    summary_df = group_summary(
        df.withColumn("month_end", last_day(date_col)), "month_end", column
    )
    return (
        calendar_df.select(last_day("month").alias("month_end"))
        .join(summary_df, "month_end", "left")
        .fillna(0, "count")
    )


def box_plot_stats(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the column's quartiles, whiskers and outlier counts, as a single row or one row per group."""
    value = col(column)
    if by:
        df = Lookup.of(group_quantiles(df, by, column, QUARTILES)).attach(df, by)
        q1, q2, q3 = map(col, QUARTILES)
        grouped = df.groupBy(*by, *QUARTILES)
    else:
        q1, q2, q3 = map(
            _double_literal, quantiles(df, column, list(QUARTILES.values()))
        )
        grouped = df.groupBy()
    lower_fence = q1 - WHISKER_IQR_FACTOR * (q3 - q1)
    upper_fence = q3 + WHISKER_IQR_FACTOR * (q3 - q1)
    inlier = when(value.between(lower_fence, upper_fence), value)
    whisker_aggs = {
        "whisker_low": F.min(inlier),
        "whisker_high": F.max(inlier),
        "outliers_low": count_if(value < lower_fence),
        "outliers_high": count_if(value > upper_fence),
    }
    stats_df = grouped.agg(
        F.count(value).alias("value_count"),
        *[agg.alias(name) for name, agg in whisker_aggs.items()],
    )
    return stats_df.select(
        *by,
        "value_count",
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        *whisker_aggs,
    )


def histograms(df: DataFrame, series: Mapping[str, Column], num_bins: int) -> DataFrame:
    """Compute equal-width bins over each named series' range, including empty bins. A constant series yields no rows."""
    stats = df.agg(
        *[
            struct(F.min(v), F.max(v), F.count(v)).alias(name)
            for name, v in series.items()
        ]
    ).first()
    bin_specs, bin_exprs = [], []
    for name, value in series.items():
        low, high, total = (stat or 0 for stat in stats[name])
        label = lit(name).alias("series")
        spec = {"low": low, "span": high - low, "total": total}
        bin_specs.append(
            struct(
                label,
                *[_double_literal(stat).alias(field) for field, stat in spec.items()],
            )
        )
        bin_exprs.append(
            struct(label, bin_index(value, low, high, num_bins).alias("bin"))
        )
    counts_df = df.select(inline(array(*bin_exprs))).groupBy("series", "bin").count()
    all_bins_df = (
        _create_index_df(df, "bin", num_bins)
        .select("bin", inline(array(*bin_specs)))
        .filter(col("span") > 0)
    )
    return all_bins_df.join(counts_df, ["series", "bin"], "left").select(
        "series",
        "bin",
        (col("low") + col("bin") * col("span") / num_bins).alias("bin_start"),
        zero_if_null("count").alias("value_count"),
        (zero_if_null("count") / col("total") / (col("span") / num_bins)).alias(
            "density"
        ),
    )


def density_curves(
    df: DataFrame, column: str, bounds: Range, num_points: int
) -> DataFrame:
    """Evaluate the Gaussian kernel density (Scott's bandwidth) and fitted normal density on an evenly spaced grid.

    Each value is exploded only to the grid points within the kernel cutoff, which narrows as the row count grows.
    """
    value, (start, end) = col(column), bounds
    x = start + (end - start) * col("point") / (num_points - 1)
    grid_df = _create_index_df(df, "point", num_points).withColumn("x", x)
    count, mean, stddev, has_variance = df.agg(
        F.count(value), avg(value), stddev_samp(value), F.min(value) < F.max(value)
    ).first()
    if not has_variance:
        return grid_df.withColumns(
            {
                "kernel_density": _double_literal(None),
                "normal_density": _double_literal(None),
            }
        )

    bandwidth = stddev * count**-0.2

    def get_grid_position(offset: float) -> Column:
        return clip(
            (value + offset - start) / (end - start) * (num_points - 1),
            0,
            num_points - 1,
        )

    def zero_if_negligible(density: Column) -> Column:
        return when(density >= MIN_DENSITY, density).otherwise(0.0)

    support = sequence(
        floor(get_grid_position(-KERNEL_CUTOFF * bandwidth)),
        ceil(get_grid_position(KERNEL_CUTOFF * bandwidth)),
    )
    kde_df = (
        df.select(value, explode(support).alias("point"))
        .groupBy("point")
        .agg(
            (F.sum(normal_density(x, value, bandwidth)) / count).alias("kernel_density")
        )
    )
    return grid_df.join(kde_df, "point", "left").withColumns(
        {
            "kernel_density": zero_if_negligible(col("kernel_density")),
            "normal_density": zero_if_negligible(normal_density(x, mean, stddev)),
        }
    )


def joint_bins(
    df: DataFrame, ranges: Mapping[str, Range | None], error_col: str, num_bins: int
) -> DataFrame:
    """Compute a 2D histogram of each attribute against an error column, with marginal counts and correlation.

    An attribute whose range is None is binned from its minimum to its maximum, like the error column.
    """
    error = col(error_col)
    stats = df.agg(
        *[
            struct(F.min(name), F.max(name), pearson(col(name), error)).alias(name)
            for name in [*ranges, error_col]
        ]
    ).first()

    def assign_bin(name: str) -> Column:
        low, high = ranges.get(name) or (stats[name][0] or 0, stats[name][1] or 0)
        return bin_index(col(name), low, high, num_bins)

    bin_exprs = [
        struct(lit(name).alias("attribute"), assign_bin(name).alias("attribute_bin"))
        for name in ranges
    ]
    counts_df = (
        df.select(inline(array(*bin_exprs)), assign_bin(error_col).alias("error_bin"))
        .dropna()
        .groupBy("attribute", "attribute_bin", "error_bin")
        .agg(F.count("*").alias("row_count"))
    )
    marginal_counts = {
        f"{axis}_rows": F.sum("row_count").over(Window.partitionBy("attribute", axis))
        for axis in ("attribute_bin", "error_bin")
    }
    correlation = coalesce(
        *[
            when(col("attribute") == name, _double_literal(stats[name][2]))
            for name in ranges
        ]
    )
    return counts_df.withColumns({**marginal_counts, "correlation": correlation})


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")


def _create_index_df(df: DataFrame, name: str, size: int) -> DataFrame:
    return df.sparkSession.range(size, numPartitions=1).select(
        col("id").cast("int").alias(name)
    )
