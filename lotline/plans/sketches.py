"""Single-pass approximate percentiles using mergeable sketches, for when a bounded rank error is acceptable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, percentile_approx, struct

from lotline.schema import LABEL, LIVING_AREA, ZIP
from lotline.session import create_small_dataframe
from lotline.sources.tables import Tables

ZIP_MEDIAN_ATTRIBUTES = ("yearbuilt", LIVING_AREA, "taxamount")

# Each input partition shuffles one sketch per ZIP code to its reducer. Partitions are coalesced to this limit.
MAX_SKETCHES = 20_000


def approx_error_percentiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate log error trim bounds and quartiles. Sketches are large at this accuracy, so use tree aggregation."""
    sales_df = Tables(spark, data_dir).labelled_sales()
    estimates = sales_df.approxQuantile(
        LABEL, [percent / 100 for percent in percents], rank_error / 2
    )
    count = sales_df.count()
    rows = [
        (percent, estimates[index] if count else None, count)
        for index, percent in enumerate(percents)
    ]
    return create_small_dataframe(
        spark, rows, "percent int, estimate double, value_count bigint"
    )


def approx_zip_medians(
    spark: SparkSession, data_dir: str, year: int = 2017, rank_error: float = 1e-3
) -> DataFrame:
    """Estimate the median build year, living area and tax across all parcels in each ZIP code."""
    parcels_df = (
        Tables(spark, data_dir, [year])
        .parcels([ZIP, *ZIP_MEDIAN_ATTRIBUTES])
        .dropna(subset=ZIP)
    )
    estimates = [
        struct(
            lit(name).alias("attribute"),
            F.count(name).alias("value_count"),
            percentile_approx(name, 0.5, round(2 / rank_error)).alias(
                "median_estimate"
            ),
        )
        for name in ZIP_MEDIAN_ATTRIBUTES
    ]
    medians_df = (
        parcels_df.coalesce(MAX_SKETCHES)
        .groupBy(ZIP)
        .agg(array(*estimates).alias("estimates"))
    )
    return medians_df.select(ZIP, inline("estimates")).filter(col("value_count") > 0)
