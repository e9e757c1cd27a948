"""Exploratory data analysis jobs: one per table, plus a report that writes them all.

"Trimmed" sales are those whose log error is strictly between the year's 1st and 99th percentiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from lotline.models.features import NUM_CLUSTERS
from lotline.operators.lookup import Lookup, salted_join
from lotline.plans.study import EXTREME_ERROR_THRESHOLD, STUDY_YEAR, Study
from lotline.schema import ATTRIBUTES, LABEL, YEARS
from lotline.session import run_concurrently
from lotline.sources.store import publish_version, output_folder
from lotline.sources.tables import Tables, union_all


def transactions_by_month(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Count sales per calendar month to show seasonality."""
    return Study.of(spark, data_dir, year).monthly_counts()


def logerror_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log error per year: count, mean, standard deviation, min, max and exact percentiles."""

    def summarize_year(year: int) -> DataFrame:
        return (
            Study.of(spark, data_dir, year)
            .error_summary()
            .select(lit(year).alias("source_year"), "*")
        )

    return union_all(run_concurrently(spark, summarize_year, YEARS))


def monthly_error_series(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute the monthly log error mean, median and stddev from the first sale to the last, including empty months."""
    return Study.of(spark, data_dir, year).monthly_series()


def error_box_stats(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute box plot statistics for the untrimmed log error: quartiles, whiskers and outlier counts."""
    return Study.of(spark, data_dir, year).error_box()


def error_box_by_bathrooms(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute box plot statistics for the trimmed log error by bathroom count."""
    return Study.of(spark, data_dir, year).bathroom_boxes()


def error_histograms(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute 50-bin histograms of the trimmed log error and its absolute value."""
    return Study.of(spark, data_dir, year).histograms()


def error_density_curves(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compare the trimmed log error's kernel density with a normal of equal mean and stddev to show heavy tails."""
    return Study.of(spark, data_dir, year).density_curves()


def extreme_error_transactions(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    limit: float = EXTREME_ERROR_THRESHOLD,
) -> DataFrame:
    """Return sales with absolute log error above ``limit``, with all attributes. Filters parcels before the join."""
    tables = Tables(spark, data_dir, [year])
    extreme_sales = Lookup.of(
        tables.labelled_sales().filter(_abs_error_exceeds(limit)).drop("source_year")
    )
    parcels = extreme_sales.narrow(tables.parcels(), ["parcelid"])
    return salted_join(extreme_sales.table, parcels, ["parcelid"]).select(
        *extreme_sales.table.columns, *ATTRIBUTES
    )


def missing_share_by_column(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Rank attributes by null rate in the trimmed sales and flag the nearly empty ones."""
    return Study.of(spark, data_dir, year).missing_shares()


def zip_error_stats(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute the trimmed log error's count, mean, median and stddev per ZIP code to find biased or noisy estimates."""
    return Study.of(spark, data_dir, year).zip_statistics()


def zip_stat_correlations(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Correlate the per-ZIP error statistics to show whether low-volume markets have higher error variance."""
    return Study.of(spark, data_dir, year).zip_correlations()


def zip_drilldown(
    spark: SparkSession,
    data_dir: str,
    zips: Sequence[float] = (96946, 96043),
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return the trimmed sales in the given ZIP codes with coordinates, log error, tax and per-ZIP error statistics."""
    return Study.of(spark, data_dir, year).zip_drilldown(zips)


def zip_footprints(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute each ZIP code's share of the trimmed sales, with their centroid and bounding box."""
    return Study.of(spark, data_dir, year).zip_footprints()


def zip_build_year_deviation(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Return each trimmed sale's deviation from its ZIP code's median build year, with its absolute log error."""
    return Study.of(spark, data_dir, year).build_year_deviation()


def location_density_grid(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Count the trimmed sales in each non-empty cell of a 516 by 516 grid, for a density heat map."""
    return Study.of(spark, data_dir, year).density_grid()


def error_map_cells(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Average the trimmed sales' log error and tax per non-empty grid cell, after clipping to the display ranges."""
    return Study.of(spark, data_dir, year).error_map()


def cluster_ellipses(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Return the location clusters of the trimmed sales as ellipses for plotting on a map."""
    return Study.of(spark, data_dir, year).ellipses(clusters)[1]


def feature_group_correlations(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute pairwise correlations, including log error, within the location, room, tax and area feature groups."""
    return Study.of(spark, data_dir, year).group_correlations()


def attribute_error_joint_bins(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compute 2D histograms of log error against living area, tax and build year, with marginal counts."""
    return Study.of(spark, data_dir, year).joint_bins()


def derived_ratio_error_relation(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Summarize three candidate ratio features within their plausible ranges and correlate each with log error."""
    return Study.of(spark, data_dir, year).ratio_relations()


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the source table for every chart to ``output_dir`` and return the summary metrics.

    The sales-to-parcels join and the percentiles are computed once and reused for all tables.
    """
    study = Study.of(spark, data_dir, year)
    report_dir = output_folder(spark, f"exploration_{year}", data_dir, output_dir)
    version_dir = publish_version(
        spark,
        report_dir,
        lambda path: _write_tables(study.stored(f"{path}/sold_homes"), path),
    )
    return _build_report_summary(study, version_dir)


def _abs_error_exceeds(limit: float) -> Column:
    return (col(LABEL) > limit) | (col(LABEL) < -limit)


def _write_tables(study: Study, version_dir: str) -> None:
    def build_cluster_tables() -> dict[str, DataFrame]:
        mixture, ellipses = study.ellipses(NUM_CLUSTERS)
        return {
            "cluster_ellipses": ellipses,
            "group_correlations": study.group_correlations(mixture),
        }

    # Batch tables that share intermediate results, and start the slowest batches first.
    batches = [
        build_cluster_tables,
        lambda: {
            "zip_statistics": study.zip_statistics(),
            "zip_correlations": study.zip_correlations(),
        },
        lambda: {"bathroom_boxes": study.bathroom_boxes()},
        lambda: {"build_year_deviation": study.build_year_deviation()},
        lambda: {
            "monthly_series": study.monthly_series(),
            "monthly_counts": study.monthly_counts(),
        },
        lambda: {
            "error_summary": study.error_summary(),
            "error_box": study.error_box(),
        },
        lambda: {
            "histograms": study.histograms(),
            "density_curves": study.density_curves(),
        },
        lambda: {
            "joint_bins": study.joint_bins(),
            "ratio_relations": study.ratio_relations(),
        },
        lambda: {"density_grid": study.density_grid(), "error_map": study.error_map()},
        lambda: {
            "zip_footprints": study.zip_footprints(),
            "missing_shares": study.missing_shares(),
        },
        lambda: {
            "extreme_sales": study.homes.filter(
                _abs_error_exceeds(EXTREME_ERROR_THRESHOLD)
            )
        },
    ]

    def write_batch(tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            df.write.parquet(f"{version_dir}/{name}")

    run_concurrently(
        study.sales.sparkSession, lambda batch: write_batch(batch()), batches
    )


def _build_report_summary(study: Study, version_dir: str) -> DataFrame:
    """Build the summary metrics, reading from the written tables where possible to stay consistent with them."""
    null_rates, zip_stats, zip_correlations = (
        study.sales.sparkSession.read.parquet(f"{version_dir}/{name}")
        for name in ("missing_shares", "zip_statistics", "zip_correlations")
    )
    bounds = study.fences.bounds()
    count_std_correlation = zip_correlations.filter(
        "stat_a = 'count' AND stat_b = 'std'"
    )
    return study.sales.agg(
        count("*").alias("transaction_rows"),
        avg(LABEL).alias("mean_logerror"),
        bounds["lower_bound"].alias("p01"),
        bounds["upper_bound"].alias("p99"),
        count_if(_abs_error_exceeds(EXTREME_ERROR_THRESHOLD)).alias("extreme_rows"),
        count_if(study.fences.inside()).alias("kept_rows"),
        null_rates.agg(count_if("nearly_empty")).scalar().alias("sparse_attributes"),
        zip_stats.agg(count("*")).scalar().alias("zip_count"),
        count_std_correlation.select("correlation")
        .scalar()
        .alias("size_spread_correlation"),
    )
