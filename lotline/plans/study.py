"""Exploratory analysis of one year's log errors. Each analysis method returns the data for one chart."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    inline,
    lit,
    log,
    month,
    struct,
    when,
)

from lotline.functions.aggregates import pearson
from lotline.functions.attributes import rescale_location_columns
from lotline.functions.geometry import MapGrid, covariance_ellipse
from lotline.functions.numeric import clip, safe_divide
from lotline.models.clusters import fit_mixture
from lotline.models.mixture import COMPONENT_COLUMNS, Mixture
from lotline.operators import distributions
from lotline.operators.correlation import (
    compute_correlations,
    compute_grouped_correlations,
)
from lotline.operators.lookup import Lookup
from lotline.operators.outliers import Fences
from lotline.operators.profiling import missing_shares
from lotline.operators.quantiles import group_quantiles
from lotline.schema import ATTRIBUTES, COORDINATES, LABEL, LIVING_AREA, REGIONS, ZIP
from lotline.session import materialize
from lotline.sources.tables import Tables

STUDY_YEAR = 2016
SUMMARY_PERCENTS = (1, 25, 50, 75, 99)
CHART_BINS = 50
CURVE_POINTS = 100

# At this absolute log error, the estimate differs from the sale price by a factor of more than 50.
EXTREME_ERROR_THRESHOLD = 4.0

# Chart display ranges. None uses the data's min and max.
ERROR_DISPLAY_RANGE = (-0.4, 0.4)
TAX_DISPLAY_RANGE = (0.0, 10_000.0)
SCATTER_RANGES = {
    LIVING_AREA: (0.0, 6_000.0),
    "taxamount": (0.0, 50_000.0),
    "yearbuilt": None,
}

# Fallback median build year for homes with a null ZIP code.
TYPICAL_BUILD_YEAR = 1969.0

# Groups of attributes to correlate with each other and with the log error. Untrimmed groups retain outliers.
FEATURE_GROUPS = {
    "position": (*COORDINATES, *REGIONS),
    "room": (
        "bedroomcnt",
        "bathroomcnt",
        "roomcnt",
        "unitcnt",
        "fireplacecnt",
        "garagecarcnt",
        "poolcnt",
    ),
    "tax": (
        "taxvaluedollarcnt",
        "structuretaxvaluedollarcnt",
        "landtaxvaluedollarcnt",
        "taxamount",
    ),
    "area": (
        "basementsqft",
        LIVING_AREA,
        "finishedsquarefeet12",
        "finishedfloor1squarefeet",
        "poolsizesum",
    ),
}
UNTRIMMED_GROUPS = ("tax", "area")


class Study:
    """Analysis of one year's ``sales``. ``homes`` holds the same rows joined to their parcel attributes."""

    def __init__(self, sales_df: DataFrame, homes_df: DataFrame) -> None:
        self.sales = sales_df
        self.homes = homes_df

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, year: int = STUDY_YEAR) -> "Study":
        """Create a study of one year's tables. Evaluation is lazy, and each chart reads only the columns it needs."""
        tables = Tables(spark, data_dir, [year])
        return cls(
            tables.sales(), tables.with_attributes(tables.sales()).drop("source_year")
        )

    def stored(self, path: str) -> "Study":
        """Return a copy with the join persisted to a new directory and outlier bounds cached, for reuse by charts."""
        self.homes.write.parquet(path)
        study = Study(
            self.sales,
            self.homes.sparkSession.read.schema(self.homes.schema).parquet(path),
        )
        study.fences = self.fences
        return study

    @cached_property
    def fences(self) -> Fences:
        """Outlier bounds at the 1st and 99th log error percentiles. Most charts exclude rows outside them."""
        return Fences.of_percentiles(self.sales)

    @property
    def kept_sales(self) -> DataFrame:
        """Sales within the outlier bounds."""
        return self.sales.filter(self.fences.inside())

    @property
    def kept_homes(self) -> DataFrame:
        """Sales within the outlier bounds, joined to their parcel attributes."""
        return self.homes.filter(self.fences.inside())

    def monthly_counts(self) -> DataFrame:
        """Count sales per calendar month."""
        dated_df = self.sales.dropna(subset="transactiondate")
        return dated_df.groupBy(month("transactiondate").alias("month")).agg(
            count("*").alias("transaction_count")
        )

    def error_summary(self) -> DataFrame:
        """Return the count, mean, standard deviation, min, max and percentiles of the log error."""
        return distributions.describe(self.sales, LABEL, SUMMARY_PERCENTS)

    def monthly_series(self) -> DataFrame:
        """Return the monthly mean, median and standard deviation of the log error."""
        monthly_df = distributions.monthly_summary(self.sales, "transactiondate", LABEL)
        return monthly_df.withColumnsRenamed(_stat_aliases("value_count"))

    def error_box(self) -> DataFrame:
        """Return box plot statistics for all log errors, including outliers."""
        return distributions.box_plot_stats(self.sales, LABEL)

    def bathroom_boxes(self) -> DataFrame:
        """Return log error box plot statistics by bathroom count."""
        return distributions.box_plot_stats(
            self._complete("bathroomcnt", LABEL), LABEL, by=["bathroomcnt"]
        )

    def histograms(self) -> DataFrame:
        """Return histograms of the signed and absolute log error."""
        return distributions.histograms(
            self.kept_sales,
            {"signed": col(LABEL), "absolute": F.abs(LABEL)},
            CHART_BINS,
        )

    def density_curves(self) -> DataFrame:
        """Return the smoothed log error density and a normal density for comparison."""
        return distributions.density_curves(
            self.kept_sales, LABEL, ERROR_DISPLAY_RANGE, CURVE_POINTS
        )

    def missing_shares(self) -> DataFrame:
        """Return the missing value rate of each attribute."""
        return missing_shares(self.kept_homes, ATTRIBUTES)

    @cached_property
    def zip_summary(self) -> DataFrame:
        """Log error ``count``, ``mean``, ``median`` and ``std`` per ZIP code."""
        return distributions.group_summary(self._complete(ZIP, LABEL), ZIP, LABEL)

    def zip_statistics(self) -> DataFrame:
        """Return ``zip_summary`` with descriptive column names, such as ``mean_logerror``."""
        return self.zip_summary.withColumnsRenamed(_stat_aliases("row_count"))

    def zip_correlations(self) -> DataFrame:
        """Return pairwise correlations between the four ``zip_summary`` statistics."""
        aliases = {
            "column_a": "stat_a",
            "column_b": "stat_b",
            "pair_count": "zip_count",
        }
        pairs_df = compute_correlations(
            self.zip_summary, ["count", "mean", "median", "std"]
        )
        return pairs_df.drop("equal_count").withColumnsRenamed(aliases)

    def zip_drilldown(self, zip_codes: Sequence[float]) -> DataFrame:
        """Return sales in the given ZIP codes, each joined to its ZIP code's statistics."""
        filtered_df = self.kept_homes.filter(col(ZIP).isin(*zip_codes))
        sales_df = materialize(
            filtered_df.select("row_id", ZIP, *COORDINATES, LABEL, "taxamount")
        )
        # One row per requested ZIP code, so the broadcast size is bounded by len(zip_codes).
        zip_stats_df = distributions.group_summary(sales_df, ZIP, LABEL)
        return sales_df.join(broadcast(zip_stats_df), ZIP).select(
            "row_id",
            ZIP,
            *COORDINATES,
            clip(col(LABEL), *ERROR_DISPLAY_RANGE).alias("shown_logerror"),
            clip(col("taxamount"), *TAX_DISPLAY_RANGE).alias("shown_taxamount"),
            col("count").alias("zip_rows"),
            *[col(stat).alias(f"zip_{stat}") for stat in ("mean", "median", "std")],
        )

    def zip_footprints(self) -> DataFrame:
        """Return each ZIP code's share of geocoded sales, with their centroid and bounding box."""
        agg_exprs = {f"mean_{axis}": avg(axis) for axis in COORDINATES}
        for axis in COORDINATES:
            agg_exprs |= {f"min_{axis}": F.min(axis), f"max_{axis}": F.max(axis)}
        zip_stats_df = materialize(
            self.kept_homes.dropna(subset=[ZIP, *COORDINATES])
            .groupBy(ZIP)
            .agg(
                count("*").alias("row_count"),
                *[expr.alias(name) for name, expr in agg_exprs.items()],
            )
        )
        share = col("row_count") / zip_stats_df.agg(F.sum("row_count")).scalar()
        return zip_stats_df.select(
            ZIP, "row_count", share.alias("row_share"), *agg_exprs
        )

    def density_grid(self, grid: MapGrid = MapGrid()) -> DataFrame:
        """Return raw and log-scaled sale counts per grid cell."""
        counts_df = self.error_map(grid).select("cell_x", "cell_y", "row_count")
        return counts_df.withColumn("log_density", log(col("row_count") + 1))

    def error_map(self, grid: MapGrid = MapGrid()) -> DataFrame:
        """Return the mean log error and tax per grid cell, after clipping values to their display ranges."""
        cell_columns = grid.cell()
        return (
            self.kept_homes.withColumns(cell_columns)
            .groupBy(*cell_columns)
            .agg(
                count("*").alias("row_count"),
                avg(clip(col(LABEL), *ERROR_DISPLAY_RANGE)).alias("mean_logerror"),
                avg(clip(col("taxamount"), *TAX_DISPLAY_RANGE)).alias("mean_taxamount"),
            )
            .dropna(subset=list(cell_columns))
        )

    def ellipses(self, num_clusters: int) -> tuple[Mixture, DataFrame]:
        """Fit a mixture to sale locations and return it with each cluster's size, parameters and covariance ellipse."""
        points_df = self._complete(*COORDINATES).withColumns(
            rescale_location_columns(COORDINATES)
        )
        mixture = fit_mixture(points_df, num_clusters)
        sizes_df = points_df.groupBy(mixture.cluster().alias("cluster")).agg(
            count("*").alias("row_count")
        )
        clusters_df = (
            mixture.table(points_df.sparkSession)
            .join(sizes_df, "cluster", "left")
            .fillna(0, "row_count")
        )
        ellipse_columns = covariance_ellipse(
            col("var_longitude"), col("var_latitude"), col("covariance")
        )
        return mixture, clusters_df.select(
            "cluster", "row_count", *COMPONENT_COLUMNS
        ).withColumns(ellipse_columns)

    def group_correlations(self, mixture: Mixture | None = None) -> DataFrame:
        """Return correlations within each feature group. A ``mixture`` adds its cluster ID to the position group."""
        homes_df = self.homes
        group_columns = dict(FEATURE_GROUPS)
        if mixture is not None:
            homes_df = homes_df.withColumns(
                rescale_location_columns(COORDINATES)
            ).withColumn("cluster", mixture.cluster())
            group_columns["position"] += ("cluster",)
        filters = {
            group: lit(True) if group in UNTRIMMED_GROUPS else self.fences.inside()
            for group in group_columns
        }
        group_exprs = {
            group: {name: when(filters[group], col(name)) for name in (LABEL, *names)}
            for group, names in group_columns.items()
        }
        return compute_grouped_correlations(homes_df, group_exprs).drop("equal_count")

    def joint_bins(self) -> DataFrame:
        """Return binned joint distributions of the log error against living area, tax and build year."""
        df = materialize(self.kept_homes.select(LABEL, *SCATTER_RANGES))
        return distributions.joint_bins(df, SCATTER_RANGES, LABEL, CHART_BINS)

    def ratio_relations(self) -> DataFrame:
        """Return statistics and log error correlations for three candidate ratios, excluding implausible values."""
        tax_per_area = safe_divide("taxamount", LIVING_AREA)
        living_to_lot = safe_divide(LIVING_AREA, "lotsizesquarefeet")
        area_per_room = safe_divide(LIVING_AREA, "roomcnt")
        ratio_exprs = {
            "tax_per_unit_area": when(tax_per_area < 40, tax_per_area),
            "living_to_total": when(living_to_lot < 1, living_to_lot),
            "area_per_room": when(
                (area_per_room < 1000) & (col("roomcnt") > 0), area_per_room
            ),
        }
        stat_structs = [
            struct(
                lit(name).alias("ratio_name"),
                count(name).alias("row_count"),
                F.min(name).alias("min_ratio"),
                avg(name).alias("mean_ratio"),
                F.max(name).alias("max_ratio"),
                pearson(col(name), col(LABEL)).alias("correlation"),
            )
            for name in ratio_exprs
        ]
        summary_df = self.kept_homes.withColumns(ratio_exprs).agg(
            array(*stat_structs).alias("ratios")
        )
        return summary_df.select(inline("ratios"))

    def build_year_deviation(self) -> DataFrame:
        """Return each sale's absolute log error and build year deviation from the median of sales in its ZIP code."""
        homes_df = materialize(
            self.kept_homes.select("row_id", ZIP, "yearbuilt", LABEL)
        )
        median_lookup = Lookup.of(
            group_quantiles(
                homes_df.dropna(subset=ZIP), [ZIP], "yearbuilt", {"median": 0.5}
            )
        )
        median_year = when(col(ZIP).isNull(), TYPICAL_BUILD_YEAR).otherwise(
            col("median")
        )
        deviation = col("yearbuilt") - median_year
        return median_lookup.attach(homes_df, [ZIP]).select(
            "row_id",
            median_year.alias("year_zip"),
            deviation.alias("year_zip_dev"),
            F.abs(deviation).alias("abs_year_zip_dev"),
            F.abs(LABEL).alias("abs_logerror"),
        )

    def _complete(self, *columns: str) -> DataFrame:
        """Materialize ``columns`` for inlier rows with no nulls in them, so multi-pass operators run the join once."""
        return materialize(self.kept_homes.select(*columns).dropna())


def _stat_aliases(count_alias: str) -> dict[str, str]:
    return {"count": count_alias} | {
        stat: f"{stat}_{LABEL}" for stat in ("mean", "median", "std")
    }
