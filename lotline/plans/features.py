"""Standalone feature engineering jobs: ratios, location, seasonality and regional statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from lotline.functions.attributes import rescale_location_columns, ratios
from lotline.functions.geometry import polar_coordinates
from lotline.functions.seasons import date_parts, season_weight
from lotline.operators.lookup import Lookup
from lotline.operators.outliers import remove_outliers
from lotline.operators.regions import (
    OutOfFoldMeans,
    RegionStatistics,
    region_count_and_stddev,
    region_means,
)
from lotline.operators.splits import NUM_FOLDS, with_folds
from lotline.schema import (
    COORDINATES,
    LABEL,
    RATIOS,
    REGION_MEASURES,
    REGIONS,
    SALE_KEY,
)
from lotline.session import materialize
from lotline.sources.tables import Tables


def kept_sales(tables: Tables, attributes: Sequence[str]) -> DataFrame:
    """Return non-outlier sales with the given parcel attributes. Outliers are removed before the join."""
    return tables.with_attributes(remove_outliers(tables.stored_sales()), attributes)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight area, tax and room ratios per parcel and year. Undefined ratios default to 0."""
    input_columns = sorted({name for pair in RATIOS for name in pair})
    return (
        Tables(spark, data_dir)
        .parcels(input_columns)
        .withColumns(ratios())
        .drop(*input_columns)
    )


def location_features(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Compute each parcel's polar coordinates around the sales centroid, plus latitude/longitude interactions.

    Tree splits are axis-aligned; these features also allow radial, angular and diagonal splits.
    """
    tables = Tables(spark, data_dir)
    geocoded_sales = kept_sales(tables, COORDINATES).dropna(subset=list(COORDINATES))
    centroid = geocoded_sales.agg(
        *[avg(name).alias(name) for name in COORDINATES]
    ).withColumns(rescale_location_columns(COORDINATES))
    latitude, longitude = map(col, COORDINATES)
    features = polar_coordinates(*centroid.first()) | {
        "latitude_m_longitude": latitude * longitude,
        "latitude_a_longitude": latitude + longitude,
        "latitude_sub_longitude": latitude - longitude,
    }
    parcels = (
        tables.of_year(year)
        .parcels(COORDINATES)
        .withColumns(rescale_location_columns(COORDINATES))
    )
    return parcels.withColumns(features).select("parcelid", *features)


def season_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's calendar year, month and training weight. All three are null if the date is missing."""
    month = col("month")
    sales = Tables(spark, data_dir).stored_sales().withColumns(date_parts())
    return sales.select(
        *SALE_KEY,
        "year",
        "month",
        when(month.isNotNull(), season_weight(month)).alias("weight"),
    )


def region_mean_features(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Compute the mean value, tax, size, age and log error of the homes sold in each parcel's three regions."""
    measures = [name for name in REGION_MEASURES if name != LABEL]
    parcels = _with_region_statistics(
        Tables(spark, data_dir), year, measures, region_means(REGION_MEASURES)
    )
    return parcels.select(
        "parcelid",
        *[f"{measure}_{region}" for measure in REGION_MEASURES for region in REGIONS],
    )


def region_count_spread_features(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Compute the sale count and log error standard deviation in each parcel's three regions."""
    return _with_region_statistics(
        Tables(spark, data_dir), year, [], region_count_and_stddev()
    ).drop("year", *REGIONS)


def build_year_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each labelled sale's build year as the mean log error of all sales with that build year."""
    tables = Tables(spark, data_dir)
    sales = materialize(tables.with_attributes(tables.labelled_sales(), ["yearbuilt"]))
    build_year_stats = sales.groupBy("yearbuilt").agg(
        avg(LABEL).alias("logerror_yearbuilt"), count("*").alias("group_rows")
    )
    return Lookup.of(build_year_stats).attach(
        sales.select(*SALE_KEY, "yearbuilt"), ["yearbuilt"]
    )


def out_of_fold_region_target(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Target-encode each labelled sale's regions with the out-of-fold mean log error to avoid leakage."""
    tables = Tables(spark, data_dir)
    sales = materialize(
        tables.with_attributes(with_folds(tables.labelled_sales(), folds), REGIONS)
    )
    encoded_df = OutOfFoldMeans.fit(sales, REGIONS, folds).attach(sales, REGIONS)
    return encoded_df.select(
        *SALE_KEY, "fold", *[f"{LABEL}_{region}" for region in REGIONS]
    )


def _with_region_statistics(
    tables: Tables, year: int, measures: Sequence[str], statistics: Mapping[str, Column]
) -> DataFrame:
    region_stats = RegionStatistics.fit(
        kept_sales(tables, [*REGIONS, *measures]), REGIONS, statistics
    )
    return region_stats.attach(tables.of_year(year).parcels(REGIONS), REGIONS)
