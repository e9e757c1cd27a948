"""Standalone cleaning jobs: outlier removal, imputation, encoding and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from lotline.functions.attributes import rescale_location_columns, log_transform_columns
from lotline.operators.encoding import OneHot, TextCodes
from lotline.operators.outliers import IQR_MULTIPLIER, Fences
from lotline.operators.profiling import column_means
from lotline.plans.assembly import load_scoring_parcels
from lotline.schema import (
    CONSTANT_FILL_VALUES,
    LAND_USE,
    LOG_ATTRIBUTES,
    MEAN_IMPUTED_ATTRIBUTES,
    TEXT_ATTRIBUTES,
    UNIT_DIVISORS,
)
from lotline.sources.store import publish_version, output_folder
from lotline.sources.tables import Tables


def trim_outliers_percentile(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Return one year's sales with log error strictly between the 1st and 99th percentiles, plus the bounds."""
    sales = Tables(spark, data_dir, [year]).stored_sales().drop("source_year")
    fences = Fences.of_percentiles(sales)
    return sales.filter(fences.inside()).withColumns(fences.bounds())


def trim_outliers_iqr(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return both years' sales with log error strictly inside the IQR outlier bounds, plus the bounds."""
    sales = Tables(spark, data_dir).stored_sales()
    fences = Fences.of_quartiles(sales, iqr_multiplier)
    return sales.filter(fences.inside()).withColumns(fences.bounds())


def fill_constant_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in count, area and code columns with the constant that represents "none" in each."""
    return (
        Tables(spark, data_dir)
        .parcels(list(CONSTANT_FILL_VALUES))
        .fillna(CONSTANT_FILL_VALUES)
    )


def fill_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the scoring parcels' missing locations and amounts with the means over all dated, labelled sales."""
    tables = Tables(spark, data_dir)
    means = column_means(
        tables.with_attributes(tables.usable_sales(), MEAN_IMPUTED_ATTRIBUTES),
        MEAN_IMPUTED_ATTRIBUTES,
    )
    imputed_columns = {name: coalesce(name, lit(mean)) for name, mean in means.items()}
    return load_scoring_parcels(tables, MEAN_IMPUTED_ATTRIBUTES).withColumns(
        imputed_columns
    )


def label_encode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the text attributes, fitting on both years together so that the codes are consistent."""
    parcels = Tables(spark, data_dir).parcels(TEXT_ATTRIBUTES)
    return TextCodes.fit(parcels, TEXT_ATTRIBUTES).encode(parcels, TEXT_ATTRIBUTES)


def one_hot_land_use(
    spark: SparkSession,
    data_dir: str,
    year: int = 2017,
    prefix: str = "land_use",
    output_dir: str | None = None,
) -> DataFrame:
    """Return each parcel's land use as a one-hot array, and write a wide table with one column per category."""
    parcels = Tables(spark, data_dir, [year]).parcels([LAND_USE]).drop("year")
    encoder = OneHot.fit(parcels, LAND_USE)
    wide_df = parcels.withColumns(encoder.as_columns(prefix)).drop(LAND_USE)
    publish_version(
        spark,
        output_folder(spark, f"land_use_indicators_{year}", data_dir, output_dir),
        wide_df.write.parquet,
    )
    return parcels.withColumn("indicators", encoder.as_array())


def rescale_and_log_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale coordinates and census IDs, and log-transform skewed amounts with a guard for non-positive values."""
    attributes = [
        *(name for name in UNIT_DIVISORS if name not in LOG_ATTRIBUTES),
        *LOG_ATTRIBUTES,
    ]
    return (
        Tables(spark, data_dir)
        .parcels(attributes)
        .withColumns(rescale_location_columns())
        .withColumns(log_transform_columns())
    )
