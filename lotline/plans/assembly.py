"""Jobs that join sales and scoring parcels to the property attributes of the matching year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, lit, when

from lotline.operators.outliers import Fences
from lotline.schema import LABEL, SCORING_ATTRIBUTES, SCORING_MONTHS, YEARS
from lotline.session import log_shape, create_small_dataframe, ensure_parallelism
from lotline.sources.score_files import read_template_csv
from lotline.sources.tables import Tables, union_all


def load_scoring_parcels(
    tables: Tables, attributes: Sequence[str], template_csv: str | None = None
) -> DataFrame:
    """Return one row per scoring parcel and year, with that year's attributes."""
    template = (
        read_template_csv(tables.spark, template_csv)
        if template_csv
        else tables.template()
    )
    return tables.with_attributes(
        _explode_years(ensure_parallelism(template), tables.years),
        attributes,
        year_column="year",
    )


def explode_months(df: DataFrame, months: Sequence[int] = SCORING_MONTHS) -> DataFrame:
    """Repeat each row once per scoring ``month``."""
    return df.withColumn("month", explode(lit(list(months))))


def assemble_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every sale from both years to its parcel's attributes for the year of the sale's source file."""
    tables = Tables(spark, data_dir)
    sales = tables.sales()
    training_df = tables.with_attributes(sales)
    log_shape("training table", training_df, sales.count())
    return training_df


def assemble_scoring_table(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    template_csv: str | None = None,
) -> DataFrame:
    """Return one row per template parcel, year and scoring month. Months explode after the join to shuffle less."""
    parcels = load_scoring_parcels(
        Tables(spark, data_dir, years), SCORING_ATTRIBUTES, template_csv
    )
    return explode_months(parcels).select(
        "parcelid", "year", "month", *SCORING_ATTRIBUTES
    )


def peek_first_transactions(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Preview the first ``count`` sales in each year's file, with their parcel attributes."""
    tables = Tables(spark, data_dir)
    sales = union_all(
        tables.of_year(year).sales().orderBy("row_id").limit(count)
        for year in tables.years
    )
    # The limit keeps this side small enough to broadcast, so the semi join filters the properties without a shuffle.
    join_keys = ["source_year", "parcelid"]
    parcels = tables.parcels(year_column="source_year").join(
        broadcast(sales), join_keys, "left_semi"
    )
    return sales.join(broadcast(parcels), join_keys, "left").select(
        *sales.columns, *parcels.drop(*join_keys).columns
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per year, the input and output rows of each preparation stage and the rows that match a parcel."""
    tables = Tables(spark, data_dir)
    is_usable = col(LABEL).isNotNull() & col("transactiondate").isNotNull()
    is_inlier = is_usable & Fences.of_quartiles(tables.usable_sales()).inside()
    sources = [
        tables.stored_parcels().select(
            "year", "parcelid", lit("property").alias("kind")
        ),
        _explode_years(tables.template(), YEARS).withColumn("kind", lit("listed")),
        tables.sales().select(
            col("source_year").alias("year"),
            "parcelid",
            when(is_inlier, "kept")
            .when(is_usable, "usable")
            .otherwise("sale")
            .alias("kind"),
        ),
    ]
    kinds_by_metric = {
        "property_rows": ["property"],
        "transaction_rows": ["sale", "usable", "kept"],
        "usable_rows": ["usable", "kept"],
        "kept_rows": ["kept"],
        "template_rows": ["listed"],
    }
    # One aggregation by parcel replaces two joins, and parcels with many sales are pre-aggregated before the shuffle.
    parcel_counts = (
        union_all(sources)
        .groupBy("year", "parcelid")
        .agg(
            *[
                count_if(col("kind").isin(kinds)).alias(name)
                for name, kinds in kinds_by_metric.items()
            ]
        )
        .withColumn("matched_rows", col("transaction_rows") * col("property_rows"))
        .withColumn(
            "template_matched_rows", col("template_rows") * col("property_rows")
        )
    )
    metric_names = [
        "property_rows",
        "transaction_rows",
        "matched_rows",
        "usable_rows",
        "kept_rows",
        "template_rows",
        "template_matched_rows",
    ]
    year_counts = parcel_counts.groupBy("year").agg(
        *[F.sum(name).alias(name) for name in metric_names]
    )
    return (
        create_small_dataframe(spark, [(year,) for year in YEARS], "year int")
        .join(year_counts, "year", "left")
        .fillna(0)
    )


def _explode_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    return df.withColumn("year", explode(lit(list(years))))
