"""Streaming jobs that incrementally update output tables as files arrive.

Each run processes new data, stops, and returns the full output table. After an interruption at any point, the next run
resumes without losing or duplicating rows. Checkpoints and tables are stored in ``state_dir``, by default a per-job
directory under the shared folder. Pass a new one to start from scratch. Static tables are re-read for each micro-batch.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    last_day,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
)

from lotline.functions.numeric import null_count, zero_if_null
from lotline.models.catalog import regressor
from lotline.models.linear import LinearModel
from lotline.operators.lookup import Lookup, salted_join
from lotline.operators.outliers import Fences
from lotline.operators.regions import REGION_KEY, unpivot_regions
from lotline.plans.regression import PLAIN_FEATURES, PlainTraining
from lotline.schema import LABEL, REGIONS, SCORING_ATTRIBUTES
from lotline.sources.store import StoredResult, read_json, write_json
from lotline.sources.tables import Tables
from lotline.streaming.arrivals import (
    append_stream,
    read_parcels_stream,
    read_sales_stream,
    run_available_now,
    state_folder,
)
from lotline.streaming.versions import INITIAL_VERSION, BatchedTable, VersionedTable


def stream_monthly_error_stats(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate sale counts and log error statistics by month.

    There is no watermark: late-arriving sales always count in their month, and the state is one row per month.
    """
    tables = Tables(spark, data_dir)
    folder = state_folder(
        tables, "monthly_errors", ["transactions_2016", "transactions_2017"], state_dir
    )
    monthly_stats_df = (
        read_sales_stream(tables)
        .dropna(subset="transactiondate")
        .groupBy(last_day("transactiondate").alias("month_end"))
        .agg(
            count("*").alias("transaction_count"),
            count(LABEL).alias("value_count"),
            avg(LABEL).alias("mean_logerror"),
            avg(F.abs(LABEL)).alias("mean_abs_logerror"),
            stddev_samp(LABEL).alias("std_logerror"),
        )
    )
    table = VersionedTable(spark, f"{folder}/table", monthly_stats_df.schema)
    run_available_now(
        monthly_stats_df.writeStream.outputMode("complete").foreachBatch(table.write),
        folder,
    )
    return table.read()


def stream_join_transactions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Enrich 2017 sales with parcel attributes and an ``outlier`` flag based on the persisted 2016 IQR fences."""
    tables = Tables(spark, data_dir, [2017])
    folder = state_folder(tables, "joined_sales", ["transactions_2017"], state_dir)

    def write_fences(path: str) -> None:
        write_json(
            spark,
            f"{path}/fences.json",
            asdict(Fences.of_quartiles(tables.of_year(2016).stored_sales())),
        )

    fences_dir = StoredResult(spark, f"{folder}/fences").reuse_or_build(write_fences)
    fences = Fences(**read_json(spark, f"{fences_dir}/fences.json"))
    columns = [
        "row_id",
        "parcelid",
        LABEL,
        "transactiondate",
        col("year").isNotNull().alias("matched"),
        (~fences.inside()).alias("outlier"),
        null_count(SCORING_ATTRIBUTES).alias("nacnt"),
        *SCORING_ATTRIBUTES,
    ]
    schema = (
        tables.sales()
        .join(tables.parcels(SCORING_ATTRIBUTES), "parcelid")
        .select(*columns)
        .schema
    )
    table = BatchedTable(spark, f"{folder}/table", schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            table.write(
                with_parcels(tables, batch_df, SCORING_ATTRIBUTES).select(*columns),
                batch_id,
            )

    run_available_now(
        read_sales_stream(tables).writeStream.foreachBatch(append_batch), folder
    )
    return table.read()


def stream_region_stats_upsert(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert per-region sale counts and log error mean and standard deviation from 2017 into a 2016 baseline.

    The table stores mergeable moments, so historical sales are never reprocessed.
    """
    baseline_tables, stream_tables = (
        Tables(spark, data_dir, [year]) for year in (2016, 2017)
    )
    folder = state_folder(
        stream_tables, "region_statistics", ["transactions_2017"], state_dir
    )
    baseline_df = _region_moments(
        baseline_tables.with_attributes(baseline_tables.labelled_sales(), REGIONS)
    )
    table = VersionedTable(spark, f"{folder}/table", baseline_df.schema)
    if not table.has(INITIAL_VERSION):
        table.write(baseline_df, INITIAL_VERSION)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            updates_df = _region_moments(
                with_parcels(stream_tables, batch_df.dropna(subset=LABEL), REGIONS)
            )
            table.write(
                _merge_moments(updates_df.unionByName(table.read(before=batch_id))),
                batch_id,
            )

    run_available_now(
        read_sales_stream(stream_tables).writeStream.foreachBatch(upsert_batch), folder
    )
    stddev = zero_if_null(sqrt(try_divide("squared_deviations", col("row_count") - 1)))
    return table.read().select(
        *REGION_KEY, "row_count", "mean_logerror", stddev.alias("std_logerror")
    )


def stream_score_parcels(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Score 2017 parcels as they arrive. The first run fits and saves a ridge model; later runs only load it."""
    tables = Tables(spark, data_dir)
    folder = state_folder(tables, "scored_parcels", ["properties_2017"], state_dir)

    def train_and_save(path: str) -> None:
        training = PlainTraining.of_kept_sales(tables, by_season=True)
        model = (
            asdict(regressor("ridge").fit(training.examples))
            if training.row_count
            else None
        )
        write_json(
            spark, f"{path}/model.json", {"model": model, "fills": training.fills}
        )

    artifact = read_json(
        spark,
        f"{StoredResult(spark, f'{folder}/model').reuse_or_build(train_and_save)}/model.json",
    )
    prediction = (
        LinearModel(**artifact["model"]).column(PLAIN_FEATURES)
        if artifact["model"]
        else lit(None)
    )
    scored_df = (
        read_parcels_stream(tables, 2017, PLAIN_FEATURES)
        .withColumn("filled_features", null_count(PLAIN_FEATURES))
        .fillna(artifact["fills"])
        .select(
            "parcelid", prediction.cast("double").alias("prediction"), "filled_features"
        )
    )
    return append_stream(scored_df, folder)


def with_parcels(
    tables: Tables, batch_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Left-join a batch of sales to one year's parcels, shuffling only the parcels that appear in the batch.

    Hot parcel ids are salted to spread their sales across several tasks.
    """
    sale_counts = Lookup.of(batch_df.groupBy("parcelid").count())
    return salted_join(
        batch_df,
        sale_counts.narrow(tables.parcels(attributes), ["parcelid"]),
        ["parcelid"],
        sale_counts.table,
    )


def _region_moments(sales_df: DataFrame) -> DataFrame:
    return (
        unpivot_regions(sales_df, REGIONS)
        .dropna(subset="region_id")
        .groupBy(*REGION_KEY)
        .agg(
            count("*").alias("row_count"),
            avg(LABEL).alias("mean_logerror"),
            (var_pop(LABEL) * count("*")).alias("squared_deviations"),
        )
    )


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge existing and new moments into one row per region (Chan et al., 1983)."""
    region_window = Window.partitionBy(*REGION_KEY)
    row_count = col("row_count")
    mean = col("mean_logerror")
    return (
        moments_df.withColumn(
            "shift",
            mean
            - F.sum(row_count * mean).over(region_window)
            / F.sum(row_count).over(region_window),
        )
        .groupBy(*REGION_KEY)
        .agg(
            F.sum(row_count).alias("row_count"),
            (F.sum(row_count * mean) / F.sum(row_count)).alias("mean_logerror"),
            F.sum(col("squared_deviations") + row_count * col("shift") ** 2).alias(
                "squared_deviations"
            ),
        )
    )
