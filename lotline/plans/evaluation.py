"""MAE, accuracy and log loss of per-ZIP baselines fitted on 2016 and evaluated on 2017."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    max_by,
    struct,
    try_divide,
)

from lotline.functions.aggregates import (
    accuracy,
    correct_count,
    log_loss,
    mean_absolute_error,
)
from lotline.functions.numeric import zero_if_null
from lotline.operators.lookup import Lookup
from lotline.operators.quantiles import group_quantiles
from lotline.schema import LABEL, LAND_USE, ZIP
from lotline.session import materialize
from lotline.sources.tables import Tables


def metric_mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of predicting 2017 log errors from 2016 ZIP medians, by month and overall (``all``)."""
    train_tables, test_tables = (
        Tables(spark, data_dir, [year]) for year in (2016, 2017)
    )
    train_df = materialize(
        train_tables.with_attributes(train_tables.labelled_sales(), [ZIP])
        .select(ZIP, LABEL)
        .dropna()
    )
    medians = Lookup.of(group_quantiles(train_df, [ZIP], LABEL, {"prediction": 0.5}))
    monthly_mae = materialize(
        medians.attach(
            test_tables.with_attributes(test_tables.labelled_sales(), [ZIP]), [ZIP]
        )
        .groupBy(date_format("transactiondate", "yyyy-MM").alias("period"))
        .agg(
            count("*").alias("row_count"),
            mean_absolute_error(col(LABEL), zero_if_null("prediction")).alias("mae"),
        )
    )
    overall_mae = monthly_mae.agg(
        lit("all").alias("period"),
        zero_if_null(F.sum("row_count")).alias("row_count"),
        try_divide(F.sum(col("mae") * col("row_count")), F.sum("row_count")).alias(
            "mae"
        ),
    )
    return monthly_mae.dropna(subset="period").unionByName(overall_mae)


def metric_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of predicting a parcel's 2017 land use as the most common one in its ZIP code in 2016."""
    metric_args = (col(LAND_USE), col("commonest"), col("later"))
    return _land_use_counts(Tables(spark, data_dir)).agg(
        zero_if_null(F.sum("later")).alias("row_count"),
        correct_count(*metric_args).alias("correct_count"),
        accuracy(*metric_args).alias("accuracy"),
    )


def metric_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss on 2017 land uses, using their 2016 per-ZIP proportions as predicted probabilities."""
    return _land_use_counts(Tables(spark, data_dir)).agg(
        zero_if_null(F.sum("later")).alias("row_count"),
        count_distinct(LAND_USE).alias("class_count"),
        log_loss(
            zero_if_null(try_divide("earlier", "zip_parcels")), col("later")
        ).alias("log_loss"),
    )


def _land_use_counts(tables: Tables) -> DataFrame:
    """Count each year's parcels per (ZIP, land use) pair seen in 2017. Aggregates first to avoid joining parcels."""
    counts = materialize(
        tables.parcels([ZIP, LAND_USE])
        .dropna()
        .groupBy(ZIP, LAND_USE)
        .agg(
            count_if(col("year") == 2016).alias("earlier"),
            count_if(col("year") == 2017).alias("later"),
        )
    )
    land_use_mode = max_by(LAND_USE, struct("earlier", -col(LAND_USE))).alias(
        "commonest"
    )
    zip_stats = (
        counts.filter(col("earlier") > 0)
        .groupBy(ZIP)
        .agg(land_use_mode, F.sum("earlier").alias("zip_parcels"))
    )
    return counts.filter(col("later") > 0).join(zip_stats, ZIP, "left")
