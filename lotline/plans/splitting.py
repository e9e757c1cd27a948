"""Holdout and k-fold splits of the sales data for model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month

from lotline.operators.ordering import RowNumbering
from lotline.operators.outliers import IQR_MULTIPLIER
from lotline.operators.splits import (
    NUM_FOLDS,
    fold_starts,
    fourth_quarter_split,
    random_split,
    log_split_counts,
)
from lotline.schema import LABEL, SALE_KEY
from lotline.sources.tables import Tables


def split_random_holdout(
    spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = 1
) -> DataFrame:
    """Randomly assign exactly ``share`` of the labelled sales to the holdout. Deterministic for a given seed."""
    sales_df = Tables(spark, data_dir).labelled_sales()
    split_df = sales_df.select(
        *SALE_KEY, LABEL, random_split(sales_df, share, seed).alias("split")
    )
    log_split_counts(split_df)
    return split_df


def split_fourth_quarter_holdout(
    spark: SparkSession,
    data_dir: str,
    fence_factor: float = IQR_MULTIPLIER,
    seed: int = 1,
) -> DataFrame:
    """Split the dated, labelled sales, holding out 30% of the fourth quarter and flagging training outliers."""
    sales_df = Tables(spark, data_dir).usable_sales()
    split_expr = fourth_quarter_split(sales_df, fence_factor, seed=seed)
    split_df = sales_df.select(
        *SALE_KEY,
        month("transactiondate").alias("month"),
        LABEL,
        split_expr.alias("split")
    )
    log_split_counts(split_df)
    return split_df


def kfold_assignment(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Number the labelled sales in file order and assign them to contiguous folds."""
    numbering = RowNumbering(
        Tables(spark, data_dir).labelled_sales().select(*SALE_KEY), SALE_KEY
    )
    fold = sum(
        (col("position") >= start).cast("int")
        for start in fold_starts(numbering.count, folds)
    )
    return numbering.rows.withColumn("fold", fold)
