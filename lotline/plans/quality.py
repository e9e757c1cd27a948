"""Data quality checks for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotline.functions.numeric import null_count
from lotline.operators.correlation import compute_correlations
from lotline.operators.lookup import Lookup
from lotline.operators.profiling import column_profile, nonfinite_cells
from lotline.schema import (
    ATTRIBUTES,
    LABEL,
    MINOR_ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    SALE_KEY,
    SCORING_ATTRIBUTES,
)
from lotline.sources.tables import Tables, union_all

# Correlations below this magnitude are treated as floating-point noise.
MIN_CORRELATION = 1e-9


def property_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attribute by year: completeness, non-finite counts, min, max and mean."""
    tables = Tables(spark, data_dir)
    return union_all(
        column_profile(tables.of_year(year).stored_parcels(), ATTRIBUTES).select(
            lit(year).alias("year"), "*"
        )
        for year in tables.years
    )


def row_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each parcel record, across all attributes and across the scoring attributes."""
    null_counts_df = (
        Tables(spark, data_dir)
        .parcels()
        .withColumn("nacnt", null_count(SCORING_ATTRIBUTES))
    )
    total_nulls = col("nacnt") + null_count(MINOR_ATTRIBUTES)
    return null_counts_df.select(
        "year", "parcelid", total_nulls.alias("nacnt_all"), "nacnt"
    )


def nonfinite_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every NaN or infinite cell in the training table. Only those cells are joined, not full parcel rows."""
    tables = Tables(spark, data_dir)
    sales_df = tables.stored_sales()
    join_keys = ["source_year", "parcelid"]
    label_cells_df = nonfinite_cells(sales_df, [*SALE_KEY, "parcelid"], [LABEL])
    parcel_lookup = Lookup.of(
        nonfinite_cells(
            tables.stored_parcels("source_year"), join_keys, NUMERIC_ATTRIBUTES
        )
    )
    return label_cells_df.unionByName(
        parcel_lookup.match(sales_df, join_keys).select(*label_cells_df.columns)
    )


def redundant_attribute_pairs(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Correlate all numeric attribute pairs. ``redundant`` pairs are non-constant and equal wherever both are set."""
    pairs_df = compute_correlations(
        Tables(spark, data_dir, [year]).stored_parcels(), NUMERIC_ATTRIBUTES
    )
    correlation = col("correlation")
    return pairs_df.withColumns(
        {
            "correlation": when(F.abs(correlation) < MIN_CORRELATION, 0.0).otherwise(
                correlation
            ),
            "redundant": correlation.isNotNull()
            & (col("equal_count") == col("pair_count")),
        }
    )
