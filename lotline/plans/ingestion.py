"""Ingestion jobs that load raw CSV files into typed tables and quarantine lines that fail schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from lotline.operators.ordering import RowNumbering
from lotline.schema import (
    PROPERTY_FILE_SCHEMA,
    PROPERTY_TABLE_SCHEMA,
    TRANSACTION_FILE_SCHEMA,
)
from lotline.session import materialize
from lotline.sources.delivered_csv import load_lines, parse_lines, read_lines
from lotline.sources.score_files import read_template_csv
from lotline.sources.store import StoredResult
from lotline.sources.tables import Tables, union_all


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load sales from the ``transaction_lines`` table, or from ``csv_path`` if set. Reruns reuse the stored result."""
    return _ingest(
        Tables(spark, data_dir), "transaction_lines", TRANSACTION_FILE_SCHEMA, csv_path
    )


def ingest_property_files(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load parcels from the ``property_lines`` table, or from ``csv_path`` if set, with numbers as 32-bit floats."""
    return _ingest(
        Tables(spark, data_dir), "property_lines", PROPERTY_FILE_SCHEMA, csv_path
    )


def import_year(
    spark: SparkSession,
    data_dir: str,
    year: int,
    transactions_csv: str,
    properties_csv: str,
) -> DataFrame:
    """Create a year's two input tables from CSV files and return the loaded and rejected row counts.

    Sales are numbered in file order. Invalid lines go to ``NAME_quarantine``. Existing tables are never overwritten.
    A duplicate parcel ID raises ``ValueError``, since it would duplicate that parcel's sales in every join.
    """
    tables = Tables(spark, data_dir, [year])
    parcels = materialize(
        parse_lines(
            read_lines(spark, properties_csv).drop("place"), PROPERTY_TABLE_SCHEMA
        )
    )
    if (
        duplicate := parcels.filter("valid")
        .groupBy("parcelid")
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"parcel {duplicate.parcelid} is listed more than once in {properties_csv}"
        )
    numbered_lines = RowNumbering(
        read_lines(spark, transactions_csv), ["place"]
    ).rows.withColumnRenamed("position", "row_id")
    sales = materialize(
        parse_lines(numbered_lines.drop("place"), TRANSACTION_FILE_SCHEMA)
    )
    counts = [
        _write_input(tables, f"transactions_{year}", sales),
        _write_input(tables, f"properties_{year}", parcels),
    ]
    return union_all(counts)


def import_template(spark: SparkSession, data_dir: str, template_csv: str) -> DataFrame:
    """Create the table of parcels to score from a CSV file in the score file format."""
    tables = Tables(spark, data_dir)
    read_template_csv(spark, template_csv).dropna().distinct().write.parquet(
        tables.path("score_template")
    )
    return tables.template()


def _write_input(tables: Tables, table_name: str, parsed_df: DataFrame) -> DataFrame:
    is_valid = col("valid")
    parsed_df.filter(is_valid).drop(
        "file_name", "valid", "rejected_line"
    ).write.parquet(tables.path(table_name))
    parsed_df.filter(~is_valid).select("file_name", "rejected_line").write.parquet(
        tables.path(f"{table_name}_quarantine")
    )
    counts = count_if(is_valid).alias("loaded_rows"), count_if(~is_valid).alias(
        "rejected_lines"
    )
    return parsed_df.agg(lit(table_name).alias("table"), *counts)


def _ingest(
    tables: Tables, table_name: str, schema: StructType, csv_path: str | None
) -> DataFrame:
    lines = (
        read_lines(tables.spark, csv_path).drop("place")
        if csv_path
        else tables.delivered_lines(table_name)
    )
    return load_lines(
        lines,
        schema,
        StoredResult.of(
            tables.spark, table_name, [csv_path or tables.path(table_name)]
        ),
    )
