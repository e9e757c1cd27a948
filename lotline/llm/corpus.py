"""Readers for the text tables in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from lotline.sources.store import stored_bytes

# Text processing costs far more per byte than Spark's file splits assume, so this much input justifies another core.
BYTES_PER_CORE = 2**20
SMALL_TABLE_BYTES = 24 * 2**20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with one row per document."""
    return _read(
        spark,
        data_dir,
        "documents",
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table, with one row per test item that must be excluded from training."""
    return _read(spark, data_dir, "benchmark", "item_id bigint, text string")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, with one row per chat message. Missing tool-call columns are read as null."""
    schema = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
    return _read(spark, data_dir, "conversations", schema)


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    """Read a table, repartitioning by its first column if it is too small to have one input split per core."""
    path = table_path(data_dir, table)
    df = spark.read.schema(schema).parquet(path)
    size_bytes = stored_bytes(spark, path)
    num_cores = min(spark.sparkContext.defaultParallelism, size_bytes // BYTES_PER_CORE)
    return (
        df.repartition(num_cores, df.columns[0])
        if num_cores > 1 and size_bytes <= SMALL_TABLE_BYTES
        else df
    )
