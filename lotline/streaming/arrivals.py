"""File stream sources for the input tables, and helpers for managing stream state and checkpoints."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lotline.functions.numeric import finite
from lotline.schema import LABEL, PROPERTY_TABLE_SCHEMA, TRANSACTION_TABLE_SCHEMA
from lotline.sources.store import StoredResult, list_data_files, store_folder
from lotline.sources.tables import Tables, union_all

# Cap the files per micro-batch so that a failure while processing a backlog repeats a bounded amount of work.
FILES_PER_BATCH = 10_000

# By default Spark ignores files over a week older than the latest one, which can skip copies with preserved timestamps.
MAX_FILE_AGE = "36500d"


def read_sales_stream(tables: Tables) -> DataFrame:
    """Stream the sales for the configured years, adding ``source_year``."""
    yearly_streams = [
        _read_stream(tables, f"transactions_{year}", TRANSACTION_TABLE_SCHEMA).select(
            lit(year).alias("source_year"), "*"
        )
        for year in tables.years
    ]
    return union_all(yearly_streams).withColumn(LABEL, finite(LABEL))


def read_parcels_stream(
    tables: Tables, year: int, numeric_columns: Sequence[str]
) -> DataFrame:
    """Stream one year's parcels with the given numeric attributes."""
    return _read_stream(tables, f"properties_{year}", PROPERTY_TABLE_SCHEMA).select(
        "parcelid", *map(finite, numeric_columns)
    )


def state_folder(
    tables: Tables, job: str, source_tables: Sequence[str], state_dir: str | None = None
) -> str:
    """Validate and record the source files, then return ``state_dir`` or the default for this job and data directory.

    Source files may be added or expired. Raises if a file seen by a previous run has since been rewritten,
    because the stream would never reprocess it. Pass a new ``state_dir`` to start from scratch.
    """
    spark = tables.spark
    data_dir = str(tables.folder).rstrip("/")
    folder = (
        state_dir
        or f"{store_folder(spark)}/{job}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    )
    files_df = list_data_files(spark, [tables.path(name) for name in source_tables])
    manifests = StoredResult(spark, f"{folder}/files")
    if previous_manifest := manifests.finished():
        files_df = files_df.union(
            spark.read.schema(files_df.schema).parquet(previous_manifest)
        ).distinct()
        if (
            rewritten := files_df.groupBy("path")
            .count()
            .filter(col("count") > 1)
            .first()
        ):
            raise RuntimeError(
                f"{rewritten.path} was rewritten; name a new state_dir to start {job} afresh"
            )
    manifests.build(files_df.write.parquet)
    return folder


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all new data since the last checkpoint, then stop. Schedule the job to keep its table up to date."""
    writer.option("checkpointLocation", f"{folder}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def append_stream(rows: DataFrame, folder: str) -> DataFrame:
    """Append a stream to the folder's table with exactly-once semantics and return the full table."""
    run_available_now(
        rows.writeStream.format("parquet").option("path", f"{folder}/table"), folder
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/table")


def _read_stream(tables: Tables, table: str, schema: StructType) -> DataFrame:
    # The file source rejects a single-file path, but accepts a glob that matches only that file or directory.
    glob_pattern = tables.path(f"{{{table}}}")
    reader = tables.spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(glob_pattern)
