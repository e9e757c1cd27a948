"""Streaming sink tables that expose one committed output per micro-batch, making replays idempotent."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotline.sources.store import StoredResult, list_folder

# The table version before the first micro-batch, whose batch id is 0.
INITIAL_VERSION = -1


@dataclass(frozen=True)
class _PartStore:
    """Per-batch Parquet storage. Readers see only committed batches, never partial writes."""

    spark: SparkSession
    folder: str
    schema: StructType

    def has(self, batch_id: int) -> bool:
        """Check whether a batch has been committed."""
        return self._part(batch_id).finished() is not None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch. Writing the same batch id again supersedes its previous output."""
        self._part(batch_id).build(df.write.parquet)

    def _newest_first(self, before: int | None = None) -> Iterator[str]:
        batch_ids = (
            int(name.removeprefix("batch_"))
            for name in list_folder(self.spark, self.folder)
        )
        batch_ids = sorted(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            reverse=True,
        )
        return filter(None, (self._part(batch_id).finished() for batch_id in batch_ids))

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _part(self, batch_id: int) -> StoredResult:
        return StoredResult(self.spark, f"{self.folder}/batch_{batch_id}")


class VersionedTable(_PartStore):
    """A small table for which each batch writes a full snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest before the given batch id. The result is empty if none exists."""
        latest_path = next(self._newest_first(before), None)
        return self._read([latest_path] if latest_path else [])


class BatchedTable(_PartStore):
    """An append-only table for which each batch writes only its new rows."""

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._read(list(self._newest_first()))
