"""A versioned commit log of small JSON files that readers use to resolve a stored table's current state."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lotline.sources.store import list_folder, write_file_atomically, read_json


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of atomic, immutable commits. Versions start at 1."""

    spark: SparkSession
    folder: str

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty."""
        names = (
            name.removesuffix(".json") for name in list_folder(self.spark, self.folder)
        )
        return max((int(name) for name in names if name.isdigit()), default=0)

    def read(self, version: int) -> dict:
        """Read the commit for the given version."""
        return read_json(self.spark, self._path(version))

    def write(self, version: int, content: dict) -> None:
        """Commit a new version. Fails if a concurrent writer has already committed it."""
        write_file_atomically(
            self.spark, self._path(version), json.dumps(content).encode()
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
