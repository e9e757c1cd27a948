"""Cache results in the shared folder for reuse by later runs.

A result's directory is keyed by its input files, its parameters and the library version, so a run never reads a
stale result. Each attempt writes to a new subdirectory and adds a completion marker last. Readers use the latest
completed attempt, so partial writes are never read, and nothing that a reader may be using is deleted.
"""

import hashlib
import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from lotline import __version__
from lotline.session import shared_folder

log = logging.getLogger(__name__)

STORE_SETTING = "spark.lotline.store"

FINISHED_MARKER = "_FINISHED"
POINTER_FILE = "CURRENT"


@dataclass(frozen=True)
class StoredResult:
    """A cached result, which may span several tables, and its write attempts."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        name: str,
        input_paths: Sequence[str],
        **parameters: Any,
    ) -> "StoredResult":
        """Return the result keyed by the job name, the current files under ``input_paths`` and the parameters."""
        return cls(
            spark,
            job_folder(
                spark, name, files=fingerprint(spark, input_paths), **parameters
            ),
        )

    def part(self, name: str) -> "StoredResult":
        """Return a nested result that is built and reused independently."""
        return StoredResult(self.spark, f"{self.folder}/{name}")

    def finished(self) -> str | None:
        """Return the path of the latest completed attempt, or None if there is none."""
        for attempt_name in sorted(list_folder(self.spark, self.folder), reverse=True):
            if exists(self.spark, f"{self.folder}/{attempt_name}/{FINISHED_MARKER}"):
                return f"{self.folder}/{attempt_name}"
        return None

    def build(self, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` on a new attempt directory, mark it complete and return its path."""
        attempt_dir = f"{self.folder}/attempt-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        write_fn(attempt_dir)
        write_json(
            self.spark, f"{attempt_dir}/{FINISHED_MARKER}", {"version": __version__}
        )
        log.info("wrote %s", attempt_dir)
        return attempt_dir

    def reuse_or_build(self, write_fn: Callable[[str], object]) -> str:
        """Return the path of the latest completed attempt, building one only on a cache miss."""
        attempt_dir = self.finished()
        if attempt_dir is None:
            return self.build(write_fn)
        log.info("reusing %s", attempt_dir)
        return attempt_dir


def store_folder(spark: SparkSession) -> str:
    """Return the store's root under the shared folder. Sessions with different roots do not share results."""
    return f"{shared_folder(spark)}/{spark.conf.get(STORE_SETTING, 'lotline')}"


def job_folder(spark: SparkSession, name: str, **key_fields: Any) -> str:
    """Return a deterministic path in the store for the given name, key fields and library version."""
    cache_key = json.dumps(
        {"version": __version__, **key_fields}, sort_keys=True, default=repr
    )
    return f"{store_folder(spark)}/{name}-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"


def output_folder(
    spark: SparkSession, job: str, data_dir: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if given, otherwise the job's default output path under the shared folder."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else job_folder(spark, job, data=str(data_dir))
    )


def publish_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Publish a new version: call ``write_fn`` on a new subdirectory, then point the ``CURRENT`` file at it.

    All files of a version become current atomically, and a failed run leaves the previous version in place.
    """
    attempt_dir = StoredResult(spark, folder).build(write_fn)
    write_file_atomically(
        spark,
        f"{folder}/{POINTER_FILE}",
        attempt_dir.rpartition("/")[2].encode(),
        replace=True,
    )
    return attempt_dir


def current_version_folder(spark: SparkSession, folder: str) -> str:
    """Return the path of the version most recently published to a folder."""
    return f"{folder}/{read_bytes(spark, f'{folder}/{POINTER_FILE}').decode()}"


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the modification time, path and length of every file under the paths, without reading its content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.select("modificationTime", "path", "length")


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Return a hash of file metadata that changes when a file under the paths is added, removed or rewritten."""
    if not paths:
        return None
    return (
        list_data_files(spark, paths)
        .agg(bit_xor(xxhash64("modificationTime", "path", "length")))
        .first()[0]
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists, on any file system that Spark can access."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small payload, such as a fitted model, to a new file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_file_atomically(
    spark: SparkSession, path: str, content: bytes, replace: bool = False
) -> None:
    """Write a small file atomically by renaming a temporary file. Fails if it exists, unless ``replace`` is set."""
    hadoop, (file_system, hadoop_path) = (
        spark._jvm.org.apache.hadoop.fs,
        _resolve_hadoop_path(spark, path),
    )
    hadoop_path = file_system.makeQualified(hadoop_path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    if hadoop_path.toUri().getScheme() == "file":
        # Use the raw file system: a checksum sidecar could not be renamed atomically with the temporary file.
        file_system = hadoop.FileSystem.getLocal(
            file_system.getConf()
        ).getRawFileSystem()
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    hadoop.FileContext.getFileContext(
        hadoop_path.toUri(), file_system.getConf()
    ).rename(temp_path, hadoop_path, options)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire content of a file as bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as fitted parameters, to a new JSON file."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and deserialize a JSON file."""
    return json.loads(read_bytes(spark, path))


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
