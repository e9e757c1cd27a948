"""Spark session setup, shared storage, and reliable checkpoints that survive executor loss."""

import gc
import logging
import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

MAX_CONCURRENT_JOBS = 6

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Generated code for stages over all 55 attributes exceeds the JIT method size limit and runs several times slower.
    METHOD_LIMIT_SETTING: "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any existing session."""
    builder = SparkSession.builder.appName("lotline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotline-"))
        log.warning(
            "%s is not set, so no later run can reuse this one's results or progress",
            SHARED_FOLDER_SETTING,
        )
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap generated method size at the JIT compilation limit, unless the session already sets a limit.

    The setting is not restored, because a job's output is evaluated lazily after it returns. Results are unaffected.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, DEFAULT_SETTINGS[METHOD_LIMIT_SETTING])


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so later passes read the same rows without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def measured(df: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
    """Checkpoint a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    names = [f"figure_{index}" for index in range(len(aggregates))]
    checkpointed_df = materialize(
        df.observe(
            observation, *[expr.alias(name) for expr, name in zip(aggregates, names)]
        )
    )
    return checkpointed_df, [observation.get[name] for name in names]


def release_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection, since Spark only frees shuffle files once their plans are collected."""
    gc.collect()
    spark._jvm.System.gc()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work. Inputs with enough partitions are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool, so concurrent Spark jobs can use otherwise idle cores."""
    items = list(items)
    if min(max_workers, len(items)) <= 1:
        return [func(item) for item in items]
    shared_folder(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap func once per item, because each thread needs its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as coefficients or scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def log_shape(stage: str, df: DataFrame, row_count: int | None = None) -> None:
    """Log a stage's row and column counts. Pass ``row_count`` if it is known, to avoid triggering a count."""
    log.info(
        "%s: %d rows, %d columns",
        stage,
        df.count() if row_count is None else row_count,
        len(df.columns),
    )
