"""Distributed NumPy blocks of rows, and aggregation passes over them.

Models that Spark ML does not provide are trained the way Spark ML trains its own: send the current parameters to the
executors, compute fixed-size statistics per task, tree-reduce them and update the parameters. A fit takes hundreds
of such passes, so the blocks are cached in an RDD, which avoids query planning and conversion on every pass.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from operator import attrgetter
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from lotline.models.workers import disable_tcp_delays
from lotline.session import release_shuffles
from lotline.shipping import ship_package

# Target (min, max) rows per partition. Smaller ones are not worth the task overhead; larger ones hold up each pass.
PARTITION_SIZES = (4_000, 1_000_000)

# Number of partial results combined at each node of the tree reduction.
FAN_IN = 16

# Spark fetches task results over 1 MB in an extra round trip, which takes longer than compressing them.
MAX_UNCOMPRESSED_RESULT_BYTES = 1_000_000

# At most this many updates are recomputed after an executor is lost.
UPDATES_PER_CHECKPOINT = 10

# Blocks are already pickled. A serialised storage level would decompress and copy them again on every pass.
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def choose_num_partitions(rows: DataFrame, row_count: int) -> int:
    """Choose a partition count for iterative training on ``row_count`` rows."""
    min_rows, max_rows = PARTITION_SIZES
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        2, min(cores, math.ceil(row_count / min_rows)), math.ceil(row_count / max_rows)
    )


def apply_matrix_udf(
    func: Callable[[np.ndarray], pa.Array],
    columns: Sequence[str],
    return_type: str,
    null_as_zero: bool = False,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing each batch as a matrix of shape (n_columns, n_rows)."""
    ship_package(SparkSession.active())

    @arrow_udf(return_type)
    def apply(rows: pa.Array) -> pa.Array:
        return func(_to_matrix(rows, len(columns)))

    return apply(
        _as_array(
            columns, "coalesce(double(`{}`), 0)" if null_as_zero else "double(`{}`)"
        )
    )


def add(a: Any, b: Any) -> Any:
    """Add two statistics. Lists are added element-wise."""
    return (
        [add(x, y) for x, y in zip(a, b, strict=True)] if isinstance(a, list) else a + b
    )


class Blocks:
    """Distributed blocks of rows. Use as a context manager to cache them and allow updates."""

    def __init__(self, spark: SparkSession, rdd: RDD) -> None:
        self.spark = spark
        self.partitions = rdd.getNumPartitions()
        self._rdd = rdd
        self._updates = 0
        self._stateless = None

    @classmethod
    def of(
        cls, rows: DataFrame, preprocess: Callable[[np.ndarray], Any] = np.asarray
    ) -> Self:
        """Convert each Arrow batch to a matrix of shape (n_columns, n_rows). Null, NaN and infinite values raise.

        ``preprocess`` acts like ``map`` but runs before serialisation, which is cheaper if it shrinks the block.
        """
        num_columns = len(rows.columns)
        spark = rows.sparkSession
        ship_package(spark)

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "block": [
                            pickle.dumps(
                                preprocess(_to_matrix(batch[0], num_columns)),
                                protocol=5,
                            )
                        ]
                    }
                )

        def deserialize(pickled_rows: Iterator[Row]) -> Iterator:
            blocks = (pickle.loads(row.block) for row in pickled_rows)
            # Yield an empty block for an empty partition, so an aggregation has a result even with no rows.
            yield next(blocks, preprocess(np.zeros((num_columns, 0))))
            yield from blocks

        rdd = (
            rows.select(_as_array(rows.columns).alias("cells"))
            .mapInArrow(serialize, "block binary")
            .rdd
        )
        if not rdd.getNumPartitions():
            rdd = spark.sparkContext.parallelize([], 1)
        return cls(spark, rdd.mapPartitions(deserialize))

    def cached(self) -> Self:
        """Eagerly cache the blocks. They stay cached for as long as they are referenced."""
        self.__enter__()._rdd.count()
        return self

    def __enter__(self) -> Self:
        # Checkpoint so that later tasks do not carry the upstream query plan and executor loss does not rerun it.
        self._rdd.persist(STORAGE_LEVEL)
        if self._stateless is None:
            self._rdd.checkpoint()
        return self

    def __exit__(self, *_: object) -> None:
        self._rdd.unpersist()

    @contextmanager
    def kept(self) -> Iterator[Self]:
        """Cache the blocks for a few passes. They derive from cached blocks, so checkpointing is not worthwhile."""
        self._rdd.persist(STORAGE_LEVEL)
        try:
            yield self
        finally:
            self._rdd.unpersist()

    def map(self, transform: Callable[[Any], Any]) -> "Blocks":
        """Return new blocks by applying ``transform`` to each block."""
        return Blocks(self.spark, self._rdd.map(transform))

    def with_state(
        self,
        start: Callable[[Any], Any],
        project: Callable[[Any], Any] = lambda block: block,
    ) -> "Blocks":
        """Project each block and set its ``state`` from the full block. Updates change and checkpoint only the state.

        The blocks must derive from cached blocks, so that they can be recomputed in the same order.
        """
        stateful = self.map(lambda block: project(block)._replace(state=start(block)))
        stateful._stateless = self._rdd.map(project)
        return stateful

    def regrouped(self, regroup: Callable[[Iterable], Iterable]) -> "Blocks":
        """Return new blocks by applying ``regroup`` to each partition's blocks."""
        return Blocks(
            self.spark,
            self._rdd.mapPartitionsWithIndex(partial(_regroup_partition, regroup)),
        )

    def merged(self, merge: Callable[[Iterable], Any]) -> "Blocks":
        """Merge each partition's blocks into a single block."""
        return self.regrouped(partial(_merge_blocks, merge))

    def paired(self, other: "Blocks", num_partitions: int) -> "Blocks":
        """Return the Cartesian product with ``other``, which is coalesced to ``num_partitions``. Cache both first."""
        return Blocks(
            self.spark, self._rdd.cartesian(other._rdd.coalesce(num_partitions))
        )

    def exchanged(
        self,
        mapper: Callable[[Any], Iterable[tuple[int, Any]]],
        num_partitions: int,
        reducer: Callable[[int, Iterable], Iterable],
    ) -> "Blocks":
        """Shuffle the blocks: ``mapper`` emits (partition id, part) pairs; ``reducer`` builds a partition's blocks."""
        parts = (
            self._rdd.flatMap(mapper)
            .partitionBy(num_partitions, partitionFunc=int)
            .values()
        )
        return Blocks(self.spark, parts.mapPartitionsWithIndex(reducer))

    def append_to(self, path: str, schema: str) -> None:
        """Append each block as a row to a Parquet table, then clean up the upstream shuffle files."""
        self.spark.createDataFrame(self._rdd, schema, verifySchema=False).write.mode(
            "append"
        ).parquet(path)
        self._rdd.cleanShuffleDependencies(blocking=True)

    def total(
        self, statistics: Callable[[Any], Any], combine: Callable[[Any, Any], Any] = add
    ) -> Any:
        """Compute ``statistics`` for each block and reduce them with ``combine``, in a single pass."""
        totals = self._rdd.mapPartitionsWithIndex(
            partial(_aggregate_partition, statistics, combine)
        )
        if self.partitions <= FAN_IN:
            return reduce(combine, map(_decompress, totals.map(_compress).collect()))
        return totals.treeReduce(combine, math.ceil(math.log(self.partitions, FAN_IN)))

    def update(
        self, transform: Callable[[Any], Any], statistics: Callable[[Any], Any]
    ) -> Any:
        """Replace each block with ``transform(block)`` and sum ``statistics`` over the new blocks, in a single pass."""
        previous = self._rdd
        updated = self._rdd.map(transform)
        self._updates += 1
        should_checkpoint = self._updates % UPDATES_PER_CHECKPOINT == 0
        if should_checkpoint and self._stateless is not None:
            updated = self._with_stored_states(updated)
        elif should_checkpoint:
            updated.checkpoint()
        self._rdd = updated.persist(STORAGE_LEVEL)
        try:
            return self.total(statistics)
        finally:
            previous.unpersist()
            if should_checkpoint:
                self._rdd = _detach_lineage(self._rdd)
                del previous, updated
                release_shuffles(self.spark)

    def _with_stored_states(self, updated: RDD) -> RDD:
        states = _one_by_one(updated.map(attrgetter("state"))).persist(STORAGE_LEVEL)
        states.checkpoint()
        states.count()
        pairs = _one_by_one(self._stateless).zip(_detach_lineage(states.unpersist()))
        return pairs.map(lambda pair: pair[0]._replace(state=pair[1]))


def _detach_lineage(rdd: RDD) -> RDD:
    """Rewrap the RDD without references to its ancestors, so that Spark can clean up their checkpoints."""
    return RDD(rdd._jrdd, rdd.context, rdd._jrdd_deserializer)


def _one_by_one(rdd: RDD) -> RDD:
    """Reserialise with a batch size of 1, since ``zip`` would otherwise batch 100 blocks at a time."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def _aggregate_partition(
    statistics: Callable, combine: Callable, _: int, blocks: Iterator
) -> list:
    return [reduce(combine, map(statistics, _iter_blocks(blocks)))]


class _CompressedArray(NamedTuple):
    content: bytes
    shape: tuple[int, ...]
    dtype: np.dtype


def _compress(total: Any) -> Any:
    if (
        not isinstance(total, np.ndarray)
        or total.nbytes <= MAX_UNCOMPRESSED_RESULT_BYTES
        or total.dtype.hasobject
    ):
        return total
    return _CompressedArray(
        pa.compress(total.ravel().view(np.uint8), "zstd", asbytes=True),
        total.shape,
        total.dtype,
    )


def _decompress(total: Any) -> Any:
    if not isinstance(total, _CompressedArray):
        return total
    buffer = pa.decompress(
        total.content, math.prod(total.shape) * total.dtype.itemsize, "zstd"
    )
    return np.frombuffer(buffer, total.dtype).reshape(total.shape)


def _regroup_partition(regroup: Callable, _: int, blocks: Iterator) -> Iterable:
    return regroup(_iter_blocks(blocks))


def _merge_blocks(merge: Callable, blocks: Iterator) -> list:
    return [merge(blocks)]


def _iter_blocks(blocks: Iterable) -> Iterator:
    disable_tcp_delays()
    for block in blocks:
        disable_tcp_delays()
        yield block


def _as_array(columns: Sequence[str], template: str = "double(`{}`)") -> Column:
    """Pack the columns into one array, which Spark converts to Arrow twice as fast as many separate columns."""
    return expr(f"array({', '.join(map(template.format, columns))})")


def _to_matrix(rows: pa.Array, num_columns: int) -> np.ndarray:
    matrix = (
        rows.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(rows), num_columns)
        .T.copy()
    )
    if not (is_finite := np.isfinite(matrix).all(axis=1)).all():
        raise ValueError(
            f"features and labels must be finite, but columns {np.flatnonzero(~is_finite).tolist()} are not"
        )
    return matrix
