"""Hash sharding with fixed virtual slots.

A record's id always hashes to the same one of thousands of slots. A small versioned map assigns each slot to a shard.
Shards are balanced by the measured byte size of their slots and rebalanced by updating the map, so only records in
reassigned slots need to be rewritten. Only per-slot totals are collected to the driver.

A record's size is the UTF-8 byte length of its text plus one, so null or empty text has size 1. Duplicate texts are
distributed by id. Rows with the same id share a slot, and rows with a null id are hashed by text.
"""

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from lotline.llm.commits import CommitLog

SLOTS = 4096


def record_size() -> Column:
    """Return the number of bytes a row contributes to its shard."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def virtual_slot(slots: int) -> Column:
    """Hash a row to its zero-based slot."""
    key = coalesce(col("doc_id").cast("string"), col("text"))
    return pmod(xxhash64(key), lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotLoads:
    """Byte size and row count of each slot."""

    sizes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, slots: int = SLOTS) -> "SlotLoads":
        """Compute the load of every slot in a single aggregation."""
        slot_stats = (
            docs.groupBy(virtual_slot(slots))
            .agg(F.sum(record_size()), F.count("*"))
            .toArrow()
        )
        slot_ids, *metrics = (column.to_numpy() for column in slot_stats.columns)
        loads = np.zeros((2, slots), np.int64)
        loads[:, slot_ids] = metrics
        return cls(*loads)


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from slots to shards."""

    version: int
    shards: int
    owners: Sequence[int]

    @classmethod
    def balanced(cls, loads: SlotLoads, shards: int) -> "SlotMap":
        """Build the initial map by greedily assigning slots, largest first, to the least-loaded shard."""
        if not 0 < shards <= len(loads.sizes):
            raise ValueError(
                f"shards must be from 1 to the number of slots, not {shards}"
            )
        owners = [0] * len(loads.sizes)
        shard_heap = [(0, shard) for shard in range(shards)]
        order = np.argsort(-loads.sizes, kind="stable").tolist()
        for rank, slot in enumerate(order):
            if loads.sizes[slot]:
                size, owners[slot] = shard_heap[0]
                heapq.heapreplace(
                    shard_heap, (size + int(loads.sizes[slot]), owners[slot])
                )
            else:
                owners[slot] = rank % shards
        return cls(1, shards, owners)

    def rebalanced(
        self, loads: SlotLoads, shards: int, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return the next version, rebalanced for new loads or a new shard count, or ``self`` if nothing changes.

        Slots move from the most-loaded shard with a movable slot to the least-loaded shard, until shard sizes differ
        by at most ``tolerance`` times their mean or no single move improves the balance.
        """
        if len(loads.sizes) != len(self.owners) or not 0 < shards <= len(self.owners):
            raise ValueError(
                f"this map has {len(self.owners)} slots, and needs from 1 to as many shards"
            )
        sizes, owners = loads.sizes, np.array(self.owners)
        totals = np.bincount(owners, sizes, shards)[:shards]
        for slot in sorted(
            np.flatnonzero(owners >= shards), key=lambda slot_id: -sizes[slot_id]
        ):
            owners[slot] = totals.argmin() if sizes[slot] else slot % shards
            totals[owners[slot]] += sizes[slot]

        mean = totals.mean()
        while True:
            target = totals.argmin()
            gaps = totals[owners] - totals[target]
            movable = np.flatnonzero(
                (gaps > tolerance * mean) & (sizes > 0) & (sizes < gaps)
            )
            if not len(movable):
                break
            source = owners[movable[gaps[movable].argmax()]]
            movable = movable[owners[movable] == source]
            slot = movable[
                np.abs(
                    sizes[movable] - min(totals[source] - mean, mean - totals[target])
                ).argmin()
            ]
            owners[slot] = target
            totals[[source, target]] += (-sizes[slot], sizes[slot])
        unchanged = shards == self.shards and np.array_equal(owners, self.owners)
        return self if unchanged else SlotMap(self.version + 1, shards, owners.tolist())

    def shard(self) -> Column:
        """Return the shard id for each row."""
        return _table(self.owners, "int")[virtual_slot(len(self.owners))]

    def assign(
        self, docs: DataFrame, loads: SlotLoads, *extra_columns: Column
    ) -> DataFrame:
        """Return ``doc_id``, ``size``, ``virtual_slot``, ``shard``, any extra columns and ``position`` for each row.

        Positions are zero-based and contiguous within each shard, ordered by slot and then id. Rows are numbered per
        slot and offset using ``loads``, so no task sorts a whole shard. ``loads`` must be computed from the same rows.
        """
        offsets, shard_counts = [], [0] * self.shards
        for shard, count in zip(self.owners, loads.rows.tolist(), strict=True):
            offsets.append(shard_counts[shard])
            shard_counts[shard] += count
        slot = virtual_slot(len(self.owners)).alias("virtual_slot")
        df = docs.select(
            "doc_id",
            record_size().alias("size"),
            slot,
            self.shard().alias("shard"),
            *extra_columns,
        )
        row_number = F.row_number().over(
            Window.partitionBy("virtual_slot").orderBy(*df.columns)
        )
        return df.withColumn(
            "position", _table(offsets, "bigint")[col("virtual_slot")] + row_number - 1
        )

    def moved_since(self, previous: "SlotMap", docs: DataFrame) -> DataFrame:
        """Return the rows whose shard has changed since a previous map. Only these need to move in a rebalance."""
        return docs.filter(self.shard() != previous.shard())

    def write(self, docs: DataFrame, path: str) -> None:
        """Write Parquet to a new directory, partitioned by shard. Any existing ``shard`` column is replaced."""
        docs.withColumn("shard", self.shard()).hint(
            "rebalance", "shard"
        ).write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class SlotMapStore:
    """Stores every version of a slot map in a directory."""

    spark: SparkSession
    folder: str

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version (the latest by default), or return ``None`` if no map has been stored."""
        log = CommitLog(self.spark, self.folder)
        version = version or log.latest()
        return SlotMap(**log.read(version)) if version else None

    def update(self, loads: SlotLoads, shards: int, tolerance: float = 0.01) -> SlotMap:
        """Create or rebalance the map for these loads and return it. Any change is committed as a new version."""
        current = self.load()
        updated = (
            current.rebalanced(loads, shards, tolerance)
            if current
            else SlotMap.balanced(loads, shards)
        )
        if updated is not current:
            CommitLog(self.spark, self.folder).write(updated.version, asdict(updated))
        return updated


def _table(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal. Passing it as JSON takes one JVM call instead of one per element."""
    return from_json(lit(str(list(values))), f"array<{element_type}>")
