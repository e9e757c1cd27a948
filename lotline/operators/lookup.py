"""Lookup joins that add per-key statistics to rows, handling large lookup tables and skewed join keys."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lotline.operators.key_filter import split_by_bloom_filter
from lotline.session import measured
from lotline.sources.store import read_json, write_json

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Keys with more rows than this are salted across multiple tasks in a shuffle join.
ROWS_PER_TASK = 1_000_000

# After salting this many of the most frequent keys, no remaining key can hold more than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of scalars and flat arrays, with its estimated size. All joins are null-safe."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize the table and estimate its size in the same pass."""
        table, (size_bytes,) = measured(table, F.sum(estimate_row_bytes(table)))
        return cls(table, size_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def narrow(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop unmatched rows before a shuffle. Large tables use a Bloom filter, so some unmatched rows may remain."""
        if self.is_small:
            return _join(rows, broadcast(self.table), keys, "left_semi")
        candidates_df, _ = split_by_bloom_filter(rows, self.table, keys)
        return candidates_df

    def match(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner-join ``rows`` to the table. For a large table, only candidate matches are shuffled."""
        if self.is_small:
            return _join(rows, broadcast(self.table), keys, "inner")
        return salted_join(self.narrow(rows, keys), self.table, keys, how="inner")

    def exclude(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti-join ``rows`` against the table. For a large table, only candidate matches are shuffled."""
        if self.is_small:
            return _join(rows, broadcast(self.table), keys, "left_anti")
        candidates_df, unmatched_df = split_by_bloom_filter(rows, self.table, keys)
        return unmatched_df.union(
            salted_join(candidates_df, self.table, keys, how="left_anti")
        )

    def attach(
        self, rows: DataFrame, keys: Sequence[str], counted: DataFrame | None = None
    ) -> DataFrame:
        """Left-join ``rows`` to the table on ``keys``.

        When chaining lookups, pass the original DataFrame as ``counted`` so that hot keys are detected on it instead.
        """
        if self.is_small:
            return _join(rows, broadcast(self.table), keys)
        return salted_join(
            rows,
            self.table,
            keys,
            (rows if counted is None else counted).groupBy(*keys).count(),
        )


@dataclass(frozen=True)
class Lookups:
    """Multiple lookups materialized as one table, whose first column identifies the lookup kind."""

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def of(cls, table: DataFrame, kinds: Sequence[str]) -> "Lookups":
        """Materialize the table. Sizes are estimated per kind, so a large lookup does not slow down the others."""
        size_aggs = [
            F.sum(when(col(table.columns[0]) == kind, estimate_row_bytes(table)))
            for kind in kinds
        ]
        table, sizes = measured(table, *size_aggs)
        return cls(
            table, {kind: size or 0 for kind, size in zip(kinds, sizes, strict=True)}
        )

    def of_kind(self, kind: str, *columns: Column | str) -> Lookup:
        """Return the lookup for ``kind``, projected to the given columns."""
        return Lookup(
            self.table.filter(col(self.table.columns[0]) == kind).select(*columns),
            self.sizes[kind],
        )

    def save(self, folder: str) -> None:
        """Write the table and its size estimates to a new folder."""
        self.table.write.parquet(f"{folder}/table")
        write_json(self.table.sparkSession, f"{folder}/sizes.json", self.sizes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Lookups":
        """Load lookups written by ``save``."""
        return cls(
            spark.read.parquet(f"{folder}/table"),
            read_json(spark, f"{folder}/sizes.json"),
        )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    *,
    how: str = "left",
    rows_per_task: int | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Run a left, inner or anti shuffle join, salting hot keys and replicating their ``table`` rows once per salt.

    Pass ``counts``, with the row ``count`` per key, if already available. The salt is derived from the partition id,
    or from a hash of the ``spread_by`` column, for cases where even one partition's rows are too much for one task.
    """
    rows_per_task = rows_per_task or ROWS_PER_TASK
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_keys_df = (
        counts.filter(col("count") > rows_per_task)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_df = broadcast(
        hot_keys_df.select(*keys, ceil(col("count") / rows_per_task).alias("_copies"))
    )
    num_salts = coalesce("_copies", lit(1))
    salt_source = xxhash64(spread_by) if spread_by else spark_partition_id()
    salted_df = _join(rows, hot_keys_df, keys).withColumn(
        "_salt", pmod(salt_source, num_salts)
    )
    replicated_df = _join(table, hot_keys_df, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _join(
        salted_df, replicated_df.drop("_copies").hint("merge"), [*keys, "_salt"], how
    ).drop("_copies", "_salt")


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in bytes in a join hash table. Supports scalars and arrays of numbers or strings."""
    string_sizes = [
        f"octet_length(`{name}`)"
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        f"8L * array_size(`{name}`)"
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    ]
    # Each string in an array is padded to a multiple of eight bytes.
    string_array_sizes = [
        f"octet_length(array_join(`{name}`, space(4)))"
        for name, dtype in table.dtypes
        if dtype == "array<string>"
    ]
    variable_sizes = [
        f"coalesce({size}, 0)"
        for size in (*string_sizes, *array_sizes, *string_array_sizes)
    ]
    return expr(" + ".join([f"{8 * (len(table.columns) + 4)}L", *variable_sizes]))


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()],
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
