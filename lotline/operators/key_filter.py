"""Pre-filter rows before a shuffle join with a split-block Bloom filter (Putze, Sanders and Singler, 2007).

The filter is a table of blocks, built and probed with built-in functions. Each key hashes to one block and one bit in
each of its words. That takes about three bytes per key, versus fifty or more for the table itself, so the filter can
be broadcast even when the table is far too large. False positives are possible, but false negatives are not.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Caps the broadcast size at about 52 MB.
MAX_BLOCKS = 2**19

# Target and maximum load. The target gives about 0.1% false positives; above the maximum, most absent keys pass
# and the filter is not worth its cost.
KEYS_PER_BLOCK = (32, 160)

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for a null-safe join to ``table`` on ``keys``.

    ``rows`` is not shuffled. ``table`` is scanned twice, so it should be materialized.
    """
    key_hash = xxhash64(
        *[col(key).try_cast(table.schema[key].dataType) for key in keys]
    )
    (key_count,) = table.select(approx_count_distinct(key_hash)).first()
    target_load, max_load = KEYS_PER_BLOCK
    if key_count > MAX_BLOCKS * max_load:
        return rows, rows.limit(0)

    block_count = min(key_count // target_load + 1, MAX_BLOCKS)
    hash_cols = {
        "_block": pmod(key_hash, lit(block_count)),
        "_bits": xxhash64(key_hash),
    }
    one = lit(1).cast("bigint")
    word_aggs = [
        bit_or(call_function("shiftleft", one, _bit_index(word))).alias(word)
        for word in _WORD_COLUMNS
    ]
    blocks_df = table.withColumns(hash_cols).groupBy("_block").agg(*word_aggs)

    probed_df = rows.withColumns(hash_cols).join(broadcast(blocks_df), "_block", "left")
    might_match = reduce(
        operator.and_,
        [getbit(word, _bit_index(word)).eqNullSafe(1) for word in _WORD_COLUMNS],
    )
    return probed_df.filter(might_match).drop(
        *hash_cols, *_WORD_COLUMNS
    ), probed_df.filter(~might_match).drop(*hash_cols, *_WORD_COLUMNS)


def _bit_index(word: str) -> Column:
    """Return the key's bit position (0 to 63) in the given word of its block."""
    return shiftright("_bits", 6 * _WORD_COLUMNS.index(word)).bitwiseAND(63).cast("int")
