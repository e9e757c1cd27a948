"""Discretise features into one-byte quantile bins for tree models."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from lotline.models.base import HOLDOUT, Block, Examples
from lotline.models.blocks import Blocks, choose_num_partitions
from lotline.models.bundles import Bundled

NUM_BINS = 32

# Number of evenly spaced quantiles used as candidate bin edges.
NUM_QUANTILES = 16 * NUM_BINS

# Partitions are split into blocks of at most this many rows, so that a block fits in the CPU cache.
ROWS_PER_BLOCK = 2**16

# Bits of each order statistic resolved per radix selection pass.
_BITS_PER_PASS = 2

_SIGN_BIT = np.uint32(2**31)


@dataclass(frozen=True)
class Bins:
    """Ascending float32 bin edges for each feature. A value equal to an edge falls in the lower bin."""

    edges: list[np.ndarray]

    @classmethod
    def fit(cls, examples: Examples) -> "Bins":
        """Compute bin edges from all training rows. Labels are not used, so all folds can share the edges."""
        values = examples.blocks(
            lambda block: block.compact().features.compress(
                block.fold != HOLDOUT, axis=1
            )
        )
        return cls(
            [
                _select_bin_edges(quantiles)
                for quantiles in order_statistics(
                    values, (np.arange(NUM_QUANTILES) + 0.5) / NUM_QUANTILES
                )
            ]
        )

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return the bin indices for a matrix of shape (n_features, n_rows)."""
        return np.array(
            [self.of_feature(index, values) for index, values in enumerate(features)]
        )

    def of_feature(self, index: int, values: np.ndarray) -> np.ndarray:
        """Return the bin indices for one feature."""
        return (values.astype(np.float32) > self.edges[index][:, None]).sum(
            axis=0, dtype=np.uint8
        )


def get_binned_examples(examples: Examples) -> tuple[Bins, Blocks]:
    """Return the bins and binned blocks shared by all tree models. A partition's blocks share feature bundles."""
    return examples.once(_bin_examples)


def concat_blocks(parts: Sequence[Block]) -> Block:
    """Concatenate binned blocks from the same partition, preserving their state."""
    first, *rest = parts
    if not rest:
        return first
    merged = Block.concatenate(
        part._replace(features=part.features.codes) for part in parts
    )
    state = first.state and {
        fold: np.concatenate([part.state[fold] for part in parts])
        for fold in first.state
    }
    return merged._replace(
        features=replace(first.features, codes=merged.features), state=state
    )


def order_statistics(blocks: Blocks, probabilities: Sequence[float]) -> np.ndarray:
    """Compute each column's quantiles at ``probabilities``, over blocks of shape (n_columns, n_rows).

    Results are exact in float32 and therefore independent of partitioning. Radix selection resolves the most
    significant bits first, by counting the values below each candidate prefix. An empty column yields 0.
    """
    with blocks.map(
        lambda block: [_run_boundaries(_to_sort_keys(values)) for values in block]
    ) as keys:
        counts = keys.total(
            lambda block: np.array([offsets[-1] for _, offsets in block], np.int64)
        )
        ranks = np.outer(counts, probabilities).astype(np.int64)
        prefixes = np.zeros(ranks.shape, np.uint32)
        for shift in reversed(range(0, 32, _BITS_PER_PASS) if counts.any() else ()):
            counts_below = keys.total(partial(_counts_below, prefixes, shift))
            prefixes = prefixes + (
                (counts_below <= ranks[..., None]).sum(axis=-1, dtype=np.uint32)
                << shift
            )
    values = np.where(prefixes >= _SIGN_BIT, prefixes ^ _SIGN_BIT, ~prefixes).view(
        np.float32
    )
    return np.where(counts[:, None] > 0, values, 0)


def _bin_examples(examples: Examples) -> tuple[Bins, Blocks]:
    bins = Bins.fit(examples)
    num_partitions = choose_num_partitions(examples.rows, examples.rows.count())

    def split_by_partition(block: Block) -> Iterator[tuple[int, Block]]:
        partition_ids = block.lot % num_partitions
        return (
            (i, block.at(np.flatnonzero(partition_ids == i)))
            for i in range(num_partitions)
        )

    blocks = examples.blocks(
        lambda block: block._replace(features=bins.of(block.features))
    )
    return (
        bins,
        blocks.exchanged(
            split_by_partition, num_partitions, _bundle_partition
        ).cached(),
    )


def _bundle_partition(_: int, parts: Iterable[Block]) -> Iterator[Block]:
    """Bundle a partition's features and split it into blocks, sorting rows so shuffle order has no effect."""
    merged = Block.concatenate(parts)
    merged = merged.at(np.lexsort((merged.label, merged.lot)))
    merged, indices = merged._replace(features=Bundled.of(merged.features)), np.arange(
        len(merged.label)
    )
    return map(merged.at, np.array_split(indices, len(indices) // ROWS_PER_BLOCK + 1))


def _run_boundaries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their start offsets, with the total count as the final offset."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    return distinct_keys, np.append(0, counts.cumsum()).astype(
        np.min_scalar_type(len(keys))
    )


def _to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Encode floats as order-preserving unsigned integers."""
    bits = (values.astype(np.float32) + 0).view(np.uint32)
    return np.where(bits >= _SIGN_BIT, ~bits, bits | _SIGN_BIT)


def _counts_below(
    settled: np.ndarray, shift: int, block: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    candidates = settled[..., None] + (
        np.arange(1, 2**_BITS_PER_PASS, dtype=np.uint32) << shift
    )
    counts = [
        offsets.take(np.searchsorted(keys, prefixes))
        for (keys, offsets), prefixes in zip(block, candidates, strict=True)
    ]
    return np.array(counts, np.int64)


def _select_bin_edges(quantiles: np.ndarray) -> np.ndarray:
    """Select the finest evenly spaced quantiles that fit in ``NUM_BINS``. Deduplicating frees bins for other values."""
    candidates = (
        np.unique(quantiles[step - 1 : -1 : step])
        for step in range(1, NUM_QUANTILES // NUM_BINS + 1)
    )
    return next(edges for edges in candidates if len(edges) < NUM_BINS)
