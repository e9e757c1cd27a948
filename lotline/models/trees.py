"""Regression tree over binned features, with its hyperparameters and deterministic row and feature sampling."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from lotline.models.base import Block, mean_from_sums
from lotline.models.binning import NUM_BINS
from lotline.models.bundles import Bundled
from lotline.models.sieves import Sieve

# The top levels have so few nodes that evaluating every split for every row is faster than per-row traversal.
TOP_LEVELS = 6
TOP_LEVELS_IF_BUNDLED = 3

# Up to this many leaves, bitmask lookup is faster than tree traversal for bundled features.
LEAF_FILTER_THRESHOLD = 256

NODE_ARRAYS = ("feature", "cut", "left", "value", "gain")

# Each row hashes to one bucket per tree. Its bootstrap count is the number of Poisson(1) CDF thresholds it reaches.
_NUM_HASH_BUCKETS = 2**16
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]) * _NUM_HASH_BUCKETS
).astype(np.uint32)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for trees on ``width`` features. Without ``max_depth``, only leaf size limits growth.

    Each split considers a ``feature_share`` fraction of the features, sampled per tree or per split. Every bin edge of
    those features is a candidate threshold, or with ``random_cuts``, one random valid edge per feature.
    """

    width: int
    max_depth: int | None
    min_leaf_rows: int = 1
    weighted: bool = False
    row_share: float = 1.0
    bootstrap: bool = False
    feature_share: float = 1.0
    draw_per_split: bool = False
    random_cuts: bool = False
    l1: float = 0.0
    l2: float = 0.0

    @property
    def feature_count(self) -> int:
        """Number of candidate features per split."""
        return max(1, int(self.feature_share * self.width))

    @property
    def counts_rows(self) -> bool:
        """Whether row counts are tracked alongside weights. Weight alone is enough to tell if a leaf is non-empty."""
        return (self.weighted or self.bootstrap) and (
            self.min_leaf_rows > 1 or self.draw_per_split
        )

    def drawn_features(self, node_keys: np.ndarray) -> np.ndarray:
        """Sample candidate features, returning one sorted row of feature indices per node key."""
        if self.feature_count == self.width:
            return np.broadcast_to(np.arange(self.width), (len(node_keys), self.width))
        return np.sort(
            np.argsort(draw_random_bits(node_keys, self.width, first=2))[
                :, : self.feature_count
            ]
        )

    def is_drawn(self, block: Block, fold: int, salt: int) -> np.ndarray:
        """Return a mask of the rows sampled for a tree. Sampling hashes row keys, so task retries are deterministic."""
        min_bucket = (
            _POISSON_THRESHOLDS[0]
            if self.bootstrap
            else round((1 - self.row_share) * _NUM_HASH_BUCKETS)
        )
        train_mask = block.fitted_without(fold)
        return (
            train_mask & (_hash_buckets(block.lot, salt) >= min_bucket)
            if min_bucket
            else train_mask
        )

    def amounts(
        self, hashes: np.ndarray, row_stats: np.ndarray, salt: int
    ) -> list[np.ndarray]:
        """Return each sampled row's contribution to its node's statistics.

        A row contributes its ``row_stats`` (target and weight) times its sample count, and 1 if row counts are tracked.
        Target and weight are packed into a complex number so that one addition accumulates both.
        """
        packed = np.empty(row_stats.shape[1], complex)
        active = row_stats[1] > 0
        counts = (
            (_hash_buckets(hashes, salt) >= _POISSON_THRESHOLDS[:, None]).sum(axis=0)
            * active
            if self.bootstrap
            else active
        )
        np.multiply(row_stats[0], counts, out=packed.real)
        np.multiply(row_stats[1], counts, out=packed.imag)
        return [packed, active.astype(float)] if self.counts_rows else [packed]

    def shrunk(self, target_sum: np.ndarray) -> np.ndarray:
        """Apply L1 soft-thresholding to a leaf's target sum."""
        return (
            target_sum - np.clip(target_sum, -self.l1, self.l1)
            if self.l1
            else target_sum
        )

    def leaf_value(self, target_sum: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Return the regularised mean of a leaf's targets."""
        return mean_from_sums(self.shrunk(target_sum), weight + self.l2)


def draw_random_bits(node_keys: np.ndarray, count: int, first: int = 0) -> np.ndarray:
    """Generate a row of random 64-bit integers per node key. A stream's first two values are the child node keys.

    A node's random values therefore depend only on its path, not on when or where it is grown.
    """
    state = (
        node_keys[:, None]
        + np.arange(first + 1, first + count + 1, dtype=np.uint64) * _GOLDEN
    )
    state = (state ^ (state >> 30)) * _FIRST
    state = (state ^ (state >> 27)) * _SECOND
    return state ^ (state >> 31)


def _hash_buckets(key_hashes: np.ndarray, salt: int) -> np.ndarray:
    return (key_hashes * np.uint32(salt)) // _NUM_HASH_BUCKETS


class Seed(NamedTuple):
    """A tree's held-out fold and the odd salt that determines its random sampling."""

    fold: int
    salt: int

    @classmethod
    def of(cls, fold: int, seed: int, tree_idx: int) -> "Seed":
        """Derive a tree's seed from the model seed and ``tree_idx``."""
        return cls(
            fold, int(np.random.SeedSequence([seed, tree_idx]).generate_state(1)[0]) | 1
        )


@dataclass(frozen=True)
class Tree:
    """Tree stored as arrays indexed by node. A row goes to ``left``, or to ``left + 1`` if its bin exceeds ``cut``.

    A leaf is its own left child and has a threshold that no bin exceeds.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: int

    @classmethod
    def roots(cls, count: int) -> "Tree":
        """Create ``count`` unsplit root nodes."""
        return cls(*_leaf_arrays(0, np.zeros(count)), depth=0)

    def branched(
        self,
        leaves: np.ndarray,
        feature: np.ndarray,
        cut: np.ndarray,
        gain: np.ndarray,
        child_values: np.ndarray,
    ) -> "Tree":
        """Return a copy with the given leaves split. ``child_values`` has one (left, right) row per split."""
        old_arrays = self.feature, self.cut, self.left, self.value, self.gain
        new_arrays = _leaf_arrays(len(self.left), child_values.ravel())
        tree = Tree(
            *map(np.concatenate, zip(old_arrays, new_arrays, strict=True)),
            self.depth + bool(len(leaves)),
        )
        tree.feature[leaves], tree.cut[leaves], tree.gain[leaves] = feature, cut, gain
        tree.left[leaves] = len(self.left) + 2 * np.arange(len(leaves))
        return tree

    def grafted(self, subtrees: Mapping[int, "Tree"]) -> "Tree":
        """Return a copy with leaves replaced by ``subtrees``, which is keyed by leaf node index."""
        trees = [self, *subtrees.values()]
        sizes = [len(tree.left) for tree in trees]
        offsets = np.cumsum(sizes) - sizes
        arrays = {
            name: np.concatenate([getattr(tree, name) for tree in trees])
            for name in NODE_ARRAYS
        }
        arrays["left"] += offsets.repeat(sizes)
        for array in arrays.values():
            array[list(subtrees)] = array[offsets[1:]]
        # The original subtree roots are now unreachable; zero their gain to avoid double counting.
        arrays["gain"][offsets[1:]] = 0
        return Tree(
            **arrays,
            depth=self.depth
            + max((subtree.depth for subtree in subtrees.values()), default=0),
        )

    def part(self, nodes: np.ndarray) -> "Tree":
        """Extract the subtree formed by ``nodes``, which must be in ascending order."""
        left = np.searchsorted(nodes, self.left[nodes])
        return Tree(
            self.feature[nodes],
            self.cut[nodes],
            left,
            self.value[nodes],
            self.gain[nodes],
            self.depth,
        )

    def step(
        self, bins: np.ndarray | Bundled, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Advance the given rows one level from their current nodes. ``bins`` has shape (features, rows)."""
        row_bins = _gather_bins(bins, self.feature.take(nodes), rows)
        return self.left.take(nodes) + (row_bins > self.cut.take(nodes))

    def leaves(self, bins: np.ndarray | Bundled, root: int = 0) -> np.ndarray:
        """Return each row's leaf node. ``bins`` has shape (features, rows)."""
        top_levels = TOP_LEVELS_IF_BUNDLED if isinstance(bins, Bundled) else TOP_LEVELS
        node_by_row = self._descend_top(bins, root, top_levels)
        rows = np.arange(len(node_by_row))
        nodes = node_by_row
        for level in range(top_levels, self.depth):
            if level > TOP_LEVELS and level % 3 == 2:
                node_by_row[rows] = nodes
                active = np.flatnonzero(self.cut.take(nodes) < NUM_BINS)
                rows = rows.take(active)
                nodes = nodes.take(active)
            nodes = self.step(bins, rows, nodes)
        if len(rows) == len(node_by_row):
            return nodes
        node_by_row[rows] = nodes
        return node_by_row

    def places(self, bins: Bundled, leaves: np.ndarray, root: int = 0) -> np.ndarray:
        """Return the position of each row's leaf in ``leaves``, a subset of the leaves under ``root``.

        Rows that reach any other leaf get an out-of-range position.
        """
        if len(leaves) > LEAF_FILTER_THRESHOLD:
            position_by_node = np.full(len(self.left), len(leaves))
            position_by_node[leaves] = np.arange(len(leaves))
            return position_by_node.take(self.leaves(bins, root))
        if (cache_key := (bins.coding, root, leaves.tobytes())) not in self._sieves:
            self._sieves[cache_key] = Sieve.of(
                self.feature, self.cut, self.left, root, leaves, bins
            )
        return self._sieves[cache_key].places(bins)

    def predict(self, bins: np.ndarray | Bundled) -> np.ndarray:
        """Return the leaf value for each row."""
        if isinstance(bins, Bundled):
            leaves = np.flatnonzero(self.cut == NUM_BINS)
            return self.value.take(leaves).take(self.places(bins, leaves))
        return self.value.take(self.leaves(bins))

    def predict_each(
        self, bins: np.ndarray, feature_idx: int, grid_bins: np.ndarray
    ) -> np.ndarray:
        """Predict with one feature set to each of ``grid_bins``, returning shape (grid bins, rows).

        Every row must already hold one of those bins for the feature. Only rows that reach a split between the grid
        bins traverse the tree more than once.
        """
        in_range = (
            (self.feature == feature_idx)
            & (self.cut >= grid_bins.min())
            & (self.cut < grid_bins.max())
        )
        cut = np.where(in_range, NUM_BINS, self.cut)
        left = np.where(in_range, np.arange(len(in_range)), self.left)
        nodes = replace(self, cut=cut, left=left).leaves(bins)
        preds = np.tile(self.value.take(nodes), (len(grid_bins), 1))
        affected = np.flatnonzero(in_range.take(nodes))
        if len(affected):
            affected_bins = bins.take(affected, axis=1)
            for bin_preds, grid_bin in zip(preds, grid_bins, strict=True):
                affected_bins[feature_idx] = grid_bin
                bin_preds[affected] = self.predict(affected_bins)
        return preds

    @cached_property
    def _sieves(self) -> dict[tuple, Sieve]:
        """Cache of leaf bitmask lookups, each reused across all blocks of a partition."""
        return {}

    def _descend_top(
        self, bins: np.ndarray | Bundled, root: int, top_levels: int
    ) -> np.ndarray:
        """Return each row's node after the top levels. Working bottom-up, each node selects one child's result."""
        levels = [np.array([root])]
        for _ in range(min(self.depth, top_levels)):
            left = self.left[levels[-1]]
            levels.append(
                np.concatenate([left, left + (self.cut[levels[-1]] < NUM_BINS)])
            )
        frontier = levels.pop()
        positions = np.arange(len(frontier), dtype=np.uint8)[:, None]
        for nodes in reversed(levels):
            goes_right = (bins[self.feature[nodes]] > self.cut[nodes, None]).view(
                np.uint8
            )
            if_left = positions[: len(nodes)]
            if_right = positions[len(nodes) :]
            positions = if_left + goes_right * (if_right - if_left)
        return frontier.take(positions[0]) if levels else frontier.repeat(bins.shape[1])


def _gather_bins(
    bins: np.ndarray | Bundled, features: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    if isinstance(bins, Bundled):
        return bins.cells(features, rows)
    if bins.flags.f_contiguous:
        return bins.T.ravel().take(rows * len(bins) + features)
    return bins.ravel().take(features * bins.shape[1] + rows)


def _leaf_arrays(first: int, values: np.ndarray) -> tuple[np.ndarray, ...]:
    count = len(values)
    return (
        np.zeros(count, int),
        np.full(count, NUM_BINS, np.uint8),
        first + np.arange(count),
        values,
        np.zeros(count),
    )
