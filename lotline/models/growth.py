"""Regression trees grown level by level from distributed histograms (Panda et al., "PLANET", 2009).

In each pass, every task sums its rows' targets and weights by node, feature and bin. The partial sums are aggregated
across the cluster to find each node's best split. Rows are never shuffled, so a node that holds most of the rows
causes no task skew. Values are quantized so that their sums are exact, making trees independent of partitioning.

Histograms are arrays indexed by statistic, feature, leaf and bin. The statistics are the sum of weighted targets, the
sum of weights and, where the weight cannot serve as one, the row count.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np

from lotline.models.base import Block
from lotline.models.binning import NUM_BINS, ROWS_PER_BLOCK, concat_blocks
from lotline.models.blocks import Blocks
from lotline.models.bundles import Bundled
from lotline.models.trees import Seed, Tree, TreeParams, draw_random_bits

# Maximum number of histogram cells computed per pass. A wider level takes several passes.
CELLS_PER_PASS = 2**20

# Approximate batch sizes for accumulating values and comparing cells within a task, chosen to fit in the CPU cache.
VALUES_AT_ONCE = 2**14
CELLS_AT_ONCE = 2**15

# Number of levels after which a branch's rows are sorted by node again, so that reads stay contiguous.
LEVELS_PER_REORDER = 4

# Relative differences below this threshold are treated as rounding error.
NOISE_TOLERANCE = 1e-9

TARGET, WEIGHT, ROWS = 0, 1, -1

# Returns a block's weighted targets and weights, as from ``quantize_for_exact_sum``, with the given fold held out.
TargetFn = Callable[[Block, int], np.ndarray]

# Returns the histograms of the given leaves, taking one row of feature indices per leaf.
MeasureFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def quantize_for_exact_sum(
    targets: np.ndarray, weights: np.ndarray, max_target: float, total_weight: float
) -> np.ndarray:
    """Return weighted targets and weights, rounding off the low bits that a sum over all training rows would lose."""
    sum_bounds = np.array([[max_target * total_weight], [total_weight]])
    rounding_offsets = np.ldexp(12.0, np.frexp(sum_bounds)[1])
    return np.array([targets * weights, weights]) + rounding_offsets - rounding_offsets


def grow(
    blocks: Blocks,
    rules: TreeParams,
    aim: TargetFn,
    seeds: Sequence[Seed],
    pause_at_rows: int = 0,
    roots: "Roots | None" = None,
) -> "Grove":
    """Grow one tree per seed on binned blocks, sharing passes over the data. Each leaf predicts its mean target.

    ``roots`` optionally provides precomputed histograms for the first level.
    """
    grove = Grove(
        rules,
        np.array([seed.salt for seed in seeds], np.uint64),
        pause_at_rows=pause_at_rows,
    )
    histogram_fn = partial(_measure, blocks, aim, seeds, grove)
    if roots is not None:
        grove.split(lambda leaves, _: np.take(roots, leaves, axis=2), CELLS_PER_PASS)
        if roots.sides_kept and len(grove.measured):
            grove.split(partial(roots.child, grove.nodes, histogram_fn), CELLS_PER_PASS)
    while len(grove.measured):
        grove.split(histogram_fn, CELLS_PER_PASS)
    return grove


def root_histograms(
    blocks: Blocks, rules: TreeParams, aim: TargetFn, seeds: Sequence[Seed]
) -> np.ndarray:
    """Compute the root histograms, as in the first pass of ``grow``."""
    grove = Grove(rules, np.array([seed.salt for seed in seeds], np.uint64))
    return _measure(
        blocks, aim, seeds, grove, grove.measured, rules.drawn_features(grove.keys)
    )


def sparse_target_histograms(
    blocks: Blocks, aim: TargetFn, fold: int, sides: Sequence["Side"]
) -> np.ndarray:
    """Compute the target histograms of one root, followed by those of ``sides``, for targets that are nearly all 0."""
    return _total(
        blocks,
        partial(
            _block_target_histograms, aim, fold, [Side(0, NUM_BINS, False), *sides]
        ),
    )


def grow_in_memory(
    bins: np.ndarray,
    rows: np.ndarray,
    amounts: Sequence[np.ndarray],
    rules: TreeParams,
    key: int,
    depth: int,
) -> Tree:
    """Grow a node's subtree locally from all its rows, matching what ``grow`` produces for the same key and depth."""
    # When every split considers all features, a node's histogram is its parent's minus its sibling's.
    rules = replace(
        rules, draw_per_split=rules.draw_per_split and rules.feature_count < rules.width
    )
    grove, by_row = Grove(rules, np.array([key], np.uint64), depth), bins.T.take(
        rows, axis=0
    )
    active_rows, node_ids = np.arange(len(rows)), np.zeros(len(rows), int)
    amounts, count_scale = _pack_counts_into_weights(amounts)

    def compute_histograms(
        sorted_rows: np.ndarray,
        slots: np.ndarray,
        leaves: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        first_slot = (grove.measured == leaves[0]).argmax()
        row_slice = slice(
            *np.searchsorted(slots, [first_slot, first_slot + len(leaves)])
        )
        sums = _histograms(
            by_row,
            sorted_rows[row_slice],
            slots[row_slice] - first_slot,
            features,
            amounts,
        )
        if not count_scale:
            return sums
        counts = np.floor(sums[WEIGHT] / count_scale)
        return np.array([sums[TARGET], sums[WEIGHT] - counts * count_scale, counts])

    while len(grove.measured):
        matched_rows, slots = _find_leaf_slots(grove.nodes, grove.measured, node_ids)
        order = np.argsort(
            slots.astype(np.min_scalar_type(len(grove.measured))), kind="stable"
        )
        grove.split(
            partial(
                compute_histograms,
                active_rows.take(matched_rows.take(order)),
                slots.take(order),
            ),
            CELLS_AT_ONCE,
        )
        split_rows = np.flatnonzero(grove.nodes.cut.take(node_ids) < NUM_BINS)
        active_rows = active_rows.take(split_rows)
        node_ids = grove.nodes.step(by_row.T, active_rows, node_ids.take(split_rows))
        if grove.nodes.depth % LEVELS_PER_REORDER == 0:
            order = np.argsort(
                node_ids.astype(np.min_scalar_type(len(grove.owner))), kind="stable"
            )
            by_row, *amounts = (
                array.take(active_rows.take(order), axis=0)
                for array in (by_row, *amounts)
            )
            active_rows, node_ids = np.arange(len(order)), node_ids.take(order)
    return grove.nodes


class Side(NamedTuple):
    """Identifies the rows on one side of a root split."""

    feature: int
    cut: int
    above: bool


class Roots:
    """Array-like cache of root histograms, updated incrementally between trees instead of being recomputed.

    A root tends to repeat the same few splits, so a single root also keeps an LRU cache of child histograms in
    ``sides``. Multiple roots share their passes, so caching would save a pass only if all of them had a hit at once.
    """

    def __init__(self, sums: np.ndarray, sides_kept: int) -> None:
        self._sums = sums.copy()
        self.count = sums.shape[2]
        self.sides_kept = sides_kept if self.count == 1 else 0
        self.sides: dict[Side, np.ndarray] = {}

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        return np.array(self._sums, dtype, copy=copy)

    def correct(self, deltas: np.ndarray) -> None:
        """Apply target histogram deltas, ordered with the roots first and then the cached sides."""
        entry_deltas = np.split(deltas, range(self.count, deltas.shape[1]), axis=1)
        for sums, delta in zip(
            [self._sums, *self.sides.values()], entry_deltas, strict=True
        ):
            sums[TARGET] += delta

    def child(
        self,
        nodes: Tree,
        histogram_fn: MeasureFn,
        leaves: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        """Return the histograms of one child of the single root, computing them only on a cache miss."""
        side = Side(
            int(nodes.feature[0]), int(nodes.cut[0]), bool(leaves[0] > nodes.left[0])
        )
        self.sides[side] = (
            self.sides.pop(side)
            if side in self.sides
            else histogram_fn(leaves, features).copy()
        )
        if len(self.sides) > self.sides_kept:
            del self.sides[next(iter(self.sides))]
        return self.sides[side]


class DeferredLeaf(NamedTuple):
    """A leaf with few enough rows for its subtree to be grown in a single task."""

    tree: int
    node: int
    key: int
    depth: int
    rows: int


class _Splits(NamedTuple):
    """The best splits for a batch of leaves. ``children`` holds the child sums, indexed by split, side and statistic."""

    leaves: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    children: np.ndarray


class Grove:
    """Grows several trees together in one shared set of node arrays, with the roots stored first.

    ``owner`` maps each node to its tree, and ``measured`` lists the leaves that need histograms next, ordered by tree.
    Leaves with at most ``pause_at_rows`` rows are deferred instead and returned by ``paused``.
    """

    def __init__(
        self,
        rules: TreeParams,
        keys: np.ndarray,
        depth: int = 0,
        pause_at_rows: int = 0,
    ) -> None:
        self.rules = rules
        self.keys = keys
        self.depth = depth
        self.pause_at_rows = pause_at_rows
        self.nodes = Tree.roots(len(keys))
        self.tree_count = len(keys)
        self.owner = self.measured = np.arange(len(keys))
        self._paused, self._parent_sums = [], None

    def split(self, histogram_fn: MeasureFn, cells_per_batch: int) -> None:
        """Split every leaf in the current level that has positive gain, and select the leaves for the next step."""
        rules = self.rules
        split_batches = []
        parent_sums = []
        batch_size = max(1, cells_per_batch // (rules.feature_count * NUM_BINS))
        is_last_level = self.depth + 1 == rules.max_depth
        for start in range(0, len(self.measured), batch_size):
            leaves, features, sums = self._cumulated(
                histogram_fn, slice(start, start + batch_size)
            )
            if not self.nodes.depth:
                self.nodes.value[leaves] = rules.leaf_value(
                    sums[TARGET, 0, :, -1], sums[WEIGHT, 0, :, -1]
                )
            split_indices, splits = self._best_splits(leaves, features, sums)
            split_batches.append(splits)
            if not (rules.draw_per_split or is_last_level):
                parent_sums.append(sums.take(split_indices, axis=2))

        splits = _Splits(*map(np.concatenate, zip(*split_batches, strict=True)))
        children = self._branch(splits)
        child_counts = splits.children[:, :, ROWS]
        is_splittable = (child_counts >= 2 * self._fewest_rows) & (not is_last_level)
        if parent_sums:
            # Histogram subtraction: compute only the smaller child and derive its sibling from the parent.
            pairs = np.flatnonzero(is_splittable.any(axis=1))
            self.measured = children[pairs, child_counts[pairs].argmin(axis=1)]
            self._parent_sums = np.concatenate(parent_sums, axis=2).take(pairs, axis=2)
        else:
            is_deferred = is_splittable & (child_counts <= self.pause_at_rows)
            self._paused += [
                (node, self.depth, int(num_rows))
                for node, num_rows in zip(
                    children[is_deferred], child_counts[is_deferred]
                )
            ]
            self.measured = children[is_splittable & ~is_deferred]

    def trees(self) -> list[Tree]:
        """Extract the individual trees from the shared node arrays."""
        return [self.nodes.part(nodes) for nodes in self._nodes_by_tree()]

    def paused(self) -> list[DeferredLeaf]:
        """Return the deferred leaves sorted by tree, with node indices matching ``trees``."""
        nodes_by_tree = self._nodes_by_tree()
        deferred_leaves = []
        for node, depth, num_rows in self._paused:
            tree = int(self.owner[node])
            deferred_leaves.append(
                DeferredLeaf(
                    tree,
                    int(np.searchsorted(nodes_by_tree[tree], node)),
                    int(self.keys[node]),
                    depth,
                    num_rows,
                )
            )
        return sorted(deferred_leaves)

    @property
    def _fewest_rows(self) -> float:
        return (
            self.rules.min_leaf_rows if self.rules.min_leaf_rows > 1 else math.ulp(0.0)
        )

    def _cumulated(
        self, histogram_fn: MeasureFn, leaf_slice: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a batch's leaves, features and cumulative histograms, including any siblings derived by subtraction."""
        leaves = self.measured[leaf_slice]
        features = self.rules.drawn_features(
            self.keys[leaves if self.rules.draw_per_split else self.owner[leaves]]
        )
        sums = histogram_fn(leaves, features).cumsum(axis=3)
        if self._parent_sums is None:
            return leaves, features, sums
        siblings = leaves + np.where((leaves - self.tree_count) % 2, -1, 1)
        pair_sums = np.stack(
            [sums, self._parent_sums[:, :, leaf_slice] - sums], axis=3
        ).reshape(*sums.shape[:2], -1, NUM_BINS)
        return (
            np.column_stack([leaves, siblings]).ravel(),
            features.repeat(2, axis=0),
            pair_sums,
        )

    def _best_splits(
        self, leaves: np.ndarray, features: np.ndarray, left_sums: np.ndarray
    ) -> tuple[np.ndarray, _Splits]:
        """Return the indices of leaves with positive gain and their best splits. Ties go to the first feature and bin."""
        total_sums = left_sums[:, :1, :, -1:]
        right_sums = total_sums - left_sums
        is_valid = np.minimum(left_sums[ROWS], right_sums[ROWS]) >= self._fewest_rows
        if self.rules.random_cuts:
            # A feature's valid thresholds are contiguous, so sample an offset from the first one.
            random_bits = (
                draw_random_bits(
                    self.keys[leaves],
                    self.rules.feature_count,
                    first=2 + self.rules.width,
                ).T
                >> 1
            )
            sampled_thresholds = is_valid.argmax(axis=2) + random_bits.astype(
                int
            ) % np.maximum(is_valid.sum(axis=2), 1)
            is_valid &= np.arange(NUM_BINS) == sampled_thresholds[:, :, None]

        def score(sums: np.ndarray) -> np.ndarray:
            return np.square(self.rules.shrunk(sums[TARGET])) / (
                sums[WEIGHT] + self.rules.l2
            )

        with np.errstate(all="ignore"):
            scores, parent_scores = (
                np.where(is_valid, score(left_sums) + score(right_sums), 0),
                score(total_sums).ravel(),
            )
        best_feature = scores.max(axis=2).argmax(axis=0)
        scores = scores[best_feature, np.arange(len(leaves))]
        split_indices = np.flatnonzero(
            scores.max(axis=1) > parent_scores * (1 + NOISE_TOLERANCE)
        )
        best_feature, threshold = best_feature[split_indices], scores[
            split_indices
        ].argmax(axis=1)
        child_sums = np.stack(
            [
                sums[:, best_feature, split_indices, threshold].T
                for sums in (left_sums, right_sums)
            ],
            axis=1,
        )
        gain = scores[split_indices, threshold] - parent_scores[split_indices]
        return split_indices, _Splits(
            leaves[split_indices],
            features[split_indices, best_feature],
            threshold,
            gain,
            child_sums,
        )

    def _branch(self, splits: _Splits) -> np.ndarray:
        """Apply the splits and return the two child node indices of each."""
        children = len(self.owner) + np.arange(2 * len(splits.leaves)).reshape(-1, 2)
        values = self.rules.leaf_value(
            splits.children[:, :, TARGET], splits.children[:, :, WEIGHT]
        )
        self.nodes = self.nodes.branched(
            splits.leaves, splits.feature, splits.cut, splits.gain, values
        )
        self.owner = np.concatenate([self.owner, self.owner[splits.leaves].repeat(2)])
        self.keys = np.concatenate(
            [self.keys, draw_random_bits(self.keys[splits.leaves], 2).ravel()]
        )
        self.depth += 1
        return children

    def _nodes_by_tree(self) -> list[np.ndarray]:
        return np.split(
            np.argsort(self.owner, kind="stable"), np.bincount(self.owner).cumsum()[:-1]
        )


class _LevelPlan(NamedTuple):
    """The histograms to compute in one pass. ``trees`` holds each tree's root, seed and indices into ``leaves``."""

    nodes: Tree
    leaves: np.ndarray
    features: np.ndarray
    trees: Sequence[tuple[int, Seed, np.ndarray]]


class _LeafContributions(NamedTuple):
    """The binned features, leaf slots and histogram contributions of a block's rows in the requested leaves."""

    bins: Bundled
    slots: np.ndarray
    amounts: Sequence[np.ndarray]


def _measure(
    blocks: Blocks,
    aim: TargetFn,
    seeds: Sequence[Seed],
    grove: Grove,
    leaves: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    tree_ids = grove.owner[leaves]
    trees = [
        (root, seeds[root], np.flatnonzero(tree_ids == root))
        for root in np.unique(tree_ids).tolist()
    ]
    level = _LevelPlan(
        grove.nodes,
        leaves,
        features.astype(np.min_scalar_type(grove.rules.width)),
        trees,
    )
    return _total(
        blocks.merged(partial(_partition_histograms, level, grove.rules, aim)),
        np.asarray,
    )


def _total(blocks: Blocks, histograms: Callable) -> np.ndarray:
    return np.asarray(
        blocks.total(
            partial(_downcast_histograms, histograms), partial(np.add, dtype=float)
        ),
        float,
    )


def _downcast_histograms(histograms: Callable, block: object) -> np.ndarray:
    """Compute a block's histograms, downcasting integer-valued ones (sums of signs and counts) to shrink task output."""
    sums = histograms(block)
    if not (max_abs := np.abs(sums).max(initial=0)) < 2**31:
        return sums
    int_sums = sums.astype(np.min_scalar_type(-int(max_abs) - 1))
    return int_sums if (int_sums == sums).all() else sums


def _block_target_histograms(
    aim: TargetFn, fold: int, sides: Sequence[Side], block: Block
) -> np.ndarray:
    targets = aim(block, fold)[TARGET]
    features = np.arange(block.features.shape[0])
    rows = np.flatnonzero(targets)
    bins, (feature, threshold, is_above) = block.features.take(rows)[
        features
    ], np.transpose(sides)
    slots, matched_rows = np.nonzero(
        (bins[feature] > threshold[:, None]) == is_above[:, None]
    )
    return _histograms(
        bins.T.copy(),
        matched_rows,
        slots,
        np.tile(features, (len(sides), 1)),
        [targets.take(rows)],
    )[TARGET]


def _partition_histograms(
    level: _LevelPlan, rules: TreeParams, aim: TargetFn, blocks: Iterable[Block]
) -> np.ndarray:
    """Build a partition's histograms. Only rows in the requested leaves need targets: under half, below the root."""

    def select_leaf_rows(
        block: Block, root: int, seed: Seed, leaf_indices: np.ndarray
    ) -> tuple[Block, np.ndarray]:
        slots = level.nodes.places(block.features, level.leaves[leaf_indices], root)
        rows = np.flatnonzero(
            (slots < len(leaf_indices)) & rules.is_drawn(block, *seed)
        )
        return (
            (block, slots)
            if len(rows) == len(slots)
            else (block.at(rows), slots.take(rows))
        )

    def compute_contributions(
        seed: Seed, filtered_blocks: Sequence[Block], slots: Sequence[np.ndarray]
    ) -> _LeafContributions:
        merged = concat_blocks(filtered_blocks)
        return _LeafContributions(
            merged.features,
            np.concatenate(slots),
            rules.amounts(merged.lot, aim(merged, seed.fold), seed.salt),
        )

    # Each block is released once all trees have selected their rows, while the executor streams in the next one.
    selected_by_tree = zip(
        *([select_leaf_rows(block, *tree) for tree in level.trees] for block in blocks),
        strict=True,
    )
    histograms = []
    for (_, seed, leaf_indices), selected in zip(
        level.trees, selected_by_tree, strict=True
    ):
        # Deep leaves match few rows per block. Coalesce those into full blocks to reduce per-call overhead.
        batch_size = max(
            1,
            ROWS_PER_BLOCK
            * len(selected)
            // (1 + sum(len(slots) for _, slots in selected)),
        )
        contributions = [
            compute_contributions(seed, *zip(*batch, strict=True))
            for batch in batched(selected, batch_size)
        ]
        histograms.append(
            _bundled_histograms(contributions, level.features[leaf_indices])
        )
    return np.concatenate(histograms, axis=2)


def _find_leaf_slots(
    nodes: Tree, leaves: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows whose node is in ``leaves``, and each row's slot (its index into ``leaves``)."""
    slot_by_node = np.full(len(nodes.left), -1)
    slot_by_node[leaves] = np.arange(len(leaves))
    slots = slot_by_node.take(node_ids)
    matched_rows = np.flatnonzero(slots >= 0)
    return matched_rows, slots.take(matched_rows)


def _bundled_histograms(
    contributions: Sequence[_LeafContributions], features: np.ndarray
) -> np.ndarray:
    """Aggregate rows by leaf and code once per bundle, then build each feature's histogram from the observed codes."""
    bundle_ids = contributions[0].bins.bundle
    bin_lookup = contributions[0].bins.table
    used_features = np.unique(features)
    num_leaves = len(features)
    num_codes = bin_lookup.shape[1]
    leaf_offsets = [batch.slots.astype(int) * num_codes for batch in contributions]
    sums = [
        np.zeros((len(bin_lookup), num_leaves * NUM_BINS), stat.dtype)
        for stat in contributions[0].amounts
    ]
    sums_by_code = [np.zeros(num_leaves * num_codes, stat.dtype) for stat in sums]
    for bundle_id in np.unique(bundle_ids[used_features]):
        for batch, offsets in zip(contributions, leaf_offsets, strict=True):
            _scatter_add(
                sums_by_code, offsets + batch.bins.codes[bundle_id], batch.amounts
            )
        nonempty_cells = np.flatnonzero(sums_by_code[0].imag > 0)
        slots = nonempty_cells // num_codes
        amounts = [stat.take(nonempty_cells) for stat in sums_by_code]
        codes = nonempty_cells - slots * num_codes
        bin_offsets = slots * NUM_BINS
        for feature in used_features[bundle_ids[used_features] == bundle_id].tolist():
            _scatter_add(
                [stat[feature] for stat in sums],
                bin_offsets + bin_lookup[feature].take(codes),
                amounts,
            )
        for stat in sums_by_code:
            stat.fill(0)
    return _unpack_totals(
        [
            stat.reshape(-1, num_leaves, NUM_BINS)[features.T, np.arange(num_leaves)]
            for stat in sums
        ]
    )


def _histograms(
    by_row: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    features: np.ndarray,
    amounts: Sequence[np.ndarray],
) -> np.ndarray:
    """Accumulate the given rows of a row-major bin matrix into the histograms of their leaf slots."""
    (num_leaves, features_per_leaf), num_features = features.shape, by_row.shape[1]
    sums = [
        np.zeros(features_per_leaf * num_leaves * NUM_BINS, stat.dtype)
        for stat in amounts
    ]
    batch_size = max(1, VALUES_AT_ONCE // features_per_leaf)
    # Index arithmetic is much faster with narrow integer dtypes and arrays of the same shape.
    index_dtype = np.min_scalar_type(max(batch_size * num_features, len(sums[0])) - 1)
    bin_offsets = (
        (
            np.arange(features_per_leaf)
            + np.arange(num_leaves)[:, None] * features_per_leaf
        )
        * NUM_BINS
    ).astype(index_dtype)
    row_offsets = (
        np.arange(0, batch_size * num_features, num_features)
        .astype(index_dtype)
        .repeat(features_per_leaf)
    )
    features = features.astype(index_dtype)
    for start in range(0, len(rows), batch_size):
        batch_rows, batch_slots = (
            rows[start : start + batch_size],
            slots[start : start + batch_size],
        )
        values = by_row.take(batch_rows, axis=0).ravel()
        if features_per_leaf < num_features:
            values = values.take(
                features.take(batch_slots, axis=0).ravel()
                + row_offsets[: len(batch_slots) * features_per_leaf],
                mode="clip",
            )
        cell_indices = (bin_offsets.take(batch_slots, axis=0).ravel() + values).astype(
            int
        )
        _scatter_add(
            sums,
            cell_indices,
            [stat.take(batch_rows).repeat(features_per_leaf) for stat in amounts],
        )
    return _unpack_totals(
        [
            stat.reshape(num_leaves, features_per_leaf, NUM_BINS).swapaxes(0, 1)
            for stat in sums
        ]
    )


def _pack_counts_into_weights(
    amounts: Sequence[np.ndarray],
) -> tuple[Sequence[np.ndarray], float]:
    """Pack row counts into the high bits of integer weights to save a scatter-add.

    Return the amounts and the increment that each counted row adds to its weight, or 0 if nothing was packed.
    """
    targets_and_weights, *counts = amounts
    count_scale = 2.0 ** math.frexp(targets_and_weights.imag.sum())[1]
    if (
        not counts
        or count_scale * (len(targets_and_weights) + 1) > 2**53
        or (targets_and_weights.imag != np.floor(targets_and_weights.imag)).any()
    ):
        return amounts, 0.0
    return [targets_and_weights + 1j * count_scale * counts[0]], count_scale


def _scatter_add(
    totals: Sequence[np.ndarray], indices: np.ndarray, amounts: Sequence[np.ndarray]
) -> None:
    for total, values in zip(totals, amounts, strict=True):
        np.add.at(total, indices, values)


def _unpack_totals(totals: Sequence[np.ndarray]) -> np.ndarray:
    targets_and_weights, *counts = totals
    return np.array([targets_and_weights.real, targets_and_weights.imag, *counts])
