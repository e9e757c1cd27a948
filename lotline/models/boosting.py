"""Gradient-boosted trees with squared or absolute loss, leaf regularisation and early stopping (Friedman, 2001).

Each tree is fitted to the residuals of all earlier trees, in one pass per level. Leaf values and splits are computed
from the same histograms, aggregated over all partitions. A leaf value is the regularised mean gradient divided by the
Hessian of the loss. With absolute loss, the gradient is the sign of the residual and the Hessian is twice the residual
density at 0, so each leaf value is a Newton step towards the leaf's median.
"""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched

import numpy as np

from lotline.models.base import Block, Examples, Regressor, mean_from_sums
from lotline.models.binning import (
    Bins,
    get_binned_examples,
    concat_blocks,
    order_statistics,
)
from lotline.models.blocks import Blocks
from lotline.models.ensembles import WeightedSumEnsemble
from lotline.models.growth import (
    NOISE_TOLERANCE,
    TARGET,
    TargetFn,
    Roots,
    grow,
    root_histograms,
    sparse_target_histograms,
    quantize_for_exact_sum,
)
from lotline.models.labels import LabelRange
from lotline.models.trees import Seed, Tree, TreeParams

LOSSES = ("squared", "absolute")

# Row counts and errors are stored as (training, validation) pairs.
VALIDATION_SPLIT = 1

# Number of trees between updates of the cached residuals. In between, tasks apply the pending trees on the fly:
# to every row with squared loss, but only to rows whose residual can change sign with absolute loss.
TREES_PER_UPDATE = {"squared": 3, "absolute": 6}

# Rows whose residual can change sign are cached until the next update. This is the safety factor on the projected
# maximum residual change used to select them.
REACH_MARGIN = 1.5

# Maximum number of root split sides with cached histograms. Each costs one aggregation of sign-flipped rows per tree.
SIDES_KEPT = 32

# Widths of quantile intervals around the median label. The density is estimated over the first that spans several values.
RESIDUAL_QUANTILES = np.array([0.3, 0.6, 0.9, 0.999])


@dataclass(frozen=True)
class BoostedModel(WeightedSumEnsemble):
    """Fitted boosted trees, with the training and validation mean absolute error after each completed round."""

    errors: Sequence[Sequence[float]]


@dataclass(frozen=True)
class BoostedTrees(Regressor):
    """Gradient boosting regressor with per-tree row and feature subsampling.

    If ``patience`` is set, training stops that many rounds after the lowest validation error and keeps the trees up
    to the best round. If ``use_weights`` is false, all rows have equal weight.
    """

    loss: str = "squared"
    tree_count: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    l1: float = 0.0
    l2: float = 1.0
    patience: int | None = None
    use_weights: bool = True
    seed: int = 1

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(f"the loss must be one of {LOSSES}, not {self.loss!r}")
        if self.max_depth < 1:
            raise ValueError("max_depth must be at least 1")

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[BoostedModel]:
        """Fit one model per held-out fold, training on the remaining folds."""
        params, (bins, blocks) = self._rules(examples), get_binned_examples(examples)
        if not self.use_weights:
            blocks = blocks.map(
                lambda block: block._replace(weight=np.ones_like(block.weight))
            )
        runs = self._start(blocks, folds)
        init_state = partial(
            _init_residuals, {fold: run.constant for fold, run in runs.items()}
        )
        with blocks.with_state(init_state, self._needed) as residuals:
            roots = None
            for tree_indices in batched(
                range(self.tree_count), TREES_PER_UPDATE[self.loss]
            ):
                if active_runs := {
                    fold: run for fold, run in runs.items() if not run.stopped
                }:
                    if roots is None or roots.count != len(active_runs):
                        roots = self._roots(residuals, params, active_runs)
                    self._add_trees(residuals, params, active_runs, tree_indices, roots)
        return [run.model(bins, self.learning_rate) for run in runs.values()]

    def essence(self) -> "BoostedTrees":
        """Return the canonical configuration, resetting the seed if neither rows nor features are subsampled."""
        return (
            replace(self, seed=0) if self.row_share == self.feature_share == 1 else self
        )

    def _rules(self, examples: Examples) -> TreeParams:
        return TreeParams(
            len(examples.features),
            self.max_depth,
            self.min_leaf_rows,
            weighted=self.use_weights and examples.weight is not None,
            row_share=self.row_share,
            feature_share=self.feature_share,
            l1=self.l1,
            l2=self.l2,
        )

    def _start(self, blocks: Blocks, folds: Sequence[int]) -> dict[int, "_Run"]:
        """Initialise each fold's training run with its base prediction and step size."""
        label_ranges = LabelRange.by_fold(blocks, folds)
        counts = blocks.total(
            lambda block: [
                _train_validation_masks(block, fold).sum(axis=1) for fold in folds
            ]
        )
        initial_values = (
            _compute_median_stats(blocks, folds)
            if self.loss == "absolute"
            else [(label_ranges[fold].mean, 1.0) for fold in folds]
        )
        return {
            fold: _Run(
                *initial,
                label_ranges[fold],
                row_counts,
                self.patience if row_counts[VALIDATION_SPLIT] else None,
            )
            for fold, initial, row_counts in zip(
                folds, initial_values, counts, strict=True
            )
        }

    def _needed(self, block: Block) -> Block:
        """Drop unused fields and compact the rest, because the whole block is copied to Python on every pass."""
        empty, (weights, codes) = np.empty((0, len(block.fold))), np.unique_inverse(
            block.weight
        )
        weight = (
            _Coded(weights, codes.astype(np.uint8))
            if len(weights) <= 256
            else block.weight
        )
        fold = (
            block.fold.astype(np.int8)
            if np.abs(block.fold).max(initial=0) < 128
            else block.fold
        )
        lot = empty if self.row_share == 1 else block.lot
        return block._replace(label=empty, weight=weight, fold=fold, lot=lot)

    def _roots(
        self, blocks: Blocks, params: TreeParams, runs: Mapping[int, "_Run"]
    ) -> Roots | None:
        """Compute root histograms if reusable across trees. Higher learning rates flip more signs per cached side."""
        if self.loss == "squared" or not self.row_share == self.feature_share == 1:
            return None
        target_fn = partial(
            self._gradient,
            {fold: run.labels for fold, run in runs.items()},
            dict.fromkeys(runs, ()),
        )
        histograms = root_histograms(
            blocks, params, target_fn, [Seed.of(fold, self.seed, 0) for fold in runs]
        )
        return Roots(
            histograms, sides_kept=int(1 / max(abs(self.learning_rate), 1 / SIDES_KEPT))
        )

    def _add_trees(
        self,
        blocks: Blocks,
        params: TreeParams,
        runs: Mapping[int, "_Run"],
        tree_indices: Sequence[int],
        roots: Roots | None,
    ) -> None:
        """Grow a batch of trees sequentially for each run, then subtract their predictions from the cached residuals."""
        label_ranges = {fold: run.labels for fold, run in runs.items()}
        pending_trees = {fold: [] for fold in runs}
        target_fn = partial(self._gradient, label_ranges, pending_trees)
        delta_fn = partial(self._turns, label_ranges, pending_trees)
        candidate_blocks, cached_bound = None, -np.inf
        with ExitStack() as stack:
            for count, tree_index in enumerate(tree_indices, start=1):
                seeds = [Seed.of(fold, self.seed, tree_index) for fold in runs]
                trees = grow(blocks, params, target_fn, seeds, roots=roots).trees()
                for (fold, run), tree in zip(runs.items(), trees, strict=True):
                    pending_trees[fold].append(
                        replace(tree, value=tree.value * run.step)
                    )
                if roots is None or tree_index + 1 == self.tree_count:
                    continue
                if (
                    max_change := max(map(self._reach, pending_trees.values()))
                ) > cached_bound:
                    cached_bound = max_change / count * len(tree_indices) * REACH_MARGIN
                    candidate_blocks = stack.enter_context(
                        blocks.merged(
                            partial(_filter_small_residuals, cached_bound)
                        ).kept()
                    )
                _update_root_sums(
                    roots,
                    candidate_blocks.map(partial(self._close_rows, pending_trees)),
                    params,
                    delta_fn,
                    seeds,
                )
        errors = blocks.update(
            partial(self._advanced, pending_trees), lambda block: block.state.errors
        )
        for (fold, run), fold_errors in zip(runs.items(), errors, strict=True):
            for tree, error in zip(pending_trees[fold], fold_errors, strict=True):
                run.add(tree, error)

    def _residuals(
        self, block: Block, fold: int, trees: Sequence[Tree]
    ) -> list[np.ndarray]:
        """Return a fold's cached residuals, followed by the residuals after each additional tree."""
        residuals = [block.state[fold]]
        for tree in trees:
            residuals.append(
                residuals[-1] - self.learning_rate * tree.predict(block.features)
            )
        return residuals

    def _gradient(
        self,
        label_ranges: Mapping[int, LabelRange],
        pending_trees: Mapping[int, Sequence[Tree]],
        block: Block,
        fold: int,
    ) -> np.ndarray:
        if self.loss == "squared":
            targets = self._residuals(block, fold, pending_trees[fold])[-1]
            target_bound = label_ranges[fold].span
        else:
            targets = self._signs(block, fold, pending_trees[fold])
            target_bound = 1.0
        return quantize_for_exact_sum(
            targets,
            block.weights_without(fold),
            target_bound,
            label_ranges[fold].weight,
        )

    def _signs(self, block: Block, fold: int, trees: Sequence[Tree]) -> np.ndarray:
        """Return the residual signs after applying ``trees``, evaluating only the rows whose sign can flip."""
        signs = np.sign(block.state[fold])
        if trees:
            candidate_rows = np.flatnonzero(self._can_turn(block, fold, trees))
            signs[candidate_rows] = np.sign(
                self._residuals(block.at(candidate_rows), fold, trees)[-1]
            )
        return signs

    def _reach(self, trees: Sequence[Tree]) -> float:
        return (
            abs(self.learning_rate)
            * sum(np.abs(tree.value).max() for tree in trees)
            * (1 + NOISE_TOLERANCE)
        )

    def _can_turn(self, block: Block, fold: int, trees: Sequence[Tree]) -> np.ndarray:
        return np.abs(block.state[fold]) <= self._reach(trees)

    def _close_rows(
        self, pending_trees: Mapping[int, Sequence[Tree]], block: Block
    ) -> Block:
        return block.at(
            np.flatnonzero(
                np.any(
                    [self._can_turn(block, *item) for item in pending_trees.items()],
                    axis=0,
                )
            )
        )

    def _turns(
        self,
        label_ranges: Mapping[int, LabelRange],
        pending_trees: Mapping[int, Sequence[Tree]],
        block: Block,
        fold: int,
    ) -> np.ndarray:
        """Return the gradient delta caused by the latest tree. Rows whose sign is unchanged get zero weight."""
        *_, before, after = map(
            np.sign, self._residuals(block, fold, pending_trees[fold])
        )
        weights = block.weights_without(fold) * (before != after)
        old, new = (
            quantize_for_exact_sum(signs, weights, 1.0, label_ranges[fold].weight)
            for signs in (before, after)
        )
        new[TARGET] -= old[TARGET]
        return new

    def _advanced(
        self, pending_trees: Mapping[int, Sequence[Tree]], block: Block
    ) -> Block:
        staged_residuals = {
            fold: self._residuals(block, fold, trees)[1:]
            for fold, trees in pending_trees.items()
        }
        errors = np.array(
            [
                np.abs(residuals) @ _train_validation_masks(block, fold).T
                for fold, residuals in staged_residuals.items()
            ]
        )
        return block._replace(
            state=_Residuals(
                {fold: residuals[-1] for fold, residuals in staged_residuals.items()},
                errors,
            )
        )


@dataclass(frozen=True)
class _Coded:
    """A dictionary-encoded, low-cardinality array that uses one byte per row."""

    values: np.ndarray
    places: np.ndarray

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        return np.asarray(self.values.take(self.places), dtype)

    def take(self, rows: np.ndarray, axis: int = -1) -> "_Coded":
        return _Coded(self.values, self.places.take(rows, axis))


class _Residuals(dict):
    """A block's residuals by fold, with its sums of absolute errors after each tree in the latest batch."""

    def __init__(self, by_fold: Mapping[int, np.ndarray], errors: np.ndarray) -> None:
        super().__init__(by_fold)
        self.errors = errors


def _init_residuals(
    constants: Mapping[int, float], block: Block
) -> dict[int, np.ndarray]:
    return {fold: block.label - constant for fold, constant in constants.items()}


def _filter_small_residuals(reach: float, blocks: Iterable[Block]) -> Block:
    """Return one block with a partition's rows whose absolute residual is at most ``reach`` for any fold."""
    return concat_blocks(
        [
            block.at(
                np.flatnonzero(np.abs([*block.state.values()]).min(axis=0) <= reach)
            )
            for block in blocks
        ]
    )


def _update_root_sums(
    roots: Roots,
    candidate_blocks: Blocks,
    params: TreeParams,
    delta_fn: TargetFn,
    seeds: Sequence[Seed],
) -> None:
    """Update root histograms incrementally. The sums are exact, so only the few sign-flipped rows need correcting."""
    if roots.sides:
        roots.correct(
            sparse_target_histograms(
                candidate_blocks, delta_fn, seeds[0].fold, list(roots.sides)
            )
        )
    else:
        roots.correct(
            root_histograms(candidate_blocks, params, delta_fn, seeds)[TARGET]
        )


def _train_validation_masks(block: Block, fold: int) -> np.ndarray:
    """Return indicator masks for a fold's training and validation rows."""
    return np.array([block.weights_without(fold) > 0, block.fold == fold], float)


def _compute_median_stats(
    blocks: Blocks, folds: Sequence[int]
) -> list[tuple[float, float]]:
    """Return each fold's median training label and step size, 1 / (2 * label density at the median)."""
    labels = blocks.map(
        lambda block: [block.label[block.weights_without(fold) > 0] for fold in folds]
    )
    quantiles = order_statistics(
        labels, [0.5, *(0.5 - RESIDUAL_QUANTILES / 2), *(0.5 + RESIDUAL_QUANTILES / 2)]
    ).astype(float)
    lower, upper = np.split(quantiles[:, 1:], 2, axis=1)
    steps = ((upper - lower) / (2 * RESIDUAL_QUANTILES)).tolist()
    return [
        (median, next(filter(None, fold_steps), 0.0))
        for median, fold_steps in zip(quantiles[:, 0].tolist(), steps, strict=True)
    ]


@dataclass
class _Run:
    """Training state for one fold: base prediction, step size, training and validation row counts, and history."""

    constant: float
    step: float
    labels: LabelRange
    rows: np.ndarray
    patience: int | None
    trees: list[Tree] = field(default_factory=list)
    errors: list[list[float]] = field(default_factory=list)
    best: int = 0

    @property
    def stopped(self) -> bool:
        """Whether early stopping has triggered or there are no rows."""
        return (
            not self.rows.any()
            or self.patience is not None
            and len(self.trees) > self.best + self.patience
        )

    def add(self, tree: Tree, summed_errors: np.ndarray) -> None:
        if not self.stopped:
            self.trees.append(tree)
            self.errors.append(mean_from_sums(summed_errors, self.rows).tolist())
            if (
                self.errors[-1][VALIDATION_SPLIT]
                < self.errors[self.best][VALIDATION_SPLIT]
            ):
                self.best = len(self.errors) - 1

    def model(self, bins: Bins, learning_rate: float) -> BoostedModel:
        trees = self.trees if self.patience is None else self.trees[: self.best + 1]
        return BoostedModel(
            bins, self.constant, trees, np.full(len(trees), learning_rate), self.errors
        )
