"""AdaBoost.R2 (Drucker, 1997): each boosting round upweights the rows that earlier trees predicted poorly."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, repeat
from typing import NamedTuple

import numpy as np

from lotline.models.base import Block, Examples, Regressor
from lotline.models.binning import Bins, get_binned_examples
from lotline.models.blocks import Blocks
from lotline.models.ensembles import WeightedMedianEnsemble
from lotline.models.growth import NOISE_TOLERANCE, grow, quantize_for_exact_sum
from lotline.models.labels import LabelRange
from lotline.models.trees import Seed, Tree, TreeParams

# Per-row loss as a function of the normalised error (error / max error).
LOSSES = {
    "linear": np.positive,
    "square": np.square,
    "exponential": lambda error: -np.expm1(-error),
}

# Power series coefficients of each loss in the normalised error. The mean loss can then be derived from power sums,
# computed in the same pass as the max error. 18 terms of 1 - exp(-x) reach machine precision up to x = 1.
LOSS_SERIES = {
    "linear": (0, 1),
    "square": (0, 0, 1),
    "exponential": (
        0,
        *(-((-1) ** power) / math.factorial(power) for power in range(1, 19)),
    ),
}

# Rounds between updates of the cached row weights. In between, tasks apply the newer rounds on the fly.
ROUNDS_PER_UPDATE = 5


@dataclass(frozen=True)
class AdaBoost(Regressor):
    """AdaBoost regressor. Stops early only if a round fits perfectly or its weighted loss reaches 0.5."""

    rounds: int = 75
    loss: str = "exponential"
    learning_rate: float = 0.1
    max_depth: int = 3
    seed: int = 1

    def __post_init__(self) -> None:
        if self.loss not in LOSS_SERIES:
            raise ValueError(
                f"the loss must be one of {tuple(LOSS_SERIES)}, not {self.loss!r}"
            )

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[WeightedMedianEnsemble]:
        """Fit one model per fold, training on the other folds."""
        params = TreeParams(len(examples.features), self.max_depth, weighted=True)
        bins, binned_blocks = get_binned_examples(examples)
        ranges = LabelRange.by_fold(binned_blocks, folds)
        active = runs = {
            fold: _Run(self, fold, label_range, label_range.weight or 1.0)
            for fold, label_range in ranges.items()
        }
        with binned_blocks.with_state(
            lambda block: {fold: block.weights_without(fold) for fold in folds}
        ) as blocks:
            for round_index in range(self.rounds):
                if round_index and round_index % ROUNDS_PER_UPDATE == 0:
                    _store_weights(blocks, active)
                seeds = [Seed.of(fold, self.seed, round_index) for fold in active]
                trees = dict(
                    zip(
                        active,
                        grow(
                            blocks, params, partial(_compute_targets, active), seeds
                        ).trees(),
                        strict=True,
                    )
                )
                for fold, errors in zip(
                    trees,
                    blocks.total(partial(_compute_errors, active, trees)),
                    strict=True,
                ):
                    active[fold].add(trees[fold], errors)
                active = {fold: run for fold, run in active.items() if not run.stopped}
                if not active:
                    break
        return [run.model(bins) for run in runs.values()]


class _BoostingRound(NamedTuple):
    tree: Tree
    say: float
    largest_error: float


@dataclass(frozen=True)
class _Errors:
    """A tree's maximum error and the weighted power sums of its errors."""

    largest: float
    powers: np.ndarray

    def __add__(self, other: "_Errors") -> "_Errors":
        return _Errors(max(self.largest, other.largest), self.powers + other.powers)

    def mean_loss(self, coefficients: Sequence[float]) -> float:
        return (
            self.powers
            / self.largest ** np.arange(len(coefficients))
            @ coefficients
            / self.powers[0]
        )


@dataclass
class _Run:
    """Training state for one fold. The first ``stored`` rounds are already applied to the cached row weights."""

    settings: AdaBoost
    fold: int
    labels: LabelRange
    stored_weight: float
    rounds: list[_BoostingRound] = field(default_factory=list)
    stored: int = 0
    stopped: bool = False

    def errors(self, tree: Tree, block: Block) -> np.ndarray:
        abs_errors = np.abs(
            block.label - self.labels.mean - tree.predict(block.features)
        )
        return np.where(block.weights_without(self.fold) > 0, abs_errors, 0)

    def weights(self, block: Block) -> np.ndarray:
        """Compute the row weights. They only decrease, so normalise by the stored total to avoid underflow."""
        weights = block.state[self.fold] / self.stored_weight
        for tree, tree_weight, max_error in self.rounds[self.stored :]:
            loss = LOSSES[self.settings.loss](self.errors(tree, block) / max_error)
            weights *= np.exp(-tree_weight * (1 - loss))
        return weights

    def add(self, tree: Tree, errors: _Errors) -> None:
        is_perfect_fit = errors.largest <= NOISE_TOLERANCE * self.labels.span
        loss = (
            0.0 if is_perfect_fit else errors.mean_loss(LOSS_SERIES[self.settings.loss])
        )
        self.stopped = not 0 < loss < 0.5
        tree_weight = (
            1.0
            if self.stopped
            else self.settings.learning_rate * math.log((1 - loss) / loss)
        )
        if loss < 0.5 or not self.rounds:
            self.rounds.append(_BoostingRound(tree, tree_weight, errors.largest))

    def model(self, bins: Bins) -> WeightedMedianEnsemble:
        trees = [self.labels.limit(round_.tree) for round_ in self.rounds]
        return WeightedMedianEnsemble(
            bins,
            self.labels.mean,
            trees,
            np.array([round_.say for round_ in self.rounds]),
        )


def _compute_targets(runs: Mapping[int, _Run], block: Block, fold: int) -> np.ndarray:
    label_range = runs[fold].labels
    return quantize_for_exact_sum(
        block.label - label_range.mean,
        runs[fold].weights(block),
        label_range.span,
        total_weight=1.0,
    )


def _compute_errors(
    runs: Mapping[int, _Run], trees: Mapping[int, Tree], block: Block
) -> list[_Errors]:
    fold_errors = []
    for fold, run in runs.items():
        errors = run.errors(trees[fold], block)
        num_terms = len(LOSS_SERIES[run.settings.loss])
        powers = accumulate(
            repeat(errors, num_terms - 1), np.multiply, initial=run.weights(block)
        )
        fold_errors.append(
            _Errors(errors.max(initial=0), np.array([power.sum() for power in powers]))
        )
    return fold_errors


def _store_weights(blocks: Blocks, runs: Mapping[int, _Run]) -> None:
    totals = blocks.update(
        lambda block: block._replace(
            state={fold: run.weights(block) for fold, run in runs.items()}
        ),
        lambda block: [weights.sum() for weights in block.state.values()],
    )
    for run, total in zip(runs.values(), totals, strict=True):
        run.stored, run.stored_weight = len(run.rounds), total
