"""Feature and label standardisation for scale-sensitive models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lotline.models.base import Block, mean_from_sums
from lotline.models.blocks import Blocks

# Inputs are clipped to this many standard deviations so that one mistyped value cannot dominate a row's features.
INPUT_LIMIT = 4.0


@dataclass(frozen=True)
class Scaling:
    """A training set's means and standard deviations (features first, label last) and its total sample weight."""

    means: np.ndarray
    deviations: np.ndarray
    weight: float

    @classmethod
    def by_fold(cls, blocks: Blocks, folds: Sequence[int]) -> dict[int, "Scaling"]:
        """Compute the scaling for each held-out fold in two passes: means, then standard deviations."""

        def compute_moments(centres: Sequence[np.ndarray | float], power: int) -> list:
            def aggregate_block(block: Block) -> list:
                values = np.vstack([block.features, block.label]).T
                weights = map(block.weights_without, folds)
                return [
                    [weight @ (values - centre) ** power, weight.sum()]
                    for weight, centre in zip(weights, centres)
                ]

            return blocks.total(aggregate_block)

        means = [
            mean_from_sums(*sums) for sums in compute_moments([0.0] * len(folds), 1)
        ]
        sq_sums = compute_moments(means, 2)
        return {
            fold: cls(mean, np.sqrt(mean_from_sums(*sums)), sums[1])
            for fold, mean, sums in zip(folds, means, sq_sums)
        }

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Standardise and clip features, returning shape (rows, features). Constant features become 0."""
        return np.clip(
            (features.T - self.means[:-1]) * self._factors[:-1],
            -INPUT_LIMIT,
            INPUT_LIMIT,
            dtype=np.float32,
        )

    def targets(self, labels: np.ndarray) -> np.ndarray:
        """Standardise labels."""
        return ((labels - self.means[-1]) * self._factors[-1]).astype(np.float32)

    def labels(self, targets: np.ndarray) -> np.ndarray:
        """Convert standardised targets back to the original label scale."""
        return self.means[-1] + self.deviations[-1] * targets.astype(float)

    @property
    def _factors(self) -> np.ndarray:
        has_variance = self.deviations > 1e-12 * np.abs(self.means)
        return mean_from_sums(has_variance, self.deviations)
