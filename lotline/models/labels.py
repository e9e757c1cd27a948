"""Label statistics that tree models need before training."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from lotline.models.base import Block
from lotline.models.blocks import Blocks
from lotline.models.trees import Tree


class LabelRange(NamedTuple):
    """The weighted mean, minimum, maximum, total weight and count of the training labels.

    Trees are fitted to mean-centred labels, which keeps their sums small.
    """

    mean: float = 0.0
    low: float = 0.0
    high: float = 0.0
    weight: float = 0.0
    rows: int = 0

    @classmethod
    def by_fold(cls, blocks: Blocks, folds: Sequence[int]) -> dict[int, "LabelRange"]:
        """Compute the training label statistics for each held-out fold in a single pass."""

        def compute_block_stats(block: Block, fold: int) -> list[float]:
            weights = block.weights_without(fold)
            labels = block.label[weights > 0]
            extrema = -labels.min(initial=np.inf), labels.max(initial=-np.inf)
            return [weights @ block.label, weights.sum(), len(labels), *extrema]

        def merge_stats(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return np.vstack([a[:3] + b[:3], np.maximum(a[3:], b[3:])])

        stats = blocks.total(
            lambda block: np.transpose(
                [compute_block_stats(block, fold) for fold in folds]
            ),
            merge_stats,
        )
        return {
            fold: (
                cls(
                    weighted_sum / total_weight,
                    -negated_min,
                    max_label,
                    total_weight,
                    int(num_rows),
                )
                if total_weight
                else cls()
            )
            for fold, weighted_sum, total_weight, num_rows, negated_min, max_label in zip(
                folds, *stats.tolist(), strict=True
            )
        }

    @property
    def span(self) -> float:
        """The difference between the maximum and minimum label."""
        return self.high - self.low

    def limit(self, tree: Tree) -> Tree:
        """Clip the tree's values to the centred label range, since rounding can push a leaf's mean outside it."""
        return replace(
            tree, value=np.clip(tree.value, self.low - self.mean, self.high - self.mean)
        )
