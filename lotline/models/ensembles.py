"""Fitted tree ensemble models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lotline.models.base import Model, mean_from_sums
from lotline.models.binning import Bins
from lotline.models.trees import Tree


@dataclass(frozen=True)
class TreeEnsemble(Model):
    """Base class holding a constant and weighted trees. Subclasses define how they are combined."""

    bins: Bins
    constant: float
    trees: Sequence[Tree]
    weights: np.ndarray

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        gains = np.zeros(len(self.bins.edges))
        for tree, weight in zip(self.trees, self.weights, strict=True):
            gains += weight * np.bincount(tree.feature, tree.gain, len(gains))
        return mean_from_sums(gains, gains.sum())


class WeightedSumEnsemble(TreeEnsemble):
    """Predicts the constant plus the weighted sum of the tree predictions."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        bins = self.bins.of(features)
        predictions = np.full(features.shape[1], self.constant)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            predictions += weight * tree.predict(bins)
        return predictions

    def predict_each(
        self, features: np.ndarray, feature_index: int, values: Sequence[float]
    ) -> np.ndarray:
        """Predict with one feature set to each value. Most trees don't split between them and are evaluated once."""
        value_bins = self.bins.of_feature(feature_index, np.array(values))
        variants = np.repeat(self.bins.of(features)[None], len(values), axis=0)
        variants[:, feature_index] = value_bins[:, None]
        predictions = np.full((len(values), features.shape[1]), self.constant)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            separates_values = (
                (tree.feature == feature_index)
                & (tree.cut >= value_bins.min())
                & (tree.cut < value_bins.max())
            )
            predictions += weight * np.array(
                [
                    tree.predict(bins)
                    for bins in (variants if separates_values.any() else variants[:1])
                ]
            )
        return predictions


class WeightedMedianEnsemble(TreeEnsemble):
    """Predicts the constant plus the weighted median of the tree predictions."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        bins = self.bins.of(features)
        predictions = np.stack([tree.predict(bins) for tree in self.trees], axis=1)
        order = np.argsort(predictions)
        cumulative_weights = self.weights[order].cumsum(axis=1)
        rows = np.arange(len(predictions))
        return (
            self.constant
            + predictions[
                rows,
                order[
                    rows,
                    (cumulative_weights >= cumulative_weights[:, -1:] / 2).argmax(
                        axis=1
                    ),
                ],
            ]
        )
