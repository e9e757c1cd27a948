"""Support vector regression with a Gaussian (RBF) kernel, without computing the pairwise kernel matrix.

Random Fourier features approximate the kernel (Rahimi and Recht, 2007), giving a linear problem of fixed dimension.
The epsilon-insensitive loss is minimised by iteratively reweighted least squares (IRLS), one pass per iteration.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from lotline.models.base import Block, Examples, Model, Regressor
from lotline.models.scaling import Scaling

# Smoothing width at the loss's two non-differentiable points, in standard deviations of the label.
LOSS_SMOOTHING = 0.01


@dataclass(frozen=True)
class KernelModel(Model):
    """Linear model on random Fourier features of the standardised inputs. The first is a constant intercept term."""

    scaling: Scaling
    frequencies: np.ndarray
    phases: np.ndarray
    coefficients: np.ndarray

    def waves(self, features: np.ndarray) -> np.ndarray:
        """Compute each row's random Fourier features. The inner product of two rows approximates their kernel."""
        return np.cos(
            self.scaling.inputs(features) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        return self.scaling.labels(self.waves(features) @ self.coefficients)


@dataclass(frozen=True)
class SupportVectorRegressor(Regressor):
    """Regressor that minimises ``cost`` times the epsilon-insensitive loss plus half the squared coefficient norm.

    ``epsilon`` is measured in standard deviations of the label. The kernel is ``exp(-gamma * d)``, where d is the
    mean squared difference between two rows' standardised features.
    """

    cost: float = 1.0
    epsilon: float = 0.1
    gamma: float = 0.25
    waves: int = 384
    passes: int = 8
    seed: int = 1

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[KernelModel]:
        """Fit one model per held-out fold, training on the remaining folds."""
        rng = np.random.default_rng(self.seed)
        n_features = len(examples.features)
        frequencies = rng.normal(
            0, np.sqrt(2 * self.gamma / n_features), (n_features, self.waves)
        ).astype(np.float32)
        phases = rng.uniform(0, 2 * np.pi, self.waves).astype(np.float32)
        penalty = np.eye(self.waves) / self.cost
        frequencies[:, 0] = phases[0] = penalty[0, 0] = 0
        # Each pass only sums over rows, so no shuffle is needed.
        with examples.blocks(Block.compact) as blocks:
            models = {
                fold: KernelModel(scaling, frequencies, phases, np.zeros(self.waves))
                for fold, scaling in Scaling.by_fold(blocks, folds).items()
            }
            for _ in range(self.passes):
                for fold, (gram, rhs) in zip(
                    folds, blocks.total(partial(self._equations, models))
                ):
                    if models[fold].scaling.weight:
                        models[fold] = replace(
                            models[fold],
                            coefficients=np.linalg.solve(gram + penalty, rhs),
                        )
        return list(models.values())

    def _equations(self, models: Mapping[int, KernelModel], block: Block) -> list:
        """Compute a block's contribution to each model's IRLS normal equations.

        The loss is the mean distance to the two bounds of the epsilon tube, minus epsilon. Each distance is replaced
        by a quadratic upper bound.
        """
        equations = []
        for fold, model in models.items():
            fourier_features = model.waves(block.features)
            bounds = model.scaling.targets(block.label) + np.array(
                [[-self.epsilon], [self.epsilon]]
            )
            distances = np.maximum(
                np.abs(bounds - fourier_features @ model.coefficients), LOSS_SMOOTHING
            )
            irls_weights = block.weights_without(fold) / (2 * distances)
            weighted = fourier_features * np.sqrt(irls_weights.sum(axis=0))[:, None]
            equations.append(
                [
                    weighted.T @ weighted,
                    (irls_weights * bounds).sum(axis=0) @ fourier_features,
                ]
            )
        return equations
