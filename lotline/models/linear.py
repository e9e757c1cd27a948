"""Linear models.

Least squares, ridge, lasso and elastic net need only one pass. Each block is reduced to the triangular factor of
its QR decomposition, and factors merge by being stacked and decomposed again (Demmel et al., 2012). The result has
one line per feature yet determines every squared error exactly, for all folds and all penalties at once.
"""

from abc import abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from lotline.models.base import HOLDOUT, Block, Examples, Model, Regressor

# A column, or a combination of columns, that keeps less than this share of its length is constant or redundant.
DEGENERACY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel(Model):
    """An intercept and one coefficient per feature."""

    intercept: float
    coefficients: Sequence[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """One prediction per row."""
        return self.intercept + (np.asarray(self.coefficients)[:, None] * features).sum(
            axis=0
        )

    def column(self, features: Sequence[str]) -> Column:
        """The prediction as a plain expression."""
        terms = [
            f"{value!r}D * `{name}`"
            for name, value in zip(features, self.coefficients, strict=True)
            if value
        ]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))


class _QRRegressor(Regressor):
    """A regressor that solves its problem on the merged factor in place of the rows."""

    fit_intercept = True

    @abstractmethod
    def _solve(self, x: np.ndarray, y: np.ndarray, weight: float) -> np.ndarray:
        """The coefficients, where ``|y - x @ coefficients|²`` is the weighted squared error of all fitted rows."""

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[LinearModel]:
        """One model per fold, fitted on the other folds."""
        factors = examples.once(_factors_by_fold)
        width = len(examples.features)
        return [
            self._model(
                _merge_qr_factors(
                    (r for f, r in factors.items() if f != fold), width + 2
                )
            )
            for fold in folds
        ]

    def _model(self, factor: np.ndarray) -> LinearModel:
        if not factor[0, 0]:
            return LinearModel(0.0, [0.0] * (len(factor) - 2))
        # The first column was all ones, so the first line holds the means and the others the centred columns.
        means = factor[0, 1:] / factor[0, 0] * self.fit_intercept
        columns = factor[int(self.fit_intercept) :, 1:]
        columns = columns * (
            np.linalg.norm(columns, axis=0)
            > DEGENERACY_TOLERANCE * np.linalg.norm(factor[:, 1:], axis=0)
        )
        coefficients = self._solve(columns[:, :-1], columns[:, -1], factor[0, 0] ** 2)
        return LinearModel(
            float(means[-1] - means[:-1] @ coefficients), coefficients.tolist()
        )


@dataclass(frozen=True)
class LeastSquares(_QRRegressor):
    """Ordinary least squares. Of several equally good solutions it takes the shortest."""

    fit_intercept: bool = True

    def _solve(self, x: np.ndarray, y: np.ndarray, weight: float) -> np.ndarray:
        return _solve_least_squares(x, y, 0.0)


@dataclass(frozen=True)
class Ridge(_QRRegressor):
    """Minimises the weighted sum of squared errors plus ``alpha`` times the sum of squared coefficients."""

    alpha: float = 0.001

    def _solve(self, x: np.ndarray, y: np.ndarray, weight: float) -> np.ndarray:
        return _solve_least_squares(x, y, self.alpha)


@dataclass(frozen=True)
class ElasticNet(_QRRegressor):
    """Minimises half the mean squared error plus ``alpha·(r·Σ|c| + (1-r)/2·Σc²)``; with r = 1 it is the lasso."""

    alpha: float = 1.0
    l1_ratio: float = 0.5

    def _solve(self, x: np.ndarray, y: np.ndarray, weight: float) -> np.ndarray:
        curvature = x.T @ x / weight + self.alpha * (1 - self.l1_ratio) * np.eye(
            x.shape[1]
        )
        scale = _safe_scale(np.sqrt(np.diag(curvature)))
        pull = x.T @ y / weight
        penalty = self.alpha * self.l1_ratio
        return (
            _feature_sign_search(
                curvature / np.outer(scale, scale), pull / scale, penalty / scale
            )
            / scale
        )


def _factors_by_fold(examples: Examples) -> dict[int, np.ndarray]:
    def merge(a: dict, b: dict) -> dict:
        return (
            a
            | b
            | {
                fold: _merge_qr_factors([a[fold], b[fold]], len(a[fold]))
                for fold in a.keys() & b.keys()
            }
        )

    return examples.blocks().total(_block_factors, merge)


def _block_factors(block: Block) -> dict[int, np.ndarray]:
    lines = np.vstack(
        [np.ones(len(block.label)), block.features, block.label]
    ) * np.sqrt(block.weight)
    folds = set(np.unique(block.fold).tolist()) - {HOLDOUT}
    return {
        fold: _merge_qr_factors([lines[:, block.fold == fold].T], len(lines))
        for fold in folds
    }


def _merge_qr_factors(matrices: Iterable[np.ndarray], width: int) -> np.ndarray:
    return np.linalg.qr(np.vstack([*matrices, np.zeros((width, width))]), mode="r")


def _safe_scale(scale: np.ndarray) -> np.ndarray:
    return np.where(scale > 0, scale, 1.0)


def _solve_least_squares(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Dollars and room counts differ by many orders of magnitude, so redundancy is sought in columns of length 1."""
    used = x.any(axis=0)
    coefficients = np.zeros(len(used))
    scale = np.linalg.norm(x[:, used], axis=0)
    left, strengths, right = np.linalg.svd(x[:, used] / scale, full_matrices=False)
    informative = strengths > DEGENERACY_TOLERANCE
    directions = (right[informative] / scale).T
    idle = (right[~informative] / scale).T
    # Moving along an idle direction changes no prediction, so the best solution has no part in any of them.
    directions -= idle @ np.linalg.lstsq(idle, directions)[0]
    system = np.vstack([np.diag(strengths[informative]), np.sqrt(penalty) * directions])
    goal = np.concatenate([y @ left[:, informative], np.zeros(len(directions))])
    coefficients[used] = directions @ np.linalg.lstsq(system, goal)[0]
    return coefficients


def _feature_sign_search(
    curvature: np.ndarray, pull: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Minimise ``c'·curvature·c/2 - pull'·c + penalty'·|c|`` by feature-sign search (Lee et al., 2007).

    Unlike coordinate descent it ends at the exact minimum, however strongly the features are correlated.
    """
    point = np.zeros(len(pull))
    curvature = curvature + 1e-13 * np.eye(len(pull))
    for _ in range(100 * len(pull)):
        slope = pull - curvature @ point
        excess = np.where(point == 0, np.abs(slope) - penalty, 0)
        if excess.max() <= DEGENERACY_TOLERANCE * np.abs(pull).max():
            break
        signs = np.sign(point)
        signs[excess.argmax()] = np.sign(slope[excess.argmax()])
        while True:
            active, goal = signs != 0, np.zeros(len(pull))
            goal[active] = np.linalg.solve(
                curvature[np.ix_(active, active)], (pull - penalty * signs)[active]
            )
            flipping = np.flatnonzero(goal * signs < 0)
            if not len(flipping):
                break
            reached = point[flipping] / (point - goal)[flipping]
            point += reached.min() * (goal - point)
            point[flipping[reached.argmin()]] = signs[flipping[reached.argmin()]] = 0
        point = goal
    return point
