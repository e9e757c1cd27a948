"""Baseline regressor: the median training label, which is the best constant prediction under absolute error."""

from collections.abc import Sequence
from dataclasses import dataclass

from lotline.models.base import Examples, Regressor
from lotline.models.linear import LinearModel
from lotline.operators.quantiles import quantiles
from lotline.session import run_concurrently


@dataclass(frozen=True)
class TrainMedian(Regressor):
    """Predicts the exact, unweighted median of the training labels."""

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[LinearModel]:
        """Fit one constant model per fold, training on the other folds."""

        def fit_fold(fold: int) -> LinearModel:
            (median,) = quantiles(examples.rows_without(fold), examples.label, [0.5])
            return LinearModel(median or 0.0, [0.0] * len(examples.features))

        return run_concurrently(examples.rows.sparkSession, fit_fold, folds)
