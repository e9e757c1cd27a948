"""Linear regression trained with Spark ML's iterative L-BFGS solver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import avg, stddev_pop

from lotline.models.base import Examples, Regressor
from lotline.models.linear import LinearModel


@dataclass(frozen=True)
class GradientDescent(Regressor):
    """Minimises half the mean squared error plus ``alpha/2 * sum(c**2)``, to within a convergence tolerance.

    The cost of each iteration is linear rather than quadratic in the number of features, which suits very wide tables.
    """

    alpha: float = 1e-4
    max_passes: int = 100
    tolerance: float = 1e-6

    def fit_without(
        self, examples: Examples, folds: Sequence[int]
    ) -> list[LinearModel]:
        """Fit one model per fold, training on the other folds."""
        return [self._fit(examples, fold) for fold in folds]

    def _fit(self, examples: Examples, fold: int) -> LinearModel:
        train_df = examples.rows_without(fold).withColumn(
            "_weight", examples.row_weight
        )
        label_mean, label_stddev = train_df.agg(
            avg(examples.label), stddev_pop(examples.label)
        ).first()
        if not label_stddev:
            return LinearModel(label_mean or 0.0, [0.0] * len(examples.features))
        assembled_df = VectorAssembler(
            inputCols=list(examples.features), outputCol="_features"
        ).transform(train_df)
        model = LinearRegression(
            featuresCol="_features",
            labelCol=examples.label,
            weightCol="_weight",
            solver="l-bfgs",
            standardization=False,
            # Compensate for Spark ML dividing the L2 penalty by the label's standard deviation.
            regParam=self.alpha * label_stddev,
            maxIter=self.max_passes,
            tol=self.tolerance,
        ).fit(assembled_df.select("_features", examples.label, "_weight"))
        return LinearModel(model.intercept, model.coefficients.toArray().tolist())
