"""Gaussian mixture model over latitude and longitude, fitted by expectation-maximisation (EM).

Spark ML's GaussianMixture initialises randomly and cannot stop a component from collapsing onto co-located sales.
This implementation takes initial centres and applies a variance floor. Each iteration aggregates the points into
six sufficient statistics per component.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lotline.models.blocks import Blocks, apply_matrix_udf
from lotline.schema import COORDINATES
from lotline.session import create_small_dataframe

log = logging.getLogger(__name__)

# Added to every variance, in square degrees, so that no component is narrower than about 100 metres.
VARIANCE_FLOOR = 1e-6

# EM has converged when the mean log-likelihood improves by less than this.
LIKELIHOOD_TOLERANCE = 1e-3
MAX_PASSES = 100

# Bounds the size of the points-by-components score matrix held in memory.
POINTS_PER_BATCH = 1024

COMPONENT_COLUMNS = (
    "weight",
    "mean_latitude",
    "mean_longitude",
    "var_latitude",
    "var_longitude",
    "covariance",
)


@dataclass(frozen=True)
class Mixture:
    """Full-covariance Gaussian mixture, stored as one row of ``COMPONENT_COLUMNS`` per component."""

    components: np.ndarray

    @classmethod
    def around(cls, centres: np.ndarray) -> "Mixture":
        """Initialise equally weighted, minimum-variance components at the given centres.

        The first EM iteration then assigns nearly every point to its nearest centre.
        """
        covariances = np.tile([VARIANCE_FLOOR, VARIANCE_FLOOR, 0.0], (len(centres), 1))
        return cls(
            np.column_stack(
                [np.ones(len(centres)) / len(centres), centres, covariances]
            )
        )

    def refined(self, points_df: DataFrame) -> "Mixture":
        """Run EM on (latitude, longitude, weight) rows until convergence or ``MAX_PASSES`` iterations."""
        mixture, log_lik = self, -np.inf
        with Blocks.of(points_df) as blocks:
            for _ in range(MAX_PASSES):
                moments, total_log_lik = blocks.total(mixture._expectation)
                mixture, prev_log_lik, log_lik = (
                    mixture._maximised(moments),
                    log_lik,
                    total_log_lik / moments[0].sum(),
                )
                if log_lik - prev_log_lik < LIKELIHOOD_TOLERANCE:
                    return mixture
        log.warning("the mixture has not converged after %d passes", MAX_PASSES)
        return mixture

    def cluster(self) -> Column:
        """Return the index of each row's most likely component, or null if either coordinate is missing."""
        has_coordinates = (
            col(COORDINATES[0]).isNotNull() & col(COORDINATES[1]).isNotNull()
        )
        cluster_id = apply_matrix_udf(
            self._likeliest, COORDINATES, "int", null_as_zero=True
        )
        return when(has_coordinates & lit(len(self.components) > 0), cluster_id)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row of parameters per component."""
        rows = [
            (cluster_id, *component)
            for cluster_id, component in enumerate(self.components.tolist())
        ]
        return create_small_dataframe(
            spark,
            rows,
            ", ".join(["cluster int", *(f"{n} double" for n in COMPONENT_COLUMNS)]),
        )

    @property
    def _origin(self) -> np.ndarray:
        """Median of the component means. Centring coordinates on it avoids precision loss when squaring them."""
        return np.median(self.components[:, 1:3], axis=0)

    def _monomials(self, points: np.ndarray) -> np.ndarray:
        x, y = points - self._origin[:, None]
        return np.array([np.ones_like(x), x, y, x * x, y * y, x * y])

    def _log_densities(self, monomials: np.ndarray) -> np.ndarray:
        """Compute the weighted log density for each point and component.

        Each is a polynomial in the coordinates, so a single matrix product evaluates them all.
        """
        weight, _, _, var_x, var_y, covariance = self.components.T
        x, y = (self.components[:, 1:3] - self._origin).T
        determinant = var_x * var_y - covariance**2
        a = var_y / determinant
        b = var_x / determinant
        c = -covariance / determinant
        intercept = (
            np.log(weight / (2 * np.pi * np.sqrt(determinant)))
            - (a * x * x + b * y * y) / 2
            - c * x * y
        )
        return monomials.T @ np.array(
            [intercept, a * x + c * y, b * y + c * x, -a / 2, -b / 2, -c]
        )

    def _likeliest(self, points: np.ndarray) -> pa.Array:
        cluster_ids = [
            self._log_densities(self._monomials(batch)).argmax(axis=1)
            for batch in _pieces(points)
        ]
        return pa.array(np.concatenate(cluster_ids), pa.int32())

    def _expectation(self, block: np.ndarray) -> list:
        """Run the E-step on a block, returning responsibility-weighted moments and the total log-likelihood."""
        moments = np.zeros((6, len(self.components)))
        log_lik = 0.0
        for batch in _pieces(block):
            monomials = self._monomials(batch[:2])
            weight = batch[2]
            log_densities = self._log_densities(monomials)
            max_log_density = log_densities.max(axis=1)
            # Clip at e^-100: smaller values are negligible and could underflow into slow subnormal floats.
            densities = np.exp(
                np.maximum(log_densities - max_log_density[:, None], -100)
            )
            density_sums = densities.sum(axis=1)
            moments += (monomials * (weight / density_sums)) @ densities
            log_lik += weight @ (max_log_density + np.log(density_sums))
        return [moments, log_lik]

    def _maximised(self, moments: np.ndarray) -> "Mixture":
        _, x, y, xx, yy, xy = moments / moments[0]
        var_x = np.maximum(xx - x * x, 0)
        var_y = np.maximum(yy - y * y, 0)
        covariance = np.clip(
            xy - x * y, -np.sqrt(var_x * var_y), np.sqrt(var_x * var_y)
        )
        weights = moments[0] / moments[0].sum()
        means = self._origin + np.column_stack([x, y])
        return Mixture(
            np.column_stack(
                [
                    weights,
                    means,
                    var_x + VARIANCE_FLOOR,
                    var_y + VARIANCE_FLOOR,
                    covariance,
                ]
            )
        )


def _pieces(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, points.shape[1] // POINTS_PER_BATCH + 1, axis=1)
