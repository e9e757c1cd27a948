"""Spatial clustering of home sales with k-means and k-means-initialised Gaussian mixtures.

Both are fitted on distinct points weighted by row count, so duplicate coordinates add no training cost.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    rint,
)

from lotline.models.blocks import choose_num_partitions
from lotline.models.mixture import Mixture
from lotline.schema import COORDINATES
from lotline.session import measured, create_small_dataframe

log = logging.getLogger(__name__)

# Coordinates are rounded to about a centimetre so that floating-point noise in imputed values cannot change the
# order of the points, which would change the seeded initialisation.
STEPS_PER_DEGREE = 1e7

# K-means has converged when every centre moves less than this many degrees.
CENTRE_TOLERANCE = 1e-3
MAX_PASSES = 300

# Approximate centres are enough to initialise a mixture.
INIT_PASSES = 5


@dataclass(frozen=True)
class ClusterCentres:
    """K-means centres, stored as one (latitude, longitude) row per centre."""

    points: np.ndarray

    def cluster(self) -> Column:
        """Return the index of the nearest centre (the lowest on ties), or null if either coordinate is null."""
        distance_exprs = ", ".join(
            f"pow(latitude - {x!r}D, 2) + pow(longitude - {y!r}D, 2)"
            for x, y in self.points.tolist()
        )
        distances = expr(f"array({distance_exprs})").cast("array<double>")
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per centre."""
        rows = [
            (cluster_id, *point)
            for cluster_id, point in enumerate(self.points.tolist())
        ]
        return create_small_dataframe(
            spark, rows, "cluster int, center_latitude double, center_longitude double"
        )


def fit_centres(
    df: DataFrame, num_clusters: int = 50, seed: int = 10
) -> ClusterCentres:
    """Fit k-means on rows with both coordinates, capping ``num_clusters`` at the number of distinct points."""
    return ClusterCentres(
        _fit_k_means(*_weighted_points(df), num_clusters, seed, MAX_PASSES)
    )


def fit_mixture(df: DataFrame, num_components: int = 125, seed: int = 1) -> Mixture:
    """Fit a Gaussian mixture on rows with both coordinates, capping ``num_components`` at the distinct point count."""
    points_df, num_points = _weighted_points(df)
    initial_mixture = Mixture.around(
        _fit_k_means(points_df, num_points, num_components, seed, INIT_PASSES)
    )
    return initial_mixture.refined(points_df) if num_points else initial_mixture


def _weighted_points(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct points in deterministic order, with row counts as ``weight``, and the number of points."""
    rounded_cols = [
        (rint(col(name) * STEPS_PER_DEGREE) / STEPS_PER_DEGREE).alias(name)
        for name in COORDINATES
    ]
    points_df = (
        df.select(*rounded_cols)
        .dropna()
        .groupBy(*COORDINATES)
        .agg(count("*").alias("weight"))
    )
    points_df, (num_points,) = measured(points_df, count("*"))
    repartitioned_df = points_df.repartition(
        choose_num_partitions(points_df, num_points), *COORDINATES
    )
    return repartitioned_df.sortWithinPartitions(*COORDINATES), num_points


def _fit_k_means(
    points_df: DataFrame, num_points: int, num_clusters: int, seed: int, max_iter: int
) -> np.ndarray:
    if num_points <= num_clusters:
        return np.array(sorted(points_df.select(*COORDINATES).collect())).reshape(-1, 2)
    if num_clusters == 1:
        means = [
            F.sum(col("weight") * col(name)) / F.sum("weight") for name in COORDINATES
        ]
        return np.array(points_df.agg(*means).collect())
    vectors_df = points_df.select(
        array_to_vector(array(*COORDINATES)).alias("features"), "weight"
    )
    estimator = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_iter,
        tol=CENTRE_TOLERANCE,
        weightCol="weight",
    )
    # Initialisation can return too few centres when distant outliers dominate the sampling. Retry with more steps.
    while len((model := estimator.fit(vectors_df)).clusterCenters()) < num_clusters:
        estimator.setInitSteps(2 * estimator.getInitSteps())
    if model.summary.numIter >= MAX_PASSES:
        log.warning("k-means has not converged after %d passes", MAX_PASSES)
    return np.array(model.clusterCenters())
