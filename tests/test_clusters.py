"""Tests that location clustering recovers known parameters and assigns each parcel to its best-fitting cluster."""

import numpy as np
import pandas as pd
import pytest

from lotline.models.clusters import fit_centres, fit_mixture
from lotline.models.mixture import COMPONENT_COLUMNS
from lotline.plans.clustering import (
    location_clusters_gaussian,
    location_clusters_kmeans,
)
from lotline.plans.exploration import cluster_ellipses
from tests.support import to_sorted_pandas, run_reference_query

SELECT_DEGREES_SQL = "SELECT latitude / 1e6, longitude / 1e6 FROM"


def log_densities(points, components):
    log_probs = []
    for weight, *mean, var_lat, var_lon, covariance in components:
        cov_matrix = np.array([[var_lat, covariance], [covariance, var_lon]])
        offsets = points - mean
        assert (np.linalg.eigvalsh(cov_matrix) > 0).all()
        mahalanobis_sq = (offsets @ np.linalg.inv(cov_matrix) * offsets).sum(axis=1)
        log_probs.append(
            np.log(weight / (2 * np.pi * np.sqrt(np.linalg.det(cov_matrix))))
            - mahalanobis_sq / 2
        )
    return np.array(log_probs).T


def collect_located_parcels(spark, job, data_dir):
    """Return the job output and points for parcels with both coordinates, asserting that the others have no cluster."""
    points = run_reference_query(
        data_dir, f"{SELECT_DEGREES_SQL} parcels WHERE year = 2017 ORDER BY parcelid"
    ).to_numpy()
    assignments = to_sorted_pandas(job(spark, data_dir), "parcelid").drop(
        columns="parcelid"
    )
    has_coords = np.isfinite(points).all(axis=1)
    assert assignments[~has_coords].isna().all(axis=None) and assignments[
        has_coords
    ].notna().all(axis=None)
    return assignments[has_coords], points[has_coords]


def unexplained_variance_ratio(points, centroids):
    return ((points - centroids) ** 2).sum() / (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_parcels_are_assigned_to_most_likely_gaussian(spark, supplied):
    assignments, points = collect_located_parcels(
        spark, location_clusters_gaussian, supplied
    )
    components = assignments.drop_duplicates().set_index(
        "cluster", verify_integrity=True
    )
    most_likely = log_densities(points, components.values).argmax(axis=1)
    assert components.index[most_likely].tolist() == assignments["cluster"].tolist()
    assert (
        unexplained_variance_ratio(
            points, assignments[["mean_latitude", "mean_longitude"]].values
        )
        < 0.1
    )


def test_parcels_are_assigned_to_nearest_converged_centroid(spark, supplied):
    assignments, points = collect_located_parcels(
        spark, location_clusters_kmeans, supplied
    )
    centroids = (
        assignments.drop_duplicates()
        .set_index("cluster", verify_integrity=True)
        .sort_index()
        .to_numpy()
    )
    sale_points = run_reference_query(supplied, f"{SELECT_DEGREES_SQL} kept").dropna()
    parcel_labels, sale_labels = (
        ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for x in (points, sale_points.values)
    )
    assert (
        len(centroids) == 50
        and parcel_labels.tolist() == assignments["cluster"].tolist()
    )
    assert (
        np.linalg.norm(
            sale_points.groupby(sale_labels).mean() - centroids, axis=1
        ).max()
        < 0.01
    )
    assert unexplained_variance_ratio(points, centroids[parcel_labels]) < 0.05


@pytest.mark.parametrize("tables", ["supplied", "awkward"])
def test_ellipses_form_mixture_with_higher_likelihood_than_single_gaussian(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    ellipses = to_sorted_pandas(cluster_ellipses(spark, data_dir), "cluster")
    points = run_reference_query(data_dir, f"{SELECT_DEGREES_SQL} studied").dropna()
    assert ellipses["cluster"].tolist() == list(
        range(min(125, len(points.drop_duplicates())))
    )
    assert ellipses["weight"].sum() == pytest.approx(1)
    np.testing.assert_allclose(
        ellipses["weight"] @ ellipses[["mean_latitude", "mean_longitude"]],
        points.mean(),
    )
    log_probs = log_densities(points.values, ellipses[list(COMPONENT_COLUMNS)].values)
    assert (
        ellipses["row_count"].tolist()
        == np.bincount(log_probs.argmax(axis=1), minlength=len(ellipses)).tolist()
    )
    single_gaussian = [1, *points.mean(), *points.cov(ddof=0).values.ravel()[[0, 3, 1]]]
    assert (
        np.logaddexp.reduce(log_probs, axis=1).sum()
        > log_densities(points.values, [single_gaussian]).sum()
    )


def test_fit_mixture_recovers_known_parameters(spark):
    true_components = np.array(
        [
            [0.3, 34.0, -118.0, 4e-3, 1e-3, 1.5e-3],
            [0.7, 34.3, -118.2, 2e-3, 5e-3, -2e-3],
        ]
    )
    rng = np.random.default_rng(1)
    points = [
        rng.multivariate_normal((x, y), [[a, c], [c, b]], int(20_000 * w))
        for w, x, y, a, b, c in true_components
    ]
    points_df = spark.createDataFrame(
        pd.DataFrame(np.vstack(points), columns=["latitude", "longitude"])
    )
    np.testing.assert_allclose(
        sorted(fit_mixture(points_df, 2).components.tolist()),
        true_components,
        rtol=0.08,
    )


@pytest.mark.parametrize(
    ("distinct", "count"), [(0, 5), (1, 5), (5, 5), (6, 5), (9, 8), (6, 1)]
)
def test_cluster_count_is_capped_by_distinct_points(spark, distinct, count):
    points = [(34 + 1e-6 * 8.0**i, -118.0) for i in range(distinct)]
    points_df = spark.createDataFrame(
        points * 3 + [(None, 1.0)], "latitude double, longitude double"
    )
    mixture = fit_mixture(points_df, count)
    assert (
        len(fit_centres(points_df, count).points)
        == len(mixture.components)
        == min(distinct, count)
    )
    assert np.isfinite(mixture.components).all()
    assert points_df.where(mixture.cluster().isNull()).count() == 1
