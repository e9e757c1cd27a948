"""Tests for linear models, checked against in-memory NumPy solutions or optimality conditions."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from lotline.models.base import Examples, with_predictions
from lotline.models.linear import ElasticNet, LeastSquares, Ridge
from lotline.streaming.jobs import stream_score_parcels
from tests.support import to_sorted_pandas, run_reference_query


@pytest.fixture(params=["supplied", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def kept(folder):
    return run_reference_query(
        folder,
        "SELECT *, month(transactiondate) AS month FROM kept ORDER BY source_year, row_id",
    )


def solve_ridge(x, y, alpha, weights=None, fit_intercept=True):
    """Return the ridge coefficients followed by the intercept."""
    y, weights = np.asarray(y), np.ones(len(y)) if weights is None else weights
    x_offset = np.average(x, 0, weights) * fit_intercept
    y_offset = np.average(y, 0, weights) * fit_intercept
    system = np.vstack(
        [
            (x - x_offset) * np.sqrt(weights)[:, None],
            np.sqrt(alpha) * np.eye(x.shape[1]),
        ]
    )
    scale = np.linalg.norm(system, axis=0)
    coef = (
        np.linalg.lstsq(
            system / scale,
            np.append((y - y_offset) * np.sqrt(weights), [0] * x.shape[1]),
        )[0]
        / scale
    )
    return np.append(coef, y_offset - x_offset @ coef)


def solve_elastic_net(x, y, alpha, l1_ratio):
    covariance = np.cov(x.T, y, ddof=0)
    coef = np.zeros(x.shape[1])
    for _ in range(1000):
        for j, cov_row in enumerate(covariance[:-1]):
            rho = cov_row[-1] - cov_row[:-1] @ coef + cov_row[j] * coef[j]
            coef[j] = (
                np.sign(rho)
                * max(abs(rho) - alpha * l1_ratio, 0)
                / (cov_row[j] + alpha * (1 - l1_ratio))
            )
    return np.append(coef, y.mean() - x.mean(axis=0) @ coef)


def predict(model, x):
    return x @ model[:-1] + model[-1]


def assign_folds(pdf):
    return np.concatenate(
        [
            np.full(len(indices), fold)
            for fold, indices in enumerate(np.array_split(pdf.index, 3))
        ]
    )


@pytest.fixture(params=[3, 200], ids=["fewer rows than features", "many rows"])
def redundant(spark, request):
    a, b, noise = (
        np.random.default_rng(5).integers(0, 100, (3, request.param)).astype(float)
    )
    pdf = pd.DataFrame(
        {"a": a, "b": b, "copy": 1000 * a, "sum": a + b, "constant": 0.1, "zero": 0.0}
    )
    df = spark.createDataFrame(
        pdf.assign(y=a - 2 * b + noise).reset_index()
    ).repartition(3)
    return (
        Examples(df, list(pdf), label="y", key=["index"]),
        pdf.to_numpy(),
        a - 2 * b + noise,
    )


def solve_ridge_exact(x, y, alpha, fit_intercept):
    """Solve ridge by exact Gauss-Jordan elimination. As alpha -> 0, the result approaches the minimum-norm solution."""
    data = np.vectorize(Fraction)(np.column_stack([x, y]))
    data -= fit_intercept * data.sum(axis=0) / len(data)
    system = (data.T @ data + np.eye(data.shape[1], dtype=object) * Fraction(alpha))[
        :-1
    ]
    for index in range(len(system)):
        pivot = system[index] / system[index, index]
        system -= np.outer(system[:, index], pivot)
        system[index] = pivot
    return system[:, -1].astype(float)


@pytest.mark.parametrize(
    ("regressor", "alpha"),
    [
        (LeastSquares(), 1e-40),
        (LeastSquares(fit_intercept=False), 1e-40),
        (Ridge(0.5), 0.5),
    ],
)
def test_collinear_features_give_minimum_norm_solution(redundant, regressor, alpha):
    examples, x, y = redundant
    expected = solve_ridge_exact(x, y, alpha, regressor.fit_intercept)
    np.testing.assert_allclose(
        regressor.fit(examples).coefficients, expected, rtol=1e-7, atol=1e-8
    )


def test_lasso_satisfies_kkt_conditions_on_collinear_features(redundant):
    examples, x, y = redundant
    model = ElasticNet(alpha=2.0, l1_ratio=1.0).fit(examples)
    predictions = to_sorted_pandas(
        with_predictions(examples.rows, examples.features, {"p": model}), "index"
    )["p"]
    np.testing.assert_allclose(predictions, model.predict(x.T))
    neg_gradient = x.T @ (y - predictions) / len(y)
    signs = np.sign(model.coefficients)
    np.testing.assert_allclose(
        neg_gradient[signs != 0], 2.0 * signs[signs != 0], rtol=1e-5
    )
    assert (np.abs(neg_gradient) < 2.0001).all()
