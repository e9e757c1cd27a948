"""Tests for the generic operators, with thresholds lowered to also cover the large-data code paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, nullif, when

from lotline.functions.geometry import covariance_ellipse
from lotline.functions.numeric import format_four_decimals
from lotline.operators import encoding, lookup, quantiles
from lotline.operators.correlation import compute_correlations
from lotline.operators.ordering import RowNumbering
from lotline.operators.profiling import has_null_or_nonfinite, unusable_cells
from tests.support import to_sorted_pandas

RNG = np.random.default_rng(3)

SAMPLES = {
    "heavy tails": RNG.standard_cauchy(3000),
    "ties": RNG.integers(-2, 3, 3000) * 0.1,
    "far from zero": 1e9 + RNG.random(3000),
    "neighbouring doubles": 1 + RNG.integers(0, 50, 3000) * 2.0**-52,
    "extremes": np.array([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e300]),
    "one value": np.array([2.5]),
}
QUANTILE_PROBABILITIES = {
    "lowest": 0.0,
    "p01": 0.01,
    "median": 0.5,
    "q3": 0.75,
    "highest": 1.0,
}


@pytest.fixture(params=["as shipped", "tiny cells"])
def cell_limits(request, monkeypatch):
    if request.param == "tiny cells":
        monkeypatch.setattr(quantiles, "CELL_PARTS", 16)
        monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 20)


@pytest.mark.parametrize("name", SAMPLES)
def test_quantiles_are_exact(spark, cell_limits, name):
    df = spark.createDataFrame(
        [(value,) for value in [*SAMPLES[name].tolist(), None, np.nan, np.inf]],
        "v double",
    )
    actual = quantiles.quantiles(df, "v", list(QUANTILE_PROBABILITIES.values()))
    np.testing.assert_allclose(
        actual,
        np.quantile(SAMPLES[name], list(QUANTILE_PROBABILITIES.values())),
        rtol=1e-15,
    )


def test_group_quantiles_are_exact_and_include_null_group(spark, cell_limits):
    samples = SAMPLES | {None: np.arange(10.0)}
    records = [
        (name, value) for name, values in samples.items() for value in values.tolist()
    ] + [("none", None)]
    df = spark.createDataFrame(records, "g string, v double")
    actual = quantiles.group_quantiles(df, ["g"], "v", QUANTILE_PROBABILITIES).collect()
    assert {row.g for row in actual} == set(samples)
    for name, *values in actual:
        np.testing.assert_allclose(
            values,
            np.quantile(samples[name], list(QUANTILE_PROBABILITIES.values())),
            rtol=1e-15,
        )


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbering = RowNumbering(spark.range(0, 3000, 3).repartition(5), ["id"])
    assert numbering.rows.rdd.getNumPartitions() > 1
    assert to_sorted_pandas(numbering.rows, "id")["position"].tolist() == list(
        range(1000)
    )


def test_large_lookup_uses_sort_merge_join_and_matches_broadcast_result(
    spark, monkeypatch
):
    join_key = (
        when(col("id") % 3 == 0, 7).when(col("id") % 10 != 1, col("id")).alias("k")
    )
    df = spark.range(600).select("id", join_key)
    lookup_table = lookup.Lookup.of(
        spark.range(300).select(
            nullif("id", lit(0)).alias("k"), (col("id") * 2).alias("v")
        )
    )
    broadcast_result = to_sorted_pandas(lookup_table.attach(df, ["k"]), "id")
    assert broadcast_result["v"][:3].tolist() == [14, 0, 4]

    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 100)
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 25)
    sort_merge_df = lookup_table.attach(df, ["k"])
    assert (
        "SortMergeJoin" in sort_merge_df._jdf.queryExecution().executedPlan().toString()
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(sort_merge_df, "id"), broadcast_result
    )


def test_unseen_category_gets_same_code_as_null(spark):
    encoder = encoding.TextCodes.fit(
        spark.createDataFrame([("b",), ("",), ("B",)], "t string"), ["t"]
    )
    df = spark.createDataFrame(
        list(enumerate(["", "B", "b", "new", None])), "n int, t string"
    )
    assert to_sorted_pandas(encoder.encode(df, ["t"]), "n")["t"].tolist() == [
        1,
        2,
        3,
        0,
        0,
    ]


def test_one_hot_rejects_too_many_categories(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 3)
    with pytest.raises(ValueError, match="categories"):
        encoding.OneHot.fit(spark.range(4), "id")


def test_correlations_are_numerically_stable_with_large_offset(spark):
    noise = RNG.integers(0, 1000, (2, 500)).astype(float)
    df = spark.createDataFrame(
        pd.DataFrame({"a": 7e9 + noise[0], "b": noise.sum(axis=0)})
    ).repartition(7)
    expected = np.corrcoef(noise[0], noise.sum(axis=0))[0, 1]
    assert compute_correlations(df, ["b", "a"]).first().correlation == pytest.approx(
        expected
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_constant_column_check_uses_pairwise_complete_rows(spark, partitions):
    records = [
        (1e9, 1e9, None),
        *((0.1, 0.1 + 1e-6 * step, float(step)) for step in range(9)),
    ]
    df = spark.createDataFrame(
        records, "flat double, rising double, step double"
    ).coalesce(partitions)
    actual = dict(
        compute_correlations(df, df.columns)
        .where("column_b = 'step'")
        .select("column_a", "correlation")
        .head(2)
    )
    assert actual == {"flat": None, "rising": pytest.approx(1)}


def test_row_predicate_detects_null_or_nonfinite_values(spark):
    values = [0.0, -1.7e308, None, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame(
        [(value, -1.7e308, -3) for value in values], "a double, b double, c int"
    )
    assert [
        row[0] for row in df.select(has_null_or_nonfinite(df.columns)).collect()
    ] == [False] * 2 + [True] * 4


def test_unusable_cells_reports_key_column_and_reason(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 2), (2, np.nan, None), (3, -np.inf, 0)], "k int, a float, b int"
    )
    actual = sorted(map(tuple, unusable_cells(df, ["k"], ["a", "b"]).collect()))
    assert actual == [(2, "a", "nan"), (2, "b", "null"), (3, "a", "negative_infinity")]


def test_format_four_decimals_matches_python_rounding(spark):
    values = [
        *(np.arange(-3000, 3000) * 0.00005).tolist(),
        -0.0,
        -1e-9,
        0.03125,
        0.09375,
        123456789.12345,
    ]
    df = spark.createDataFrame([(value,) for value in values], "v double")
    assert [row[0] for row in df.select(format_four_decimals(col("v"))).collect()] == [
        f"{value:.4f}" for value in values
    ]


def test_covariance_ellipse_matches_eigendecomposition(spark):
    covariances = [root @ root.T for root in RNG.normal(size=(20, 2, 2))]
    covariances += [np.diag([1.0, 4.0]), np.diag([4.0, 1.0])]
    df = spark.createDataFrame(
        [c.ravel()[[0, 3, 1]].tolist() for c in covariances],
        "e double, n double, c double",
    )
    for covariance, actual in zip(
        covariances,
        df.withColumns(covariance_ellipse(*map(col, "enc"))).collect(),
        strict=True,
    ):
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        angle = np.degrees(np.arctan2(eigenvectors[1, 1], eigenvectors[0, 1])) % 180
        assert (actual.minor_axis, actual.major_axis, actual.angle) == pytest.approx(
            (*2 * np.sqrt(2 * eigenvalues), angle)
        )
