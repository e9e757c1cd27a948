"""Property checks for holdout splits and approximate percentiles, whose exact output is unspecified."""

import numpy as np
import pandas as pd
import pytest

from lotline.operators.splits import exact_sample_mask, fold_starts, with_folds
from lotline.plans import sketches, splitting
from tests.samples import make_edge_case_tables, write_tables
from tests.support import to_sorted_pandas, run_reference_query

KEY = ("source_year", "row_id")

parametrize_nonempty_datasets = pytest.mark.parametrize(
    "tables", ["supplied", "awkward"]
)


@parametrize_nonempty_datasets
def test_random_holdout_has_exact_size_and_is_unbiased(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = run_reference_query(
        data_dir,
        "SELECT * FROM sales WHERE logerror IS NOT NULL ORDER BY source_year, row_id",
    )
    actual = to_sorted_pandas(splitting.split_random_holdout(spark, data_dir), *KEY)
    is_holdout = actual["split"] == "holdout"
    assert actual["logerror"].tolist() == sales["logerror"].tolist()
    assert is_holdout.sum() == -(-len(sales) // 5)
    assert is_holdout.groupby(actual["source_year"]).mean().between(0.15, 0.25).all()


@parametrize_nonempty_datasets
def test_fourth_quarter_holdout_is_untrimmed(spark, request, tables):
    actual = to_sorted_pandas(
        splitting.split_fourth_quarter_holdout(spark, request.getfixturevalue(tables)),
        *KEY
    )
    holdout = actual.query("split == 'holdout'")
    others = actual.query("split != 'holdout'")
    assert (holdout["month"] >= 10).all()
    assert len(holdout) == -(-3 * (actual["month"] >= 10).sum() // 10)
    q1, q3 = others["logerror"].quantile([0.25, 0.75])
    is_inlier = others["logerror"].between(
        q1 - 2.5 * (q3 - q1), q3 + 2.5 * (q3 - q1), inclusive="neither"
    )
    assert others["split"].tolist() == np.where(is_inlier, "train", "trimmed").tolist()


@pytest.mark.parametrize(
    "job", [splitting.split_random_holdout, splitting.split_fourth_quarter_holdout]
)
def test_splits_depend_on_seed_but_not_on_file_layout(
    spark, awkward, empty, tmp_path, job
):
    for part in range(3):
        write_tables(
            tmp_path,
            {
                name: table[::-1][part::3]
                for name, table in make_edge_case_tables().items()
            },
            part,
        )
    baseline = to_sorted_pandas(job(spark, awkward), *KEY)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(job(spark, str(tmp_path)), *KEY), baseline
    )
    assert not to_sorted_pandas(job(spark, awkward, seed=2), *KEY).equals(baseline)
    assert job(spark, empty).isEmpty()


@pytest.mark.parametrize(
    ("share", "expected"), [(0.0, 0), (0.01, 1), (0.3, 3), (0.95, 10), (1.0, 10)]
)
def test_sample_size_is_rounded_up(spark, share, expected):
    df = spark.range(10)
    assert (
        df.where(exact_sample_mask(df, share, seed=1, key=["id"])).count() == expected
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(10, [0] * 4 + [1] * 3 + [2] * 3), (2, [0, 1]), (1, [0])]
)
def test_larger_folds_come_first(spark, count, expected):
    ids = [
        -(2**63),
        -5,
        0,
        1,
        2**53,
        2**53 + 1,
        2**53 + 2,
        2**53 + 3,
        2**63 - 2,
        2**63 - 1,
    ][:count]
    df = spark.createDataFrame(
        [(2016, row_id) for row_id in ids], "source_year int, row_id bigint"
    )
    assert to_sorted_pandas(with_folds(df), "row_id")["fold"].tolist() == expected


def test_single_fold_is_rejected():
    with pytest.raises(ValueError, match="two folds"):
        fold_starts(10, 1)


def assert_rank_within(values, estimate, quantile, tolerance):
    tolerance += 1 / len(values)
    assert (values < estimate).mean() <= quantile + tolerance and (
        values <= estimate
    ).mean() >= quantile - tolerance


@parametrize_nonempty_datasets
def test_approximate_percentiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    errors = run_reference_query(data_dir, "SELECT logerror FROM sales")[
        "logerror"
    ].dropna()
    actual = sketches.approx_error_percentiles(spark, data_dir).collect()
    assert [(row.percent, row.value_count) for row in actual] == [
        (p, len(errors)) for p in (1, 25, 50, 75, 99)
    ]
    for row in actual:
        assert_rank_within(errors, row.estimate, row.percent / 100, 1e-4)


@parametrize_nonempty_datasets
def test_approximate_zip_medians_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    parcels = run_reference_query(data_dir, "SELECT * FROM parcels WHERE year = 2017")
    values = parcels.melt("regionidzip", sketches.ZIP_MEDIAN_ATTRIBUTES).dropna()
    groups = dict(list(values.groupby(["regionidzip", "variable"])))
    actual = sketches.approx_zip_medians(spark, data_dir).collect()
    assert {row[:2]: row.value_count for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        assert_rank_within(groups[row[:2]]["value"], row.median_estimate, 0.5, 1e-3)


def test_empty_input_returns_null_estimates(spark, empty):
    assert {
        row[1:] for row in sketches.approx_error_percentiles(spark, empty).collect()
    } == {(None, 0)}
