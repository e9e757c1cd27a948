"""Tests for the full feature tables, checked against a step-by-step pandas reference implementation."""

import logging

import numpy as np
import pandas as pd
import pytest

from lotline.plans import preparation
from lotline.plans.splitting import split_fourth_quarter_holdout
from lotline.schema import (
    ATTRIBUTES,
    LOG_ATTRIBUTES,
    MEAN_IMPUTED_ATTRIBUTES,
    RATIOS,
    REGION_MEASURES,
    REGIONS,
    SCORING_ATTRIBUTES,
    TEXT_ATTRIBUTES,
)
from tests.samples import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, to_sorted_pandas, run_reference_query

VALID_SALES_SQL = """SELECT *, year(transactiondate) AS year, month(transactiondate) AS month FROM homes
    WHERE logerror IS NOT NULL AND transactiondate IS NOT NULL ORDER BY source_year, row_id"""

parametrize_nonempty_datasets = pytest.mark.parametrize(
    "tables", ["supplied", "awkward"]
)


def apply_reference_cleaning(pdf, attributes, folder):
    pdf, parcels = pdf.assign(
        nacnt=pdf[list(attributes)].isna().sum(axis=1)
    ), run_reference_query(folder, "FROM parcels")
    for name in TEXT_ATTRIBUTES:
        pdf[name] = pdf[name].map(
            {
                text: code
                for code, text in enumerate(sorted(set(parcels[name].dropna())), 1)
            }
        )
    means = run_reference_query(folder, VALID_SALES_SQL)[
        list(MEAN_IMPUTED_ATTRIBUTES)
    ].mean()
    fill_values = {"airconditioningtypeid": 5, "heatingorsystemtypeid": 13, **means}
    pdf = pdf.select_dtypes("number").fillna(fill_values).fillna(0)
    pdf[["latitude", "longitude", "rawcensustractandblock", "censustractandblock"]] /= [
        1e6,
        1e6,
        1e6,
        1e12,
    ]
    return pdf


def assert_features(actual, pdf, training, attributes):
    """Assert that every column matches the reference. Cluster assignments are taken as given and tested separately."""
    expected = {name: pdf[name].to_numpy() for name in pdf}
    for group_col in (*REGIONS, "cluster", "yearbuilt"):
        groups = training.groupby(group_col)
        statistics = {
            f"{measure}_{group_col}": groups[measure].mean()
            for measure in REGION_MEASURES
        }
        statistics |= {
            f"{group_col}_cnt": groups.size(),
            f"{group_col}_std": groups["logerror"].std(),
        }
        expected |= {
            name: pdf[group_col].map(values).fillna(0)
            for name, values in statistics.items()
        }
    x, y = (
        (pdf[axis] - training[axis].mean()).round(11) + 0.0
        for axis in ("latitude", "longitude")
    )
    expected |= {"radius": x * x + y * y, "polar_angle": np.arctan2(x, y)}
    expected |= {
        f"{a}_d_{b}": (pdf[a] / pdf[b]).where(pdf[b] != 0, 0) for a, b in RATIOS
    }
    expected |= {
        f"latitude_{tag}_longitude": pdf["latitude"] * pdf["longitude"]
        for tag in ("m", "mul")
    }
    expected |= {
        f"latitude_{tag}_longitude": pdf["latitude"] + pdf["longitude"]
        for tag in ("a", "add")
    }
    expected |= {
        n: np.log(np.select([pdf[n] > 0, pdf[n] == 0], [pdf[n], 0.1], 0.01))
        for n in LOG_ATTRIBUTES
    }
    expected["numeric_attributes"] = np.transpose(
        [expected[n] for n in attributes if n not in TEXT_ATTRIBUTES]
    )
    expected["cluster_means"] = np.transpose(
        [expected[f"{measure}_cluster"] for measure in sorted(REGION_MEASURES)]
    )
    for name in actual:
        is_integer = pd.api.types.is_integer_dtype(actual[name])
        np.testing.assert_allclose(
            actual[name].tolist(),
            expected[name],
            0 if is_integer else 1e-6,
            1e-9,
            err_msg=name,
        )


@parametrize_nonempty_datasets
def test_training_and_scoring_features(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sales = apply_reference_cleaning(
        run_reference_query(folder, VALID_SALES_SQL), SCORING_ATTRIBUTES, folder
    )
    q1, q3 = sales["logerror"].quantile([0.25, 0.75])
    inliers = sales[
        sales["logerror"].between(
            q1 - 2.5 * (q3 - q1), q3 + 2.5 * (q3 - q1), inclusive="neither"
        )
    ]
    training = to_sorted_pandas(
        preparation.prepare_training_features(spark, folder), "source_year", "row_id"
    )
    inliers = inliers.assign(cluster=training["cluster"].to_numpy())
    assert_features(training, inliers, inliers, SCORING_ATTRIBUTES)

    scoring = to_sorted_pandas(
        preparation.prepare_scoring_features(spark, folder), "parcelid", "year"
    )
    template_parcels = apply_reference_cleaning(
        run_reference_query(folder, "FROM listed ORDER BY parcelid, year"),
        SCORING_ATTRIBUTES,
        folder,
    )
    assert_features(
        scoring,
        template_parcels.assign(cluster=scoring["cluster"]),
        inliers,
        SCORING_ATTRIBUTES,
    )
    joined = training.merge(
        scoring, left_on=["parcelid", "source_year"], right_on=["parcelid", "year"]
    )
    assert joined["cluster_x"].tolist() == joined["cluster_y"].tolist()


@parametrize_nonempty_datasets
def test_tuning_snapshot(spark, request, tables):
    folder = request.getfixturevalue(tables)
    actual = to_sorted_pandas(
        preparation.prepare_tuning_snapshot(spark, folder), "source_year", "row_id"
    )
    sales = apply_reference_cleaning(
        run_reference_query(folder, VALID_SALES_SQL), ATTRIBUTES, folder
    ).assign(cluster=actual["cluster"])
    assert_features(actual.drop(columns="split"), sales, sales, ATTRIBUTES)
    assert actual["split"].equals(
        to_sorted_pandas(
            split_fourth_quarter_holdout(spark, folder), "source_year", "row_id"
        )["split"]
    )
    assert len(preparation.Prepared.for_tuning(spark, folder).features) == 112


def test_snapshot_is_reused_only_with_same_parameters(spark, awkward, caplog):
    default = preparation.Prepared.for_tuning(spark, awkward)
    assert preparation.Prepared.for_tuning(spark, awkward).folder == default.folder
    with caplog.at_level(logging.INFO, "lotline"):
        custom = preparation.Prepared.for_tuning(
            spark, awkward, fence_factor=0.5, clusters=3
        )
    assert (
        "null, NaN or infinite feature cells: 0 rows" in caplog.text
        and "outlier fences" in caplog.text
    )
    assert custom.sales().select("cluster").distinct().count() == 3
    assert (
        custom.sales().where("split = 'trimmed'").count()
        > default.sales().where("split = 'trimmed'").count()
    )


def test_features_are_independent_of_file_layout_and_other_template_parcels(
    spark, awkward, tmp_path
):
    tables = make_edge_case_tables()
    tables["score_template"] = tables["score_template"][:40]
    for part in range(2):
        write_tables(
            tmp_path,
            {name: table[::-1][part::2] for name, table in tables.items()},
            part,
        )
    full_df, subset_df = (
        preparation.prepare_scoring_features(spark, folder)
        for folder in (awkward, str(tmp_path))
    )
    assert_same_rows(subset_df.toArrow(), full_df.where("parcelid < 50").toArrow())


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_training_features,
        preparation.prepare_scoring_features,
        preparation.prepare_tuning_snapshot,
    ],
)
def test_empty_tables_give_empty_features(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_lookup_joins_output_fewer_columns_than_features(spark, supplied):
    prepared = preparation.Prepared.for_scoring(spark, supplied)
    plan = prepared.parcels()._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert plan.output().size() < 0.6 * len(prepared.features)
