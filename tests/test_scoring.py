"""End-to-end tests for scoring and job output files."""

from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from lotline.plans import assembly, cleaning, exploration, preparation
from tests.support import to_sorted_pandas, run_reference_query

HEADER = ["ParcelId", "201610", "201611", "201612", "201710", "201711", "201712"]

# Fewer trees and a higher learning rate make the scoring model about 30x faster.
FAST_MODEL_PARAMS = {"tree_count": 20, "learning_rate": 0.4}

Q4_SALES_SQL = """SELECT parcelid, 2016 AS year, month(transactiondate) AS month, logerror FROM sales
    WHERE logerror IS NOT NULL AND transactiondate BETWEEN '2016-10-01' AND '2016-12-31'"""


def read_csv(folder: Path, **options) -> pd.DataFrame:
    pdf = pd.concat(
        pd.read_csv(path, float_precision="round_trip", **options)
        for path in folder.glob("*.csv")
    )
    return pdf.sort_values("ParcelId", key=lambda ids: ids.astype(int))


def assert_beats_median_baseline(
    monthly_predictions: pd.DataFrame, folder: str
) -> None:
    sales = run_reference_query(folder, Q4_SALES_SQL).merge(monthly_predictions)
    labels = sales["logerror"]
    assert len(sales) > 150
    assert (labels - sales["prediction"]).abs().mean() < 0.95 * (
        labels - labels.median()
    ).abs().mean()


def test_score_file_can_be_used_as_template(spark, awkward, tmp_path):
    (tmp_path / "template.csv").write_text(
        ",".join(HEADER) + "\n42,0,0,0,0,0,0\n99999,0,0,0,0,0,0\n"
    )
    rows = assembly.assemble_scoring_table(
        spark, awkward, [2017], str(tmp_path / "template.csv")
    ).collect()
    assert sorted(row[:3] for row in rows) == list(
        product([42, 99999], [2017], [10, 11, 12])
    )


@pytest.mark.parametrize(
    "job",
    [
        assembly.assemble_scoring_table,
        preparation.prepare_scoring_features,
    ],
)
def test_rejects_unsupported_scoring_years(spark, tmp_path, job):
    with pytest.raises(ValueError, match="years"):
        job(spark, str(tmp_path), years=[2018])


def test_one_hot_indicators_are_also_written_as_columns(spark, awkward, tmp_path):
    encoded = to_sorted_pandas(
        cleaning.one_hot_land_use(
            spark, awkward, prefix="use", output_dir=str(tmp_path)
        ),
        "parcelid",
    )
    wide = (
        pd.read_parquet(next(tmp_path.rglob("_SUCCESS")).parent)
        .set_index("parcelid")
        .sort_index()
    )
    assert list(wide) == [f"use_{value}" for value in range(-1, 5)]
    np.testing.assert_array_equal(wide, encoded["indicators"].tolist())


def test_report_tables_match_summary_metrics(spark, awkward, tmp_path):
    metrics = exploration.exploration_report(
        spark, awkward, output_dir=str(tmp_path)
    ).first()
    tables = {
        marker.parent.name: pd.read_parquet(marker.parent)
        for marker in tmp_path.rglob("_SUCCESS")
    }
    assert len(tables) == 20 and not any(table.empty for table in tables.values())
    assert tables["error_summary"].loc[0, ["p01", "p99"]].tolist() == [
        metrics.p01,
        metrics.p99,
    ]
    assert len(tables["extreme_sales"]) == metrics.extreme_rows
    assert (
        len(tables["build_year_deviation"])
        == tables["histograms"]["value_count"].sum() / 2
        == metrics.kept_rows
    )
    assert "cluster" in tables["group_correlations"]["column_a"].tolist()
