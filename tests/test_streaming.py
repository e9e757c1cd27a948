"""Tests that streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from lotline.operators import lookup
from lotline.sources.tables import Tables
from lotline.streaming import arrivals, jobs, jobs_sql
from tests.samples import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, to_sorted_pandas, run_sql


def delete_last_commit(state_dir: Path) -> None:
    """Simulate a crash between a micro-batch's write and its commit, so that the batch is replayed."""
    commits_dir = state_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def backdate_file(data_dir: str, table: str, part: int, days: int) -> None:
    """Backdate a file's modification time to simulate a copy that preserves timestamps."""
    mtime = time.time() - days * 86_400
    os.utime(f"{data_dir}/{table}.parquet/part-{part}.parquet", (mtime, mtime))


parametrize_sales_streams = pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.stream_monthly_error_stats,
            jobs_sql.STREAM_MONTHLY_ERROR_STATS,
            id="monthly",
        ),
        pytest.param(
            jobs.stream_join_transactions, jobs_sql.STREAM_JOIN_TRANSACTIONS, id="join"
        ),
        pytest.param(
            jobs.stream_region_stats_upsert,
            jobs_sql.STREAM_REGION_STATS_UPSERT,
            id="upsert",
        ),
    ],
)


@parametrize_sales_streams
def test_backdated_files_are_processed_once_and_deleted_files_stay_in_results(
    spark, tmp_path, job, sql
):
    tables = make_edge_case_tables()
    sales = tables.pop("transactions_2017")
    data_dir = write_tables(tmp_path, tables)
    for part, days in enumerate([30, 0, 10, 90]):
        write_tables(tmp_path, {"transactions_2017": sales[part::4]}, part)
        backdate_file(data_dir, "transactions_2017", part, days)
        if days == 0:
            job(spark, data_dir)
    expected = run_sql(data_dir, sql)
    (tmp_path / "transactions_2017.parquet" / "part-0.parquet").unlink()
    assert_same_rows(job(spark, data_dir).toArrow(), expected)


@parametrize_sales_streams
def test_output_is_exactly_once_across_restarts_and_replays(
    spark, tmp_path, monkeypatch, job, sql
):
    monkeypatch.setattr(arrivals, "FILES_PER_BATCH", 1)
    tables = make_edge_case_tables()
    state_dir = tmp_path / "state"
    sales = tables.pop("transactions_2017")
    data_dir = write_tables(
        tmp_path / "data", {**tables, "transactions_2017": sales[200:]}
    )
    assert_same_rows(
        job(spark, data_dir, str(state_dir)).toArrow(), run_sql(data_dir, sql)
    )

    delete_last_commit(state_dir)
    for part, new_sales in enumerate([sales[:1], sales[1:200]], start=1):
        write_tables(tmp_path / "data", {"transactions_2017": new_sales}, part)
    assert_same_rows(
        job(spark, data_dir, str(state_dir)).toArrow(), run_sql(data_dir, sql)
    )

    delete_last_commit(state_dir)
    for marker in state_dir.glob("table/batch_2/*/_FINISHED"):
        marker.unlink()
    assert_same_rows(
        job(spark, data_dir, str(state_dir)).toArrow(), run_sql(data_dir, sql)
    )


def test_new_parcels_are_scored_with_saved_model(spark, tmp_path):
    tables = make_edge_case_tables()
    parcels = tables["properties_2017"]
    data_dir = write_tables(tmp_path, tables)
    initial_scores = to_sorted_pandas(
        jobs.stream_score_parcels(spark, data_dir), "parcelid"
    )

    write_tables(
        tmp_path,
        {"transactions_2017": make_edge_case_tables(1)["transactions_2017"]},
        1,
    )
    for part, days in enumerate([10, 90], start=1):
        parcel_copies = parcels.set_column(
            0, "parcelid", [parcels["parcelid"].to_numpy() + 1000 * part]
        )
        write_tables(tmp_path, {"properties_2017": parcel_copies}, part)
        backdate_file(data_dir, "properties_2017", part, days)
    updated_scores = to_sorted_pandas(
        jobs.stream_score_parcels(spark, data_dir), "parcelid"
    )
    assert updated_scores["prediction"].tolist() == [*initial_scores["prediction"]] * 3


def test_rewritten_file_is_rejected_until_stream_restarts_with_new_state(
    spark, tmp_path
):
    jobs.stream_monthly_error_stats(
        spark, write_tables(tmp_path, make_edge_case_tables(0))
    )
    data_dir = write_tables(tmp_path, make_edge_case_tables(1))
    with pytest.raises(RuntimeError, match="rewritten"):
        jobs.stream_monthly_error_stats(spark, data_dir)
    actual = jobs.stream_monthly_error_stats(
        spark, data_dir, str(tmp_path / "new_state")
    ).toArrow()
    assert_same_rows(actual, run_sql(data_dir, jobs_sql.STREAM_MONTHLY_ERROR_STATS))


def test_batch_join_prefilters_parcels_and_splits_skewed_key(
    spark, awkward, monkeypatch, settings
):
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 20)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables = Tables(spark, awkward, [2017])
    joined_df = jobs.with_parcels(tables, tables.sales().repartition(4), ["yearbuilt"])
    actual = to_sorted_pandas(
        joined_df.withColumn("task", spark_partition_id()), "row_id"
    )
    assert (
        len(actual) == tables.sales().count()
        and actual.query("parcelid == 42")["task"].nunique() > 1
    )
    assert (
        "LeftSemi, BuildRight"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )
