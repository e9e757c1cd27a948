"""Tests for the CLI, shared storage configuration and physical query plans."""

import re
from types import SimpleNamespace

import pandas as pd
import pytest

from lotline import cli
from lotline.plans import assembly, cleaning, exploration, features
from lotline.session import (
    METHOD_LIMIT_SETTING,
    limit_codegen_method_size,
    shared_folder,
)
from tests.samples import NUM_SALES


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cli_runs_job_with_parameters(spark, awkward, tmp_path):
    cli.main(
        [
            "peek_first_transactions",
            awkward,
            "--set",
            "count=2",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "result")["source_year"]) == [
        2016,
        2016,
        2017,
        2017,
    ]


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "."], ["zip_error_stats", ".", "--set", "colour=red"]]
)
def test_cli_rejects_unknown_job_or_parameter(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_session)


def test_iqr_filters_are_pushed_down_to_scan(spark, awkward, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(cleaning.trim_outliers_iqr(spark, awkward))
    assert (
        re.search(r"PushedFilters: \[.*GreaterThan\(logerror.*LessThan\(logerror", plan)
        and "Exchange" not in plan
    )


def test_chart_query_prunes_unused_columns(spark, awkward):
    plan = get_physical_plan(exploration.location_density_grid(spark, awkward))
    assert (
        "ReadSchema: struct<parcelid:bigint,latitude:double,longitude:double>" in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        features.ratio_features,
        cleaning.fill_constant_defaults,
        cleaning.rescale_and_log_amounts,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, awkward, job):
    assert not re.search("Exchange|Python", get_physical_plan(job(spark, awkward)))


@pytest.mark.parametrize(
    "job", [assembly.assemble_training_table, assembly.assemble_scoring_table]
)
def test_assembly_jobs_do_not_force_broadcast_joins(spark, awkward, settings, job):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in get_physical_plan(job(spark, awkward))


def test_hot_parcel_key_triggers_aqe_skew_join(spark, awkward, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    df = assembly.assemble_training_table(spark, awkward)
    assert len(df.collect()) == 2 * NUM_SALES
    assert "SortMergeJoin(skew=true)" in get_physical_plan(df)


def test_codegen_method_limit_is_applied_only_when_unset(spark):
    session = spark.newSession()
    session.conf.unset(METHOD_LIMIT_SETTING)
    limit_codegen_method_size(session)
    assert session.conf.get(METHOD_LIMIT_SETTING) == "8000"
    session.conf.set(METHOD_LIMIT_SETTING, "20000")
    limit_codegen_method_size(session)
    assert session.conf.get(METHOD_LIMIT_SETTING) == "20000"
