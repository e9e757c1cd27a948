"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from lotline.session import SHARED_FOLDER_SETTING, build_session
from tests.samples import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a fresh shared folder so that results cached by earlier test runs are not reused.
    spark_conf = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs. These settings reduce the per-job overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> str:
    """Return the path to realistic tables with about 7,000 sales."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to small edge-case tables with nulls, NaN, ties and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: table[:0] for name, table in make_edge_case_tables().items()},
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
