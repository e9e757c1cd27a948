"""Test helpers for running DuckDB queries over a data directory and comparing tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotline.plans.common_sql import WITH_TABLES
from lotline.session import shared_folder

TABLES = (
    "transactions_2016",
    "transactions_2017",
    "properties_2016",
    "properties_2017",
    "score_template",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query that may reference the CTEs in ``common_sql``, such as ``homes`` and ``kept``."""
    return run_sql(data_dir, f"{WITH_TABLES} {query}").to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas and sort it by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def reference_nearest_neighbors(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest candidates by brute force, breaking ties by lowest index."""
    return np.array(
        [
            np.argsort(np.linalg.norm(candidates - point, axis=1), kind="stable")[:k]
            for point in points
        ]
    )


def stored_folders(spark: SparkSession, name: str) -> list[Path]:
    """Return the completed attempt directories for the stored results named ``name``, oldest first."""
    markers = (Path(shared_folder(spark)) / "lotline").glob(f"{name}-*/**/_FINISHED")
    return sorted(
        (marker.parent for marker in markers), key=lambda attempt_dir: attempt_dir.name
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding differences."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_nested(field.type)
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type.id == expected_col.type.id, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
