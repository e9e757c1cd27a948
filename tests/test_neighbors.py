"""Tests for the nearest-neighbor join and its jobs, checked against a brute-force search."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lotline.operators import neighbors
from lotline.schema import COORDINATES
from tests.support import to_sorted_pandas

COORDINATE_COLUMNS = list(COORDINATES)
PARCELS_2017_SQL = "SELECT *, parcelid IN (SELECT parcelid FROM transactions_2017) AS sold FROM parcels WHERE year = 2017"

parametrize_all_datasets = pytest.mark.parametrize(
    "tables", ["supplied", "awkward", "empty"]
)


def brute_force_neighbors(points, candidates, k):
    """Yield the indices and distances of each point's k nearest candidates, breaking ties by lowest index."""
    for point in points:
        distances = np.sqrt(((candidates - point) ** 2).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[
            : 0 if np.isnan(point).any() else k
        ]
        yield top_k, distances[top_k]


def expected_neighbors(parcels, columns):
    sold = parcels[parcels["sold"]].sort_values("parcelid")
    rows = []
    ids = sold["parcelid"].to_numpy()
    nearest = brute_force_neighbors(parcels[columns].values, sold[columns].values, 6)
    for parcel_id, (top_k, distances) in zip(parcels["parcelid"], nearest):
        neighbor_pairs = [
            pair for pair in zip(ids[top_k], distances) if pair[0] != parcel_id
        ][:5]
        rows += [
            (parcel_id, rank, *pair)
            for rank, pair in enumerate(neighbor_pairs, start=1)
        ]
    return np.array(sorted(rows)).reshape(-1, 4)


@pytest.mark.parametrize("k", [1, 7, 40])
def test_small_spatial_partitions_handle_duplicates_ties_and_outliers(
    spark, monkeypatch, k
):
    monkeypatch.setattr(neighbors, "AREA_SIZES", (10, 30))
    monkeypatch.setattr(neighbors, "VISITS_PER_TASK", 50)
    rng = np.random.default_rng(k)
    collinear = np.column_stack([np.full(200, 9), np.arange(200)])
    duplicates = np.full((500, 2), 12)
    outliers = rng.integers(-1e7, 1e7, (20, 2))
    points = np.vstack([rng.integers(0, 25, (700, 2)), duplicates, collinear, outliers])
    pdf = (
        pd.DataFrame(rng.permutation(points).astype(float), columns=["x", "y"])
        .rename_axis("id")
        .reset_index()
    )
    df = spark.createDataFrame(pdf)
    candidates = pdf[::2]
    actual = to_sorted_pandas(
        neighbors.nearest_neighbors(
            df, spark.createDataFrame(candidates), ["x", "y"], "id", k
        ),
        "id",
    )
    expected = brute_force_neighbors(
        pdf[["x", "y"]].values, candidates[["x", "y"]].values, k
    )
    assert [[neighbor["id"] for neighbor in row] for row in actual["neighbors"]] == [
        (2 * top_k).tolist() for top_k, _ in expected
    ]


def test_fewer_candidates_than_neighbors(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 3.0, 4.0), (3, None, 1.0)], "id long, x double, y double"
    )
    actual = (
        neighbors.nearest_neighbors_excluding_self(df, df, ["x", "y"], "id", 5)
        .orderBy("id")
        .collect()
    )
    assert list(map(tuple, actual)) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]


def test_summary_replaces_neighbor_list(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (2, 3.0), (4, 4.0), (8, None)], "id long, x double"
    )
    result_df = neighbors.nearest_neighbors(
        df, df, ["x"], "id", 2, "id", summary=neighbors.mean_of_neighbors
    )
    assert [row.neighbors for row in result_df.orderBy("id").collect()] == [
        1.5,
        3.0,
        3.0,
        None,
    ]


@pytest.mark.parametrize("offset", [0, 1e4])
def test_eight_dimensional_search_computes_few_distances(monkeypatch, offset):
    points = np.random.default_rng(3).normal(size=(8200, 8)) + offset
    distance_counts = []
    length = neighbors.length
    monkeypatch.setattr(
        neighbors,
        "length",
        lambda offsets: distance_counts.append(offsets.size // 8) or length(offsets),
    )
    candidates = pa.table(
        {"point": points[200:].tolist(), "id": np.arange(8000), "value": np.zeros(8000)}
    )
    actual, _ = neighbors._search_neighbors(
        points[:200], np.full(200, np.inf), candidates, 6, 0.0
    )
    expected = [
        top_k.tolist()
        for top_k, _ in brute_force_neighbors(points[:200], points[200:], 6)
    ]
    assert [
        [neighbor["id"] for neighbor in row] for row in actual.to_pylist()
    ] == expected
    assert sum(distance_counts) < 200 * 100
