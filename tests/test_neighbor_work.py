"""Efficiency and exactness tests for the nearest-neighbor search within a single task."""

import numpy as np

from lotline.operators import boxes, neighbors

POINTS = np.random.default_rng(5).integers(0, 6, (8000, 8)).astype(float)


def test_search_batches_leaf_visits_and_finds_exact_neighbors(monkeypatch):
    leaves = neighbors._Leaves.of(POINTS, 25)
    queries = POINTS[:50] + 0.5
    distance_calls = []
    monkeypatch.setattr(
        neighbors,
        "length",
        lambda offsets: distance_calls.append(1) or boxes.length(offsets),
    )
    _, actual = leaves.nearest(
        queries, leaves.boxes.closest(queries), np.full(50, np.inf), 25, 0.0
    )
    np.testing.assert_array_equal(
        actual,
        np.argsort(boxes.length(POINTS - queries[:, None]), kind="stable")[:, :25],
    )
    assert len(distance_calls) < 40


def test_median_splits_sort_only_ties_by_id_and_stay_balanced(monkeypatch):
    original_lexsort = np.lexsort
    sort_sizes = []
    ids = np.arange(len(POINTS))[::-1]
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: sort_sizes.append(len(keys[0])) or original_lexsort(keys),
    )
    splits = boxes.Cuts.of(POINTS, ids, 5)
    assert set(np.bincount(splits.part_of(POINTS, ids))) == {len(POINTS) // 32}
    assert max(sort_sizes) < len(POINTS) / 4
