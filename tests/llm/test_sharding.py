"""Tests for slot map load balancing, row positions within shards and rebalancing."""

import zlib

import numpy as np
import pandas as pd
import pytest

from lotline.llm import jobs
from lotline.llm.sharding import SlotLoads, SlotMap, SlotMapStore
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import to_sorted_pandas

LOADS = SlotLoads(
    np.random.default_rng(1).lognormal(8, 1, 4096).astype(int), np.ones(4096, int)
)


def assert_contiguous_positions(assignments: pd.DataFrame, position_col: str) -> None:
    for _, shard_rows in assignments.groupby("shard"):
        assert sorted(shard_rows[position_col]) == list(range(len(shard_rows)))


@pytest.mark.parametrize(("shards", "share_to_move"), [(17, 1 / 17), (12, 4 / 16)])
def test_rebalancing_keeps_data_movement_near_minimum(shards, share_to_move):
    initial_map = SlotMap.balanced(LOADS, 16)
    rebalanced_map = initial_map.rebalanced(LOADS, shards)
    shard_sizes = np.bincount(rebalanced_map.owners, LOADS.sizes)
    assert (rebalanced_map.version, len(shard_sizes)) == (2, shards) and np.ptp(
        shard_sizes
    ) <= 0.01 * shard_sizes.mean()
    assert (
        LOADS.sizes[np.not_equal(initial_map.owners, rebalanced_map.owners)].sum()
        < 1.1 * share_to_move * LOADS.sizes.sum()
    )


def test_store_creates_versions_only_on_change_and_retains_history(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    initial_map, unchanged_map, resized_map = (
        store.update(LOADS, num_shards) for num_shards in (16, 16, 17)
    )
    assert (
        initial_map == unchanged_map == store.load(1)
        and resized_map == store.load()
        and resized_map.version == 2
    )


def test_slot_map_assigns_writes_and_rebalances_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *["the same text"] * 200]
    docs_df = documents(spark, texts, [None, None, 1, 1, *range(2, len(texts) - 2)])
    loads = SlotLoads.of(docs_df, 64)
    initial_map = SlotMap.balanced(loads, 4)
    assignments = to_sorted_pandas(initial_map.assign(docs_df, loads), "doc_id", "size")
    assert sorted(assignments["size"]) == sorted(
        len((text or "").encode()) + 1 for text in texts
    )
    assert_contiguous_positions(assignments, "position")

    initial_map.write(docs_df, str(tmp_path / "shards"))
    written_shards = pd.read_parquet(tmp_path / "shards")["shard"].astype(int)
    assert sorted(written_shards) == sorted(assignments["shard"])
    rebalanced_map = initial_map.rebalanced(loads, 5)
    moved_mask = (
        to_sorted_pandas(rebalanced_map.assign(docs_df, loads), "doc_id", "size")[
            "shard"
        ]
        != assignments["shard"]
    )
    assert (
        rebalanced_map.moved_since(initial_map, docs_df).count() == moved_mask.sum() > 0
    )


def test_empty_input_distributes_slots_evenly(spark):
    loads = SlotLoads.of(documents(spark, []), 64)
    slot_map = SlotMap.balanced(loads, 4)
    assert (
        np.bincount(slot_map.owners).tolist() == [16] * 4
        and slot_map.assign(documents(spark, []), loads).isEmpty()
    )


def test_sharding_job_produces_sixteen_balanced_shards(spark, supplied):
    assignments = to_sorted_pandas(jobs.shard_assignments(spark, supplied), "doc_id")
    texts = (
        pd.read_parquet(f"{supplied}/documents.parquet")
        .sort_values("doc_id")["text"]
        .str.encode("utf-8")
    )
    assert assignments[["size", "text_crc32"]].values.tolist() == [
        [len(text) + 1, zlib.crc32(text)] for text in texts
    ]
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        shard_sizes.index.tolist() == list(range(16))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert_contiguous_positions(assignments, "slot")
