"""Tests for the Jaccard similarity join and its connected components against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from lotline.llm import jobs, prefixes
from lotline.llm.components import connected_components
from lotline.llm.near_duplicates import JaccardJoin
from lotline.operators import lookup
from lotline.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_words,
    split_words,
)


def reference_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def reference_similar_pairs(
    shingle_sets: list[frozenset], min_percent: int
) -> dict[tuple[int, int], float]:
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
    }
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - count
        for (a, b), count in overlaps.items()
        if count
    }
    return {
        pair: overlaps[pair] / size
        for pair, size in union_sizes.items()
        if 100 * overlaps[pair] >= min_percent * size
    }


def reference_components(
    texts: list[str | None], shingle_size: int, min_percent: int
) -> list[tuple[int, int, int]]:
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for pair in reference_similar_pairs(shingle_sets, min_percent):
        low, high = sorted(labels[node] for node in pair)
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate texts by randomly editing earlier ones, so many pairs fall just above or below a similarity threshold."""
    rng = random.Random(seed)
    shared_passage = generate_words(99, 60)
    texts = [
        generate_words(i, rng.randint(3, 120)) + shared_passage * (i % 2)
        for i in range(12)
    ]
    for _ in range(170):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 3)] = rng.choices(
                ["so", "but", "THE"], k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "join", [JaccardJoin(4, 85), JaccardJoin(1, 50, max_matches=8)]
)
def test_links_match_brute_force(spark, join):
    texts = generate_near_duplicates(1)
    shingle_sets = [reference_shingles(text, join.shingle_words) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    members_df, links_df = join.links(documents(spark, texts))
    assert [row.class_id for row in collect_sorted_by_id(members_df)] == class_ids
    expected = [
        (*pair, similarity)
        for pair, similarity in reference_similar_pairs(
            shingle_sets, join.min_percent
        ).items()
        if {*pair} <= {*class_ids}
    ]
    assert sorted(links_df.collect()) == expected


def test_components_with_broadcast_disabled_and_repeated_pivots(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(prefixes, "PAIRS_PER_TASK", 3)
    monkeypatch.setattr(prefixes, "OUTRIGHT_MATCHES", (0, 0))
    texts = generate_near_duplicates(2)
    assert collect_sorted_by_id(
        JaccardJoin(5, 80).components(documents(spark, texts))
    ) == reference_components(texts, 5, 80)


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    base_words = generate_words(3, 200)
    pair_counts = []
    original_verify = prefixes.PrefixIndex._verified
    texts = [
        " ".join([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 + 1 :]])
        for i in range(600)
    ]
    monkeypatch.setattr(
        prefixes.PrefixIndex,
        "_verified",
        lambda index, pairs: pair_counts.append(pairs.count())
        or original_verify(index, pairs),
    )
    assert {
        row.component_id
        for row in JaccardJoin().components(documents(spark, texts)).collect()
    } == {0}
    assert sum(pair_counts) < 10 * len(texts)


def test_prefix_extends_over_rare_shingles_only():
    rare_freqs, common_freqs = (
        np.array([1] * 23 + [doc_freq] * 77) for doc_freq in (1, 10_000)
    )
    assert prefixes.choose_prefix(rare_freqs, 80, 4) == (4, 0, 24, 21)
    assert prefixes.choose_prefix(common_freqs, 80, 4) == (3, 0, 23, 21)


@pytest.mark.parametrize("broadcast_limit", [lookup.BROADCAST_LIMIT_BYTES, -1])
def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    first, second, third = (" ".join(generate_words(seed)) for seed in (4, 5, 6))
    rows = [
        (7, first),
        (3, f"{first} more"),
        (None, first),
        (5, second),
        (5, second),
        (7, third),
        (8, None),
        (9, None),
    ]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = JaccardJoin().keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter([rows[1], rows[3], *rows[5:]])


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()


def test_long_chain_forms_one_component(spark):
    chain = random.Random(7).sample(range(100), 100)
    edges_df = create_small_dataframe(
        spark,
        [*pairwise(chain), (201, 200), (200, 201), (300, 300)],
        "a bigint, b bigint",
    )
    assert sorted(connected_components(edges_df).table.collect()) == [
        *((node, 0) for node in range(1, 100)),
        (201, 200),
    ]


def test_near_duplicate_job_matches_brute_force(spark, supplied):
    texts = (
        pd.read_parquet(f"{supplied}/documents.parquet")
        .sort_values("doc_id")["text"]
        .tolist()
    )
    assert collect_sorted_by_id(
        jobs.near_duplicate_components(spark, supplied)
    ) == reference_components(texts, 4, 85)
