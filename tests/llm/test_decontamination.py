"""Test spaced-seed decontamination against a brute-force comparison of all window pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from lotline.llm import jobs
from lotline.llm.decontamination import Decontaminator
from lotline.operators import lookup
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_words,
)
from tests.support import to_sorted_pandas


def make_benchmark_items(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def has_matching_window(
    left: list[str], right: list[str], width: int = 13, max_substitutions: int = 2
) -> bool:
    left_windows, right_windows = (
        sliding_window_view(np.array(tokens), width) for tokens in (left, right)
    )
    return bool(
        (
            (left_windows[:, None] != right_windows).sum(axis=2) <= max_substitutions
        ).any()
    )


def test_matches_with_two_substitutions_at_any_position_but_not_three(spark):
    item = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    actual = collect_sorted_by_id(
        Decontaminator().flag(
            documents(spark, texts), make_benchmark_items(spark, [" ".join(item)])
        )
    )
    assert [row.matched_tokens for row in actual] == [
        11 if len(positions) == 2 else 0 for positions in substitutions
    ]


@pytest.mark.parametrize("broadcast_limit", [lookup.BROADCAST_LIMIT_BYTES, -1])
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 3)
    rng = random.Random(2)
    docs, items = (
        [rng.choices("abc", k=rng.randint(13, 60)) for _ in range(count)]
        for count in (30, 8)
    )
    overlaps_df = Decontaminator().overlaps(
        documents(spark, list(map(" ".join, docs))),
        make_benchmark_items(spark, list(map(" ".join, items))),
    )
    expected = [
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if has_matching_window(doc, item)
    ]
    assert (
        sorted((row.doc_id, row.item_id) for row in overlaps_df.collect()) == expected
        and 10 < len(expected) < 200
    )


@pytest.mark.parametrize("broadcast_limit", [lookup.BROADCAST_LIMIT_BYTES, -1])
def test_keep_clean_handles_edge_cases_short_items_and_formatting_variants(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    item = generate_words(3, 20)
    short_item = generate_words(4, 8)
    tiny_item = generate_words(5, 5)
    items_df = make_benchmark_items(
        spark,
        [
            " ".join(item),
            " ".join(item),
            " ".join(short_item),
            " ".join(tiny_item),
            None,
        ],
        [None, 1, 1, 2, 3],
    )
    contaminated = [
        " ".join([*generate_words(6, 30_000), *item]),
        ",\n".join(item).upper(),
        " ".join(["so", *short_item]),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(tiny_item),
        " ".join(item[:10] + generate_words(7)[1:]),
        " ".join(short_item[:7]),
    ]
    docs_df = documents(
        spark, (contaminated + clean) * 2, [None, 1, 2, *range(len(clean))] * 2
    )
    clean_df = Decontaminator().keep_clean(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and Counter(
        row.text for row in clean_df.collect()
    ) == dict.fromkeys(clean, 2)


@pytest.mark.parametrize(
    ("common_above", "broadcast_limit"), [(0, lookup.BROADCAST_LIMIT_BYTES), (1, -1)]
)
def test_full_masks_match_brute_force_for_any_item_length(
    spark, monkeypatch, common_above, broadcast_limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(3)
    decontaminator = Decontaminator(common_above=common_above)
    docs = [rng.choices("abc", k=rng.randint(0, 45)) for _ in range(80)]
    items = [rng.choices("abc", k=length) for length in [*range(6, 15), *[40] * 6]]
    docs += [
        *items[:9],
        *[item[:-1] for item in items[:9]],
        *[["z", *item[1:]] for item in items[:9]],
    ]
    max_substitutions = [decontaminator.tolerated(width) for width in range(14)]

    def has_overlap(doc: list[str], item: list[str]) -> bool:
        width = min(len(item), 13)
        return len(doc) >= width and has_matching_window(
            doc, item, width, max_substitutions[width]
        )

    expected = [
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if has_overlap(doc, item)
    ]
    texts = [*map(" ".join, docs), *EDGE_CASE_TEXTS]
    input_dfs = documents(spark, texts), make_benchmark_items(
        spark, [*map(" ".join, items), None]
    )
    assert (
        sorted(
            (row.doc_id, row.item_id)
            for row in decontaminator.overlaps(*input_dfs).collect()
        )
        == expected
    )
    clean_ids = sorted(set(range(len(texts))) - {doc_id for doc_id, _ in expected})
    assert [
        row.doc_id
        for row in collect_sorted_by_id(decontaminator.keep_clean(*input_dfs))
    ] == clean_ids and len(expected) > 25


def test_boilerplate_phrase_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    candidate_counts = []
    original_verified = Decontaminator._verified

    def spy_verified(decontaminator, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(decontaminator, candidates_df)

    monkeypatch.setattr(Decontaminator, "_verified", spy_verified)
    phrase = [f"stock{position}" for position in range(15)]
    items_df = make_benchmark_items(
        spark, [" ".join([*phrase, *[f"item{i}"] * 9]) for i in range(100)]
    )
    partial_matches = [" ".join([*phrase[:10], *[f"own{i}"] * 9]) for i in range(200)]
    full_matches = [" ".join([*phrase, f"own{i}"]) for i in range(3)]
    docs_df = documents(spark, partial_matches + full_matches)
    assert [
        row.n_items
        for row in collect_sorted_by_id(Decontaminator().flag(docs_df, items_df))
    ] == [0] * 200 + [100] * 3
    assert [
        row.text
        for row in collect_sorted_by_id(Decontaminator().keep_clean(docs_df, items_df))
    ] == partial_matches
    assert candidate_counts == [300, 3]


def test_empty_tables(spark):
    text = " ".join(generate_words(8))
    assert (
        Decontaminator()
        .flag(documents(spark, []), make_benchmark_items(spark, [text]))
        .isEmpty()
    )
    assert Decontaminator().flag(
        documents(spark, [text]), make_benchmark_items(spark, [])
    ).collect() == [(0, False, 0, None, 0)]


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        Decontaminator(masks=["111111"])


def test_job_flags_all_verbatim_matches_with_few_false_positives(spark, supplied):
    actual = to_sorted_pandas(jobs.benchmark_contamination(spark, supplied), "doc_id")
    texts = (
        pd.read_parquet(f"{supplied}/documents.parquet")
        .sort_values("doc_id")["text"]
        .str.split()
        .str.join(" ")
    )
    items = (
        pd.read_parquet(f"{supplied}/benchmark.parquet")["text"]
        .str.split()
        .str.join(" ")
    )
    contains_item = texts.map(lambda text: any(item in text for item in items)).values
    assert (
        contains_item.any()
        and actual["contaminated"][contains_item].all()
        and actual["contaminated"][~contains_item].mean() < 0.01
    )
