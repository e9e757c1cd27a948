"""Tests for the quality rules against pure-Python reference counts."""

import re
from collections import Counter

import pandas as pd

from lotline.llm import jobs, quality
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_words,
    split_words,
)
from tests.support import to_sorted_pandas

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text: str | None) -> list[int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return [
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_reference_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\na b c\n \n \na b c\r\nA b c",
        "ab c d a bc d",
    ]
    texts.append(" ".join(generate_words(1, 30_000) * 2))
    actual = collect_sorted_by_id(quality.assess_quality(documents(spark, texts)))
    assert [[row[name] for name in COUNT_COLUMNS] for row in actual] == list(
        map(plain_counts, texts)
    )
    assert not any(row.kept for row in actual)


def test_each_rule_flags_only_its_own_violation(spark):
    clean_words = generate_words(2)
    lines = [" ".join(clean_words[start : start + 8]) for start in range(0, 80, 8)]
    # Deliberately corrupted versions of one synthetic text.
    invalid_text_by_rule = {
        "n_words": " ".join(clean_words[:49]),
        "repeat_word_share": " ".join(clean_words + clean_words[:30]),
        "mean_word_length": " ".join(
            word * 3 if len(word) > 3 else word for word in clean_words
        ),
        "symbols_per_word": " ".join(clean_words) + "#" * 9,
        "stop_word_share": " ".join(word for word in clean_words if len(word) > 3),
        "letterless_word_share": " ".join([*clean_words, *map(str, range(1000, 1040))]),
        "capital_share": " ".join(
            word.upper() if len(word) > 3 else word for word in clean_words
        ),
        "dup_line_share": "\n".join([" ".join(clean_words), *["again"] * 4]),
        "bullet_line_share": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_share": "...\n".join(lines),
    }
    actual = collect_sorted_by_id(
        quality.assess_quality(
            documents(
                spark, [*invalid_text_by_rule.values(), " ".join(clean_words[:50])]
            )
        )
    )
    assert [row.broken_rules for row in actual] == [
        *([name] for name in invalid_text_by_rule),
        [],
    ]


def test_filter_preserves_columns_and_duplicates_and_applies_custom_rules(spark):
    docs_df = documents(
        spark,
        [" ".join(generate_words(3))] * 3 + ["too short", None],
        [1, 1, None, 2, 3],
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and Counter(
        row.doc_id for row in filtered_df.collect()
    ) == {1: 2, None: 1}
    assert [
        row.doc_id
        for row in quality.filter_by_quality(
            docs_df, [quality.QualityRule("n_words", 1, 2)]
        ).collect()
    ] == [2]
    assert quality.assess_quality(documents(spark, [])).isEmpty()


def test_quality_job_uses_single_projection_and_matches_reference_counts_and_labels(
    spark, supplied
):
    quality_df = jobs.quality_verdicts(spark, supplied)
    assert (
        "Python" not in get_physical_plan(quality_df)
        and get_physical_plan(quality_df).count("sort_array") == 1
    )
    actual = to_sorted_pandas(quality_df, "doc_id").merge(
        pd.read_parquet(f"{supplied}/documents.parquet")
    )
    assert (
        actual[COUNT_COLUMNS].values.tolist()
        == actual["text"].map(plain_counts).tolist()
    )
    assert actual["base_failed"].equals(
        actual.eval("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    )
    labelled = actual.merge(pd.read_parquet(f"{supplied}/labels.parquet"))
    assert labelled["kept"].equals(labelled.eval("quality == 1 and not base_failed"))
