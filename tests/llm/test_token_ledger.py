"""Tests for the token ledger's incremental totals against a full recomputation."""

import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lotline.llm import jobs
from lotline.llm.commits import CommitLog
from lotline.llm.token_ledger import TokenLedger, count_tokens, count_words
from lotline.llm.tokenizing import Vocabulary
from lotline.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split_words,
)


def make_token_counts(spark, rows):
    return create_small_dataframe(
        spark,
        rows,
        "doc_id bigint, tokenizer string, source string, lang string, n_tokens bigint",
    )


def collect_totals(ledger, version=None):
    return {row[:3]: row[3:] for row in ledger.totals(version).collect()}


def test_totals_reflect_upserts_and_deletes_at_each_version(spark, tmp_path):
    ledger, expected_state, rng, expected_totals = (
        TokenLedger(spark, str(tmp_path)),
        {},
        random.Random(1),
        {},
    )
    for batch in range(4):
        deleted_ids = rng.choices(range(40), k=8)
        keys = {(rng.randrange(30), rng.choice(["v1", "v2", None])) for _ in range(40)}
        upserts = {
            key: (rng.choice(["web", None]), rng.choice(["en", "de"]), rng.randrange(3))
            for key in keys
        }
        expected_state = {
            key: value
            for key, value in expected_state.items()
            if key[0] not in deleted_ids
        } | upserts
        counts_df = make_token_counts(
            spark, [(*key, *value) for key, value in upserts.items()]
        )
        assert ledger.commit(
            f"batch {batch}", counts_df, documents(spark, [None] * 8, deleted_ids)
        )
        if batch == 1:
            ledger.compact()
        doc_counts, token_counts = Counter(), Counter()
        for (_, tokenizer), (source, lang, count) in expected_state.items():
            doc_counts[source, lang, tokenizer] += 1
            token_counts[source, lang, tokenizer] += count
        expected_totals[ledger.version()] = {
            group: (doc_counts[group], token_counts[group]) for group in doc_counts
        }
    assert {
        version: collect_totals(ledger, version) for version in expected_totals
    } == expected_totals


def test_commit_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [
        (1, "v1", "web", "en", 5),
        (1, "v1", "web", "de", 7),
        (2, "v1", "web", "de", None),
    ]
    counts_df = make_token_counts(
        spark, [*rows, (None, "v1", "web", "en", 1), (None, "v1", "web", "en", 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "write", lambda *_: 1 / 0)
        ledger.commit("first", counts_df)
    assert collect_totals(ledger) == {}
    assert (
        ledger.commit("first", counts_df)
        and ledger.commit("empty")
        and not ledger.commit("first", counts_df)
    )
    assert collect_totals(ledger) == {
        ("web", "de", "v1"): (2, 7),
        ("web", "en", "v1"): (2, 2),
    }


def test_commit_log_rejects_duplicate_version(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.write(1, {"writer": "first"})
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        log.write(1, {"writer": "second"})
    assert (log.latest(), log.read(1)) == (1, {"writer": "first"})


def test_token_and_word_counts_match_reference_for_edge_case_texts(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"source": lit("web"), "lang": lit(None).cast("string")}
    )
    vocabulary = Vocabulary.load()
    encoded = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert [
        row.n_tokens for row in collect_sorted_by_id(count_tokens(docs_df, vocabulary))
    ] == list(map(len, encoded))
    assert [row.n_tokens for row in collect_sorted_by_id(count_words(docs_df))] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_reprocessing_documents_in_new_batch_leaves_totals_unchanged(
    spark, supplied, tmp_path
):
    first, second = (
        jobs.update_token_totals(spark, supplied, str(tmp_path), batch).collect()
        for batch in "ab"
    )
    assert sorted(first) == sorted(second)
    assert (
        sum(row.n_docs for row in first)
        == spark.read.parquet(f"{supplied}/documents.parquet").count()
    )
