"""Test the hidden Markov model against brute-force path enumeration, and the language model against unigram counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lotline.llm import hidden_markov, jobs
from lotline.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel
from lotline.llm.language_model import END, LanguageModel
from lotline.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_words,
    split_words,
)
from tests.support import to_sorted_pandas

RNG = np.random.default_rng(3)
HMM = HiddenMarkovModel(
    RNG.dirichlet([1] * 3), RNG.dirichlet([1] * 3, 3), RNG.dirichlet([1] * 4, 3).T
)
SEQUENCES = [
    RNG.integers(4, size=length).astype(SYMBOL_DTYPE) for length in (3, 1, 6, 2, 6, 4)
]


def paths(symbols: np.ndarray) -> dict[tuple, float]:
    """Return the joint probability of the observed symbols and each hidden state path."""
    return {
        path: HMM.start[path[0]]
        * math.prod(HMM.transition[state_pair] for state_pair in pairwise(path))
        * HMM.emission[symbols, path].prod()
        for path in product(range(3), repeat=len(symbols))
    }


def reference_base_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> tuple[int, list[tuple[int, int, float]]]:
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    train_freqs_by_doc = [
        np.array([counts[token] for token in [*split_words(text, lower=True), None]])
        for text in texts
    ]
    return counts.total(), [
        (
            len(freqs),
            np.count_nonzero(freqs),
            np.log10((freqs + 0.5) / smoothed_total).sum(),
        )
        for freqs in train_freqs_by_doc
    ]


@pytest.mark.parametrize("cells", [hidden_markov.CELLS_AT_ONCE, 20])
def test_forward_algorithm_matches_sum_over_all_paths(monkeypatch, cells):
    monkeypatch.setattr(hidden_markov, "CELLS_AT_ONCE", cells)
    actual = HMM.log10_likelihoods(
        pa.array([symbols.tobytes() for symbols in SEQUENCES])
    )
    np.testing.assert_allclose(
        actual, [math.log10(sum(paths(symbols).values())) for symbols in SEQUENCES]
    )


def test_expected_counts_match_brute_force_across_partitions(spark):
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        joint_probs = paths(symbols)
        for path, probability in joint_probs.items():
            row_indices = [0, *(1 + state for state in path[:-1]), *(4 + symbols)]
            np.add.at(
                expected,
                (row_indices, path * 2),
                probability / sum(joint_probs.values()),
            )
    sequences_df = create_small_dataframe(
        spark, [(symbols.tobytes(),) for symbols in SEQUENCES], "symbols binary"
    ).repartition(3)
    np.testing.assert_allclose(HMM.expected_counts(sequences_df), expected, rtol=1e-5)


def test_scores_edge_case_texts_with_small_vocabulary(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(generate_words(seed % 5)) for seed in range(8)],
    ]
    texts = [*train_texts, "never seen", " ".join(generate_words(1, 30_000))]
    model = LanguageModel.fit(
        documents(spark, train_texts), states=2, passes=1, frequent_words=4
    )
    actual = collect_sorted_by_id(model.score(documents(spark, texts)))
    np.testing.assert_allclose(
        [row[1:4] for row in actual], reference_base_scores(train_texts, texts)[1]
    )

    counts = Counter(
        word for text in train_texts for word in split_words(text, lower=True)
    )
    alphabet = model.alphabet
    for text, row in zip(texts, actual, strict=True):
        symbols, _, _ = alphabet.encode(pa.array([text], pa.string()))
        within_class_log_prob = sum(
            math.log10(
                (counts[word] + 0.5)
                / (alphabet.counts[symbol] + 0.5 * (alphabet.class_sizes[symbol] + 1))
            )
            for word, symbol in zip(split_words(text, lower=True), symbols)
            if symbol < END
        )
        (sequence_log_prob,) = model.chain.log10_likelihoods(
            pa.array([symbols.tobytes()])
        )
        assert (
            row.score == pytest.approx(sequence_log_prob + within_class_log_prob)
            and row.score < 0
        )


def test_model_fit_on_empty_corpus_scores_every_row(spark):
    model = LanguageModel.fit(documents(spark, []), passes=1)
    actual = model.score(documents(spark, ["a b"] * 3, [None, 1, 1])).collect()
    assert [row[1:4] for row in actual] == [(3, 0, pytest.approx(0))] * 3 and all(
        row.score < 0 for row in actual
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, supplied
):
    docs = pd.read_parquet(f"{supplied}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )
    held_out = docs["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    actual = to_sorted_pandas(jobs.language_model_scores(spark, supplied), "doc_id")
    train_tokens, expected = reference_base_scores(
        docs["text"][~held_out].tolist(), docs["text"].tolist()
    )
    assert actual["held_out"].equals(held_out) and set(actual["train_tokens"]) == {
        train_tokens
    }
    np.testing.assert_allclose(actual[["n_tokens", "n_known", "base_score"]], expected)
    totals = actual[held_out].sum()
    assert (totals["score"] - totals["base_score"]) / totals["n_tokens"] > 0.2
