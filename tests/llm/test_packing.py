"""Tests for tokenization against the tokenizers library, and round-trip tests for sequence packing."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotline.llm import jobs
from lotline.llm.packing import SequencePacker, assemble_sequences
from lotline.llm.tokenizing import TOKENIZER_DIR_ENV_VAR, Vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import to_sorted_pandas

VOCABULARY = Vocabulary.load()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "—",
    "«",
    "'s",
    "'",
    "the",
    "Öl",
]
FRAGMENTS += ["12", ".", "😀", "\x00", "<|endoftext|>", "a" * 300]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_distinct_word_encoding_matches_full_text_encoding(texts):
    token_ids, offsets = VOCABULARY.encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_library_encoding():
    vocabulary = Vocabulary.load(
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json"))
    )
    expected = (
        Tokenizer.from_str(vocabulary.definition)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert vocabulary.encode(pa.array(["Two  Words", None]))[0].tolist() == expected


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=60))
def test_only_last_window_is_padded_and_each_token_is_packed_once(lengths):
    windows = SequencePacker(tiers=(8, 16, 32), step_tokens=64).windows(lengths)
    padding = [
        window.tier - sum(piece.length for piece in window.pieces) for window in windows
    ]
    assert not any(padding[:-1]) and padding[-1] >= 0
    pieces = [piece for window in windows for piece in window.pieces]
    packed_positions = sorted(
        (piece.document, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert packed_positions == [
        (doc_index, offset)
        for doc_index, length in enumerate(lengths)
        for offset in range(length)
    ]


def test_long_windows_are_filled_from_shorter_tiers():
    windows = SequencePacker(tiers=(8, 16, 32), step_tokens=64).windows(
        [52, 12, 10, 6, 5, 3]
    )
    actual = [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert actual == [(32, [32]), (32, [20, 12]), (16, [10, 6]), (8, [5, 3])]


def test_steps_have_single_tier_equal_token_counts_and_balanced_cost():
    packer = SequencePacker()
    windows = packer.windows(
        (np.random.default_rng(1).lognormal(5, 1.3, 8000).astype(int) + 1).tolist()
    )
    window_costs = pd.DataFrame(
        [(window.tier, window.cost) for window in windows], columns=["tier", "cost"]
    )
    steps = window_costs.groupby(packer.steps(windows)).agg(
        tier=("tier", "max"),
        tiers=("tier", "nunique"),
        tokens=("tier", "sum"),
        cost=("cost", "sum"),
    )
    assert set(steps["tier"]) == set(packer.tiers) and set(steps["tiers"]) == {1}
    for _, tier_steps in steps.groupby("tier"):
        full_steps = tier_steps[tier_steps["tokens"] == packer.step_tokens]
        assert (
            len(full_steps) >= len(tier_steps) - 1
            and not full_steps["cost"].max() > 1.05 * full_steps["cost"].min()
        )


def test_edge_case_texts_round_trip_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(generate_words(seed, 40 * seed)) for seed in range(20)],
        " ".join(generate_words(0, 30_000)),
    ]
    packer = SequencePacker(block_bytes=60_000)
    docs_df = documents(spark, texts)
    packed_df = packer.pack(docs_df, VOCABULARY)
    pieces = to_sorted_pandas(packed_df, "doc_id", "start")
    assert pieces.equals(
        to_sorted_pandas(
            packer.pack(docs_df.repartition(3), VOCABULARY), "doc_id", "start"
        )
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = [
        np.concatenate(
            [
                sequences[row.sequence_id][row.offset :][: row.length]
                for row in doc_pieces.itertuples()
            ]
        ).tolist()
        for _, doc_pieces in pieces.groupby("doc_id")
    ]
    assert restored == [[*ids_of(text), 0] for text in texts]


def test_pack_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces = (
        SequencePacker()
        .pack(documents(spark, ["one"] * 3, [1, 1, None]), VOCABULARY)
        .collect()
    )
    assert Counter((row.doc_id, row.length) for row in pieces) == {
        (1, 2): 2,
        (None, 2): 1,
    }
    assert SequencePacker().pack(documents(spark, []), VOCABULARY).isEmpty()


def test_rejects_unsorted_tiers():
    with pytest.raises(ValueError, match="ascending"):
        SequencePacker(tiers=(512, 128))


def test_packing_job_checksums_every_piece_and_pads_at_most_one_sequence(
    spark, supplied
):
    pieces = to_sorted_pandas(
        jobs.packed_pieces(spark, supplied), "sequence_id", "offset"
    )
    token_ids = (
        pd.read_parquet(f"{supplied}/documents.parquet")
        .set_index("doc_id")["text"]
        .map(ids_of)
    )
    for row in pieces.itertuples():
        doc_tokens = np.array([*token_ids[row.doc_id], 0], "<u4")
        assert (row.doc_tokens, row.ids_crc32) == (
            len(doc_tokens),
            zlib.crc32(doc_tokens[row.start : row.start + row.length]),
        )
    assert (
        pieces.groupby("sequence_id")["length"]
        .cumsum()
        .equals(pieces["offset"] + pieces["length"])
    )
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert (
        sequence_lengths.sum() == (token_ids.map(len) + 1).sum()
        and (~sequence_lengths.isin(SequencePacker().tiers)).sum() <= 1
    )
