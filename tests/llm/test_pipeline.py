"""End-to-end tests for the corpus pipeline, using documents that each exercise one stage."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotline.llm.tokenizing import Vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, generate_words
from tests.samples import write_tables
from tests.support import to_sorted_pandas, stored_folders

BENCHMARK_TEXT = " ".join(generate_words(9, 20))
CLEAN_TEXT = " ".join(generate_words(1, 200))
# The password is a dummy value.
TEXT_WITH_SECRET = " ".join(
    [*generate_words(2), "password = hunter2hunter2", *generate_words(3)]
)
TEXTS = [
    CLEAN_TEXT,
    CLEAN_TEXT,
    f"{CLEAN_TEXT} and more",
    " ".join([*generate_words(4), BENCHMARK_TEXT]),
    TEXT_WITH_SECRET,
    *EDGE_CASE_TEXTS,
]


def write_corpus(path, texts):
    null_column = pa.nulls(len(texts), pa.string())
    columns = {
        "doc_id": np.arange(len(texts)),
        "text": pa.array(texts, pa.string()),
        "lang": null_column,
        "source": null_column,
    }
    columns["n_chars"] = pa.array([len(text or "") for text in texts], pa.int64())
    return write_tables(
        path,
        {
            "documents": pa.table(columns),
            "benchmark": pa.table({"item_id": [0], "text": [BENCHMARK_TEXT]}),
        },
    )


def test_pipeline_applies_all_stages_and_resumes_from_checkpoints(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(tmp_path, TEXTS)
    pieces = to_sorted_pandas(
        corpus_pipeline.run_pipeline(spark, data_dir), "doc_id", "start"
    )
    stage_outputs = [
        pd.read_parquet(stage_dir)
        for stage_dir in stored_folders(spark, "corpus_pipeline")[-5:-1]
    ]
    assert [sorted(docs["doc_id"]) for docs in stage_outputs] == [
        [0, 1, 2, 3, 4],
        [0, 3, 4],
        [0, 4],
        [0, 4],
    ]
    for docs in stage_outputs:
        assert list(docs) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs["n_chars"].equals(docs["text"].str.len())

    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    token_buffers = pieces.groupby("doc_id")["ids"].agg(b"".join)
    decoded_texts = [
        tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1]) for buffer in token_buffers
    ]
    assert decoded_texts == [
        CLEAN_TEXT,
        TEXT_WITH_SECRET.replace("hunter2hunter2", "[SECRET]"),
    ]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert to_sorted_pandas(
        corpus_pipeline.run_pipeline(spark, data_dir), "doc_id", "start"
    ).equals(pieces)


def test_output_is_empty_when_first_stage_drops_all_documents(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, EDGE_CASE_TEXTS)
    ).isEmpty()
