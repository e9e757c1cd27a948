"""Test rank-order language profiles against a pure-Python reference and on held-out documents."""

import zlib
from collections import Counter

import pandas as pd
import pytest

from lotline.llm import jobs
from lotline.llm.language_id import LanguageProfiles
from lotline.session import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import to_sorted_pandas

TRAINING_SAMPLES = [
    ("en", "The weather is nice and the children are playing in the garden."),
    ("en", "They think that this is the other thing."),
    ("de", "Das Wetter ist schön und die Kinder spielen im Garten."),
    ("ru", "Погода хорошая, и дети играют в саду."),
    (None, "zzz zzz zzz"),
    ("xx", None),
    ("yy", "12 34"),
]


def reference_profile(text: str, size: int) -> list[str]:
    words = [
        f" {word} "
        for word in "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
    ]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(text: str | None, size: int) -> tuple[str, float]:
    doc_profile = reference_profile(text or "", size)
    distances = {}
    for language in ("de", "en", "ru"):
        language_profile = reference_profile(
            " ".join(text for label, text in TRAINING_SAMPLES if label == language),
            size,
        )
        distances[language] = sum(
            abs(language_profile.index(n) - rank) if n in language_profile else size
            for rank, n in enumerate(doc_profile)
        )
    best_language = min(distances, key=distances.get)
    return (
        (
            best_language,
            pytest.approx(1 - distances[best_language] / len(doc_profile) / size),
        )
        if doc_profile
        else ("und", 0.0)
    )


@pytest.mark.parametrize("size", [30, 1000])
def test_predictions_match_reference_out_of_place_distance(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3!",
        "DIE KINDER",
        "дети, дети",
        "the other garden " * 20_000,
        "zzz",
    ]
    profiles = LanguageProfiles.fit(
        create_small_dataframe(
            spark, TRAINING_SAMPLES, "lang string, text string"
        ).repartition(2),
        size,
    )
    actual = collect_sorted_by_id(profiles.predict(documents(spark, texts)))
    assert [row[1:] for row in actual] == [
        reference_prediction(text, size) for text in texts
    ]


def test_empty_training_set_predicts_undetermined(spark):
    profiles = LanguageProfiles.fit(
        create_small_dataframe(spark, [], "lang string, text string")
    )
    assert (
        profiles.predict(documents(spark, ["words"] * 2, [None, None])).collect()
        == [(None, "und", 0.0)] * 2
    )
    assert profiles.predict(documents(spark, [])).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, supplied):
    actual = to_sorted_pandas(jobs.predicted_languages(spark, supplied), "doc_id")
    actual = actual.merge(
        pd.read_parquet(f"{supplied}/documents.parquet"), validate="1:1"
    )
    assert actual["held_out"].equals(
        actual["doc_id"].map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0)
    )
    assert (
        actual.query("held_out").eval("lang_pred == lang").mean() > 0.98
        and actual["score"].between(0, 1).all()
    )
