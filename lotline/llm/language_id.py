"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of one to four characters within lowercased, space-padded words, breaking
ties by n-gram. A text is assigned the language whose profile has the smallest out-of-place distance to its own,
breaking ties by language name. Text that is null or has no letters is undetermined, as is all text if the model has
no languages. Duplicate rows are included in both training and prediction.
"""

import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, floor, log2, row_number

from lotline.llm.batches import map_text_batches
from lotline.session import materialize

UNDETERMINED_LANGUAGE = "und"

MAX_LANGUAGES = 500

# An n-gram is packed into 64 bits, first character in the high bits. Code points beyond 16 bits collide with others.
_LONGEST, _BITS = 4, 16
_SPACE_CODE = 1

_BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class LanguageProfiles:
    """Rank matrix ``ranks[n-gram, language]`` over the sorted ``ngrams`` of all profiles; -1 marks a missing n-gram."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    profile_size: int

    @classmethod
    def fit(cls, docs: DataFrame, profile_size: int = 1000) -> "LanguageProfiles":
        """Build an n-gram profile for each non-null ``lang`` from the full text of all its documents."""
        labelled_docs = docs.select("lang", "text").dropna()
        if docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        partial_counts = map_text_batches(
            labelled_docs,
            _count_ngrams_by_language,
            "lang string, ngram bigint, count bigint",
            2**20,
        )
        ngram_counts = materialize(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
        )
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("count"), "ngram")
        )
        top_ngrams = (
            _prune_ngram_candidates(ngram_counts, profile_size)
            .withColumn("rank", rank)
            .filter(col("rank") <= profile_size)
            .toArrow()
        )

        languages, col_indices = np.unique(
            top_ngrams["lang"].to_numpy(), return_inverse=True
        )
        ngrams, row_indices = np.unique(
            top_ngrams["ngram"].to_numpy(), return_inverse=True
        )
        ranks = np.full(
            (len(ngrams), len(languages)), -1, np.min_scalar_type(-profile_size)
        )
        ranks[row_indices, col_indices] = top_ngrams["rank"].to_numpy() - 1
        return cls(languages.tolist(), ngrams, ranks, profile_size)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred``, and a ``score`` from 0 (no overlap) to 1 (identical ranking)."""

        def predict_batch(batch: pa.RecordBatch) -> dict:
            languages, scores = zip(
                *map(self.identify, batch["text"].to_pylist()), strict=True
            )
            return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

        return map_text_batches(
            docs.select("doc_id", "text"),
            predict_batch,
            "doc_id bigint, lang_pred string, score double",
        )

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the closest language and its score. N-grams missing from a profile incur the maximum distance."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED_LANGUAGE, 0.0
        ngrams, counts = count_ngrams(text)
        top_ngrams = ngrams[np.lexsort((ngrams, -counts))[: self.profile_size]]
        row_indices = np.minimum(
            np.searchsorted(self.ngrams, top_ngrams), len(self.ngrams) - 1
        )
        profile_ranks = self.ranks[row_indices]
        in_profile = (profile_ranks >= 0) & (self.ngrams[row_indices] == top_ngrams)[
            :, None
        ]
        distances = np.where(
            in_profile,
            np.abs(profile_ranks - np.arange(len(top_ngrams))[:, None]),
            self.profile_size,
        ).sum(axis=0)
        return self.languages[distances.argmin()], float(
            1 - distances.min() / (len(top_ngrams) * self.profile_size)
        )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams and their counts. Sorting the longest n-grams also sorts their prefixes."""
    codes = _build_letter_codes()[np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")]
    codes = codes[
        np.append((codes[:-1] != _SPACE_CODE) | (codes[1:] != _SPACE_CODE), True)
    ]
    num_positions = len(codes) - 1
    padded = np.concatenate([codes, np.zeros(_LONGEST, np.uint64)])
    longest_ngrams = padded[:num_positions]
    in_word = True
    for offset in range(1, _LONGEST):
        next_codes = padded[offset : offset + num_positions]
        longest_ngrams = longest_ngrams << _BITS | next_codes * in_word
        in_word = in_word & (next_codes != _SPACE_CODE)
    longest_ngrams.sort()

    ngrams, counts = [], []
    for shift in range(0, _LONGEST * _BITS, _BITS):
        prefixes = longest_ngrams >> shift
        is_boundary = np.ones(num_positions + 1, bool)
        is_boundary[1:-1] = prefixes[1:] != prefixes[:-1]
        boundaries = np.flatnonzero(is_boundary)
        unique_prefixes = prefixes[boundaries[:-1]]
        is_valid = (unique_prefixes & (2**_BITS - 1) != 0) & (
            unique_prefixes != _SPACE_CODE
        )
        ngrams.append(unique_prefixes[is_valid] << shift)
        counts.append((boundaries[1:] - boundaries[:-1])[is_valid])
    return np.concatenate(ngrams).view(np.int64), np.concatenate(counts)


def _prune_ngram_candidates(ngram_counts: DataFrame, profile_size: int) -> DataFrame:
    """Drop n-grams that cannot rank in the top ``profile_size``, so no task sorts all of a language's n-grams."""
    band = floor(log2("count") * _BANDS_PER_DOUBLING).alias("band")
    bands = ngram_counts.groupBy("lang", band).agg(
        count("*").alias("ngrams"), F.min("count").alias("lowest")
    )
    num_higher_ranked = F.sum("ngrams").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("ngrams")
    candidate_bands = bands.withColumn("ahead", num_higher_ranked).filter(
        col("ahead") < profile_size
    )
    thresholds = candidate_bands.groupBy("lang").agg(F.min("lowest").alias("lowest"))
    return ngram_counts.join(broadcast(thresholds), "lang").filter(
        col("count") >= col("lowest")
    )


def _count_ngrams_by_language(batch: pa.RecordBatch) -> dict:
    texts_by_lang = defaultdict(list)
    for language, text in zip(
        batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
    ):
        texts_by_lang[language].append(text)
    ngrams, counts = zip(
        *[count_ngrams(" ".join(texts)) for texts in texts_by_lang.values()],
        strict=True,
    )
    languages = pa.array(list(texts_by_lang)).take(
        np.repeat(
            np.arange(len(texts_by_lang)), [len(lang_ngrams) for lang_ngrams in ngrams]
        )
    )
    return {
        "lang": languages,
        "ngram": np.concatenate(ngrams),
        "count": np.concatenate(counts),
    }


@cache
def _build_letter_codes() -> np.ndarray:
    """Build a code point lookup table: letters and marks map to their lowercase code, all else to the space code."""
    codes = np.full(sys.maxunicode + 1, _SPACE_CODE, np.uint16)
    letters = [
        code_point
        for code_point in range(len(codes))
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    codes[letters] = [
        ord(chr(code_point).lower()[0]) % (2**_BITS - 2) + 2 for code_point in letters
    ]
    return codes
