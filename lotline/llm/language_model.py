"""Text scoring with a hidden Markov language model that covers the full training vocabulary.

Text is tokenized into words, with A-Z lowercased, followed by an end token; null or empty text yields only the end
token. The hidden states emit the most frequent words directly. Other words are emitted in two steps: the state emits
a spelling class, and the class emits the word by frequency, with add-0.5 smoothing and one entry for unseen words.
This keeps the per-task tables at a fixed size, while rare word counts stay in a distributed table that grows with
the corpus. Words are identified by 64-bit hashes. Duplicate rows are included in both training and scoring.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from lotline.llm.batches import (
    Words,
    to_binary_array,
    map_text_batches,
    mix64,
    sizes_to_offsets,
)
from lotline.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel
from lotline.operators.lookup import salted_join
from lotline.session import materialize, release_shuffles

# Symbol id order: spelling classes, then the end token, then the frequent words.
SPELLING_CLASSES = 2048
END = SPELLING_CLASSES

SMOOTHING_PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class Alphabet:
    """Symbol table of frequent word hashes, training counts per symbol, and distinct word counts per spelling class."""

    frequent_words: np.ndarray
    counts: np.ndarray
    class_sizes: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, text_count: int, max_words: int) -> "Alphabet":
        """Assign symbols to at most ``max_words`` repeated words. Tied words are all included or all excluded."""
        # Safe to collect: there are fewer than sqrt(2 * number of tokens) distinct counts.
        counts, num_words = _collect_numpy_columns(
            vocabulary.groupBy("count").agg(count("*").alias("words"))
        )
        order = np.argsort(-counts)
        is_frequent = col("count") > int(
            counts[order][np.cumsum(num_words[order]) > max_words].max(initial=1)
        )

        word_hashes, word_counts = _collect_numpy_columns(
            vocabulary.where(is_frequent).select("word", "count")
        )
        class_stats = (
            vocabulary.where(~is_frequent)
            .groupBy("spelling")
            .agg(F.sum("count"), count("*"))
        )
        class_ids, num_tokens, num_words = _collect_numpy_columns(class_stats)
        class_counts, class_sizes = (
            np.bincount(class_ids, weights, SPELLING_CLASSES)
            for weights in (num_tokens, num_words)
        )
        order = np.argsort(word_hashes)
        counts = np.concatenate([class_counts, [text_count], word_counts[order]])
        return cls(
            word_hashes[order], counts.astype(np.int64), class_sizes.astype(np.int64)
        )

    @property
    def token_count(self) -> int:
        """Total number of training tokens."""
        return int(self.counts.sum())

    @property
    def type_count(self) -> int:
        """Number of distinct training tokens."""
        return int(self.class_sizes.sum() + np.count_nonzero(self.counts[END:]))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.frequent_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the symbols, per-text offsets, and per-text lists of rare words (those with no dedicated symbol)."""
        words = Words.of(texts)
        word_hashes = words.keys().view(np.int64)
        symbols = self._index.get_indexer(word_hashes) + (END + 1)
        rare_indices = np.flatnonzero(symbols == END)
        symbols[rare_indices] = _spelling_classes(words, rare_indices)
        terminated_symbols = np.insert(
            symbols.astype(SYMBOL_DTYPE), words.text_offsets[1:], END
        )
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, words.text_offsets), word_hashes[rare_indices]
        )
        return (
            terminated_symbols,
            sizes_to_offsets(np.diff(words.text_offsets) + 1),
            rare_words,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained hidden Markov model and its vocabulary, which holds the training ``count`` of every ``word``."""

    alphabet: Alphabet
    chain: HiddenMarkovModel
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 8,
        passes: int = 5,
        frequent_words: int = 40_000,
        seed: int = 1,
    ) -> "LanguageModel":
        """Count the words in ``text``, then run ``passes`` iterations of Baum-Welch over all documents."""
        if END + frequent_words > np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError(
                f"frequent_words must be at most {np.iinfo(SYMBOL_DTYPE).max - END}"
            )
        texts = docs.select("text")
        partial_counts = map_text_batches(
            texts, _count_words, "word bigint, spelling int, count bigint"
        )
        word_counts = partial_counts.groupBy("word").agg(
            F.min("spelling").alias("spelling"), F.sum("count").alias("count")
        )
        vocabulary = materialize(word_counts)
        alphabet = Alphabet.of(vocabulary, texts.count(), frequent_words)

        def encode_batch(batch: pa.RecordBatch) -> dict:
            symbols, offsets, _ = alphabet.encode(batch["text"])
            return {"symbols": to_binary_array(symbols, offsets)}

        sequences = materialize(map_text_batches(texts, encode_batch, "symbols binary"))
        return cls(
            alphabet,
            HiddenMarkovModel.fit(sequences, alphabet.counts, states, passes, seed),
            vocabulary,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), and two log10 probabilities.

        ``score`` comes from the model. ``base_score`` is a unigram baseline with the same add-0.5 smoothing.
        """
        release_shuffles(docs.sparkSession)
        scored = materialize(
            self._score_symbols(docs).withColumn("row", monotonically_increasing_id())
        )
        rare_tokens = scored.select("row", explode("rare_words").alias("word"))
        word_counts = self.vocabulary.select("word", "count")
        rare_stats = salted_join(
            rare_tokens, word_counts, ["word"], word_counts
        ).groupBy("row")
        weight = log10(coalesce("count", lit(0)) + SMOOTHING_PSEUDOCOUNT)
        rare_stats = rare_stats.agg(
            count("count").alias("rare_known"), F.sum(weight).alias("rare_weight")
        )

        rare_weight = coalesce("rare_weight", lit(0.0))
        log_normalizer = float(
            np.log10(
                self.alphabet.token_count
                + SMOOTHING_PSEUDOCOUNT * (self.alphabet.type_count + 1)
            )
        )
        return scored.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (col("weight") + rare_weight - col("n_tokens") * log_normalizer).alias(
                "base_score"
            ),
            (col("likelihood") + rare_weight).alias("score"),
        )

    def _score_symbols(self, docs: DataFrame) -> DataFrame:
        """Compute all terms of both scores except the rare word weights. A weight is the log10 of a smoothed count."""
        alphabet, hmm = self.alphabet, self.chain
        direct_counts = alphabet.counts[END:]
        is_known = np.pad(direct_counts > 0, (END, 0)).astype(np.int64)
        weights = np.pad(np.log10(direct_counts + SMOOTHING_PSEUDOCOUNT), (END, 0))
        class_weights = np.log10(
            alphabet.counts[:END] + SMOOTHING_PSEUDOCOUNT * (alphabet.class_sizes + 1)
        )
        class_weights = np.pad(class_weights, (0, len(direct_counts)))

        def score_batch(batch: pa.RecordBatch) -> dict:
            symbols, offsets, rare_words = alphabet.encode(batch["text"])
            sums = [
                np.add.reduceat(table[symbols], offsets[:-1])
                for table in (is_known, weights, class_weights)
            ]
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "known": sums[0],
                "weight": sums[1],
                "likelihood": hmm.log10_likelihoods(to_binary_array(symbols, offsets))
                - sums[2],
                "rare_words": rare_words,
            }

        score_schema = "doc_id bigint, n_tokens bigint, known bigint, weight double, likelihood double"
        return map_text_batches(
            docs.select("doc_id", "text"),
            score_batch,
            f"{score_schema}, rare_words array<bigint>",
        )


def _count_words(batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    codes, word_hashes = pd.factorize(words.keys().view(np.int64))
    example_indices = np.empty(len(word_hashes), np.intp)
    example_indices[codes] = np.arange(len(codes))
    return {
        "word": word_hashes,
        "spelling": _spelling_classes(words, example_indices),
        "count": np.bincount(codes),
    }


def _spelling_classes(words: Words, indices: np.ndarray) -> np.ndarray:
    """Hash words into classes by their first two bytes (a language hint) and last byte (suffix or punctuation)."""
    first = words.starts[indices]
    last = words.ends[indices] - 1
    affix_bytes = [
        words.data[offset].astype(np.uint64)
        for offset in (first, np.minimum(first + 1, last), last)
    ]
    return (
        mix64(affix_bytes[0] << 16 | affix_bytes[1] << 8 | affix_bytes[2])
        % SPELLING_CLASSES
    ).astype(np.int32)


def _collect_numpy_columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]
