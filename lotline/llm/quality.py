"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

Every metric is computed from the document's own text, so there is no shuffle or key skew. Null text has no words. A
ratio with a zero denominator is null and violates no rule. Each row is evaluated independently, including duplicates.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lotline.llm.expressions import (
    WHITESPACE,
    index_range,
    let,
    split_non_empty,
    text_or_empty,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on or that the this to was with
    als auf das dem den der die ein für im ist mit nicht sich und von zu
    au avec dans de des du en est et la le les pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Maps each ratio to its (numerator, denominator) fields from ``_compute_text_counts``.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive lower and upper bounds for a count or ratio metric."""

    figure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def broken_by(self, value: Column) -> Column:
        """Return whether the metric value is out of bounds."""
        return coalesce(
            ~value.between(float(self.at_least), float(self.at_most)), lit(False)
        )


BASE_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("repeat_word_share", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", at_least=3, at_most=10),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("stop_word_share", at_least=0.02),
    QualityRule("letterless_word_share", at_most=0.3),
    QualityRule("capital_share", at_most=0.4),
    QualityRule("dup_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.3),
)


def build_quality_struct(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Build a struct of a text's ``counts``, ``ratios``, and the metric names of any violated rules (``broken``)."""

    def evaluate_rules(counts: Column) -> Column:
        ratios = {
            name: try_divide(counts[numer], counts[denom])
            for name, (numer, denom) in RATIOS.items()
        }
        violations = [
            when(
                rule.broken_by(ratios.get(rule.figure, counts[rule.figure])),
                rule.figure,
            )
            for rule in rules
        ]
        return struct(
            counts.alias("counts"),
            struct(*[ratio.alias(name) for name, ratio in ratios.items()]).alias(
                "ratios"
            ),
            array_compact(array(*violations).cast("array<string>")).alias("broken"),
        )

    text = text_or_empty(text)
    parts = struct(
        text.alias("text"),
        split_non_empty(text, f"[{WHITESPACE}]+").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")).alias(
            "lines"
        ),
    )
    return let(
        let(
            parts,
            lambda doc: _compute_text_counts(
                doc["text"], doc["words"], doc["lines"], stop_words
            ),
        ),
        evaluate_rules,
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts and ratios, ``broken_rules`` and a ``kept`` flag for each row."""
    assessed = docs.select(
        "doc_id", build_quality_struct("text", rules, stop_words).alias("found")
    )
    violations = col("found.broken")
    return assessed.select(
        "doc_id",
        "found.counts.*",
        "found.ratios.*",
        violations.alias("broken_rules"),
        (size(violations) == 0).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Keep the rows whose ``text`` passes every rule, preserving all columns."""
    return docs.filter(
        size(build_quality_struct("text", rules, stop_words)["broken"]) == 0
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    # Precomputing common stop word variants is much cheaper than normalising every word.
    variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.title(), f"{word},", f"{word}.")
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(variants))),
        "n_letterless_words": size(words) - count_matches(words, r"\p{L}"),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matches(lines, r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: right(line, lit(5)).rlike(r"(\.\.\.|…)\s*$"))
        ),
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _count_repeated_ngram_words(words: Column, n: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def count_covered_words(ngrams: Column) -> Column:
        dup_indices = F.filter(
            index_range(size(ngrams) - 1),
            lambda i: ngrams[i]["key"] == ngrams[i + 1]["key"],
        )
        positions = transform(
            dup_indices,
            lambda i: array(
                *[
                    ngrams[i + j]["start"] + offset
                    for j in (0, 1)
                    for offset in range(n)
                ]
            ),
        )
        return size(array_distinct(flatten(positions)))

    def count_repeats(hashes: Column) -> Column:
        ngrams = sort_array(
            transform(
                hashes,
                lambda key, start: struct(key.alias("key"), start.alias("start")),
            )
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            let(ngrams, count_covered_words)
        )

    starts = index_range(size(words) - (n - 1))
    return let(
        transform(
            starts, lambda i: xxhash64(*[words[i + offset] for offset in range(n)])
        ),
        count_repeats,
    )
