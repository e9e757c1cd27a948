"""Benchmark decontamination by spaced seeds, with built-in functions alone.

A document overlaps a test item if a window of the item's tokens appears in it with only a few tokens substituted.
A seed is the hash of the tokens under the ones of a mask; the tokens under its zeros are ignored. The masks are such
that wherever the substitutions fall, some seed escapes them all, so joining the seeds of both sides finds every
overlap (Burkhardt and Kärkkäinen, 2003). The tokens around the hits are then compared one by one. Where the items
have too many seeds to broadcast, a Bloom filter keeps nearly all other seeds of the corpus out of the shuffle.

A seed that many items share, such as one from a stock instruction, would pair each of them with every document that
has the phrase. The windows around such a seed are hashed again, under full masks: one for each choice of substituted
places, ignoring nothing else. Those pair a document only with items that it does overlap.

Tokens are lower-cased runs of letters and digits. Null and empty texts overlap nothing. An item shorter than the
window has to appear whole, with as many substitutions as the masks are sure to tolerate at its length. An item
shorter than every mask is no evidence of a leak and overlaps nothing. Repeated rows get the same verdict, and ids
may be null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lotline.llm.expressions import (
    index_range,
    let,
    split_non_empty,
    named_struct,
    text_or_empty,
)
from lotline.llm.identity import DOCUMENT_KEY, select_key_and_text, exclude_documents
from lotline.operators.lookup import Lookup
from lotline.session import materialize

_ITEM_KEY = ["item_id", "item_hash"]
_HIT_COLUMNS = [*DOCUMENT_KEY, "position", "item_hash", "item_position"]


@dataclass(frozen=True)
class Decontaminator:
    """Finds windows of ``window`` tokens with at most ``substitutions`` differences.

    A seed is common if the items have it more than ``common_above`` times, which changes the cost and never the result.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1111011", "111010011")
    common_above: int = 16

    def __post_init__(self) -> None:
        if self.tolerated(self.window) < self.substitutions:
            raise ValueError(
                f"the masks can miss {self.substitutions} substitutions among {self.window} tokens"
            )

    def tolerated(self, length: int) -> int:
        """How many of the allowed substitutions always leave a seed among so many tokens; -1 if no mask fits."""
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for changed in combinations(range(length), count):
                if not any(placement.isdisjoint(changed) for placement in placements):
                    return count - 1
        return self.substitutions

    def overlaps(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """One row per document and item that overlap, describing their best alignment.

        ``matched_tokens`` of the ``item_tokens`` agree there, the first at the document's token ``start``.
        """
        best = F.max(
            struct("matched_tokens", -col("start"), "start", "item_tokens")
        ).alias("best")
        found = (
            self._alignments(docs, items, every_item=True)
            .groupBy(*DOCUMENT_KEY, *_ITEM_KEY)
            .agg(best)
        )
        return found.select(
            *DOCUMENT_KEY,
            "item_id",
            "best.start",
            "best.matched_tokens",
            "best.item_tokens",
        )

    def flag(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, whether it is ``contaminated``, by how many items, and the item that matches most."""
        best = F.max(struct("matched_tokens", "item_id"))
        summary = self.overlaps(docs, items).groupBy(*DOCUMENT_KEY)
        summary = summary.agg(F.count("*").alias("n_items"), best.alias("best"))
        flagged = Lookup.of(summary.select(*DOCUMENT_KEY, "n_items", "best.*")).attach(
            select_key_and_text(docs), DOCUMENT_KEY
        )
        return flagged.select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            col("item_id").alias("best_item_id"),
            coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
        )

    def keep_clean(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """The rows that overlap no item, with all their columns. A passage of many items is verified against one."""
        return exclude_documents(docs, self._alignments(docs, items, every_item=False))

    def _alignments(
        self, docs: DataFrame, items: DataFrame, every_item: bool
    ) -> DataFrame:
        """The verified alignments: with ``every_item`` all of them, and otherwise at least one per leaking document."""
        texts = select_key_and_text(docs)
        items = items.select("item_id", xxhash64("text").alias("item_hash"), "text")
        hits = self._stretches(
            self._hits(texts, items.dropDuplicates(["item_hash"]), every_item)
        )

        suspects = Lookup.of(hits.table.select(*DOCUMENT_KEY).distinct())
        tokens = suspects.narrow(texts, DOCUMENT_KEY).select(
            *DOCUMENT_KEY, _tokenize("text")
        )
        excerpt = F.slice("tokens", col("first") + col("shift") + 1, col("length"))
        excerpts = hits.attach(tokens, DOCUMENT_KEY).dropna(subset="item_hash")
        excerpts = excerpts.withColumn("excerpt", excerpt).drop("tokens")
        items = items.dropDuplicates(_ITEM_KEY if every_item else ["item_hash"]).select(
            *_ITEM_KEY, _tokenize("text")
        )
        return self._verified(
            Lookup.of(items).attach(excerpts, ["item_hash"], counted=hits.table)
        )

    def _hits(self, texts: DataFrame, items: DataFrame, every_item: bool) -> DataFrame:
        """Each ``position`` of a document with every ``item_position`` that has the same seed."""
        item_seeds = Lookup.of(self._seeds(items, ["item_hash"]))
        seeds = self._seeds(texts, DOCUMENT_KEY)
        counts = item_seeds.table.groupBy("seed").count()
        common = Lookup.of(
            counts.filter(col("count") > self.common_above).select("seed")
        )
        rare = common.exclude(item_seeds.table, ["seed"]).withColumnRenamed(
            "position", "item_position"
        )
        if not common.size_bytes:
            return Lookup.of(rare).match(seeds, ["seed"]).select(*_HIT_COLUMNS)

        # A common seed is listed once, without an item, so that one pass over the corpus finds both kinds.
        hits = materialize(
            Lookup.of(rare.unionByName(common.table, allowMissingColumns=True)).match(
                seeds, ["seed"]
            )
        )
        is_common = col("item_hash").isNull()
        windows = self._windows_around(hits.filter(is_common), texts, DOCUMENT_KEY)
        item_windows = self._windows_around(
            common.match(item_seeds.table, ["seed"]), items, ["item_hash"]
        )
        return (
            hits.filter(~is_common)
            .select(*_HIT_COLUMNS)
            .union(self._full_hits(windows, item_windows, every_item))
        )

    def _windows_around(
        self, hits: DataFrame, texts: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Each ``window`` that may hold a hit, at its ``position``: ``whole`` if full or all of a short text."""
        earliest = greatest(
            col("position") - (self.window - min(map(len, self.masks))), lit(0)
        )
        starts = hits.select(
            *keys, explode(sequence(earliest, "position")).alias("start")
        )
        # A text has no more starts than tokens, so they fit in a row wherever the text does.
        starts = Lookup.of(
            starts.groupBy(*keys).agg(collect_set("start").alias("starts"))
        )

        def cut(tokens: Column) -> Column:
            def window(start: Column) -> Column:
                whole = (start == 0) | (start + self.window <= size(tokens))
                return named_struct(
                    position=start,
                    window=F.slice(tokens, start + 1, self.window),
                    whole=whole,
                )

            return transform("starts", window)

        return starts.match(texts, keys).select(
            *keys, inline(let(_tokenize("text"), cut))
        )

    def _full_hits(
        self, windows: DataFrame, item_windows: DataFrame, every_item: bool
    ) -> DataFrame:
        """The windows that agree under a full mask. Equal windows of many items are hashed and matched as one."""
        place = named_struct(
            item_hash=col("item_hash"), item_position=col("position")
        ).alias("place")
        places = item_windows.filter("whole").select("window", place)
        first = F.min("place").alias("place")
        item_seeds = self._full_seeds(places.groupBy("window").agg(first)).filter(
            col("width") == size("window")
        )
        seeds = self._full_seeds(windows).select(*DOCUMENT_KEY, "position", "seed")
        if not every_item:
            witnesses = Lookup.of(
                item_seeds.groupBy("seed").agg(first).select("seed", "place.*")
            )
            return witnesses.match(seeds, ["seed"]).select(*_HIT_COLUMNS)
        phrase = xxhash64("window").alias("phrase")
        quoted = (
            Lookup.of(item_seeds.select("seed", phrase))
            .match(seeds, ["seed"])
            .drop("seed")
            .distinct()
        )
        return (
            Lookup.of(places.select(phrase, "place.*"))
            .match(materialize(quoted), ["phrase"])
            .select(*_HIT_COLUMNS)
        )

    def _full_seeds(self, windows: DataFrame) -> DataFrame:
        """Each window with its ``seed`` under every full mask of every ``width`` that fits, as short items need."""
        masks = [
            f"struct({width} AS width, CAST(array({', '.join(map(str, ignored))}) AS array<int>) AS ignored)"
            for width in range(min(map(len, self.masks)), self.window + 1)
            for ignored in combinations(range(width), self.tolerated(width))
        ]
        masked = windows.selectExpr("*", f"inline(array({', '.join(masks)}))").filter(
            col("width") <= size("window")
        )
        compared = [
            when(
                (col("width") > place) & ~array_contains("ignored", place),
                get("window", place),
            )
            for place in range(self.window)
        ]
        return masked.withColumn("seed", xxhash64("width", "ignored", *compared))

    def _stretches(self, hits: DataFrame) -> Lookup:
        """One row per document, item text and ``shift`` between them, with the item's stretch around the hits."""
        aligned = hits.groupBy(
            *DOCUMENT_KEY,
            "item_hash",
            (col("position") - col("item_position")).alias("shift"),
        )
        reach = aligned.agg(
            F.min("item_position").alias("lowest"),
            F.max("item_position").alias("highest"),
        )
        first = greatest(col("lowest") - self.window, -col("shift"), lit(0))
        stretch = {"first": first, "length": col("highest") + self.window - first}
        return Lookup.of(reach.withColumns(stretch).drop("lowest", "highest"))

    def _seeds(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Every mask's seed at every position. Zipping shifted tokens keeps the whole text out of each seed's row."""
        shifted = [
            F.slice("tokens", offset + 1, size("tokens")).alias(f"at_{offset}")
            for offset in range(max(map(len, self.masks)))
        ]
        rows = rows.select(*keys, _tokenize("text"))
        windows = rows.select(
            *keys, posexplode(arrays_zip(*shifted)).alias("position", "window")
        )
        seeds = [
            when(
                col(f"window.at_{len(mask) - 1}").isNotNull(),
                xxhash64(
                    lit(number),
                    *[f"window.at_{offset}" for offset in _mask_offsets(mask)],
                ),
            )
            for number, mask in enumerate(self.masks)
        ]
        return windows.select(
            *keys, "position", explode(array(*seeds)).alias("seed")
        ).dropna(subset="seed")

    def _verified(self, aligned: DataFrame) -> DataFrame:
        """The alignments in which some window has enough equal tokens."""
        own = col("excerpt")
        theirs = F.slice("tokens", col("first") + 1, col("length"))
        common = least(size(own), size("tokens") - col("first"))
        compared = aligned.withColumns(
            {
                "item_tokens": size("tokens"),
                "equal": let(
                    theirs,
                    lambda other: F.filter(
                        index_range(common), lambda at: own[at] == other[at]
                    ),
                ),
            }
        )
        width = least("item_tokens", lit(self.window))
        needed = lit(
            [length - self.tolerated(length) for length in range(self.window + 1)]
        )[width]

        def dense(equal: Column) -> Column:
            return exists(
                index_range(size(equal) - needed + 1),
                lambda at: equal[at + needed - 1] - equal[at] < width,
            )

        return compared.filter(
            (common >= width) & let(col("equal"), dense)
        ).withColumns(
            {
                "matched_tokens": size("equal"),
                "start": col("first") + col("shift") + col("equal")[0],
            }
        )


def _tokenize(text: str) -> Column:
    return split_non_empty(lower(text_or_empty(text)), r"[^\p{L}\p{N}\p{M}]+").alias(
        "tokens"
    )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, mark in enumerate(mask) if mark == "1"]
