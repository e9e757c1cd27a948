"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Each document is represented as a set of 64-bit shingle hashes, after lowercasing A-Z. Text shorter than the shingle
size forms a single shingle. Text that is null or has no words has an empty set and matches nothing. Duplicate rows
are treated like any other copies. A null id is never used as a group's id if the group has a non-null id.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from lotline.llm.batches import Words, map_text_batches, mix64, sizes_to_offsets
from lotline.llm.identity import DOCUMENT_KEY, select_key_and_text, select_key_and_row
from lotline.llm.prefixes import PrefixIndex, min_overlap
from lotline.operators.lookup import Lookup
from lotline.session import materialize

# The prefilter samples this multiple of the fraction of a set's shingles that a matching set may lack.
SCREEN_MARGIN = 1.5


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Identical sets are collapsed into one node, however many documents share them. ``max_matches`` limits prefix
    extension, which affects performance but never the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_matches: int = 4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_matches < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingle_words and max_matches must be positive, and min_percent from 1 to 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, and ``component_id`` (its connected component's minimum id)."""
        rows = self._with_first(self._grouped(docs), "component")
        return rows.select(
            "doc_id", "n_shingles", col("first_id").alias("component_id")
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``class_id`` (the minimum id with an identical set) and all edges between distinct classes.

        The edge count is quadratic in the size of a near-duplicate group. Use ``components`` unless you need them all.
        """
        members = self._members(docs)
        rows = self._with_first(members, "node").withColumnRenamed(
            "first_id", "class_id"
        )
        class_ids = rows.filter(col("row") == col("node")).select("node", "class_id")
        edges = self._index(docs, members).links().join(class_ids, "node")
        edges = edges.join(class_ids.toDF("other_node", "other_id"), "other_node")
        id_cols = ("class_id", "other_id")
        edges = edges.select(
            least(*id_cols).alias("class_id"),
            greatest(*id_cols).alias("other_id"),
            "similarity",
        )
        return rows.select("doc_id", "n_shingles", "class_id"), edges

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the full row with the minimum id in each connected component."""
        rows = self._with_first(self._grouped(docs), "component").filter("grouped")
        is_first = col("doc_id").eqNullSafe(col("first_id")) & (
            col("text_hash") == col("first_hash")
        )
        survivor_counts = rows.groupBy(*DOCUMENT_KEY).agg(
            count_if(is_first).alias("winning_rows")
        )
        survivor_counts = Lookup.of(survivor_counts.filter(col("winning_rows") != 1))
        deduped = survivor_counts.exclude(select_key_and_row(docs), DOCUMENT_KEY)
        has_duplicates = col("winning_rows") > 1
        if not survivor_counts.table.filter(has_duplicates).isEmpty():
            duplicate_keys = Lookup.of(
                survivor_counts.table.filter(has_duplicates).select(*DOCUMENT_KEY)
            )
            deduped = deduped.unionByName(
                duplicate_keys.match(
                    select_key_and_row(docs), DOCUMENT_KEY
                ).dropDuplicates(DOCUMENT_KEY)
            )
        return deduped.select("row.*")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Words.of(texts)
        multipliers = mix64(np.arange(1, self.shingle_words + 1, dtype=np.uint64)) | 1
        sets = []
        for word_hashes in np.split(words.keys(), words.text_offsets[1:-1]):
            hashes = (
                np.sort(np.correlate(word_hashes, multipliers[: len(word_hashes)]))
                if len(word_hashes)
                else word_hashes
            )
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return sets

    def _numbered(self, docs: DataFrame) -> DataFrame:
        """Assign each row a unique ``row`` id and a ``node``, the minimum row id with an identical shingle set."""
        sample_threshold = min(
            int(2**64 * SCREEN_MARGIN * (100 - self.min_percent) / 100), 2**64 - 1
        )

        def fingerprint_batch(batch: pa.RecordBatch) -> dict:
            sets = self.shingle_sets(batch["text"])
            return {name: batch[name] for name in DOCUMENT_KEY} | {
                "n_shingles": [len(hashes) for hashes in sets],
                "digest": [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
                "screened": _to_list_array(
                    [hashes[hashes < sample_threshold] for hashes in sets]
                ),
            }

        schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, screened array<bigint>"
        rows = materialize(
            map_text_batches(
                select_key_and_text(docs), fingerprint_batch, schema
            ).withColumn("row", monotonically_increasing_id())
        )
        duplicates = (
            rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("node"), count("*").alias("n"))
        )
        duplicates = Lookup.of(duplicates.filter("n > 1").drop("n"))
        return duplicates.attach(rows, ["digest"]).withColumn(
            "node", coalesce("node", "row")
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row with its node, flagging a node's first row as ``linkable`` if its set may have a match.

        A set cannot match if its minimal prefix contains only shingles unique to that set. For most sets, the
        shingles sampled from a fixed hash range are enough to prove this, so the rest need not be counted.
        """
        rows = self._numbered(docs)
        is_representative = (col("row") == col("node")) & (col("n_shingles") > 0)
        shingle_freqs = (
            rows.filter(is_representative)
            .select("row", explode("screened").alias("shingle"))
            .groupBy("shingle")
        )
        shingle_freqs = shingle_freqs.agg(
            F.min("row").alias("row"), count("*").alias("holders")
        )
        unique_counts = shingle_freqs.filter("holders = 1").groupBy("row").count()
        max_overlap = col("n_shingles") - coalesce("count", lit(0))
        is_candidate = is_representative & (
            max_overlap >= min_overlap(col("n_shingles"), self.min_percent)
        )
        rows = rows.join(unique_counts, "row", "left")
        return materialize(
            rows.select(
                *DOCUMENT_KEY,
                "n_shingles",
                "row",
                "node",
                is_candidate.alias("linkable")
            )
        )

    def _index(self, docs: DataFrame, members: DataFrame) -> PrefixIndex:
        def shingle_batch(batch: pa.RecordBatch) -> dict:
            return {
                "node": batch["node"],
                "shingles": _to_list_array(self.shingle_sets(batch["text"])),
            }

        candidates = Lookup.of(members.filter("linkable").select(*DOCUMENT_KEY, "node"))
        texts = (
            candidates.match(select_key_and_text(docs), DOCUMENT_KEY)
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        sets = map_text_batches(
            texts, shingle_batch, "node bigint, shingles array<bigint>"
        )
        return PrefixIndex.of(sets, self.min_percent, self.max_matches)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Label each row with the node id that identifies its connected ``component``."""
        members = self._members(docs)
        labelled = self._index(docs, members).components().attach(members, ["node"])
        return labelled.withColumn("component", coalesce("component", "node"))

    def _with_first(self, rows: DataFrame, group_col: str) -> DataFrame:
        """Add the key of the first document in each row's group, and a ``grouped`` flag for multi-row groups."""
        first_key = F.min(struct(col("doc_id").isNull(), *DOCUMENT_KEY))
        groups = rows.groupBy(group_col).agg(
            first_key["doc_id"].alias("first_id"),
            first_key["text_hash"].alias("first_hash"),
            (count("*") > 1).alias("grouped"),
        )
        joined = Lookup.of(groups.filter("grouped")).attach(rows, [group_col])
        return joined.withColumn("first_id", coalesce("first_id", "doc_id"))


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets(np.array([len(hashes) for hashes in sets]))
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
