"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each batch is converted to deltas that retract the stored count of every affected document and add its new count.
The deltas are applied to the previous totals, so text is never recounted. Commits are atomic and idempotent: a batch
takes effect only when it is appended to the commit log, so a partial failure changes nothing, and a redelivered batch
is detected by its id and skipped.

Null sources and languages form their own groups, and a null text or count is zero tokens. If a batch has multiple
counts for a document and tokenizer, the highest is kept. Rows with a null id are inserted but cannot be changed later.
"""

import logging
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct

from lotline.llm.batches import map_text_batches
from lotline.llm.commits import CommitLog
from lotline.llm.expressions import WHITESPACE, text_or_empty
from lotline.llm.tokenizing import SLICE_BYTES, Vocabulary
from lotline.operators.lookup import Lookup
from lotline.session import materialize, create_small_dataframe

log = logging.getLogger(__name__)

WORD_TOKENIZER = "words@1"

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` (the vocabulary version) and ``n_tokens`` for each row."""
    passthrough_columns = ["doc_id", "source", "lang"]
    version = vocabulary.version

    def count_batch(batch: pa.RecordBatch) -> dict:
        _, offsets = vocabulary.encode(batch["text"])
        token_columns = {
            "tokenizer": pa.repeat(version, len(batch)),
            "n_tokens": np.diff(offsets),
        }
        return {name: batch[name] for name in passthrough_columns} | token_columns

    return map_text_batches(
        docs.select(*passthrough_columns, "text"),
        count_batch,
        _COUNTS_SCHEMA,
        SLICE_BYTES,
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Count words delimited by ASCII whitespace, with the same output schema as ``count_tokens``."""
    n_words = regexp_count(text_or_empty("text"), lit(f"[^{WHITESPACE}]+")).cast(
        "bigint"
    )
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(WORD_TOKENIZER).alias("tokenizer"),
        n_words.alias("n_tokens"),
    )


@dataclass(frozen=True)
class TokenLedger:
    """A versioned ledger of token counts. Its directory must be accessible to all executors."""

    spark: SparkSession
    folder: str

    def totals(self, version: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group as of a version (the latest by default)."""
        return self._read(
            self._state(self.version() if version is None else version)["totals"],
            _TOTALS_SCHEMA,
        )

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._log.latest()

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return ``True``, or return ``False`` if its id has already been committed.

        Each ``doc_id`` in ``deleted`` is first removed for every tokenizer; unknown ids are ignored. ``counts`` is
        then upserted by document and tokenizer, replacing any stored count, source and language.
        """
        version = self.version()
        state = self._state(version)
        if batch_id in state["batches"]:
            log.info("batch %s is already in the ledger", batch_id)
            return False
        empty_df = create_small_dataframe(self.spark, [], _COUNTS_SCHEMA)
        counts, deleted = (empty_df if df is None else df for df in (counts, deleted))
        entries_path = self._write(
            _compute_deltas(
                self._read(state["entries"], _ENTRIES_SCHEMA), counts, deleted
            )
        )
        deltas = self._read([entries_path], _TOTALS_SCHEMA)
        totals_path = self._write(
            _sum_deltas(
                self._read(state["totals"], _TOTALS_SCHEMA).unionByName(deltas),
                _GROUP_KEYS,
            )
        )
        batches = [*state["batches"], batch_id]
        self._log.write(
            version + 1,
            {
                "batches": batches,
                "entries": [*state["entries"], entries_path],
                "totals": [totals_path],
            },
        )
        return True

    def compact(self) -> None:
        """Compact the entries to one per document and tokenizer, so later batches read less data."""
        version = self.version()
        state = self._state(version)
        entries_path = self._write(
            _sum_deltas(
                self._read(state["entries"], _ENTRIES_SCHEMA), ["doc_id", *_GROUP_KEYS]
            )
        )
        self._log.write(version + 1, state | {"entries": [entries_path]})

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/log")

    def _state(self, version: int) -> dict:
        return (
            self._log.read(version)
            if version
            else {"batches": [], "entries": [], "totals": []}
        )

    def _write(self, df: DataFrame) -> str:
        path = f"tables/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{path}")
        return path

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/{path}" for path in paths]
        )


def _compute_deltas(
    history: DataFrame, counts: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Compute a batch's net deltas. The history is filtered to the batch's documents before it is shuffled."""
    n_tokens = coalesce(col("n_tokens").cast("bigint"), lit(0)).alias("n_tokens")
    counts = materialize(
        counts.select(col("doc_id").cast("bigint"), *_GROUP_KEYS, n_tokens)
    )
    max_count = F.max(struct("n_tokens", "source", "lang")).alias("highest")
    deduplicated = (
        counts.dropna(subset="doc_id").groupBy("doc_id", "tokenizer").agg(max_count)
    )
    upserts = deduplicated.select("doc_id", "tokenizer", "highest.*").unionByName(
        counts.filter(col("doc_id").isNull())
    )

    upsert_keys = counts.select(
        "doc_id", col("tokenizer").alias("revised"), lit(False).alias("deleted")
    )
    delete_keys = deleted.select("doc_id", lit(True).alias("deleted"))
    affected = Lookup.of(
        upsert_keys.unionByName(delete_keys, allowMissingColumns=True)
        .dropna(subset="doc_id")
        .distinct()
    )
    existing = _sum_deltas(
        affected.narrow(history, ["doc_id"]), ["doc_id", *_GROUP_KEYS]
    )
    is_stale = col("deleted") | col("revised").eqNullSafe(col("tokenizer"))
    stale = existing.join(
        affected.table,
        (existing["doc_id"] == affected.table["doc_id"]) & is_stale,
        "left_semi",
    )
    retractions = stale.withColumns(
        {"n_docs": -col("n_docs"), "n_tokens": -col("n_tokens")}
    )
    return _sum_deltas(
        retractions.unionByName(upserts.withColumn("n_docs", lit(1))),
        ["doc_id", *_GROUP_KEYS],
    )


def _sum_deltas(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Sum signed deltas by key, dropping keys that net to zero."""
    sums = deltas.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((col("n_docs") != 0) | (col("n_tokens") != 0))
