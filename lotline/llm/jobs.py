"""Job entry points that run each corpus operator on the full tables in a data directory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from lotline.llm import corpus, quality
from lotline.llm.decontamination import Decontaminator
from lotline.llm.language_id import LanguageProfiles
from lotline.llm.language_model import LanguageModel
from lotline.llm.near_duplicates import JaccardJoin
from lotline.llm.packing import SequencePacker
from lotline.llm.secret_scan import ENTROPY_KIND, PATTERNS, SecretScanner
from lotline.llm.sharding import SLOTS, SlotLoads, SlotMapStore
from lotline.llm.token_ledger import TokenLedger, count_tokens
from lotline.llm.tokenizing import Vocabulary
from lotline.llm.tool_calls import link_tool_calls
from lotline.sources.store import job_folder

NUM_FOLDS = 5


def language_model_scores(
    spark: SparkSession, data_dir: str, states: int = 8, passes: int = 5
) -> DataFrame:
    """Score every document with a hidden Markov language model trained on four of five folds.

    ``score`` is the text's log10 probability, and ``base_score`` is the unigram baseline. Their difference
    on the ``held_out`` documents measures the gain from the hidden states.
    """
    docs = corpus.documents(spark, data_dir)
    held_out = _in_fold(1)
    model = LanguageModel.fit(docs.filter(~held_out), states, passes)
    train_tokens = lit(model.alphabet.token_count).cast("bigint").alias("train_tokens")
    metric_cols = ["n_tokens", "n_known", train_tokens, "base_score", "score"]
    return model.score(docs).select("doc_id", held_out.alias("held_out"), *metric_cols)


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, min_percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity of their word shingles."""
    return JaccardJoin(shingle_words, min_percent).components(
        corpus.documents(spark, data_dir)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in every document without including their values in the output.

    ``spans`` lists ``kind:start:end`` of all findings; an assignment spans its name and its value. Matches of
    the known patterns are also counted by kind and hashed into ``base_sha256``, so that scans can be compared.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    known_kinds = [pattern.kind for pattern in PATTERNS]
    return (
        SecretScanner()
        .scan(corpus.documents(spark, data_dir))
        .select(
            "doc_id",
            *[
                size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in known_kinds
            ],
            sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
            format_spans(filter_spans(*known_kinds, ENTROPY_KIND)).alias("spans"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a passage of a benchmark item, even with a few words substituted."""
    return Decontaminator().flag(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 128 to 1,024 tokens, and list every piece with a checksum of its ids."""
    pieces = SequencePacker().pack(
        corpus.documents(spark, data_dir), Vocabulary.load(tokenizer_file)
    )
    placement_cols = ["doc_tokens", "sequence_id", "offset", "tier", "step_id"]
    return pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_cols
    )


def tool_transcripts(
    spark: SparkSession, data_dir: str, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Convert conversations to ordered canonical JSON, validating tool calls against each tool's schema."""
    return link_tool_calls(corpus.conversations(spark, data_dir), schemas)


def predicted_languages(
    spark: SparkSession, data_dir: str, profile_size: int = 1000
) -> DataFrame:
    """Predict every document's language from n-gram profiles trained on four of five folds."""
    docs = corpus.documents(spark, data_dir)
    held_out = _in_fold(0)
    predictions = LanguageProfiles.fit(docs.filter(~held_out), profile_size).predict(
        docs
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def update_token_totals(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str,
    batch_id: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Upsert the documents' token counts into the ledger as one batch and return the updated totals."""
    ledger = TokenLedger(spark, ledger_dir)
    ledger.commit(
        str(batch_id),
        count_tokens(
            corpus.documents(spark, data_dir), Vocabulary.load(tokenizer_file)
        ),
    )
    return ledger.totals()


def shard_assignments(
    spark: SparkSession,
    data_dir: str,
    shards: int = 16,
    slots: int = SLOTS,
    map_dir: str | None = None,
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, using a persisted map of virtual slots.

    ``slot`` is the document's position in its shard. ``law`` names the balancing metric; it gives no guarantee about
    adding a shard, so ``grown_shard`` is null. Reruns with the same ``map_dir`` make minimal changes to the map.
    """
    docs = corpus.documents(spark, data_dir)
    loads = SlotLoads.of(docs, slots)
    store = SlotMapStore(
        spark, map_dir or job_folder(spark, "slot_map", data=str(data_dir), slots=slots)
    )
    slot_map = store.update(loads, shards)
    return slot_map.assign(
        docs, loads, crc32(coalesce("text", lit(""))).alias("text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document. ``base_failed`` flags text that is too short or too repetitive."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.figure for rule in quality.BASE_RULES])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.assess_quality(corpus.documents(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def _in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC32 of its id. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)
