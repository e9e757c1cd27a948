"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Cheap per-document filters
run first to reduce the input to the joins. Secrets are redacted after deduplication and decontamination, so both
compare the original text. Every stage handles null ids and texts, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lotline.llm import corpus, quality
from lotline.llm.decontamination import Decontaminator
from lotline.llm.near_duplicates import JaccardJoin
from lotline.llm.packing import SequencePacker
from lotline.llm.secret_scan import SecretScanner
from lotline.llm.tokenizing import Vocabulary
from lotline.sources.store import StoredResult


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, min_percent=80).keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return Decontaminator().keep_clean(docs, corpus.benchmark(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    return (
        SecretScanner()
        .redact(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its ids, sequence and training step."""
    return SequencePacker().pack(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory and read back by the next stage. A rerun
    on the same input files resumes after the last completed stage.
    """
    input_paths = [
        corpus.table_path(sf_dir, table) for table in ("documents", "benchmark")
    ]
    checkpoints = StoredResult.of(
        spark, "corpus_pipeline", input_paths, tokenizer=Vocabulary.load().version
    )
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        checkpoint = checkpoints.part(name)
        output_dir = checkpoint.finished() or checkpoint.build(
            stage(spark, docs, sf_dir).write.parquet
        )
        docs = spark.read.parquet(output_dir)
    return docs
