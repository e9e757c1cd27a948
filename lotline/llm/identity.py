"""Helpers for joining per-document results back to source rows, even when ids are null or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from lotline.operators.lookup import Lookup

# Composite join key: rows that match on both columns are the same document.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the document key and text of each row."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def select_key_and_row(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return rows whose key is not in ``excluded_keys``. Only the texts of candidate matches are ever shuffled."""
    return (
        Lookup.of(excluded_keys.select(*DOCUMENT_KEY).distinct())
        .exclude(select_key_and_row(docs), DOCUMENT_KEY)
        .select("row.*")
    )
