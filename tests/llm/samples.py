"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotline.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One\x0bONE\x0cÖne",
    "a b \x00 \x00\x00 😀",
    "x" * 5000 + " " + "x" * 5001,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "node",
    "count",
    "size",
    "tokens",
    "spans",
    "found",
    "text_hash",
    "block",
    "shard",
    "a.b",
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters only."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def generate_words(seed: int, length: int = 80) -> list[str]:
    """Generate random words, with a stop word in every fourth position."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and"])
            if position % 4 == 0
            else "".join(rng.choices("klmnoprstu", k=6))
        )
        for position in range(length)
    ]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns that have conflicting names. Ids default to the text indexes."""
    df = create_small_dataframe(
        spark,
        zip(ids or range(len(texts)), texts, strict=True),
        "doc_id bigint, text string",
    )
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    ).repartition(2)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
