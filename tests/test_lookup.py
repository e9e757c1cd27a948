"""Tests for inner and anti lookup joins and their Bloom filter, checked against Python sets."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lotline.operators import key_filter, lookup
from lotline.operators.key_filter import split_by_bloom_filter
from lotline.operators.lookup import Lookup
from lotline.plans import exploration, exploration_sql, quality, quality_sql
from lotline.session import create_small_dataframe
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def never_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 2)


@pytest.fixture(params=["broadcast", "filtered", "crowded", "unfiltered"])
def any_path(request, monkeypatch):
    """Run with each join strategy. "crowded" uses an undersized Bloom filter with many false positives."""
    if request.param != "broadcast":
        request.getfixturevalue("never_broadcast")
    monkeypatch.setattr(
        key_filter,
        "MAX_BLOCKS",
        {"crowded": 1, "unfiltered": 0}.get(request.param, 100),
    )


def test_inner_and_anti_joins_are_exact_with_null_duplicate_and_hot_keys(
    spark, any_path
):
    entries = [
        (None, None, 0),
        (1, None, 1),
        (7, "a", 2),
        *[(n, "a", 3) for n in range(1, 300, 3)],
    ]
    keys = [
        (None, None),
        (None, "a"),
        (1, None),
        *[(7, "a"), (8, "a")] * 100,
        *[(n, "a") for n in range(300)],
    ]
    lookup_table = Lookup.of(
        create_small_dataframe(spark, entries, "id bigint, kind string, value int")
    )
    df = create_small_dataframe(spark, keys, "id int, kind string").repartition(3)

    matched = Counter(map(tuple, lookup_table.match(df, ["id", "kind"]).collect()))
    assert matched == Counter(
        entry for key in keys for entry in entries if entry[:2] == key
    )
    unmatched = Counter(map(tuple, lookup_table.exclude(df, ["id", "kind"]).collect()))
    assert unmatched == Counter(
        key for key in keys if key not in {entry[:2] for entry in entries}
    )


def test_empty_lookup_matches_no_rows(spark, never_broadcast):
    lookup_table = Lookup.of(spark.range(0))
    df = spark.range(5)
    assert (
        lookup_table.match(df, ["id"]).isEmpty()
        and lookup_table.exclude(df, ["id"]).count() == 5
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, absent_df = split_by_bloom_filter(
        spark.range(1_000_000), spark.range(0, 1_000_000, 10), ["id"]
    )
    assert absent_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() == 1_000_000 - absent_df.count() < 103_000


def test_hot_key_matches_are_spread_across_partitions(spark, never_broadcast, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(320, numPartitions=16).select((col("id") % 2).alias("id"))
    partition_ids = (
        Lookup.of(spark.range(1))
        .match(df, ["id"])
        .select(spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 160 and max(Counter(partition_ids).values()) < 80


def test_size_estimate_includes_strings_in_arrays(spark):
    assert (
        Lookup.of(
            create_small_dataframe(
                spark, [(["x" * 1000] * 10,), (None,)], "words array<string>"
            )
        ).size_bytes
        > 10_000
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            quality.nonfinite_cell_audit, quality_sql.NONFINITE_CELL_AUDIT, id="audit"
        ),
        pytest.param(
            exploration.extreme_error_transactions,
            exploration_sql.EXTREME_ERROR_TRANSACTIONS,
            id="extremes",
        ),
    ],
)
def test_salting_hot_parcel_key_preserves_results(
    spark, awkward, never_broadcast, job, sql
):
    assert_same_rows(job(spark, awkward).toArrow(), run_sql(awkward, sql))
