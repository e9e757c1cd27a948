"""Exact, linearly interpolated quantiles without sorting or collecting the values.

Spark's ``percentile`` keeps all distinct values of a group in one task. This module refines a histogram instead:
values are first counted in narrow log-scale bands, then only the buckets that contain a target rank are split
repeatedly until each holds one distinct value. Counts are partially aggregated before the shuffle, so a group of
any size costs a few scans and almost no shuffle traffic. Nulls, NaNs and infinities are ignored.
"""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, log, try_divide, when

from lotline.functions.numeric import is_finite
from lotline.operators.lookup import Lookup, estimate_row_bytes
from lotline.session import measured

# Each band has a relative width of 3%. All doubles fall into fewer than 100,000 bands, real data into a few hundred.
BANDS_PER_LOG_UNIT = 32

# Number of sub-buckets that a bucket is split into at each refinement step.
CELL_PARTS = 4096

# Maximum number of values per bucket that a task sorts in the last step of ``group_quantiles``.
SORTABLE_ROWS = 1_000_000


class _Bucket(NamedTuple):
    low: float
    high: float
    rows: int
    before: int

    def holds(self, rank: int) -> bool:
        return self.before <= rank < self.before + self.rows


def quantiles(
    rows: DataFrame, column: str, probs: Sequence[float]
) -> list[float | None]:
    """Return the column's quantiles at the given probabilities, or None for each if it has no finite values."""
    values = _select_finite_values(rows, [], column)
    buckets = _build_sorted_buckets(
        values.groupBy(_band()).agg(*_bucket_aggregates()).collect(), before=0
    )
    if not buckets:
        return [None] * len(probs)
    positions = [prob * (buckets[-1].before + buckets[-1].rows - 1) for prob in probs]
    target_ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank: dict[int, float] = {}
    while buckets:
        value_by_rank |= {
            rank: b.low
            for b in buckets
            if b.low == b.high
            for rank in target_ranks
            if b.holds(rank)
        }
        buckets = _split_buckets(
            values,
            [b for b in buckets if b.low < b.high and any(map(b.holds, target_ranks))],
        )
    return [
        _between(
            value_by_rank[math.floor(p)], value_by_rank[math.ceil(p)], p - math.floor(p)
        )
        for p in positions
    ]


def group_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, probs: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with finite values and one column per named quantile. Scans the input at least twice."""
    values = _select_finite_values(rows, keys, column).withColumn("_band", _band())
    value = col("_value")
    low = col("_low")
    high = col("_high")
    positions = {name: (col("_total") - 1) * prob for name, prob in probs.items()}
    is_target = reduce(
        operator.or_,
        [_contains_rank(fn(p)) for p in positions.values() for fn in (floor, ceil)],
    )

    buckets = values.groupBy(*keys, "_band").agg(*_bucket_aggregates())
    buckets = buckets.withColumns(
        {
            "_total": F.sum("_rows").over(Window.partitionBy(*keys)),
            "_before": _preceding_row_count(keys),
        }
    )
    is_final_pass = False
    while not is_final_pass:
        metrics = F.sum(estimate_row_bytes(buckets)), F.max(
            when(low < high, col("_rows"))
        )
        parents, (size_bytes, max_bucket_rows) = measured(
            buckets.filter(is_target), *metrics
        )
        is_final_pass = (max_bucket_rows or 0) <= SORTABLE_ROWS
        in_range_df = (
            Lookup(parents, size_bytes or 0)
            .attach(values, [*keys, "_band"])
            .filter(value.between(low, high))
        )
        sub_bucket = (value if is_final_pass else _part(low, high)).alias("_part")
        buckets = in_range_df.groupBy(
            *keys, "_band", "_total", "_before", sub_bucket
        ).agg(*_bucket_aggregates())
        buckets = buckets.withColumn(
            "_before", col("_before") + _preceding_row_count([*keys, "_before"])
        )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(_contains_rank(round_fn(position)), low))
            for round_fn in (floor, ceil)
        )
        return _between(lower, upper, F.max(position - floor(position)))

    return (
        buckets.filter(is_target)
        .groupBy(*keys)
        .agg(*[interpolate(p).alias(name) for name, p in positions.items()])
    )


def _select_finite_values(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    return rows.filter(is_finite(column)).select(
        *keys, col(column).cast("double").alias("_value")
    )


def _band() -> Column:
    value = col("_value")
    # No double has a logarithm below -745, so the sum is positive and the sign gives negative values their own bands.
    magnitude = ceil((log(F.abs(value)) + 745) * BANDS_PER_LOG_UNIT)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _part(low: Column | float, high: Column | float) -> Column:
    return floor(try_divide(col("_value") - low, lit(high - low)) * CELL_PARTS).cast(
        "double"
    )


def _bucket_aggregates() -> list[Column]:
    return [
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        count("*").alias("_rows"),
    ]


def _preceding_row_count(keys: Sequence[str]) -> Column:
    return F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_low")) - col("_rows")


def _contains_rank(rank: Column) -> Column:
    return (col("_before") <= rank) & (rank < col("_before") + col("_rows"))


def _between(lower, upper, fraction):
    return lower + fraction * (upper - lower)


def _build_sorted_buckets(counted: Iterable[Row], before: int) -> list[_Bucket]:
    buckets = []
    for low, high, row_count in sorted(
        (row["_low"], row["_high"], row["_rows"]) for row in counted
    ):
        buckets.append(_Bucket(low, high, row_count, before))
        before += row_count
    return buckets


def _split_buckets(values: DataFrame, parents: Sequence[_Bucket]) -> list[_Bucket]:
    """Split each parent into at most ``CELL_PARTS + 1`` buckets, in one scan filtered to the parents' ranges."""
    if not parents:
        return []
    value = col("_value")
    range_filters = [value.between(bucket.low, bucket.high) for bucket in parents]
    sub_buckets = [
        value if bucket.rows <= CELL_PARTS else _part(bucket.low, bucket.high)
        for bucket in parents
    ]
    keys = [
        when(in_range, sub_bucket)
        for in_range, sub_bucket in zip(range_filters, sub_buckets, strict=True)
    ]
    stats = (
        values.filter(reduce(operator.or_, range_filters))
        .groupBy(*keys)
        .agg(*_bucket_aggregates())
        .collect()
    )
    return [
        bucket
        for parent in parents
        for bucket in _build_sorted_buckets(
            (row for row in stats if parent.low <= row["_low"] <= parent.high),
            parent.before,
        )
    ]
