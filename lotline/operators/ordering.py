"""Global row numbering without an unpartitioned window, which would move every row into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from lotline.session import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_INDEX_BITS = 33


class RowNumbering:
    """Rows with a zero-based ``position`` column, ordered by columns that form a unique key.

    The rows are range-sorted and checkpointed, which keeps partitions stable even if an executor is lost. A position
    is then the row's index within its partition plus the sizes of the preceding partitions.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str]) -> None:
        sorted_df = materialize(
            rows.orderBy(*order).withColumn("position", monotonically_increasing_id())
        )
        partition_id = shiftright("position", _INDEX_BITS).cast("int")
        sizes = dict(sorted_df.groupBy(partition_id).count().collect())
        offsets = [
            0,
            *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0))),
        ]
        offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id]
        self.order = tuple(order)
        self.count = sum(sizes.values())
        self.rows = sorted_df.withColumn(
            "position", offset + col("position") % 2**_INDEX_BITS
        )

    def cuts_passed(self, boundaries: Sequence[int], sort_key: Column) -> Column:
        """Count the positions in ``boundaries`` at or before a row, given a struct of its sort columns.

        Only the boundary keys are collected for comparison, so wide rows need no sort or join.
        """
        keys_df = self.rows.filter(col("position").isin(list(boundaries))).select(
            *self.order
        )
        boundary_count = lit(0)
        for key in keys_df.collect():
            boundary = struct(
                *[
                    lit(key[field.name]).cast(field.dataType).alias(field.name)
                    for field in keys_df.schema
                ]
            )
            boundary_count += (sort_key >= boundary).cast("int")
        return boundary_count
