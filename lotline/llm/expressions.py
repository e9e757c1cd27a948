"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    ceil,
    coalesce,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

WHITESPACE = r"\x20\x09-\x0D"

_CUMSUM_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark otherwise re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_non_empty(text: Column, pattern: str) -> Column:
    """Split text on a regex pattern and drop empty strings."""
    return array_remove(split(text, pattern), "")


def index_range(count: Column) -> Column:
    """Return the integers in [0, count), or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def cumulative_sum(values: Column) -> Column:
    """Compute the cumulative sums of an integer array.

    Appending copies the array, so sums are computed in small chunks, each starting from the preceding chunks' total.
    """

    def scan(array: Column, start: Column) -> Column:
        initial = F.array(start).cast("array<int>")
        return aggregate(
            array, initial, lambda acc, x: concat(acc, F.array(element_at(acc, -1) + x))
        )

    def split_into_chunks(array: Column) -> Column:
        num_chunks = ceil(size(array) / _CUMSUM_CHUNK_SIZE).cast("int")
        return transform(
            index_range(num_chunks),
            lambda i: F.slice(array, i * _CUMSUM_CHUNK_SIZE + 1, _CUMSUM_CHUNK_SIZE),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda acc, x: acc + x)
        )
        return let(
            scan(totals, lit(0)),
            lambda offsets: flatten(
                transform(
                    chunks,
                    lambda chunk, i: F.slice(
                        scan(chunk, offsets[i]), 2, _CUMSUM_CHUNK_SIZE
                    ),
                )
            ),
        )

    return let(let(values, split_into_chunks), scan_chunks)
