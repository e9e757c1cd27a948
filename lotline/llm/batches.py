"""Work on Arrow batches inside tasks: slices of bounded size, and words as 64-bit keys."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.shipping import ship_package

SLICE_BYTES = 4 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def map_text_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work``, which returns columns by name, to slices of rows whose ``text`` has about ``slice_bytes``."""
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    columns = to_arrow_schema(struct)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in split_by_size(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), slice_bytes
            ):
                yield pa.RecordBatch.from_pydict(work(batch[run]), columns)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(over, struct)


def split_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Cut items into consecutive runs. A run exceeds the budget by less than its last item."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // budget, return_index=True)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, and where each value starts and the last one ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between the offsets, each as its raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """For each element of some consecutive stretches, its index in its own stretch."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of some texts: runs without ASCII white space, with A to Z lower-cased. A null text has none."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Find the words. Those of text ``i`` are numbered from ``text_offsets[i]`` up to the next offset."""
        ended = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " " * 8
        )
        data, offsets = get_bytes_and_offsets(ended)
        inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def keys(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word, read eight at a time."""
        lengths = self.ends - self.starts
        keys = (
            mix64(self._eight_bytes(self.starts, lengths))
            + lengths.astype(np.uint64) * _GOLDEN
        )
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        owners = np.repeat(long, further)
        skipped = 8 * (segment_positions(further) + 1)
        chunks = self._eight_bytes(
            self.starts[owners] + skipped, lengths[owners] - skipped
        )
        np.add.at(
            keys, owners, mix64(mix64(chunks) + skipped.astype(np.uint64) * _GOLDEN)
        )
        return keys

    def _eight_bytes(self, starts: np.ndarray, available: np.ndarray) -> np.ndarray:
        """The blanks that end each text keep these overlapping reads inside the data."""
        overlapping = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        return overlapping[starts] & _LOW_BYTE_MASKS[np.minimum(available, 8)]
