"""Hierarchical multi-length packing of tokenized documents into training sequences.

Documents are hash-partitioned into blocks of bounded size, and each block is packed in one task:

1. Each document is split into as many full sequences of the longest tier as possible. The remainder is assigned to
   the shortest tier it fits in.
2. Tiers are packed from longest to shortest. Free space in a sequence is filled with best-fit pieces from shorter
   tiers, and then by splitting the shortest piece. Only a block's last sequence needs padding.
3. Each tier's sequences are assigned to training steps with equal token counts and roughly equal attention cost.

Each document is encoded as its token ids followed by the separator, so null or empty text yields only the separator.
Every row is packed, including duplicates. The result is independent of row order and partitioning.
"""

from bisect import bisect_right, insort
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lotline.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    map_text_batches,
    sizes_to_offsets,
)
from lotline.llm.tokenizing import SLICE_BYTES, Vocabulary

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
)

# Sequences and steps are numbered per block, then offset by the block id shifted left by this many bits.
_BLOCK_SHIFT = 32


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids. Pieces sort by length."""

    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    """A training sequence, with its tier's context length and its ordered pieces."""

    tier: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """Attention cost: the sum of squared piece lengths, since attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


@dataclass(frozen=True)
class SequencePacker:
    """Pack documents into sequences, given ascending context lengths, tokens per step, and text bytes per block."""

    tiers: Sequence[int] = (128, 256, 512, 1024)
    step_tokens: int = 16_384
    separator_id: int = 0
    block_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError("a step must hold at least one window of the longest tier")

    def pack(self, docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Return one row per piece, with its ``ids`` as little-endian unsigned 32-bit integers.

        ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate the piece in its document; ``sequence_id``,
        ``offset``, ``tier`` and ``step_id`` locate it in the training data.
        """
        id_dtype = np.min_scalar_type(max(vocabulary.largest_id, self.separator_id))

        def tokenize_batch(batch: pa.RecordBatch) -> dict:
            ids, offsets = vocabulary.encode(batch["text"])
            terminated_ids = np.insert(
                ids.astype(id_dtype), offsets[1:], self.separator_id
            )
            return {
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(
                    terminated_ids, sizes_to_offsets(np.diff(offsets) + 1)
                ),
            }

        def pack_block(block: pa.Table) -> pa.Table:
            return self._pieces(
                block.sort_by([("doc_id", "ascending"), ("ids", "ascending")]), id_dtype
            )

        # Per-row overhead in the packing task is roughly equivalent to 100 bytes of text.
        (total_bytes,) = docs.select(
            F.sum(coalesce(octet_length("text"), lit(0)) + 100)
        ).first()
        block_id = pmod(
            xxhash64("doc_id", "ids"), lit((total_bytes or 0) // self.block_bytes + 1)
        )
        tokenized = map_text_batches(
            docs.select("doc_id", "text"),
            tokenize_batch,
            "doc_id bigint, ids binary",
            SLICE_BYTES,
        )
        schema = ", ".join(
            [*(f"{name} bigint" for name in _NUMERIC_COLUMNS), "ids binary"]
        )
        return (
            tokenized.withColumn("block", block_id)
            .groupBy("block")
            .applyInArrow(pack_block, schema)
        )

    def windows(self, lengths: Sequence[int]) -> list[PackedSequence]:
        """Split documents of the given lengths into pieces and pack them into sequences."""
        max_length = self.tiers[-1]
        sequences = []
        pending = []
        for doc_index, length in enumerate(lengths):
            remainder = length % max_length
            sequences += [
                PackedSequence(max_length, [Piece(max_length, doc_index, start)])
                for start in range(0, length - remainder, max_length)
            ]
            if remainder:
                pending.append(Piece(remainder, doc_index, length - remainder))
        pending.sort()
        for shorter_tier, tier in reversed(list(zip([0, *self.tiers], self.tiers))):
            while pending and pending[-1].length > shorter_tier:
                sequences.append(PackedSequence(tier, _fill_gap(tier, pending)))
        return sequences

    def steps(self, sequences: Sequence[PackedSequence]) -> list[int]:
        """Assign sequences to steps. Only a tier's last step can be partial, and it gets the lowest-cost sequences.

        Each round greedily assigns the highest-cost remaining sequences to the least-loaded steps.
        """
        costs = np.array([seq.cost for seq in sequences])
        tiers = np.array([seq.tier for seq in sequences])
        step_ids = np.zeros(len(sequences), np.int64)
        first_step = 0
        for tier in reversed(self.tiers):
            indices = np.flatnonzero(tiers == tier)
            seqs_per_step = self.step_tokens // tier
            indices = indices[np.argsort(-costs[indices], kind="stable")]
            num_full_steps, remainder = divmod(len(indices), seqs_per_step)
            loads = np.zeros(num_full_steps)
            for round_indices in indices[: num_full_steps * seqs_per_step].reshape(
                seqs_per_step, num_full_steps
            ):
                steps_by_load = np.argsort(loads, kind="stable")
                loads[steps_by_load] += costs[round_indices]
                step_ids[round_indices] = first_step + steps_by_load
            step_ids[indices[num_full_steps * seqs_per_step :]] = (
                first_step + num_full_steps
            )
            first_step += num_full_steps + bool(remainder)
        return step_ids.tolist()

    def _pieces(self, block: pa.Table, id_dtype: np.dtype) -> pa.Table:
        data, offsets = get_bytes_and_offsets(block["ids"].combine_chunks())
        lengths = np.diff(offsets) // id_dtype.itemsize
        sequences = self.windows(lengths.tolist())
        base_id = block["block"][0].as_py() << _BLOCK_SHIFT
        rows = []
        for sequence_id, (seq, step) in enumerate(
            zip(sequences, self.steps(sequences), strict=True), start=base_id
        ):
            offset = 0
            for piece in seq.pieces:
                rows.append(
                    (
                        piece.document,
                        piece.start,
                        piece.length,
                        sequence_id,
                        offset,
                        seq.tier,
                        base_id + step,
                    )
                )
                offset += piece.length
        # Sorted in document order, the pieces cover the block's token ids with no gaps or overlaps.
        doc_index, start, length, *placement_cols = np.array(
            sorted(rows), np.int64
        ).T.copy()
        ids = to_binary_array(
            data.view(id_dtype).astype("<u4"), sizes_to_offsets(length)
        )
        columns = [
            block["doc_id"].take(doc_index),
            start,
            length,
            lengths[doc_index],
            *placement_cols,
            ids,
        ]
        return pa.table(columns, [*_NUMERIC_COLUMNS, "ids"])


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one training row per sequence, with its unpadded ``ids`` and ``piece_lengths`` for attention masking."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("step_id", "sequence_id", "tier").agg(parts)
    return sequences.withColumns(
        {"piece_lengths": col("parts.length"), "ids": ids}
    ).drop("parts")


def _fill_gap(capacity: int, pending: list[Piece]) -> list[Piece]:
    """Pop the longest pending pieces that fit. If none fits, split the shortest and requeue its remainder."""
    pieces = []
    while capacity and pending:
        piece = pending.pop(
            max(
                bisect_right(pending, capacity, key=lambda candidate: candidate.length)
                - 1,
                0,
            )
        )
        if piece.length > capacity:
            insort(
                pending,
                Piece(piece.length - capacity, piece.document, piece.start + capacity),
            )
            piece = piece._replace(length=capacity)
        pieces.append(piece)
        capacity -= piece.length
    return pieces
