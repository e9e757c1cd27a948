"""Lossless compression of binned features by column co-coding (Elgohary et al., 2016).

Low-cardinality or correlated features, such as the statistics of one region, have few distinct combinations.
Encoding each bundle of such features as one code per row lets a pass read fewer bytes and aggregate fewer values.
"""

import hashlib
import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa

# A bundle's cardinality is capped at one combination per this many rows, clipped to COMBINATION_LIMITS.
ROWS_PER_COMBINATION = 48
COMBINATION_LIMITS = (256, 4096)

# Sample size for choosing the next candidate feature. Whether it fits in the bundle is checked against all rows.
PLANNING_SAMPLE_ROWS = 2**13

# Number of decompressed lookup tables cached per process.
TABLE_CACHE_SIZE = 16


@dataclass(frozen=True)
class Bundled:
    """A dictionary-encoded bin matrix of shape (features, rows).

    ``codes`` has shape (bundles, rows), ``bundle`` maps each feature to its bundle, and ``table`` maps a feature and
    code to a bin. ``coding`` is a hash of the last two, shared by all rows with the same encoding. The lookup table is
    stored compressed because it is sent with every block on every pass.
    """

    codes: np.ndarray
    bundle: np.ndarray
    packed_table: bytes
    table_shape: tuple[int, int]
    coding: bytes

    @classmethod
    def of(cls, bins: np.ndarray) -> "Bundled":
        """Build bundles greedily, picking the feature that adds the fewest combinations relative to its cardinality."""
        limit = np.clip(bins.shape[1] // ROWS_PER_COMBINATION, *COMBINATION_LIMITS)
        radix = int(bins.max(initial=0)) + 1
        sample = bins[:, :PLANNING_SAMPLE_ROWS]
        remaining = {
            feature: _count_distinct(feature_bins)
            for feature, feature_bins in enumerate(sample)
        }

        def select_next_feature(codes: np.ndarray, max_growth: float) -> int:
            cardinality = _count_distinct(codes)
            shifted = codes * radix
            growth = {
                feature: _count_distinct(shifted + sample[feature]) / cardinality
                for feature in remaining
            }
            return min(
                remaining,
                key=lambda feature: (
                    growth[feature] > max_growth,
                    math.log(growth[feature], remaining[feature] + 1),
                ),
            )

        bundle_codes = []
        bundle_ids = np.zeros(len(bins), int)
        while remaining:
            codes, feature = np.zeros(bins.shape[1], int), max(
                remaining, key=remaining.get
            )
            while feature is not None:
                combined = codes * radix + bins[feature]
                dense_ranks = (np.bincount(combined, minlength=1) > 0).cumsum()
                if dense_ranks[-1] > limit:
                    break
                codes, bundle_ids[feature] = (dense_ranks - 1).take(combined), len(
                    bundle_codes
                )
                del remaining[feature]
                feature = (
                    select_next_feature(
                        codes[:PLANNING_SAMPLE_ROWS], limit / max(dense_ranks[-1], 1)
                    )
                    if remaining
                    else None
                )
            bundle_codes.append(codes.astype(np.uint16))
        codes = np.array(bundle_codes)
        table = np.zeros((len(bins), int(codes.max(initial=0)) + 1), np.uint8)
        for feature_lookup, bundle_id, values in zip(
            table, bundle_ids, bins, strict=True
        ):
            feature_lookup[codes[bundle_id]] = values
        compressed = pa.compress(table.ravel(), "zstd", asbytes=True)
        return cls(
            codes,
            bundle_ids,
            compressed,
            table.shape,
            hashlib.sha256(bundle_ids.tobytes() + table.tobytes()).digest(),
        )

    @property
    def table(self) -> np.ndarray:
        """The lookup table of bins, indexed by feature and bundle code."""
        return _decompress_table(self.packed_table, self.table_shape)

    @property
    def shape(self) -> tuple[int, int]:
        """The shape of the decoded matrix: (features, rows)."""
        return len(self.bundle), self.codes.shape[1]

    def __getitem__(self, features: np.ndarray) -> np.ndarray:
        """Decode the bins of the given features."""
        table = self.table
        return np.array(
            [
                table[feature].take(self.codes[self.bundle[feature]])
                for feature in features
            ]
        )

    def smallest(self) -> "Bundled | np.ndarray":
        """Return this encoding, or the decoded matrix if there are too few rows to offset the lookup table's size."""
        return (
            self
            if self.codes.nbytes + self.table.nbytes < math.prod(self.shape)
            else self[range(self.shape[0])]
        )

    def cells(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the bin for each (feature, row) pair."""
        codes = self.codes.ravel().take(
            (self.bundle * self.codes.shape[1]).take(features) + rows
        )
        return self.table.ravel().take(features * self.table_shape[1] + codes)

    def take(self, rows: np.ndarray, axis: int = -1) -> "Bundled":
        """Select rows, which lie along the last axis, keeping the same encoding."""
        return replace(self, codes=self.codes.take(rows, axis))


@lru_cache(TABLE_CACHE_SIZE)
def _decompress_table(packed: bytes, shape: tuple[int, int]) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(packed, math.prod(shape), "zstd", asbytes=True), np.uint8
    ).reshape(shape)


def _count_distinct(values: np.ndarray) -> int:
    return max(1, np.count_nonzero(np.bincount(values)))
