"""Bitmask leaf lookup for bundled features, avoiding tree traversal (Lucchese et al., "QuickScorer", 2015).

Each leaf is one bit. A bundle's code determines every split on its features, so it maps to a mask of reachable leaves.
ANDing a row's masks leaves only its leaf's bit set, which takes one lookup per bundle regardless of tree depth.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import iand

import numpy as np

from lotline.models.binning import NUM_BINS
from lotline.models.bundles import Bundled


@dataclass(frozen=True)
class Sieve:
    """Bitmasks of reachable leaves for each bundle a tree splits on, stored as one row of words per code."""

    by_bundle: Mapping[int, np.ndarray]

    @classmethod
    def of(
        cls,
        feature: np.ndarray,
        cut: np.ndarray,
        left: np.ndarray,
        root: int,
        leaves: np.ndarray,
        bins: Bundled,
    ) -> "Sieve":
        """Build bitmasks for the given leaves under ``root``, valid for any rows with the same encoding as ``bins``."""
        word_dtype = np.min_scalar_type(2 ** min(len(leaves), 64) - 1)
        num_words = math.ceil(len(leaves) / 64)
        node_masks = np.zeros((len(left), num_words), word_dtype)
        positions = np.arange(len(leaves))
        node_masks[leaves, positions // 64] = word_dtype.type(1) << (
            positions % 64
        ).astype(word_dtype)
        levels, nodes = [], np.array([root])
        while len(nodes := nodes[cut[nodes] < NUM_BINS]):
            levels.append(nodes)
            nodes = np.concatenate([left[nodes], left[nodes] + 1])
        for level in reversed(levels):
            node_masks[level] = node_masks[left[level]] | node_masks[left[level] + 1]
        splits = np.concatenate([nodes, *levels])
        splits = splits[node_masks[splits].any(axis=1)]
        split_masks = (
            node_masks[root]
            & ~node_masks[
                left[splits, None] + (np.arange(NUM_BINS) <= cut[splits, None])
            ]
        )
        by_feature = {}
        by_bundle = {}
        bin_lookup = bins.table
        for feature_idx, masks in zip(
            feature[splits].tolist(), split_masks, strict=True
        ):
            by_feature[feature_idx] = by_feature.get(feature_idx, masks) & masks
        for feature_idx, masks in by_feature.items():
            bundle = int(bins.bundle[feature_idx])
            by_code = masks.take(bin_lookup[feature_idx], axis=0)
            by_bundle[bundle] = by_bundle.get(bundle, by_code) & by_code
        return cls(by_bundle)

    def places(self, bins: Bundled) -> np.ndarray:
        """Return the position of each row's leaf among the selected leaves; other leaves get an out-of-range one."""
        if not self.by_bundle:
            return np.zeros(bins.shape[1], np.uint16)
        masks = reduce(
            iand,
            (
                by_code.take(bins.codes[bundle], axis=0)
                for bundle, by_code in self.by_bundle.items()
            ),
        )
        # Count each word's trailing zeros. A word with no bit set yields its full width.
        first_count, *other_counts = np.bitwise_count(masks - 1).T
        positions = first_count.astype(np.uint16)
        for word_idx, trailing_zeros in enumerate(other_counts, start=1):
            positions += trailing_zeros * (positions == 64 * word_idx)
        return positions
