"""Balanced k-d tree partitioning with tight bounding boxes, used as the spatial index for the neighbour join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Point-box pairs per batch of distance computations, sized to fit in the CPU cache.
PAIRS_PER_BATCH = 2**12


@dataclass(frozen=True)
class Cuts:
    """Median splits of a k-d tree. Each level holds every partition's split axis and its median's coordinate and id.

    Ties are broken by id, so partitions stay balanced however many points share a coordinate.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, points: np.ndarray, ids: np.ndarray, depth: int) -> "Cuts":
        """Bisect the points ``depth`` times, splitting each partition along its axis of greatest variance."""
        levels, partitions, axis_coords = (
            [],
            np.zeros(len(points), int),
            points.T.copy(),
        )
        for level in range(depth):
            sizes = np.bincount(partitions, minlength=2**level)
            means = [np.bincount(partitions, x) / sizes for x in axis_coords]
            axes = np.argmax(
                [
                    np.bincount(partitions, (x - m[partitions]) ** 2)
                    for x, m in zip(axis_coords, means)
                ],
                axis=0,
            )
            coords = points[np.arange(len(points)), axes[partitions]]
            median_idx = _find_median_points(partitions, sizes, coords, ids)
            levels.append((axes, coords[median_idx], ids[median_idx]))
            partitions = _bisect_partitions(partitions, points, ids, *levels[-1])
        return cls(levels)

    @property
    def parts(self) -> int:
        """The number of leaf partitions."""
        return 2 ** len(self.levels)

    def part_of(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the leaf partition index of each point."""
        partitions = np.zeros(len(points), int)
        for level in self.levels:
            partitions = _bisect_partitions(partitions, points, ids, *level)
        return partitions


@dataclass(frozen=True)
class Boxes:
    """A hierarchy of partition bounding boxes, merged pairwise up to the root. An empty box has inverted bounds."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, low: np.ndarray, high: np.ndarray) -> "Boxes":
        """Build the hierarchy from each partition's lower and upper bounds."""
        levels = [(low, high)]
        while len(low) > 1:
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])
            levels.insert(0, (low, high))
        return cls(levels)

    def closest(self, points: np.ndarray) -> np.ndarray:
        """Return a nearby partition for each point by greedily descending into the nearer child box."""
        nodes = np.zeros(len(points), int)
        for level in self.levels[1:]:
            nodes = 2 * nodes + (
                _distance_to_box(points, 2 * nodes + 1, *level)
                < _distance_to_box(points, 2 * nodes, *level)
            )
        return nodes

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point index, partition, distance) arrays for partitions within each point's radius, in point order."""
        return tuple(
            map(np.concatenate, zip(*self.runs_within(points, radii), strict=True))
        )

    def runs_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the results of ``within`` in small batches. All matches for a point are in the same batch."""
        stack = [
            (
                1,
                np.arange(len(points)),
                np.zeros(len(points), int),
                np.zeros(len(points)),
            )
        ]
        while stack:
            depth, point_idx, nodes, distances = stack.pop()
            if depth == len(self.levels):
                yield point_idx, nodes, distances
            elif len(point_idx) > PAIRS_PER_BATCH and point_idx[0] < point_idx[-1]:
                mid = np.searchsorted(
                    point_idx, (point_idx[0] + point_idx[-1]) // 2, side="right"
                )
                stack += [
                    (depth, point_idx[s], nodes[s], distances[s])
                    for s in (slice(mid, None), slice(mid))
                ]
            else:
                point_idx, nodes = point_idx.repeat(2), (2 * nodes).repeat(2)
                nodes[1::2] += 1
                distances = _distance_to_box(
                    points.take(point_idx, axis=0), nodes, *self.levels[depth]
                )
                in_range = np.flatnonzero(distances <= radii.take(point_idx))
                stack.append(
                    (
                        depth + 1,
                        point_idx.take(in_range),
                        nodes.take(in_range),
                        distances.take(in_range),
                    )
                )


def length(offsets: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm along the last axis."""
    return np.sqrt(np.einsum("...d,...d->...", offsets, offsets))


def _distance_to_box(
    points: np.ndarray, nodes: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    nearest = high.take(nodes, axis=0)
    np.maximum(
        np.minimum(nearest, points, out=nearest), low.take(nodes, axis=0), out=nearest
    )
    return length(np.subtract(nearest, points, out=nearest))


def _find_median_points(
    partitions: np.ndarray, sizes: np.ndarray, coords: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the index of each partition's median point by (coordinate, id). Only median ties are sorted by id."""
    order = np.argsort(coords)
    order = order.take(
        np.argsort(
            partitions.astype(np.min_scalar_type(len(sizes))).take(order), kind="stable"
        )
    )
    median = coords[order[np.cumsum(sizes) - sizes + sizes // 2]].take(partitions)
    tied_idx = np.flatnonzero((coords == median) | np.isnan(coords))
    num_below = np.bincount(
        partitions[~(coords >= median) & ~np.isnan(coords)], minlength=len(sizes)
    )
    tied_idx = tied_idx.take(
        np.lexsort((ids[tied_idx], coords[tied_idx], partitions[tied_idx]))
    )
    return tied_idx[
        np.searchsorted(partitions[tied_idx], np.arange(len(sizes)))
        + sizes // 2
        - num_below
    ]


def _bisect_partitions(
    partitions: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    axes: np.ndarray,
    medians: np.ndarray,
    median_ids: np.ndarray,
) -> np.ndarray:
    coords = points[np.arange(len(points)), axes[partitions]]
    return 2 * partitions + np.where(
        coords == medians[partitions],
        ids >= median_ids[partitions],
        coords > medians[partitions],
    )
