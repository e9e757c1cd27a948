"""A k-nearest-neighbour join that is exact at any distance and avoids a cross join.

1. Query points are deduplicated, and only the k smallest ids are kept among candidates with identical coordinates.
   Heavily duplicated points are therefore reduced before the first shuffle.
2. Median splits, fitted on a sample, partition the candidates into equal-sized areas regardless of spatial skew.
3. Each point is searched in a nearby area. Its k-th distance there is an upper bound on the search radius.
4. Other areas are searched only if their bounding box lies within that radius, and the results are merged.

An area with many queries is replicated across as many tasks as it needs, so no task's load grows with the data.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
)

from lotline.functions.aggregates import deviation
from lotline.operators.boxes import Boxes, Cuts, length
from lotline.operators.lookup import salted_join
from lotline.session import materialize, measured, create_small_dataframe
from lotline.shipping import ship_package

# Within these limits, areas are sized to fit in one task and to keep all cores busy.
AREA_SIZES = (1_000, 200_000)
MAX_AREAS = 2**16
SAMPLES_PER_AREA = 32
VISITS_PER_TASK = 100_000

# Each task splits its area into leaves. These set the minimum leaf size, the number of query points per batch,
# and the approximate limit on buffered point-leaf pairs.
LEAF_SIZE = 16
POINTS_PER_BATCH = 1024
MAX_PAIRS_IN_MEMORY = 2**19

# Leaves scanned per point before its search radius is tightened, and point-leaf pairs prefiltered per matrix product.
LEAVES_PER_ITERATION = 8
VISITS_PER_BATCH = 128

# Leaves are listed up to each fraction of the search radius in turn. Nearby leaves shrink it, pruning later passes.
SEARCH_RADIUS_FRACTIONS = (0.4, 1.0)

# Squared norms are reduced by this fraction so that rounding error never overestimates a distance.
ROUNDING_TOLERANCE = 1e-12

_NEIGHBORS_TYPE = "array<struct<distance: double, id: bigint, value: double>>"
_SEARCH_RESULT_SCHEMA = (
    f"point array<double>, neighbors {_NEIGHBORS_TYPE}, further array<int>"
)


def nearest_neighbors(
    rows: DataFrame,
    candidates: DataFrame,
    coordinates: Sequence[str],
    id_column: str,
    k: int,
    value_column: str | None = None,
    slack: float = 0.0,
    into: str = "neighbors",
    summary: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add the column ``into``: each row's ``k`` nearest candidates as (distance, id, value), ties broken by lowest id.

    Candidate ids must be unique. Rows and candidates with a missing coordinate are skipped, and such rows get an
    empty array. If ``slack`` is above 0 the search is approximate: each distance is at most ``1 + slack`` times the
    true distance at that rank. If given, ``summary`` reduces the array before it is joined back to the rows.
    """
    ship_package(rows.sparkSession)
    point = F.array(*coordinates).cast("array<double>").alias("point")
    value = (
        (col(value_column) if value_column else lit(0)).cast("double").alias("value")
    )
    valid = candidates.dropna(subset=list(coordinates)).select(
        point, col(id_column).cast("long").alias("id"), value
    )
    rank_in_point = row_number().over(Window.partitionBy("point").orderBy("id"))
    areas = _Areas.of(
        valid.withColumn("place", rank_in_point).filter(col("place") <= k).drop("place")
    )
    boxes = areas.boxes

    @arrow_udf("int")
    def closest_area(points: pa.Array) -> pa.Array:
        return pa.array(boxes.closest(_to_matrix(points)), pa.int32())

    counts = materialize(
        rows.groupBy(point).count().withColumn("area", closest_area("point"))
    )
    has_all_coordinates = F.size(array_compact("point")) == len(coordinates)
    initial_queries = counts.filter(has_all_coordinates).select(
        "point", "area", lit(math.inf).alias("reach")
    )
    first_pass = materialize(areas.search(initial_queries, k, slack, plan_further=True))
    radius = coalesce(get("neighbors", k - 1)["distance"], lit(math.inf)).alias("reach")
    second_pass = areas.search(
        first_pass.select("point", explode("further").alias("area"), radius), k, slack
    )

    top_k = F.slice(sort_array(flatten(collect_list("neighbors"))), 1, k).alias(
        "neighbors"
    )
    merged = (
        first_pass.unionByName(second_pass.filter(F.size("neighbors") > 0))
        .groupBy("point")
        .agg(top_k)
    )
    default = F.array().cast(_NEIGHBORS_TYPE)
    if summary:
        merged = materialize(merged.withColumn("neighbors", summary(col("neighbors"))))
        default = summary(default)
    renames = {"point": "_point", "neighbors": "_neighbors"}
    joined = salted_join(
        rows.withColumn("_point", point),
        merged.withColumnsRenamed(renames),
        ["_point"],
        counts.withColumnsRenamed(renames),
    )
    return joined.select(*rows.columns, coalesce("_neighbors", default).alias(into))


def nearest_neighbors_excluding_self(
    rows: DataFrame,
    candidates: DataFrame,
    coordinates: Sequence[str],
    key: str,
    k: int,
    slack: float = 0.0,
) -> DataFrame:
    """Return one row per neighbour, excluding self-matches: the key, ``position``, ``neighbor_KEY``, ``distance``."""
    knn_df = nearest_neighbors(
        rows.dropna(subset=list(coordinates)),
        candidates,
        coordinates,
        key,
        k + 1,
        slack=slack,
    )
    other_neighbors = F.slice(
        F.filter("neighbors", lambda neighbor: neighbor["id"] != col(key)), 1, k
    )
    return knn_df.select(key, posexplode(other_neighbors)).select(
        key,
        (col("pos") + 1).alias("position"),
        col("col.id").alias(f"neighbor_{key}"),
        "col.distance",
    )


def scale_by_stddev(rows: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Divide each column by its population standard deviation for equal weighting. Constant columns become 0."""
    stddevs = rows.agg(*map(deviation, columns)).first()
    return {
        name: col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(columns, stddevs, strict=True)
    }


def mean_of_neighbors(neighbors: Column | str = "neighbors") -> Column:
    """Return the mean value of a row's neighbours, or null if it has none."""
    total = aggregate(
        neighbors, lit(0.0), lambda acc, neighbor: acc + neighbor["value"]
    )
    return try_divide(total, F.size(neighbors))


def majority_vote(neighbors: str = "neighbors") -> Column:
    """Return the most frequent ``value`` among a row's neighbours and its ``votes``. Ties go to the smaller value."""
    values = col(f"{neighbors}.value")

    def count_votes(value: Column) -> Column:
        votes = F.size(F.filter(values, lambda other: other == value))
        return struct(
            votes.alias("votes"), (-value).alias("smallness"), value.alias("value")
        )

    return array_max(transform(array_distinct(values), count_votes))


@dataclass(frozen=True)
class _Areas:
    """Candidates labelled with their spatial partition (``area``), and the bounding box of each area."""

    candidates: DataFrame
    boxes: Boxes

    @classmethod
    def of(cls, candidates: DataFrame) -> "_Areas":
        candidates, (count,) = measured(candidates, F.count("*"))
        min_size, max_size = AREA_SIZES
        target_parallelism = min(
            2 * candidates.sparkSession.sparkContext.defaultParallelism,
            count // min_size,
        )
        depth = math.ceil(
            math.log2(min(max(count / max_size, target_parallelism, 1), MAX_AREAS))
        )
        if depth == 0:
            return cls(
                candidates.withColumn("area", lit(0)),
                Boxes.of(np.zeros((1, 0)), np.zeros((1, 0))),
            )
        sample = candidates.sample(
            min(1.0, SAMPLES_PER_AREA * 2**depth / count), seed=0
        ).toArrow()
        sample_points = _to_matrix(sample["point"])
        splits = Cuts.of(sample_points, sample["id"].to_numpy(), depth)

        @arrow_udf("int")
        def assign_area(points: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array(
                splits.part_of(_to_matrix(points), ids.to_numpy()), pa.int32()
            )

        candidates = materialize(
            candidates.withColumn("area", assign_area("point", "id"))
        )
        axes = [col("point")[axis] for axis in range(sample_points.shape[1])]
        corners = [
            F.array(*map(F.min, axes)).alias("low"),
            F.array(*map(F.max, axes)).alias("high"),
        ]
        extents = candidates.groupBy("area").agg(*corners).toArrow()
        low = np.full((splits.parts, len(axes)), np.inf)
        high = np.full((splits.parts, len(axes)), -np.inf)
        nonempty_areas = extents["area"].to_numpy()
        low[nonempty_areas], high[nonempty_areas] = _to_matrix(
            extents["low"]
        ), _to_matrix(extents["high"])
        return cls(candidates, Boxes.of(low, high))

    def search(
        self, queries: DataFrame, k: int, slack: float, plan_further: bool = False
    ) -> DataFrame:
        """Find the neighbours of each query ``point`` in its ``area``, within the search radius ``reach``."""
        boxes = self.boxes

        def search_area(query_table: pa.Table, candidates: pa.Table) -> pa.Table:
            points = _to_matrix(query_table["point"])
            neighbors, radius = _search_neighbors(
                points,
                query_table["reach"].to_numpy(),
                candidates.sort_by("id"),
                k,
                slack,
            )
            query_idx = areas = np.zeros(0, int)
            if plan_further and len(points):
                query_idx, areas, _ = boxes.within(points, radius / (1 + slack))
            is_other = areas != query_table["area"].to_numpy()[query_idx]
            other_areas = _to_list_array(
                np.bincount(query_idx[is_other], minlength=len(points)),
                pa.array(areas[is_other], pa.int32()),
            )
            return pa.table(
                {
                    "point": query_table["point"],
                    "neighbors": neighbors,
                    "further": other_areas,
                }
            )

        # One row per area, so at most MAX_AREAS rows are collected and broadcast.
        replicas = dict(
            queries.groupBy("area").agg(ceil(F.count("*") / VISITS_PER_TASK)).collect()
        )
        *offsets, num_tasks = accumulate(replicas.values(), initial=0)
        plan = create_small_dataframe(
            queries.sparkSession,
            zip(replicas, offsets, replicas.values()),
            "area int, first int, copies int",
        )
        hashed_replica = col("first") + pmod(F.hash("point"), "copies")
        all_replicas = explode(sequence("first", col("first") + col("copies") - 1))
        grouped_queries, grouped_candidates = (
            df.join(broadcast(plan), "area")
            .select(*df.columns, task.alias("task"))
            .repartitionById(max(num_tasks, 1), "task")
            .groupBy("task")
            for df, task in ((queries, hashed_replica), (self.candidates, all_replicas))
        )
        return grouped_queries.cogroup(grouped_candidates).applyInArrow(
            search_area, _SEARCH_RESULT_SCHEMA
        )


def _search_neighbors(
    points: np.ndarray, radius: np.ndarray, candidates: pa.Table, k: int, slack: float
) -> tuple[pa.Array, np.ndarray]:
    """Return each point's neighbours and k-th distance, which bounds later searches. Expects id-sorted candidates."""
    distances = np.full((len(points), k), np.inf)
    indices = np.zeros((len(points), k), int)
    if len(candidates) and len(points):
        leaves = _Leaves.of(_to_matrix(candidates["point"]), max(LEAF_SIZE, k))
        start_leaf = leaves.boxes.closest(points)
        # Batch nearby points together so that the leaves they need stay in the CPU cache.
        for batch in np.array_split(
            np.argsort(start_leaf), math.ceil(len(points) / POINTS_PER_BATCH)
        ):
            distances[batch], indices[batch] = leaves.nearest(
                points[batch], start_leaf[batch], radius[batch], k, slack
            )
    is_match = np.isfinite(distances) & (distances <= radius[:, None])
    fields = [
        candidates[name].combine_chunks().take(indices[is_match])
        for name in ("id", "value")
    ]
    entries = pa.StructArray.from_arrays(
        [pa.array(distances[is_match]), *fields], ["distance", "id", "value"]
    )
    return _to_list_array(is_match.sum(axis=1), entries), distances[:, -1]


@dataclass(frozen=True)
class _Leaves:
    """An area's points grouped into small fixed-width leaves, padded with points at infinity.

    ``terms`` holds -2p and |p|^2 for each point p, so its product with (q, 1) is the squared distance to q minus |q|^2.
    """

    members: np.ndarray
    points: np.ndarray
    terms: np.ndarray
    boxes: Boxes

    @classmethod
    def of(cls, points: np.ndarray, size: int) -> "_Leaves":
        index = np.arange(len(points))
        leaf = Cuts.of(
            points, index, max(0, (len(points) // size).bit_length() - 1)
        ).part_of(points, index)
        order = np.argsort(leaf, kind="stable")
        sizes = np.bincount(leaf)
        members = np.full((len(sizes), sizes.max()), len(points))
        members[np.arange(sizes.max()) < sizes[:, None]] = order
        starts = np.cumsum(sizes) - sizes
        boxes = Boxes.of(
            np.minimum.reduceat(points[order], starts),
            np.maximum.reduceat(points[order], starts),
        )
        terms = np.vstack(
            [
                np.column_stack([-2 * points, _squared_norms(points)]),
                [*np.zeros(points.shape[1]), np.inf],
            ]
        )
        return cls(
            members,
            np.vstack([points, np.full(points.shape[1], np.inf)]),
            terms[members].mT.copy(),
            boxes,
        )

    def nearest(
        self,
        points: np.ndarray,
        start_leaf: np.ndarray,
        radius: np.ndarray,
        k: int,
        slack: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan each point's start leaf, then the others, nearest first, while they could contain a closer neighbour."""
        top_k, radius, matches = (
            np.full((len(points), k), np.inf),
            np.minimum(radius, np.finfo(float).max),
            [],
        )
        augmented = np.column_stack([points, np.ones(len(points))])[:, None]
        sq_norms = _squared_norms(points)

        def scan_leaves(query_idx: np.ndarray, leaf: np.ndarray) -> None:
            # A matrix product prunes most of each leaf. Exact distances are computed only for the remaining points.
            with np.errstate(over="ignore", invalid="ignore"):
                threshold = np.square(radius.take(query_idx)) * (
                    1 + ROUNDING_TOLERANCE
                ) - sq_norms.take(query_idx)
                is_pruned = np.empty((len(query_idx), self.members.shape[1]), bool)
                for start in range(0, len(query_idx), VISITS_PER_BATCH):
                    batch = slice(start, start + VISITS_PER_BATCH)
                    products = augmented.take(
                        query_idx[batch], axis=0
                    ) @ self.terms.take(leaf[batch], axis=0)
                    np.greater(
                        products[:, 0], threshold[batch, None], out=is_pruned[batch]
                    )
            row, slot = np.divmod(np.flatnonzero(~is_pruned), is_pruned.shape[1])
            matched_query_idx = query_idx.take(row)
            candidate_idx = self.members[leaf.take(row), slot]
            distance = length(
                self.points.take(candidate_idx, axis=0)
                - points.take(matched_query_idx, axis=0)
            )
            matches.append((matched_query_idx, distance, candidate_idx))
            is_first, offset = _group_offsets(matched_query_idx)
            query_idx = matched_query_idx[is_first]
            merged = np.full((len(query_idx), k + 1 + offset.max(initial=0)), np.inf)
            merged[:, :k], merged[is_first.cumsum() - 1, k + offset] = (
                top_k.take(query_idx, axis=0),
                distance,
            )
            merged.partition(k - 1)
            top_k[query_idx], radius[query_idx] = merged[:, :k], np.minimum(
                radius.take(query_idx), merged[:, k - 1]
            )

        scan_leaves(np.arange(len(points)), start_leaf)
        inner_radius = np.full(len(points), -1.0)
        for fraction in SEARCH_RADIUS_FRACTIONS:
            outer_radius = radius / (1 + slack) * fraction
            for query_idx, leaf, box_dist in self._between(
                points, start_leaf, inner_radius, outer_radius
            ):
                iterations = _group_offsets(query_idx)[1] // LEAVES_PER_ITERATION
                for pairs in np.split(
                    np.argsort(iterations, kind="stable"),
                    np.bincount(iterations).cumsum()[:-1],
                ):
                    if len(
                        pairs := pairs[
                            box_dist.take(pairs)
                            <= radius.take(query_idx.take(pairs)) / (1 + slack)
                        ]
                    ):
                        scan_leaves(query_idx.take(pairs), leaf.take(pairs))
            inner_radius = outer_radius
        return _select_top_k(
            *map(np.concatenate, zip(*matches, strict=True)), radius, k
        )

    def _between(
        self,
        points: np.ndarray,
        start_leaf: np.ndarray,
        inner_radius: np.ndarray,
        outer_radius: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (point, leaf, distance) between the two radii, nearest first, excluding the start leaf."""
        chunks, num_pairs = [], 0
        for query_idx, leaf, box_dist in self.boxes.runs_within(points, outer_radius):
            if num_pairs > MAX_PAIRS_IN_MEMORY:
                yield tuple(map(np.concatenate, zip(*chunks, strict=True)))
                chunks, num_pairs = [], 0
            pairs = np.flatnonzero(
                (box_dist > inner_radius.take(query_idx))
                & (leaf != start_leaf.take(query_idx))
            )
            pairs = pairs.take(
                np.lexsort(
                    (
                        box_dist.take(pairs),
                        query_idx.take(pairs).astype(np.min_scalar_type(len(points))),
                    )
                )
            )
            chunks.append(
                (query_idx.take(pairs), leaf.take(pairs), box_dist.take(pairs))
            )
            num_pairs += len(pairs)
        yield tuple(map(np.concatenate, zip(*chunks, strict=True)))


def _group_offsets(query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted query indices, return a mask of group starts and each entry's offset within its group."""
    is_first = np.diff(query_idx, prepend=-1) > 0
    index = np.arange(len(query_idx))
    return is_first, index - np.maximum.accumulate(index * is_first)


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points).sum(axis=1) * (1 - ROUNDING_TOLERANCE)


def _select_top_k(
    query_idx: np.ndarray,
    distance: np.ndarray,
    candidate_idx: np.ndarray,
    radius: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of the ``k`` nearest candidates within each query point's search radius."""
    pairs = np.flatnonzero(distance <= radius.take(query_idx))
    pairs = pairs.take(
        np.lexsort(
            (
                candidate_idx[pairs],
                distance[pairs],
                query_idx[pairs].astype(np.min_scalar_type(len(radius))),
            )
        )
    )
    query_idx, counts = query_idx[pairs], np.bincount(query_idx[pairs])
    rank = np.arange(len(pairs)) - (counts.cumsum() - counts).take(query_idx)
    output_idx = (query_idx[rank < k], rank[rank < k])
    pairs = pairs[rank < k]
    distances = np.full((len(radius), k), np.inf)
    indices = np.zeros((len(radius), k), int)
    distances[output_idx], indices[output_idx] = distance[pairs], candidate_idx[pairs]
    return distances, indices


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    return (
        array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)
        if len(array)
        else np.zeros((0, 0))
    )


def _to_list_array(sizes: np.ndarray, entries: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), entries
    )
