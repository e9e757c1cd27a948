"""Exact Jaccard similarity join using adaptive prefix filtering (Wang, Li and Feng, 2012).

Each set is sorted by ascending shingle frequency. If two sets share at least ``a`` shingles, their first ``m`` shared
shingles lie within the first ``size - a + m`` of each. Candidate pairs are generated from their first match and must
reach ``m`` prefix matches before their full sets are joined in. A longer prefix costs more to compare but prunes more
candidates, so each set selects its own ``m`` by estimated cost, and a pair uses the smaller of its two values.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lotline.llm.components import connected_components
from lotline.operators.lookup import Lookup, salted_join
from lotline.session import materialize, measured, release_shuffles

log = logging.getLogger(__name__)

# Cost of a pivot iteration in rows, as (fixed, per set). Prefixes are joined directly if that yields no more rows.
OUTRIGHT_MATCHES = (100_000, 16)

SHINGLES_PER_BLOCK = 200_000

# Salting threshold: a set with more pairs than this is replicated across tasks.
PAIRS_PER_TASK = 10_000

_POSTING_COLUMNS = ("node", "size", "position", "component")
_PREFIX_COLUMNS = ("matches", "unshared", "prefix_end", "met")


def min_overlap(size: Column, min_percent: int) -> Column:
    """Return the minimum number of shingles a set of this size must share to meet the similarity threshold."""
    return ceil(size * min_percent / 100)


def choose_prefix(
    other_counts: np.ndarray, min_percent: int, max_matches: int
) -> tuple[int, int, int, int]:
    """Select a set's lowest-cost prefix, given the number of other sets containing each shingle, in ascending order.

    Returns the required match count, the number of shingles unique to the set, the prefix length, and an upper bound
    on the candidate pairs generated by the first match. Each candidate costs a prefix comparison, and each one that
    passes the filter costs a full set comparison. At most one in ``matches`` of the matching postings can pass.
    """
    size = len(other_counts)
    overlap = math.ceil(size * min_percent / 100)
    matches = np.arange(1, min(overlap, max_matches) + 1)
    lengths = size - overlap + matches
    posting_counts = np.cumsum(other_counts)[lengths - 1]
    best = np.argmin(
        posting_counts[0] * lengths
        + np.minimum(posting_counts[0], posting_counts / matches) * size
    )
    return (
        matches[best],
        np.count_nonzero(other_counts == 0),
        lengths[best],
        posting_counts[0],
    )


@dataclass(frozen=True)
class PrefixIndex:
    """Sorted sets and their prefixes. Two sets are linked if their Jaccard similarity is at least ``min_percent``."""

    sets: DataFrame
    set_count: int
    match_count: int
    min_percent: int

    @classmethod
    def of(cls, sets: DataFrame, min_percent: int, max_matches: int) -> "PrefixIndex":
        """Build an index from ``node`` and ``shingles`` rows, dropping sets whose shortest prefix has no matches."""

        def compute_prefixes(block: pa.Table) -> pa.Table:
            nodes, counts, shingles = (
                block[name].to_numpy() for name in ("node", "others", "shingle")
            )
            order = np.lexsort((shingles, counts, nodes))
            starts = np.flatnonzero(np.diff(nodes[order], prepend=-1))
            prefixes = [
                choose_prefix(group, min_percent, max_matches)
                for group in np.split(counts[order], starts[1:])
            ]
            sorted_shingles = pa.ListArray.from_arrays(
                np.append(starts, len(order)), shingles[order]
            )
            columns = [
                nodes[order][starts],
                *np.array(prefixes, np.int64).T.copy(),
                sorted_shingles,
            ]
            return pa.table(columns, ["node", *_PREFIX_COLUMNS, "shingles"])

        sets, (total,) = measured(sets, F.sum(F.size("shingles")))
        release_shuffles(sets.sparkSession)
        exploded = sets.select("node", explode("shingles").alias("shingle"))
        shared_counts = exploded.groupBy("shingle").count().filter(col("count") > 1)
        with_counts = salted_join(exploded, shared_counts, ["shingle"], shared_counts)
        with_counts = with_counts.select(
            "node", "shingle", coalesce(col("count") - 1, lit(0)).alias("others")
        )
        blocks = with_counts.groupBy(
            pmod(xxhash64("node"), lit((total or 0) // SHINGLES_PER_BLOCK + 1))
        )
        schema = ", ".join(
            [
                *(f"{name} bigint" for name in ("node", *_PREFIX_COLUMNS)),
                "shingles array<bigint>",
            ]
        )
        indexed = blocks.applyInArrow(compute_prefixes, schema).filter(
            col("prefix_end") - col("unshared") >= col("matches")
        )
        indexed, (set_count, match_count) = measured(
            indexed, count("*"), F.sum(col("met").cast("double"))
        )
        return cls(indexed, set_count, int(match_count or 0), min_percent)

    def links(self) -> DataFrame:
        """Return each linked pair once, as ``node``, ``other_node`` and ``similarity``."""
        postings = self._postings()
        return self._verified(self._candidates(self._meetings(postings), postings))

    def components(self) -> Lookup:
        """Map each linked ``node`` to the smallest node in its ``component``. That node has no row of its own.

        A near-duplicate cluster has quadratically many edges, but only a spanning tree is needed. The sets containing
        each shingle are therefore first compared with a single pivot, which connects most of a cluster. This repeats
        while it is cost-effective. All candidate pairs that remain unconnected are then verified, so none is missed.
        """
        direct_join_limit = OUTRIGHT_MATCHES[0] + OUTRIGHT_MATCHES[1] * self.set_count
        if self.match_count <= direct_join_limit:
            return self._connect(self.links())
        postings = self._postings()
        labels = None
        iteration = 0
        pending_matches = self.match_count
        previous_matches = math.inf
        while direct_join_limit < pending_matches < 0.75 * previous_matches:
            labels = self._connect(
                self._verified(self._pivot_pairs(postings, iteration)), labels
            )
            postings = materialize(self._unsettled(self._postings(labels)))
            probes, (match_count,) = measured(
                self._meetings(postings), F.sum(col("holders").cast("double"))
            )
            pending_matches, previous_matches, iteration = (
                match_count or 0,
                pending_matches,
                iteration + 1,
            )
            log.info(
                "%d prefix matches are open after %d choices of pivots",
                pending_matches,
                iteration,
            )
        return (
            self._connect(self._verified(self._candidates(probes, postings)), labels)
            if pending_matches
            else labels
        )

    def _postings(self, labels: Lookup | None = None) -> DataFrame:
        """Return a posting for each shingle that can be a first match, with its position and its set's component."""
        size = F.size("shingles")
        min_prefix = _shared_prefix(
            size - min_overlap(size.cast("bigint"), self.min_percent) + 1
        )
        sets = self.sets.select(
            "node", size.alias("size"), "unshared", min_prefix.alias("prefix")
        )
        sets = (
            labels.attach(sets, ["node"])
            if labels
            else sets.withColumn("component", col("node"))
        )
        return sets.select("*", posexplode("prefix").alias("index", "shingle")).select(
            "shingle",
            "node",
            "size",
            (col("unshared") + col("index")).alias("position"),
            coalesce("component", "node").alias("component"),
            lit(True).alias("probes"),
        )

    def _unsettled(self, postings: DataFrame) -> DataFrame:
        """Keep postings whose shingle spans multiple components. Only those outside the largest one need to probe."""
        grouped = postings.groupBy("shingle", "component").count().groupBy("shingle")
        stats = grouped.agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("components"),
        )
        unresolved = Lookup.of(
            stats.filter("components > 1").drop("components")
        ).attach(postings, ["shingle"])
        unresolved = unresolved.withColumn("probes", col("component") != col("largest"))
        return unresolved.dropna(subset="largest").drop("largest")

    def _pivot_pairs(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Pair each set with the pivots of its shingles.

        The first pivot is the set with the fewest rarer shingles, which tends to be the original in a cluster.
        """
        sort_key = xxhash64("node", lit(iteration)) if iteration else col("position")
        pivot = F.min(
            struct(sort_key.alias("preference"), *_alias_as_other(_POSTING_COLUMNS))
        ).alias("pivot")
        pivots = Lookup.of(
            postings.filter("probes")
            .groupBy("shingle")
            .agg(pivot)
            .select("shingle", "pivot.*")
        )
        pairs = pivots.attach(postings, ["shingle"]).filter(
            col("component") != col("other_component")
        )
        return _canonicalize_pairs(pairs.filter(self._early_enough()))

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Join each probing posting to the set-size buckets it may match, with their posting counts as ``holders``.

        Pruning whole buckets avoids joining a set to every member of a large cluster that it cannot match.
        """
        size_buckets = postings.groupBy("shingle", col("size").alias("other_size")).agg(
            F.min("position").alias("other_position"),
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only_component"
            ),
            count("*").alias("holders"),
        )
        probes = (
            Lookup.of(size_buckets)
            .attach(postings.filter("probes"), ["shingle"])
            .dropna(subset="holders")
        )
        probes = probes.filter(
            self._early_enough() & ~col("component").eqNullSafe(col("only_component"))
        )
        return probes.select("shingle", *_POSTING_COLUMNS, "other_size", "holders")

    def _candidates(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs that have a first match and belong to different components."""
        other_postings = postings.select(
            "shingle", *_alias_as_other([*_POSTING_COLUMNS, "probes"])
        )
        matched = probes.join(other_postings, ["shingle", "other_size"]).filter(
            (col("component") != col("other_component"))
            & (~col("other_probes") | (col("node") < col("other_node")))
            & self._early_enough()
        )
        return _canonicalize_pairs(matched)

    def _overlap(self) -> Column:
        """Return the minimum overlap that two sets of these sizes need to meet the similarity threshold."""
        total_size = col("size").cast("bigint") + col("other_size")
        return ceil(total_size * self.min_percent / (100 + self.min_percent))

    def _early_enough(self) -> Column:
        """Build the positional filter: from the first match on, both sets must be able to reach the minimum overlap."""
        remaining = least(
            col("size") - col("position"), col("other_size") - col("other_position")
        )
        return remaining >= self._overlap()

    def _admitted(self, pairs: DataFrame, degrees: DataFrame) -> DataFrame:
        """Keep pairs with enough prefix matches, after truncating the prefixes as far as the two set sizes allow."""
        prefix = _shared_prefix(col("prefix_end")).alias("prefix")
        min_matches = least("matches", "other_matches")
        joined = _join_pair_attributes(
            pairs, degrees, self.sets, "matches", "unshared", prefix
        )

        def truncate_prefix(side: str) -> Column:
            length = (
                col(f"{side}size")
                - self._overlap()
                + min_matches
                - col(f"{side}unshared")
            )
            return F.slice(f"{side}prefix", 1, greatest(length, lit(0)).cast("int"))

        matches = F.size(
            array_intersect(truncate_prefix(""), truncate_prefix("other_"))
        )
        return joined.filter(matches >= min_matches).select(*pairs.columns)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        pairs = materialize(pairs)
        degrees = (
            pairs.select(explode(array("node", "other_node")).alias("node"))
            .groupBy("node")
            .count()
        )
        joined = _join_pair_attributes(
            self._admitted(pairs, degrees), degrees, self.sets, "shingles"
        )
        overlap = F.size(array_intersect("shingles", "other_shingles"))
        verified = joined.filter(overlap >= self._overlap())
        similarity = overlap / (col("size") - overlap + col("other_size"))
        return verified.select("node", "other_node", similarity.alias("similarity"))

    def _connect(self, edges: DataFrame, labels: Lookup | None = None) -> Lookup:
        """Compute connected components from new edges and any existing component labels."""
        release_shuffles(edges.sparkSession)
        edges, (edge_count,) = measured(edges.drop("similarity"), count("*"))
        if labels is None:
            return connected_components(edges)
        return connected_components(edges.union(labels.table)) if edge_count else labels


def _shared_prefix(end: Column) -> Column:
    """Slice a set's shingles up to ``end``, skipping the leading shingles that are unique to the set."""
    return F.slice(
        "shingles",
        (col("unshared") + 1).cast("int"),
        (end - col("unshared")).cast("int"),
    )


def _join_pair_attributes(
    pairs: DataFrame, degrees: DataFrame, sets: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join the size and given columns of both sets onto each pair. ``degrees`` holds each node's pair ``count``.

    Pairs are salted to handle skew on pivots. The id-only rows are too small for adaptive execution to detect it.
    """
    left = sets.select("node", F.size("shingles").alias("size"), *columns)
    join = partial(salted_join, how="inner", rows_per_task=PAIRS_PER_TASK)
    right = left.select(*_alias_as_other(left.columns))
    right_degrees = degrees.withColumnRenamed("node", "other_node")
    pairs = join(pairs, right, ["other_node"], right_degrees, spread_by="node")
    return join(pairs, left, ["node"], degrees, spread_by="other_node")


def _alias_as_other(names: Sequence[str]) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]


def _canonicalize_pairs(rows: DataFrame) -> DataFrame:
    node_columns = ("node", "other_node")
    return rows.select(
        least(*node_columns).alias("node"), greatest(*node_columns).alias("other_node")
    ).distinct()
