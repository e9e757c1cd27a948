"""Connected components by repeated hooking, shortcutting and contraction (Liu and Tarjan, 2019).

The edge count never grows, the iteration count is logarithmic in component size, and a node's neighbours are only
ever aggregated with ``min``. A single component can therefore safely contain any fraction of the nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from lotline.operators.lookup import Lookup, estimate_row_bytes
from lotline.session import measured


def connected_components(edge_list: DataFrame) -> Lookup:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the smallest node in it.

    The smallest nodes themselves are omitted. The input is read twice, so it should be materialized.
    """
    edges = _orient_edges(edge_list, *map(col, edge_list.columns), lit(True))
    while True:
        edges, (changed, size_bytes) = measured(
            _contract_edges(edges), F.max("moved"), F.sum(estimate_row_bytes(edges))
        )
        if not changed:
            return Lookup(
                edges.toDF("node", "component", "moved").drop("moved"), size_bytes or 0
            )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one contraction step, where a node's parent is its smallest neighbour.

    Parent edges are shortcut to the grandparent. Every other edge is replaced by one between its endpoints' parents.
    """
    parents = Lookup.of(
        edges.groupBy(col("high").alias("child")).agg(F.min("low").alias("parent"))
    )
    for endpoint in ("high", "low"):
        edges = parents.attach(edges.withColumn("child", col(endpoint)), ["child"])
        edges = edges.withColumn(
            f"{endpoint}_parent", coalesce("parent", endpoint)
        ).drop("parent")
    is_parent_edge = col("low") == col("high_parent")
    src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
    new_edges = _orient_edges(
        edges,
        src,
        col("low_parent"),
        ~is_parent_edge | (col("low_parent") != col("low")),
    )
    return new_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.filter(src != dst).select(*endpoints, changed.alias("moved"))
