"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
No step increases the edge count, and long chains halve with each iteration. Each step aggregates
and joins the result back, so a high-degree node's neighbors are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tillhouse.operators.joins import lookup
from tillhouse.sinks.scratch import materialize


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add `lowest` to each edge: the minimum id among its node and that node's neighbors."""
    min_ids = edges.groupBy("node").agg(least("node", F.min("parent")).alias("lowest"))
    return lookup(edges, min_ids, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbors to the minimum id in its neighborhood."""
    bidirectional = edges.union(edges.select("parent", "node"))
    higher_neighbors = _with_min_neighbor(bidirectional).filter("parent > node")
    return higher_neighbors.selectExpr("parent AS node", "lowest AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the parent with the minimum id."""
    relinked = _with_min_neighbor(edges).selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return relinked.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: every non-root node has one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    degrees = endpoints.groupBy("id").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest id in its connected component.

    `links` has two id columns. Root nodes have no output row of their own.
    """
    src, dst = links.columns
    ordered = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges = materialize(ordered.filter("node != parent").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
