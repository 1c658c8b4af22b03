"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each edge points from a `node` to a smaller `parent`. Neither step increases the edge count, and
together they shorten every path geometrically until each component is a star centred on its
smallest node. Adjacency lists are never collected: the minimum neighbour is computed by aggregation
and joined back with a salted join, so nodes of any degree are supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.joins import lookup
from parcelscope.workspace import Materializer


def connected_components(edge_list: DataFrame, materializer: Materializer) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the smallest node in it.

    The smallest node itself has no output row. `materializer` stores the edges after every step.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = materializer(edges.distinct())
    while not _is_star_forest(edges):
        edges = materializer(small_star(materializer(large_star(edges))))
    return edges.toDF("node", "component")


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and all its neighbours."""
    min_parents = _get_min_parents(edges).toDF("parent", "least")
    joined = lookup(edges, min_parents, ["parent"], spread_by="node", how="left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = lookup(edges, _get_min_parents(edges), ["node"], spread_by="parent")
    source_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    node_stats = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("end").alias("first_end")
    )
    return node_stats.filter("edges > 1 AND first_end = 0").count() == 0
