"""Connected components using the alternating star contraction of Kiveris et al. (2014).

An edge always points from a `node` to a smaller `parent`. The edge count never grows and long
chains shrink geometrically, so few iterations are needed regardless of component diameter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.joins import lookup
from parcelscope.workspace import Materializer, materialize, scratch


def find_connected_components(
    links: DataFrame,
    member_col: str,
    pool_col: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Group members that share a pool, directly or transitively.

    Returns `member_col` and `group`, the smallest member id in the component. That smallest member
    is omitted, so isolated members are omitted too. `materializer` persists the result.
    """
    min_members = links.groupBy(pool_col).agg(F.min(member_col).alias("parent"))
    edges = lookup(links, min_members, [pool_col], spread_by=member_col)
    edges = edges.select(F.col(member_col).alias("node"), "parent").filter(
        "node != parent"
    )
    with scratch(links.sparkSession) as materialize_temp:
        edges = materialize_temp(_contract_edges(edges))
        while not _has_converged(edges):
            edges = materialize_temp(_contract_edges(_shortcut_edges(edges)))
        return materializer(edges.toDF(member_col, "group"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one (pointer jumping)."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = lookup(edges, grandparents, ["parent"], spread_by="node", how="left")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Repartition edges by node and contract each partition-local component to a star.

    Each partition emits at most one edge per node, so no node can become a hot key.
    """
    return edges.repartition("node").mapInArrow(
        _find_local_components, "node long, parent long"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that only stars remain: no node has two parents, or both a parent and a child."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("end").alias("lowest_end")
    )
    return degrees.filter((F.col("edges") > 1) & (F.col("lowest_end") == 0)).isEmpty()


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each non-root node in a partition to the smallest node of its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while np.any(root[endpoints[0]] != root[endpoints[1]]):
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while np.any(root[root] != root):
            root = root[root]
    is_leaf = ids != ids[root]
    yield pa.record_batch({"node": ids[is_leaf], "parent": ids[root][is_leaf]})
