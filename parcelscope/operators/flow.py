"""Augmenting paths in a flow network of senders, pools and receivers, within and across blocks.

A link carries a `flow` from a sender into a pool, or from a pool to a receiver. Senders are
prioritised by ascending balance, then by id. An augmenting path leads from a sender with remaining
supply to a receiver with remaining capacity, or to a lower-priority sender, whose flow it
displaces. When none remain, each sender's flow is maximal given the higher-priority senders.

Links are rows of `member`, `pool`, the member's `balance`, `flow` and a `block` of bounded size.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict, deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.joins import lookup
from parcelscope.workspace import Materializer, run_concurrently

_INFINITE_CAPACITY = 2**63 - 1
_LABEL_COLUMNS = ("rank", "id", "hops")
_LABEL_SCHEMA = pa.schema(
    [
        ("node", pa.string()),
        *((name, pa.int64()) for name in _LABEL_COLUMNS),
        ("next", pa.string()),
    ]
)


def augment_block(links: pa.Table) -> pa.Table:
    """Augment the flow within one block until no augmenting path remains.

    A member's residual capacity is the sum of `spare` over its links. Senders are processed in
    priority order, so later searches can skip the nodes visited by a failed search.
    """
    members, pools, balances, flows, spares = (
        links[name].to_pylist()
        for name in ("member", "pool", "balance", "flow", "spare")
    )
    ranks = {m: (b, m) for m, b in zip(members, balances) if b > 0}
    residual = Counter()
    arcs = defaultdict(deque)
    dead_ends = set()
    for link, (member, pool) in enumerate(zip(members, pools)):
        sign = 1 if member in ranks else -1
        residual[member] += spares[link]
        arcs[member].append(((pool,), link, sign))
        arcs[(pool,)].append((member, link, -sign))

    def find_path(sender: int) -> list[tuple]:
        """Search depth-first. Each node resumes at its current arc, so hubs are scanned once."""
        path = [(sender, None, 0)]
        arcs_remaining = {sender: len(arcs[sender])}
        while path:
            node = path[-1][0]
            if ranks[node] > ranks[sender] if node in ranks else residual[node]:
                return path[1:]
            if not arcs_remaining[node]:
                path.pop()
                continue
            head, link, sign = arcs[node][0]
            if (
                head in arcs_remaining
                or head in dead_ends
                or (sign < 0 and not flows[link])
            ):
                arcs_remaining[node] -= 1
                arcs[node].rotate(-1)
            else:
                arcs_remaining[head] = len(arcs[head])
                path.append(arcs[node][0])
        dead_ends.update(arcs_remaining)
        return []

    for sender in sorted(ranks, key=ranks.get):
        while residual[sender] and (path := find_path(sender)):
            sink = path[-1][0]
            sink_capacity = _INFINITE_CAPACITY if sink in ranks else residual[sink]
            amount = min(
                residual[sender],
                sink_capacity,
                *(flows[link] for _, link, sign in path if sign < 0),
            )
            for _, link, sign in path:
                flows[link] += sign * amount
            residual[sender] -= amount
            residual[sink] += amount if sink in ranks else -amount
    return links.drop_columns(["flow", "spare"]).append_column(
        "flow", pa.array(flows, pa.int64())
    )


@dataclass(frozen=True)
class AugmentingPaths:
    """The result of an augmenting path search across all blocks.

    Attributes:
        open_nodes: Every `node` on the best augmenting path of any source or sink.
        steps: For each node, the next arc towards its best reachable sink.
        senders: For each `node` on a source's path, the `id` of the highest-priority such source.
        ends: The sinks: members that can receive an `amount`, or have that much flow displaced.
    """

    open_nodes: DataFrame
    steps: DataFrame
    senders: DataFrame
    ends: DataFrame


def make_node_id(kind: str) -> Column:
    """Build a node id for a link's 'member' or 'pool' that is unique across both kinds."""
    return F.concat_ws(":", F.lit(kind), kind)


def find_augmenting_paths(
    links: DataFrame, materializer: Materializer
) -> AugmentingPaths:
    """Trace each source to its lowest-priority sink and each sink to its highest-priority source."""
    is_sender = F.col("balance") > 0
    used = F.col("used")
    members = links.groupBy("member", "balance").agg(F.sum("flow").alias("used"))
    members = materializer(members.withColumn("left", F.abs("balance") - used))
    rank = F.when(is_sender, F.col("balance")).otherwise(_INFINITE_CAPACITY)
    columns = ("node", "rank", "id", "amount")
    sources = members.filter(is_sender).select(
        make_node_id("member"), rank, "member", "left"
    )
    # Invert the sink labels so that the minimum is the best for both sources and sinks.
    inverted = (F.bitwise_not(rank), F.bitwise_not("member"))
    sinks = members.select(
        make_node_id("member"),
        *inverted,
        F.when(is_sender, used).otherwise(F.col("left")),
    )
    sources, sinks = (df.toDF(*columns).filter("amount > 0") for df in (sources, sinks))

    arcs = _build_residual_arcs(links)
    (next_arcs, source_labels), (_, sink_labels) = run_concurrently(
        links.sparkSession,
        lambda: _find_best_paths(arcs, sources, sinks, materializer),
        lambda: _find_best_paths(_reverse_arcs(arcs), sinks, sources, materializer),
    )
    open_nodes = (
        source_labels.select("node").union(sink_labels.select("node")).distinct()
    )
    return AugmentingPaths(materializer(open_nodes), next_arcs, source_labels, sinks)


def augment_paths(
    links: DataFrame, paths: AugmentingPaths, materializer: Materializer
) -> DataFrame:
    """Push flow to each sink from the highest-priority sender with a path to it, across blocks.

    `paths.steps` forms trees and only their roots count as sinks, so the paths are node-disjoint.
    """
    next_arcs = paths.steps
    source_labels = paths.senders
    roots = paths.ends.join(
        next_arcs.select(F.col("tail").alias("node")), "node", "left_anti"
    )
    reached_sinks = roots.selectExpr("node", "amount AS room").join(
        source_labels, "node"
    )
    remaining_supply = (F.max("balance") - F.sum("flow")).alias("amount")
    path_limits = reached_sinks.join(
        links.groupBy(F.col("member").alias("id")).agg(remaining_supply), "id"
    )
    path_limits = path_limits.select("id", F.least("room", "amount").alias("most"))

    path_arcs = next_arcs.join(
        source_labels.select(F.col("node").alias("tail"), "id"), "tail"
    )
    path_arcs = materializer(
        lookup(path_arcs, path_limits, ["id"], spread_by="tail", like=source_labels)
    )
    bottlenecks = path_arcs.groupBy("id").agg(
        F.min(F.least("room", "most")).alias("amount")
    )
    deltas = lookup(path_arcs, bottlenecks, ["id"], spread_by="tail")
    deltas = deltas.select(
        "member", "pool", (F.col("sign") * F.col("amount")).alias("change")
    )
    joined = links.join(deltas, ["member", "pool"], "left")
    return joined.withColumn("flow", F.col("flow") + F.zeroifnull("change")).drop(
        "change"
    )


def _build_residual_arcs(links: DataFrame) -> DataFrame:
    """Build the residual graph: unbounded forward arcs (`sign` 1), reverse arcs capped by flow."""
    arcs = links.withColumn("sign", F.explode(F.lit([1, -1])))
    leaves_member = (F.col("balance") > 0) == (F.col("sign") > 0)
    return arcs.filter("sign > 0 OR flow > 0").select(
        *("block", "member", "pool", "sign"),
        F.when(leaves_member, make_node_id("member"))
        .otherwise(make_node_id("pool"))
        .alias("tail"),
        F.when(leaves_member, make_node_id("pool"))
        .otherwise(make_node_id("member"))
        .alias("head"),
        F.when(F.col("sign") > 0, _INFINITE_CAPACITY)
        .otherwise(F.col("flow"))
        .alias("room"),
    )


def _reverse_arcs(arcs: DataFrame) -> DataFrame:
    return arcs.select(
        "block", F.col("head").alias("tail"), F.col("tail").alias("head")
    )


def _find_best_paths(
    arcs: DataFrame, origins: DataFrame, goals: DataFrame, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each node's next arc to its best goal, and the nodes on origins' augmenting paths."""
    labels = _find_min_reachable_goals(arcs, goals, materializer)
    next_arcs = arcs.join(
        labels.selectExpr("node AS tail", "next AS head"), ["tail", "head"]
    )
    best_goals = labels.selectExpr("node", "array(~rank, ~id) AS best")
    augmentable = materializer(
        origins.join(best_goals, "node").filter("array(rank, id) < best")
    )
    if augmentable.isEmpty():
        return next_arcs, augmentable
    next_arcs = materializer(next_arcs)
    return next_arcs, _find_min_reachable_goals(
        _reverse_arcs(next_arcs), augmentable, materializer
    )


def _find_min_reachable_goals(
    arcs: DataFrame, goals: DataFrame, materializer: Materializer
) -> DataFrame:
    """Label each `node` with the minimum (`rank`, `id`) of its reachable goals and the `next` hop.

    Labels propagate through a whole block in one iteration, so only the block boundaries on a path
    add iterations.
    """
    labels = goals.selectExpr(
        "node", "rank", "id", "0L AS hops", "string(NULL) AS next"
    )
    arcs = arcs.select("block", "tail", "head")
    prev_checksum = ()
    while True:
        labelled_arcs = lookup(
            arcs, labels.withColumnRenamed("node", "head"), ["head"], "tail", "left"
        )
        propagated = labelled_arcs.groupBy("block").applyInArrow(
            _propagate_labels, labels.schema.toNullable()
        )
        min_labels = (
            labels.union(propagated)
            .groupBy("node")
            .agg(F.min(F.struct(*_LABEL_COLUMNS, "next")))
        )
        labels = materializer(
            min_labels.toDF("node", "least").select("node", "least.*")
        )
        checksum = tuple(
            labels.agg(
                F.count("*"), F.bit_xor(F.xxhash64("node", *_LABEL_COLUMNS))
            ).first()
        )
        if checksum == prev_checksum:
            return labels
        prev_checksum = checksum


def _propagate_labels(arcs: pa.Table) -> pa.Table:
    """Propagate labels from arc heads to tails within one block, smallest label first."""
    predecessors = defaultdict(list)
    frontier = set()
    settled = {}
    for tail, head, *label in zip(
        *(arcs[name].to_pylist() for name in ("tail", "head", *_LABEL_COLUMNS))
    ):
        predecessors[head].append(tail)
        if label[0] is not None:
            frontier.add((*label, head, ""))
    frontier = sorted(frontier)
    while frontier:
        rank, goal, hops, node, next_hop = heapq.heappop(frontier)
        if node not in settled:
            settled[node] = dict(
                node=node, rank=rank, id=goal, hops=hops, next=next_hop
            )
            for tail in predecessors[node]:
                heapq.heappush(frontier, (rank, goal, hops + 1, tail, node))
    return pa.Table.from_pylist(
        [row for row in settled.values() if row["next"]], _LABEL_SCHEMA
    )
