"""Distributed max-flow for transferring surplus between members that share a pool.

Amounts flow from a sender through a pool to a receiver, so the graph has one edge per link and
avoids a pairwise self-join of each pool's members. Links are partitioned into blocks of bounded
size, and each task augments the flow within its block. Augmenting paths that cross blocks are then
found by label propagation, and their links are repartitioned. The flow stays feasible throughout,
and it is maximal once no augmenting path remains.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.aggregates import count_by_conditions, sum_by
from parcelscope.operators.components import find_connected_components
from parcelscope.operators.flow import (
    augment_block,
    augment_paths,
    find_augmenting_paths,
    make_node_id,
)
from parcelscope.operators.joins import lookup
from parcelscope.operators.ordering import with_running_totals
from parcelscope.workspace import Materializer, materialize, scratch

BLOCK_LINKS = 100_000

_LINK_COLUMNS = ("member", "pool", "balance", "flow")


def compute_max_transfers(
    links: DataFrame,
    member: str,
    pool: str,
    balance: str,
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Return the `sender`, `receiver` and integer `amount` of transfers that maximize total flow.

    A member sends at most its positive balance, or receives at most its negative one. When
    receiving capacity is limited, senders with smaller balances take priority, with ties broken by
    the smaller id. Each sender's total is therefore deterministic, regardless of partitioning.

    Args:
        links: One row per (member, pool) pair, with the member's balance. Few iterations are
            needed if pools adjacent in sort order are also close in the graph, as postal codes are.
        block_links: Maximum number of links that one task processes at a time.
    """
    links = links.select(member, pool, balance, F.lit(0).cast("long")).toDF(
        *_LINK_COLUMNS
    )
    with scratch(links.sparkSession) as materializer:
        links = materializer(
            _prune_pools(materializer(links.filter(F.col("balance") != 0)))
        )
        links = _augment_blocks(links, links, block_links, 0, materializer)
        links = materializer(links.withColumnRenamed("dealt", "block"))
        # Paths never leave a connected component, so one that fits in a single block is solved.
        solved, unsolved = links.filter("is_whole"), links.filter("NOT is_whole").drop(
            "is_whole"
        )
        if not unsolved.isEmpty():
            unsolved = _augment_across_blocks(unsolved, block_links, materializer)
        flows = (
            solved.select(*_LINK_COLUMNS)
            .union(unsolved.select(*_LINK_COLUMNS))
            .filter("flow > 0")
        )
        flows = flows.selectExpr(
            "member", "pool", "balance > 0 AS sends", "flow AS amount"
        )
        return materialize(_flows_to_transfers(flows, materializer))


def _augment_across_blocks(
    links: DataFrame, block_links: int, materializer: Materializer
) -> DataFrame:
    """Repartition the links on augmenting paths and augment again, until no such path remains.

    Each iteration usually leaves far fewer open nodes. If their count is not at least halved, one
    path to each endpoint is augmented across blocks, which guarantees progress.
    """
    rng, prev_open_count = random.Random(0), math.inf
    while open_count := (
        paths := find_augmenting_paths(links, materializer)
    ).open_nodes.count():
        if 2 * open_count > prev_open_count:
            links = augment_paths(links, paths, materializer)
        links = materializer(_with_open_flag(links, paths.open_nodes))
        prev_open_count = open_count
        offset = rng.randrange(2**31)
        augmented = _augment_blocks(
            links.filter("is_open"), links, block_links, offset, materializer
        )
        links = links.filter("NOT is_open").unionByName(
            augmented.select(*links.columns)
        )
        links = materializer(links.drop("is_open"))
    return links


def _prune_pools(links: DataFrame) -> DataFrame:
    """Keep links of pools with both a sender and a receiver, deduplicating pools by member set."""
    members_hash = F.struct(
        *(F.bit_xor(F.xxhash64("member", F.lit(seed))) for seed in (0, 1))
    )
    is_mixed = (F.max("balance") > 0) & (F.min("balance") < 0)
    pools = (
        links.groupBy("pool")
        .agg(members_hash.alias("members"), is_mixed.alias("mixed"))
        .filter("mixed")
    )
    distinct_pools = (
        pools.groupBy("members").agg(F.min("pool").alias("pool")).select("pool")
    )
    return lookup(links, distinct_pools, ["pool"], spread_by="member")


def _augment_blocks(
    links: DataFrame,
    all_links: DataFrame,
    block_links: int,
    offset: int,
    materializer: Materializer,
) -> DataFrame:
    """Partition each connected component into blocks of adjacent pools and augment each block.

    `offset` shifts the block boundaries. A member's residual capacity is divided among its links,
    so that the blocks cannot jointly exceed it. Adds `dealt`, the block id, and `is_whole`, which
    is true if the component fits in a single block.
    """
    components = find_connected_components(links, "member", "pool", materializer)
    labeled = lookup(links, components, ["member"], spread_by="pool", how="left")
    labeled = labeled.withColumn("group", F.coalesce("group", "member"))
    link_hash = F.xxhash64("member", "pool", F.lit(offset))
    ranked = with_running_totals(
        labeled,
        ["group"],
        ["pool", link_hash, "member"],
        {"at": F.lit(1)},
        materializer,
    )
    block_index = F.floor(F.pmod(F.col("at") - 1 + offset, "at_total") / block_links)

    used_capacity = all_links.groupBy("member").agg(F.sum("flow").alias("used"))
    link_counts = links.groupBy("member").agg(
        F.count("*").alias("shares"),
        F.min(F.struct(link_hash, "pool"))["pool"].alias("first_pool"),
    )
    ranked = lookup(
        ranked,
        link_counts.join(used_capacity, "member"),
        ["member"],
        "pool",
        like=links,
    )
    residual = "(abs(balance) - used)"
    blocks = ranked.select(
        *links.columns,
        F.concat_ws("/", "group", block_index).alias("dealt"),
        (F.col("at_total") <= block_links).alias("is_whole"),
        F.expr(
            f"{residual} div shares + if(pool = first_pool, {residual} % shares, 0)"
        ).alias("spare"),
    )
    schema = blocks.drop("spare").schema.toNullable()
    return blocks.groupBy("dealt").applyInArrow(augment_block, schema)


def _with_open_flag(links: DataFrame, open_nodes: DataFrame) -> DataFrame:
    """Add `is_open`, which is true if both endpoints of a link lie on the augmenting paths found."""
    flagged = links.withColumn("is_open", F.lit(True))
    path_nodes = open_nodes.selectExpr("*", "1 AS on")
    for endpoint, other in (("member", "pool"), ("pool", "member")):
        joined = lookup(
            flagged.withColumn("node", make_node_id(endpoint)),
            path_nodes,
            ["node"],
            other,
            "left",
        )
        flagged = joined.withColumn(
            "is_open", F.col("is_open") & F.isnotnull("on")
        ).drop("node", "on")
    return flagged


def _flows_to_transfers(flows: DataFrame, materializer: Materializer) -> DataFrame:
    """Convert each pool's inflows and outflows into sender-to-receiver transfers.

    Running totals turn a pool's sent and received amounts into two sequences of intervals. Each
    interval end marks the end of an overlap between one sender and one receiver, and the length
    of that overlap is the amount transferred.
    """
    weights = {"end": "amount", "position": F.lit(1)}
    intervals = materializer(
        with_running_totals(flows, ["pool", "sends"], ["member"], weights, materializer)
    )
    sides = {"sender": F.col("sends"), "receiver": ~F.col("sends")}
    boundaries = count_by_conditions(
        intervals,
        {f"{side}_ends": cond for side, cond in sides.items()},
        ["pool", "end"],
    )
    end_counts = {f"{side}s_ended": f"{side}_ends" for side in sides}
    overlaps = with_running_totals(
        boundaries, ["pool"], ["end"], end_counts, materializer
    )
    for side, is_on_side in sides.items():
        interval_position = F.col(f"{side}s_ended") - F.col(f"{side}_ends") + 1
        members = intervals.filter(is_on_side).select(
            "pool",
            "position",
            F.col("member").alias(side),
            (F.col("end") - F.col("amount")).alias(f"{side}_start"),
        )
        overlaps = overlaps.withColumn("position", interval_position).join(
            members, ["pool", "position"]
        )
    amount = F.col("end") - F.greatest("sender_start", "receiver_start")
    return sum_by(overlaps.withColumn("amount", amount), list(sides), ["amount"])
