"""Check distributed connected components, transfers and crossed effects against brute force."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelscope.operators import effects
from parcelscope.operators.components import find_connected_components
from parcelscope.operators.effects import fit_adjusted_effects
from parcelscope.operators.flow import augment_block
from parcelscope.operators.transport import compute_max_transfers
from tests import brute_force
from tests.support import disable_broadcast_and_coalescing, frame, rows


def test_connected_components_handle_long_chains_and_large_pools(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-(10**12), 10**12), 1_000)
    chain = [
        (ids[index], f"c{index + side}") for index in range(300) for side in (0, 1)
    ]
    star = [(member, "everyone") for member in ids[300:700]]
    random_edges = [(member, f"s{rng.randrange(400)}") for member in ids[700:] * 2]
    edges = sorted({*chain, *star, *random_edges})
    with disable_broadcast_and_coalescing(spark):
        actual = rows(
            find_connected_components(frame(spark, "m long, p string", edges), "m", "p")
        )
    expected = brute_force.find_components(edges).items()
    assert sorted(actual) == sorted(pair for pair in expected if pair[0] != pair[1])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.tuples(st.integers(0, 7), st.sampled_from("abcde")), min_size=1),
    st.lists(st.integers(-9, 9), min_size=8, max_size=8),
)
def test_augment_block_reaches_optimal_flow_from_reversed_sender_priority(
    edges, balances
):
    def augment(flows, priorities):
        used = Counter()
        for (member, _), flow in flows.items():
            used[member] += flow
        residual = {member: abs(balances[member]) - used[member] for member in used}
        block = [
            dict(
                member=m,
                pool=pool,
                balance=priorities[m],
                flow=flow,
                spare=residual.pop(m, 0),
            )
            for (m, pool), flow in flows.items()
        ]
        return dict(
            zip(flows, augment_block(pa.Table.from_pylist(block))["flow"].to_pylist())
        )

    reversed_priorities = [
        10 - balance if balance > 0 else balance for balance in balances
    ]
    flows = augment(
        augment(dict.fromkeys(sorted(edges), 0), reversed_priorities), balances
    )
    member_flow, net_pool_flow = Counter(), Counter()
    for (member, pool), flow in flows.items():
        member_flow[member] += flow
        net_pool_flow[pool] += flow if balances[member] > 0 else -flow
        assert flow >= 0 and member_flow[member] <= abs(balances[member])
    assert not any(net_pool_flow.values())
    sent = {
        member: amount
        for member, amount in member_flow.items()
        if amount and balances[member] > 0
    }
    assert sent == brute_force.max_flow_by_priority(edges, dict(enumerate(balances)))


def make_transport_problems():
    """Yield independent (edges, balances) problems; greedy assignment fails on the first."""
    yield [(1, "a"), (2, "a"), (1, "b"), (4, "b"), (3, "c"), (2, "c")], {
        1: 5,
        2: -5,
        3: 5,
        4: -5,
    }
    rng = random.Random(0)
    for size in range(1, 13):
        members = range(size * 100, size * 100 + size)
        edges = {(member, f"{size}-{rng.randrange(6)}") for member in [*members] * 2}
        yield sorted(edges), {member: rng.randint(-9, 9) for member in members}


@pytest.mark.parametrize(
    "block_links", [1_000, 8], ids=["whole groups", "split groups"]
)
def test_transfers_maximise_flow_and_respect_priority(spark, block_links):
    problems = list(make_transport_problems())
    edges = [edge for problem_edges, _ in problems for edge in problem_edges]
    balances = {
        member: amount for _, amounts in problems for member, amount in amounts.items()
    }
    df = frame(
        spark,
        "m long, p string, b long",
        [(*edge, balances[edge[0]]) for edge in edges],
    )
    transfers = compute_max_transfers(
        df.repartition(block_links % 7), "m", "p", "b", block_links
    )
    max_flow = sum(brute_force.compute_min_cut(*problem) for problem in problems)
    assert (
        brute_force.validate_and_sum_transfers(rows(transfers), edges, balances)
        == max_flow
    )
    expected = [
        pair
        for problem in problems
        for pair in brute_force.max_flow_by_priority(*problem).items()
    ]
    assert sorted(rows(transfers.groupBy("sender").sum("amount"))) == sorted(expected)


def test_augments_path_longer_than_block_size(spark):
    df = frame(
        spark, "m long, p string, b long", [(1, "a", 7), (2, "a", 3), (3, "a", -3)]
    )
    assert rows(compute_max_transfers(df, "m", "p", "b", block_links=1)) == [(2, 3, 3)]


def test_small_regression_uses_minimum_block_count(spark, monkeypatch):
    blocks, original_dots = set(), effects._dots

    def spy_dots(state):
        blocks.update(rows(state.select("block").distinct()))
        return original_dots(state)

    monkeypatch.setattr(effects, "_dots", spy_dots)
    cells = spark.range(40).selectExpr(
        "id AS subject", "id AS context", "1L AS n", "1.0D AS total"
    )
    assert (
        rows(fit_adjusted_effects(cells, penalty=2), "effect")
        == [(pytest.approx(0.25),)] * 40
    )
    assert len(blocks) == effects.MIN_BLOCKS


@pytest.mark.parametrize(
    "block_cells", [1_000, 10], ids=["the fewest blocks", "more blocks"]
)
def test_effects_match_dense_ridge_regression(spark, block_cells):
    rng = random.Random(0)
    cells = {
        (subject, context): [
            rng.gauss(subject % 3, 1) for _ in range(rng.randint(1, 30))
        ]
        for subject in range(24)
        for context in (
            "everywhere",
            f"near {subject // 4}",
            f"near {(subject + 1) // 4}",
        )
    }
    data = [(*cell, len(values), sum(values)) for cell, values in cells.items()]
    data = frame(spark, "subject long, context string, n long, total double", data)
    actual = dict(
        rows(fit_adjusted_effects(data, 20, tolerance=1e-8, block_cells=block_cells))
    )
    observations = [
        (*cell, value) for cell, values in cells.items() for value in values
    ]
    assert actual == pytest.approx(
        brute_force.fit_ridge_effects(observations, 20), abs=1e-8
    )
