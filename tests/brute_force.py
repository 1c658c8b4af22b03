"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def find_neighbours(edges):
    """Map each node in (node, group) edges to all nodes that share a group with it."""
    nodes_by_group = defaultdict(set)
    for node, group in edges:
        nodes_by_group[group].add(node)
    neighbours = defaultdict(set)
    for node, group in edges:
        neighbours[node] |= nodes_by_group[group]
    return neighbours


def find_components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = find_neighbours(edges)
    components = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def compute_min_cut(edges, balances):
    """Return the minimum cut capacity by enumerating all subsets of senders.

    Each cut is the spare capacity of a subset's neighbours plus the supply of all other senders.
    """
    neighbours = find_neighbours(edges)
    senders = {node for node in neighbours if balances[node] > 0}

    def compute_cut_capacity(subset):
        reachable = set().union(*(neighbours[node] for node in subset))
        spare_capacity = sum(max(-balances[node], 0) for node in reachable)
        return spare_capacity + sum(balances[node] for node in senders - set(subset))

    sizes = range(len(senders) + 1)
    return min(
        compute_cut_capacity(subset)
        for size in sizes
        for subset in combinations(senders, size)
    )


def max_flow_by_priority(edges, balances):
    """Return each sender's marginal contribution to the max flow, in ascending balance order."""
    active_balances = {node: min(balance, 0) for node, balance in balances.items()}
    flows = {}
    for balance, node in sorted((b, n) for n, b in balances.items() if b > 0):
        active_balances[node] = balance
        flows[node] = compute_min_cut(edges, active_balances) - sum(flows.values())
    return {node: amount for node, amount in flows.items() if amount}


def validate_and_sum_transfers(transfers, edges, balances):
    """Assert that (sender, receiver, amount) transfers are feasible and return their total."""
    neighbours = find_neighbours(edges)
    flow_by_node = Counter()
    assert len({(sender, receiver) for sender, receiver, _ in transfers}) == len(
        transfers
    )
    for sender, receiver, amount in transfers:
        assert amount > 0 and receiver in neighbours[sender]
        assert balances[sender] > 0 > balances[receiver]
        flow_by_node.update({sender: amount, receiver: amount})
    assert all(amount <= abs(balances[node]) for node, amount in flow_by_node.items())
    return sum(amount for _, _, amount in transfers)


def fit_ridge_effects(observations, penalty):
    """Fit a dense ridge regression on (subject, context, value) rows and return subject effects."""
    subjects = sorted({subject for subject, _, _ in observations})
    contexts = sorted({context for _, context, _ in observations})
    design = np.zeros((len(observations), len(subjects) + len(contexts)))
    for row, (subject, context, _) in enumerate(observations):
        design[
            row, [subjects.index(subject), len(subjects) + contexts.index(context)]
        ] = 1
    values = np.array([value for _, _, value in observations])
    normal_matrix = design.T @ design + penalty * np.eye(design.shape[1])
    return dict(zip(subjects, np.linalg.solve(normal_matrix, design.T @ values)))


def is_near_quantile(estimate, values, quantile, rank_error):
    """Return whether an estimate is within `rank_error` of the exact quantile by rank."""
    sorted_values = sorted(values)
    last_index = len(values) - 1
    lower_index = int(
        np.clip(np.floor((quantile - rank_error) * len(values)) - 1, 0, last_index)
    )
    upper_index = int(
        np.clip(np.ceil((quantile + rank_error) * len(values)), 0, last_index)
    )
    return (
        sorted_values[lower_index] - 1e-9
        <= estimate
        <= sorted_values[upper_index] + 1e-9
    )
