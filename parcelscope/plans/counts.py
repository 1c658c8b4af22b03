"""Additive counts per package, route or station, on which most reports are built.

An analysis requests counts by name and gets the cheapest plan for them: only the relevant attempts
are read, if any. A job that runs several analyses calls `precompute_counts` first, so that they all
share one join of the two large tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import day_of
from parcelscope.functions.numbers import coalesce_zero
from parcelscope.network import Network
from parcelscope.operators.aggregates import sum_by
from parcelscope.operators.joins import hint_merge_unless_small
from parcelscope.plans.attempts import (
    aggregate_by_package,
    delivered_date,
    get_first_attempt_outcomes,
    join_packages,
)
from parcelscope.schema import FAILURE_REASONS
from parcelscope.workspace import map_concurrently, materialize

# Attempt-level counts, including duplicate scans: name -> row predicate.
_ATTEMPT_COUNTS: dict[str, Callable[[], Column]] = {
    "attempts": lambda: F.lit(True),
    "deliveries": rules.is_delivered,
    "first_attempts": rules.is_first_attempt,
    "delivered": lambda: rules.is_first_attempt() & rules.is_delivered(),
    "failures": rules.is_failed_first_attempt,
    "second_attempts": rules.is_second_attempt,
    **{
        reason: partial(rules.is_first_failure_for, reason)
        for reason in FAILURE_REASONS
    },
}
# Package-level counts: name -> (attempt count it depends on, package predicate).
_OUTCOME_COUNTS: dict[str, tuple[str, Callable[[], Column]]] = {
    "attempted": ("attempts", lambda: F.col("attempts") > 0),
    "delivered_packages": ("deliveries", lambda: F.col("deliveries") > 0),
    "on_time": ("deliveries", rules.is_on_time),
}

VOLUME_COUNTS = ("packages",)
SUCCESS_COUNTS = ("first_attempts", "delivered")
FAILURE_COUNTS = ("first_attempts", "failures")
WORKLOAD_COUNTS = (*SUCCESS_COUNTS, "second_attempts")


def get_attempt_conditions(names: Iterable[str]) -> dict[str, Column]:
    """Return the attempt filter condition for each of the named counts."""
    return {name: _ATTEMPT_COUNTS[name]() for name in names}


def precompute_counts(
    network: Network, names: Iterable[str], with_kinds: bool = False
) -> Network:
    """Return a copy of the network with the named counts materialized per route for reuse.

    If `with_kinds` is set, a small summary of `count_attempts_by_kind` is materialized too.
    """
    names = sorted(set(names))
    summaries = [sum_by(get_package_counts(network, names), ["route_id"], names)]
    if with_kinds:
        kind_counts = count_attempts_by_kind(network)
        summaries.append(sum_by(kind_counts, kind_counts.drop("n").columns, ["n"]))
    materialized = map_concurrently(summaries[0].sparkSession, materialize, summaries)
    return Network(network.__getitem__, *materialized)


def count_attempts_by_kind(network: Network) -> DataFrame:
    """Return attempt number, status, reason and `day_number` rows, weighted by attempt count `n`."""
    if network.attempt_summary is not None:
        return network.attempt_summary
    day_number = F.dayofweek(day_of("attempt_time")).alias("day_number")
    dimensions = ("attempt_number", "status", "failure_reason", day_number)
    return network.attempts.select(*dimensions, F.lit(1).alias("n"))


def get_package_counts(network: Network, names: Sequence[str]) -> DataFrame:
    """Return `route_id` and the named partial counts, which sum to totals over existing packages."""
    summary = network.route_summary
    if summary is not None and set(names) <= set(summary.columns):
        has_counts = reduce(or_, (F.col(name) > 0 for name in names))
        return summary.filter(has_counts).select("route_id", *names)

    outcomes = {
        name: _OUTCOME_COUNTS[name] for name in names if name in _OUTCOME_COUNTS
    }
    attempt_names = [name for name in names if name not in (*VOLUME_COUNTS, *outcomes)]
    conditions = get_attempt_conditions(
        [*attempt_names, *(source for source, _ in outcomes.values())]
    )
    packages = network.packages
    if conditions:
        attempt_filter = reduce(or_, conditions.values())
        count_exprs = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        per_package = aggregate_by_package(
            network, *count_exprs, delivered_date(), where=attempt_filter
        )
        packages = join_packages(
            per_package, network, "left" if "packages" in names else "inner"
        )
    derived = {
        "packages": F.lit(1),
        **{name: predicate() for name, (_, predicate) in outcomes.items()},
    }
    count_cols = (
        coalesce_zero(derived.get(name, F.col(name)).cast("long")).alias(name)
        for name in names
    )
    return packages.select("route_id", *count_cols)


def get_network_counts(network: Network, names: Sequence[str]) -> DataFrame:
    """Return one row with the named counts summed over all existing packages."""
    return get_package_counts(network, names).agg(
        *(coalesce_zero(F.sum(n)).alias(n) for n in names)
    )


def get_route_counts(network: Network, names: Sequence[str]) -> DataFrame:
    """Return existing routes that have a nonzero count, with their columns and counts."""
    return roll_up_to_routes(get_package_counts(network, names), network, names)


def get_route_outcomes(network: Network) -> DataFrame:
    """Return `FAILURE_COUNTS` per route, deduplicated to each package's earliest upload.

    Use instead of `get_route_counts` for statistics that treat first attempts as independent trials.
    """
    packages = join_packages(get_first_attempt_outcomes(network), network)
    trial_cols = {"first_attempts": F.lit(1), "failures": F.col("failed").cast("long")}
    return roll_up_to_routes(packages.withColumns(trial_cols), network, FAILURE_COUNTS)


def get_all_route_counts(network: Network, names: Sequence[str]) -> DataFrame:
    """Return every route with its columns and counts, filling missing counts with zero."""
    per_route = sum_by(get_package_counts(network, names), ["route_id"], names)
    routes = hint_merge_unless_small(network.routes).join(per_route, "route_id", "left")
    return routes.withColumns({name: coalesce_zero(name) for name in names})


def get_station_counts(network: Network, names: Sequence[str]) -> DataFrame:
    """Return existing stations that have a nonzero count, with their columns and counts."""
    return roll_up_to_stations(get_route_counts(network, names), network, names)


def roll_up_to_routes(
    df: DataFrame, network: Network, names: Iterable[str], split: Sequence[str] = ()
) -> DataFrame:
    """Sum the named counts by `route_id` and `split`, then join the routes table."""
    per_route = sum_by(df, ["route_id", *split], names)
    return per_route.join(hint_merge_unless_small(network.routes), "route_id")


def roll_up_to_stations(
    df: DataFrame, network: Network, names: Iterable[str], split: Sequence[str] = ()
) -> DataFrame:
    """Sum the named counts by `station_id` and `split`, then join the stations table."""
    return sum_by(df, ["station_id", *split], names).join(
        network.stations, "station_id"
    )
