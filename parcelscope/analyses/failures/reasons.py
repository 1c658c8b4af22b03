"""First-attempt failures by reason. Each distinct value, including null, is a separate reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.numbers import rounded_pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import with_share_of_total, sum_by
from parcelscope.operators.ordering import with_running_totals
from parcelscope.plans.attempts import count_attempts_by_package
from parcelscope.plans.counts import (
    FAILURE_COUNTS,
    count_attempts_by_kind,
    get_attempt_conditions,
    get_station_counts,
    roll_up_to_routes,
    roll_up_to_stations,
)

# Maps each output column of `failures_by_zone` to its source count column.
ZONE_FAILURE_COLUMNS = {
    "total_failures": "failures",
    "not_home": "customer_not_home",
    "access_problem": "access_problem",
    "address_issue": "address_issue",
    "out_of_time": "out_of_time",
    "damaged": "package_damaged",
}


def failure_reasons(network: Network) -> DataFrame:
    """Count failed first attempts per reason with their share of the total, most frequent first."""
    shares_df = with_share_of_total(
        _failures_by_reason(network), "failures", "pct_of_failures"
    )
    return shares_df.orderBy(F.desc("failures"), "failure_reason")


def failure_pareto(network: Network) -> DataFrame:
    """Compute the cumulative share of failures by reason, most frequent first.

    Reasons can be free text, so their cardinality may approach the number of failures.
    """
    sort_order = [F.desc("failures"), F.asc("failure_reason")]
    running_totals_df = with_running_totals(
        _failures_by_reason(network), [], sort_order, {"so_far": "failures"}
    )
    cumulative_pct = rounded_pct("so_far", "so_far_total", 1).alias("cumulative_pct")
    return running_totals_df.select(
        "failure_reason", "failures", cumulative_pct
    ).orderBy(*sort_order)


def failures_by_zone(network: Network) -> DataFrame:
    """Count failed first attempts by zone type and reason. Unlisted reasons only add to totals."""
    count_cols = list(ZONE_FAILURE_COLUMNS.values())
    zones_df = sum_by(
        get_station_counts(network, count_cols), ["zone_type"], count_cols
    )
    return zones_df.toDF("zone_type", *ZONE_FAILURE_COLUMNS).orderBy(
        F.desc("total_failures"), "zone_type"
    )


def reason_zone_share(network: Network) -> DataFrame:
    """Compute each zone type's share of the failures for each reason."""
    conditions = {"failures": F.lit(True)}
    group_cols = ["failure_reason"]
    packages_df = count_attempts_by_package(
        network, rules.is_failed_first_attempt(), conditions, group_cols
    )
    routes_df = roll_up_to_routes(packages_df, network, conditions, group_cols)
    zones_df = sum_by(
        roll_up_to_stations(routes_df, network, conditions, group_cols),
        [*group_cols, "zone_type"],
        conditions,
    )
    return with_share_of_total(zones_df, "failures", "pct_of_reason", within=group_cols)


def failures_by_service_type(network: Network) -> DataFrame:
    """Compute the first-attempt failure rate per service type."""
    packages_df = count_attempts_by_package(
        network, rules.is_first_attempt(), get_attempt_conditions(FAILURE_COUNTS)
    )
    return sum_by(packages_df, ["service_type"], FAILURE_COUNTS).select(
        "service_type",
        "first_attempts",
        rounded_pct("failures", "first_attempts", 2).alias("failure_rate_pct"),
    )


def _failures_by_reason(network: Network) -> DataFrame:
    failures_df = count_attempts_by_kind(network).filter(
        rules.is_failed_first_attempt()
    )
    return failures_df.groupBy("failure_reason").agg(F.sum("n").alias("failures"))
