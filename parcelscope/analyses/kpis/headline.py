"""Headline KPIs: first-attempt success, on-time delivery, weekly volume and undelivered rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import year_week
from parcelscope.functions.numbers import coalesce_zero, rounded_pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import (
    count_by_conditions,
    compute_rates_by,
    sum_by,
)
from parcelscope.plans.attempts import aggregate_by_package
from parcelscope.plans.counts import (
    VOLUME_COUNTS,
    count_attempts_by_kind,
    get_network_counts,
    get_route_counts,
)


def first_attempt_success(network: Network) -> DataFrame:
    """Return the first-attempt count, including duplicate scans, and the percentage delivered."""
    first_attempts = count_attempts_by_kind(network).filter(rules.is_first_attempt())
    rate_conditions = {"first_attempt_success_pct": rules.is_delivered()}
    return compute_rates_by(
        first_attempts, rate_conditions, total="first_attempts", weight=F.col("n")
    )


def on_time_delivery(network: Network) -> DataFrame:
    """Return the percentage of delivered packages first delivered by their promised date.

    Undelivered packages are excluded rather than counted as late. A delivered package with a null
    delivery date or promised date is not on time.
    """
    return get_network_counts(network, ["delivered_packages", "on_time"]).select(
        "delivered_packages",
        rounded_pct("on_time", "delivered_packages", 2).alias("on_time_pct"),
    )


def weekly_volume(network: Network) -> DataFrame:
    """Count packages per route week, oldest first. Undated routes are grouped under a null week."""
    week = year_week("route_date").alias("year_week")
    return sum_by(
        get_route_counts(network, VOLUME_COUNTS), [week], VOLUME_COUNTS
    ).orderBy("year_week")


def undelivered_rate(network: Network) -> DataFrame:
    """Return the count and percentage of attempted packages that were never delivered.

    Includes package ids that are missing from the packages table.
    """
    outcomes = aggregate_by_package(
        network, F.bool_or(rules.is_delivered()).alias("delivered")
    )
    totals = count_by_conditions(
        outcomes, {"attempted": F.lit(True), "undelivered": ~F.col("delivered")}
    )
    return totals.select(
        coalesce_zero("attempted").alias("total_packages"),
        "undelivered",
        rounded_pct("undelivered", "attempted", 2).alias("undelivered_pct"),
    )
