"""First-attempt failure rates by day of week, day type and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import WEEKDAY_NAMES, day_type
from parcelscope.functions.numbers import pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import compute_rates_by, sum_by
from parcelscope.plans.attempts import count_attempts_by_package
from parcelscope.plans.counts import (
    FAILURE_COUNTS,
    count_attempts_by_kind,
    get_attempt_conditions,
    roll_up_to_routes,
    roll_up_to_stations,
)


def failures_by_weekday(
    network: Network, untimed_label: str | None = "Sun"
) -> DataFrame:
    """Return the failure rate per day of week, ordered Sunday to Saturday.

    Attempts with a null timestamp form a separate first row labelled `untimed_label`, so with the
    default label 'Sun' can appear twice.
    """
    rates = compute_rates_by(
        count_attempts_by_kind(network).filter(rules.is_first_attempt()),
        {"failure_rate_pct": rules.is_failed()},
        total="first_attempts",
        by=["day_number"],
        weight=F.col("n"),
    )
    weekday_name = F.get(F.lit(list(WEEKDAY_NAMES)), F.col("day_number") - 1)
    label = F.coalesce(weekday_name, F.lit(untimed_label)).alias("weekday")
    return rates.orderBy("day_number").select(
        label, "first_attempts", "failure_rate_pct"
    )


def failures_by_day_type(network: Network) -> DataFrame:
    """Return the overall and customer-not-home failure rates for weekdays and weekends."""
    return compute_rates_by(
        network.attempts.filter(rules.is_first_attempt() & rules.has_attempt_time()),
        {"failure_rate_pct": rules.is_failed(), "not_home_rate_pct": _is_not_home()},
        total="first_attempts",
        by=[day_type("attempt_time").alias("day_type")],
    )


def failures_by_hour(network: Network) -> DataFrame:
    """Return the failure rate per zone type, day type and hour, for choosing delivery windows."""
    conditions = {**get_attempt_conditions(FAILURE_COUNTS), "not_home": _is_not_home()}
    time_cols = ["day_type", "hour_of_day"]
    time_exprs = [
        day_type("attempt_time").alias("day_type"),
        F.hour("attempt_time").cast("long").alias("hour_of_day"),
    ]
    attempt_filter = rules.is_first_attempt() & rules.has_attempt_time()
    packages = count_attempts_by_package(
        network, attempt_filter, conditions, time_exprs
    )
    stations = roll_up_to_stations(
        roll_up_to_routes(packages, network, conditions, time_cols),
        network,
        conditions,
        time_cols,
    )
    zones = sum_by(stations, ["zone_type", *time_cols], conditions)
    return zones.withColumn("failure_rate_pct", pct("failures", "first_attempts"))


def _is_not_home() -> Column:
    return rules.is_first_failure_for("customer_not_home")
