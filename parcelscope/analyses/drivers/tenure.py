"""First-attempt success rate by driver tenure as of the route date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.numbers import bucketize, pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import sum_by
from parcelscope.operators.joins import hint_merge_unless_small
from parcelscope.plans.counts import (
    FAILURE_COUNTS,
    SUCCESS_COUNTS,
    get_route_counts,
    get_route_outcomes,
)
from parcelscope.plans.facts import with_hire_date

TENURE_BOUNDS = (rules.ROOKIE_DAYS, rules.EXPERIENCED_DAYS)


def tenure_labels(bounds: tuple[int, int] = TENURE_BOUNDS) -> tuple[str, str, str]:
    """Return the labels of the three tenure buckets, prefixed so they sort by tenure."""
    rookie_days, experienced_days = bounds
    years, remainder_days = divmod(experienced_days, 365)
    duration_label = f"{experienced_days}d" if remainder_days else f"{years}y"
    return (
        f"1: rookie (<{rookie_days}d)",
        f"2: developing ({rookie_days}-{experienced_days}d)",
        f"3: experienced (>{duration_label})",
    )


def success_by_tenure(
    network: Network, bounds: tuple[int, int] = TENURE_BOUNDS
) -> DataFrame:
    """Compute the success rate per tenure bucket. A driver can appear in multiple buckets.

    Routes dated before the hire date count as rookie, and those with unknown tenure as experienced.
    """
    driver_days_df = sum_by(
        get_route_counts(network, SUCCESS_COUNTS),
        ["driver_id", "route_date"],
        SUCCESS_COUNTS,
    )
    tenure_bucket = bucketize(rules.tenure_days(), bounds, tenure_labels(bounds)).alias(
        "tenure_bucket"
    )
    drivers_df = hint_merge_unless_small(network.drivers)
    buckets_df = sum_by(
        driver_days_df.join(drivers_df, "driver_id"), [tenure_bucket], SUCCESS_COUNTS
    )
    success_pct = rules.success_pct().alias("success_pct")
    return buckets_df.select("tenure_bucket", "first_attempts", success_pct).orderBy(
        "tenure_bucket"
    )


def tenure_gap(network: Network, bounds: tuple[int, int] = TENURE_BOUNDS) -> DataFrame:
    """Compute experienced minus rookie success in percentage points; null if either is missing."""

    def get_bucket_success_pct(label: str) -> Column:
        return F.max(F.when(F.col("tenure_bucket") == label, F.col("success_pct")))

    rookie_pct, _, experienced_pct = map(get_bucket_success_pct, tenure_labels(bounds))
    return success_by_tenure(network, bounds).agg(
        rookie_pct.alias("rookie_pct"),
        experienced_pct.alias("experienced_pct"),
        F.round(experienced_pct - rookie_pct, 2).alias("gap_points"),
    )


def driver_learning_curve(network: Network, months: int = 12) -> DataFrame:
    """Compute the failure rate by month of tenure, to show how long onboarding should last.

    `tenure_month` is a zero-based 30-day period, capped at `months`; drivers at the cap are
    veterans. New drivers are often hired at the worst-performing stations, so `expected_pct` is
    the veteran failure rate at the same stations, and `excess_points` is the difference. Stations
    without veterans and routes with unknown or negative tenure are excluded. Each package is
    counted once, regardless of duplicate scans.
    """
    tenure_days = rules.tenure_days()
    routes_df = with_hire_date(get_route_outcomes(network), network).filter(
        tenure_days >= 0
    )
    tenure_month = F.least(F.floor(tenure_days / 30), F.lit(months)).alias(
        "tenure_month"
    )
    failure_rate = pct("failures", "first_attempts")
    veteran_rate = F.max(F.when(F.col("tenure_month") == months, failure_rate))
    station_months_df = sum_by(
        routes_df, ["station_id", tenure_month], FAILURE_COUNTS
    ).withColumn(
        "expected",
        F.col("first_attempts")
        * veteran_rate.over(Window.partitionBy("station_id"))
        / 100,
    )
    curve_df = sum_by(
        station_months_df.filter(F.isnotnull("expected")),
        ["tenure_month"],
        [*FAILURE_COUNTS, "expected"],
    )
    expected_rate = pct("expected", "first_attempts")
    return curve_df.select(
        "tenure_month",
        "first_attempts",
        failure_rate.alias("failure_rate_pct"),
        expected_rate.alias("expected_pct"),
        (failure_rate - expected_rate).alias("excess_points"),
    ).orderBy("tenure_month")
