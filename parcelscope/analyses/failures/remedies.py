"""Failure mitigation analyses: countermeasure budgets, delivery windows and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.analyses.failures.timing import failures_by_hour
from parcelscope.functions import rules
from parcelscope.functions.numbers import pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import sum_by
from parcelscope.operators.ordering import top_k_per_group
from parcelscope.plans.attempts import count_attempts_by_package
from parcelscope.plans.counts import (
    FAILURE_COUNTS,
    get_attempt_conditions,
    get_route_outcomes,
    roll_up_to_routes,
    roll_up_to_stations,
)

# Maps each failure reason to the countermeasure that addresses it.
REMEDY_BY_FAILURE_REASON = {
    "customer_not_home": "lockers_and_windows",
    "access_problem": "building_access",
    "address_issue": "address_validation",
    "package_damaged": "handling",
    "out_of_time": "route_planning",
}


def countermeasure_budget(
    network: Network, unit_cost: float = rules.REATTEMPT_COST_EUR
) -> DataFrame:
    """Allocate each station's retry cost to the countermeasures that would have avoided it.

    The allocated cost is an upper bound on the savings. A package's second attempts are split
    evenly across its failed first attempts, so a catch-all package does not attribute them all to
    one cause. Retries with no failed first attempt or an unmapped reason are 'unexplained'. A
    station's rows sum to its second attempts in `reattempt_cost`. Values are not rounded.
    """
    attempt_filter = rules.is_failed_first_attempt() | rules.is_second_attempt()
    conditions = get_attempt_conditions(
        ["second_attempts", "failures", *REMEDY_BY_FAILURE_REASON]
    )
    retries = F.col("second_attempts")
    failures = F.greatest("failures", F.lit(1))
    failures_by_remedy = {
        remedy: F.col(reason) for reason, remedy in REMEDY_BY_FAILURE_REASON.items()
    }
    failures_by_remedy["unexplained"] = failures - sum(failures_by_remedy.values())
    retries_by_remedy = {
        remedy: retries * (count / failures)
        for remedy, count in failures_by_remedy.items()
    }
    packages = (
        count_attempts_by_package(network, attempt_filter, conditions)
        .filter(retries > 0)
        .withColumns(retries_by_remedy)
    )

    measures = ["second_attempts", *failures_by_remedy]
    stations = roll_up_to_stations(
        roll_up_to_routes(packages, network, measures), network, measures
    )
    budget = stations.unpivot(
        ["station_code", retries], list(failures_by_remedy), "countermeasure", "retries"
    )
    return budget.filter(F.col("retries") > 0).select(
        "station_code",
        "countermeasure",
        "retries",
        (F.col("retries") * unit_cost).alias("avoidable_cost_eur"),
        pct("retries", retries).alias("pct_of_station"),
    )


def best_delivery_windows(
    network: Network, hours: int = 3, min_attempts: int = 100
) -> DataFrame:
    """Return the delivery window with the lowest failure rate per zone type and day type.

    A window spans `hours` consecutive hours. It must have first attempts in every hour and at
    least `min_attempts` in total. `gain_points` is the full-day failure rate minus the window's,
    in percentage points. Ties are broken by earliest start hour.
    """
    group_cols = ["zone_type", "day_type"]
    day_window = Window.partitionBy(*group_cols)
    sliding_window = day_window.orderBy("hour_of_day").rangeBetween(0, hours - 1)
    attempts = F.sum("first_attempts")
    failures = F.sum("failures")
    failure_rate = pct(failures.over(sliding_window), attempts.over(sliding_window))
    delivery_windows = failures_by_hour(network).select(
        *group_cols,
        F.col("hour_of_day").alias("start_hour"),
        (F.col("hour_of_day") + F.count("*").over(sliding_window)).alias("end_hour"),
        attempts.over(sliding_window).alias("first_attempts"),
        failure_rate.alias("failure_rate_pct"),
        (
            pct(failures.over(day_window), attempts.over(day_window)) - failure_rate
        ).alias("gain_points"),
    )
    is_contiguous = F.col("end_hour") - F.col("start_hour") == hours
    candidates = delivery_windows.filter(
        is_contiguous & (F.col("first_attempts") >= min_attempts)
    )
    sort_order = [F.asc("failure_rate_pct"), F.asc("start_hour")]
    return top_k_per_group(candidates, group_cols, sort_order, 1).drop("place")


def unusual_failure_days(
    network: Network,
    baseline_days: int = 28,
    min_baseline: int = 200,
    min_score: float = 3.0,
) -> DataFrame:
    """Return the route dates on which a station's failure rate is significantly above baseline.

    A fixed threshold gives false positives for small stations and false negatives for large ones.
    Instead, each day is compared with the preceding `baseline_days`, which must contain at least
    `min_baseline` first attempts. `score` is the z-score of the difference after an arcsine
    transform, which stays reliable at low failure counts. Each package is counted once, even if
    its first attempt has duplicate scans.
    """
    dated_routes = get_route_outcomes(network).filter(F.isnotnull("route_date"))
    station_window = Window.partitionBy("station_id").orderBy(F.unix_date("route_date"))
    baseline_window = station_window.rangeBetween(-baseline_days, -1)
    daily_counts = sum_by(
        dated_routes, ["station_id", "route_date"], FAILURE_COUNTS
    ).withColumns(
        {f"usual_{name}": F.sum(name).over(baseline_window) for name in FAILURE_COUNTS}
    )
    rate = pct("failures", "first_attempts")
    baseline_rate = pct("usual_failures", "usual_first_attempts")
    effect_size = 2 * (F.asin(F.sqrt(rate / 100)) - F.asin(F.sqrt(baseline_rate / 100)))
    z_score = effect_size / F.sqrt(
        1 / F.col("first_attempts") + 1 / F.col("usual_first_attempts")
    )
    anomalies = daily_counts.filter(
        (F.col("usual_first_attempts") >= min_baseline) & (z_score >= min_score)
    )
    return anomalies.join(network.stations, "station_id").select(
        "station_code",
        "route_date",
        *FAILURE_COUNTS,
        rate.alias("failure_rate_pct"),
        baseline_rate.alias("usual_rate_pct"),
        z_score.alias("score"),
    )
