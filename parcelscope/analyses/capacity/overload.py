"""Failure rates, streaks and backlog for overloaded stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.numbers import pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import sum_by
from parcelscope.operators.series import with_clamped_running_sum, with_run_id
from parcelscope.plans.counts import FAILURE_COUNTS, VOLUME_COUNTS, get_all_route_counts
from parcelscope.plans.facts import with_hire_date
from parcelscope.plans.volume import get_station_daily_volume


def overload_effect(network: Network, hot_pct: float = rules.HOT_PCT) -> DataFrame:
    """Compute the first-attempt failure rate by daily station load band and driver tenure.

    If the rate varies more with load than with tenure, the failures are structural.
    """
    routes_df = get_all_route_counts(network, VOLUME_COUNTS + FAILURE_COUNTS).filter(
        F.isnotnull("route_date")
    )
    driver_group = F.when(rules.is_rookie(), "rookie").when(
        ~rules.is_rookie(), "seasoned"
    )
    routes_df = with_hire_date(routes_df, network).withColumns(
        {
            "driver_group": driver_group.otherwise("unknown"),
            "routes": (F.col("first_attempts") > 0).cast("long"),
        }
    )
    count_cols = ["routes", *FAILURE_COUNTS]
    daily_counts_df = sum_by(
        routes_df,
        ["station_id", "route_date", "driver_group"],
        ["packages", *count_cols],
    )
    daily_volume = F.sum("packages").over(
        Window.partitionBy("station_id", "route_date")
    )
    daily_counts_df = daily_counts_df.join(network.stations, "station_id").withColumn(
        "volume", daily_volume
    )
    load_band = rules.load_band("volume", "daily_capacity", hot_pct).alias("load_band")
    summary_df = sum_by(
        daily_counts_df, [load_band, "driver_group"], count_cols
    ).filter(F.col("first_attempts") > 0)
    return summary_df.withColumn(
        "failure_rate_pct", pct("failures", "first_attempts")
    ).drop("failures")


def overload_streaks(network: Network, hot_pct: float = rules.HOT_PCT) -> DataFrame:
    """Find streaks of consecutive hot days per station. Idle days neither end nor extend one."""
    is_hot = rules.is_hot("packages", "daily_capacity", hot_pct)
    daily_df = with_run_id(
        get_station_daily_volume(network), ["station_id"], "route_date", starts=~is_hot
    )
    daily_df = daily_df.withColumn(
        "last_day", F.max("route_date").over(Window.partitionBy("station_id"))
    )
    streaks = daily_df.filter(is_hot).groupBy("station_id", "station_code", "run")
    return streaks.agg(
        F.min("route_date").alias("start_date"),
        F.max("route_date").alias("end_date"),
        F.count("*").alias("operating_days"),
        F.max("packages").alias("peak_packages"),
        F.bool_or(F.col("route_date") == F.col("last_day")).alias("ongoing"),
    ).drop("station_id", "run")


def station_backlog(network: Network) -> DataFrame:
    """Compute the backlog after each operating day, assuming throughput is capped at capacity."""
    capacity = rules.usable_capacity()
    excess = (F.col("packages") - capacity).cast("decimal(20, 0)")
    daily_df = with_clamped_running_sum(
        get_station_daily_volume(network),
        ["station_id"],
        "route_date",
        excess,
        "backlog",
    )
    backlog = F.col("backlog").cast("long")
    return daily_df.select(
        "station_code",
        "route_date",
        "packages",
        backlog.alias("backlog"),
        F.try_divide(backlog, capacity).alias("backlog_days"),
    )
