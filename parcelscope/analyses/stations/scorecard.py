"""Station scorecards: delivery success, route length and capacity utilization.

Routes, packages and attempts have different grains. Each is aggregated separately before joining,
since join fan-out would otherwise weight each route by its package count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.numbers import (
    coalesce_zero,
    pct,
    round_float,
    rounded_pct,
    rounded_ratio,
    to_wide_decimal,
)
from parcelscope.network import Network
from parcelscope.operators.aggregates import sum_by
from parcelscope.plans.counts import (
    SUCCESS_COUNTS,
    VOLUME_COUNTS,
    WORKLOAD_COUNTS,
    get_all_route_counts,
    get_route_counts,
)
from parcelscope.plans.volume import get_daily_volume


def route_averages(network: Network) -> DataFrame:
    """Return the mean stops and mean overrun per `station_id`, including empty routes.

    The overrun is the mean of per-route percentages, not a ratio of total minutes.
    """
    return network.routes.groupBy("station_id").agg(
        rounded_ratio(F.sum("planned_stops"), F.count("*"), 0).alias(
            "avg_stops_per_route"
        ),
        round_float(F.avg(rules.overrun_pct()), 1).alias("avg_route_overrun_pct"),
    )


def station_success(network: Network) -> DataFrame:
    """Return the first-attempt count and success rate per `station_id` with first attempts."""
    totals = sum_by(
        get_route_counts(network, SUCCESS_COUNTS), ["station_id"], SUCCESS_COUNTS
    )
    return totals.withColumn("first_attempt_success_pct", rules.success_pct())


def station_load(network: Network, hot_pct: float = rules.HOT_PCT) -> DataFrame:
    """Return mean and peak daily volume per known station, excluding days with no volume."""
    daily_volume = get_daily_volume(network)
    totals = daily_volume.groupBy("station_id").agg(
        F.sum("packages").alias("total"),
        F.count("*").alias("days"),
        F.max("packages").alias("peak"),
    )
    total_capacity = to_wide_decimal("daily_capacity") * F.col("days")
    is_high_utilization = F.when(
        total_capacity != 0,
        (total_capacity > 0) & rules.is_hot("total", total_capacity, hot_pct),
    )
    return totals.join(network.stations, "station_id").withColumns(
        {
            "avg_daily_pkgs": rounded_ratio("total", "days", 0),
            "avg_utilization_pct": rounded_pct("total", total_capacity, 1),
            "peak_utilization_pct": rounded_pct("peak", "daily_capacity", 1),
            "running_hot": is_high_utilization,
        }
    )


def station_scorecard(network: Network) -> DataFrame:
    """Return volume, first-attempt success, stops per route and overrun per station.

    Rows are sorted by success rate, lowest first. `packages` counts first attempts, so duplicate
    scans inflate it and stations with no first attempts are omitted.
    """
    stations = station_success(network).join(route_averages(network), "station_id")
    return (
        stations.join(network.stations, "station_id")
        .select(
            "station_code",
            "city",
            "zone_type",
            F.col("first_attempts").alias("packages"),
            "first_attempt_success_pct",
            "avg_stops_per_route",
            "avg_route_overrun_pct",
        )
        .orderBy("first_attempt_success_pct", "station_code")
    )


def capacity_utilization(network: Network) -> DataFrame:
    """Return each station's average and peak capacity utilization, highest average first."""
    metric_cols = [
        "daily_capacity",
        "avg_daily_pkgs",
        "avg_utilization_pct",
        "peak_utilization_pct",
    ]
    stations = station_load(network).select("station_code", *metric_cols)
    return stations.orderBy(F.desc("avg_utilization_pct"), "station_code")


def station_overview(network: Network, hot_pct: float = rules.HOT_PCT) -> DataFrame:
    """Return success rate, overrun, utilization and a high-utilization flag per station.

    Idle stations are included.
    """
    utilization = station_load(network, hot_pct).select(
        "station_id", "avg_utilization_pct", "running_hot"
    )
    stations = network.stations
    for metrics_df in (station_success(network), route_averages(network), utilization):
        stations = stations.join(metrics_df, "station_id", "left")
    return stations.select(
        "station_code",
        "first_attempt_success_pct",
        "avg_route_overrun_pct",
        "avg_utilization_pct",
        "running_hot",
    )


def station_totals(network: Network) -> DataFrame:
    """Return route, package and attempt counts and first-attempt success per station.

    Idle stations are included.
    """
    count_cols = ["routes", "packages", "first_attempts", "second_attempts"]
    routes = get_all_route_counts(network, VOLUME_COUNTS + WORKLOAD_COUNTS).withColumn(
        "routes", F.lit(1)
    )
    totals = sum_by(routes, ["station_id"], [*count_cols, "delivered"])
    return network.stations.join(totals, "station_id", "left").select(
        "station_id",
        "station_code",
        "daily_capacity",
        *(coalesce_zero(name).alias(name) for name in count_cols),
        rules.success_pct().alias("first_attempt_success_pct"),
    )


def station_daily_kpis(network: Network) -> DataFrame:
    """Return unrounded dashboard KPIs, with one row per station and route date.

    Attempts are attributed to their package's route date, regardless of when they occurred.
    """
    routes = get_all_route_counts(network, VOLUME_COUNTS + WORKLOAD_COUNTS).filter(
        F.isnotnull("route_date")
    )
    daily_totals = routes.groupBy("station_id", "route_date").agg(
        F.count("*").alias("routes"),
        F.count_distinct("driver_id").alias("drivers"),
        F.sum("planned_duration_min").alias("planned_min"),
        F.sum("actual_duration_min").alias("actual_min"),
        *(F.sum(name).alias(name) for name in VOLUME_COUNTS + WORKLOAD_COUNTS),
    )
    return daily_totals.join(network.stations, "station_id").select(
        "station_code",
        "route_date",
        "routes",
        "drivers",
        "planned_min",
        "actual_min",
        "packages",
        "first_attempts",
        "second_attempts",
        pct("delivered", "first_attempts").alias("success_pct"),
        pct("packages", "daily_capacity").alias("utilization_pct"),
    )
