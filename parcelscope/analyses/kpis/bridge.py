"""Rate/mix decomposition of week-over-week changes in the network's success rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.dates import year_week
from parcelscope.functions.numbers import pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import sum_by
from parcelscope.plans.counts import (
    SUCCESS_COUNTS,
    get_route_counts,
    roll_up_to_stations,
)
from parcelscope.workspace import materialize


def weekly_success_bridge(network: Network) -> DataFrame:
    """Attribute each week's change in first-attempt success to stations, in percentage points.

    `rate_points` is the effect of a change in the station's own success rate. `mix_points` is the
    effect of volume shifting to or from a station that was above or below the network rate. Summed
    over a week's stations, they equal the network's change. A station missing from one of the two
    weeks is assumed to have the same rate in both. Weeks without attempts are skipped.
    """
    dated_routes = get_route_counts(network, SUCCESS_COUNTS).filter(
        F.isnotnull("route_date")
    )
    routes_with_week = dated_routes.withColumn("week", year_week("route_date"))
    stations = roll_up_to_stations(routes_with_week, network, SUCCESS_COUNTS, ["week"])
    station_weeks = materialize(
        stations.select("week", "station_code", *SUCCESS_COUNTS)
    )

    # One row per calendar week is small enough for an unpartitioned window and a broadcast join.
    week_window = Window.orderBy("week")
    weekly_totals = sum_by(station_weeks, ["week"], SUCCESS_COUNTS).select(
        F.col("week").alias("year_week"),
        F.lag("week").over(week_window).alias("previous_week"),
        F.col("first_attempts").alias("total"),
        F.lag("first_attempts").over(week_window).alias("previous_total"),
        F.lag(pct("delivered", "first_attempts"))
        .over(week_window)
        .alias("network_rate"),
    )
    week_lookup = weekly_totals.dropna().withColumn(
        "week", F.explode(F.array("year_week", "previous_week"))
    )
    is_current = F.col("week") == F.col("year_week")
    agg_exprs = (
        F.sum(F.when(in_period, F.col(name)).otherwise(0)).alias(prefix + name)
        for prefix, in_period in (("", is_current), ("previous_", ~is_current))
        for name in SUCCESS_COUNTS
    )
    grouped = station_weeks.join(F.broadcast(week_lookup), "week").groupBy(
        "station_code", *weekly_totals.columns
    )

    raw_rate = pct("delivered", "first_attempts")
    raw_previous_rate = pct("previous_delivered", "previous_first_attempts")
    rate = F.coalesce(raw_rate, raw_previous_rate)
    previous_rate = F.coalesce(raw_previous_rate, raw_rate)
    share = F.col("first_attempts") / F.col("total")
    previous_share = F.col("previous_first_attempts") / F.col("previous_total")
    return grouped.agg(*agg_exprs).select(
        "year_week",
        "station_code",
        "first_attempts",
        F.col("previous_first_attempts").alias("previous_attempts"),
        (share * (rate - previous_rate)).alias("rate_points"),
        ((share - previous_share) * (previous_rate - F.col("network_rate"))).alias(
            "mix_points"
        ),
    )
