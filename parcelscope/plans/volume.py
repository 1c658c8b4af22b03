"""Daily and weekly package volume per station.

The series are sparse: a day or week without packages has no row, and undated routes are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.dates import year_week
from parcelscope.functions.numbers import rounded_pct, to_wide_decimal
from parcelscope.functions.rules import RECENT_DAYS
from parcelscope.network import Network
from parcelscope.operators.aggregates import global_aggregate, sum_by
from parcelscope.operators.series import with_period_growth, compute_recent_mean
from parcelscope.plans.counts import VOLUME_COUNTS, get_route_counts


def get_latest_route_date(network: Network) -> Column:
    """Return the latest `route_date`, which is the last day that the tables cover."""
    return global_aggregate(network.routes, F.max("route_date"))


def get_daily_volume(network: Network) -> DataFrame:
    """Return `packages` per `station_id` and `route_date`, including unknown stations."""
    dated_routes = get_route_counts(network, VOLUME_COUNTS).filter(
        F.isnotnull("route_date")
    )
    return sum_by(dated_routes, ["station_id", "route_date"], VOLUME_COUNTS)


def get_station_daily_volume(network: Network) -> DataFrame:
    """Return the daily volume of existing stations, with the station's columns."""
    return get_daily_volume(network).join(network.stations, "station_id")


def get_station_weekly_volume(network: Network) -> DataFrame:
    """Return `packages` per `station_id` and `year_week`, with `previous` volume and `growth`."""
    week = year_week("route_date").alias("year_week")
    weekly = sum_by(get_daily_volume(network), ["station_id", week], VOLUME_COUNTS)
    return with_period_growth(weekly, ["station_id"], "year_week", "packages")


def get_current_volume(network: Network, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Return existing stations that have any volume, with the `recent_mean` of their latest days."""
    daily = get_daily_volume(network)
    recent = compute_recent_mean(
        daily, ["station_id"], "route_date", "packages", recent_days
    )
    return recent.join(network.stations, "station_id")


def get_volume_trend(network: Network, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Return `get_current_volume` plus mean weekly `growth`, which is null given only one week."""
    growth = (
        get_station_weekly_volume(network)
        .groupBy("station_id")
        .agg(F.avg("growth").alias("growth"))
    )
    return get_current_volume(network, recent_days).join(growth, "station_id")


def recent_capacity() -> Column:
    """Return total capacity over the days in `recent_total`, for `get_current_volume` rows."""
    return to_wide_decimal("daily_capacity") * F.col("recent_periods")


def current_utilization_pct() -> Column:
    """Return recent volume as a percentage of capacity (one decimal), for `get_current_volume` rows."""
    return rounded_pct("recent_total", recent_capacity(), 1)
