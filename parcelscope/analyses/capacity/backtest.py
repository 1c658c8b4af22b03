"""Backtest of the capacity forecast against historical volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.dates import year_week
from parcelscope.functions.numbers import periods_until
from parcelscope.functions.rules import RECENT_DAYS
from parcelscope.network import Network
from parcelscope.operators.series import with_period_growth
from parcelscope.plans.volume import get_station_daily_volume


def runway_backtest(network: Network, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Backtest `capacity_runway` at the end of each week, excluding each station's first week.

    Each prediction uses only volume up to its `as_of_date`. `full_date` is the first day on or
    after that date when current volume reached capacity, and `error_weeks` is positive when the
    prediction overestimated the time remaining. For stations that have not reached capacity,
    `observed_weeks` gives the length of the observation period.
    """
    station_window = Window.partitionBy("station_id")
    recent_window = station_window.orderBy("route_date").rowsBetween(1 - recent_days, 0)
    daily_df = get_station_daily_volume(network).withColumn(
        "current", F.avg("packages").over(recent_window)
    )
    at_capacity_date = F.when(
        F.col("current") >= F.col("daily_capacity"), F.col("route_date")
    )
    lookahead_window = station_window.orderBy(F.desc("route_date"))
    daily_df = daily_df.withColumns(
        {
            "full_date": F.min(at_capacity_date).over(lookahead_window),
            "last_date": F.max("route_date").over(lookahead_window),
        }
    )
    snapshot_cols = (
        "route_date",
        "station_code",
        "daily_capacity",
        "current",
        "full_date",
        "last_date",
    )
    weekly_df = daily_df.groupBy(
        "station_id", year_week("route_date").alias("year_week")
    ).agg(
        F.sum("packages").alias("packages"),
        F.max(F.struct(*snapshot_cols)).alias("end"),
    )
    weekly_df = with_period_growth(
        weekly_df.select("*", "end.*"), ["station_id"], "year_week", "packages"
    )
    trends_df = weekly_df.withColumn(
        "growth", F.avg("growth").over(station_window.orderBy("year_week"))
    )
    predicted_weeks = periods_until(
        F.col("current"), F.col("daily_capacity"), F.col("growth")
    )
    return trends_df.filter(F.isnotnull("previous")).select(
        "station_code",
        F.col("route_date").alias("as_of_date"),
        predicted_weeks.alias("predicted_weeks"),
        "full_date",
        _weeks_from_route_date("full_date").alias("actual_weeks"),
        _weeks_from_route_date("last_date").alias("observed_weeks"),
        (predicted_weeks - _weeks_from_route_date("full_date")).alias("error_weeks"),
    )


def _weeks_from_route_date(date_col: str) -> Column:
    return F.floor(F.datediff(date_col, "route_date") / 7)
