"""On-time delivery performance per package, per day and per network level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import second_of_day
from parcelscope.functions.numbers import pct
from parcelscope.network import Network
from parcelscope.operators.aggregates import (
    explode_rollup_levels,
    approx_quantiles_by,
    sum_by,
)
from parcelscope.operators.joins import lookup
from parcelscope.plans.attempts import aggregate_by_package, get_package_deliveries
from parcelscope.plans.counts import get_station_counts
from parcelscope.plans.volume import get_latest_route_date


def package_outcomes(network: Network) -> DataFrame:
    """Return each package's attempts, delivery date, days late, outcome and last failure reason.

    Failures are ordered by timestamp with nulls first. On ties, the later upload (the higher
    `attempt_id`) is used.
    """
    sort_key = F.struct("attempt_time", "attempt_id")
    last_reason = F.max_by("failure_reason", sort_key).alias("last_failure_reason")
    last_failures = aggregate_by_package(network, last_reason, where=rules.is_failed())
    outcome = (
        F.when(F.col("attempts") == 0, "not_attempted")
        .when(F.col("deliveries") == 0, "undelivered")
        .when(rules.days_late().isNull(), "undated")
        .when(rules.is_on_time(), "on_time")
        .otherwise("late")
    )
    package_summaries = get_package_deliveries(network).join(
        last_failures, "package_id", "left"
    )
    return package_summaries.select(
        "package_id",
        "attempts",
        "delivered_date",
        rules.days_late().alias("days_late"),
        outcome.alias("outcome"),
        "last_failure_reason",
    )


def kpi_rollup(network: Network) -> DataFrame:
    """Return on-time and undelivered rates at station, city, zone type and network level.

    Each package is counted once per level, provided that its route and station exist.
    """
    count_cols = ["packages", "attempted", "delivered_packages", "on_time"]
    levels = explode_rollup_levels(
        station="station_code", city="city", zone="zone_type", network=F.lit("all")
    )
    exploded = get_station_counts(network, count_cols).select(
        levels.alias("level", "label"), *count_cols
    )
    totals = sum_by(exploded, ["level", "label"], count_cols)
    return totals.withColumnRenamed("delivered_packages", "delivered").withColumns(
        {
            "on_time_pct": pct("on_time", "delivered"),
            "undelivered_pct": pct(
                F.col("attempted") - F.col("delivered"), "attempted"
            ),
        }
    )


def delivery_delay_distribution(network: Network) -> DataFrame:
    """Return the distribution of days late per service type. Early deliveries are negative."""
    delays = get_package_deliveries(network).withColumn("days_late", rules.days_late())
    counts = (
        delays.filter(F.isnotnull("days_late"))
        .groupBy("service_type", "days_late")
        .agg(F.count("*").alias("packages"))
    )
    service_window = Window.partitionBy("service_type")
    running_total = F.sum("packages").over(service_window.orderBy("days_late"))
    return counts.withColumn(
        "cumulative_pct", pct(running_total, F.sum("packages").over(service_window))
    )


def overdue_packages_by_day(network: Network) -> DataFrame:
    """Return each station's backlog of overdue packages at the end of each calendar day.

    A package is overdue from its promised date through the day before delivery, or indefinitely
    if it is never delivered. Packages whose deliveries all have null timestamps are excluded. The
    date range ends at the latest route date.

    To avoid exploding packages into days, each contributes +1 on its promised date and -1 on its
    delivery date. Only the per-station running total is forward-filled over the days in between.
    """
    station_window = Window.partitionBy("station_id").orderBy("day")
    deltas = _daily_overdue_deltas(network).withColumn(
        "last_day", get_latest_route_date(network)
    )
    intervals = deltas.withColumns(
        {
            "overdue": F.sum("change").over(station_window),
            "until": F.least(
                F.date_sub(F.lead("day").over(station_window), 1), "last_day"
            ),
        }
    ).filter((F.col("overdue") > 0) & (F.col("day") <= F.col("last_day")))
    daily_backlog = intervals.join(network.stations, "station_id").withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
    )
    return daily_backlog.select(
        "station_code",
        F.date_add("day", "age").alias("calendar_day"),
        "overdue",
        F.when(F.col("age") == 0, F.col("newly_overdue"))
        .otherwise(0)
        .alias("newly_overdue"),
    )


def approx_delivery_time_quantiles(
    network: Network, rank_error: float = 0.002
) -> DataFrame:
    """Estimate p10, p50 and p90 delivery times per postal code, in seconds since midnight."""
    deliveries = network.attempts.filter(
        rules.is_delivered() & rules.has_attempt_time()
    )
    zip_lookup = network.packages.select("package_id", "dest_zip")
    deliveries_with_zip = lookup(
        deliveries, zip_lookup, ["package_id"], spread_by="attempt_id"
    )
    quantiles = {"p10_seconds": 0.1, "p50_seconds": 0.5, "p90_seconds": 0.9}
    seconds = second_of_day("attempt_time")
    return approx_quantiles_by(
        deliveries_with_zip, ["dest_zip"], seconds, quantiles, "deliveries", rank_error
    )


def _daily_overdue_deltas(network: Network) -> DataFrame:
    """Return the net backlog `change` and the `newly_overdue` count per `station_id` and `day`."""
    never_delivered = (F.col("deliveries") == 0) & F.isnotnull("promised_date")
    overdue_packages = get_package_deliveries(network).filter(
        never_delivered | (rules.days_late() > 0)
    )
    events = overdue_packages.select(
        "route_id",
        F.stack(F.lit(2), "promised_date", F.lit(1), "delivered_date", F.lit(-1)).alias(
            "day", "change"
        ),
    )
    events = events.filter(F.isnotnull("day")).withColumn(
        "newly_overdue", F.greatest("change", F.lit(0))
    )
    measures = ["change", "newly_overdue"]
    route_deltas = sum_by(events, ["route_id", "day"], measures)
    return sum_by(
        route_deltas.join(network.routes, "route_id"), ["station_id", "day"], measures
    )
