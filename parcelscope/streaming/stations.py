"""Streaming metrics and alerts per station.

As in the batch analyses, each micro-batch is pre-aggregated by key before it is joined to the
static tables. Its counts are then added to the running totals. A join inside the streaming query
could not pre-aggregate, and would send all rows of a hot package or route key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import day_of, start_of_hour
from parcelscope.functions.numbers import pct
from parcelscope.operators.aggregates import count_by_conditions, sum_by
from parcelscope.plans.counts import (
    FAILURE_COUNTS,
    SUCCESS_COUNTS,
    VOLUME_COUNTS,
    get_attempt_conditions,
)
from parcelscope.schema import (
    DATE,
    DOUBLE,
    LONG,
    PACKAGES,
    ROUTES,
    STATIONS,
    TEXT,
    TIME,
    make_schema,
)
from parcelscope.streaming.copies import count_duplicates
from parcelscope.streaming.runner import TriggerConfig, StreamJob
from parcelscope.workspace import Materializer

# A spike is a window that reaches both the minimum first attempts and the minimum failure rate.
SPIKE_MIN_ATTEMPTS = 20
SPIKE_MIN_FAILURE_PCT = 15
SPIKE_PERIOD = "3 hours"

_SUCCESS_SCHEMA = make_schema(
    station_code=TEXT,
    attempt_date=DATE,
    first_attempts=LONG,
    delivered=LONG,
    success_pct=DOUBLE,
)
_PERIOD_SCHEMA = make_schema(
    station_code=TEXT,
    period_start=TIME,
    first_attempts=LONG,
    failures=LONG,
    failure_rate_pct=DOUBLE,
)
_BOOKING_SCHEMA = make_schema(
    station_id=LONG,
    station_code=TEXT,
    route_date=DATE,
    packages=LONG,
    daily_capacity=LONG,
    level=TEXT,
)


def stream_station_success(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the first-attempt success rate per station and day, deduplicating scans."""
    job = StreamJob("station_success", spark, data_dir, output_dir, pace)
    daily_success = job.table(
        "station_success", _SUCCESS_SCHEMA, ["station_code", "attempt_date"]
    )

    def process_batch(
        new_scans: DataFrame, version: int, materialize: Materializer
    ) -> None:
        # Reading the batch updates the deduplication state, so read it exactly once and in full.
        deltas = _count_by_station_period(
            materialize(new_scans),
            job,
            SUCCESS_COUNTS,
            day_of("attempt_time"),
            materialize,
        )
        deltas = deltas.withColumnRenamed("at", "attempt_date")
        totals = daily_success.plus(version - 1, deltas, SUCCESS_COUNTS, materialize)
        daily_success.upsert(
            version,
            totals.withColumn("success_pct", pct("delivered", "first_attempts")),
        )

    job.run(count_duplicates(job.read_first_scans()).filter("is_new"), process_batch)
    return daily_success.read()


def stream_failure_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain first-attempt failure spikes over three-hour windows that slide every hour.

    A spike is retracted if later rows bring its failure rate below the threshold.
    """
    job = StreamJob("failure_spikes", spark, data_dir, output_dir, pace)
    periods, spikes = (
        job.table(name, _PERIOD_SCHEMA, ["station_code", "period_start"])
        for name in ("failures_by_period", "failure_spikes")
    )
    first_attempts = F.col("first_attempts")
    is_spike = (first_attempts >= SPIKE_MIN_ATTEMPTS) & (
        F.col("failures") * 100 >= first_attempts * SPIKE_MIN_FAILURE_PCT
    )

    def process_batch(
        scans: DataFrame, version: int, materialize: Materializer
    ) -> None:
        hourly_counts = _count_by_station_period(
            scans, job, FAILURE_COUNTS, start_of_hour("attempt_time"), materialize
        )
        period_start = F.window("at", SPIKE_PERIOD, "1 hour")["start"].alias(
            "period_start"
        )
        deltas = sum_by(hourly_counts, ["station_code", period_start], FAILURE_COUNTS)
        totals = periods.plus(version - 1, deltas, FAILURE_COUNTS, materialize)
        periods.upsert(
            version,
            totals.withColumn("failure_rate_pct", pct("failures", first_attempts)),
        )
        spikes.upsert(version, periods.changes(version), live=is_spike)

    job.run(job.read_first_scans(), process_batch)
    return spikes.read()


def stream_capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain one alert per station and day whose booked volume is at level 'hot' or 'over'."""
    job = StreamJob("capacity_alerts", spark, data_dir, output_dir, pace)
    daily_volume, alerts = (
        job.table(name, _BOOKING_SCHEMA, ["station_id", "route_date"])
        for name in ("booked_volume", "capacity_alerts")
    )

    def process_batch(
        packages: DataFrame, version: int, materialize: Materializer
    ) -> None:
        route_counts = packages.groupBy("route_id").agg(F.count("*").alias("packages"))
        dated_counts = job.join_static(route_counts, ROUTES, materialize).filter(
            F.isnotnull("route_date")
        )
        deltas = job.join_static(
            sum_by(dated_counts, ["station_id", "route_date"], VOLUME_COUNTS),
            STATIONS,
            materialize,
        )
        totals = daily_volume.plus(version - 1, deltas, VOLUME_COUNTS, materialize)
        level = rules.load_band("packages", "daily_capacity")
        daily_volume.upsert(version, totals.withColumn("level", level))
        alerts.upsert(
            version, daily_volume.changes(version), live=F.col("level") != "ok"
        )

    job.run(job.read_table(PACKAGES).select("route_id"), process_batch)
    return alerts.read().drop("station_id")


def _count_by_station_period(
    scans: DataFrame,
    job: StreamJob,
    count_columns: Sequence[str],
    at: Column,
    materialize: Materializer,
) -> DataFrame:
    """Compute a batch's `count_columns` per `station_code` and time bucket `at` (day or hour)."""
    counts = count_by_conditions(
        scans, get_attempt_conditions(count_columns), ["package_id", at.alias("at")]
    )
    rollup_keys = {PACKAGES: "route_id", ROUTES: "station_id", STATIONS: "station_code"}
    for table, rollup_key in rollup_keys.items():
        counts = sum_by(
            job.join_static(counts, table, materialize),
            [rollup_key, "at"],
            count_columns,
        )
    return counts
