"""Streaming sessionization of each route's delivery scans.

Spark's built-in session windows are finalized at the watermark and send all scans of a route
through one task. Here a late scan can always extend a session or merge two. Scans are also
pre-aggregated to one span per time bucket, so a route's task receives at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import day_of, second_of_day, seconds_between
from parcelscope.operators.series import with_run_id
from parcelscope.schema import LONG, PACKAGES, TIME, make_schema
from parcelscope.streaming.runner import TriggerConfig, StreamJob
from parcelscope.workspace import Materializer

# A longer gap than this between consecutive scans starts a new session.
MAX_GAP_SECONDS = 30 * 60

_SPAN_SCHEMA = make_schema(
    route_id=LONG, first_scan=TIME, last_scan=TIME, scans=LONG, failures=LONG
)


def stream_route_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each route's sessions of first attempts, whose gaps indicate breaks and delays."""
    job = StreamJob("route_sessions", spark, data_dir, output_dir, pace)
    key = ["route_id", "first_scan"]
    sessions = job.table("route_sessions", _SPAN_SCHEMA, key, ordered_by="route_id")

    def process_batch(
        batch: DataFrame, version: int, materialize: Materializer
    ) -> None:
        new_spans = materialize(_aggregate_spans(batch, job, materialize))
        changes = _compute_session_changes(
            sessions.read_for(version - 1, new_spans, ["route_id"]), new_spans
        )
        sessions.upsert(version, changes, live=F.col("opens"))

    job.run(job.read_first_scans(), process_batch)
    return sessions.read()


def _span_merge_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge several spans into one."""
    return {
        "first_scan": F.min("first_scan"),
        "last_scan": F.max("last_scan"),
        "scans": F.sum("scans"),
        "failures": F.sum("failures"),
    }


def _aggregate_spans(
    scans: DataFrame, job: StreamJob, materialize: Materializer
) -> DataFrame:
    """Aggregate each route's scans into time buckets too short to contain a session gap."""
    attempt_time = F.col("attempt_time")
    bucket_columns = ["day", "slot"]
    scan_spans = scans.select(
        "package_id",
        day_of(attempt_time).alias("day"),
        F.floor(second_of_day(attempt_time) / MAX_GAP_SECONDS).alias("slot"),
        attempt_time.alias("first_scan"),
        attempt_time.alias("last_scan"),
        F.lit(1).alias("scans"),
        rules.is_failed().cast("long").alias("failures"),
    )
    aggregates = [
        aggregate.alias(name) for name, aggregate in _span_merge_aggregates().items()
    ]
    package_spans = scan_spans.groupBy("package_id", *bucket_columns).agg(*aggregates)
    spans_with_route = job.join_static(package_spans, PACKAGES, materialize)
    return (
        spans_with_route.groupBy("route_id", *bucket_columns)
        .agg(*aggregates)
        .drop(*bucket_columns)
    )


def _compute_session_changes(
    stored_sessions: DataFrame, new_spans: DataFrame
) -> DataFrame:
    """Merge new spans into the stored sessions of their routes.

    Returns new or updated sessions with `opens` true, and the stored sessions that were merged
    into them with `opens` false.
    """
    stored_spans = stored_sessions.withColumn("is_new", F.lit(False))
    spans = new_spans.withColumn("is_new", F.lit(True)).unionByName(stored_spans)
    route_window = Window.partitionBy("route_id").orderBy("first_scan")
    previous_end = F.max("last_scan").over(
        route_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        seconds_between(previous_end, "first_scan") > MAX_GAP_SECONDS, F.lit(True)
    )
    spans = spans.withColumn("opens", is_session_start)
    spans = with_run_id(spans, ["route_id"], "first_scan", starts=F.col("opens"))

    session_window = Window.partitionBy("route_id", "run")
    totals = {
        name: aggregate.over(session_window)
        for name, aggregate in _span_merge_aggregates().items()
    }
    is_superseded = ~F.col("is_new") & (F.col("first_scan") > totals.pop("first_scan"))
    is_changed = F.col("opens") & F.bool_or("is_new").over(session_window)
    return spans.withColumns({**totals, "affected": is_changed | is_superseded}).filter(
        "affected"
    )
