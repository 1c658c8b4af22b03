"""Streaming ingestion and data quality monitoring for the attempt feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import start_of_hour, seconds_between
from parcelscope.schema import ATTEMPTS, LONG, TIME, make_schema
from parcelscope.sources.feeds import is_incomplete, parse_feed
from parcelscope.sources.ledger import FeedLedger
from parcelscope.streaming.copies import count_duplicates
from parcelscope.streaming.runner import TriggerConfig, StreamJob
from parcelscope.workspace import Materializer

LATE_AFTER_HOURS = 24


def stream_attempt_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert incoming attempt records into a copy of the attempts table.

    Incomplete records are quarantined with a reject reason. The latest record for each attempt is
    kept, even if records arrive out of order.
    """
    job = StreamJob("attempt_ingest", spark, data_dir, output_dir, pace)
    ledger = FeedLedger(job.output, "ingest", ATTEMPTS)
    ledger.start_from(job.network.attempts)
    job.run(
        job.read_feed(ATTEMPTS),
        lambda batch_df, version, _: ledger.record(batch_df, version),
    )
    return ledger.accepted.read().select(*ATTEMPTS.columns)


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain hourly counts of duplicate, incomplete, contradictory and late attempt records.

    Hours are based on `logged_at`. A duplicated record counts only once for each check it fails.
    """
    job = StreamJob("feed_quality", spark, data_dir, output_dir, pace)
    quality_checks = {
        "incomplete": F.col("incomplete"),
        "unreadable_time": F.col("unreadable"),
        "contradictory": rules.has_status_reason_conflict(),
        "late": seconds_between("attempt_time", "logged_at") > LATE_AFTER_HOURS * 3600,
    }
    schema = make_schema(
        hour_start=TIME,
        records=LONG,
        repeats=LONG,
        **dict.fromkeys(quality_checks, LONG),
    )
    hourly_table = job.table("feed_quality", schema, ["hour_start"])

    feed_df = job.read_feed(ATTEMPTS).withColumns(
        {
            "hour_start": start_of_hour("logged_at"),
            "incomplete": is_incomplete(ATTEMPTS),
        }
    )
    records_df = (
        parse_feed(feed_df, ATTEMPTS)
        .withColumns(quality_checks)
        .select("hour_start", "record_id", *quality_checks)
    )
    # Also emit an hour-only row per record, so that its `copies` is the hour's total arrival count.
    events_df = records_df.unionByName(
        feed_df.select("hour_start"), allowMissingColumns=True
    )

    def process_batch(
        batch_df: DataFrame, version: int, materialize: Materializer
    ) -> None:
        conditions = {
            "records": F.isnotnull("record_id"),
            **{name: F.col(name) for name in quality_checks},
        }
        increments_df = batch_df.groupBy("hour_start").agg(
            F.max(F.when(F.isnull("record_id"), F.col("copies"))).alias("arrivals"),
            *(
                F.count_if(F.col("is_new") & condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        totals_df = hourly_table.plus(
            version - 1, increments_df, list(conditions), materialize
        )
        hourly_table.upsert(
            version,
            totals_df.withColumn("repeats", F.col("arrivals") - F.col("records")),
        )

    job.run(count_duplicates(events_df), process_batch)
    return hourly_table.read()
