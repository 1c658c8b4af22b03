"""Streaming jobs for package delivery status and missed reattempt alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import rules
from parcelscope.functions.dates import day_of, start_of_day
from parcelscope.operators.aggregates import union_all
from parcelscope.operators.joins import lookup
from parcelscope.schema import ATTEMPTS, LONG, TEXT, TIME, make_schema
from parcelscope.streaming.runner import TriggerConfig, StreamJob
from parcelscope.workspace import Materializer, map_concurrently, run_concurrently

_FAILURE_SCHEMA = make_schema(
    attempt_id=LONG, package_id=LONG, failed_at=TIME, deadline=TIME
)
_RETRY_KEY = ["package_id", "deadline"]


def package_status(attempts: DataFrame) -> DataFrame:
    """Return each package's attempt count, latest attempt and first delivery time.

    Null attempt times sort first, and ties go to the later upload (highest `attempt_id`).
    """
    attempt_struct = F.struct("attempt_time", "attempt_id", "status", "failure_reason")
    packages = attempts.groupBy("package_id").agg(
        F.count("*").alias("attempts"),
        F.max(attempt_struct).alias("last"),
        rules.earliest_time(rules.is_delivered()).alias("delivered_at"),
    )
    return packages.select(
        "package_id",
        "attempts",
        F.col("last.attempt_time").alias("last_time"),
        F.col("last.status").alias("last_status"),
        F.col("last.failure_reason").alias("last_reason"),
        "delivered_at",
    )


def stream_package_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the current delivery status of every package, handling out-of-order attempts."""
    job = StreamJob("package_status", spark, data_dir, output_dir, pace)
    statuses = package_status(job.read_table(ATTEMPTS))
    status_table = job.table("package_status", statuses.schema, ["package_id"])
    job.run(statuses, lambda updates, version, _: status_table.upsert(version, updates))
    return status_table.read()


def stream_missed_reattempts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain alerts for failed first attempts that were not retried by the end of the next day.

    Deadlines are compared with the latest event time seen. A late-arriving retry retracts the
    alert.
    """
    job = StreamJob("missed_reattempts", spark, data_dir, output_dir, pace)
    alert_state = _RetryAlertState(job)
    job.run(
        job.read_table(ATTEMPTS).filter(rules.has_attempt_time()), alert_state.apply
    )
    return alert_state.unanswered["missed"].read()


class _RetryAlertState:
    """State tables for missed reattempt alerts.

    A stream-stream join would need a watermark and could never retract a row, so each micro-batch
    is reconciled against these tables instead. A failure is evaluated on arrival, and re-evaluated
    only when its deadline passes or a retry for its package arrives.
    """

    def __init__(self, job: StreamJob) -> None:
        self.clock = job.table(
            "attempt_clock", make_schema(clock=LONG, now=TIME), ["clock"]
        )
        retry_schema = make_schema(package_id=LONG, deadline=TIME, retried_at=TIME)
        self.retries = job.table(
            "latest_retries", retry_schema, _RETRY_KEY, "package_id"
        )
        self.unanswered = {
            state: job.table(
                f"{state}_reattempts", _FAILURE_SCHEMA, ["attempt_id"], sort_column
            )
            for state, sort_column in (
                ("awaited", "deadline"),
                ("missed", "package_id"),
            )
        }

    def apply(self, batch: DataFrame, version: int, materialize: Materializer) -> None:
        spark = batch.sparkSession
        (before, now), _ = run_concurrently(
            spark,
            lambda: self._advance_clock(batch, version),
            lambda: self._note_retries(batch, version, materialize),
        )
        failures = materialize(self._to_judge(batch, version, before, now))
        retries = materialize(self.retries.read_for(version, failures))
        new_state = (
            F.when(F.col("retried_at") > F.col("failed_at"), "answered")
            .when(F.col("deadline") <= now, "missed")
            .otherwise("awaited")
        )
        joined = lookup(failures, retries, _RETRY_KEY, "attempt_id", "left")
        transitions = materialize(
            joined.withColumn("state", new_state).filter("state != previous")
        )

        def apply_transitions(state: str) -> None:
            entering = F.col("state") == state
            leaving = F.col("previous") == state
            self.unanswered[state].upsert(
                version, transitions.filter(entering | leaving), live=entering
            )

        map_concurrently(spark, apply_transitions, self.unanswered)

    def _advance_clock(self, batch: DataFrame, version: int) -> list[Column]:
        """Store the maximum event time and return its previous and new values as literals."""
        previous_clock = self.clock.read(version - 1).selectExpr("now AS before", "now")
        event_times = previous_clock.union(batch.select(F.lit(None), "attempt_time"))
        max_times = event_times.agg(
            *(F.max(name).cast(TEXT) for name in event_times.columns)
        ).first()
        before, now = (F.lit(value).cast(TIME) for value in max_times)
        new_clock = (
            batch.sparkSession.range(1, numPartitions=1)
            .toDF("clock")
            .withColumn("now", now)
        )
        self.clock.upsert(version, new_clock)
        return [before, now]

    def _note_retries(
        self, batch: DataFrame, version: int, materialize: Materializer
    ) -> None:
        """Upsert each package's latest retry before each deadline.

        Earlier retries are not needed: the latest one resolves every failure that they would.
        """
        day = day_of("attempt_time")
        deadlines_met = F.array(
            start_of_day(F.date_add(day, 1)), start_of_day(F.date_add(day, 2))
        )
        new_retries = batch.filter(rules.is_second_attempt()).select(
            "package_id",
            F.explode(deadlines_met).alias("deadline"),
            F.col("attempt_time").alias("retried_at"),
        )
        new_retries = materialize(
            new_retries.groupBy(*_RETRY_KEY).agg(F.max("retried_at").alias("newest"))
        )
        merged = new_retries.join(
            self.retries.read_for(version - 1, new_retries), _RETRY_KEY, "left"
        )
        latest_retries = merged.withColumn(
            "retried_at", F.greatest("newest", "retried_at")
        )
        self.retries.upsert(version, latest_retries)

    def _to_judge(
        self, batch: DataFrame, version: int, before: Column, now: Column
    ) -> DataFrame:
        """Return the failures whose state this batch may change, with their `previous` state."""
        new_failures = batch.filter(rules.is_failed_first_attempt()).select(
            "attempt_id",
            "package_id",
            F.col("attempt_time").alias("failed_at"),
            start_of_day(F.date_add(day_of("attempt_time"), 2)).alias("deadline"),
        )
        awaited, missed = self.unanswered.values()
        changed_retries = self.retries.changes(version)
        unexpired_retries = changed_retries.filter(F.col("deadline") > now)
        candidates = [
            ("new", new_failures),
            ("awaited", awaited.read_between(version - 1, before, now)),
            ("awaited", awaited.read_for(version - 1, unexpired_retries, _RETRY_KEY)),
            ("missed", missed.read_for(version - 1, changed_retries, _RETRY_KEY)),
        ]
        return union_all(
            df.withColumn("previous", F.lit(state)) for state, df in candidates
        )
