"""Streaming results must match batch results regardless of arrival order, batching or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from parcelscope.cli import discover_commands
from parcelscope.schema import ATTEMPTS, PACKAGES
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.streaming.attempt_feed import stream_attempt_ingest
from parcelscope.streaming.packages import (
    stream_missed_reattempts,
    stream_package_status,
)
from parcelscope.streaming.routes import stream_route_sessions
from parcelscope.streaming.runner import STATE_STORE_SETTINGS, TriggerConfig
from parcelscope.streaming.stations import stream_failure_spikes, stream_station_success
from tests.awkward import build_edge_case_network
from tests.support import NetworkBuilder, assert_matches_sql, failed, rows

STREAMING_JOB_SOURCES = {
    "stream_attempt_ingest": ATTEMPTS.feed,
    "stream_feed_quality": ATTEMPTS.feed,
    "stream_capacity_alerts": PACKAGES.name,
    "stream_station_success": ATTEMPTS.name,
    "stream_failure_spikes": ATTEMPTS.name,
    "stream_package_status": ATTEMPTS.name,
    "stream_missed_reattempts": ATTEMPTS.name,
    "stream_route_sessions": ATTEMPTS.name,
}
NOON = datetime(2026, 3, 7, 12)


@pytest.mark.parametrize("name", STREAMING_JOB_SOURCES)
def test_stream_recovers_from_crash_between_sink_write_and_checkpoint_commit(
    spark, tmp_path, name
):
    builder = build_edge_case_network(seed=3)
    dataset = STREAMING_JOB_SOURCES[name]
    builder.rows[dataset], *later_batches = (
        builder.rows[dataset][start::3] for start in range(3)
    )
    data_dir = builder.write(tmp_path / "in")
    output_dir = tmp_path / "out"
    discover_commands()[name](spark, data_dir, str(output_dir))
    # Deleting the commit replays the first batch even though it is already in the sink table.
    commits = list(output_dir.glob("checkpoints/*/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    for batch_rows in later_batches:
        batch_builder = NetworkBuilder()
        batch_builder.rows[dataset] = batch_rows
        batch_builder.write(data_dir)

    result_df = discover_commands()[name](
        spark, data_dir, str(output_dir), TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result_df, name, data_dir)
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


def test_running_stream_ingests_csv_files_regardless_of_file_age(spark, tmp_path):
    source_dir = tmp_path / "in/delivery_attempts.csv"
    table_path = str(tmp_path / "out/package_status")
    source_dir.mkdir(parents=True)

    def upload_csv(attempt_id, mtime):
        staging_file = tmp_path / "draft"
        staging_file.write_text(
            f"{','.join(ATTEMPTS.columns)}\n{attempt_id},1,1,{NOON.isoformat()},x,\n"
        )
        os.utime(staging_file, (mtime, mtime))
        staging_file.rename(source_dir / f"{attempt_id}.csv")

    upload_csv(1, mtime=time.time())
    job_dirs = (str(tmp_path / "in"), str(tmp_path / "out"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_package_status, spark, *job_dirs, TriggerConfig(interval="1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            upload_csv(2, mtime=0)
            # Wait twice: a file listing started just before the upload can end the first wait.
            for _ in range(2):
                query.processAllAvailable()
            assert rows(KeyedTable.open(spark, table_path).read()) == [
                (1, 2, NOON, "x", None, None)
            ]
        finally:
            query.stop()
    assert future.result().count() == 1


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that runs a streaming job incrementally on a single-package network.

    Each call appends the given attempts, resumes the job and returns its output table.
    """
    base_builder = NetworkBuilder()
    base_builder.package(route_id=base_builder.route(station_id=base_builder.station()))
    data_dir = base_builder.write(tmp_path / "in")
    attempt_ids = iter(range(1, 1000))

    def append_and_run(job, *attempts):
        batch_builder = NetworkBuilder()
        for overrides in attempts:
            batch_builder.attempt(attempt_id=next(attempt_ids), **overrides)
        return job(spark, batch_builder.write(data_dir), str(tmp_path / "out"))

    return append_and_run


def test_deduplicates_scans_within_batch_and_across_restarts(arrive):
    assert rows(arrive(stream_station_success, {}, {}), "first_attempts") == [(1,)]
    updated_df = arrive(stream_station_success, {}, failed(), failed("out_of_time"))
    assert rows(updated_df, "first_attempts", "delivered", "success_pct") == [
        (2, 1, 50.0)
    ]


def test_spike_is_retracted_when_failure_rate_drops_below_threshold(arrive):
    attempts = [
        {"attempt_time": NOON, **(failed() if index < 3 else {})} for index in range(20)
    ]
    window_starts = rows(arrive(stream_failure_spikes, *attempts), "period_start")
    assert sorted(start.hour for (start,) in window_starts) == [10, 11, 12]
    later_attempt = {"attempt_time": NOON + timedelta(hours=1)}
    assert rows(arrive(stream_failure_spikes, later_attempt)) == [
        ("S1", NOON.replace(hour=10), 20, 3, 15.0)
    ]


def test_alert_is_raised_at_deadline_and_retracted_by_late_arriving_reattempt(arrive):
    deadline = datetime(2026, 3, 9)

    def make_reattempt(attempt_time):
        return {"attempt_number": 2, "attempt_time": attempt_time}

    def get_alerts_after(*attempts):
        return rows(arrive(stream_missed_reattempts, *attempts))

    assert (
        get_alerts_after({"attempt_time": NOON, **failed()}, make_reattempt(NOON)) == []
    )
    assert get_alerts_after(make_reattempt(deadline)) == [(1, 1, NOON, deadline)]
    assert get_alerts_after(make_reattempt(deadline - timedelta(microseconds=1))) == []


def test_late_arriving_scan_merges_two_sessions(arrive):
    def get_sessions_after(*minute_offsets):
        scans = (
            {"attempt_time": NOON + timedelta(minutes=offset)}
            for offset in minute_offsets
        )
        sessions = rows(
            arrive(stream_route_sessions, *scans), "first_scan", "last_scan", "scans"
        )
        return sorted(
            (f"{first:%H:%M}", f"{last:%H:%M}", count)
            for first, last, count in sessions
        )

    assert get_sessions_after(0, 60, 91) == [
        (scan_time, scan_time, 1) for scan_time in ("12:00", "13:00", "13:31")
    ]
    assert get_sessions_after(30, -30, 0) == [
        ("11:30", "13:00", 5),
        ("13:31", "13:31", 1),
    ]


def test_ingest_stores_rejected_records_with_reason(spark, tmp_path):
    builder = NetworkBuilder()
    builder.attempt()
    builder.record(ATTEMPTS, 1, 1, status=None)
    data_dir = builder.write(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    assert rows(stream_attempt_ingest(spark, data_dir, output_dir), "status") == [
        ("delivered",)
    ]
    rejected_df = KeyedTable.open(
        spark, f"{output_dir}/ingest/delivery_attempts/rejected"
    ).read()
    assert rows(rejected_df, "record_id", "reject_reason") == [(1, "missing status")]
