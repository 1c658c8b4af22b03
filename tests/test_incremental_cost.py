"""Small incremental batches must not scan or shuffle the full history."""

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parcelscope.cli import discover_commands
from parcelscope.operators.ranges import MAX_RANGES, find_covering_ranges
from parcelscope.schema import ATTEMPTS, PACKAGES, ROUTES, STATIONS
from tests.support import (
    NetworkBuilder,
    assert_matches_sql,
    configured,
    failed,
    frame,
    rows_moved,
)

HISTORY_ROWS = 240_000
PAGE_ROWS = 20_000
HISTORY_START = datetime(2025, 1, 1)
INCREMENTAL_JOBS = (
    "stream_station_success",
    "stream_failure_spikes",
    "stream_capacity_alerts",
    "stream_route_sessions",
    "stream_missed_reattempts",
    "stream_attempt_ingest",
    "refresh_daily_volume",
)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Write 600 days for 200 stations, each with one daily route of two packages (one fails)."""
    input_dir = NetworkBuilder().write(tmp_path_factory.mktemp("history"))
    date_sql = f"date_add('{HISTORY_START:%F}', int(id div {{}}))"
    noon_sql = (
        f"timestamp_ntz '{HISTORY_START:%F} 12:00' + make_dt_interval(int(id div 400))"
    )
    outcome_sql = (
        "if(id % 2 = 0, 'failed', 'delivered')",
        "if(id % 2 = 0, 'out_of_time', NULL)",
    )
    table_specs = {
        STATIONS: (200, ("'S' || id", "'Town'", "'urban'", "2L", "date '2020-01-01'")),
        ROUTES: (
            HISTORY_ROWS // 2,
            ("id % 200", "1L", date_sql.format(200), "2L", "60L", "70L"),
        ),
        PACKAGES: (
            HISTORY_ROWS,
            ("id div 2", "'01234'", "'standard'", date_sql.format(400)),
        ),
        ATTEMPTS: (HISTORY_ROWS, ("id", "1L", noon_sql, *outcome_sql)),
    }
    for table, (row_count, exprs) in table_specs.items():
        df = (
            spark.range(row_count, numPartitions=1)
            .selectExpr("id", *exprs)
            .toDF(*table.columns)
        )
        df.write.parquet(f"{input_dir}/{table.name}.parquet", mode="append")
    return input_dir


def make_late_rows(job_name):
    """Build late-arriving rows for one mid-history day in the job's input dataset."""
    builder = NetworkBuilder()
    noon = HISTORY_START + timedelta(days=300, hours=12)
    for offset in range(60):
        package_id = 120_000 + offset % 4
        new_id = HISTORY_ROWS + offset
        if job_name == "stream_capacity_alerts":
            builder.package(package_id=new_id, route_id=package_id // 2)
        elif job_name == "stream_attempt_ingest":
            builder.record(ATTEMPTS, offset, package_id, package_id=package_id)
        elif job_name == "refresh_daily_volume":
            builder.record(PACKAGES, offset, package_id, route_id=60_100)
        else:
            time = noon + timedelta(minutes=9)
            number = 1 if offset % 10 else 2
            columns = dict(
                package_id=package_id, attempt_time=time, attempt_number=number
            )
            builder.attempt(attempt_id=new_id, **columns, **failed())
    return builder


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_small_batch_does_not_scan_or_shuffle_history(spark, history, tmp_path, name):
    input_dir = str(shutil.copytree(history, tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        discover_commands()[name](spark, input_dir, output_dir)
        make_late_rows(name).write(input_dir)
        with rows_moved(spark) as metrics:
            result_df = discover_commands()[name](spark, input_dir, output_dir)
    # The refresh job writes no sorted copies, so it also reads one default-sized Parquet page
    # each from packages and routes.
    read_limit = HISTORY_ROWS / 8 + (
        2 * PAGE_ROWS if name == "refresh_daily_volume" else 0
    )
    assert 0 < metrics["read"] < read_limit and metrics["shuffled"] < 500, metrics
    assert_matches_sql(result_df, name, input_dir)


def test_ranges_cover_all_values_and_exclude_widest_gaps(spark):
    clusters = [start + step for start in range(0, 10**9, 10**7) for step in (0, 5)]
    values = [-(10**10), *clusters, None]
    ranges = find_covering_ranges(frame(spark, "v long", zip(values)), F.col("v"))
    assert len(ranges) == MAX_RANGES and ranges[0] == (-(10**10), -(10**10))
    assert all(any(low <= value <= high for low, high in ranges) for value in clusters)
    extremes_df = frame(spark, "v long", [(-(2**63),), (2**63 - 1,)])
    assert len(find_covering_ranges(extremes_df, F.col("v"))) == 2
    assert find_covering_ranges(extremes_df.limit(0), F.col("v")) == []
