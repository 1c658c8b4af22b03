"""Test batch job outputs, reruns and recovery after an interruption."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from parcelscope import read_network
from parcelscope.jobs import marts, reports
from parcelscope.jobs.cleaning import clean_attempts
from parcelscope.jobs.load import load_network
from parcelscope.jobs.merge import merge_feeds, get_merge_ledger
from parcelscope.jobs.nightly import nightly_run
from parcelscope.jobs.refresh import daily_volume_table, refresh_daily_volume
from parcelscope.jobs.sections import SECTIONS, run_full_analysis
from parcelscope.schema import ATTEMPTS, PACKAGES, ROUTES, STATIONS
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.ledger import FeedLedger
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import InputError
from tests.support import (
    MONDAY,
    NetworkBuilder,
    assert_matches_sql,
    failed,
    rows,
    stopped_at,
)

TUESDAY = MONDAY + timedelta(1)
WEDNESDAY = MONDAY + timedelta(2)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))


def build_small_network():
    """Build one station with two packages on Monday's route and one on Tuesday's."""
    builder = NetworkBuilder()
    builder.station()
    builder.driver()
    builder.tour(2, failures=1)
    builder.tour(1, route_date=TUESDAY)
    return builder


def test_load_accounts_for_all_records_after_interruption(spark, tmp_path, output):
    builder = NetworkBuilder()
    builder.record(STATIONS, 1, 1, city="Old")
    builder.record(STATIONS, 2, 1, city="New", opened_date="n/a")
    builder.record(STATIONS, 3, 1, city=None, zone_type=None)
    for _ in range(2):
        builder.record(STATIONS, 4, 2, station_code="S1")
    input_dir = builder.write(tmp_path / "in")
    with stopped_at(OutputFolder, "save"):
        load_network(spark, input_dir, output.path)

    assert rows(load_network(spark, input_dir, output.path))[0] == (
        "delivery_stations",
        5,
        2,
        2,
        1,
        1,
    )
    assert rows(read_network(spark, output.path).stations, "city", "opened_date") == [
        ("New", None)
    ]
    rejected = rows(
        output.read("rejected/delivery_stations"), "record_id", "reject_reason"
    )
    assert sorted(rejected) == [
        (3, "missing city, zone_type"),
        (4, "duplicate station_code"),
    ]


def test_late_arriving_record_does_not_overwrite_newer_version(spark, tmp_path, output):
    newer = build_small_network()
    older = build_small_network()
    newer.record(PACKAGES, 9, 1, dest_zip="newest")
    older.record(PACKAGES, 5, 1, dest_zip="stale")
    older.record(PACKAGES, 6, 2)
    older.record(PACKAGES, 7, 4, dest_zip="added")
    for name, builder in (("first", newer), ("second", older)):
        builder.record(PACKAGES, 8, 3, dest_zip=None)
        actions = merge_feeds(spark, builder.write(tmp_path / name), output.path)

    assert sorted(rows(actions, "row_key", "record_id", "action")) == [
        (1, 9, "updated"),
        (2, 6, "unchanged"),
        (4, 7, "inserted"),
    ]
    packages = rows(read_network(spark, output.path).packages, "package_id", "dest_zip")
    assert sorted(packages) == [(1, "newest"), (2, "01234"), (3, "01234"), (4, "added")]
    rejected_df = get_merge_ledger(output, PACKAGES).rejected.read()
    assert rows(rejected_df, "record_id", "reject_reason") == [(8, "missing dest_zip")]


def test_nightly_run_resumes_without_duplicating_rows(spark, tmp_path, output):
    builder = build_small_network()
    builder.record(ATTEMPTS, 1, 4, attempt_number=2)
    input_dir = builder.write(tmp_path / "in")
    with stopped_at(FeedLedger, "applied_to"):
        nightly_run(spark, input_dir, output.path)

    assert rows(nightly_run(spark, input_dir, output.path)) == [
        (1, "S1", 100, 2, 3, 3, 1, 66.67)
    ]
    assert_matches_sql(output.read("station_totals"), "nightly_run", input_dir)
    quality_df = output.read("data_quality_report")
    assert_matches_sql(quality_df, "data_quality_report", tmp_path / "out")


def test_refresh_rewrites_only_affected_days_without_double_counting(
    spark, tmp_path, output
):
    first = build_small_network()
    second = build_small_network()
    first.record(ROUTES, 5, 2, route_date=WEDNESDAY)
    second.record(ROUTES, 4, 2, route_date=MONDAY)
    second.record(PACKAGES, 1, 1, route_id=2)
    input_dir = first.write(tmp_path / "first")
    with stopped_at(KeyedTable, "changes"):
        refresh_daily_volume(spark, input_dir, output.path)

    result_df = refresh_daily_volume(spark, input_dir, output.path)
    assert sorted(rows(result_df)) == [
        (1, MONDAY, 2, 2),
        (1, TUESDAY, 1, 0),
        (1, WEDNESDAY, 0, 1),
    ]
    volume_table = daily_volume_table(output)
    assert rows(volume_table.changes(1)) == [(1, WEDNESDAY, 1)]
    refresh_daily_volume(spark, second.write(tmp_path / "second"), output.path)
    assert sorted(rows(volume_table.read())) == [(1, MONDAY, 1), (1, WEDNESDAY, 2)]


def test_invalid_row_does_not_mark_valid_row_as_duplicate(spark, tmp_path, output):
    builder = NetworkBuilder()
    builder.package()
    for overrides in (failed(None), {}, {}, {"package_id": 9, "attempt_time": None}):
        builder.attempt(**overrides)
    clean_attempts(spark, builder.write(tmp_path / "in"), output.path)
    valid = [
        row.asDict()
        for row in output.read("judged_attempts/kept=true/verdict=kept").collect()
    ]
    assert valid == [builder.rows[ATTEMPTS.name][1]]
    quarantined = rows(
        output.read("judged_attempts/kept=false"), "attempt_id", "verdict"
    )
    assert sorted(quarantined) == [
        (1, "reason_mismatch"),
        (3, "duplicate"),
        (4, "no_package"),
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (marts.build_attempt_facts, "attempt_facts"),
        (marts.station_daily_kpis, "station_daily_kpis"),
    ],
)
def test_rerun_removes_stale_date_partitions(spark, tmp_path, output, job, table):
    with_extra_day = build_small_network()
    with_extra_day.tour(1, route_date=WEDNESDAY)
    for name, builder in (("first", with_extra_day), ("second", build_small_network())):
        job(spark, builder.write(tmp_path / name), output.path)
    partitions = sorted(
        path.name for path in (tmp_path / "out" / table).glob("route_date=*")
    )
    assert partitions == [f"route_date={MONDAY}", f"route_date={TUESDAY}"]


def test_report_saves_all_section_results(spark, samples, output):
    reports.capacity_planning_report(spark, str(samples / "sf0.001"), output.path)
    for name in ("weekly_growth", "capacity_runway"):
        assert_matches_sql(output.read(name), name, samples / "sf0.001", ordered=False)


class TestFullAnalysis:
    @pytest.fixture
    def saved(self, monkeypatch):
        """Record the result names passed to OutputFolder.save, in call order."""
        names, original_save = [], OutputFolder.save

        def spy_save(folder, name, *args):
            names.append(name)
            return original_save(folder, name, *args)

        monkeypatch.setattr(OutputFolder, "save", spy_save)
        return names

    def test_resume_recomputes_only_unfinished_results(
        self, spark, samples, output, saved
    ):
        input_dir = str(samples / "sf0.001")
        with stopped_at(
            OutputFolder, "mark_finished", lambda name, _: name == "weekly_volume"
        ):
            run_full_analysis(spark, input_dir, output.path)
        assert set(saved[:5]) == {analysis.__name__ for analysis in SECTIONS["quality"]}

        saved.clear()
        summary = rows(run_full_analysis(spark, input_dir, output.path))
        assert saved == ["weekly_volume"] and len(summary) == 19
        for _, name, row_count in summary:
            assert len(rows(output.read(name))) == row_count
            assert_matches_sql(output.read(name), name, input_dir, ordered=False)

    def test_new_input_invalidates_finished_results(self, spark, tmp_path, output):
        input_dir = NetworkBuilder().write(tmp_path / "in")
        summary = run_full_analysis(
            spark, input_dir, output.path, sections=["stations"]
        )
        assert rows(summary) == [
            ("stations", "station_scorecard", 0),
            ("stations", "capacity_utilization", 0),
        ]
        build_small_network().write(input_dir)
        summary = run_full_analysis(
            spark, input_dir, output.path, sections=["stations"]
        )
        assert rows(summary, "row_count") == [(1,), (1,)]

    def test_rejects_invalid_input_before_writing(
        self, spark, samples, tmp_path, saved
    ):
        (tmp_path / "routes.parquet").mkdir()
        for name in ("delivery_stations", "packages", "delivery_attempts"):
            table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
            columns = [column for column in table.column_names if column != "dest_zip"]
            pq.write_table(table.select(columns), tmp_path / f"{name}.parquet")
        with pytest.raises(
            InputError, match="drivers is missing.*routes has no.*lacks dest_zip"
        ):
            run_full_analysis(spark, str(tmp_path))
        with pytest.raises(InputError, match="Choose sections"):
            run_full_analysis(spark, str(samples / "sf0.001"), sections=["weather"])
        assert saved == []
