"""Package-, attempt- and record-level results, tested on small hand-verifiable networks."""

from datetime import datetime, timedelta

from parcelscope.analyses.kpis import punctuality
from parcelscope.jobs import marts
from parcelscope.jobs.history import build_dimension_history
from parcelscope.jobs.impact import quality_impact_report
from parcelscope.jobs.refresh import restate_daily_success
from parcelscope.jobs.reports import network_kpi_report
from parcelscope.schema import ATTEMPTS, DRIVERS, STATIONS
from parcelscope.streaming.attempt_feed import stream_feed_quality
from tests.support import MONDAY, NetworkBuilder, failed, rows, unordered

NOON = datetime(2026, 3, 2, 12)
ONE_DAY = timedelta(1)


def build_package_outcomes_network():
    """Build a network with one package per outcome, plus an early delivery on a missing route."""
    builder = NetworkBuilder()
    builder.station()
    builder.route(driver_id=builder.driver(hire_date=MONDAY + 2 * ONE_DAY))
    for route_id in (1, 1, 1, 1, 1, 9):
        builder.package(route_id=route_id)
    attempts = [
        (1, 1, NOON.replace(hour=23, minute=59), {}),
        (1, 1, NOON + 5 * ONE_DAY, {}),
        (2, 1, NOON, failed()),
        (2, 2, NOON + ONE_DAY, {}),
        (3, 1, None, {}),
        (4, 1, NOON, failed("out_of_time")),
        (4, 1, NOON, failed("address_issue")),
        (4, 2, None, failed()),
        (6, 1, NOON - 3 * ONE_DAY, {}),
        (9, 1, NOON, failed()),
    ]
    for package_id, number, timestamp, overrides in attempts:
        builder.attempt(
            package_id=package_id,
            attempt_number=number,
            attempt_time=timestamp,
            **overrides,
        )
    return builder


def test_package_outcomes_assigns_first_matching_outcome(spark, tmp_path):
    assert sorted(
        rows(
            marts.package_outcomes(
                spark, build_package_outcomes_network().write(tmp_path)
            )
        )
    ) == [
        (1, 2, MONDAY, 0, "on_time", None),
        (2, 2, MONDAY + ONE_DAY, 1, "late", "customer_not_home"),
        (3, 1, None, None, "undated", None),
        (4, 3, None, None, "undelivered", "address_issue"),
        (5, 0, None, None, "not_attempted", None),
        (6, 1, MONDAY - 3 * ONE_DAY, -3, "on_time", None),
    ]


def test_kpi_rollup_counts_each_routed_package_once_per_level(spark):
    levels = (
        ("city", "Town"),
        ("network", "all"),
        ("station", "S1"),
        ("zone", "urban"),
    )
    actual = rows(
        punctuality.kpi_rollup(build_package_outcomes_network().network(spark))
    )
    assert sorted(actual) == [(*level, 5, 4, 3, 1, 100 / 3, 25.0) for level in levels]


def test_delays_are_signed_and_require_both_dates_but_no_route(spark):
    assert sorted(
        rows(
            punctuality.delivery_delay_distribution(
                build_package_outcomes_network().network(spark)
            )
        )
    ) == [
        ("standard", -3, 1, 100 / 3),
        ("standard", 0, 1, 200 / 3),
        ("standard", 1, 1, 100.0),
    ]


def test_network_kpis_use_separate_denominators(spark, tmp_path):
    # 4 of 8 first attempts succeeded, 2 of 4 delivered packages were on time,
    # and 2 of 6 attempted package IDs were never delivered.
    assert rows(
        network_kpi_report(spark, build_package_outcomes_network().write(tmp_path))
    ) == [(50.0, 50.0, 33.33, 5)]


def test_attempt_facts_keep_orphaned_foreign_keys_with_null_attributes(spark, tmp_path):
    facts = sorted(
        rows(
            marts.build_attempt_facts(
                spark, build_package_outcomes_network().write(tmp_path)
            )
        )
    )
    assert len(facts) == 10 and facts[3][:6] == (
        4,
        2,
        2,
        NOON + ONE_DAY,
        "delivered",
        None,
    )
    assert facts[3][6:] == (1, "standard", MONDAY, 1, 1, MONDAY, "S1", "urban", -2)
    assert facts[8][6:] == (9, "standard", MONDAY, *[None] * 6)
    assert facts[9][6:] == (None,) * 9


def test_cleaning_separates_direct_from_cascaded_rejects_and_is_idempotent(
    spark, tmp_path
):
    builder = build_package_outcomes_network()
    builder.tour(1, driver_id=9)
    output_dir = str(tmp_path / "out")
    report = sorted(
        rows(quality_impact_report(spark, builder.write(tmp_path / "in"), output_dir))
    )
    assert report == [
        ("attempts", 11, 4),
        ("first_attempt_success_pct", 55.56, 33.33),
        ("on_time_pct", 60, 50),
        ("packages", 7, 5),
        ("reattempt_cost_eur", 5, 3),
        ("routes", 2, 1),
        ("undelivered_pct", 28.57, 33.33),
    ]
    package_verdicts = rows(
        spark.read.parquet(f"{output_dir}/quarantine/packages"), "package_id", "verdict"
    )
    assert sorted(package_verdicts) == [(6, "no_route"), (7, "parent_removed")]
    attempt_counts_df = (
        spark.read.parquet(f"{output_dir}/quarantine/delivery_attempts")
        .groupBy("verdict")
        .count()
    )
    assert dict(rows(attempt_counts_df)) == dict(
        duplicate=2, no_time=2, no_package=1, parent_removed=2
    )
    rerun_report = sorted(rows(quality_impact_report(spark, output_dir)))
    assert rerun_report == [
        (metric, clean_value, clean_value) for metric, _, clean_value in report
    ]


def test_restates_only_days_with_changed_counts(spark, tmp_path):
    builder = NetworkBuilder()
    for day_offset in range(3):
        builder.attempt(attempt_time=NOON + day_offset * ONE_DAY)
    builder.record(ATTEMPTS, 2, 1, attempt_time="n/a")
    builder.record(ATTEMPTS, 1, 1, **failed())
    builder.record(ATTEMPTS, 3, 2, attempt_time=NOON + ONE_DAY, package_id=7)
    builder.record(ATTEMPTS, 4, 3, attempt_time=NOON + 2 * ONE_DAY, **failed())
    builder.record(ATTEMPTS, 5, 3, status=None)
    assert unordered(rows(restate_daily_success(spark, builder.write(tmp_path)))) == [
        (None, 0, 1, 0, 1),
        (MONDAY, 1, 0, 1, 0),
        (MONDAY + 2 * ONE_DAY, 1, 1, 1, 0),
    ]


def test_feed_quality_counts_duplicates_once_per_defect_and_one_day_lag_is_not_late(
    spark, tmp_path
):
    builder = NetworkBuilder()
    for _ in range(3):
        builder.record(ATTEMPTS, 1, None, NOON, attempt_time="n/a", failure_reason="")
    builder.record(ATTEMPTS, 2, 1, NOON.replace(minute=59), attempt_time=None)
    builder.record(ATTEMPTS, 3, 1, NOON + ONE_DAY)
    builder.record(ATTEMPTS, 4, 1, NOON.replace(second=1) + ONE_DAY)
    assert sorted(rows(stream_feed_quality(spark, builder.write(tmp_path)))) == [
        (NOON, 2, 2, 2, 1, 1, 0),
        (NOON + ONE_DAY, 2, 0, 0, 0, 0, 1),
    ]


def test_dimension_history_creates_version_for_every_change_including_reverts(
    spark, tmp_path
):
    builder = NetworkBuilder()
    builder.station(daily_capacity=10, opened_date=None)
    records = [(5, 10), (1, 10), (2, 20), (2, 20), (3, 20), (4, None)]
    for record_id, capacity in records:
        overrides = dict(daily_capacity=capacity, opened_date="n/a")
        builder.record(STATIONS, record_id, 1, NOON - record_id * ONE_DAY, **overrides)
    builder.record(DRIVERS, 1, 7, NOON)
    data_dir = builder.write(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert sorted(rows(build_dimension_history(spark, data_dir, output_dir))) == [
            ("delivery_stations", 1, 1, None, None, NOON - 2 * ONE_DAY, 10, None),
            (
                "delivery_stations",
                1,
                2,
                2,
                NOON - 2 * ONE_DAY,
                NOON - 5 * ONE_DAY,
                20,
                None,
            ),
            ("delivery_stations", 1, 3, 5, NOON - 5 * ONE_DAY, None, 10, None),
            ("drivers", 7, 1, 1, NOON, None, None, 1),
        ]
    rejected_df = spark.read.parquet(f"{output_dir}/history_rejected/delivery_stations")
    assert rows(rejected_df, "record_id", "reject_reason") == [
        (4, "missing daily_capacity")
    ]
