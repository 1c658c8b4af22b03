"""Tests for data quality audits, using small networks with hand-computed results."""

from datetime import date, datetime, timedelta

from parcelscope.analyses.quality import consistency, constraints, operations
from parcelscope.jobs.reports import data_quality_report
from parcelscope.schema import ATTEMPTS, PACKAGES, ROUTES, STATIONS
from parcelscope.sources.feeds import read_tables
from tests.support import MONDAY, NetworkBuilder, failed, rows, unordered

NOON = datetime(2026, 3, 2, 12)


def get_violation_counts(audit_df):
    return {
        f"{table}.{column}": count for table, column, count in rows(audit_df) if count
    }


def build_inconsistent_network():
    """Build a network with an orphan route, two orphan packages and invalid attempts."""
    builder = NetworkBuilder()
    builder.station(zone_type="Urban")
    builder.route(station_id=9, route_date=None)
    builder.package(service_type="")
    for _ in range(2):
        builder.package(route_id=9)
    builder.attempt(failure_reason="")
    builder.attempt(attempt_time=None, **failed(None))
    builder.attempt(attempt_number=2, status="Failed")
    for _ in range(3):
        builder.attempt(package_id=9, attempt_number=0, **failed(None))
    return builder


def test_counts_total_orphan_inconsistent_and_duplicate_rows(spark):
    network = build_inconsistent_network().network(spark)
    assert rows(consistency.table_row_counts(network)) == [
        ("delivery_stations", 1),
        ("drivers", 0),
        ("routes", 1),
        ("packages", 3),
        ("delivery_attempts", 6),
    ]
    assert rows(consistency.orphan_packages(network)) == [(2,)]
    assert rows(consistency.status_reason_violations(network)) == [(1, 4)]
    assert sorted(rows(consistency.duplicate_attempts(network))) == [
        (1, 1, 2),
        (9, 0, 3),
    ]


def test_foreign_key_violations_do_not_cascade_to_child_rows(spark):
    audit_df = constraints.check_foreign_keys(
        build_inconsistent_network().network(spark)
    )
    assert audit_df.count() == 5
    assert get_violation_counts(audit_df) == {
        "routes.station_id": 1,
        "routes.driver_id": 1,
        "packages.route_id": 2,
        "delivery_attempts.package_id": 3,
    }


def test_domain_check_flags_wrong_case_and_empty_strings_but_not_nulls(spark):
    assert get_violation_counts(
        constraints.check_domains(build_inconsistent_network().network(spark))
    ) == {
        "delivery_stations.zone_type": 1,
        "packages.service_type": 1,
        "delivery_attempts.attempt_number": 3,
        "delivery_attempts.status": 1,
        "delivery_attempts.failure_reason": 1,
    }


def test_quality_report_flags_empty_table_and_counts_duplicate_keys(spark, tmp_path):
    assert sorted(
        rows(data_quality_report(spark, build_inconsistent_network().write(tmp_path)))
    ) == [
        ("delivered_with_reason", 1, False),
        ("duplicate_attempts", 2, False),
        ("failed_without_reason", 4, False),
        ("orphan_packages", 2, False),
        ("packages_without_attempts", 2, False),
        ("rows_delivery_attempts", 6, True),
        ("rows_delivery_stations", 1, True),
        ("rows_drivers", 0, False),
        ("rows_packages", 3, True),
        ("rows_routes", 1, True),
    ]


def build_dirty_feeds():
    builder = NetworkBuilder()
    for record_id, key, station_code in (
        (1, 1, "A"),
        (1, 1, "A"),
        (2, 1, "a"),
        (3, None, None),
    ):
        builder.record(STATIONS, record_id, key, station_code=station_code, city=" ")
    builder.record(STATIONS, 4, None, station_code="A ")
    for record_id, raw_value in enumerate(
        ("2026-02-30", "2026-3-2", "", None, "0001-01-01")
    ):
        builder.record(ROUTES, record_id, record_id, route_date=raw_value)
    for record_id, raw_value in enumerate(
        ("2026-03-02T23:59:59", "2026-03-02T24:00:00")
    ):
        builder.record(ATTEMPTS, record_id, 1, attempt_time=raw_value)
    builder.record(PACKAGES, 1, 1, dest_zip="")
    return builder


def test_unique_check_flags_duplicates_and_versions_but_not_nulls_or_inexact_matches(
    spark,
):
    audit_df = constraints.check_unique(build_dirty_feeds().feeds(spark))
    assert audit_df.count() == 6
    assert get_violation_counts(audit_df) == {
        "station_feed.station_id": 2,
        "station_feed.station_code": 1,
        "attempt_feed.attempt_id": 1,
    }


def test_not_null_check_flags_unparseable_dates_but_not_blank_strings(spark):
    audit_df = constraints.check_not_null(build_dirty_feeds().feeds(spark))
    assert audit_df.count() == 27
    assert get_violation_counts(audit_df) == {
        "station_feed.station_id": 2,
        "station_feed.station_code": 1,
        "route_feed.route_date": 4,
        "attempt_feed.attempt_time": 1,
    }


def test_read_tables_distinguishes_malformed_dates_from_nulls(spark, tmp_path):
    assert unordered(rows(read_tables(spark, build_dirty_feeds().write(tmp_path)))) == [
        ("attempt_feed", None, 1, 1),
        ("attempt_feed", MONDAY, 1, 0),
        ("package_feed", MONDAY, 1, 0),
        ("route_feed", None, 4, 3),
        ("route_feed", date(1, 1, 1), 1, 0),
        ("station_feed", MONDAY, 5, 0),
    ]


def test_sequence_audit_skips_time_based_rules_for_null_timestamps(spark):
    builder = NetworkBuilder()
    builder.route()
    attempts_by_package = {
        1: [(1, 0, "failed"), (2, 1, "delivered"), (2, 1, "failed")],
        2: [(2, None, "delivered")],
        3: [(1, 0, "delivered"), (2, 2, "failed"), (2, 3, "failed")],
        4: [(1, 1, "Delivered"), (1, 2, "failed"), (2, None, "failed")],
        9: [(1, 5, "failed"), (2, 5, "failed")],
    }
    for package_id, attempts in attempts_by_package.items():
        builder.package()
        for attempt_number, days, status in attempts:
            attempt_time = None if days is None else NOON + timedelta(days)
            attempt_values = dict(
                attempt_number=attempt_number, attempt_time=attempt_time, status=status
            )
            builder.attempt(package_id=package_id, **attempt_values)
    assert sorted(rows(operations.attempt_sequence_audit(builder.network(spark)))) == [
        (2, "second_without_first"),
        (3, "attempt_after_delivery"),
        (3, "second_not_next_day"),
        (4, "first_off_route_date"),
        (9, "second_not_next_day"),
    ]


def test_assignment_audit_lists_all_conflicting_routes_and_ignores_null_dates(spark):
    builder = NetworkBuilder()
    builder.driver(hire_date=MONDAY)
    for station_id in (1, 1, 2):
        builder.tour(1, station_id=station_id)
    for _ in range(2):
        builder.tour(1, route_date=None)
    builder.route(route_date=MONDAY - timedelta(1), actual_duration_min=0)
    assert sorted(rows(operations.route_assignment_audit(builder.network(spark)))) == [
        *(
            (1, "repeated_tour"),
            (1, "two_stations"),
            (2, "repeated_tour"),
            (2, "two_stations"),
        ),
        (3, "two_stations"),
        *((6, "bad_duration"), (6, "before_hire"), (6, "no_packages")),
    ]
