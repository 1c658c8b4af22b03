"""Tests for failure analyses by reason, time and location, with hand-computed results."""

from datetime import datetime, timedelta

from parcelscope.analyses.drivers.tenure import driver_learning_curve
from parcelscope.analyses.failures import postal_codes, reasons, timing
from parcelscope.analyses.failures.reattempts import reattempt_recovery
from parcelscope.analyses.failures.remedies import unusual_failure_days
from parcelscope.jobs.reports import failure_analysis_report
from tests.support import MONDAY, NetworkBuilder, failed, rows, unordered

FRIDAY_NIGHT = datetime(2026, 3, 6, 23, 59, 59)
SATURDAY = datetime(2026, 3, 7)


def build_two_zone_network():
    """Build a network with urban, rural and orphan packages, plus an orphan attempt."""
    builder = NetworkBuilder()
    for zone_type, service_type in (("urban", "standard"), ("rural", "Standard")):
        route_id = builder.route(station_id=builder.station(zone_type=zone_type))
        builder.package(route_id=route_id, service_type=service_type)
    builder.package(route_id=9)
    attempts = [
        *[(1, FRIDAY_NIGHT, failed())] * 15,
        (2, SATURDAY, failed()),
        (2, SATURDAY, failed(None)),
        (2, SATURDAY, {"failure_reason": "customer_not_home"}),
        (3, None, failed()),
        (9, FRIDAY_NIGHT, {}),
        (1, SATURDAY, {"attempt_number": 2, **failed()}),
    ]
    for package_id, attempt_time, overrides in attempts:
        builder.attempt(package_id=package_id, attempt_time=attempt_time, **overrides)
    return builder


def test_zone_shares_round_half_up_and_include_null_reason(spark):
    assert unordered(
        rows(reasons.reason_zone_share(build_two_zone_network().network(spark)))
    ) == [
        (None, "rural", 1, 100.0),
        ("customer_not_home", "rural", 1, 6.3),
        ("customer_not_home", "urban", 15, 93.8),
    ]


def test_failures_by_day_type_splits_at_midnight_and_includes_orphan_attempts(spark):
    assert sorted(
        rows(timing.failures_by_day_type(build_two_zone_network().network(spark)))
    ) == [
        ("weekday", 16, 93.75, 93.75),
        ("weekend", 3, 66.67, 33.33),
    ]


def test_failures_by_hour_requires_timestamp_and_matching_station(spark):
    assert sorted(
        rows(timing.failures_by_hour(build_two_zone_network().network(spark)))
    ) == [
        ("rural", "weekend", 0, 3, 2, 1, 200 / 3),
        ("urban", "weekday", 23, 15, 15, 15, 100.0),
    ]


def test_failures_by_service_type_requires_matching_package_but_not_route(spark):
    actual = rows(
        reasons.failures_by_service_type(build_two_zone_network().network(spark))
    )
    assert sorted(actual) == [("Standard", 3, 66.67), ("standard", 16, 100.0)]


def test_failure_report_excludes_orphans_only_from_zones_and_costs(spark, tmp_path):
    assert unordered(
        rows(failure_analysis_report(spark, build_two_zone_network().write(tmp_path)))
    ) == [
        ("cost", "S1", 3.0),
        *(("reason", None, 1.0), ("reason", "customer_not_home", 17.0)),
        *(
            ("weekday", None, 100.0),
            ("weekday", "Fri", 93.75),
            ("weekday", "Sat", 66.67),
        ),
        *(("zone", "rural", 2.0), ("zone", "urban", 15.0)),
    ]


def test_recovery_uses_earliest_attempts_and_allows_negative_wait_times(spark):
    builder = NetworkBuilder()
    attempts_by_package = {
        1: [(1, 0, failed()), (1, 0, {}), (2, 25, failed()), (2, 24.5, {})],
        2: [(1, 0, failed()), (2, -1.5, failed())],
        3: [(1, 0, failed()), (2, None, {})],
        4: [(1, None, {}), (1, 0, failed(None))],
        5: [(1, 0, {}), (1, 0, failed())],
    }
    for package_id, attempts in attempts_by_package.items():
        for attempt_number, hours, overrides in attempts:
            attempt_time = None if hours is None else SATURDAY + timedelta(hours=hours)
            attempt_values = dict(
                attempt_number=attempt_number, attempt_time=attempt_time, **overrides
            )
            builder.attempt(package_id=package_id, **attempt_values)
    assert unordered(rows(reattempt_recovery(builder.network(spark)))) == [
        (None, 1, 0, 0, None, None),
        ("customer_not_home", 3, 2, 1, 50.0, 11.5),
    ]


def test_hotspots_break_ties_by_fewer_packages_then_zip_code_point_order(spark):
    builder = NetworkBuilder()
    builder.station()
    for zip_code, packages, failures in [
        ("z", 4, 2),
        ("A", 2, 1),
        *((c, 1, 1) for c in "éaB1"),
    ]:
        builder.tour(packages, failures, dest_zip=zip_code)
    for _ in range(3):
        builder.attempt(package_id=7, **failed())
        builder.attempt(
            package_id=builder.package(dest_zip="x"), **failed("out_of_time")
        )
    assert rows(
        postal_codes.zip_failure_hotspots(builder.network(spark)).orderBy("place")
    ) == [
        ("S1", "z", 1, 4, 2, 50.0),
        *(
            ("S1", zip_code, rank, 1, 1, 100.0)
            for rank, zip_code in enumerate("1Baé", 2)
        ),
    ]


def test_top_failure_zips_applies_failure_share_threshold(spark):
    builder = NetworkBuilder()
    for zip_code, failures in (("common", 1_496), ("notable", 3), ("rare", 1)):
        package_id = builder.package(dest_zip=zip_code)
        for _ in range(failures):
            builder.attempt(package_id=package_id, **failed())
    builder.attempt(package_id=9, **failed())
    actual = rows(postal_codes.top_failure_zips(builder.network(spark)))
    assert sorted(actual) == [("common", 1_496, 1_500), ("notable", 3, 1_500)]


def test_duplicate_attempts_do_not_affect_anomalies_or_learning_curve(spark):
    builder = NetworkBuilder()
    builder.station()
    experienced_id = builder.driver()
    rookie_id = builder.driver(hire_date=MONDAY)
    builder.tour(200, failures=10, driver_id=experienced_id)
    builder.tour(50, failures=20, driver_id=rookie_id, route_date=MONDAY + timedelta(1))
    for num_duplicates in (0, 1_000):
        for _ in range(num_duplicates):
            builder.attempt(package_id=1, **failed())
        network = builder.network(spark)
        (anomaly,) = rows(unusual_failure_days(network).drop("score"))
        assert anomaly == ("S1", MONDAY + timedelta(1), 50, 20, 40.0, 5.0)
        assert rows(driver_learning_curve(network)) == [
            (0, 50, 40, 5, 35),
            (12, 200, 5, 5, 0),
        ]
