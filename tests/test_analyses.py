"""Hand-computed test cases that catch bugs a query could share with its reference SQL."""

from datetime import date, datetime, timedelta

import pytest

from parcelscope.analyses.capacity import growth, overload
from parcelscope.analyses.drivers import leaderboards, tenure
from parcelscope.analyses.failures import reasons, reattempts, remedies, timing
from parcelscope.analyses.kpis import headline, punctuality
from parcelscope.analyses.quality import consistency
from parcelscope.analyses.stations import rankings, scorecard
from tests.support import MONDAY, NetworkBuilder, failed, rows, unordered


@pytest.fixture
def sketch():
    return NetworkBuilder()


def date_at_offset(offset):
    return MONDAY + timedelta(offset)


def add_station_with_weekly_volumes(builder, volumes, days_a_week=1, **station_values):
    """Add a station and its routes, with `volumes` giving the daily volume for each week."""
    station_id = builder.station(**station_values)
    for week, volume in enumerate(volumes):
        for weekday in range(days_a_week):
            builder.tour(
                volume,
                station_id=station_id,
                route_date=date_at_offset(7 * week + weekday),
            )


def test_empty_attempts_return_zero_totals_and_null_metrics(spark, sketch):
    network = sketch.network(spark)
    assert rows(consistency.status_reason_violations(network)) == [(None, None)]
    assert rows(headline.first_attempt_success(network)) == [(0, None)]
    assert rows(headline.undelivered_rate(network)) == [(0, None, None)]


def test_each_kpi_has_its_own_denominator(spark, sketch):
    on_time_id, late_id, failed_twice_id, failed_once_id, _ = (
        sketch.package() for _ in range(5)
    )
    sketch.attempt(package_id=on_time_id, attempt_time=datetime(2026, 3, 2, 23, 59))
    for package_id in (late_id, failed_twice_id, failed_once_id):
        sketch.attempt(package_id=package_id, **failed())
    sketch.attempt(
        package_id=late_id, attempt_number=2, attempt_time=datetime(2026, 3, 3)
    )
    sketch.attempt(package_id=failed_twice_id, attempt_number=2, **failed())
    network = sketch.network(spark)

    assert rows(consistency.packages_without_attempts(network)) == [(1,)]
    assert rows(headline.first_attempt_success(network)) == [(4, 25.0)]
    assert rows(headline.on_time_delivery(network)) == [(2, 50.0)]
    assert rows(headline.undelivered_rate(network)) == [(4, 2, 50.0)]


def test_on_time_delivery_uses_earliest_delivery(spark, sketch):
    sketch.package()
    sketch.attempt(attempt_time=datetime(2026, 3, 3, 9))
    sketch.attempt(attempt_time=datetime(2026, 3, 2, 9))
    assert rows(headline.on_time_delivery(sketch.network(spark))) == [(1, 100.0)]


def test_weekly_volume_splits_at_year_boundary_and_sorts_nulls_first(spark, sketch):
    for route_date in (date(2026, 1, 5), date(2026, 1, 4), date(2025, 12, 31), None):
        sketch.tour(1, route_date=route_date)
    weeks = rows(headline.weekly_volume(sketch.network(spark)), "year_week")
    assert weeks == [(None,), ("2025-52",), ("2026-00",), ("2026-01",)]


def test_package_is_overdue_from_promised_date_until_day_before_delivery(spark, sketch):
    sketch.station()
    sketch.route(route_date=date_at_offset(3))
    sketch.attempt(package_id=sketch.package(), attempt_time=datetime(2026, 3, 4, 9))
    sketch.attempt(package_id=sketch.package(), attempt_time=None)
    sketch.package(promised_date=date_at_offset(1))
    sketch.package(promised_date=date_at_offset(4))
    overdue_df = punctuality.overdue_packages_by_day(sketch.network(spark)).drop(
        "station_code"
    )
    assert sorted(rows(overdue_df)) == [
        (date_at_offset(0), 1, 1),
        (date_at_offset(1), 2, 1),
        (date_at_offset(2), 1, 0),
        (date_at_offset(3), 1, 0),
    ]


def test_route_overrun_average_is_not_weighted_by_duration_or_packages(spark, sketch):
    sketch.station()
    sketch.tour(1, planned_duration_min=100, actual_duration_min=150)
    sketch.tour(3, planned_duration_min=400, actual_duration_min=400)
    sketch.tour(0, planned_duration_min=0)
    scorecard_df = scorecard.station_scorecard(sketch.network(spark))
    assert rows(scorecard_df, "packages", "avg_route_overrun_pct") == [(4, 25.0)]


def test_utilization_skips_idle_days_and_sorts_zero_capacity_last(spark, sketch):
    add_station_with_weekly_volumes(sketch, [1], daily_capacity=0)
    add_station_with_weekly_volumes(sketch, [4, 0, 8], daily_capacity=10)
    assert rows(scorecard.capacity_utilization(sketch.network(spark))) == [
        ("S2", 10, 6.0, 60.0, 80.0),
        ("S1", 0, 1.0, None, None),
    ]


def test_rank_correlation_is_null_when_one_rank_is_constant(spark, sketch):
    add_station_with_weekly_volumes(sketch, [1, 2])
    add_station_with_weekly_volumes(sketch, [3, 4])
    assert rows(rankings.utilization_failure_correlation(sketch.network(spark))) == [
        (2, None)
    ]


def test_unknown_and_null_reasons_count_only_in_zone_total(spark, sketch):
    sketch.package(route_id=sketch.route(station_id=sketch.station()))
    for reason in ("access_problem", "weather", None):
        sketch.attempt(**failed(reason))
    network = sketch.network(spark)
    assert rows(reasons.failures_by_zone(network)) == [("urban", 3, 0, 1, 0, 0, 0)]
    assert rows(reasons.failure_reasons(network), "pct_of_failures") == [(33.3,)] * 3
    assert rows(reasons.failure_pareto(network)) == [
        (None, 1, 33.3),
        ("access_problem", 1, 66.7),
        ("weather", 1, 100.0),
    ]


def test_weekdays_sort_from_sunday_with_null_timestamps_first(spark, sketch):
    for day_of_march in (7, 8, 9):
        sketch.attempt(attempt_time=datetime(2026, 3, day_of_march, 12))
    sketch.attempt(attempt_time=None, **failed())
    rates = rows(
        timing.failures_by_weekday(sketch.network(spark)), "weekday", "failure_rate_pct"
    )
    assert rates == [("Sun", 100.0), ("Sun", 0.0), ("Mon", 0.0), ("Sat", 0.0)]


def test_costs_round_half_up_and_network_total_is_rounded_once(spark, sketch):
    for retries in (1, 3, 5):
        package_id = sketch.package(route_id=sketch.route(station_id=sketch.station()))
        for attempt_number in [2] * retries + [3]:
            sketch.attempt(package_id=package_id, attempt_number=attempt_number)
    network = sketch.network(spark)
    costs_df = reattempts.reattempt_cost(network)
    assert rows(costs_df) == [("S3", 5, 13.0), ("S2", 3, 8.0), ("S1", 1, 3.0)]
    assert set(rows(reattempts.reattempt_cost_share(network), "network_cost_eur")) == {
        (23.0,)
    }
    assert rows(reattempts.reattempt_cost(network, unit_cost=0.3))[0] == ("S3", 5, 2.0)


def test_reattempts_are_allocated_across_preceding_failures(spark, sketch):
    sketch.package(route_id=sketch.route(station_id=sketch.station()))
    for reason in ("address_issue", "out_of_time", "out_of_time", "weather"):
        sketch.attempt(**failed(reason))
    for package_id in (1, sketch.package()):
        sketch.attempt(package_id=package_id, attempt_number=2)
    assert sorted(
        rows(remedies.countermeasure_budget(sketch.network(spark), unit_cost=4))
    ) == [
        ("S1", "address_validation", 0.25, 1.0, 12.5),
        ("S1", "route_planning", 0.5, 2.0, 25.0),
        ("S1", "unexplained", 1.25, 5.0, 62.5),
    ]


def test_delivery_window_cannot_span_hour_without_attempts(spark, sketch):
    sketch.package(route_id=sketch.route(station_id=sketch.station()))
    for hour, outcome in ((8, {}), (10, {}), (11, failed()), (12, {})):
        sketch.attempt(attempt_time=datetime(2026, 3, 2, hour), **outcome)
    best_windows_df = remedies.best_delivery_windows(
        sketch.network(spark), hours=2, min_attempts=1
    )
    assert rows(best_windows_df) == [("urban", "weekday", 10, 12, 2, 50.0, -25.0)]


def test_same_failure_rate_is_anomalous_only_at_high_volume(spark, sketch):
    for num_packages in (200, 10):
        station_id = sketch.station()
        sketch.tour(400, failures=20, station_id=station_id)
        sketch.tour(
            num_packages,
            num_packages // 5,
            station_id=station_id,
            route_date=date_at_offset(28),
        )
    anomalies_df = remedies.unusual_failure_days(sketch.network(spark)).drop("score")
    assert rows(anomalies_df) == [("S1", date_at_offset(28), 200, 40, 20.0, 5.0)]


def test_learning_curve_baseline_is_experienced_drivers_at_same_station(spark, sketch):
    rookie_id = sketch.driver(hire_date=date_at_offset(-30))
    experienced_id = sketch.driver()
    sketch.tour(4, failures=3, station_id=1, driver_id=rookie_id)
    sketch.tour(4, failures=2, station_id=1, driver_id=experienced_id)
    sketch.tour(4, failures=0, station_id=2, driver_id=experienced_id)
    curve_df = tenure.driver_learning_curve(sketch.network(spark))
    assert rows(curve_df) == [(1, 4, 75.0, 50.0, 25.0), (12, 8, 25.0, 25.0, 0.0)]


def test_tenure_upper_bounds_are_exclusive_and_configurable(spark, sketch):
    for days in (-1, 0, 89, 90, 364, 365):
        sketch.tour(
            1,
            failures=int(days < 0),
            driver_id=sketch.driver(hire_date=date_at_offset(-days)),
        )
    sketch.tour(1, driver_id=sketch.driver(hire_date=None))
    network = sketch.network(spark)
    assert rows(tenure.success_by_tenure(network)) == [
        ("1: rookie (<90d)", 3, 66.67),
        ("2: developing (90-365d)", 2, 100.0),
        ("3: experienced (>1y)", 2, 100.0),
    ]
    assert rows(tenure.tenure_gap(network, bounds=(30, 180))) == [(50.0, 100.0, 50.0)]


def test_leaderboard_requires_500_attempts_and_lists_driver_once(spark, sketch):
    sketch.station()
    for attempts in (499, 500):
        sketch.tour(attempts, driver_id=sketch.driver())
    leaderboard_df = leaderboards.driver_leaderboard(sketch.network(spark))
    assert rows(leaderboard_df, "cohort", "attempts") == [("top 5", 500)]


def test_leaderboard_ties_on_rounded_success_rate(spark, sketch):
    sketch.station()
    for attempts, failures in ((1011, 101), (1001, 100), (500, 100), (500, 150)):
        sketch.tour(attempts, failures, driver_id=sketch.driver())
    network = sketch.network(spark)
    tied_rows = rows(
        leaderboards.driver_leaderboard(network, k=1), "cohort", "success_pct"
    )
    assert tied_rows == [("top 1", 90.01), ("top 1", 90.01), ("bottom 1", 70.0)]
    strict_rows = rows(
        leaderboards.driver_leaderboard_strict(network, k=1), "driver_id", "place"
    )
    assert sorted(strict_rows) == [(1, 1), (4, 4)]


def test_growth_is_arithmetic_mean_over_observed_weeks(spark, sketch):
    for volumes in ([100, 200, 100], [100, 0, 121], [100, 101, 107, 108], [100]):
        add_station_with_weekly_volumes(sketch, volumes)
    network = sketch.network(spark)
    assert rows(growth.weekly_growth(network)) == [
        ("S1", 25.0),
        ("S2", 21.0),
        ("S3", 2.62),
    ]
    unrounded = rows(
        growth.capacity_runway(network), "station_code", "avg_weekly_growth_pct"
    )
    assert dict(unrounded)["S3"] == 2.63


def test_runway_is_truncated_zero_at_capacity_and_null_without_growth(spark, sketch):
    cases = [
        ([100, 110], 200, 6),
        ([100, 110], 130, 1),
        ([100, 110], 111, 0),
        ([100, 110], 110, 0),
        ([110, 100], 200, None),
        ([110, 100], 100, 0),
        ([100, 110, 99], 200, None),
    ]
    for volumes, capacity, _ in cases:
        add_station_with_weekly_volumes(
            sketch, volumes, days_a_week=6, daily_capacity=capacity
        )
    runway_df = growth.capacity_runway(sketch.network(spark))
    expected = [
        (weeks, f"S{station_id}") for station_id, (_, _, weeks) in enumerate(cases, 1)
    ]
    assert rows(runway_df, "weeks_until_capacity", "station_code") == unordered(
        expected
    )


def test_idle_days_do_not_reset_overload_streak_or_backlog(spark, sketch):
    add_station_with_weekly_volumes(sketch, [12, 0, 10, 9, 11], daily_capacity=10)
    network = sketch.network(spark)
    assert sorted(rows(overload.overload_streaks(network))) == [
        ("S1", date_at_offset(0), date_at_offset(14), 2, 12, False),
        ("S1", date_at_offset(28), date_at_offset(28), 1, 11, True),
    ]
    backlog_df = overload.station_backlog(network).orderBy("route_date")
    assert rows(backlog_df, "backlog") == [(2,), (2,), (1,), (2,)]
