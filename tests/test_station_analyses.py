"""Station, route and capacity analyses, tested on small hand-verifiable networks."""

from datetime import date, timedelta

import pytest

from parcelscope.analyses.capacity import growth
from parcelscope.analyses.capacity.backtest import runway_backtest
from parcelscope.analyses.capacity.overload import overload_effect
from parcelscope.analyses.kpis.bridge import weekly_success_bridge
from parcelscope.analyses.stations import rankings
from parcelscope.analyses.stations.routes import route_efficiency
from parcelscope.jobs import reports
from parcelscope.jobs.marts import station_daily_kpis
from parcelscope.streaming.stations import stream_capacity_alerts
from tests.support import MONDAY, NetworkBuilder, assert_same_rows, rows


def week_start(week_offset):
    return MONDAY + timedelta(weeks=week_offset)


def add_station_with_weekly_routes(
    builder, capacity, volumes, failures=0, **route_overrides
):
    """Add a station with one route per entry in `volumes`, in consecutive weeks."""
    station_id = builder.station(daily_capacity=capacity)
    for week_offset, volume in enumerate(volumes):
        builder.tour(
            volume,
            failures,
            station_id=station_id,
            route_date=week_start(week_offset),
            **route_overrides,
        )


def build_near_capacity_network():
    builder = NetworkBuilder()
    add_station_with_weekly_routes(builder, 10, [50, 9, 9, 9, 9, 9, 9])
    add_station_with_weekly_routes(builder, 10, [9, 10])
    add_station_with_weekly_routes(builder, 10, [10, 10])
    add_station_with_weekly_routes(builder, 0, [1])
    add_station_with_weekly_routes(builder, 10, [])
    return builder


def test_capacity_status_is_ok_at_90_percent_and_over_at_100_percent(spark):
    assert sorted(
        rows(growth.capacity_status(build_near_capacity_network().network(spark)))
    ) == [
        ("S1", 90.0, "ok"),
        ("S2", 95.0, "hot"),
        ("S3", 100.0, "over"),
        ("S4", None, "over"),
    ]


def test_station_with_one_week_of_history_is_too_new_even_when_full(spark, tmp_path):
    report_df = reports.capacity_planning_report(
        spark, build_near_capacity_network().write(tmp_path)
    )
    assert sorted(rows(report_df)) == [
        ("filling", 1, 10, 9.5),
        ("full", 1, 10, 10.0),
        ("no_breach", 1, 10, 9.0),
        ("too_new", 1, 0, 1.0),
    ]


def test_scenarios_apply_compound_growth_to_current_volume(spark):
    scenarios_df = growth.capacity_scenarios(
        build_near_capacity_network().network(spark)
    )
    assert scenarios_df.count() == 4 * 9
    filtered_df = scenarios_df.filter(
        "weekly_growth_pct = 5 AND weeks_ahead = 4 AND station_code > 'S2'"
    )
    full_station_row = ("S3", 5, 4, 12.1550625, 121.550625, 13.505625)
    assert_same_rows(
        sorted(rows(filtered_df)),
        [full_station_row, ("S4", 5, 4, 1.21550625, None, 1.3505625)],
    )


def test_rankings_skip_after_ties_sort_nulls_last_and_use_rank_correlation(spark):
    builder = NetworkBuilder()
    add_station_with_weekly_routes(
        builder, 4, [2, 4], failures=1, actual_duration_min=150
    )
    add_station_with_weekly_routes(builder, 4, [3, 3], planned_duration_min=0)
    add_station_with_weekly_routes(builder, 0, [1, 2])
    add_station_with_weekly_routes(builder, 1, [9], failures=9)
    builder.attempt(package_id=7, attempt_number=2)
    network = builder.network(spark)
    assert sorted(rows(rankings.station_rankings(network))) == [
        ("S1", 1, 1, 1, 1, 2),
        ("S2", 1, 3, 2, 3, 1),
        ("S3", 3, 1, 2, 2, 2),
    ]
    assert rows(rankings.utilization_failure_correlation(network)) == [(3, 0.5)]


def test_weekly_trend_skips_missing_weeks_and_splits_at_year_boundary(spark):
    builder = NetworkBuilder()
    builder.station()
    route_dates = (
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 1, 5),
        MONDAY,
        week_start(1),
    )
    for route_date, volume in zip(route_dates, (32, 33, 11, 4, 4)):
        builder.tour(volume, route_date=route_date)
    assert sorted(rows(growth.station_weekly_trend(builder.network(spark)))) == [
        ("S1", "2025-52", 32, None, None, 32.0),
        ("S1", "2026-00", 33, 32, 3.13, 32.5),
        ("S1", "2026-01", 11, 33, -66.67, 76 / 3),
        ("S1", "2026-09", 4, 11, -63.64, 20.0),
        ("S1", "2026-10", 4, 4, 0.0, 13.0),
    ]


def test_backtest_has_no_lookahead_bias(spark):
    builder = NetworkBuilder()
    add_station_with_weekly_routes(builder, 13, [2, 4, 3, 43, 1])
    # Growth to date is 100%, 37.5%, then 469%; current volume is 3, 3, 13, then 10.6.
    assert sorted(rows(runway_backtest(builder.network(spark)))) == [
        ("S1", week_start(1), 2, week_start(3), 2, 3, 0),
        ("S1", week_start(2), 4, week_start(3), 1, 2, 3),
        ("S1", week_start(3), 0, week_start(3), 0, 1, 0),
        ("S1", week_start(4), 0, None, None, 0, None),
    ]


def test_rate_and_mix_effects_sum_to_total_change_when_stations_enter_and_exit(spark):
    builder = NetworkBuilder()
    continuing_id, exiting_id, entering_id = (builder.station() for _ in range(3))
    builder.tour(4, failures=2, station_id=continuing_id)
    builder.tour(4, station_id=exiting_id)
    builder.tour(3, station_id=continuing_id, route_date=week_start(3))
    builder.tour(1, failures=1, station_id=entering_id, route_date=week_start(3))
    # The network-wide success rate stays at 75%.
    assert sorted(rows(weekly_success_bridge(builder.network(spark)))) == [
        ("2026-12", "S1", 3, 4, 37.5, -6.25),
        ("2026-12", "S2", 0, 4, 0.0, -12.5),
        ("2026-12", "S3", 1, 0, 0.0, -18.75),
    ]


def build_high_utilization_network():
    """Build a network where a station with capacity 20 has days of 18, 19 and 20 packages.

    The 19-package day includes a rookie driver, and the 20-package day has an unknown driver.
    """
    builder = NetworkBuilder()
    builder.station(daily_capacity=20)
    builder.station()
    builder.driver(hire_date=MONDAY - timedelta(90))
    rookie_id = builder.driver(hire_date=week_start(1) - timedelta(89))
    for _ in range(2):
        builder.tour(9)
    builder.tour(15, route_date=week_start(1))
    builder.tour(
        4,
        failures=1,
        driver_id=rookie_id,
        route_date=week_start(1),
        planned_duration_min=0,
    )
    builder.package(route_id=builder.tour(19, driver_id=9, route_date=week_start(2)))
    builder.route(route_date=week_start(3), actual_duration_min=161)
    builder.tour(8, route_date=None)
    builder.attempt(package_id=1, attempt_number=2, attempt_time=None)
    return builder


def test_load_bands_include_unattempted_packages_and_90_day_tenure_is_seasoned(spark):
    assert sorted(
        rows(overload_effect(build_high_utilization_network().network(spark)))
    ) == [
        ("hot", "rookie", 1, 4, 25.0),
        ("hot", "seasoned", 1, 15, 0.0),
        ("ok", "seasoned", 2, 18, 0.0),
        ("over", "unknown", 1, 19, 0.0),
    ]


def test_capacity_alerts_trigger_above_90_percent(spark, tmp_path):
    alerts_df = stream_capacity_alerts(
        spark, build_high_utilization_network().write(tmp_path)
    )
    assert sorted(rows(alerts_df)) == [
        ("S1", week_start(1), 19, 20, "hot"),
        ("S1", week_start(2), 20, 20, "over"),
    ]


def test_daily_kpis_include_day_with_only_an_empty_route(spark, tmp_path):
    assert sorted(
        rows(
            station_daily_kpis(spark, build_high_utilization_network().write(tmp_path))
        )
    ) == [
        ("S1", MONDAY, 2, 1, 200, 220, 18, 18, 1, 100.0, 90.0),
        ("S1", week_start(1), 2, 2, 100, 220, 19, 19, 0, 1800 / 19, 95.0),
        ("S1", week_start(2), 1, 1, 100, 110, 20, 19, 0, 100.0, 100.0),
        ("S1", week_start(3), 1, 1, 100, 161, 0, 0, 0, None, 0.0),
    ]


def test_station_report_includes_idle_stations_and_skips_unplanned_routes(
    spark, tmp_path
):
    report_df = reports.station_performance_report(
        spark, build_high_utilization_network().write(tmp_path)
    )
    # 63 of 64 delivered; five routes overrun by 10% and one by 61%; 19 packages per day.
    assert sorted(rows(report_df)) == [
        ("S1", 98.44, 18.5, 95.0, True),
        ("S2", None, None, None, None),
    ]


def test_route_percentile_ties_on_equal_ratios_and_is_null_for_invalid_durations(spark):
    builder = NetworkBuilder()
    builder.tour(4, failures=1, planned_duration_min=30, actual_duration_min=40)
    for planned, actual in ((90, 120), (100, 50), (0, 60), (100, 0)):
        builder.route(planned_duration_min=planned, actual_duration_min=actual)
    one_third_pct = pytest.approx(100 / 3)
    assert sorted(rows(route_efficiency(builder.network(spark)))) == [
        (1, 1, 4, 15.0, one_third_pct, 100.0, 75.0),
        (2, 1, 0, 5.0, one_third_pct, 100.0, None),
        (3, 1, 0, 12.0, -50.0, one_third_pct, None),
        (4, 1, 0, 10.0, None, None, None),
        (5, 1, 0, None, None, None, None),
    ]


def test_driver_report_aggregates_cohorts_and_includes_ties_in_top_group(
    spark, tmp_path
):
    builder = NetworkBuilder()
    builder.station()
    for failures in (0, 0, 0, 0, 5, 5, 50):
        builder.tour(500, failures, driver_id=builder.driver(hire_date=None))
    builder.tour(499, 499, driver_id=builder.driver(hire_date=week_start(1)))
    assert sorted(rows(reports.driver_report(spark, builder.write(tmp_path)))) == [
        ("1: rookie (<90d)", 499, 0.0),
        ("3: experienced (>1y)", 3_500, 98.29),
        ("bottom 5", 500, 90.0),
        ("top 5", 3_000, 99.67),
    ]
