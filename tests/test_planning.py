"""Tests for service territories, rezoning and the expansion plan."""

from datetime import timedelta

import pytest

from parcelscope import read_network
from parcelscope.analyses.capacity.expansion import expansion_plan
from parcelscope.analyses.capacity.offers import QUOTE_SCHEMA, cheapest_expansion_offers
from parcelscope.analyses.capacity.territories import rezoning_plan, service_territories
from tests import brute_force
from tests.awkward import build_edge_case_network
from tests.support import MONDAY, NetworkBuilder, connect_duckdb, frame, rows

RECOMMENDATION_COLUMNS = (
    "station_id",
    "action",
    "weeks_until_capacity",
    "rezoned_per_day",
    "added_capacity",
)


def add_station(builder, capacity, volumes, zip_codes, weeks_ago=0):
    """Add a station with one day of volume per week, serving `zip_codes` on undated routes."""
    station_id = builder.station(daily_capacity=capacity)
    for week_offset, volume in enumerate(reversed(volumes), weeks_ago):
        route_date = MONDAY - timedelta(weeks=week_offset)
        builder.tour(volume, dest_zip="", station_id=station_id, route_date=route_date)
    for zip_code in zip_codes:
        builder.tour(20, dest_zip=zip_code, station_id=station_id, route_date=None)
    return station_id


def test_territories_connect_existing_stations_transitively_via_valid_zip_codes(spark):
    builder = NetworkBuilder()
    for zip_codes in (
        ["00001"],
        ["00001", "00002"],
        ["00002", "00003 "],
        ["00003 ", "00004"],
        [],
    ):
        add_station(builder, 10, [], zip_codes)
    builder.tour(19, dest_zip="00001", station_id=4)
    for zip_code in ("00001", "00004"):
        builder.tour(20, dest_zip=zip_code, station_id=99)
    assert sorted(rows(service_territories(builder.network(spark)))) == [
        (1, 1, 3, 30, 2),
        (2, 1, 3, 30, 2),
        (3, 1, 3, 30, 2),
        (4, 4, 1, 10, 1),
        (5, 5, 1, 10, 0),
    ]


def test_rezoning_reserves_shared_capacity_for_station_without_alternatives(spark):
    builder = NetworkBuilder()
    flexible_id = add_station(builder, 10, [14, 15], ["00001", "00002"])
    constrained_id = add_station(builder, -3, [5], ["00003"])
    shared_id = add_station(builder, 10, [5], ["00001", "00003"])
    idle_id = add_station(builder, 5, [], ["00002"])
    plan = rows(rezoning_plan(builder.network(spark)))
    assert sorted(plan) == [(flexible_id, idle_id, 5), (constrained_id, shared_id, 5)]


def test_rezoned_volume_equals_min_cut_on_edge_case_network(spark, tmp_path):
    data_dir = build_edge_case_network().write(tmp_path)
    from_clause = "packages JOIN routes USING (route_id) JOIN delivery_stations USING (station_id)"
    served_zips_sql = f"""
        SELECT station_id, dest_zip FROM {from_clause} WHERE dest_zip SIMILAR TO '[0-9]{{5}}'
        GROUP BY ALL HAVING count(*) >= 20
    """
    surplus_sql = f"""
        SELECT station_id, coalesce(ceil(list_avg(max_by(n, route_date, 6))), 0)::BIGINT
                           - greatest(any_value(daily_capacity), 0)
        FROM delivery_stations NATURAL LEFT JOIN (
            SELECT station_id, route_date, count(*) AS n FROM {from_clause} GROUP BY ALL)
        GROUP BY station_id
    """
    edges, surpluses = (
        connect_duckdb(data_dir).sql(query).fetchall()
        for query in (served_zips_sql, surplus_sql)
    )
    min_cut = brute_force.compute_min_cut(edges, dict(surpluses))
    plan = rows(rezoning_plan(read_network(spark, data_dir)))
    assert (
        brute_force.validate_and_sum_transfers(plan, edges, dict(surpluses))
        == min_cut
        > 0
    )


def test_rezoning_does_not_transfer_volume_through_full_station(spark):
    builder = NetworkBuilder()
    add_station(builder, 10, [20], ["00001"])
    add_station(builder, 10, [10], ["00001", "00002"])
    add_station(builder, 10, [1], ["00002"])
    assert rows(rezoning_plan(builder.network(spark))) == []


def test_expansion_recommends_smallest_sufficient_action(spark):
    builder = NetworkBuilder()
    rezonable_id = add_station(builder, 100, [110, 110], ["00001"])
    add_station(builder, 100, [70, 70], ["00001"])
    overloaded_id = add_station(builder, 100, [117, 117], ["00002"])
    add_station(builder, 500, [10, 10], ["00002"], weeks_ago=8)
    severely_overloaded_id = add_station(builder, 100, [180, 180], [])
    growing_id = add_station(builder, 120, [100, 102], [])
    assert rows(expansion_plan(builder.network(spark)), *RECOMMENDATION_COLUMNS) == [
        (rezonable_id, "rezone", 0, 20, 0),
        (overloaded_id, "upgrade", 0, 0, 30),
        (severely_overloaded_id, "new_station", 0, 0, 100),
        # 101 packages a day at 2% weekly growth is 129 after 12 weeks, which is 90% of 144.
        (growing_id, "upgrade", 8, 0, 24),
    ]


def test_expansion_uses_measured_growth_rate_for_fast_growing_station(spark):
    builder = NetworkBuilder()
    add_station(builder, 300, [100, 110, 121, 133, 146], [])
    (recommendation,) = expansion_plan(builder.network(spark)).collect()
    assert recommendation.weekly_growth_pct == pytest.approx(10, abs=0.1)
    # At 9.93% weekly growth, the recent mean of 122 reaches 300 in week 10 and 380 in week 12.
    assert (recommendation.weeks_until_capacity, recommendation.projected_daily) == (
        9,
        380,
    )
    assert (recommendation.action, recommendation.added_capacity) == ("upgrade", 123)


def test_expansion_returns_recommendation_when_projection_overflows(spark):
    builder = NetworkBuilder()
    add_station(builder, 0, [1, 400], ["00001"])
    add_station(builder, 100, [1, 1], ["00001"])
    plan_df = expansion_plan(builder.network(spark))
    assert rows(plan_df, "station_id", "action", "rezoned_per_day") == [
        (1, "new_station", 89)
    ]


def test_same_target_utilization_applies_to_selection_neighbours_and_sizing(spark):
    builder = NetworkBuilder()
    full_id = add_station(builder, 100, [100, 100], ["00001"])
    add_station(builder, 100, [89, 89], ["00001"])
    hot_id = add_station(builder, 100, [91, 91], ["00002"])
    add_station(builder, 100, [90, 90], ["00002"])
    plan_df = expansion_plan(builder.network(spark))
    assert rows(plan_df, *RECOMMENDATION_COLUMNS) == [
        (full_id, "upgrade", 0, 1, 10),
        (hot_id, "upgrade", None, 0, 2),
    ]


def test_spare_capacity_goes_to_station_it_fully_relieves_regardless_of_id_order(spark):
    builder = NetworkBuilder()
    for zip_code, volumes in (("00001", (100, 200, 80)), ("00002", (200, 100, 80))):
        for volume in volumes:
            add_station(builder, 100, [volume, volume], [zip_code])
    plan = rows(
        expansion_plan(builder.network(spark)),
        "current_daily",
        "action",
        "rezoned_per_day",
    )
    assert sorted(plan) == [(100, "rezone", 10)] * 2 + [(200, "new_station", 0)] * 2


def test_cheapest_offer_must_be_feasible_sufficient_and_priced(spark):
    builder = NetworkBuilder()
    for volume, zip_codes in ((100, ["00001"]), (100, []), (100, []), (10, ["00001"])):
        add_station(builder, 100, [volume, volume], zip_codes)
    offers = [
        *(
            (1, "upgrade", 50, 1, 10),
            (1, "rezone", 0, 5, None),
            (1, "rezone", 0, 5, None),
        ),
        *((2, "rezone", 1, 1, None), (2, "upgrade", 1, 1, 9), (2, "Upgrade", 1, 1, 10)),
        *(
            (2, "upgrade", None, 1, 10),
            (2, "upgrade", 0, 0, 10),
            (2, "upgrade", 70, 3, 10),
        ),
        *((2, "new_station", 99, 0, None), (4, "upgrade", 1, 1, None)),
    ]
    quotes_df = frame(
        spark,
        QUOTE_SCHEMA,
        [(quote_id, *offer) for quote_id, offer in enumerate(offers, 1)],
    )
    assert sorted(
        rows(cheapest_expansion_offers(builder.network(spark), quotes_df))
    ) == [
        (1, "S1", 10, "rezone", 2, "rezone", 50.0),
        (2, "S2", 10, "upgrade", 10, "new_station", 99.0),
        (3, "S3", 10, "upgrade", None, None, None),
    ]
