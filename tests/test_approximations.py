"""Tests that approximate aggregations stay within their stated error bounds."""

import pytest

from parcelscope import queries
from parcelscope.jobs.marts import approx_attempted_packages
from tests.awkward import build_edge_case_network
from tests.brute_force import is_near_quantile
from tests.support import connect_duckdb, rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.1")
    return build_edge_case_network().write(tmp_path_factory.mktemp("awkward"))


def assert_quantiles(result_df, exact, probabilities, rank_error):
    values_by_key = dict(exact.fetchall())
    approx_rows = rows(result_df)
    assert sorted(key for key, *_ in approx_rows) == sorted(values_by_key)
    for key, count, *estimates in approx_rows:
        assert count == len(values_by_key[key]) and estimates == sorted(estimates)
        for estimate, probability in zip(estimates, probabilities, strict=True):
            assert is_near_quantile(
                estimate, values_by_key[key], probability, rank_error
            )


def test_overrun_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT station_code, list(100 * (actual_duration_min / planned_duration_min - 1))
        FROM routes JOIN delivery_stations USING (station_id)
        WHERE actual_duration_min > 0 AND planned_duration_min > 0
        GROUP BY ALL
        """)
    result_df = queries.approx_overrun_quantiles(spark, folder)
    assert_quantiles(result_df, exact, [0.5, 0.9, 0.99], rank_error=0.005)


def test_delivery_time_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT dest_zip, list(floor(epoch(attempt_time::TIME)))
        FROM delivery_attempts JOIN packages USING (package_id)
        WHERE status = 'delivered' AND attempt_time NOTNULL
        GROUP BY ALL
        """)
    result_df = queries.approx_delivery_time_quantiles(spark, folder)
    assert_quantiles(result_df, exact, [0.1, 0.5, 0.9], rank_error=0.01)


def test_estimates_distinct_packages_from_bounded_size_daily_sketches(
    spark, folder, tmp_path
):
    exact = connect_duckdb(folder).sql("""
        SELECT period, count(*), count(DISTINCT package_id)
        FROM (
            SELECT package_id, attempt_time::DATE::TEXT AS d, unnest([d, d[:7], 'all']) AS period
            FROM delivery_attempts
            WHERE attempt_time NOTNULL
        )
        GROUP BY ALL
        ORDER BY period
        """)
    result_df = approx_attempted_packages(spark, folder, str(tmp_path))
    expected = [
        (*row[:2], pytest.approx(row[2], rel=0.05, abs=2)) for row in exact.fetchall()
    ]
    assert sorted(rows(result_df, "period", "attempts", "packages")) == expected
    sketches = rows(
        spark.read.parquet(str(tmp_path / "daily_package_sketches")), "sketch"
    )
    num_registers, header_bytes = 2**14, 40
    assert max(len(sketch) for (sketch,) in sketches) <= num_registers + header_bytes
