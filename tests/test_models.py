"""Test models against exact solutions where they exist, and on holdout accuracy otherwise."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelscope import read_network
from parcelscope.models.driver_effects import adjusted_driver_effects
from parcelscope.models.failure_odds import failure_factor_odds, fit_logistic
from parcelscope.models.failure_risk import failure_risk_model
from parcelscope.models.forecast import volume_forecast
from parcelscope.models.route_duration import route_duration_model
from parcelscope.models.zip_segments import zip_failure_segments
from parcelscope.schema import ATTEMPTS, FAILURE_REASONS, PACKAGES, ROUTES
from parcelscope.workspace import map_concurrently
from tests import brute_force
from tests.awkward import DAYS, build_edge_case_network
from tests.support import (
    MONDAY,
    NetworkBuilder,
    assert_same_rows,
    connect_duckdb,
    failed,
    rows,
)

LABELS_SQL = """(
    SELECT package_id, (arg_min(status, attempt_id) = 'failed')::INT AS y
    FROM delivery_attempts WHERE attempt_number = 1 GROUP BY ALL
)"""


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return build_edge_case_network().write(tmp_path_factory.mktemp("awkward"))


def assert_predictions_unchanged(spark, model, network, table, modified_df, *columns):
    """Assert that predictions are finite, non-negative and unaffected by replacing a table."""
    modified_network = network.replace(table, modified_df)
    before, after = map_concurrently(
        spark,
        lambda tables: sorted(rows(model(tables), *columns)),
        (network, modified_network),
    )
    assert before and all(0 <= row[-1] < np.inf for row in before)
    assert_same_rows(after, before)


def is_in_holdout():
    """Return a predicate for routes in the last two weeks of the edge-case network."""
    return F.col("route_date") > DAYS[-1] - timedelta(14)


def test_driver_effects_match_dense_ridge_regression(spark, awkward):
    query = f"SELECT driver_id, dest_zip, y FROM {LABELS_SQL} NATURAL JOIN packages NATURAL JOIN routes"
    observed = connect_duckdb(awkward).sql(query).df()
    mean = observed.y.mean()
    effects = brute_force.fit_ridge_effects(
        observed.assign(y=observed.y - mean).values.tolist(), 100
    )
    expected = [
        (
            driver,
            len(group),
            group.y.sum(),
            pytest.approx(100 * (mean + effects[driver]), abs=1e-8),
        )
        for driver, group in observed.groupby("driver_id")
    ]
    assert (
        sorted(rows(adjusted_driver_effects(read_network(spark, awkward)))) == expected
    )


def test_odds_ratios_maximise_package_level_likelihood(spark, awkward):
    query = f"""
        SELECT 1 AS intercept, volume >= daily_capacity AS overloaded,
               route_date - hire_date < 90 AS rookie,
               zone_type = 'urban' AND isodow(route_date) <= 5 AS urban_weekday,
               service_type = 'prime_same_day' AS same_day, y
        FROM (
            SELECT *, count(*) OVER (PARTITION BY station_id, route_date) AS volume
            FROM packages JOIN routes USING (route_id)
        )
        NATURAL JOIN {LABELS_SQL} NATURAL JOIN delivery_stations NATURAL JOIN drivers
        WHERE route_date NOTNULL AND hire_date NOTNULL
    """
    observed = connect_duckdb(awkward).sql(query).df().astype(float)
    fit = failure_factor_odds(read_network(spark, awkward)).toPandas()
    design = observed[fit.term].values
    probability = 1 / (1 + np.exp(-design @ np.log(fit.odds_ratio.values)))
    assert fit.packages.tolist() == design.sum(axis=0).tolist()
    assert design.T @ (observed.y.values - probability) == pytest.approx(
        np.zeros(5), abs=1e-7
    )


def test_constant_factor_has_null_odds_ratio(spark):
    builder = NetworkBuilder()
    builder.station()
    builder.tour(10, failures=2, driver_id=builder.driver())
    builder.tour(10, failures=5, driver_id=builder.driver(hire_date=MONDAY))
    assert rows(failure_factor_odds(builder.network(spark))) == [
        ("intercept", 20, pytest.approx(0.25)),
        ("overloaded", 0, None),
        ("rookie", 10, pytest.approx(4)),
        ("urban_weekday", 20, None),
        ("same_day", 0, None),
    ]


def test_logistic_fit_handles_extreme_odds_and_returns_nan_if_separated_or_collinear():
    design = np.array([[1, 0], [1, 1]])
    trials = np.array([10**9, 10])
    odds = np.exp(fit_logistic(design, trials, np.array([1, 9])))
    assert odds == pytest.approx([1 / (10**9 - 1), 9 * (10**9 - 1)])
    assert np.isnan(fit_logistic(design, trials, np.array([5, 10]))).all()
    assert np.isnan(fit_logistic(design[:, [0, 1, 1]], trials, np.array([5, 5]))).all()


def test_failure_risk_meets_auc_and_calibration_targets_on_holdout(spark, sample):
    scored = failure_risk_model(read_network(spark, sample)).toPandas()
    query = f"""
        SELECT count(*), count(y), sum(y)
        FROM packages NATURAL JOIN routes NATURAL LEFT JOIN {LABELS_SQL}
        WHERE route_date > (SELECT max(route_date) - 14 FROM routes)
    """
    labelled = scored.dropna()
    labels = labelled.failed.astype(bool)
    risk = labelled.failure_probability
    assert [(len(scored), len(labelled), labels.sum())] == connect_duckdb(sample).sql(
        query
    ).fetchall()
    assert scored.failure_probability.between(0, 1, inclusive="neither").all()
    auc = (risk.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert auc >= 0.60
    assert 0.8 <= risk.mean() / labels.mean() <= 1.2


def test_failure_risk_learns_zip_effect_and_scores_unseen_categories(spark):
    builder = NetworkBuilder()
    train_date = MONDAY - timedelta(14)
    builder.tour(400, failures=160, dest_zip="hard", route_date=train_date)
    builder.tour(400, failures=0, dest_zip="easy", route_date=train_date)
    builder.tour(50, failures=50, dest_zip="easy", route_date=None)
    unseen_route_id = builder.route(station_id=99, driver_id=99)
    for zip_code in ("hard", "easy", ""):
        builder.package(route_id=unseen_route_id, dest_zip=zip_code)
    risks = [
        risk for *_, risk in sorted(rows(failure_risk_model(builder.network(spark))))
    ]
    assert risks == pytest.approx([0.4, 0.0, 0.2], abs=0.02) and min(risks) > 0


def test_failure_risk_does_not_leak_holdout_attempts(spark, awkward):
    network = read_network(spark, awkward)
    holdout_df = network.packages.join(
        network.routes.where(is_in_holdout()), "route_id"
    )
    modified_df = network.attempts.join(holdout_df, "package_id", "left_anti")
    columns = ("package_id", "failure_probability")
    assert_predictions_unchanged(
        spark, failure_risk_model, network, ATTEMPTS, modified_df, *columns
    )


def test_duration_model_outperforms_planned_duration(spark, sample):
    query = "FROM routes WHERE route_date > (SELECT max(route_date) - 14 FROM routes)"
    routes = connect_duckdb(sample).sql(query).df()
    predicted = route_duration_model(read_network(spark, sample)).toPandas()
    assert sorted(predicted.route_id) == sorted(routes.route_id)
    usable = predicted.merge(routes).query("usable")
    model_mae = (usable.predicted_min - usable.actual_duration_min).abs().mean()
    plan_mae = (usable.planned_duration_min - usable.actual_duration_min).abs().mean()
    assert model_mae <= 0.7 * plan_mae


def test_duration_model_learns_driver_pace_and_ignores_outliers(spark):
    builder = NetworkBuilder()
    train_date = MONDAY - timedelta(14)
    for driver_id, minutes in [(1, 130), (2, 90)] * 40 + [(1, 0), (2, 2880)]:
        builder.route(
            driver_id=driver_id, route_date=train_date, actual_duration_min=minutes
        )
    builder.route(driver_id=1, planned_duration_min=200)
    builder.route(driver_id=2, planned_duration_min=0, planned_stops=30)
    builder.route(driver_id=3, actual_duration_min=-1)
    predicted = sorted(rows(route_duration_model(builder.network(spark))))
    assert [usable for _, usable, _ in predicted] == [True, False, False]
    assert [minutes for *_, minutes in predicted] == pytest.approx(
        [260, 270, 110], rel=0.01
    )


def test_duration_model_does_not_leak_holdout_durations(spark, awkward):
    network = read_network(spark, awkward)
    minutes = F.when(is_in_holdout(), 900).otherwise(F.col("actual_duration_min"))
    modified_df = network.routes.withColumn("actual_duration_min", minutes)
    columns = ("route_id", "predicted_min")
    assert_predictions_unchanged(
        spark, route_duration_model, network, ROUTES, modified_df, *columns
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    query = """
        SELECT (station_code, route_date), count(*)
        FROM packages NATURAL JOIN routes NATURAL JOIN delivery_stations GROUP BY ALL
    """
    volumes = dict(connect_duckdb(sample).sql(query).fetchall())
    forecast = rows(volume_forecast(read_network(spark, sample)))
    holdout_start = max(day for _, day in volumes if day) - timedelta(13)
    assert len(forecast) == 28 * len(
        {code for code, day in volumes if day and day < holdout_start}
    )
    model_error = naive_error = 0
    for code, day, actual, predicted in forecast:
        weeks_ahead = (day - holdout_start).days // 7 + 1
        assert actual == (volumes.get((code, day), 0) if weeks_ahead <= 2 else None)
        if actual is not None:
            model_error += abs(predicted - actual)
            naive_error += abs(
                volumes.get((code, day - timedelta(weeks=weeks_ahead)), 0) - actual
            )
    assert model_error < naive_error


def test_forecast_does_not_leak_holdout_volume(spark, awkward):
    network = read_network(spark, awkward)
    holdout_df = network.routes.where(F.col("route_date") >= date(2026, 3, 30))
    modified_df = network.packages.join(holdout_df, "route_id", "left_anti")
    columns = ("station_code", "forecast_date", "forecast_packages")

    def run_forecast(tables):
        return volume_forecast(tables, holdout_days=2)

    assert_predictions_unchanged(
        spark, run_forecast, network, PACKAGES, modified_df, *columns
    )


def test_forecast_preserves_days_off_and_distinguishes_new_from_closed_stations(spark):
    builder = NetworkBuilder()
    for active_days in (range(-28, 0), range(-28, -14), range(-3, 0)):
        station_id = builder.station()
        for offset in active_days:
            volume = 10 if offset % 7 < 6 else 0
            builder.tour(
                volume, station_id=station_id, route_date=MONDAY + timedelta(offset)
            )
    forecast = volume_forecast(builder.network(spark), holdout_days=0, horizon_days=7)
    working_week = [10] * 6 + [0]
    expected = working_week + [0] * 7 + working_week
    assert [row[-1] for row in sorted(rows(forecast))] == pytest.approx(expected)


def test_segments_are_compact_and_assign_each_zip_to_nearest_centroid(spark, sample):
    query = f"""
        SELECT dest_zip, failure_reason FROM delivery_attempts NATURAL JOIN packages
        WHERE attempt_number = 1 AND status = 'failed' AND failure_reason IN {FAILURE_REASONS}
        QUALIFY count(*) OVER (PARTITION BY dest_zip) >= 20
    """
    failures = connect_duckdb(sample).sql(query).df()
    profiles = pd.crosstab(
        failures.dest_zip, failures.failure_reason, normalize="index"
    )
    assignments = (
        zip_failure_segments(read_network(spark, sample))
        .toPandas()
        .set_index("dest_zip")
    )
    assert assignments.failures.to_dict() == failures.dest_zip.value_counts().to_dict()
    centroids = profiles.groupby(assignments.segment).mean()
    assert centroids.index.tolist() == [1, 2, 3, 4]
    assert centroids.customer_not_home.is_monotonic_decreasing
    distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == assignments.segment[profiles.index]).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.4 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def test_zips_with_same_dominant_reason_share_segment(spark):
    builder = NetworkBuilder()
    for main_reason, noise_level in product(FAILURE_REASONS[:4], range(3)):
        package_id = builder.package(dest_zip=f"{main_reason} {noise_level}")
        for reason in [main_reason] * 20 + [
            FAILURE_REASONS[4],
            None,
            "Failed",
        ] * noise_level:
            builder.attempt(package_id=package_id, **failed(reason))
    segments = rows(zip_failure_segments(builder.network(spark)))
    actual = {(segment, zip_code.split()[0]) for zip_code, _, segment in segments}
    assert actual == set(enumerate(FAILURE_REASONS[:4], 1))


def test_zips_with_identical_profiles_share_segment(spark):
    builder = NetworkBuilder()
    for zip_code, failures in (("", 20), ("01234 ", 25), ("01234", 19)):
        builder.tour(failures, failures, dest_zip=zip_code)
    builder.attempt(package_id=builder.package(dest_zip="01234"), **failed("weather"))
    segments = rows(zip_failure_segments(builder.network(spark)))
    assert sorted(segments) == [("", 20, 1), ("01234 ", 25, 1)]


def test_models_handle_empty_history(spark):
    builder = NetworkBuilder()
    builder.package(route_id=builder.route())
    expected = {
        failure_risk_model: [(1, None, 0.5)],
        route_duration_model: [(1, True, 100.0)],
        volume_forecast: [],
        adjusted_driver_effects: [],
        zip_failure_segments: [],
        lambda network: failure_factor_odds(network).drop("term"): [(0, None)] * 5,
    }
    results = map_concurrently(
        spark, lambda model: rows(model(builder.network(spark))), expected
    )
    assert results == list(expected.values())
