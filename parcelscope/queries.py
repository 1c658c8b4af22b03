"""Entry points that run the read-only analyses on a data directory with default parameters.

Each function takes a session and the directory that holds the tables. To override a parameter, or
to analyse tables that are not file-based, call the underlying function with your own `Network`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.analyses.capacity import (
    backtest,
    expansion,
    growth,
    offers,
    overload,
    territories,
)
from parcelscope.analyses.drivers import leaderboards, tenure
from parcelscope.analyses.failures import (
    postal_codes,
    reasons,
    reattempts,
    remedies,
    timing,
)
from parcelscope.analyses.kpis import bridge, headline, punctuality
from parcelscope.analyses.quality import consistency, constraints, operations
from parcelscope.analyses.stations import rankings, routes, scorecard
from parcelscope.models import (
    driver_effects,
    failure_odds,
    failure_risk,
    forecast,
    route_duration,
    zip_segments,
)
from parcelscope.sources.feeds import read_feeds
from parcelscope.sources.tables import read_network


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five tables, to validate a load."""
    return consistency.table_row_counts(read_network(spark, data_dir))


def orphan_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the packages whose route does not exist."""
    return consistency.orphan_packages(read_network(spark, data_dir))


def packages_without_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the packages that have no delivery attempts."""
    return consistency.packages_without_attempts(read_network(spark, data_dir))


def status_reason_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts whose status and failure reason are inconsistent."""
    return consistency.status_reason_violations(read_network(spark, data_dir))


def duplicate_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attempts that were recorded more than once."""
    return consistency.duplicate_attempts(read_network(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed records with a duplicate primary key or station code."""
    return constraints.check_unique(read_feeds(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed records with a null in each required column."""
    return constraints.check_not_null(read_feeds(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows whose foreign key references a missing parent."""
    return constraints.check_foreign_keys(read_network(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values outside their column's documented domain."""
    return constraints.check_domains(read_network(spark, data_dir))


def attempt_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the packages whose attempts are out of sequence or on the wrong day."""
    return operations.attempt_sequence_audit(read_network(spark, data_dir))


def route_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the routes that are double-booked, empty or have implausible values."""
    return operations.route_assignment_audit(read_network(spark, data_dir))


def first_attempt_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of first attempts that succeed."""
    return headline.first_attempt_success(read_network(spark, data_dir))


def on_time_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of delivered packages that arrived by their promised date."""
    return headline.on_time_delivery(read_network(spark, data_dir))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the network's packages per week."""
    return headline.weekly_volume(read_network(spark, data_dir))


def undelivered_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of attempted packages that were never delivered."""
    return headline.undelivered_rate(read_network(spark, data_dir))


def weekly_success_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each week's change in first-attempt success into station rate and mix effects."""
    return bridge.weekly_success_bridge(read_network(spark, data_dir))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time and undelivered rates per station, city and zone type, and overall."""
    return punctuality.kpi_rollup(read_network(spark, data_dir))


def delivery_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days early or late for each service type."""
    return punctuality.delivery_delay_distribution(read_network(spark, data_dir))


def overdue_packages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overdue packages per station and day."""
    return punctuality.overdue_packages_by_day(read_network(spark, data_dir))


def approx_delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of delivery time of day per postal code."""
    return punctuality.approx_delivery_time_quantiles(read_network(spark, data_dir))


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stations on volume, first-attempt success, stops and route overrun."""
    return scorecard.station_scorecard(read_network(spark, data_dir))


def capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's average and peak daily volume with its capacity."""
    return scorecard.capacity_utilization(read_network(spark, data_dir))


def station_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations on five metrics, to show whether one is worst on all of them."""
    return rankings.station_rankings(read_network(spark, data_dir))


def utilization_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between station utilization and failure rate."""
    return rankings.utilization_failure_correlation(read_network(spark, data_dir))


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each route on load, pace, overrun and success."""
    return routes.route_efficiency(read_network(spark, data_dir))


def approx_overrun_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of route overrun per station."""
    return routes.approx_overrun_quantiles(read_network(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed first attempts by reason."""
    return reasons.failure_reasons(read_network(spark, data_dir))


def failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of failures by reason, most frequent first."""
    return reasons.failure_pareto(read_network(spark, data_dir))


def failures_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate failed first attempts by zone type and reason."""
    return reasons.failures_by_zone(read_network(spark, data_dir))


def reason_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone type's share of each failure reason."""
    return reasons.reason_zone_share(read_network(spark, data_dir))


def failures_by_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure rates by service type."""
    return reasons.failures_by_service_type(read_network(spark, data_dir))


def failures_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure rates by day of the week."""
    return timing.failures_by_weekday(read_network(spark, data_dir))


def failures_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overall and customer-not-home failures between weekdays and weekends."""
    return timing.failures_by_day_type(read_network(spark, data_dir))


def failures_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate by hour of day, for choosing delivery windows."""
    return timing.failures_by_hour(read_network(spark, data_dir))


def reattempt_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of second attempts per station."""
    return reattempts.reattempt_cost(read_network(spark, data_dir))


def reattempt_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's share of the network's reattempt cost."""
    return reattempts.reattempt_cost_share(read_network(spark, data_dir))


def reattempt_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reattempt recovery rate and time to recovery per failure reason."""
    return reattempts.reattempt_recovery(read_network(spark, data_dir))


def zip_failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's worst postal codes for customer-side failures."""
    return postal_codes.zip_failure_hotspots(read_network(spark, data_dir))


def approx_top_failure_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postal codes that account for a large share of the network's failures."""
    return postal_codes.top_failure_zips(read_network(spark, data_dir))


def countermeasure_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each station's reattempt cost by the countermeasure that would avoid it."""
    return remedies.countermeasure_budget(read_network(spark, data_dir))


def best_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three hours with the lowest failure rate for each zone type."""
    return remedies.best_delivery_windows(read_network(spark, data_dir))


def unusual_failure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a station had significantly more failures than expected."""
    return remedies.unusual_failure_days(read_network(spark, data_dir))


def success_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first-attempt success of rookie, developing and experienced drivers."""
    return tenure.success_by_tenure(read_network(spark, data_dir))


def tenure_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the performance gap between experienced and rookie drivers."""
    return tenure.tenure_gap(read_network(spark, data_dir))


def driver_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new drivers' excess failures by month of tenure."""
    return tenure.driver_learning_curve(read_network(spark, data_dir))


def driver_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's five best and five worst drivers, keeping ties."""
    return leaderboards.driver_leaderboard(read_network(spark, data_dir))


def driver_leaderboard_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's five best and five worst drivers, breaking ties."""
    return leaderboards.driver_leaderboard_strict(read_network(spark, data_dir))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean week-over-week growth."""
    return growth.weekly_growth(read_network(spark, data_dir))


def station_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's weekly volume with its growth and moving average."""
    return growth.station_weekly_trend(read_network(spark, data_dir))


def capacity_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the weeks until each station's volume reaches its capacity."""
    return growth.capacity_runway(read_network(spark, data_dir))


def capacity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station as over, near or comfortably within capacity."""
    return growth.capacity_status(read_network(spark, data_dir))


def runway_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each past week's capacity projection against when the station reached capacity."""
    return backtest.runway_backtest(read_network(spark, data_dir))


def capacity_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's required capacity for several growth rates and horizons."""
    return growth.capacity_scenarios(read_network(spark, data_dir))


def overload_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effects of station load and driver tenure on failures."""
    return overload.overload_effect(read_network(spark, data_dir))


def overload_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's streaks of consecutive high-utilization days."""
    return overload.overload_streaks(read_network(spark, data_dir))


def station_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog that would accumulate if stations were capped at their capacity."""
    return overload.station_backlog(read_network(spark, data_dir))


def service_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stations that are connected by shared postal codes."""
    return territories.service_territories(read_network(spark, data_dir))


def rezoning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximize the volume moved from overloaded stations to neighbours with spare capacity."""
    return territories.rezoning_plan(read_network(spark, data_dir))


def expansion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose re-zoning, an upgrade or a new site for each station projected to exceed capacity."""
    return expansion.expansion_plan(read_network(spark, data_dir))


def cheapest_expansion_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cheapest quote that covers the shortfall of each station in the expansion plan."""
    quotes = offers.read_quotes(spark, data_dir)
    return offers.cheapest_expansion_offers(read_network(spark, data_dir), quotes)


def adjusted_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drivers' failure rates, adjusted for the difficulty of their postal codes."""
    return driver_effects.adjusted_driver_effects(read_network(spark, data_dir))


def failure_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how four risk factors change the odds of a failed first attempt."""
    return failure_odds.failure_factor_odds(read_network(spark, data_dir))


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the failure risk of packages from the latest two weeks."""
    return failure_risk.failure_risk_model(read_network(spark, data_dir))


def route_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of routes from the latest two weeks."""
    return route_duration.route_duration_model(read_network(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's volume for the latest two weeks and the following two."""
    return forecast.volume_forecast(read_network(spark, data_dir))


def zip_failure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes by their failure reasons."""
    return zip_segments.zip_failure_segments(read_network(spark, data_dir))
