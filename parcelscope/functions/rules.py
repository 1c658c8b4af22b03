"""Shared business rules for deliveries. All string comparisons are exact matches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.numbers import as_column, pct, rounded_pct, to_wide_decimal

# Capacity utilization, in percent, above which a station is classified as hot.
HOT_PCT = 90
# Number of most recent operating days averaged to get a station's current volume.
RECENT_DAYS = 6
# Tenure thresholds in days: rookie below the first, experienced at or above the second.
ROOKIE_DAYS = 90
EXPERIENCED_DAYS = 365
# The assumed cost of one second attempt in driving time and fuel, in euros.
REATTEMPT_COST_EUR = 2.50
# Failure reasons attributed to the recipient or the building rather than the network.
CUSTOMER_SIDE_REASONS = ("customer_not_home", "access_problem")


def is_first_attempt() -> Column:
    return F.col("attempt_number") == 1


def is_second_attempt() -> Column:
    return F.col("attempt_number") == 2


def is_delivered() -> Column:
    return F.col("status") == "delivered"


def is_failed() -> Column:
    """Check for the 'failed' status. An unknown status counts as neither failed nor delivered."""
    return F.col("status") == "failed"


def has_attempt_time() -> Column:
    return F.isnotnull("attempt_time")


def is_failed_first_attempt() -> Column:
    return is_first_attempt() & is_failed()


def is_first_failure_for(reason: str) -> Column:
    return is_failed_first_attempt() & (F.col("failure_reason") == reason)


def is_customer_side_failure() -> Column:
    return is_failed() & F.col("failure_reason").isin(*CUSTOMER_SIDE_REASONS)


def is_delivered_with_reason() -> Column:
    return is_delivered() & F.isnotnull("failure_reason")


def is_failed_without_reason() -> Column:
    return is_failed() & F.isnull("failure_reason")


def has_status_reason_conflict() -> Column:
    """Check whether an attempt's status and failure reason are inconsistent."""
    return is_delivered_with_reason() | is_failed_without_reason()


def earliest_time(condition: Column) -> Column:
    """Return an aggregate for the earliest non-null time of attempts matching `condition`."""
    return F.min(F.when(condition, F.col("attempt_time")))


def success_pct() -> Column:
    """Return the reported first-attempt success rate from `delivered` and `first_attempts`."""
    return rounded_pct("delivered", "first_attempts", 2)


def days_late() -> Column:
    """Return the signed days from promised date to delivery date, or null if either is null."""
    return F.datediff("delivered_date", "promised_date").cast("long")


def is_on_time() -> Column:
    return days_late() <= 0


def tenure_days() -> Column:
    """Return the signed days from a driver's hire date to the route date."""
    return F.datediff("route_date", "hire_date")


def is_rookie() -> Column:
    """Check whether tenure is below `ROOKIE_DAYS`; null if either date is null.

    Routes dated before the hire date count as rookie routes.
    """
    return tenure_days() < ROOKIE_DAYS


def has_durations() -> Column:
    """Check whether a route's planned and actual durations are both positive."""
    return (F.col("planned_duration_min") > 0) & (F.col("actual_duration_min") > 0)


def overrun_pct() -> Column:
    """Return a route's overrun as a percentage of its planned duration, or null if that is 0."""
    planned = F.col("planned_duration_min")
    return pct(F.col("actual_duration_min").cast("double") - planned, planned)


def usable_capacity() -> Column:
    """Return a station's daily capacity, clamping negative values to 0."""
    return F.greatest("daily_capacity", F.lit(0))


def target_load(target_pct: int) -> Column:
    """Return the maximum daily package count within `target_pct` of a station's capacity."""
    return F.floor(to_wide_decimal(usable_capacity()) * target_pct / 100).cast("long")


def is_hot(
    volume: Column | str, capacity: Column | str, hot_pct: float = HOT_PCT
) -> Column:
    """Check whether `volume` is strictly above `hot_pct` of `capacity`, without rounding."""
    return to_wide_decimal(volume) * 100 > as_column(capacity) * F.lit(
        Decimal(str(hot_pct))
    )


def load_band(
    volume: Column | str, capacity: Column | str, hot_pct: float = HOT_PCT
) -> Column:
    """Classify utilization as 'over' (at least 100%), 'hot' (above `hot_pct`) or 'ok'."""
    return (
        F.when(as_column(volume) >= as_column(capacity), "over")
        .when(is_hot(volume, capacity, hot_pct), "hot")
        .otherwise("ok")
    )


def reattempt_cost_eur(
    attempts: Column | str, unit_cost: float = REATTEMPT_COST_EUR
) -> Column:
    """Return the cost of the given number of second attempts, rounded half up to whole euros."""
    return F.round(to_wide_decimal(attempts) * F.lit(Decimal(str(unit_cost))), 0).cast(
        "double"
    )
