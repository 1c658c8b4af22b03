"""Percentages, rounding and compound growth.

Reported metrics round ties away from zero. Integer ratios use decimal division, so floating-point
representation cannot affect how a tie is rounded. Division by zero returns null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits beyond this decimal place in a floating-point mean are treated as summation error.
_STABLE_DIGITS = 9
# Growth rates up to this value are numerical noise left when increases and decreases cancel out.
GROWTH_EPSILON = 1e-12


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a 64-bit integer to decimal so that multiplication is exact and cannot overflow."""
    return as_column(count).cast("decimal(20, 0)")


def decimal_ratio(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Return the ratio of two integers as a rounded decimal that can be summed exactly."""
    quotient = F.try_divide(
        to_wide_decimal(numerator), as_column(denominator).cast("decimal(38, 0)")
    )
    return F.round(quotient, digits)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Return the ratio of two integers as a double, rounded to `digits` decimal places."""
    return decimal_ratio(numerator, denominator, digits).cast("double")


def rounded_pct(part: Column | str, total: Column | str, digits: int) -> Column:
    """Return one integer as a percentage of another, rounded to `digits` decimal places."""
    return (decimal_ratio(part, total, digits + 2) * 100).cast("double")


def pct(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `total`."""
    return F.try_divide(as_column(part) * 100.0, total)


def round_float(value: Column | str, digits: int) -> Column:
    """Round a computed float so that summation order cannot affect how a tie is rounded."""
    return F.round(F.round(value, _STABLE_DIGITS), digits)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def bucketize(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the first bound that `value` is strictly below.

    All other values, including null, get the last label.
    """
    if len(labels) != len(bounds) + 1 or list(bounds) != sorted(bounds):
        raise ValueError(
            "bucketize needs ascending bounds and one label more than bounds"
        )
    bucket = F.lit(labels[-1])
    for bound, label in reversed(list(zip(bounds, labels))):
        bucket = F.when(value < bound, label).otherwise(bucket)
    return bucket


def periods_until(current: Column, limit: Column, growth_rate: Column) -> Column:
    """Return the number of full periods until `current` reaches `limit` at compound `growth_rate`.

    Returns 0 if the limit is reached already or within one period, and null if it is never reached.
    """
    periods = (F.log(limit) - F.log(current)) / F.log(1 + growth_rate)
    return F.when(current >= limit, 0).when(
        growth_rate > GROWTH_EPSILON, periods.cast("long")
    )
