"""Column expressions for dates and timezone-naive timestamps.

These functions avoid converting to timezone-aware timestamps, which `date_trunc` and
`timestampdiff` would do, so results are independent of the session time zone and daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.numbers import as_column

WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# ISO 8601 patterns, restricted to ASCII digits and the years 0001 to 9999.
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_FRACTION = r"(?:\.[0-9]{1,6})?"


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null for invalid input."""
    return _parse_strict(text, _ISO_DATE, "date")


def parse_timestamp(text: Column | str, fractions: bool = False) -> Column:
    """Parse a timestamp in strict YYYY-MM-DDTHH:MM:SS format, returning null for invalid input.

    If `fractions` is true, up to six digits of fractional seconds are accepted.
    """
    pattern = _ISO_DATE + _ISO_TIME + (_ISO_FRACTION if fractions else "")
    return _parse_strict(text, pattern, "timestamp_ntz")


def to_iso_string(value: Column | str) -> Column:
    """Format a date or timestamp as ISO 8601, with fractional seconds only when nonzero."""
    return F.replace(as_column(value).cast("string"), F.lit(" "), F.lit("T"))


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(date: Column | str) -> Column:
    """Return the timestamp for midnight at the start of a date."""
    return as_column(date).cast("timestamp_ntz")


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(day_of(timestamp)) + F.make_dt_interval(hours=F.hour(timestamp))


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since midnight."""
    return (as_column(timestamp) - start_of_day(day_of(timestamp))).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact, signed wall-clock seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def year_week(date: Column | str) -> Column:
    """Format a date as YYYY-WW, where week 01 starts on the year's first Monday.

    Earlier days fall in week 00. Unlike ISO weeks, a week spanning a year boundary is split in two.
    """
    week = F.floor((F.dayofyear(date) + 6 - F.weekday(date)) / 7)
    return F.when(F.isnotnull(date), F.format_string("%04d-%02d", F.year(date), week))


def is_weekday(date: Column | str) -> Column:
    """Return whether a date or timestamp falls on Monday to Friday."""
    return F.weekday(day_of(date)) < 5


def day_type(date: Column | str) -> Column:
    """Return 'weekday' for Monday to Friday and 'weekend' otherwise."""
    return F.when(is_weekday(date), "weekday").otherwise("weekend")


def _parse_strict(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
