"""Key lookups in a large table that use predicate pushdown to avoid a full scan or shuffle.

Parquet stores min/max statistics for every page. If a table is written sorted by a column, a
filter on a few ranges of that column skips nearly all pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from parcelscope.functions.dates import day_of
from parcelscope.operators.joins import semi_join
from parcelscope.schema import DATE, TIME

# A lookup reads whole pages, so tables intended for lookups are written with small pages.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}
MAX_RANGES = 64
_NUM_BINS = 4096


def to_ordinal(value: Column, data_type: DataType) -> Column:
    """Map an id, date or timestamp to an integer that is non-decreasing in the value."""
    if data_type == TIME:
        return F.unix_date(day_of(value)).cast("long") * 24 + F.hour(value)
    return (F.unix_date(value) if data_type == DATE else value).cast("long")


def find_covering_ranges(keys_df: DataFrame, value: Column) -> list[tuple[int, int]]:
    """Return at most `MAX_RANGES` inclusive ranges covering every non-null integer `value`.

    The values are grouped into a bounded number of bins, which are then split at the widest gaps.
    """
    values = keys_df.select(value.alias("value")).dropna()
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    if min_value == max_value:
        return [] if min_value is None else [(min_value, max_value)]
    shift = ((max_value - min_value) // _NUM_BINS).bit_length()
    bins = values.groupBy(F.shiftright("value", shift)).agg(
        F.min("value"), F.max("value")
    )
    _, lows, highs = zip(*sorted(bins.collect()))
    bins_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    boundaries = [0, *sorted(bins_by_gap[: MAX_RANGES - 1]), len(lows)]
    return [
        (lows[start], highs[stop - 1])
        for start, stop in zip(boundaries, boundaries[1:])
    ]


def in_ranges(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a pushdown-compatible predicate for `value` being in any of the inclusive ranges."""
    if len(ranges) < 2:
        return value.between(*ranges[0]) if ranges else F.lit(False)
    middle = len(ranges) // 2
    return in_ranges(value, ranges[:middle]) | in_ranges(value, ranges[middle:])


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` occurs in `keys_df`, which is scanned several times."""
    range_filter = in_ranges(F.col(key), find_covering_ranges(keys_df, F.col(key)))
    return semi_join(table.filter(range_filter), keys_df, [key])
