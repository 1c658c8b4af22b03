"""Tests for column expressions, using Python arithmetic and date handling as the reference."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from parcelscope.functions import dates, numbers, rules
from tests.support import frame, rows


def test_rounded_pct_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (8, 160, 800, 20_000)
        for numerator in range(-210, 210)
    ]
    # Just below the rounding midpoint, by less than floating-point precision can resolve.
    pairs.append((14_375 * 10**12 - 1, 10**17))
    df = frame(spark, "part long, whole long", pairs)
    for numerator, denominator, actual in rows(
        df, "*", numbers.rounded_pct("part", "whole", 2)
    ):
        basis_points = math.floor(
            Fraction(abs(numerator) * 10_000, denominator) + Fraction(1, 2)
        )
        assert actual == math.copysign(basis_points / 100, numerator)


def test_division_by_zero_returns_null(spark):
    df = frame(spark, "a long, b long", [(1, 0)])
    ratios = (numbers.pct("a", "b"), numbers.rounded_pct("a", "b", 1))
    assert rows(df, *ratios, numbers.rounded_ratio("a", "b", 0)) == [(None, None, None)]


def test_round_float_tolerates_summation_error_at_midpoint(spark):
    df = frame(
        spark,
        "x double",
        [(0.24999999999999997,), (-0.24999999999999997,), (0.2499999,)],
    )
    assert rows(df, numbers.round_float("x", 1)) == [(0.3,), (-0.3,), (0.2,)]


def test_bucketize_uses_exclusive_upper_bounds_and_puts_null_in_last_bucket(spark):
    df = frame(spark, "x long", [(-1,), (9,), (10,), (20,), (None,)])
    labels = rows(df, numbers.bucketize(F.col("x"), [10, 20], "abc"))
    assert "".join(label for (label,) in labels) == "aabcc"
    with pytest.raises(ValueError):
        numbers.bucketize(F.col("x"), [20, 10], "abc")


def test_year_week_matches_strftime_over_fifty_years(spark):
    days_df = spark.range(7_300, 25_600).select(
        F.date_from_unix_date(F.col("id").cast("int"))
    )
    for day, label in rows(days_df.toDF("day"), "day", dates.year_week("day")):
        assert label == day.strftime("%Y-%W")


def test_parse_date_accepts_only_valid_dates_in_strict_iso_format(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31": date(9999, 12, 31),
        **dict.fromkeys(["2026-02-29", "0000-01-01", "2026-4-18", "2026", "", None]),
        **dict.fromkeys(
            [" 2026-04-18", "2026-04-18\n", "2026-04-18T00:00:00", "+2026-04-18"]
        ),
    }
    df = frame(spark, "text string", zip(expected))
    assert dict(rows(df, "text", dates.parse_date("text"))) == expected


def test_parse_timestamp_accepts_fractional_seconds_only_when_enabled(spark):
    df = frame(
        spark, "text string", [("2026-04-18T10:00:00.25",), ("2026-04-18T24:00:00",)]
    )
    parsed = rows(
        df, dates.parse_timestamp("text"), dates.parse_timestamp("text", fractions=True)
    )
    assert parsed == [(None, datetime(2026, 4, 18, 10, 0, 0, 250_000)), (None, None)]


def test_timestamp_functions_are_unaffected_by_dst_gap(spark):
    timestamps = [
        (datetime(2026, 3, 29, 1, 30), datetime(2026, 3, 29, 2, 30, 0, 750_000))
    ]
    df = frame(spark, "a timestamp_ntz, b timestamp_ntz", timestamps)
    exprs = (
        dates.seconds_between("a", "b"),
        dates.start_of_hour("b"),
        dates.second_of_day("b"),
    )
    assert rows(df, *exprs) == [(Decimal("3600.75"), datetime(2026, 3, 29, 2), 9000)]


def test_load_band_boundaries_at_ninety_percent_and_full_capacity(spark):
    expected = {
        (63, 70): "ok",
        (64, 70): "hot",
        (70, 70): "over",
        (1, 0): "over",
        (1, 2**63 - 1): "ok",
    }
    df = frame(spark, "volume long, capacity long", expected)
    assert rows(df, rules.load_band("volume", "capacity")) == list(
        zip(expected.values())
    )
