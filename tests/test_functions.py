"""Tests for time zone helpers, holiday flags, lenient numeric parsing and error metrics."""

from datetime import date

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from morrowatt.functions import clock, metrics
from morrowatt.functions.holidays import easter_sunday, with_day_flags
from morrowatt.functions.numbers import to_finite_double
from morrowatt.sources.schemas import DOUBLE, STRING
from tests.builders import (
    HOUR,
    PARIS_TZ,
    QUARTER,
    at,
    create_df,
    instants,
    rows,
    values,
)


def test_format_local_time_handles_both_dst_transitions(spark):
    timestamps = instants(
        "2025-03-29 22:00:59", "2025-03-30 04:00", QUARTER
    ) + instants("2025-10-25", "2025-10-27")
    timestamps.append(at("1969-12-31 22:30"))
    formatted_df = create_df(spark, zip(timestamps), "ts timestamp").withColumn(
        "label", clock.format_local_time("ts")
    )
    assert dict(rows(formatted_df)) == {
        ts: f"{ts.astimezone(PARIS_TZ):%Y-%m-%dT%H:%M}" for ts in timestamps
    }


@pytest.mark.parametrize(
    ("issue_date", "first", "hours"),
    [
        (date(2026, 3, 28), "2026-03-28 23:00", 23),
        (date(2026, 6, 29), "2026-06-29 22:00", 24),
        (date(2026, 10, 24), "2026-10-24 22:00", 25),
    ],
)
def test_target_day_bounds_match_local_day_length(spark, issue_date, first, hours):
    assert clock.target_day_bounds(issue_date) == (
        at(first),
        at(first) + (hours - 1) * HOUR,
    )
    target_day = F.date_add(F.lit(issue_date), 1)
    assert rows(
        spark.range(1).select(
            clock.local_midnight(target_day), clock.local_day_hours(target_day)
        )
    ) == [(at(first), hours)]


def test_local_today_uses_local_time_zone():
    assert clock.local_today(at("2025-05-03 22:30")) == date(2025, 5, 4)


def test_easter_sunday_matches_dateutil_for_gregorian_years(spark):
    easter_df = spark.range(1583, 4100).select(
        "id", easter_sunday(F.col("id").cast("int"))
    )
    assert rows(easter_df) == [(year, easter(year)) for year in range(1583, 4100)]


def test_flags_holidays_and_bridge_days(spark):
    expected = {
        date(2026, 5, 14): (1, 0, 1),
        date(2026, 5, 15): (0, 1, 0),
        date(2026, 5, 16): (0, 0, 1),
        date(2026, 5, 18): (0, 0, 0),
        date(2018, 12, 31): (0, 1, 0),
        date(2008, 5, 1): (1, 0, 1),
        date(1970, 5, 8): (1, 1, 1),
    }
    flagged_df = with_day_flags(create_df(spark, zip(expected), "day date"), "day")
    actual = rows(flagged_df, "day", "is_holiday", "is_bridge", "is_weekend_or_holiday")
    assert {day: tuple(flags) for day, *flags in actual} == expected


def test_to_finite_double_parses_only_finite_decimal_strings(spark):
    valid_cases = {
        "12": 12.0,
        " 12 ": 12.0,
        "12.5": 12.5,
        "12e0": 12.0,
        "-1.5E+2": -150.0,
        "+.5": 0.5,
        "3.": 3.0,
    }
    # Synthetic malformed values.
    invalid_cases = [
        "ND",
        "-",
        "",
        " ",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1,5",
        "1 204",
        "12f",
        "1d",
        "0x1p3",
        "12\n",
        ".",
    ]
    strings_df = create_df(spark, zip([*valid_cases, *invalid_cases]), "text string")
    assert dict(
        rows(strings_df.withColumn("number", to_finite_double("text", STRING)))
    ) == valid_cases | dict.fromkeys(invalid_cases)


def test_non_finite_doubles_become_null(spark):
    doubles_df = create_df(
        spark,
        enumerate([1.5, float("nan"), float("-inf"), None]),
        "id int, value double",
    )
    assert values(
        doubles_df.withColumn("value", to_finite_double("value", DOUBLE)), "value", "id"
    ) == [1.5, None, None, None]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(110.0, 100.0), (160.0, 200.0), (5.0, None), (None, 5.0)],
            (15.0, 25.0, -5.0),
        ),
        ([(4.0, 0.0)], (None, 4.0, None)),
        ([(-90.0, -100.0)], (-10.0, 10.0, -10.0)),
        ([], (None, None, None)),
    ],
)
def test_error_scores(spark, pairs, expected):
    scores_df = create_df(spark, pairs, "forecast double, actual double").agg(
        *metrics.error_scores("forecast", "actual")
    )
    assert rows(scores_df)[0] == pytest.approx(expected)
