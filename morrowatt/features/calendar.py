"""Features derived only from the local time and calendar."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.clock import local_date, local_day_hours, local_hour
from morrowatt.functions.holidays import with_day_flags

CALENDAR_FEATURES = (
    "hour",
    "dow",
    "doy_sin",
    "doy_cos",
    "is_holiday",
    "is_bridge",
    "is_weekend_or_holiday",
)
DAYS_PER_YEAR = 365.25


def with_calendar_features(df: DataFrame, time_col: str = "hour_utc") -> DataFrame:
    """Add ``local_day`` and the calendar features. Day of year is encoded cyclically so December is next to January."""
    doy_angle = 2 * math.pi * F.dayofyear("local_day") / DAYS_PER_YEAR
    local_time_df = df.withColumns(
        {"local_day": local_date(time_col), "hour": local_hour(time_col)}
    )
    return with_day_flags(local_time_df, "local_day").withColumns(
        {"doy_sin": F.sin(doy_angle), "doy_cos": F.cos(doy_angle)}
    )


def build_day_calendar(df: DataFrame, time_col: str) -> DataFrame:
    """Build a date dimension with day flags for the local years that ``df`` spans, padded by one year on each side."""
    first_year = F.year(local_date(F.min(time_col))) - 1
    last_year = F.year(local_date(F.max(time_col))) + 1
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    days = (
        df.agg(F.sequence(first_year, last_year).alias("years"))
        .select(F.explode("years").alias("year"))
        .select(F.explode(F.sequence(year_start, year_end)).alias("day"))
    )
    return with_day_flags(days, "day").withColumn(
        "day_hours", local_day_hours("day").cast("int")
    )
