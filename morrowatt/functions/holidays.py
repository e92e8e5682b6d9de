"""French public holidays and bridge days as column expressions that work for any year without a lookup table join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# National holidays on a fixed date, as (month, day).
FIXED_HOLIDAYS = ((1, 1), (5, 1), (5, 8), (7, 14), (8, 15), (11, 1), (11, 11), (12, 25))
# Easter Monday, Ascension and Whit Monday, as days after Easter Sunday.
EASTER_HOLIDAY_OFFSETS = (1, 39, 50)

MONDAY, FRIDAY, SATURDAY = 0, 4, 5


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon, with the Gauss-Lichtenberg algorithm."""
    century = F.floor(year / 100)
    lunar_cycle = year % 19
    lunar_shift = 15 + F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25)
    days_after_equinox = (19 * lunar_cycle + lunar_shift) % 30
    correction = F.floor((days_after_equinox + F.floor(lunar_cycle / 11)) / 29)
    full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)),
        (days_after_equinox - correction).cast("int"),
    )
    return F.next_day(full_moon, "Sunday")


def with_day_flags(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``dow`` (Monday is 0) and the 0/1 flags ``is_holiday``, ``is_bridge`` and ``is_weekend_or_holiday``.

    A bridge day is a Monday just before a holiday or a Friday just after one. It does not count as a day off.
    """

    def is_holiday_at(offset_days: int) -> Column:
        shifted = F.date_add(date_col, offset_days)
        is_fixed = (F.month(shifted) * 100 + F.dayofmonth(shifted)).isin(
            [m * 100 + d for m, d in FIXED_HOLIDAYS]
        )
        return is_fixed | (F.col("_after_easter") + offset_days).isin(
            *EASTER_HOLIDAY_OFFSETS
        )

    dow = F.weekday(date_col)
    is_holiday = is_holiday_at(0)
    flags = {
        "dow": dow,
        "is_holiday": is_holiday.cast("int"),
        "is_bridge": (
            ((dow == MONDAY) & is_holiday_at(1)) | ((dow == FRIDAY) & is_holiday_at(-1))
        ).cast("int"),
        "is_weekend_or_holiday": (is_holiday | (dow >= SATURDAY)).cast("int"),
    }
    days_after_easter = F.datediff(date_col, easter_sunday(F.year(date_col)))
    return (
        df.withColumn("_after_easter", days_after_easter)
        .withColumns(flags)
        .drop("_after_easter")
    )
