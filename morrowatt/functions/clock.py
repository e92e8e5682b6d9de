"""Date and time helpers for UTC and local time.

All expressions use arithmetic on epoch seconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from morrowatt.functions import ColumnOrName, as_column

LOCAL_TIMEZONE = "Europe/Paris"
HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return F.timestamp_seconds(as_column(epoch_hour) * HOUR_SECONDS)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional hours, negative if ``end`` is before ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (HOUR_SECONDS * 1e6)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_year(timestamp: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(day).cast("string"), 1, 7)


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return format_month(utc_date(timestamp))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def local_date(timestamp: ColumnOrName) -> Column:
    """Return the local date of a timestamp."""
    return utc_date(F.from_utc_timestamp(timestamp, LOCAL_TIMEZONE))


def local_month(timestamp: ColumnOrName) -> Column:
    """Return the local month of a timestamp as ``yyyy-MM``."""
    return format_month(local_date(timestamp))


def local_hour(timestamp: ColumnOrName) -> Column:
    """Return the local hour of day, from 0 to 23."""
    return F.pmod(
        to_epoch_hour(F.from_utc_timestamp(timestamp, LOCAL_TIMEZONE)), 24
    ).cast("int")


def local_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a local day."""
    return F.to_utc_timestamp(utc_midnight(day), LOCAL_TIMEZONE)


def local_day_hours(day: ColumnOrName) -> Column:
    """Return the number of hours in a local day: 24, or 23 or 25 on a DST transition."""
    return to_epoch_hour(local_midnight(F.date_add(day, 1))) - to_epoch_hour(
        local_midnight(day)
    )


def zero_pad_two_digits(number: Column) -> Column:
    """Format a number below 100 as a zero-padded two-digit string."""
    return F.lpad(number.cast("string"), 2, "0")


def format_local_time(timestamp: ColumnOrName, separator: str = "T") -> Column:
    """Format a timestamp as the local date and ``HH:mm``. Ambiguous when DST ends, so never use it as a join key."""
    minute = F.pmod(
        F.floor(F.unix_seconds(F.from_utc_timestamp(timestamp, LOCAL_TIMEZONE)) / 60),
        60,
    )
    return F.concat(
        local_date(timestamp).cast("string"),
        F.lit(separator),
        zero_pad_two_digits(local_hour(timestamp)),
        F.lit(":"),
        zero_pad_two_digits(minute),
    )


def is_last_sunday(day: ColumnOrName, month: int) -> Column:
    """Check whether a date is the last Sunday of the given 31-day month, which is when DST transitions occur."""
    return (F.month(day) == month) & (F.weekday(day) == 6) & (F.dayofmonth(day) >= 25)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def local_today(now: datetime) -> date:
    """Return the local date of the run time ``now``."""
    return now.astimezone(ZoneInfo(LOCAL_TIMEZONE)).date()


def target_day_bounds(issue_date: date) -> tuple[datetime, datetime]:
    """Return the first and last UTC hour of the local day after ``issue_date``."""
    start, end = (
        datetime.combine(
            issue_date + timedelta(days=offset), time(), ZoneInfo(LOCAL_TIMEZONE)
        ).astimezone(UTC)
        for offset in (1, 2)
    )
    return start, end - timedelta(hours=1)
