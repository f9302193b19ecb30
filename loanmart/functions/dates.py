"""Date and calendar month utilities."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    sequence,
    transform,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 24 * 60 * 60


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_ends(start: Column, end: Column) -> Column:
    """Return an array of month-end dates from `start` to `end` inclusive, or null if none."""
    num_months = calendar_months_between(date_add(end, 1), start)
    offsets = when(num_months > 0, sequence(lit(0), num_months - 1))
    return transform(offsets, lambda offset: last_day(add_months(start, offset)))


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def last_of_month(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month `month_offset` months after `day`."""
    return first_of_month(day, month_offset + 1) - timedelta(days=1)


def month_ends_between(start: date, end: date) -> list[date]:
    """Return the month-end dates from `start` to `end` inclusive."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    candidates = (last_of_month(start, offset) for offset in range(num_months))
    return [month_end for month_end in candidates if month_end <= end]
