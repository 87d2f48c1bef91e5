"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7
# 1 January 1970 was a Thursday.
_EPOCH_WEEKDAY = 3


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(instant: Column) -> Column:
    """Return a timestamp's week index since the Unix epoch. Weeks start on Monday at 00:00 UTC."""
    return F.floor(
        (F.unix_date(utc_date(instant)) + _EPOCH_WEEKDAY) / DAYS_PER_WEEK
    ).cast("int")


def week_start_date(week: Column) -> Column:
    """Return the start date for a week index from ``utc_week``."""
    return F.date_from_unix_date(week * DAYS_PER_WEEK - _EPOCH_WEEKDAY)


def days_around(date: Column, *, before: int = 0, after: int = 0) -> Column:
    """Return an array of dates from ``before`` days earlier to ``after`` days later, inclusive."""
    return F.array(*[F.date_add(date, offset) for offset in range(-before, after + 1)])
