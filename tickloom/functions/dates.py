"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
_SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def quarter_end(date_col: Column | str) -> Column:
    return F.last_day(F.add_months(F.trunc(date_col, "quarter"), 2))


def years_between(start: Column | str, end: Column | str) -> Column:
    return F.datediff(end, start) / DAYS_PER_YEAR


def utc_day(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
