"""Filters that support predicate pushdown to Parquet scans and databases."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import quoted
from tickloom.spec import Dataset

_MAX_DAY_RANGES = 6


def in_range(column: str, start: date | None = None, end: date | None = None) -> Column:
    """Match dates from ``start`` to ``end``, both inclusive and optional. A null date never satisfies a bound."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(column) >= start
    if end is not None:
        condition &= F.col(column) <= end
    return condition


def in_year(column: str, year: int) -> Column:
    """Match a calendar year with a date range, since ``year(column) = ...`` would not be pushed down."""
    return in_range(column, date(year, 1, 1), date(year, 12, 31))


def in_months(column: str, months: Iterable[tuple[int, int]]) -> Column:
    """Match the given ``(year, month)`` pairs, merging consecutive months into one date range."""
    indices = {12 * year + month - 1 for year, month in months}
    starts = sorted(index for index in indices if index - 1 not in indices)
    ends = sorted(index + 1 for index in indices if index + 1 not in indices)

    def format_bound(comparison: str, index: int) -> str:
        return f"{quoted(column)} {comparison} make_date({index // 12}, {index % 12 + 1}, 1)"

    clauses = [
        f"{format_bound('>=', start)} AND {format_bound('<', end)}"
        for start, end in zip(starts, ends)
    ]
    return F.expr(" OR ".join(clauses) or "false")


def distinct_days(df: DataFrame, column: str) -> list[date | None]:
    """Collect a column's distinct dates. Dates have low cardinality, so the result is small."""
    return [day for (day,) in df.select(column).distinct().collect()]


def in_covering_ranges(column: str, days: Sequence[date | None]) -> Column:
    """Match null dates and a few ranges that cover ``days``, split at the largest gaps. Never evaluates to null."""
    dates = sorted(day for day in days if day is not None)
    splits = sorted(range(1, len(dates)), key=lambda i: dates[i - 1] - dates[i])[
        : _MAX_DAY_RANGES - 1
    ]
    ranges = pairwise([0, *sorted(splits), len(dates)] if dates else [])
    clauses = [
        "IS NULL",
        *[
            f"BETWEEN DATE '{dates[start]}' AND DATE '{dates[end - 1]}'"
            for start, end in ranges
        ],
    ]
    return F.expr(" OR ".join(f"{quoted(column)} {clause}" for clause in clauses))


def on_days(column: str, days: Sequence[date | None]) -> Column:
    """Match exactly the given dates. A None in ``days`` matches null dates.

    Spark pushes down a long IN list as a single min/max range, so without ``in_covering_ranges`` one old date
    would force a scan of all the data since then.
    """
    in_list = ", ".join(f"DATE '{day}'" for day in days if day is not None) or "NULL"
    return in_covering_ranges(column, days) & F.coalesce(
        F.expr(f"{quoted(column)} IN ({in_list})"), F.lit(None in days)
    )


def in_loaded_years(dataset: Dataset) -> Column:
    """Match rows from the dataset's ``first_year`` onward, or all rows if it is not set."""
    if dataset.first_year is None:
        return F.lit(True)
    return in_range(dataset.date_column, date(dataset.first_year, 1, 1))


def filter_by_values(
    df: DataFrame, column: str, values: Sequence[object] | DataFrame | None
) -> DataFrame:
    """Keep rows whose ``column`` is in ``values``, such as tickers, series or ids. None disables the filter.

    Pass a large set of values as a DataFrame with the same column to avoid collecting it to the driver.
    """
    if values is None:
        return df
    if isinstance(values, DataFrame):
        return df.join(values.select(column), column, "left_semi").select(*df.columns)
    return df.filter(F.col(column).isin(list(values)))
