"""Shared column expressions for stock feed conventions. Column names follow the declared schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The vendor appends this suffix to a delisted company's ticker so that the symbol can be reused.
DELISTED_SUFFIX = "_old"


def is_delisted_ticker(ticker: Column) -> Column:
    return ticker.endswith(DELISTED_SUFFIX)


def normalize_ticker(ticker: Column) -> Column:
    """Strip one delisting suffix from the ticker. The result is not a unique key, as symbols can be reused."""
    return F.regexp_replace(ticker, DELISTED_SUFFIX + r"\z", "")


def closing_price() -> Column:
    """Return the absolute closing price; a negative ``prc`` only flags a bid/ask midpoint."""
    return F.abs("prc")


def market_cap() -> Column:
    """Return the market capitalisation in currency units; ``shrout`` is in thousands of shares."""
    return closing_price() * F.col("shrout") * 1000


def compound_returns(first: Column, second: Column) -> Column:
    """Compound two same-day returns. If one is null, return the other."""
    return F.coalesce((1 + first) * (1 + second) - 1, first, second)


def is_dividend() -> Column:
    return F.col("divamt") > 0


def is_split() -> Column:
    """Return true for splits and reverse splits."""
    return F.col("facshr") != 0
