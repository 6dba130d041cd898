"""Strict string parsers. Each returns null unless the input matches the expected format exactly.

A plain cast is too lenient for vendor data: it reads ``2020`` as a date and ``1d`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_DECIMAL = r"\A[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_CLOCK_TIME = r"\A(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign, fractional part and exponent."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_second_of_day(text: Column) -> Column:
    """Parse an ``H:MM:SS`` or ``HH:MM:SS`` time into seconds since midnight."""
    hours = F.substring_index(text, ":", 1).try_cast("int")
    minutes = F.substring(text, -5, 2).try_cast("int")
    seconds = F.substring(text, -2, 2).try_cast("int")
    return F.when(text.rlike(_CLOCK_TIME), hours * 3600 + minutes * 60 + seconds)
