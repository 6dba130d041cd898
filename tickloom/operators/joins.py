"""Skew-tolerant joins that check the size of a DataFrame before broadcasting it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom.functions.values import quoted
from tickloom.operators.filters import filter_by_values

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 500_000
MAX_HOT_KEYS = 10_000


def estimate_row_bytes(df: DataFrame, columns: Sequence[str]) -> Column:
    """Estimate the size of ``columns`` in a Spark row: a header, one word per column and the string data."""
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    fixed_bytes = F.lit(8 * (1 + len(columns) + len(string_columns))).cast("bigint")
    return sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_columns),
        fixed_bytes,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Triggers one Spark job."""
    (total_bytes,) = df.agg(F.sum(estimate_row_bytes(df, df.columns))).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{position}" for position, name in enumerate(key)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def prefilter(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Apply a broadcast semi or anti join with ``keys``, or return ``df`` unchanged if ``keys`` is too large.

    This is only an optimization, so the caller must still join afterwards. A shuffle join is best deferred
    until deduplication has removed the duplicates of any hot key.
    """
    return (
        null_safe_join(df, F.broadcast(keys), keys.columns, how)
        if fits_broadcast(keys)
        else df
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    fact_count: int | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Inner join possibly skewed ``facts`` to a ``lookup`` table with one row per key.

    Keys too frequent for one task use a broadcast join, and the rest use a shuffle join. A hot key holds more
    than ``1 / MAX_HOT_KEYS`` of the facts, so fewer than ``MAX_HOT_KEYS`` rows are ever broadcast.
    ``facts`` is read several times and should be materialized. Pass its row count, or an upper bound, as
    ``fact_count`` to skip the count job. Pass a lower ``rows_per_task`` if the joined rows are large.
    """
    rows_per_task = rows_per_task or ROWS_PER_TASK
    fact_count = facts.count() if fact_count is None else fact_count
    if fact_count <= rows_per_task:
        return facts.join(lookup, key)
    threshold = max(rows_per_task, fact_count // MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        facts.groupBy(key).count().filter(F.col("count") > threshold).select(key)
    )
    hot_joined = facts.join(F.broadcast(lookup.join(hot_keys, key, "left_semi")), key)
    return hot_joined.unionByName(
        facts.join(hot_keys, key, "left_anti").join(lookup, key)
    )


def filter_by_skewed_values(
    df: DataFrame, column: str, values: Sequence[object] | DataFrame | None
) -> DataFrame:
    """Filter like ``filter_by_values``, for data that may be heavily skewed on ``column``."""
    if not isinstance(values, DataFrame):
        return filter_by_values(df, column, values)
    keys = values.select(column)
    if fits_broadcast(keys):
        return filter_by_values(df, column, F.broadcast(keys))
    return lookup_join(df, keys.distinct(), column)
