"""Point-in-time joins and calendars.

These operators rely on bounded window partitions: a table with one row per entity and date has no more rows per
entity than there are calendar days (36,525 per century), regardless of table size or skew in the source data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    facts: DataFrame, *histories: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """Join each fact to the non-key columns of each history's latest record on or before the fact's date.

    Facts and histories must be unique on ``by`` and ``on``. All values come from the matched record, including
    nulls; facts before the first record get nulls. The inputs are unioned and forward-filled in date order, so any
    number of histories costs one shuffle and no fact ever matches more than one record per history.
    """
    unioned = facts.withColumn("_is_fact", F.lit(True))
    record_cols = [f"_record_{position}" for position in range(len(histories))]
    for column, history in zip(record_cols, histories):
        payload = F.struct(*[name for name in history.columns if name not in (*by, on)])
        records = history.filter(F.isnotnull(on)).select(
            *by, on, payload.alias(column), F.lit(False).alias("_is_fact")
        )
        unioned = unioned.unionByName(records, allowMissingColumns=True)
    window = (
        Window.partitionBy(*by)
        .orderBy(on, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = unioned.withColumns(
        {
            column: F.last(column, ignorenulls=True).over(window)
            for column in record_cols
        }
    )
    return filled.filter("_is_fact").select(
        *facts.columns, *[f"{column}.*" for column in record_cols]
    )


def asof_lookup(
    facts: DataFrame, history: DataFrame, *, by: Sequence[str], on: str
) -> DataFrame:
    """As-of join facts that are not unique on ``by`` and ``on`` by running ``asof_join`` on their distinct keys.

    ``facts`` is read twice and should be materialized.
    """
    distinct_keys = facts.select(*by, on).dropna().distinct()
    return facts.join(
        asof_join(distinct_keys, history, by=by, on=on), [*by, on], "left"
    )


def build_calendar(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct dates in ``column``, each with its zero-based ``day_number`` and ``next_day``.

    The result has one row per date, so it is always small enough to broadcast.
    """
    days = (
        df.select(column)
        .distinct()
        .agg(F.sort_array(F.collect_list(column)).alias("days"))
    )
    pairs = F.arrays_zip("days", F.slice("days", 2, F.size("days")).alias("following"))
    return days.select(F.posexplode(pairs).alias("day_number", "pair")).select(
        F.col("pair.days").alias(column),
        "day_number",
        F.col("pair.following").alias("next_day"),
    )


def build_validity_intervals(
    df: DataFrame, tracked_cols: Sequence[str], *, by: Sequence[str], on: str
) -> DataFrame:
    """Build SCD Type 2 intervals from rows unique on ``by`` and ``on``, keeping those where ``tracked_cols`` change.

    ``on`` becomes ``valid_from``. ``valid_to`` is the day before the next change, or null for the latest version.
    """
    window = Window.partitionBy(*by).orderBy("valid_from")
    state = F.struct(*tracked_cols)
    return (
        df.withColumnRenamed(on, "valid_from")
        .withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(window)))
        .filter("_changed")
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(window), 1))
        .select(
            *by,
            "valid_from",
            "valid_to",
            *[name for name in df.columns if name not in (*by, on)],
        )
    )
