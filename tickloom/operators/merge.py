"""Deduplicate and upsert rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import null_safe_join


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row with the greatest ``order_by``. Null keys compare equal.

    Without ``order_by``, rows are ordered by all columns, so the result never depends on the file layout. Spark
    keeps only each task's top row per key before the shuffle, so a heavily duplicated key causes no skew.
    """
    newest_first = Window.partitionBy(*key).orderBy(
        *[F.desc(name) for name in order_by or df.columns]
    )
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def merge_new_wins(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    broadcast_keys: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``. An incoming row replaces the entire matching row, including with nulls.

    Set ``broadcast_keys`` only after checking that the incoming keys are small enough to broadcast. It avoids
    shuffling ``stored``, which is usually much larger; otherwise both sides go through one shuffle.
    """
    order_by = order_by or stored.columns
    if broadcast_keys:
        unmatched = null_safe_join(
            stored, F.broadcast(incoming.select(*key)), key, "left_anti"
        )
        return unmatched.unionByName(
            keep_last(incoming, key, order_by).select(*stored.columns)
        )
    combined = stored.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True)), allowMissingColumns=True
    )
    return keep_last(combined, key, ["_incoming", *order_by]).select(*stored.columns)


def merge_by_version(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    broadcast_keys: bool = False,
) -> DataFrame:
    """Upsert like ``merge_new_wins``, but compare ``order_by`` on both sides and ignore stale incoming rows."""
    if not broadcast_keys:
        return keep_last(stored.unionByName(incoming), key, order_by)
    keys = F.broadcast(incoming.select(*key))
    candidates = null_safe_join(stored, keys, key, "left_semi").unionByName(incoming)
    return null_safe_join(stored, keys, key, "left_anti").unionByName(
        keep_last(candidates, key, order_by)
    )


def classify_changes(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each incoming key with the ``action`` that a merge would take: insert, update or unchanged.

    Both inputs must have one row per key.
    """
    values = F.struct(
        F.lit(True).alias("_present"),
        *[name for name in incoming.columns if name not in key],
    )
    joined = null_safe_join(
        incoming.select(*key, values.alias("_new")),
        stored.select(*key, values.alias("_old")),
        key,
        "left",
    )
    action = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged")
        .otherwise("update")
    )
    return joined.select(*key, action.alias("action"))


def count_changes(stored: DataFrame, changes: DataFrame, group_by: Column) -> DataFrame:
    """Return the ``key_count`` per group and ``action``. Stored keys absent from ``changes`` count as unchanged."""
    changed = (
        changes.filter("action <> 'unchanged'").groupBy(group_by, "action").count()
    )
    group = changed.columns[0]
    offsets = changed.filter("action <> 'insert'").select(
        group, F.lit("unchanged"), -F.col("count")
    )
    baseline = (
        stored.groupBy(group_by).count().select(group, F.lit("unchanged"), "count")
    )
    totals = (
        changed.union(offsets)
        .union(baseline)
        .groupBy(group, "action")
        .agg(F.sum("count").alias("key_count"))
    )
    return totals.filter("key_count > 0")
