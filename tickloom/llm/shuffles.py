"""Salted joins for skewed keys, eager shuffle file cleanup and idle timeouts for Python workers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import materialize

MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 200

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_IDLE_TIMEOUT_CONF = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
_KILL_ON_IDLE_TIMEOUT_CONF = "spark.sql.execution.pyspark.udf.killOnIdleTimeout"


def salted_join(
    facts: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Inner join ``facts`` to materialized ``groups``, whose ``count`` column is the number of fact rows per key.

    A key with more than ``1 / MAX_HOT_KEYS`` of the fact rows is hot: its rows are salted by a hash of ``salt_cols``,
    and its group is replicated for each salt. Only the salt counts are broadcast, as two longs per key for fewer
    than ``MAX_HOT_KEYS`` keys.
    """
    total_count, max_count = groups.agg(F.sum("count"), F.max("count")).first()
    rows_per_salt = max(MIN_ROWS_PER_SALT, (total_count or 0) // MAX_HOT_KEYS)
    if (max_count or 0) <= rows_per_salt:
        return facts.join(groups, list(join_keys))
    hot_keys = F.broadcast(
        groups.filter(F.col("count") > rows_per_salt)
        .groupBy(F.xxhash64(*join_keys).alias("_hot"))
        .agg(F.ceil(F.max("count") / rows_per_salt).alias("_salts"))
    )
    is_hot = F.xxhash64(*join_keys) == F.col("_hot")
    n_salts = F.coalesce("_salts", F.lit(1))
    facts = facts.join(hot_keys, is_hot, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), n_salts)
    )
    groups = groups.join(hot_keys, is_hot, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        facts.drop("_hot", "_salts")
        .join(groups.drop("_hot", "_salts"), [*join_keys, "_salt"])
        .drop("_salt")
    )


def materialize_with_shuffle_cleanup(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but delete the shuffle files immediately instead of waiting for garbage collection.

    A job with several large shuffles then only needs enough disk space for its largest step.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df, purpose)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


@contextmanager
def ending_stalled_workers(spark: SparkSession, seconds: int) -> Iterator[None]:
    """Fail a task whose Python worker neither reads nor writes for so long, so that Spark can run it again.

    Only for steps with bounded work between two batches. A session's own settings for this are left as they are.
    """
    timeout_conf = {
        _IDLE_TIMEOUT_CONF: f"{seconds}s",
        _KILL_ON_IDLE_TIMEOUT_CONF: "true",
    }
    overrides = (
        timeout_conf
        if all(spark.conf.get(name, None) is None for name in timeout_conf)
        else {}
    )
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)
