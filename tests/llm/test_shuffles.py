"""Tests for salted joins, materialization and stalled worker timeouts."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tickloom.llm.shuffles import (
    ending_stalled_workers,
    salted_join,
    materialize_with_shuffle_cleanup,
)


def test_salted_join_spreads_skewed_key_across_partitions(spark, plain_shuffles):
    facts_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = salted_join(facts_df, facts_df.groupBy("key").count(), ["key"], ["id"])
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.sum("count").alias("total")
    )
    sizes, totals = zip(*partition_stats_df.select("rows", "total").collect())
    assert (sum(sizes), sum(totals)) == (60_000, 20_000**2 + 40_000)
    assert max(sizes) < 60_000 / 5


def test_materialize_restores_shuffle_cleanup_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    materialized_df = materialize_with_shuffle_cleanup(
        spark.range(4).groupBy(F.expr("id % 2 AS odd")).count(), "test"
    )
    assert collect_sorted_rows(materialized_df) == [(0, 2), (1, 2)]
    assert spark.conf.get(config_key) == original_value


def test_stalled_worker_fails_task_instead_of_blocking_job(spark):
    def stall(batches):
        time.sleep(100)
        yield from batches

    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="Python worker"), ending_stalled_workers(
        spark, 2
    ):
        spark.range(1, numPartitions=1).mapInArrow(stall, "id long").collect()
    assert spark.conf.getAll == original_conf
