"""Monitoring reports built from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.batches import FAILED, SUCCESS

ALERT_FAILURE_RATE = 0.25


def failures(log: DataFrame, *extra_columns: str) -> DataFrame:
    return log.filter(F.col("status") == FAILED).select(
        "ticker", "dataset", *extra_columns, "error_message"
    )


def status_counts(log: DataFrame) -> DataFrame:
    """Return the entry count and latest timestamp per dataset and status, plus the latest timestamp overall."""
    return (
        log.filter(F.isnotnull("dataset") & F.isnotnull("status"))
        .groupBy("dataset", "status")
        .agg(F.count("*").alias("entries"), F.max("timestamp").alias("last_time"))
        .withColumn("last_run", log.agg(F.max("timestamp")).scalar())
    )


def freshness(log: DataFrame) -> DataFrame:
    """Return the timestamps of each dataset's latest entry and latest successful load."""
    succeeded_at = F.when(F.col("status") == SUCCESS, F.col("timestamp"))
    return log.groupBy("dataset").agg(
        F.max("timestamp").alias("last_run"), F.max(succeeded_at).alias("last_success")
    )


def get_latest_failures(log: DataFrame, dataset: str) -> DataFrame:
    """Return tickers whose latest load of ``dataset`` failed, with the failure timestamp as ``failed_at``."""
    failed_at = F.max(F.when(F.col("status") == FAILED, F.col("timestamp")))
    return (
        log.filter((F.col("dataset") == dataset) & F.isnotnull("ticker"))
        .groupBy("ticker")
        .agg(failed_at.alias("failed_at"), F.max("timestamp").alias("tried_at"))
        .filter(F.col("failed_at") == F.col("tried_at"))
        .drop("tried_at")
    )


def daily_health(entries: DataFrame) -> DataFrame:
    """Aggregate deduplicated log entries by dataset and ``day``, setting ``alert`` when the failure rate is high."""
    rows_loaded = F.sum(F.when(F.col("status") == SUCCESS, F.col("row_count")))
    return (
        entries.distinct()
        .groupBy("dataset", "day")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("status") == FAILED).alias("failures"),
            F.coalesce(rows_loaded, F.lit(0)).alias("rows_loaded"),
        )
        .withColumn("alert", F.col("failures") >= F.col("entries") * ALERT_FAILURE_RATE)
    )
