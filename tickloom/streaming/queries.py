"""Run the streaming jobs end to end on a directory of feeds.

Each function replays a full feed into a scratch landing directory. The job is restarted after every batch
and stops when it has caught up, so every run after the first resumes from a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.datasets import OPTION_QUOTES, SERIES_VINTAGES
from tickloom.session import scratch_dir
from tickloom.sources.feeds import read_feed
from tickloom.sources.table import Table
from tickloom.spec import YEAR
from tickloom.streaming import jobs
from tickloom.streaming.landing import Landing, replay_in_batches


def _replay_feed_through_job(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    job: Callable[[SparkSession, Landing, str], Table],
) -> DataFrame:
    work_dir = scratch_dir(spark, f"{feed}_stream")
    for landing in replay_in_batches(read_feed(spark, source_dir, feed), work_dir):
        table = job(spark, landing, work_dir)
    return table.read()


def stream_upsert_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the option quotes table with streaming upserts; the final rows match the batch load."""
    return _replay_feed_through_job(
        spark, source_dir, "option_quotes", jobs.follow_quotes
    ).select(*OPTION_QUOTES.columns, YEAR)


def stream_series_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the revision history from a stream, quarantining malformed records instead of failing."""
    job = partial(
        jobs.follow_vintages, catalog=read_feed(spark, source_dir, "series_catalog")
    )
    return _replay_feed_through_job(spark, source_dir, "series_pages", job).select(
        *SERIES_VINTAGES.columns
    )


def stream_bond_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build hourly OHLC bars from the stream of bond trade reports."""
    return _replay_feed_through_job(
        spark, source_dir, "bond_trades", jobs.follow_bond_bars
    ).drop(YEAR)


def stream_trade_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match cancellations and reversals in the trade stream to their original trade reports."""
    return _replay_feed_through_job(
        spark, source_dir, "bond_trades", jobs.follow_cancellations
    ).drop(YEAR)


def stream_run_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily load metrics from the run log stream, flagging days with frequent failures."""
    return _replay_feed_through_job(
        spark, source_dir, "run_log", jobs.follow_run_health
    )
