"""Streaming jobs. Each reads a landing directory, maintains a table under a data root and returns that table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.bonds import tape
from tickloom.datasets import BOND_TRADES, OPTION_QUOTES, SERIES_VINTAGES
from tickloom.functions.dates import utc_day
from tickloom.operators.filters import in_loaded_years
from tickloom.quality.runs import daily_health
from tickloom.series.requests import unreadable
from tickloom.sources import pages
from tickloom.sources.journal import DatePartitionedLog
from tickloom.sources.table import WriteStats, Table
from tickloom.spec import ARRIVAL_ORDER, ARRIVAL_SCHEMA, YEAR, TableSpec, columns
from tickloom.streaming.landing import Landing

QUOTE_FEED_SCHEMA = StructType([*ARRIVAL_SCHEMA, *OPTION_QUOTES.schema])
TRADE_FEED_SCHEMA = StructType([*ARRIVAL_SCHEMA, *BOND_TRADES.schema])
LOG_FEED_SCHEMA = columns(
    """run_id bigint, dataset string, ticker string, status string, timestamp timestamp, row_count bigint,
    error_message string"""
)

LIVE_QUOTES = TableSpec(
    "live_option_quotes",
    QUOTE_FEED_SCHEMA,
    OPTION_QUOTES.key,
    split_by=YEAR,
    versioned_by=ARRIVAL_ORDER,
)

LIVE_VINTAGES = TableSpec(
    name="live_series_vintages",
    schema=StructType(
        [*ARRIVAL_SCHEMA, *columns("position int"), *SERIES_VINTAGES.schema]
    ),
    key=("series_code", "realtime_start", "date"),
    split_by=YEAR,
    versioned_by=pages.OBSERVATION_ORDER,
)

QUARANTINE = TableSpec(
    name="series_quarantine",
    schema=columns(
        "seq bigint, position int, batch int, series_code string, kind string, reason string"
    ),
    key=("seq", "position"),
)

HOURLY_BARS = TableSpec(
    name="bond_hourly_bars",
    schema=columns(
        """cusip_id string, trd_exctn_dt date, hour int, trades bigint, volume double, open double,
        high double, low double, close double"""
    ),
    key=("cusip_id", "trd_exctn_dt", "hour"),
    split_by=YEAR,
)

CANCELLATIONS = TableSpec(
    name="bond_cancellations",
    schema=columns(
        "cancel_seq bigint, cusip_id string, trd_exctn_dt date, trc_st string, trade_seq bigint"
    ),
    key=("cancel_seq", "trd_exctn_dt"),
    split_by=YEAR,
)

RUN_HEALTH = TableSpec(
    name="run_health",
    schema=columns(
        "dataset string, day date, entries bigint, failures bigint, rows_loaded bigint, alert boolean"
    ),
    key=("dataset", "day"),
)


def follow_quotes(spark: SparkSession, landing: Landing, data_root: str) -> Table:
    """Upsert option quotes, versioned by arrival order so a late, older row never overwrites a newer one."""
    table = Table.under(spark, data_root, LIVE_QUOTES)
    quotes = landing.stream(spark, QUOTE_FEED_SCHEMA).filter(
        in_loaded_years(OPTION_QUOTES)
    )
    landing.run(quotes, table.upsert, _state_dir(data_root, LIVE_QUOTES, "checkpoint"))
    return table


def follow_vintages(
    spark: SparkSession, landing: Landing, data_root: str, catalog: DataFrame
) -> Table:
    """Upsert the revision history, partitioned by publication year. Malformed records go to ``QUARANTINE``."""
    table = Table.under(spark, data_root, LIVE_VINTAGES)
    quarantine = Table.under(spark, data_root, QUARANTINE)

    def process_batch(batch_df: DataFrame) -> None:
        matched_pages = pages.join_pages_to_catalog(
            pages.repartition_for_parsing(batch_df), catalog, SERIES_VINTAGES
        )
        parsed_df = pages.parse_observations(matched_pages).persist()
        try:
            quarantine.upsert(unreadable(parsed_df))
            table.upsert(pages.filter_valid_observations(parsed_df))
        finally:
            parsed_df.unpersist()

    responses = landing.stream(spark, pages.RESPONSE_SCHEMA).filter(
        F.col("kind") == pages.VINTAGES
    )
    landing.run(
        responses, process_batch, _state_dir(data_root, LIVE_VINTAGES, "checkpoint")
    )
    return table


def follow_bond_bars(spark: SparkSession, landing: Landing, data_root: str) -> Table:
    """Maintain hourly OHLC bars by execution time; a late-arriving report updates its bar."""
    executions = tape.extract_executions(landing.stream(spark, TRADE_FEED_SCHEMA))
    return _maintain_daily_aggregate(
        landing, executions, tape.hourly_bars, data_root, HOURLY_BARS
    )


def follow_cancellations(
    spark: SparkSession, landing: Landing, data_root: str
) -> Table:
    """Match each cancellation to its original trade report, even if that report arrives later."""
    reports = landing.stream(spark, TRADE_FEED_SCHEMA).select(
        *ARRIVAL_ORDER, *tape.KEY_WITH_SIDE, "trc_st"
    )
    return _maintain_daily_aggregate(
        landing, reports, tape.match_cancellations, data_root, CANCELLATIONS
    )


def follow_run_health(spark: SparkSession, landing: Landing, data_root: str) -> Table:
    """Maintain daily failure metrics for each dataset from the run log stream."""
    entries = landing.stream(spark, LOG_FEED_SCHEMA).filter(
        F.isnotnull("dataset") & F.isnotnull("timestamp")
    )
    return _maintain_daily_aggregate(
        landing,
        entries.withColumn("day", utc_day("timestamp")),
        daily_health,
        data_root,
        RUN_HEALTH,
    )


def _maintain_daily_aggregate(
    landing: Landing,
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    data_root: str,
    spec: TableSpec,
) -> Table:
    """Maintain an aggregate table in which each row depends on only one day of input.

    Each micro-batch is appended to a date-partitioned log, and the affected dates are recomputed from that log.
    ``aggregate_fn`` must ignore duplicate rows so that reprocessing a micro-batch is idempotent.
    """
    spark = stream_df.sparkSession
    table = Table.under(spark, data_root, spec)
    input_log = DatePartitionedLog(
        spark, _state_dir(data_root, spec, "days"), stream_df.schema, spec.date_column
    )

    def process_batch(batch_df: DataFrame) -> None:
        affected_dates = input_log.append(batch_df)
        table.upsert(
            aggregate_fn(input_log.read(affected_dates)),
            footprint=WriteStats.of_days(spec, affected_dates),
        )

    landing.run(stream_df, process_batch, _state_dir(data_root, spec, "checkpoint"))
    return table


def _state_dir(data_root: str, spec: TableSpec, subdir: str) -> str:
    return f"{data_root}/meta/streams/{spec.name}/{subdir}"
