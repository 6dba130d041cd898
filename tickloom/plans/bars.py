"""Price bars and the ticker mapping: tables keyed by the vendor's ticker instead of the security id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.datasets import INDEX_MEMBERSHIP
from tickloom.equities.universe import filter_overlapping_memberships
from tickloom.functions.market import (
    closing_price,
    is_delisted_ticker,
    normalize_ticker,
)
from tickloom.operators.conform import conform, project_to_schema, require_columns
from tickloom.operators.filters import in_range, filter_by_values
from tickloom.operators.joins import filter_by_skewed_values, prefilter
from tickloom.operators.merge import keep_last, merge_new_wins
from tickloom.plans.batches import prepare_load
from tickloom.plans.run_log import RunLog
from tickloom.session import materialize
from tickloom.sources.feeds import ALL_BATCHES, delivered_rows
from tickloom.sources.table import Table
from tickloom.spec import ARRIVAL_ORDER, YEAR, Dataset, TableSpec, columns

DAILY_BARS = Dataset(
    name="bars",
    feed="stock_days",
    schema=columns(
        """exchange string, ticker string, date date, symbol string, open double, high double, low double,
        close double, volume double"""
    ),
    key=("exchange", "ticker", "date"),
    split_by="exchange",
    derived_from=("permno", "prc", "vol"),
)
BAR_FIELDS = ("open", "high", "low", "close", "volume")

TICKER_CLOSES = TableSpec(
    name="ticker_closes",
    schema=columns("ticker string, date date, close double, volume double, batch int"),
    key=("ticker", "date"),
    split_by=YEAR,
)

TICKER_MAPPING = TableSpec(
    name="ticker_mapping",
    schema=columns("raw_ticker string, ticker string, is_delisted boolean"),
    key=("raw_ticker",),
)


def as_bars(stock_days: DataFrame) -> DataFrame:
    """Add the ``close``, ``volume`` and ``symbol`` bar columns to raw daily stock records."""
    require_columns(stock_days, ["ticker", "date", "prc", "vol"])
    return stock_days.withColumns(
        {
            "close": closing_price(),
            "volume": F.col("vol"),
            "symbol": normalize_ticker(F.col("ticker")),
        }
    )


def load_member_bars(
    spark: SparkSession,
    source_dir: str,
    data_root: str,
    start: date | None = None,
    end: date | None = None,
    tickers: Sequence[str] | DataFrame | None = None,
    log: RunLog | None = None,
    *,
    batches: range = ALL_BATCHES,
    dry_run: bool = False,
) -> Table | DataFrame:
    """Update the index membership table (unless ``dry_run`` is set), then call ``load_bars``."""
    membership_table = Table.under(spark, data_root, INDEX_MEMBERSHIP)
    source_df = delivered_rows(spark, source_dir, INDEX_MEMBERSHIP, batches)
    if dry_run:
        memberships = merge_new_wins(
            membership_table.read(),
            conform(source_df, INDEX_MEMBERSHIP, ARRIVAL_ORDER),
            INDEX_MEMBERSHIP.key,
        )
    else:
        prepare_load(membership_table, source_df).run(
            log.per_batch if log else None, together=True
        )
        memberships = membership_table.read()
    return load_bars(
        memberships,
        source_dir,
        data_root,
        start,
        end,
        tickers,
        log,
        batches=batches,
        dry_run=dry_run,
    )


def load_bars(
    memberships: DataFrame,
    source_dir: str,
    data_root: str,
    start: date | None = None,
    end: date | None = None,
    tickers: Sequence[str] | DataFrame | None = None,
    log: RunLog | None = None,
    *,
    batches: range = ALL_BATCHES,
    dry_run: bool = False,
) -> Table | DataFrame:
    """Load bars in a date range for every security that was an index member at any point in that range.

    Filtering on historical membership avoids survivorship bias, and keying by raw ticker separates delisted
    companies from those that later reuse their symbol. Returns the table or, with ``dry_run``, each incoming key
    and its planned ``action``.
    """
    spark = memberships.sparkSession
    source_df = as_bars(delivered_rows(spark, source_dir, DAILY_BARS, batches)).filter(
        in_range("date", start, end)
    )
    selected_bars = project_to_schema(
        filter_by_values(source_df, "ticker", tickers),
        DAILY_BARS.schema,
        ["permno", *ARRIVAL_ORDER],
    )
    selected_bars = materialize(
        filter_by_skewed_values(
            selected_bars,
            "permno",
            filter_overlapping_memberships(memberships, start, end),
        ),
        "bars",
        ["batch"],
    )
    load = prepare_load(Table.under(spark, data_root, DAILY_BARS), selected_bars)
    # Always force the load, since each call may select different rows from the same batches.
    if dry_run:
        return load.changes(force=True)
    load.run(log.per_ticker(selected_bars) if log else None, force=True)
    return load.table


def update_ticker_mapping(spark: SparkSession, data_root: str, log: RunLog) -> None:
    """Upsert the tickers from the bars table into the ticker mapping table."""
    with log.attempt(Table.under(spark, data_root, TICKER_MAPPING)) as mapping_table:
        mapping_table.upsert(
            map_tickers(Table.under(spark, data_root, DAILY_BARS).read())
        )


def get_bars_to_retry(stock_days: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the latest bar per ticker and non-null date, joined to ``failures`` (one row per ticker)."""
    candidate_bars = prefilter(
        as_bars(stock_days).filter(F.isnotnull("date")), failures.select("ticker")
    )
    latest_bars = keep_last(candidate_bars, ["ticker", "date"], ARRIVAL_ORDER)
    return latest_bars.select(
        "ticker", "date", "open", "high", "low", "close", "volume"
    ).join(failures, "ticker")


def map_tickers(df: DataFrame) -> DataFrame:
    """Build a ``TICKER_MAPPING`` row for each distinct non-null ticker in ``df``."""
    raw_ticker = F.col("raw_ticker")
    tickers = (
        df.select(F.col("ticker").alias("raw_ticker"))
        .filter(raw_ticker.isNotNull())
        .distinct()
    )
    return tickers.select(
        raw_ticker,
        normalize_ticker(raw_ticker).alias("ticker"),
        is_delisted_ticker(raw_ticker).alias("is_delisted"),
    )
