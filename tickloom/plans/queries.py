"""End-to-end entry points that run the load jobs on a directory of feeds.

Each function loads into a new directory in the session's scratch space and returns the result, so it
can be run safely at any time to preview a delivery. The underlying jobs take the data root, dates
and flags as arguments.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import datasets
from tickloom.fundamentals import statements
from tickloom.operators.conform import ERROR_COLUMN, conform, cast_to_schema
from tickloom.operators.filters import in_loaded_years
from tickloom.operators.joins import lookup_join, null_safe_join
from tickloom.operators.merge import classify_changes, count_changes, keep_last
from tickloom.plans import bars
from tickloom.plans.actions import load_actions
from tickloom.plans.backfill import backfill_from_feed, load_new_slices
from tickloom.plans.batches import PreparedLoad, prepare_load
from tickloom.plans.data_root import load_datasets
from tickloom.plans.fundamentals import refresh_fundamentals
from tickloom.plans.ingest import ingest
from tickloom.plans.run_log import RunLog
from tickloom.plans.series_loads import (
    prepare_series_loads,
    refresh_series,
    refresh_series_tables,
)
from tickloom.quality import stored as checks
from tickloom.quality.coverage import summarize_coverage
from tickloom.quality.runs import get_latest_failures
from tickloom.session import run_concurrently, scratch_dir
from tickloom.sources import pages
from tickloom.sources.feeds import (
    FIRST_UPDATE_BATCH,
    HISTORY,
    UPDATES,
    read_current_rows,
    delivered_rows,
    split_initial_and_incremental,
    read_feed,
)
from tickloom.sources.series_tables import union_series_tables
from tickloom.sources.table import Table
from tickloom.spec import ARRIVAL_ORDER, Dataset

# Default date ranges: one for bars and corporate actions, and one for refreshing a catalog dataset's series.
_FIRST_DAY = date(2000, 1, 1)
_LAST_DAY = date(2025, 12, 31)
_REFRESHED = "macro.rates"
_REFRESH_START = date(2022, 10, 1)
_REFRESH_END = date(2023, 9, 1)


class _SimulatedFailure(Exception):
    """Raised to interrupt an upsert when testing failure recovery."""


def _load(spark: SparkSession, source_dir: str, dataset: Dataset) -> DataFrame:
    table = Table.in_scratch(spark, dataset)
    prepare_load(table, delivered_rows(spark, source_dir, dataset)).run()
    return table.read()


def _load_from_json(
    spark: SparkSession, source_dir: str, declared: Dataset
) -> DataFrame:
    root = scratch_dir(spark, declared.name)
    landing_dir = f"{root}/landing"
    pages.land_responses(
        pages.read_responses(spark, source_dir, declared.selector["kind"]), landing_dir
    )
    responses = pages.read_landed_responses(spark, landing_dir)
    loads = prepare_series_loads(
        responses, read_feed(spark, source_dir, "series_catalog"), declared, root
    )
    run_concurrently(spark, PreparedLoad.run, loads.values())
    return union_series_tables(spark, root, declared)


def load_stock_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load daily stock prices and returns since 1985, partitioned by year. Corrections overwrite older rows."""
    return _load(spark, source_dir, datasets.STOCK_DAYS)


def load_distributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dividend and split events, rejecting batches that contain an invalid distribution code."""
    return _load(spark, source_dir, datasets.DISTRIBUTIONS)


def load_delistings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load delisting dates and reasons, with each security's final return and price."""
    return _load(spark, source_dir, datasets.DELISTINGS)


def load_stock_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each security's history of names, symbols and classification codes."""
    return _load(spark, source_dir, datasets.STOCK_NAMES)


def load_annual_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load annual financial statements. Restatements overwrite earlier figures."""
    return _load(spark, source_dir, datasets.ANNUAL_STATEMENTS)


def load_quarterly_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load quarterly financial statements. Restatements overwrite earlier figures."""
    return _load(spark, source_dir, datasets.QUARTERLY_STATEMENTS)


def load_index_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load current and historical index membership periods. A removal closes the matching period."""
    return _load(spark, source_dir, datasets.INDEX_MEMBERSHIP)


def load_bond_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load corporate bond trades since 2002, partitioned by year, keeping the latest report per trade key."""
    return _load(spark, source_dir, datasets.BOND_TRADES)


def load_bond_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the terms of corporate bond issues."""
    return _load(spark, source_dir, datasets.BOND_ISSUES)


def load_treasury_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load daily government bond quotes since 1961, partitioned by year."""
    return _load(spark, source_dir, datasets.TREASURY_DAYS)


def load_option_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load daily option quotes since 1996, partitioned by quote year."""
    return _load(spark, source_dir, datasets.OPTION_QUOTES)


def load_series_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the latest value for each catalog series and date from JSON files."""
    return _load_from_json(spark, source_dir, datasets.SERIES_LATEST)


def load_series_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all published vintages of the macro series from JSON files."""
    return _load_from_json(spark, source_dir, datasets.SERIES_VINTAGES)


def refresh_selected_series(
    spark: SparkSession,
    source_dir: str,
    dataset: str = _REFRESHED,
    start: date | None = _REFRESH_START,
    end: date | None = _REFRESH_END,
) -> DataFrame:
    """Refresh one catalog dataset's series over a date range and return the full series history."""
    catalog = read_feed(spark, source_dir, "series_catalog")
    history, updates = split_initial_and_incremental(
        pages.read_responses(spark, source_dir, pages.LATEST)
    )
    table = Table.in_scratch(spark, datasets.SERIES_LATEST)
    refresh_series(table, history, catalog)
    refresh_series(
        table, updates, catalog, catalog.filter(F.col("dataset") == dataset), start, end
    )
    return table.read().select(*table.spec.columns)


def refresh_selected_vintages(
    spark: SparkSession,
    source_dir: str,
    dataset: str = _REFRESHED,
    start: date | None = _REFRESH_START,
    end: date | None = _REFRESH_END,
) -> DataFrame:
    """Refresh one catalog dataset's series over an observation date range and return the full revision history."""
    catalog = read_feed(spark, source_dir, "series_catalog")
    root = scratch_dir(spark, "vintages")
    history, updates = split_initial_and_incremental(
        pages.read_responses(spark, source_dir, pages.VINTAGES)
    )
    selected_series = catalog.filter(F.col("dataset") == dataset)
    refresh_series_tables(history, catalog, datasets.SERIES_VINTAGES, root)
    refresh_series_tables(
        updates, catalog, datasets.SERIES_VINTAGES, root, selected_series, start, end
    )
    return union_series_tables(spark, root, datasets.SERIES_VINTAGES)


def refresh_company_fundamentals(
    spark: SparkSession, source_dir: str, active_since: date = date(2021, 1, 1)
) -> DataFrame:
    """Refresh active filers only and return all stored statements with their ratios and shares."""
    root = scratch_dir(spark, "data_root")
    specs = (
        datasets.ANNUAL_STATEMENTS,
        datasets.QUARTERLY_STATEMENTS,
        statements.SHARES,
        statements.RATIOS,
    )
    annual, quarterly, shares, ratios = (
        Table.under(spark, root, spec) for spec in specs
    )
    refresh_fundamentals(spark, source_dir, root, batches=HISTORY)
    active_companies = (
        annual.read()
        .filter(F.col("datadate") >= active_since)
        .select("gvkey")
        .dropna()
        .distinct()
    )
    refresh_fundamentals(spark, source_dir, root, active_companies, batches=UPDATES)

    join_keys = list(statements.SHARES.key)
    filings = statements.union_statements(
        annual.read(),
        quarterly.read(),
        revenue=("sale", "saleq"),
        net_income=("ni", "niq"),
    )
    active_flags = lookup_join(
        filings.select(*join_keys), active_companies, "gvkey"
    ).withColumn("chosen", F.lit(True))
    for details in (
        active_flags,
        shares.read(),
        ratios.read().drop("market_cap").withColumn("freq", F.lit("A")),
    ):
        filings = null_safe_join(filings, details, join_keys, "left")
    return filings.select(
        *join_keys,
        F.isnotnull("chosen").alias("chosen"),
        *filings.drop(*join_keys, "chosen").columns,
    )


def load_daily_bars(
    spark: SparkSession,
    source_dir: str,
    start: date = _FIRST_DAY,
    end: date = _LAST_DAY,
) -> DataFrame:
    """Load price bars, partitioned by exchange, for securities in the index at any point in the date range."""
    return bars.load_member_bars(
        spark, source_dir, scratch_dir(spark, "bars"), start, end
    ).read()


def load_corporate_actions(
    spark: SparkSession, source_dir: str, start: date = _FIRST_DAY
) -> DataFrame:
    """Load dividends and splits since ``start`` and return their union, labeled by ``kind``."""
    distributions = read_current_rows(
        spark, source_dir, datasets.DISTRIBUTIONS, null_keys=True
    )
    tables = load_actions(distributions, scratch_dir(spark, "actions"), start)
    action_dfs = [
        table.read().select(F.lit(kind).alias("kind"), "*")
        for kind, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, action_dfs)


def load_all_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all datasets and return the run log, with each batch's status and resulting table row count."""
    root = scratch_dir(spark, "data_root")
    load_datasets(spark, source_dir, root)
    log = RunLog(spark, root).read()
    return log.select(
        F.col("dataset").alias("output"),
        "batch",
        "status",
        "stored_rows",
        "error_message",
    )


def ingest_period(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2022, 1, 1),
    end: date = date(2023, 6, 30),
) -> DataFrame:
    """Ingest a period and return each output's row count, date range and total per security or series."""
    root = scratch_dir(spark, "data_root")
    ingest(spark, source_dir, root, start, end)
    return checks.summarize_outputs(spark, root)


def check_stored_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a load and validate it using the stored tables and run log rather than the source feeds."""
    root = scratch_dir(spark, "data_root")
    log = RunLog(spark, root)
    distributions = read_current_rows(
        spark, source_dir, datasets.DISTRIBUTIONS, null_keys=True
    )
    loads = [
        lambda: bars.load_member_bars(
            spark, source_dir, root, _FIRST_DAY, _LAST_DAY, log=log
        ),
        lambda: load_actions(distributions, root, _FIRST_DAY, log=log),
        lambda: refresh_fundamentals(
            spark, source_dir, root, log=log, ratios=False, shares=False
        ),
    ]
    run_concurrently(spark, lambda load: load(), loads)
    return checks.check_tables(spark, root)


def preview_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run the updates and count the changes to bars, dividends, splits and series values per year."""
    root = scratch_dir(spark, "data_root")

    def summarize_changes(output: str, table: Table, changes: DataFrame) -> DataFrame:
        counts = count_changes(table.read(), changes, F.year("date").alias("year"))
        return counts.select(F.lit(output).alias("output"), "*")

    def preview_bars() -> DataFrame:
        load = partial(
            bars.load_member_bars, spark, source_dir, root, _FIRST_DAY, _LAST_DAY
        )
        return summarize_changes("bars", load(batches=HISTORY), load(dry_run=True))

    def preview_actions() -> DataFrame:
        spec = datasets.DISTRIBUTIONS
        history = keep_last(
            delivered_rows(spark, source_dir, spec, HISTORY), spec.key, ARRIVAL_ORDER
        )
        tables = load_actions(history, root, _FIRST_DAY)
        changes = load_actions(
            read_current_rows(spark, source_dir, spec, null_keys=True),
            root,
            _FIRST_DAY,
            dry_run=True,
        )
        return DataFrame.union(
            *(
                summarize_changes(table.spec.name, table, changes[kind])
                for kind, table in tables.items()
            )
        )

    def preview_series() -> DataFrame:
        catalog = read_feed(spark, source_dir, "series_catalog")
        history, updates = split_initial_and_incremental(
            pages.read_responses(spark, source_dir, pages.LATEST)
        )
        table = refresh_series(
            Table.in_scratch(spark, datasets.SERIES_LATEST), history, catalog
        )
        filter_args = (
            catalog.filter(F.col("dataset") == _REFRESHED),
            _REFRESH_START,
            _REFRESH_END,
        )
        return summarize_changes(
            "series",
            table,
            refresh_series(table, updates, catalog, *filter_args, dry_run=True),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            lambda preview: preview(),
            [preview_bars, preview_actions, preview_series],
        ),
    )


def append_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load stock prices and names and return the run log, with one entry per ticker per batch."""
    root = scratch_dir(spark, "data_root")
    log = RunLog(spark, root)

    def load_and_log(dataset: Dataset) -> None:
        source_df = delivered_rows(spark, source_dir, dataset)
        prepare_load(Table.under(spark, root, dataset), source_df).run(
            log.per_ticker(source_df)
        )

    run_concurrently(spark, load_and_log, [datasets.STOCK_DAYS, datasets.STOCK_NAMES])
    return log.read().select(
        "dataset",
        "batch",
        "ticker",
        "status",
        "row_count",
        "timestamp",
        "error_message",
    )


def backfill_years(
    spark: SparkSession, source_dir: str, stop_after: int = 2021
) -> DataFrame:
    """Run a partial backfill of option quotes, complete it in a second run, and return coverage per year.

    The first run reads only the historical delivery. ``run`` identifies the run that loaded each year.
    """
    source_df = delivered_rows(spark, source_dir, datasets.OPTION_QUOTES)
    history, _ = split_initial_and_incremental(source_df)
    table = Table.in_scratch(spark, datasets.OPTION_QUOTES)
    first_run_years = backfill_from_feed(table, history, last_year=stop_after)
    backfill_from_feed(table, source_df)
    quotes = table.read().withColumn(
        "run", F.when(F.col("year").isin(first_run_years), 1).otherwise(2)
    )
    return summarize_coverage(
        quotes, ["year", "run"], "date", F.sum("open_interest").alias("open_interest")
    )


def resume_interrupted_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a failure in the last upsert and return each security's coverage before and after the retry."""
    source_df = delivered_rows(spark, source_dir, datasets.STOCK_DAYS)
    (last_batch_id,) = source_df.agg(F.max("batch")).first()
    last_batch_df = source_df.filter(F.col("batch") == last_batch_id)
    table = Table.in_scratch(spark, datasets.STOCK_DAYS)
    table.upsert(source_df.filter(F.col("batch") < last_batch_id), ARRIVAL_ORDER)

    def inject_failure(_: DataFrame) -> None:
        raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        table.upsert(last_batch_df, ARRIVAL_ORDER, before_commit=inject_failure)
    reopened_table = Table(spark, table.folder.path, table.spec)
    after_failure = reopened_table.read().withColumn("stage", F.lit("stopped"))
    reopened_table.upsert(last_batch_df, ARRIVAL_ORDER)
    after_retry = reopened_table.read().withColumn("stage", F.lit("restarted"))
    return summarize_coverage(
        after_failure.unionByName(after_retry),
        ["stage", "permno"],
        "date",
        F.sum("vol").alias("total_vol"),
    )


def conform_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast quarterly statements to their schema and deduplicate by key, without writing them.

    Unlike a load, this drops invalid rows individually, so it shows what a rejected batch would add once fixed.
    """
    spec = datasets.QUARTERLY_STATEMENTS
    typed_df = cast_to_schema(
        delivered_rows(spark, source_dir, spec), spec.schema, ARRIVAL_ORDER
    )
    return conform(typed_df.filter(F.isnull(ERROR_COLUMN)), spec, ARRIVAL_ORDER)


def upsert_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the option quotes per year that the incremental batches would insert, update or leave unchanged."""
    spec = datasets.OPTION_QUOTES
    history, updates = split_initial_and_incremental(
        delivered_rows(spark, source_dir, spec).filter(in_loaded_years(spec))
    )
    changes = classify_changes(
        conform(history, spec, ARRIVAL_ORDER),
        conform(updates, spec, ARRIVAL_ORDER),
        spec.key,
    )
    return changes.groupBy(F.year("date").alias("year"), "action").agg(
        F.count("*").alias("key_count")
    )


def read_date_range(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2022, 11, 15),
    end: date = date(2023, 2, 14),
) -> DataFrame:
    """Store the daily stock records and read back a date range, using partition pruning to skip other years."""
    table = Table.in_scratch(spark, datasets.STOCK_DAYS)
    table.replace(
        read_current_rows(spark, source_dir, datasets.STOCK_DAYS, null_keys=True)
    )
    return table.read(start, end).select(*table.spec.columns)


def skip_loaded_tickers(
    spark: SparkSession, source_dir: str, force: bool = False
) -> DataFrame:
    """Load closing prices incrementally, skipping stored tickers unless forced. ``added`` flags that load's rows."""
    closes = bars.as_bars(read_feed(spark, source_dir, "stock_days")).filter(
        "ticker IS NOT NULL AND date IS NOT NULL"
    )
    table = Table.in_scratch(spark, bars.TICKER_CLOSES)
    history, updates = split_initial_and_incremental(closes)
    table.upsert(history, ARRIVAL_ORDER)
    load_new_slices(table, updates, ["ticker"], ARRIVAL_ORDER, force=force)
    return table.read().select(
        "ticker",
        "date",
        "close",
        "volume",
        (F.col("batch") >= FIRST_UPDATE_BATCH).alias("added"),
    )


def retry_failed_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bars to reload for tickers whose latest logged price load failed."""
    failures = get_latest_failures(
        read_feed(spark, source_dir, "run_log"), bars.DAILY_BARS.name
    )
    return bars.get_bars_to_retry(read_feed(spark, source_dir, "stock_days"), failures)


def ticker_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the mapping from vendor tickers to base symbols, with delisted tickers flagged."""
    table = Table.in_scratch(spark, bars.TICKER_MAPPING)
    table.upsert(bars.map_tickers(read_feed(spark, source_dir, "stock_days")))
    return table.read()
