"""Data quality reports for a feed directory. Reports that don't inspect raw deliveries also accept a data root."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StructType

from tickloom import datasets
from tickloom.fundamentals.statements import union_statements
from tickloom.operators import profile
from tickloom.operators.conform import find_type_violations
from tickloom.plans.bars import BAR_FIELDS, DAILY_BARS, as_bars
from tickloom.plans.run_log import RunLog
from tickloom.quality import audits, coverage, runs, suspects
from tickloom.sources.feeds import (
    read_current_rows,
    read_current_datasets,
    is_data_root,
    read_feed,
    read_feed_or_empty,
    stored_rows,
)
from tickloom.spec import ARRIVAL_SCHEMA, Dataset

# Referential integrity constraints, as (child feed, foreign key, parent feed, parent key).
_FOREIGN_KEYS = (
    ("bond_trades", "cusip_id", "bond_issues", "cusip"),
    ("series_pages", "series_code", "series_catalog", "series_code"),
    ("series_catalog", "series_code", "series_pages", "series_code"),
    ("stock_days", "permno", "stock_names", "permno"),
    ("index_spells", "permno", "stock_days", "permno"),
)

_LARGE_DATASETS = (
    datasets.STOCK_DAYS,
    datasets.BOND_TRADES,
    datasets.TREASURY_DAYS,
    datasets.OPTION_QUOTES,
)


def _union_by_source(reports: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    labeled_reports = [
        report.select(F.lit(source).alias("source"), "*") for source, report in reports
    ]
    return reduce(DataFrame.unionByName, labeled_reports)


def _read_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    if is_data_root(spark, source_dir):
        return RunLog(spark, source_dir).read()
    return read_feed(spark, source_dir, "run_log")


def _read_distinct_keys(
    spark: SparkSession, source_dir: str, dataset: Dataset
) -> DataFrame:
    """Read a dataset's distinct keys. For a feed, this is cheaper than resolving its current rows."""
    stored_df = stored_rows(spark, source_dir, dataset)
    if stored_df is None:
        return (
            read_feed(spark, source_dir, dataset.feed).select(*dataset.key).distinct()
        )
    return stored_df.select(*dataset.key)


def delivery_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each feed's row and batch counts and latest batch and sequence number. Missing feeds have counts of 0."""

    def summarize_feed(feed: str) -> DataFrame:
        return read_feed_or_empty(spark, source_dir, feed, ARRIVAL_SCHEMA).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch").alias("batches"),
            F.max("batch").alias("last_batch"),
            F.max("seq").alias("last_seq"),
        )

    return _union_by_source(
        (feed, summarize_feed(feed))
        for feed in sorted({dataset.feed for dataset in datasets.DATASETS.values()})
    )


def failed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the failed loads in the run log, with their error messages."""
    return runs.failures(_read_run_log(spark, source_dir))


def run_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count logged loads by dataset and status, with the timestamp of the latest run."""
    return runs.status_counts(_read_run_log(spark, source_dir))


def validation_checklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row of post-load metrics for index members, prices, actions, statements and the latest run."""
    specs = (
        datasets.INDEX_MEMBERSHIP,
        datasets.STOCK_DAYS,
        datasets.DISTRIBUTIONS,
        datasets.ANNUAL_STATEMENTS,
        datasets.QUARTERLY_STATEMENTS,
    )
    tables = read_current_datasets(spark, source_dir, *specs, null_keys=True)
    return coverage.build_load_checklist(*tables, _read_run_log(spark, source_dir))


def membership_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count index membership periods and current members."""
    return coverage.membership_totals(
        read_current_rows(spark, source_dir, datasets.INDEX_MEMBERSHIP, null_keys=True)
    )


def statement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count annual and quarterly statements and distinct filers by frequency and format."""
    specs = (datasets.ANNUAL_STATEMENTS, datasets.QUARTERLY_STATEMENTS)
    annual, quarterly = read_current_datasets(spark, source_dir, *specs, null_keys=True)
    return coverage.statement_totals(
        union_statements(annual, quarterly), ["freq", "indfmt"]
    )


def last_run_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the timestamps of each dataset's latest load attempt and latest successful load."""
    return runs.freshness(_read_run_log(spark, source_dir))


def schema_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find codes in the feeds that aren't valid 16-bit integers and cause their batch to be rejected."""
    schemas_by_feed: dict[str, StructType] = {}
    for dataset in datasets.DATASETS.values():
        for field in dataset.schema:
            if field.dataType == ShortType():
                schemas_by_feed.setdefault(dataset.feed, StructType()).add(field)
    violations = _union_by_source(
        (
            feed,
            find_type_violations(
                read_feed(spark, source_dir, feed), schema, ["seq", "batch"]
            ),
        )
        for feed, schema in schemas_by_feed.items()
    )
    return violations.select(
        "source",
        "seq",
        "column_name",
        "batch",
        F.col("value").try_cast("double"),
        "reason",
    )


def profile_columns(
    spark: SparkSession, source_dir: str, feed: str = "option_quotes"
) -> DataFrame:
    """Profile a feed's columns in order, with their types and exact value and distinct counts."""
    return profile.profile(read_feed(spark, source_dir, feed))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate yearly statistics for the option feed's numeric columns to reveal drift and outliers."""
    quotes = read_feed(spark, source_dir, "option_quotes").filter(F.isnotnull("date"))
    numeric_columns = [name for name, dtype in quotes.dtypes if dtype == "double"]
    percentiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return profile.approx_profile(
        quotes.withColumn("year", F.year("date")),
        ["year"],
        numeric_columns,
        percentiles,
    )


def sample_rows(spark: SparkSession, source_dir: str, count: int = 3) -> DataFrame:
    """Return a deterministic sample of the option feed: the first ``count`` distinct rows in key order."""
    spec = datasets.OPTION_QUOTES
    return profile.first_distinct(
        read_feed(spark, source_dir, spec.feed), [*spec.key, "seq"], count
    )


def missing_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing values in each schema column of the four large datasets."""
    tables = zip(
        _LARGE_DATASETS,
        read_current_datasets(spark, source_dir, *_LARGE_DATASETS, null_keys=True),
    )
    return _union_by_source(
        (dataset.feed, profile.count_missing(df, dataset.columns))
        for dataset, df in tables
    )


def coverage_by_ticker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each ticker's bar count, date range and null counts."""
    bars = stored_rows(spark, source_dir, DAILY_BARS)
    if bars is None:
        bars = as_bars(
            read_current_rows(spark, source_dir, datasets.STOCK_DAYS, null_keys=True)
        )
    null_counts = [
        F.count_if(F.isnull(field)).alias(f"missing_{field}") for field in BAR_FIELDS
    ]
    return coverage.summarize_coverage(bars, ["ticker"], "date", *null_counts)


def coverage_by_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count and date range per security, bond and option underlying in the four large datasets."""

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        keys = _read_distinct_keys(spark, source_dir, dataset)
        summary = coverage.summarize_coverage(
            keys.withColumnRenamed(dataset.key[0], "id"), ["id"], dataset.date_column
        )
        return summary.withColumn("id", F.col("id").cast("string"))

    return _union_by_source(
        (dataset.feed, summarize_dataset(dataset)) for dataset in _LARGE_DATASETS
    )


def corporate_action_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count dividends and splits per security, with the latest date of each."""
    return coverage.action_totals(
        read_current_rows(spark, source_dir, datasets.DISTRIBUTIONS, null_keys=True),
        ["permno"],
    )


def trading_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ranges of trading days missing from each security's price history."""
    return coverage.find_gaps(
        _read_distinct_keys(spark, source_dir, datasets.STOCK_DAYS), "permno", "date"
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign key values that have no match in the parent feed."""
    read_cached = cache(partial(read_feed, spark, source_dir))
    return _union_by_source(
        (
            child_feed,
            coverage.find_orphans(
                read_cached(child_feed),
                foreign_key,
                read_cached(parent_feed),
                parent_key,
            ),
        )
        for child_feed, foreign_key, parent_feed, parent_key in _FOREIGN_KEYS
    )


def correction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return an audit trail of every daily stock value overwritten by a later batch."""
    spec = datasets.STOCK_DAYS
    source_df = read_feed(spark, source_dir, spec.feed).filter(
        "permno IS NOT NULL AND date IS NOT NULL"
    )
    return audits.find_corrections(source_df, spec.key, spec.value_columns)


def split_factor_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find days where reported splits don't reconcile with the cumulative split factor."""
    return audits.find_split_mismatches(
        read_current_rows(spark, source_dir, datasets.STOCK_DAYS),
        read_current_rows(spark, source_dir, datasets.DISTRIBUTIONS, null_keys=True),
    )


def bar_inconsistencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find daily bars with inconsistent OHLC prices or price returns."""
    return audits.find_bar_violations(
        read_current_rows(spark, source_dir, datasets.STOCK_DAYS)
    )


def suspect_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank likely vendor errors in stock closes and bond trades for manual review, most severe first."""
    stock_scores = suspects.score_stock_closes(
        read_current_rows(spark, source_dir, datasets.STOCK_DAYS),
        read_current_rows(spark, source_dir, datasets.DISTRIBUTIONS, null_keys=True),
    )
    bond_scores = suspects.score_bond_trades(
        read_current_rows(spark, source_dir, datasets.BOND_TRADES)
    )
    return suspects.rank_outliers(stock_scores.unionByName(bond_scores))
