"""Time series queries over a directory of source feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.datasets import REVISED_SERIES_PREFIX, SERIES_LATEST, SERIES_VINTAGES
from tickloom.operators.filters import filter_by_values
from tickloom.operators.joins import prefilter
from tickloom.operators.merge import keep_last
from tickloom.series import models, requests, revisions
from tickloom.session import materialize
from tickloom.sources.feeds import delivered_rows, read_feed
from tickloom.sources.pages import (
    LATEST,
    OBSERVATION_ORDER,
    RELEASE_LIST,
    VINTAGES,
    join_pages_to_catalog,
    flatten,
    parse_observations,
    read_responses,
    parse_release_lists,
    filter_valid_observations,
)
from tickloom.sources.series_tables import union_series_tables, list_stored_datasets
from tickloom.spec import Dataset


def _read_current_observations(
    spark: SparkSession,
    source_dir: str,
    dataset: Dataset,
    series: DataFrame | None = None,
) -> DataFrame:
    """Read one observation per key from stored tables, falling back to the feed. Optionally filter to ``series``."""
    if list_stored_datasets(spark, source_dir, dataset):
        df = union_series_tables(spark, source_dir, dataset)
    else:
        pages = read_responses(spark, source_dir, dataset.selector["kind"])
        pages = pages if series is None else prefilter(pages, series)
        df = keep_last(
            filter_valid_observations(parse_observations(pages)),
            dataset.key,
            OBSERVATION_ORDER,
        )
    data_columns = [
        name for name in dataset.columns if name not in ("series_name", "category")
    ]
    return filter_by_values(df.select(*data_columns), "series_code", series)


def _read_long_table(
    spark: SparkSession, source_dir: str, dataset: Dataset
) -> DataFrame:
    responses = read_responses(spark, source_dir, dataset.selector["kind"])
    pages = join_pages_to_catalog(
        responses, read_feed(spark, source_dir, "series_catalog"), dataset
    )
    return filter_valid_observations(parse_observations(pages)).select(*dataset.columns)


def flatten_json_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten all pages into observations with raw string values, for debugging rejected records."""
    return flatten(read_responses(spark, source_dir, LATEST, VINTAGES))


def scan_series_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the latest-value pages of catalog series into one typed, labeled table, including duplicates."""
    return _read_long_table(spark, source_dir, SERIES_LATEST)


def scan_vintage_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse macro series vintages from all request windows, including duplicates."""
    return _read_long_table(spark, source_dir, SERIES_VINTAGES)


def series_parse_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the malformed pages and observations that cause a series batch to be rejected."""
    return requests.unreadable(
        parse_observations(read_responses(spark, source_dir, LATEST, VINTAGES))
    )


def audit_page_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each paginated request returned its expected row count with no duplicate pages."""
    return requests.check_completeness(
        read_responses(spark, source_dir, LATEST, VINTAGES)
    )


def vintage_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each series' release dates into the request windows needed to fetch its history."""
    return requests.build_release_windows(
        read_responses(spark, source_dir, RELEASE_LIST)
    )


def stale_series(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report each catalog series' latest date and whether it is stale given its frequency."""
    observations = _read_current_observations(spark, source_dir, SERIES_LATEST)
    return requests.check_staleness(
        observations, read_feed(spark, source_dir, "series_catalog"), as_of
    )


def latest_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the latest-value table from the revision history."""
    vintages = filter_valid_observations(
        parse_observations(read_responses(spark, source_dir, VINTAGES))
    )
    return revisions.get_latest_vintages(vintages, then_by=OBSERVATION_ORDER)


def stitch_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the revision history with consecutive vintages of equal value merged into one interval."""
    release_lists = parse_release_lists(read_responses(spark, source_dir, RELEASE_LIST))
    return revisions.merge_consecutive_vintages(
        _read_current_observations(spark, source_dir, SERIES_VINTAGES), release_lists
    )


def series_as_known_on(
    spark: SparkSession,
    source_dir: str,
    days: Sequence[date] = (date(2021, 12, 31), date(2022, 12, 31), date(2023, 6, 30)),
) -> DataFrame:
    """Return a point-in-time snapshot of every series as of each date in ``days``."""
    return revisions.known_on(
        _read_current_observations(spark, source_dir, SERIES_VINTAGES), days
    )


def series_monthly_panel(
    spark: SparkSession,
    source_dir: str,
    first: date = date(2021, 1, 31),
    last: date = date(2023, 12, 31),
) -> DataFrame:
    """Return each series' latest value as of every month end, for backtesting."""
    return revisions.month_end_readings(
        _read_current_observations(spark, source_dir, SERIES_VINTAGES), first, last
    )


def revision_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the initial release lag and revision size for each series."""
    return revisions.summarize_revisions(
        _read_current_observations(spark, source_dir, SERIES_VINTAGES)
    )


def reconcile_series_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find mismatches between each series' latest values and its separately fetched revision history."""
    series_with_history = (
        delivered_rows(spark, source_dir, SERIES_VINTAGES)
        .select("series_code")
        .distinct()
    )
    latest = _read_current_observations(spark, source_dir, SERIES_LATEST)
    return revisions.find_mismatches(latest, latest_vintage(spark, source_dir)).join(
        series_with_history, "series_code"
    )


def forecast_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each series' next value with a simple autoregressive model."""
    return models.forecast_next_values(
        _read_current_observations(spark, source_dir, SERIES_LATEST)
    )


def macro_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate economic activity at each historical month end from point-in-time values of all series.

    Macro series are read from their revision history. Currency and commodity prices aren't revised and
    are treated as available from the day after their observation date.
    """
    catalog = read_feed(spark, source_dir, "series_catalog")
    unrevised_series = catalog.filter(
        ~F.col("dataset").startswith(REVISED_SERIES_PREFIX)
    ).select("series_code")
    prices = _read_current_observations(
        spark, source_dir, SERIES_LATEST, unrevised_series
    )
    price_vintages = prices.withColumns(
        {"realtime_start": F.date_add("date", 1), "realtime_end": F.lit(date.max)}
    )
    vintages = materialize(
        _read_current_observations(spark, source_dir, SERIES_VINTAGES).unionByName(
            price_vintages
        ),
        "vintages",
    )
    start_date, end_date = vintages.agg(
        F.min("realtime_start"), F.last_day(F.max("realtime_start"))
    ).first()
    readings = revisions.month_end_readings(vintages, start_date, end_date)
    return models.nowcast(
        revisions.with_earlier_value(readings, vintages, models.HORIZON_MONTHS), catalog
    )
