"""Load economic series from the service's JSON responses."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.datasets import SERIES_LATEST
from tickloom.operators.conform import ERROR_COLUMN
from tickloom.operators.filters import in_range, filter_by_values
from tickloom.plans.batches import PreparedLoad, validate_batches
from tickloom.plans.run_log import RunLog
from tickloom.session import materialize, run_concurrently
from tickloom.sources.feeds import is_data_root, read_feed
from tickloom.sources.pages import (
    LATEST,
    OBSERVATION_ORDER,
    join_pages_to_catalog,
    parse_observations,
    read_responses,
    filter_catalog_for_dataset,
    filter_valid_observations,
)
from tickloom.sources.series_tables import get_series_table, union_series_tables
from tickloom.sources.table import Table
from tickloom.spec import Dataset


def prepare_series_loads(
    responses: DataFrame,
    catalog: DataFrame,
    spec: Dataset,
    data_root: str,
    start: date | None = None,
    end: date | None = None,
) -> dict[str, PreparedLoad]:
    """Validate responses and prepare one load per catalog dataset.

    A malformed page or observation fails its batch for that dataset only, even if it falls outside the
    ``start`` to ``end`` range. Each response body is parsed once, regardless of the number of datasets and batches.
    """
    parsed_df = parse_observations(join_pages_to_catalog(responses, catalog, spec))
    is_malformed = F.isnotnull(ERROR_COLUMN)
    error_message = F.when(
        is_malformed,
        F.format_string("unreadable %s in response %d", ERROR_COLUMN, "seq"),
    )
    should_load = (F.col("has_value") & in_range("date", start, end)).alias("wanted")
    output_columns = [
        "dataset",
        *spec.columns,
        *OBSERVATION_ORDER,
        should_load,
        error_message.alias(ERROR_COLUMN),
    ]
    df = materialize(
        parsed_df.select(*output_columns, F.hash("dataset").alias("shelf")),
        "observations",
        ["batch", "shelf"],
    )
    batch_checks = validate_batches(
        df, spec, F.col("wanted") | is_malformed, per=["dataset"]
    )
    return {
        dataset: PreparedLoad(
            get_series_table(df.sparkSession, data_root, spec, dataset),
            df.filter(
                (F.col("shelf") == F.hash(F.lit(dataset)))
                & (F.col("dataset") == dataset)
                & F.col("wanted")
            ),
            [check for check in batch_checks if check.dataset == dataset],
            OBSERVATION_ORDER,
        )
        for dataset in sorted({check.dataset for check in batch_checks})
    }


def loaded_values(
    spark: SparkSession, source_dir: str, datasets: Sequence[str]
) -> DataFrame:
    """Return the latest values of the given catalog datasets, as stored in a data root or as feeds would load them."""
    df = union_series_tables(spark, source_dir, SERIES_LATEST).filter(
        F.col("dataset").isin(*datasets)
    )
    if is_data_root(spark, source_dir):
        return df
    catalog = read_feed(spark, source_dir, "series_catalog").filter(
        F.col("dataset").isin(*datasets)
    )
    responses = read_responses(spark, source_dir, LATEST)
    for dataset, load in prepare_series_loads(
        responses, catalog, SERIES_LATEST, source_dir
    ).items():
        df = df.unionByName(load.accepted().withColumn("dataset", F.lit(dataset)))
    return df


def refresh_series(
    table: Table,
    responses: DataFrame,
    catalog: DataFrame,
    series: Sequence[str] | DataFrame | None = None,
    start: date | None = None,
    end: date | None = None,
    *,
    dry_run: bool = False,
) -> Table | DataFrame:
    """Upsert valid observations for the selected series and date range, leaving other stored rows unchanged.

    ``table`` may hold latest values or vintages; in both cases the range applies to observation dates. Returns the
    table or, if ``dry_run`` is set, each incoming key with the ``action`` that would be taken.
    """
    pages = join_pages_to_catalog(
        responses, filter_by_values(catalog, "series_code", series), table.spec
    )
    valid_df = filter_valid_observations(parse_observations(pages)).filter(
        in_range("date", start, end)
    )
    updates = materialize(
        valid_df.select(*table.spec.columns, *OBSERVATION_ORDER), "observations"
    )
    if dry_run:
        return table.preview(updates, OBSERVATION_ORDER)
    table.upsert(updates, OBSERVATION_ORDER)
    return table


def refresh_series_tables(
    responses: DataFrame,
    catalog: DataFrame,
    spec: Dataset,
    data_root: str,
    series: Sequence[str] | DataFrame | None = None,
    start: date | None = None,
    end: date | None = None,
    *,
    dry_run: bool = False,
) -> dict[str, Table | DataFrame]:
    """Run ``refresh_series`` for each catalog dataset with a selected series, logging it unless ``dry_run`` is set."""
    spark = catalog.sparkSession
    selected_series = filter_catalog_for_dataset(
        filter_by_values(catalog, "series_code", series), spec
    )
    log = RunLog(spark, data_root)

    def refresh_dataset(dataset: str) -> Table | DataFrame:
        table = get_series_table(spark, data_root, spec, dataset)
        dataset_catalog = selected_series.filter(F.col("dataset") == dataset)
        with nullcontext() if dry_run else log.attempt(table):
            return refresh_series(
                table, responses, dataset_catalog, start=start, end=end, dry_run=dry_run
            )

    datasets = sorted(
        dataset for (dataset,) in selected_series.select("dataset").distinct().collect()
    )
    return dict(zip(datasets, run_concurrently(spark, refresh_dataset, datasets)))
