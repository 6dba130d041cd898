"""Incrementally load every declared dataset under a data root."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.datasets import DATASETS, INDEX_MEMBERSHIP, SERIES_DATASETS, get_dataset
from tickloom.operators.filters import in_range, filter_by_values
from tickloom.plans.batches import PreparedLoad, LoadOutcome, prepare_load
from tickloom.plans.run_log import RunLog
from tickloom.plans.series_loads import prepare_series_loads
from tickloom.session import DEFAULT_WORKERS, run_concurrently
from tickloom.sources.database import Database, fetch_deliveries
from tickloom.sources.feeds import delivered_rows, read_feed
from tickloom.sources.folder import StorageDirectory
from tickloom.sources.pages import repartition_for_parsing
from tickloom.sources.table import Table
from tickloom.spec import Dataset, TableSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Selection:
    """Date and id filters that select the rows to load.

    The date range is ignored for datasets with no date in their key. Id filters on missing columns are ignored.

    Attributes:
        start: The first date to load.
        end: The last date to load.
        ids: The values to load, keyed by column name, such as ``permno``, ``gvkey`` or ``series_code``.
    """

    start: date | None = None
    end: date | None = None
    ids: Mapping[str, Sequence[object] | None] = field(default_factory=dict)

    def of_ids(self, df: DataFrame) -> DataFrame:
        for column in self.ids.keys() & df.columns:
            df = filter_by_values(df, column, self.ids[column])
        return df


NO_FILTER = Selection()


def load_datasets(
    spark: SparkSession,
    source: str | Database,
    data_root: str,
    only: Sequence[str] | None = None,
    skip: Sequence[str] = (),
    load_filter: Selection = NO_FILTER,
    *,
    together: bool = False,
    force: bool = False,
    workers: int = DEFAULT_WORKERS,
) -> list[LoadOutcome]:
    """Load the selected datasets (all by default) from a feed directory or a database, and log every batch.

    Index membership loads first, then the rest run concurrently. A failure is logged and stops only its own
    dataset. Rerunning after an interruption resumes each table from its last commit. See ``PreparedLoad.run``
    for ``together`` and ``force``.
    """
    selected_datasets = _available_datasets(source, select_datasets(only, skip))
    log = RunLog(spark, data_root)

    def load(dataset: Dataset) -> list[LoadOutcome]:
        return load_dataset(
            spark,
            source,
            data_root,
            dataset,
            log,
            load_filter,
            together=together,
            force=force,
        )

    membership_outcomes = [
        load(dataset) for dataset in selected_datasets if dataset is INDEX_MEMBERSHIP
    ]
    remaining_datasets = [
        dataset for dataset in selected_datasets if dataset is not INDEX_MEMBERSHIP
    ]
    return [
        outcome
        for outcomes in membership_outcomes
        + run_concurrently(spark, load, remaining_datasets, workers)
        for outcome in outcomes
    ]


def load_dataset(
    spark: SparkSession,
    source: str | Database,
    data_root: str,
    dataset: Dataset,
    log: RunLog,
    load_filter: Selection = NO_FILTER,
    *,
    together: bool = False,
    force: bool = False,
) -> list[LoadOutcome]:
    """Load one dataset, persisting each batch's log entry before the next starts. Errors are logged, not raised."""
    outcomes = []
    # Always force a filtered load, since different filters may select different rows from the same batches.
    force = force or load_filter != NO_FILTER

    def record_outcome(table: Table, outcome: LoadOutcome) -> None:
        log.per_batch(table, outcome)
        outcomes.append(outcome)

    try:
        save_table_spec(spark, data_root, dataset)
        loads = prepare_loads(spark, source, data_root, dataset, load_filter)
        run_concurrently(
            spark,
            lambda load: load.run(record_outcome, together=together, force=force),
            loads,
        )
    except Exception as error:
        logger.exception("%s failed", dataset.name)
        outcomes.append(LoadOutcome.of_error(dataset.name, error))
        log.record(outcomes[-1])
    return outcomes


def select_datasets(
    only: Sequence[str] | None = None, skip: Sequence[str] = ()
) -> list[Dataset]:
    """Return the selected dataset specs in load order. An unknown name raises an error."""
    for name in (*(only or ()), *skip):
        get_dataset(name)
    return [
        dataset
        for name, dataset in DATASETS.items()
        if (only is None or name in only) and name not in skip
    ]


def preview_datasets(
    spark: SparkSession,
    source: str | Database,
    data_root: str,
    only: Sequence[str] | None = None,
    skip: Sequence[str] = (),
    load_filter: Selection = NO_FILTER,
    *,
    force: bool = False,
) -> dict[str, dict[str, int]]:
    """Count the changes that ``load_datasets`` would make to each table, without modifying the data root."""
    return {
        load.table.spec.name: load.preview(force=force or load_filter != NO_FILTER)
        for dataset in _available_datasets(source, select_datasets(only, skip))
        for load in prepare_loads(spark, source, data_root, dataset, load_filter)
    }


def prepare_loads(
    spark: SparkSession,
    source: str | Database,
    data_root: str,
    dataset: Dataset,
    load_filter: Selection = NO_FILTER,
) -> list[PreparedLoad]:
    """Read and validate a dataset according to its spec, returning one prepared load per target table."""
    read_source = fetch_deliveries if isinstance(source, Database) else delivered_rows
    source_df = load_filter.of_ids(read_source(spark, source, dataset))
    date_range = (load_filter.start, load_filter.end)
    if dataset in SERIES_DATASETS:
        catalog = read_feed(spark, source, "series_catalog")
        return list(
            prepare_series_loads(
                repartition_for_parsing(source_df),
                catalog,
                dataset,
                data_root,
                *date_range,
            ).values()
        )
    if dataset.key_dates:
        source_df = source_df.filter(in_range(dataset.date_column, *date_range))
    return [prepare_load(Table.under(spark, data_root, dataset), source_df)]


def save_table_spec(spark: SparkSession, data_root: str, spec: TableSpec) -> None:
    """Persist each table spec version used for a load. Saved versions are immutable."""
    schema_dir = StorageDirectory(spark, f"{data_root}/meta/schemas")
    spec_path = f"{spec.name}/{spec.version}.json"
    if not schema_dir.exists(spec_path):
        schema_dir.create_json(spec_path, spec.describe())
    elif schema_dir.read_json(spec_path) != spec.describe():
        raise ValueError(
            f"the declaration of {spec.name} changed, but its version is still {spec.version}"
        )


def _available_datasets(
    source: str | Database, datasets: Sequence[Dataset]
) -> list[Dataset]:
    """Exclude series datasets for database sources, since series are only available as JSON responses."""
    return [
        dataset
        for dataset in datasets
        if not (isinstance(source, Database) and dataset in SERIES_DATASETS)
    ]
