"""Resumable backfills that skip data that is already loaded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.conform import conform
from tickloom.operators.filters import in_loaded_years
from tickloom.operators.joins import null_safe_join, prefilter
from tickloom.session import materialize
from tickloom.sources.database import Database, fetch
from tickloom.sources.table import Table
from tickloom.spec import ARRIVAL_ORDER, YEAR


def backfill(
    table: Table,
    read_year: Callable[[int], DataFrame],
    years: Iterable[int],
    order_by: Sequence[str] = (),
    *,
    force: bool = False,
) -> list[int]:
    """Load a year-partitioned table one year at a time, oldest first, and return the years that were read.

    Years that already have data are skipped unless ``force`` is set. Each year is committed separately, so an
    interrupted year doesn't count as loaded and at most one year of work is lost.
    """
    loaded_years = table.years()
    pending_years = [
        year for year in sorted(years) if force or year not in loaded_years
    ]
    for year in pending_years:
        table.replace(
            conform(read_year(year), table.spec, order_by), keep_other_splits=True
        )
    return pending_years


def backfill_from_feed(
    table: Table,
    source_df: DataFrame,
    *,
    last_year: int | None = None,
    force: bool = False,
) -> list[int]:
    """Backfill a ``Dataset`` table from a feed, from the dataset's first year through ``last_year``."""
    year_expr = F.year(table.spec.date_column)
    pending_df = source_df.filter(
        in_loaded_years(table.spec) & ~year_expr.isin([] if force else table.years())
    )
    pending_df = (
        pending_df if last_year is None else pending_df.filter(year_expr <= last_year)
    )
    # Partition the rows by year in a single pass so that each year's load reads only its own partition.
    staged_df = materialize(
        pending_df.withColumn(YEAR, year_expr), "years", split_by=[YEAR]
    )
    (years,) = staged_df.agg(F.collect_set(YEAR)).first()
    return backfill(
        table,
        lambda year: staged_df.filter(F.col(YEAR) == year),
        years,
        ARRIVAL_ORDER,
        force=force,
    )


def backfill_from_database(
    table: Table,
    database: Database,
    source_table: str,
    last_year: int,
    *,
    force: bool = False,
) -> list[int]:
    """Backfill a ``Dataset`` table from a database, querying one year at a time."""
    dataset = table.spec
    if dataset.first_year is None:
        raise ValueError(f"{dataset.name} declares no first year")
    years = range(dataset.first_year, last_year + 1)
    return backfill(
        table,
        lambda year: fetch(table.spark, database, source_table, dataset, year),
        years,
        force=force,
    )


def load_new_slices(
    table: Table,
    df: DataFrame,
    slice_by: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    force: bool = False,
) -> None:
    """Upsert rows whose ``slice_by`` values (e.g. tickers) are not yet in the table, or all rows with ``force``."""
    if force:
        table.upsert(df, order_by)
        return
    existing_slices = materialize(
        table.read().select(*slice_by).distinct(), "stored_slices"
    )
    incoming_df = conform(
        prefilter(df, existing_slices, "left_anti"), table.spec, order_by
    )
    table.upsert(
        materialize(
            null_safe_join(incoming_df, existing_slices, slice_by, "left_anti"),
            "new_slices",
        )
    )
