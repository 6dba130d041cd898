"""Load company financial statements and keep their derived tables in sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.datasets import ANNUAL_STATEMENTS, QUARTERLY_STATEMENTS
from tickloom.fundamentals import statements
from tickloom.operators.joins import filter_by_skewed_values
from tickloom.plans.batches import prepare_load
from tickloom.plans.run_log import RunLog
from tickloom.session import run_concurrently
from tickloom.sources.feeds import ALL_BATCHES, delivered_rows
from tickloom.sources.table import Table
from tickloom.spec import Dataset, TableSpec


def refresh_fundamentals(
    spark: SparkSession,
    source_dir: str,
    data_root: str,
    companies: Sequence[str] | DataFrame | None = None,
    log: RunLog | None = None,
    *,
    annual: bool = True,
    quarterly: bool = True,
    ratios: bool = True,
    shares: bool = True,
    batches: range = ALL_BATCHES,
) -> None:
    """Upsert statements for the given ``companies`` (all by default), then their ratios and share counts.

    Source rows for other companies are ignored and can't fail a batch. Their existing rows are left unchanged.
    """
    log = log or RunLog(spark, data_root)

    def load_statements(dataset: Dataset) -> None:
        source_df = filter_by_skewed_values(
            delivered_rows(spark, source_dir, dataset, batches), "gvkey", companies
        )
        prepare_load(Table.under(spark, data_root, dataset), source_df).run(
            log.per_batch, force=companies is not None
        )

    def read_statements(dataset: Dataset) -> DataFrame:
        return filter_by_skewed_values(
            Table.under(spark, data_root, dataset).read(), "gvkey", companies
        )

    def refresh_derived_table(spec: TableSpec) -> None:
        with log.attempt(Table.under(spark, data_root, spec)) as table:
            if spec is statements.RATIOS:
                table.upsert(statements.ratios(read_statements(ANNUAL_STATEMENTS)))
            else:
                table.upsert(
                    statements.compute_shares_outstanding(
                        read_statements(ANNUAL_STATEMENTS),
                        read_statements(QUARTERLY_STATEMENTS),
                    )
                )

    run_concurrently(
        spark,
        load_statements,
        [ANNUAL_STATEMENTS] * annual + [QUARTERLY_STATEMENTS] * quarterly,
    )
    run_concurrently(
        spark,
        refresh_derived_table,
        [statements.RATIOS] * ratios + [statements.SHARES] * shares,
    )
