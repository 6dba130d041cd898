"""Financial statement queries over a directory of source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.datasets import ANNUAL_STATEMENTS, QUARTERLY_STATEMENTS
from tickloom.fundamentals import statements
from tickloom.sources.feeds import read_current_rows, read_current_datasets
from tickloom.sources.table import Table


def latest_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each company's five most recent annual statements, with revenue and net income."""
    return statements.get_latest_statements(
        read_current_rows(spark, source_dir, ANNUAL_STATEMENTS, null_keys=True)
    )


def fundamental_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the table of market cap, valuation ratios and margins per annual statement."""
    table = Table.in_scratch(spark, statements.RATIOS)
    table.replace(
        statements.ratios(
            read_current_rows(spark, source_dir, ANNUAL_STATEMENTS, null_keys=True)
        )
    )
    return table.read()


def trailing_four_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each company's trailing four-quarter totals, joined to the annual figures for reconciliation."""
    return statements.compute_trailing_twelve_months(
        *read_current_datasets(
            spark, source_dir, QUARTERLY_STATEMENTS, ANNUAL_STATEMENTS
        )
    )
