"""Read-only quality checks on a data root's tables and run log. Source feeds are never read."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.datasets import (
    ANNUAL_STATEMENTS,
    INDEX_MEMBERSHIP,
    QUARTERLY_STATEMENTS,
    SERIES_LATEST,
)
from tickloom.fundamentals.statements import RATIOS
from tickloom.plans.actions import DIVIDENDS, SPLITS
from tickloom.plans.bars import BAR_FIELDS, DAILY_BARS, TICKER_MAPPING
from tickloom.plans.batches import FAILED
from tickloom.plans.run_log import RunLog
from tickloom.quality.coverage import summarize_coverage
from tickloom.sources.series_tables import union_series_tables
from tickloom.sources.table import Table
from tickloom.spec import TableSpec


class _OutputSpec(NamedTuple):
    """An output table with SQL expressions for its entity ID, date and primary amount."""

    spec: TableSpec
    entity: str
    date: str = "NULL"
    amount: str = "NULL"


_OUTPUTS = {
    "membership": _OutputSpec(INDEX_MEMBERSHIP, "permno", "start"),
    "bars": _OutputSpec(DAILY_BARS, "ticker", "date", "close"),
    "tickers": _OutputSpec(TICKER_MAPPING, "raw_ticker"),
    "dividends": _OutputSpec(DIVIDENDS, "permno", "date", "amount"),
    "splits": _OutputSpec(SPLITS, "permno", "date", "amount"),
    "annual": _OutputSpec(ANNUAL_STATEMENTS, "gvkey", "datadate", "sale"),
    "quarterly": _OutputSpec(QUARTERLY_STATEMENTS, "gvkey", "datadate", "saleq"),
    "ratios": _OutputSpec(RATIOS, "gvkey", "datadate", "market_cap"),
    "series": _OutputSpec(SERIES_LATEST, "series_code", "date", "value"),
}
_CHECKED_OUTPUTS = ("membership", "bars", "dividends", "splits", "annual", "quarterly")


def summarize_outputs(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the row count, date range and ``total`` absolute amount per ingestion ``output`` and entity ``id``."""
    outputs_df = reduce(
        DataFrame.union, [_rows(spark, data_root, name) for name in _OUTPUTS]
    )
    return summarize_coverage(
        outputs_df, ["output", "id"], "date", F.sum(F.abs("amount")).alias("total")
    )


def check_tables(spark: SparkSession, data_root: str) -> DataFrame:
    """Report counts, date range, missing values and load status per main table. Missing tables count as empty."""

    def summarize_table(name: str) -> DataFrame:
        is_open_sql = "int(ending IS NULL)" if name == "membership" else "0"
        null_count_sql = (
            " + ".join(f"int({field} IS NULL)" for field in BAR_FIELDS)
            if name == "bars"
            else "0"
        )
        return _rows(
            spark,
            data_root,
            name,
            f"{is_open_sql} AS is_open",
            f"{null_count_sql} AS missing",
        ).select(
            F.lit(name).alias("output"),
            F.lit(_OUTPUTS[name].spec.name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("entities"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.when(F.lit(name == "membership"), F.zeroifnull(F.sum("is_open"))).alias(
                "current_members"
            ),
            F.when(F.lit(name == "bars"), F.zeroifnull(F.sum("missing"))).alias(
                "missing_values"
            ),
        )

    table_stats = reduce(DataFrame.union, map(summarize_table, _CHECKED_OUTPUTS))
    report_df = table_stats.join(
        _unresolved_failures(RunLog(spark, data_root).read()), "dataset", "left"
    )
    return report_df.drop("dataset").fillna({"failed_batches": 0})


def _rows(
    spark: SparkSession, data_root: str, name: str, *extra_exprs: str
) -> DataFrame:
    spec, entity, date, amount = _OUTPUTS[name]
    df = (
        union_series_tables(spark, data_root, spec)
        if spec is SERIES_LATEST
        else Table.under(spark, data_root, spec).read()
    )
    return df.selectExpr(
        f"'{name}' AS output",
        f"string({entity}) AS id",
        f"date({date}) AS date",
        f"double({amount}) AS amount",
        *extra_exprs,
    )


def _unresolved_failures(run_log: DataFrame) -> DataFrame:
    """Summarize batches whose latest attempt failed, per dataset. A load-level failure counts until the next load."""
    latest = run_log.groupBy("dataset", "batch").agg(
        F.max(F.struct("timestamp", "status", "error_message")).alias("entry")
    )
    last_run = F.max("entry.timestamp").over(Window.partitionBy("dataset"))
    is_unresolved = F.expr(
        f"entry.status = '{FAILED}' AND (batch IS NOT NULL OR entry.timestamp = last_run)"
    )
    return (
        latest.withColumn("last_run", last_run)
        .groupBy("dataset")
        .agg(
            F.count_if(is_unresolved).alias("failed_batches"),
            F.max(F.when(is_unresolved, F.col("entry")))["error_message"].alias(
                "last_error"
            ),
            F.max("last_run").alias("last_run"),
        )
    )
