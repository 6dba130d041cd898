"""Table coverage summaries and completeness checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.market import is_dividend, is_split
from tickloom.operators.asof import build_calendar


def summarize_coverage(
    df: DataFrame, group_by: Sequence[str], date_column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row count, date range and any extra aggregates per group."""
    return df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
        *extra_aggs,
    )


def find_gaps(df: DataFrame, entity_column: str, date_column: str) -> DataFrame:
    """Find gaps in each entity's trading days. A trading day is a date on which any entity has a row."""
    entity_dates = df.filter(
        F.isnotnull(entity_column) & F.isnotnull(date_column)
    ).select(entity_column, date_column)
    numbered_dates = entity_dates.distinct().join(
        F.broadcast(build_calendar(entity_dates, date_column)), date_column
    )
    window = Window.partitionBy(entity_column).orderBy(date_column)
    intervals = numbered_dates.select(
        entity_column,
        F.lag(date_column).over(window).alias("last_seen"),
        F.col(date_column).alias("next_seen"),
        (F.col("day_number") - F.lag("day_number").over(window) - 1)
        .cast("bigint")
        .alias("missing_days"),
    )
    return intervals.filter(F.col("missing_days") > 0)


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return foreign key values in ``child_df`` that are missing from ``parent_df``, as strings with row counts."""
    key_counts = (
        child_df.filter(F.isnotnull(foreign_key))
        .groupBy(F.col(foreign_key).alias("id"))
        .count()
    )
    parent_ids = parent_df.select(F.col(parent_key).alias("id")).distinct()
    return key_counts.join(parent_ids, "id", "left_anti").select(
        F.col("id").cast("string"), F.col("count").alias("row_count")
    )


def membership_totals(memberships: DataFrame) -> DataFrame:
    """Count all index membership periods and those that are still open."""
    return memberships.agg(
        F.count("*").alias("spells"),
        F.count_if(F.isnull("ending")).alias("current_members"),
    )


def action_totals(distributions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count events, dividends and splits per group, with the latest dividend and split dates."""
    return distributions.groupBy(*group_by).agg(
        F.count("*").alias("events"),
        F.count_if(is_dividend()).alias("dividends"),
        F.count_if(is_split()).alias("splits"),
        F.max(F.when(is_dividend(), F.col("date"))).alias("last_dividend"),
        F.max(F.when(is_split(), F.col("date"))).alias("last_split"),
    )


def statement_totals(statements: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count statements and distinct companies per group."""
    return statements.groupBy(*group_by).agg(
        F.count("*").alias("statements"), F.count_distinct("gvkey").alias("companies")
    )


def build_load_checklist(
    memberships: DataFrame,
    daily_prices: DataFrame,
    distributions: DataFrame,
    annual: DataFrame,
    quarterly: DataFrame,
    log: DataFrame,
) -> DataFrame:
    """Return the post-load validation metrics as a single row."""
    summaries = [
        membership_totals(memberships),
        summarize_coverage(daily_prices, [], "date").withColumnRenamed(
            "row_count", "daily_rows"
        ),
        action_totals(distributions).select("dividends", "splits"),
        statement_totals(annual).toDF("annual_statements", "annual_companies"),
        statement_totals(quarterly).toDF("quarterly_statements", "quarterly_companies"),
        log.agg(F.max("timestamp").alias("last_run")),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])
