"""Load distribution events into separate dividend and stock split tables."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import is_dividend, is_split
from tickloom.operators.conform import conform
from tickloom.operators.filters import in_range
from tickloom.operators.joins import null_safe_join
from tickloom.plans.run_log import RunLog
from tickloom.session import materialize, run_concurrently
from tickloom.sources.table import Table
from tickloom.spec import TableSpec, columns

_ACTION_SCHEMA = columns("permno bigint, date date, distcd double, amount double")
_ACTION_KEY = ("permno", "date", "distcd")

DIVIDENDS = TableSpec("dividends", _ACTION_SCHEMA, _ACTION_KEY)
SPLITS = TableSpec("splits", _ACTION_SCHEMA, _ACTION_KEY)


def load_actions(
    distributions: DataFrame,
    data_root: str,
    start: date | None = None,
    end: date | None = None,
    log: RunLog | None = None,
    *,
    dividends_only: bool = False,
    splits_only: bool = False,
    dry_run: bool = False,
) -> dict[str, Table | DataFrame]:
    """Upsert the current distributions in a date range and delete corporate actions retracted by a correction.

    ``amount`` is the dividend per share or the share factor. An event can be a dividend, a split, both or neither.
    Returns a table per corporate action type or, with ``dry_run``, the affected keys and their planned ``action``.
    """
    if dividends_only and splits_only:
        raise ValueError("dividends_only and splits_only exclude each other")
    spark = distributions.sparkSession
    events = materialize(
        distributions.filter(in_range("date", start, end)), "distributions"
    )
    action_types = {}
    if not splits_only:
        action_types["dividend"] = DIVIDENDS, F.when(is_dividend(), F.col("divamt"))
    if not dividends_only:
        action_types["split"] = SPLITS, F.when(is_split(), F.col("facshr"))

    def load_action_type(action_type: str) -> Table | DataFrame:
        spec, amount = action_types[action_type]
        table = Table.under(spark, data_root, spec)
        incoming_df = events.withColumn("amount", amount)
        upserts_df = incoming_df.filter(F.isnotnull("amount"))
        if dry_run:
            deletes_df = null_safe_join(
                table.read(),
                incoming_df.filter(F.isnull("amount")),
                spec.key,
                "left_semi",
            )
            return table.preview(upserts_df).unionByName(
                deletes_df.select(*spec.key, F.lit("delete").alias("action"))
            )
        with log.attempt(table) if log else nullcontext():
            unchanged_df = null_safe_join(
                table.read(), incoming_df, spec.key, "left_anti"
            )
            table.replace(unchanged_df.unionByName(conform(upserts_df, spec)))
        return table

    return dict(
        zip(action_types, run_concurrently(spark, load_action_type, action_types))
    )
