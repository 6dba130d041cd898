"""Transformations on time series revision history.

A *vintage* is one published value of one observation, valid from ``realtime_start`` to ``realtime_end``
inclusive. Inputs must have one row per series, date and ``realtime_start``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import month_number, month_start
from tickloom.operators.asof import asof_lookup
from tickloom.operators.merge import keep_last
from tickloom.session import materialize

OBSERVATION_KEY = ["series_code", "date"]


def get_latest_vintages(vintages: DataFrame, then_by: Sequence[str] = ()) -> DataFrame:
    """Return each observation's latest vintage. Duplicate vintages are allowed if ``then_by`` breaks ties."""
    latest = keep_last(vintages, OBSERVATION_KEY, ["realtime_start", *then_by])
    return latest.select(*OBSERVATION_KEY, "value", "realtime_start", "realtime_end")


def known_on(vintages: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return a point-in-time snapshot of every series as of each given date, excluding later revisions."""
    exploded_df = vintages.withColumn("known_on", F.explode(F.lit(list(as_of_dates))))
    valid_df = exploded_df.filter(
        F.col("known_on").between(F.col("realtime_start"), F.col("realtime_end"))
    )
    snapshots = keep_last(valid_df, ["known_on", *OBSERVATION_KEY], ["realtime_start"])
    return snapshots.select("known_on", *OBSERVATION_KEY, "value", "realtime_start")


def month_end_readings(
    vintages: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each series' latest value as of every month end from ``start_date`` to ``end_date``.

    Vintages covering the same range of month ends are pre-aggregated to the latest one before the range is
    exploded, so a daily series costs little more than a monthly one.
    """
    from_month = month_start(F.greatest("date", "realtime_start", F.lit(start_date)))
    until_month = F.add_months(
        month_start(F.date_add(F.least("realtime_end", F.lit(end_date)), 1)), -1
    )
    months = F.sequence("from_month", "until_month", F.expr("INTERVAL 1 MONTH"))
    return (
        vintages.filter(F.isnotnull("value") & (from_month <= until_month))
        .groupBy(
            "series_code",
            from_month.alias("from_month"),
            until_month.alias("until_month"),
        )
        .agg(F.max(F.struct("date", "realtime_start", "value")).alias("best"))
        .withColumn("month", F.explode(months))
        .groupBy("series_code", F.last_day("month").alias("month_end"))
        .agg(F.max("best").alias("best"))
        .select("series_code", "month_end", "best.date", "best.value")
        .withColumn("age_days", F.datediff("month_end", "date"))
    )


def with_earlier_value(
    readings: DataFrame, vintages: DataFrame, lag_months: int
) -> DataFrame:
    """Add ``earlier_value`` to ``month_end_readings``: the value lagged by ``lag_months``, as of the same month end.

    Both values come from the same snapshot, so a revision or rebasing isn't mistaken for a change.
    Readings with no observation in the three months up to the lagged date are dropped.
    """
    # Add a day before shifting and subtract it afterward so that month ends map to month ends.
    lookup_df = readings.withColumn(
        "until", F.date_sub(F.add_months(F.date_add("date", 1), -lag_months), 1)
    )
    lookup_df = lookup_df.withColumn(
        "month", F.explode(F.sequence(month_number("until") - 2, month_number("until")))
    )
    vintage = F.struct("date", "realtime_start", "realtime_end", "value").alias(
        "earlier"
    )
    history = vintages.filter(F.isnotnull("value")).select(
        "series_code", month_number("date").alias("month"), vintage
    )
    return (
        lookup_df.join(history, ["series_code", "month"])
        .filter(
            "earlier.date <= until AND month_end BETWEEN earlier.realtime_start AND earlier.realtime_end"
        )
        .groupBy(*readings.columns)
        .agg(F.max("earlier")["value"].alias("earlier_value"))
    )


def merge_consecutive_vintages(
    vintages: DataFrame, release_lists: DataFrame
) -> DataFrame:
    """Merge consecutive vintages of equal value, unless a release falls in the gap between them.

    Request windows split an unchanged value into multiple intervals, whereas a release in the gap means the
    value was withdrawn. ``release_lists`` is the output of ``parse_release_lists``.
    """
    releases = release_lists.select(
        "series_code", F.explode("releases").alias("previous_release")
    ).distinct()
    history = releases.withColumn("realtime_start", F.date_add("previous_release", 1))
    vintages = materialize(
        vintages.select(*OBSERVATION_KEY, "value", "realtime_start", "realtime_end"),
        "vintages",
    )
    revision_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("realtime_start")
    has_changed = ~F.col("value").eqNullSafe(F.lag("value").over(revision_window))
    was_withdrawn = F.col("previous_release") > F.lag("realtime_end").over(
        revision_window
    )
    return (
        asof_lookup(vintages, history, by=["series_code"], on="realtime_start")
        .withColumn("breaks", has_changed | was_withdrawn)
        .withColumn("run", F.count_if("breaks").over(revision_window))
        .groupBy(*OBSERVATION_KEY, "run")
        .agg(
            F.min("realtime_start").alias("realtime_start"),
            F.max("realtime_end").alias("realtime_end"),
            F.max("value").alias("value"),
            F.count("*").alias("pieces"),
        )
        .drop("run")
    )


def summarize_revisions(vintages: DataFrame) -> DataFrame:
    """Summarize each series' initial release lag and absolute revision from first to latest value."""
    revision = F.max_by("value", "realtime_start") - F.min_by("value", "realtime_start")
    return (
        vintages.filter(F.isnotnull("value"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("vintages"),
            F.abs(revision).alias("revision"),
            F.min("realtime_start").alias("released"),
        )
        .groupBy("series_code")
        .agg(
            F.count("*").alias("observations"),
            F.sum("vintages").alias("vintages"),
            F.count_if(F.col("revision") != 0).alias("revised"),
            F.avg("revision").alias("mean_abs_revision"),
            F.max("revision").alias("max_abs_revision"),
            F.avg(F.datediff("released", "date")).alias("mean_lag_days"),
        )
    )


def find_mismatches(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Return observations that are missing from one table or differ in value. Both inputs must have unique keys."""

    def tag_source(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *OBSERVATION_KEY,
            F.col("value").alias(f"{name}_value"),
            F.lit(True).alias(f"in_{name}"),
        )

    mismatch_type = (
        F.when(F.isnull("in_history"), "latest_only")
        .when(F.isnull("in_latest"), "history_only")
        .when(~F.col("latest_value").eqNullSafe(F.col("history_value")), "different")
    )
    joined_df = tag_source(latest, "latest").join(
        tag_source(history, "history"), OBSERVATION_KEY, "full"
    )
    comparison_df = joined_df.select(
        *OBSERVATION_KEY,
        mismatch_type.alias("problem"),
        "latest_value",
        "history_value",
    )
    return comparison_df.filter(F.isnotnull("problem"))
