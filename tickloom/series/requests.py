"""Plan requests to the series API and validate its responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.conform import ERROR_COLUMN
from tickloom.operators.merge import keep_last
from tickloom.session import materialize
from tickloom.sources.pages import parse_page_row_counts, parse_release_lists
from tickloom.spec import ARRIVAL_ORDER

# API limit on the number of release dates per request.
MAX_RELEASES_PER_REQUEST = 2_000

_PUBLICATION_DAYS = 7
_LONGEST_STEP_DAYS = 366


def build_release_windows(
    responses: DataFrame, size: int = MAX_RELEASES_PER_REQUEST
) -> DataFrame:
    """Split each series' latest parseable list of release dates into consecutive windows of up to ``size`` dates."""
    latest_lists = keep_last(
        parse_release_lists(responses, ARRIVAL_ORDER), ["series_code"], ARRIVAL_ORDER
    )
    starts = F.sequence(F.lit(1), F.size("releases"), F.lit(size))
    windows = F.transform(starts, lambda start: F.slice("releases", start, size))
    return (
        latest_lists.filter(F.size("releases") > 0)
        .select("series_code", F.posexplode(windows).alias("vintage_window", "dates"))
        .select(
            "series_code",
            "vintage_window",
            F.array_min("dates").alias("first_date"),
            F.array_max("dates").alias("last_date"),
            F.size("dates").cast("bigint").alias("vintages"),
        )
    )


def check_completeness(pages: DataFrame) -> DataFrame:
    """Check that each request returned its expected row count with no malformed or duplicate pages."""
    request_stats = (
        parse_page_row_counts(pages)
        .groupBy("batch", "series_code", "kind", "vintage_window")
        .agg(
            F.count("*").alias("pages"),
            F.count_distinct("page_offset").alias("offsets"),
            F.count_if(F.isnull("received")).alias("unreadable"),
            F.max("announced").alias("expected"),
            F.coalesce(F.sum("received"), F.lit(0)).alias("received"),
        )
    )
    return request_stats.withColumn(
        "complete",
        F.expr("unreadable = 0 AND pages = offsets AND received <=> expected"),
    )


def unreadable(parsed_df: DataFrame) -> DataFrame:
    """Return the pages and observations that ``parse_observations`` failed to parse, with the error ``reason``."""
    reason = F.col(ERROR_COLUMN).alias("reason")
    return parsed_df.filter(F.isnotnull(ERROR_COLUMN)).select(
        "seq", "position", "batch", "series_code", "kind", reason
    )


def check_staleness(
    observations: DataFrame,
    catalog: DataFrame,
    as_of: date | None = None,
    max_lag_periods: int = 3,
) -> DataFrame:
    """Flag stale catalog series. ``observations`` must have one row per series and date.

    ``step_days`` is the median interval between observations, and ``days_behind`` is the lag from the latest date
    to ``as_of``. A series is ``stale`` if it has no data or lags by more than a week plus ``max_lag_periods``
    intervals. Dates after ``as_of`` are counted in ``later_dates`` and otherwise ignored.

    ``as_of`` defaults to the 90th percentile of the series' latest dates. Dates that follow a gap longer than
    the staleness threshold are excluded so that a mistyped date can't determine it.
    """
    series_window = Window.partitionBy("series_code")
    interval_days = F.datediff(
        "date", F.lag("date").over(series_window.orderBy("date"))
    )
    intervals = materialize(
        observations.select("series_code", "date", interval_days.alias("step")), "steps"
    )
    max_lag_days = _PUBLICATION_DAYS + max_lag_periods * F.coalesce(
        "step_days", F.lit(0)
    )
    if as_of is None:
        latest_dates = (
            intervals.withColumn("step_days", F.median("step").over(series_window))
            .filter(
                (F.col("step") <= max_lag_days) & (F.col("step") <= _LONGEST_STEP_DAYS)
            )
            .groupBy("series_code")
            .agg(F.max(F.unix_date("date")).alias("day"))
        )
        (as_of,) = latest_dates.selectExpr(
            "date_from_unix_date(int(percentile_disc(0.9) WITHIN GROUP (ORDER BY day)))"
        ).first()

    as_of_date = F.lit(as_of).cast("date")
    is_known = F.coalesce(F.col("date") <= as_of_date, F.lit(True))
    series_stats = intervals.groupBy("series_code").agg(
        F.max(F.when(is_known, F.col("date"))).alias("last_date"),
        F.median(F.when(is_known, F.col("step"))).alias("step_days"),
        F.count_if(~is_known).alias("later_dates"),
    )
    return (
        catalog.select("series_code", "dataset")
        .join(series_stats, "series_code", "left")
        .withColumn("days_behind", F.datediff(as_of_date, "last_date"))
        .withColumn(
            "stale", F.isnull("last_date") | (F.col("days_behind") > max_lag_days)
        )
    )
