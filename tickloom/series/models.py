"""Forecast and nowcast models, fitted across all series using window functions and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import month_number
from tickloom.session import materialize

MIN_VALUES_TO_FORECAST = 12
HORIZON_MONTHS = 3

# Catalog datasets whose series directly measure economic activity.
ACTIVITY_DATASETS = ("macro.growth", "macro.employment")

_MIN_SPAN = 1e-9
_MIN_PAST_SIGNALS = 6
_MAX_SURPRISE = 4.0
_PRIOR_WEIGHT = 3.0
_HALF_LIFE_DAYS = 90


def forecast_next_values(observations: DataFrame) -> DataFrame:
    """Forecast each series' next value with an AR(1) model on first differences."""
    date_window = Window.partitionBy("series_code").orderBy("date")
    changes = (
        observations.filter(F.isnotnull("value"))
        .withColumn("change", F.col("value") - F.lag("value").over(date_window))
        .withColumn("earlier", F.lag("change").over(date_window))
    )
    has_variance = F.max("earlier") - F.min("earlier") >= _MIN_SPAN
    slope = F.when(has_variance, F.regr_slope("change", "earlier")).otherwise(0.0)
    last_value = F.max_by("value", "date")
    next_change = F.regr_avgy("change", "earlier") + slope * (
        F.max_by("change", "date") - F.avg("earlier")
    )
    return (
        changes.groupBy("series_code")
        .agg(
            F.count("*").alias("observations"),
            F.max("date").alias("last_date"),
            last_value.alias("last_value"),
            (last_value + next_change).alias("forecast"),
        )
        .filter(F.col("observations") >= MIN_VALUES_TO_FORECAST)
    )


def nowcast(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate economic activity at each month end using only point-in-time data.

    ``readings`` is the output of ``month_end_readings``, which resamples daily to quarterly series to monthly,
    passed through ``with_earlier_value``. The method is a real-time variant of the three-pass regression filter
    of Kelly and Pruitt (2015):

    1. A series' *surprise* is the z-score of its three-month change relative to its prior changes. Log
       differences are used while the series has only been positive, since they are invariant to rebasing.
    2. Its *loading* is the slope from regressing its surprise on the mean surprise of the other
       ``ACTIVITY_DATASETS`` series over prior months. The prior is 1 for activity series and 0 for the rest.
       Countercyclical series, such as unemployment, converge to a negative loading.
    3. ``activity`` is the monthly cross-sectional slope of surprises on loadings, with stale readings
       downweighted. With less data, it shrinks toward 0 and its ``uncertainty`` approaches 1.

    An activity of 0 is average growth and 1 is about one standard deviation above it. ``breadth`` is the
    weighted share of series with a positive signal.
    """
    direct_flags = catalog.select(
        "series_code",
        F.col("dataset").isin(*ACTIVITY_DATASETS).cast("int").alias("direct"),
    )
    surprises = materialize(
        _compute_surprises(readings).join(direct_flags, "series_code"), "surprises"
    )
    surprise = F.col("surprise")
    is_direct = F.col("direct")
    totals = surprises.groupBy("month_end").agg(
        F.sum(surprise * is_direct).alias("total"), F.sum(is_direct).alias("count")
    )

    peer_mean = F.try_divide(
        F.col("total") - surprise * is_direct, F.col("count") - is_direct
    )
    history_window = (
        Window.partitionBy("series_code")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_xy, sum_xx = (
        F.coalesce(F.sum(term * peer_mean).over(history_window), F.lit(0.0))
        for term in (surprise, peer_mean)
    )
    loadings = surprises.join(F.broadcast(totals), "month_end").withColumn(
        "loading", (sum_xy + _PRIOR_WEIGHT * is_direct) / (sum_xx + _PRIOR_WEIGHT)
    )

    loading = F.col("loading")
    recency_weight = F.pow(0.5, F.col("age_days") / _HALF_LIFE_DAYS)
    weight = recency_weight * F.abs(loading)
    precision = 1 + F.sum(recency_weight * loading * loading)
    return loadings.groupBy("month_end").agg(
        (F.sum(recency_weight * loading * surprise) / precision).alias("activity"),
        (1 / F.sqrt(precision)).alias("uncertainty"),
        F.try_divide(
            F.sum(weight * (1 + F.signum(loading * surprise)) / 2), F.sum(weight)
        ).alias("breadth"),
        F.count("*").alias("series"),
        F.avg("age_days").alias("mean_age_days"),
    )


def _compute_surprises(readings: DataFrame) -> DataFrame:
    month_window = Window.partitionBy("series_code").orderBy("month")
    history_window = month_window.rowsBetween(Window.unboundedPreceding, -1)

    def standardize(change: Column, min_stddev: float = 0.0) -> Column:
        stddev = F.stddev(change).over(history_window)
        return F.when(
            stddev > min_stddev, (change - F.avg(change).over(history_window)) / stddev
        )

    is_always_positive = F.min(F.least("value", "earlier_value")).over(month_window) > 0
    growth = standardize(F.log("value") - F.log("earlier_value"), _MIN_SPAN)
    surprise = F.when(is_always_positive, growth).otherwise(
        standardize(F.col("value") - F.col("earlier_value"))
    )
    return (
        readings.withColumn("month", month_number("month_end"))
        .withColumn(
            "surprise",
            F.when(F.count("*").over(history_window) >= _MIN_PAST_SIGNALS, surprise),
        )
        .filter(F.isnotnull("surprise"))
        .withColumn(
            "surprise",
            F.signum("surprise") * F.least(F.abs("surprise"), F.lit(_MAX_SURPRISE)),
        )
        .select("series_code", "month", "month_end", "age_days", "surprise")
    )
