"""Detect price outliers that are more likely vendor errors than market moves.

Each instrument's baseline is estimated from its own history using medians, which are robust to outliers.
The ``score`` is the distance from the expected price in robust standard deviations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.bonds.tape import VALID_STATUS
from tickloom.datasets import BOND_TRADES
from tickloom.functions.dates import month_number
from tickloom.functions.market import closing_price, is_dividend, is_split
from tickloom.functions.pricing import PAR
from tickloom.operators.joins import ROWS_PER_TASK
from tickloom.operators.ordered import rank_within
from tickloom.operators.profile import PERCENTILE_ACCURACY
from tickloom.session import materialize

MIN_SCORE = 8.0

# Converts median absolute deviation (MAD) to standard deviation, assuming normally distributed data.
_MAD_TO_STDDEV = 1.4826

# Floors for the log-price standard deviation, so low-volatility instruments aren't flagged on every tick.
_MIN_DAILY_MOVE = 0.005
_MIN_RANGE_EXCESS = 0.0005
_MIN_BOND_MOVE = 0.015

# log(0) is undefined, so a zero price is scored as 1/1000 of the expected price.
_ZERO_PRICE_DEVIATION = math.log(1000)

_MIN_TRADES_PER_LEVEL = 3
_MIN_RANGE_SAMPLES = 20

# A centered window with four closes on each side detects up to four consecutive errors.
_ROLLING_WINDOW_BOUNDS = (-4, 4)


def score_stock_closes(days: DataFrame, distributions: DataFrame) -> DataFrame:
    """Score each close by its distance from the centered rolling median or outside its daily low-high range.

    A persistent move shifts the median, while one that quickly reverts is likely a bad tick. The window is
    one-sided at both ends of a history, so a large move in the latest two days is flagged until later data
    confirms it. Prices are adjusted for splits and dividends; any move beyond the adjustment is still scored.
    """
    security_window = Window.partitionBy("permno")
    price = F.col("price")
    level = F.col("level")
    # Sort null levels last so they don't occupy rows in the rolling window of a valid close.
    date_window = security_window.orderBy("no_level", "date")
    sorted_levels = F.col("nearby")
    count = F.size("nearby")
    lower = F.get(sorted_levels, F.shiftright(count - 1, 1))
    upper = F.get(sorted_levels, F.shiftright(count, 1))
    spike = F.when(price == 0, _ZERO_PRICE_DEVIATION).otherwise(
        _distance_outside_range(level, lower, upper)
    )
    median_move = _approx_median(F.abs(level - F.lag("level").over(date_window))).over(
        security_window
    )
    expected_level = F.when(level.isNull(), F.col("last_level")).otherwise(
        (lower + upper) / 2
    )

    excess = _distance_outside_range(F.log(price), F.log("low"), F.log("high"))
    valid_excess = F.when(
        F.log(price * F.col("low") * F.col("high")).isNotNull(),
        F.coalesce(excess, F.lit(0.0)),
    )
    has_min_samples = F.count(valid_excess).over(security_window) >= _MIN_RANGE_SAMPLES
    median_excess = F.when(
        has_min_samples, _approx_median(valid_excess).over(security_window)
    )
    score = F.greatest(
        spike / _robust_stddev(median_move, _MIN_DAILY_MOVE),
        excess / _robust_stddev(median_excess, _MIN_RANGE_EXCESS),
    )
    return (
        _with_levels(days, distributions)
        .withColumn("no_level", level.isNull())
        .withColumn(
            "nearby",
            F.sort_array(
                F.collect_list("level").over(
                    date_window.rowsBetween(*_ROLLING_WINDOW_BOUNDS)
                )
            ),
        )
        .select(
            F.lit("stock_days").alias("source"),
            F.col("permno").cast("string").alias("instrument"),
            "date",
            F.lit(None).cast("string").alias("time"),
            F.col("vol").alias("quantity"),
            "price",
            F.exp(expected_level - F.col("basis")).alias("expected_price"),
            score.alias("score"),
        )
    )


def score_bond_trades(trades: DataFrame) -> DataFrame:
    """Score each valid trade by its distance from the bond's monthly price level."""
    valid_df = materialize(
        trades.filter(F.col("trc_st") == VALID_STATUS).select(*BOND_TRADES.key),
        "trades",
    )
    valid_df = valid_df.withColumns(
        {"month": month_number("trd_exctn_dt"), "level": F.log("rptd_pr")}
    )
    bound_a, bound_b = F.col("one"), F.col("other")
    distance = F.when(F.col("rptd_pr") <= 0, _ZERO_PRICE_DEVIATION).otherwise(
        _distance_outside_range(F.col("level"), bound_a, bound_b)
    )
    return valid_df.join(_monthly_levels(valid_df), ["cusip_id", "month"]).select(
        F.lit("bond_trades").alias("source"),
        F.col("cusip_id").alias("instrument"),
        F.col("trd_exctn_dt").alias("date"),
        F.col("trd_exctn_tm").alias("time"),
        F.col("entrd_vol_qt").alias("quantity"),
        F.col("rptd_pr").alias("price"),
        F.exp((bound_a + bound_b) / 2).alias("expected_price"),
        (distance / F.col("deviation")).alias("score"),
    )


def rank_outliers(scores: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return prices scoring at least ``min_score``, ranked within each source and labeled with a likely ``reason``."""
    magnitude = F.log10(F.try_divide("price", "expected_price"))
    reason = (
        F.when(F.col("price") <= 0, "not_positive")
        .when(
            (F.round(magnitude) != 0) & (F.abs(magnitude - F.round(magnitude)) < 0.1),
            "decimal_shift",
        )
        .otherwise("outlier")
    )
    outliers = materialize(
        scores.filter(F.col("score") >= min_score).withColumn("reason", reason),
        "suspects",
    )
    sort_order = [F.desc("score"), "instrument", "date", "time", "quantity", "price"]
    ranked_df = rank_within(outliers, ["source"], sort_order)
    return ranked_df.select("source", "rank", *outliers.drop("source").columns)


def _with_levels(days: DataFrame, distributions: DataFrame) -> DataFrame:
    """Compute each day's ``price`` and ``level``: the log price plus ``basis``, the split and dividend adjustment.

    ``last_level`` is the forward-filled level. Each sort buffers a task's rows, which are much larger in memory
    than in the shuffle, so the data is repartitioned by security with a partition count scaled to the row count.
    """
    corporate_actions = distributions.groupBy("permno", "date").agg(
        F.sum(F.when(is_dividend(), F.col("divamt"))).alias("paid"),
        F.sum(F.when(is_split(), F.log1p("facshr"))).alias("split"),
    )
    date_window = Window.partitionBy("permno").orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_factor = F.when(F.col("cfacshr") > 0, F.col("cfacshr"))
    factor = F.coalesce(
        F.last(valid_factor, True).over(date_window),
        F.first(valid_factor, True).over(full_window),
        F.lit(1.0),
    )
    previous_price = F.last(F.nullifzero("price"), True).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    dividend = -F.log1p(-F.col("paid") / previous_price)
    # Apply a split separately only if the cumulative factor doesn't already reflect it.
    split = F.when(F.col("factor") == F.lag("factor").over(date_window), F.col("split"))
    closes = days.select(
        "permno",
        "date",
        "vol",
        "low",
        "high",
        "cfacshr",
        closing_price().alias("price"),
    )
    closes = materialize(
        closes.join(corporate_actions, ["permno", "date"], "left"), "closes"
    )
    num_partitions = max(
        days.sparkSession.sparkContext.defaultParallelism,
        closes.count() // ROWS_PER_TASK + 1,
    )
    return (
        closes.repartition(num_partitions, "permno")
        .withColumn("factor", factor)
        .withColumn("shift", F.zeroifnull(dividend) + F.zeroifnull(split))
        .withColumn("basis", F.sum("shift").over(date_window) - F.log("factor"))
        .withColumn("level", F.log("price") + F.col("basis"))
        .withColumn("last_level", F.last("level", ignorenulls=True).over(date_window))
    )


def _monthly_levels(trades: DataFrame) -> DataFrame:
    """Compute the expected log-price bounds and robust standard ``deviation`` per bond and month.

    With enough trades, both bounds equal the month's median. Otherwise they are the medians of two neighboring
    months, falling back to par if there is only one, and the deviation is the bond's typical drift scaled to the
    time gap. Medians use mergeable sketches, so data skew from heavily traded bonds is not a bottleneck.
    """
    quartiles = F.percentile_approx("level", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    # With three or four trades an outlier is itself a quartile, so use the smaller quartile-to-median distance.
    dispersion = F.least(quartiles[2] - quartiles[1], quartiles[1] - quartiles[0])
    bond_window = Window.partitionBy("cusip_id")

    def lag_median(offset: int) -> Column:
        return F.lag(F.struct("month", "median"), offset).over(
            bond_window.orderBy("month")
        )

    def months_to(name: str) -> Column:
        return F.abs(F.col("month") - F.col(f"{name}.month"))

    def drift_to(name: str) -> Column:
        return F.abs(F.col("median") - F.col(f"{name}.median")) / F.sqrt(
            months_to(name)
        )

    # Use the smaller drift so an outlier doesn't inflate the volatility of adjacent months.
    has_both_neighbors = F.isnotnull("one") & F.isnotnull("other")
    drift = _approx_median(
        F.when(has_both_neighbors, F.least(drift_to("one"), drift_to("other")))
    ).over(bond_window)
    log_par = F.when(
        F.isnotnull("one.median") | F.isnotnull("other.median"), math.log(PAR)
    )
    fallback_stddev = _robust_stddev(drift, _MIN_BOND_MOVE) * F.sqrt(
        F.least(months_to("one"), months_to("other"))
    )
    has_min_trades = F.col("trades") >= _MIN_TRADES_PER_LEVEL
    return (
        trades.groupBy("cusip_id", "month")
        .agg(
            F.count("level").alias("trades"),
            quartiles[1].alias("median"),
            dispersion.alias("scatter"),
        )
        .withColumns(
            {
                "one": F.coalesce(lag_median(1), lag_median(-2)),
                "other": F.coalesce(lag_median(-1), lag_median(2)),
            }
        )
        .select(
            "cusip_id",
            "month",
            F.coalesce(
                F.when(~has_min_trades, fallback_stddev),
                _robust_stddev(F.col("scatter"), _MIN_BOND_MOVE),
            ).alias("deviation"),
            F.when(has_min_trades, F.col("median"))
            .otherwise(F.coalesce("one.median", log_par))
            .alias("one"),
            F.when(has_min_trades, F.col("median"))
            .otherwise(F.coalesce("other.median", log_par))
            .alias("other"),
        )
    )


def _distance_outside_range(value: Column, one: Column, other: Column) -> Column:
    """Return the distance to the nearer of two bounds, or null if the value is within them or any input is null."""
    return F.when(
        (value - one) * (value - other) > 0,
        F.least(F.abs(value - one), F.abs(value - other)),
    )


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, PERCENTILE_ACCURACY)


def _robust_stddev(median_abs_deviation: Column, floor: float) -> Column:
    return F.greatest(median_abs_deviation * _MAD_TO_STDDEV, F.lit(floor))
