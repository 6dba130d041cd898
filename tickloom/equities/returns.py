"""Per-security return and risk time series."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import month_start
from tickloom.functions.market import closing_price, compound_returns, market_cap

TRADING_DAYS_PER_YEAR = 252


def with_delistings(daily_df: DataFrame, delistings_df: DataFrame) -> DataFrame:
    """Add ``dlret``, ``delisted`` and ``total_ret`` so that returns include a delisted security's final loss.

    A delisting with no matching daily row adds a new row.
    """
    delisting_returns_df = delistings_df.select(
        "permno", F.col("dlstdt").alias("date"), "dlret", F.lit(True).alias("delisted")
    )
    return daily_df.join(delisting_returns_df, ["permno", "date"], "full").withColumns(
        {
            "total_ret": compound_returns(F.col("ret"), F.col("dlret")),
            "delisted": F.isnotnull("delisted"),
        }
    )


def compute_monthly_returns(daily_df: DataFrame, delistings_df: DataFrame) -> DataFrame:
    """Compute the return count, compounded ``growth`` and last positive market cap per security and month."""
    return (
        with_delistings(daily_df, delistings_df)
        .groupBy("permno", month_start("date").alias("month"))
        .agg(
            F.count("total_ret").alias("days"),
            F.product(1 + F.col("total_ret")).alias("growth"),
            F.max_by(market_cap(), F.when(market_cap() > 0, F.col("date"))).alias(
                "end_cap"
            ),
        )
    )


def compute_cumulative_returns(daily_df: DataFrame) -> DataFrame:
    """Compute each security's cumulative return index (base 1), running peak and level-to-peak ratio.

    Null returns are treated as 0, and returns are floored at -100%.
    """
    cumulative_window = (
        Window.partitionBy("permno")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    growth = F.greatest(1 + F.coalesce("ret", F.lit(0.0)), F.lit(0.0))
    return (
        daily_df.select(
            "permno", "date", F.product(growth).over(cumulative_window).alias("level")
        )
        .withColumn(
            "peak", F.greatest(F.max("level").over(cumulative_window), F.lit(1.0))
        )
        .withColumn("peak_ratio", F.col("level") / F.col("peak"))
    )


def compute_trailing_risk(
    daily_df: DataFrame, length: int = 60, min_returns: int = 20
) -> DataFrame:
    """Compute annualised volatility and mean traded value over a rolling window of ``length`` rows."""
    rolling_window = (
        Window.partitionBy("permno").orderBy("date").rowsBetween(1 - length, 0)
    )
    stats_df = daily_df.select(
        "permno",
        "date",
        F.count("ret").over(rolling_window).alias("returns"),
        F.stddev_samp("ret").over(rolling_window).alias("volatility"),
        F.avg(closing_price() * F.col("vol"))
        .over(rolling_window)
        .alias("traded_value"),
    )
    annualised_volatility = F.col("volatility") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return stats_df.withColumn(
        "volatility", F.when(F.col("returns") >= min_returns, annualised_volatility)
    )
