"""Normalize prices and volumes for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import closing_price, market_cap
from tickloom.operators.asof import build_validity_intervals


def decoded(daily_df: DataFrame) -> DataFrame:
    """Decode the signed close into a price and a bid/ask midpoint flag, and add market cap."""
    return daily_df.select(
        "permno",
        "date",
        closing_price().alias("price"),
        (F.col("prc") < 0).alias("is_midpoint"),
        market_cap().alias("market_cap"),
    )


def adjust_for_splits(daily_df: DataFrame) -> DataFrame:
    """Adjust price, volume and shares outstanding for splits so they are comparable over time."""
    split_factor = F.col("cfacshr")
    return daily_df.select(
        "permno",
        "date",
        F.try_divide(closing_price(), split_factor).alias("adj_price"),
        (F.col("vol") * split_factor).alias("adj_volume"),
        (F.col("shrout") * split_factor).alias("adj_shares"),
    )


def compute_income_returns(daily_df: DataFrame) -> DataFrame:
    """Compute the dividend component of each total return."""
    return daily_df.select(
        "permno",
        "date",
        "ret",
        "retx",
        (F.col("ret") - F.col("retx")).alias("income_ret"),
    )


def build_share_count_history(daily_df: DataFrame) -> DataFrame:
    """Build validity intervals of each security's shares outstanding, with the market cap at each interval's start."""
    shares_df = daily_df.filter(F.col("shrout") > 0).select(
        "permno",
        "date",
        (F.col("shrout") * 1000).alias("shares"),
        market_cap().alias("market_cap"),
    )
    return build_validity_intervals(shares_df, ["shares"], by=["permno"], on="date")
