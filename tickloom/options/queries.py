"""Option analytics queries over a directory of source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.datasets import OPTION_QUOTES
from tickloom.options import activity, straddles, volatility
from tickloom.sources.feeds import read_current_rows, delivered_rows


def option_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily option volume, open interest, put-call ratio and implied volatility per underlying."""
    return activity.aggregate_daily_activity(
        read_current_rows(spark, source_dir, OPTION_QUOTES)
    )


def approx_contract_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct counts of quoted contracts and underlyings per month, per year and overall."""
    return activity.count_contracts(delivered_rows(spark, source_dir, OPTION_QUOTES))


def option_quote_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quotes that are crossed or allow arbitrage against another strike."""
    return activity.find_quote_violations(
        read_current_rows(spark, source_dir, OPTION_QUOTES)
    )


def option_volatility_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each underlying's daily at-the-money implied volatility at 30 days to expiry."""
    return volatility.interpolate_constant_maturity(
        read_current_rows(spark, source_dir, OPTION_QUOTES), days=30
    )


def fit_volatility_smiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the level, skew and curvature of implied volatility for each underlying, date and expiry."""
    return volatility.fit_smiles(read_current_rows(spark, source_dir, OPTION_QUOTES))


def solve_implied_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Solve for missing implied volatilities from quoted prices."""
    return volatility.solve_missing_volatilities(
        read_current_rows(spark, source_dir, OPTION_QUOTES)
    )


def option_straddle_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute one-day at-the-money straddle returns per underlying, before and after the bid-offer spread."""
    return straddles.compute_overnight_returns(
        read_current_rows(spark, source_dir, OPTION_QUOTES)
    )
