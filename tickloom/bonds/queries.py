"""Bond analytics queries over a directory of source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.bonds import curves, tape, trading
from tickloom.datasets import BOND_ISSUES, BOND_TRADES, TREASURY_DAYS
from tickloom.sources.feeds import (
    read_current_rows,
    read_current_datasets,
    delivered_rows,
)
from tickloom.sources.table import Table


def _load_clean_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    return tape.get_clean_trades(delivered_rows(spark, source_dir, BOND_TRADES))


def clean_bond_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return both sides of each trade, excluding cancelled, reversed, duplicate and invalid reports."""
    table = Table.in_scratch(spark, tape.CLEAN_TAPE)
    table.replace(_load_clean_trades(spark, source_dir))
    return table.read().select(*table.spec.columns)


def bond_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find trade keys where deduplication on load drops a side or status."""
    return tape.find_key_collisions(delivered_rows(spark, source_dir, BOND_TRADES))


def bond_daily_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each bond's daily volume-weighted average price, overall and by side."""
    return trading.compute_daily_prices(_load_clean_trades(spark, source_dir))


def bond_monthly_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each bond's monthly return from its last daily price, including accrued interest and coupons."""
    return trading.monthly_returns(
        _load_clean_trades(spark, source_dir),
        read_current_rows(spark, source_dir, BOND_ISSUES),
    )


def issuer_liquidity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly bond trading activity and turnover per issuer."""
    return trading.compute_monthly_liquidity(
        _load_clean_trades(spark, source_dir),
        read_current_rows(spark, source_dir, BOND_ISSUES),
    )


def bond_credit_spreads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each bond's daily yield spread over the government bond with the nearest maturity."""
    return trading.compute_credit_spreads(
        *read_current_datasets(
            spark, source_dir, BOND_TRADES, BOND_ISSUES, TREASURY_DAYS
        )
    )


def solve_bond_yields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute yields from prices for trades reported without a yield."""
    return trading.solve_missing_yields(
        *read_current_datasets(spark, source_dir, BOND_TRADES, BOND_ISSUES)
    )


def treasury_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interpolate daily government yields at 3 months and 2, 5, 10 and 30 years."""
    return curves.interpolate_constant_maturities(
        read_current_rows(spark, source_dir, TREASURY_DAYS)
    )


def fit_treasury_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a four-parameter Nelson-Siegel yield curve for each date."""
    return curves.fit_nelson_siegel_curves(
        read_current_rows(spark, source_dir, TREASURY_DAYS)
    )


def bootstrap_zero_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bootstrap daily zero-coupon and forward curves from government bond prices."""
    return curves.bootstrap_zero_curves(
        read_current_rows(spark, source_dir, TREASURY_DAYS)
    )
