"""Equity queries over a directory of source feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.datasets import DELISTINGS, INDEX_MEMBERSHIP, STOCK_DAYS, STOCK_NAMES
from tickloom.equities import (
    comovement,
    failure_risk,
    lineage,
    market,
    portfolios,
    prices,
    returns,
    universe,
)
from tickloom.operators.filters import filter_by_values
from tickloom.plans.series_loads import loaded_values
from tickloom.sources.feeds import read_current_rows, read_current_datasets
from tickloom.sources.table import Table

_DAILY_COLUMNS = ("permno", "date", "ret", "prc", "vol")
_PRICE_DATASETS = ("fx.spot", "commodities.spot")


def decode_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode each raw close into a price, a bid/ask midpoint flag and a market capitalisation."""
    return prices.decoded(read_current_rows(spark, source_dir, STOCK_DAYS))


def split_adjust(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adjust prices, volumes and share counts for stock splits."""
    return prices.adjust_for_splits(read_current_rows(spark, source_dir, STOCK_DAYS))


def dividend_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose daily total returns into price and income returns."""
    return prices.compute_income_returns(
        read_current_rows(spark, source_dir, STOCK_DAYS)
    )


def apply_delisting_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute delisting-adjusted daily returns."""
    adjusted_df = returns.with_delistings(
        *read_current_datasets(spark, source_dir, STOCK_DAYS, DELISTINGS)
    )
    return adjusted_df.select("permno", "date", "ret", "dlret", "total_ret", "delisted")


def monthly_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compound delisting-adjusted daily returns by security and month."""
    return returns.compute_monthly_returns(
        *read_current_datasets(spark, source_dir, STOCK_DAYS, DELISTINGS)
    )


def total_return_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each security's total return index, running peak and drawdown."""
    return returns.compute_cumulative_returns(
        read_current_rows(spark, source_dir, STOCK_DAYS)
    )


def rolling_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each security's volatility and mean traded value over a rolling window of 60 trading days."""
    return returns.compute_trailing_risk(
        read_current_rows(spark, source_dir, STOCK_DAYS)
    )


def historical_universe(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2022, 1, 1),
    end: date = date(2022, 12, 31),
) -> DataFrame:
    """Return the full price history of every security that was an index member at any point in the period."""
    daily_df, membership_df = read_current_datasets(
        spark, source_dir, STOCK_DAYS, INDEX_MEMBERSHIP
    )
    return universe.filter_period_members(daily_df, membership_df, start, end).select(
        *_DAILY_COLUMNS
    )


def members_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter daily rows to securities that were index members as of each row's date."""
    daily_df, membership_df = read_current_datasets(
        spark, source_dir, STOCK_DAYS, INDEX_MEMBERSHIP
    )
    return (
        universe.with_membership(daily_df, membership_df)
        .filter("is_member")
        .select(*_DAILY_COLUMNS)
    )


def names_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich daily rows with the ticker, company name and codes effective on each date."""
    daily_df, names_df = read_current_datasets(
        spark, source_dir, STOCK_DAYS, STOCK_NAMES
    )
    return universe.with_names(
        daily_df.select("permno", "date", "ret", "prc"),
        names_df,
        "namedt",
        *STOCK_NAMES.value_columns,
    )


def current_constituents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current index constituents with their names and industry classification."""
    return universe.get_current_constituents(
        *read_current_datasets(spark, source_dir, INDEX_MEMBERSHIP, STOCK_NAMES)
    )


def index_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count index entries and exits per year."""
    return universe.compute_yearly_turnover(
        read_current_rows(spark, source_dir, INDEX_MEMBERSHIP)
    )


def classification_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each security's exchange, share type and industry history with validity intervals."""
    return universe.build_classification_history(
        read_current_rows(spark, source_dir, STOCK_NAMES)
    )


def shares_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each security's history of shares outstanding with validity intervals."""
    return prices.build_share_count_history(
        read_current_rows(spark, source_dir, STOCK_DAYS)
    )


def point_in_time_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the backtest panel of daily index members with their returns, market caps and names."""
    inputs = read_current_datasets(
        spark, source_dir, STOCK_DAYS, DELISTINGS, INDEX_MEMBERSHIP, STOCK_NAMES
    )
    table = Table.in_scratch(spark, universe.PANEL)
    table.replace(universe.build_panel(*inputs))
    return table.read().select(*table.spec.columns)


def index_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct equal-weighted and value-weighted daily index returns from the constituents."""
    return portfolios.compute_index_growth(
        *read_current_datasets(spark, source_dir, STOCK_DAYS, INDEX_MEMBERSHIP)
    )


def industry_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily return and market cap of each industry."""
    return portfolios.compute_industry_growth(
        *read_current_datasets(spark, source_dir, STOCK_DAYS, STOCK_NAMES)
    )


def industry_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the exposure of each industry's daily return to every currency and commodity price."""
    return market.compute_exposures(
        industry_returns(spark, source_dir),
        loaded_values(spark, source_dir, _PRICE_DATASETS),
    )


def portfolio_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest a monthly rebalanced portfolio of index members, including turnover, trading costs and delistings."""
    return portfolios.backtest_rebalanced_index(
        *read_current_datasets(
            spark, source_dir, STOCK_DAYS, DELISTINGS, INDEX_MEMBERSHIP
        )
    )


def minimum_variance_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fully invested, long-only minimum variance portfolio of current index members."""
    daily_df, membership_df = read_current_datasets(
        spark, source_dir, STOCK_DAYS, INDEX_MEMBERSHIP
    )
    return comovement.compute_min_variance_weights(
        filter_by_values(daily_df, "permno", membership_df.filter("ending IS NULL"))
    )


def survivorship_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare yearly backtest results for current index members against point-in-time members."""
    inputs = read_current_datasets(
        spark, source_dir, STOCK_DAYS, DELISTINGS, INDEX_MEMBERSHIP
    )
    return portfolios.compute_survivorship_bias(*inputs)


def momentum_portfolios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly growth of quintile portfolios sorted on past return."""
    return portfolios.build_momentum_portfolios(monthly_returns(spark, source_dir))


def approx_size_breakpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate daily decile breakpoints of market capitalisation."""
    return portfolios.compute_size_deciles(
        read_current_rows(spark, source_dir, STOCK_DAYS)
    )


def market_betas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each security's alpha, beta and residual volatility against the market."""
    return market.compute_betas(read_current_rows(spark, source_dir, STOCK_DAYS))


def index_entry_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an event study of market-adjusted returns over the ten trading days before and after index entry."""
    return market.compute_index_entry_effect(
        *read_current_datasets(spark, source_dir, STOCK_DAYS, INDEX_MEMBERSHIP)
    )


def security_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group securities into families linked by the issuer codes in their name histories."""
    return lineage.families(read_current_rows(spark, source_dir, STOCK_NAMES))


def approx_correlated_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each security's five most correlated peers using an approximate search."""
    return comovement.find_correlated_peers(
        read_current_rows(spark, source_dir, STOCK_DAYS)
    )


def cluster_securities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group securities into six clusters by return comovement."""
    return comovement.cluster_by_returns(
        read_current_rows(spark, source_dir, STOCK_DAYS)
    )


def return_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the top three statistical risk factors from daily returns using PCA."""
    return comovement.compute_pca_factors(
        read_current_rows(spark, source_dir, STOCK_DAYS)
    )


def delisting_risk(
    spark: SparkSession,
    source_dir: str,
    first: date = date(2022, 12, 31),
    last: date = date(2023, 9, 30),
) -> DataFrame:
    """Predict each security's next-quarter failure probability at the quarter ends from ``first`` to ``last``."""
    samples_df = failure_risk.build_quarterly_samples(
        *read_current_datasets(spark, source_dir, STOCK_DAYS, DELISTINGS)
    )
    return failure_risk.score_samples(samples_df, first, last)
