"""Prices, liquidity and yields of corporate bonds.

Trades can be heavily skewed: one bond may trade more than all others combined. They are therefore either
aggregated by bond and period before joining to the issues table, or joined with a broadcast for the hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.bonds.curves import with_nearest_yield
from tickloom.bonds.tape import VALID_STATUS
from tickloom.datasets import BOND_TRADES
from tickloom.functions.dates import month_start, years_between
from tickloom.functions.pricing import bond_yield
from tickloom.operators.joins import lookup_join
from tickloom.session import materialize


def get_issue_terms(issues: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` for each ``cusip_id``, using the lowest ``issue_id`` when issues share a CUSIP."""
    terms = F.min_by(F.struct(*fields), "issue_id").alias("terms")
    issues_with_cusip = issues.filter(F.isnotnull("cusip"))
    return (
        issues_with_cusip.groupBy(F.col("cusip").alias("cusip_id"))
        .agg(terms)
        .select("cusip_id", "terms.*")
    )


def compute_daily_prices(clean_trades: DataFrame) -> DataFrame:
    """Compute each bond's daily price range and its volume-weighted average price, overall and by side."""
    return clean_trades.groupBy("cusip_id", "trd_exctn_dt").agg(
        F.count("*").alias("trades"),
        F.sum("entrd_vol_qt").alias("volume"),
        F.min("rptd_pr").alias("low"),
        F.max("rptd_pr").alias("high"),
        _volume_weighted_mean("rptd_pr").alias("price"),
        _volume_weighted_mean("rptd_pr", F.col("side") == "B").alias("buy_price"),
        _volume_weighted_mean("rptd_pr", F.col("side") == "S").alias("sell_price"),
    )


def compute_monthly_liquidity(clean_trades: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute each issuer's monthly trading activity and turnover (volume over the principal of traded issues)."""
    has_principal = F.col("principal_amt") > 0
    turnover = F.sum(F.when(has_principal, F.col("volume"))) / F.sum(
        F.when(has_principal, F.col("principal_amt"))
    )
    return (
        clean_trades.groupBy("cusip_id", month_start("trd_exctn_dt").alias("month"))
        .agg(F.count("*").alias("trades"), F.sum("entrd_vol_qt").alias("volume"))
        .join(
            get_issue_terms(issues, "issuer_id", "principal_amt").filter(
                F.isnotnull("issuer_id")
            ),
            "cusip_id",
        )
        .groupBy("issuer_id", "month")
        .agg(
            F.count("*").alias("bonds"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            turnover.alias("turnover"),
        )
    )


def monthly_returns(clean_trades: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute each bond's last dirty price per month and its monthly gross return (``growth``), including coupons.

    Coupons are paid semiannually, counting back from maturity. ``growth`` is null if the prior month had no trades.
    """
    periods_to_maturity = 2 * years_between("price_date", "maturity")
    payment = F.col("coupon") / 2
    prev_row = F.lag(F.struct("month", "payments_left", "full_price")).over(
        Window.partitionBy("cusip_id").orderBy("month")
    )
    coupons = payment * (F.col("previous.payments_left") - F.col("payments_left"))
    gross_return = (F.col("full_price") + coupons) / F.col("previous.full_price")
    return (
        compute_daily_prices(clean_trades)
        .join(get_issue_terms(issues, "coupon", "maturity"), "cusip_id")
        .filter("coupon >= 0 AND maturity > trd_exctn_dt")
        .groupBy(
            "cusip_id", "coupon", "maturity", month_start("trd_exctn_dt").alias("month")
        )
        .agg(
            F.max("trd_exctn_dt").alias("price_date"),
            F.max_by("price", "trd_exctn_dt").alias("price"),
        )
        .withColumn("payments_left", F.ceil(periods_to_maturity))
        .withColumn(
            "full_price",
            F.col("price") + (F.col("payments_left") - periods_to_maturity) * payment,
        )
        .withColumn(
            "previous", F.when(prev_row["month"] == F.add_months("month", -1), prev_row)
        )
        .withColumns({"coupons": coupons, "growth": gross_return})
        .select(
            "cusip_id",
            "month",
            "price_date",
            "price",
            "full_price",
            "coupons",
            "growth",
        )
    )


def compute_credit_spreads(
    trades: DataFrame, issues: DataFrame, treasuries: DataFrame
) -> DataFrame:
    """Compute the spread of each bond's daily volume-weighted yield over the nearest-maturity government yield."""
    bond_days = (
        trades.filter(
            (F.col("trc_st") == VALID_STATUS)
            & F.isnotnull("yld_pt")
            & (F.col("entrd_vol_qt") > 0)
        )
        .groupBy("cusip_id", "trd_exctn_dt")
        .agg(_volume_weighted_mean("yld_pt").alias("bond_yield"))
        .join(get_issue_terms(issues, "maturity"), "cusip_id", "left")
    )
    spread = F.col("bond_yield") - F.col("treasury_yield")
    return with_nearest_yield(bond_days, treasuries, "trd_exctn_dt").select(
        "cusip_id",
        "trd_exctn_dt",
        "bond_yield",
        "treasury_yield",
        spread.alias("spread"),
    )


def solve_missing_yields(trades: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute ``solved_yield`` from the price of each valid trade reported without a yield."""
    trades_without_yield = trades.filter(
        (F.col("trc_st") == VALID_STATUS) & F.isnull("yld_pt") & (F.col("rptd_pr") > 0)
    )
    terms = get_issue_terms(issues, "coupon", "maturity").filter(F.col("coupon") >= 0)
    trades_with_terms = lookup_join(
        materialize(trades_without_yield.select(*BOND_TRADES.key), "trades"),
        terms,
        "cusip_id",
    )
    solved_yield = bond_yield(
        "rptd_pr", "coupon", years_between("trd_exctn_dt", "maturity")
    )
    trades_before_maturity = trades_with_terms.filter(
        F.col("maturity") > F.col("trd_exctn_dt")
    )
    return trades_before_maturity.select(
        *BOND_TRADES.key, solved_yield.alias("solved_yield")
    )


def _volume_weighted_mean(value_col: str, condition: Column | None = None) -> Column:
    volume = (
        F.col("entrd_vol_qt")
        if condition is None
        else F.when(condition, F.col("entrd_vol_qt"))
    )
    return F.sum(volume * F.col(value_col)) / F.sum(volume)
