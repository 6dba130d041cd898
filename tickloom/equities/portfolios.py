"""Returns for the index, industries and sorted portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.equities.returns import compute_monthly_returns, with_delistings
from tickloom.equities.universe import with_membership, with_names
from tickloom.functions.dates import month_number
from tickloom.functions.market import market_cap
from tickloom.operators.ordered import rank_within
from tickloom.operators.profile import PERCENTILE_ACCURACY
from tickloom.session import materialize

UNKNOWN_INDUSTRY = -1
TRADING_COST = 0.001


def compute_index_growth(daily_df: DataFrame, membership_df: DataFrame) -> DataFrame:
    """Compute daily growth of point-in-time index members, both equal-weighted and weighted by lagged market cap."""
    previous_cap = F.lag("cap").over(Window.partitionBy("permno").orderBy("date"))
    weight = F.when(F.col("previous_cap") > 0, F.col("previous_cap"))
    return (
        with_membership(
            daily_df.select("permno", "date", "ret", market_cap().alias("cap")),
            membership_df,
        )
        .withColumn("previous_cap", previous_cap)
        .filter(F.col("is_member") & F.isnotnull("ret"))
        .groupBy("date")
        .agg(
            F.count("*").alias("members"),
            F.count(weight).alias("weighted"),
            (1 + F.avg("ret")).alias("equal_growth"),
            (1 + F.sum(weight * F.col("ret")) / F.sum(weight)).alias("value_growth"),
        )
    )


def compute_industry_growth(daily_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Compute daily growth and market cap per two-digit SIC industry, using the code effective on each date."""
    returns_df = daily_df.filter(F.isnotnull("ret")).select(
        "permno", "date", "ret", market_cap().alias("cap")
    )
    sic_code = F.col("siccd")
    industry = (
        F.when(sic_code.between(0, 9999), F.floor(sic_code / 100))
        .otherwise(UNKNOWN_INDUSTRY)
        .cast("int")
    )
    return (
        with_names(returns_df, names_df, "siccd")
        .groupBy("date", industry.alias("industry"))
        .agg(
            F.count("*").alias("securities"),
            (1 + F.avg("ret")).alias("growth"),
            F.sum("cap").alias("market_cap"),
        )
    )


def compute_survivorship_bias(
    daily_df: DataFrame, delistings_df: DataFrame, membership_df: DataFrame
) -> DataFrame:
    """Compute annual growth of point-in-time members (``historical``) and current members (``survivors``)."""
    returns_df = (
        with_delistings(daily_df, delistings_df)
        .filter(F.isnotnull("total_ret"))
        .select("permno", "date", "total_ret")
    )
    survivors_df = (
        membership_df.filter(F.isnull("ending"))
        .select("permno", F.lit("survivors").alias("survived"))
        .distinct()
    )
    universes = F.array(F.when(F.col("is_member"), "historical"), "survived")
    holdings_df = (
        with_membership(returns_df, membership_df)
        .join(survivors_df, "permno", "left")
        .select(
            F.year("date").alias("year"),
            F.explode(universes).alias("universe"),
            "permno",
            "date",
            "total_ret",
        )
        .filter(F.isnotnull("universe"))
    )
    # Grouping sets produce per-date rows (for growth) and per-security rows (for the count) in a single pass.
    date_keys = ["year", "universe", "date"]
    security_keys = ["year", "universe", "permno"]
    return (
        holdings_df.groupingSets([date_keys, security_keys], *date_keys, "permno")
        .agg(F.avg("total_ret").alias("mean_ret"))
        .groupBy("year", "universe")
        .agg(
            F.count("permno").alias("securities"),
            F.count("date").alias("days"),
            F.product(F.when(F.isnotnull("date"), 1 + F.col("mean_ret"))).alias(
                "growth"
            ),
        )
    )


def build_momentum_portfolios(monthly_df: DataFrame) -> DataFrame:
    """Compute monthly growth of quintile portfolios sorted on the trailing year's return, skipping its last month.

    ``monthly_df`` comes from ``returns.compute_monthly_returns``. To avoid look-ahead bias, securities are ranked
    whether or not they trade in the holding month.
    """
    window = Window.partitionBy("permno").orderBy("number")
    has_next_month = F.lead("number").over(window) == F.col("number") + 1
    candidates_df = (
        monthly_df.filter(F.isnotnull("growth"))
        .withColumn("number", month_number("month"))
        .select(
            "permno",
            F.add_months("month", 1).alias("month"),
            F.count("*").over(window.rangeBetween(-11, 0)).alias("history"),
            F.round(F.product("growth").over(window.rangeBetween(-11, -1)), 9).alias(
                "signal"
            ),
            F.when(has_next_month, F.lead("growth").over(window)).alias("held_growth"),
        )
        .filter(F.col("history") == 12)
    )
    quintile = F.expr("int(5 * (rank - 1) div group_size + 1)")
    return (
        rank_within(candidates_df, ["month"], ["signal", "permno"])
        .groupBy("month", quintile.alias("quintile"))
        .agg(
            F.count("*").alias("ranked"),
            F.count("held_growth").alias("held"),
            F.avg("held_growth").alias("growth"),
        )
        .filter(F.col("held") > 0)
    )


def backtest_rebalanced_index(
    daily_df: DataFrame,
    delistings_df: DataFrame,
    membership_df: DataFrame,
    cost: float = TRADING_COST,
) -> DataFrame:
    """Backtest an equal-weighted portfolio of the index members still listed at the start of each month.

    Weights drift with returns, and ``turnover`` is the amount traded to rebalance them, charged at ``cost`` per unit.
    Missing returns are treated as zero, and each holding's loss is capped at 100%.
    """
    monthly_df = materialize(compute_monthly_returns(daily_df, delistings_df), "months")
    window = Window.partitionBy("permno").orderBy("month")
    next_growth = F.when(
        F.lead("month").over(window) == F.add_months("month", 1),
        F.lead("growth").over(window),
    )
    candidates_df = monthly_df.select(
        "permno",
        "end_cap",
        F.last_day("month").alias("date"),
        F.greatest(F.coalesce(next_growth, F.lit(1.0)), F.lit(0.0)).alias("growth"),
    ).filter(
        F.isnotnull("end_cap")
        & (F.col("date") < monthly_df.agg(F.max("month")).scalar())
    )
    holdings_df = materialize(
        with_membership(candidates_df, membership_df)
        .join(
            delistings_df.groupBy("permno").agg(F.min("dlstdt").alias("gone")),
            "permno",
            "left",
        )
        .filter("is_member AND (gone IS NULL OR gone > date)")
        .select("permno", F.date_add("date", 1).alias("month"), "growth"),
        "holdings",
    )

    totals_df = holdings_df.groupBy("month").agg(
        F.count("*").alias("holdings"), F.avg("growth").alias("gross_growth")
    )
    weights_sql = "month, 1 / holdings, add_months(month, 1), -zeroifnull(try_divide(growth / holdings, gross_growth))"
    turnover_df = (
        holdings_df.join(F.broadcast(totals_df), "month")
        .selectExpr("permno", f"stack(2, {weights_sql}) AS (month, weight)")
        .groupBy("month", "permno")
        .agg(F.abs(F.sum("weight")).alias("traded"))
        .groupBy("month")
        .agg(F.sum("traded").alias("turnover"))
    )
    return (
        totals_df.join(turnover_df, "month")
        .withColumn(
            "net_growth", F.col("gross_growth") * (1 - cost * F.col("turnover"))
        )
        .withColumn("wealth", F.product("net_growth").over(Window.orderBy("month")))
    )


def compute_size_deciles(daily_df: DataFrame) -> DataFrame:
    """Approximate the nine market cap decile breakpoints for each date using a mergeable quantile sketch."""
    quantiles = [decile / 10 for decile in range(1, 10)]
    return (
        daily_df.filter(market_cap() > 0)
        .groupBy("date")
        .agg(
            F.count("*").alias("securities"),
            F.percentile_approx(market_cap(), quantiles, PERCENTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .select("date", "securities", F.posexplode("cuts").alias("index", "breakpoint"))
        .select(
            "date", (F.col("index") + 1).alias("decile"), "securities", "breakpoint"
        )
    )
