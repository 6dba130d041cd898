"""Security returns relative to the equal-weighted market, and industry exposures to other price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import materialize

MIN_RETURNS = 60

# A security's first trading day counts as the event date only if it falls within this many days of index entry.
_ENTRY_GRACE_DAYS = 7

# A price change counts as daily if it spans no more than a long weekend.
_MAX_GAP_DAYS = 4
_MIN_SPAN = 1e-9


def compute_market_returns(daily_df: DataFrame) -> DataFrame:
    """Compute the mean return per date. With one row per date, the result is always small enough to broadcast."""
    return F.broadcast(daily_df.groupBy("date").agg(F.avg("ret").alias("market")))


def compute_betas(daily_df: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Estimate each security's alpha, beta and residual volatility by OLS regression on the market return."""
    returns_df = daily_df.filter(F.isnotnull("ret")).select("permno", "date", "ret")
    moments_df = (
        returns_df.join(compute_market_returns(returns_df), "date")
        .groupBy("permno")
        .agg(
            F.count("*").alias("days"),
            F.avg("ret").alias("mean"),
            F.var_pop("ret").alias("variance"),
            F.avg("market").alias("market_mean"),
            F.when(F.min("market") < F.max("market"), F.var_pop("market")).alias(
                "market_variance"
            ),
            F.covar_pop("ret", "market").alias("covariance"),
        )
        .filter(F.col("days") >= min_returns)
    )
    beta = F.try_divide("covariance", "market_variance")
    residual_sum_of_squares = F.abs(
        F.col("variance") - beta * F.col("covariance")
    ) * F.col("days")
    return moments_df.select(
        "permno",
        "days",
        (F.col("mean") - beta * F.col("market_mean")).alias("alpha"),
        beta.alias("beta"),
        F.sqrt(F.try_divide(residual_sum_of_squares, F.col("days") - 2)).alias(
            "residual_volatility"
        ),
    )


def compute_index_entry_effect(
    daily_df: DataFrame, membership_df: DataFrame, max_offset: int = 10
) -> DataFrame:
    """Compute mean growth in excess of the market for each trading day within ``max_offset`` of index entry."""
    row_number = F.row_number().over(Window.partitionBy("permno").orderBy("date"))
    numbered_df = materialize(
        daily_df.select("permno", "date", "ret", row_number.alias("row")),
        "numbered_days",
    )
    candidate_dates_df = membership_df.select(
        "permno",
        "start",
        F.explode(F.sequence("start", F.date_add("start", _ENTRY_GRACE_DAYS))).alias(
            "date"
        ),
    )
    event_window_df = (
        candidate_dates_df.join(numbered_df, ["permno", "date"])
        .groupBy("permno", "start")
        .agg(F.min("row").alias("anchor"))
        .withColumn(
            "relative_day", F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))
        )
        .select(
            "permno",
            "relative_day",
            (F.col("anchor") + F.col("relative_day")).alias("row"),
        )
    )
    return (
        event_window_df.join(numbered_df.filter(F.isnotnull("ret")), ["permno", "row"])
        .join(compute_market_returns(numbered_df), "date")
        .groupBy("relative_day")
        .agg(
            F.count("*").alias("events"),
            (1 + F.avg(F.col("ret") - F.col("market"))).alias("excess_growth"),
        )
    )


def compute_exposures(
    industries_df: DataFrame, prices_df: DataFrame, min_days: int = MIN_RETURNS
) -> DataFrame:
    """Compute the beta and correlation of each industry's daily return against each price series' daily change.

    ``industries_df`` comes from ``portfolios.compute_industry_growth``, so the join fans out to at most about
    a hundred rows per price change.
    """
    window = Window.partitionBy("series_code").orderBy("date")
    is_daily = F.datediff("date", F.lag("date").over(window)) <= _MAX_GAP_DAYS
    change = F.when(is_daily, F.col("value") / F.lag("value").over(window) - 1)
    changes_df = (
        prices_df.filter("value > 0")
        .select("series_code", "dataset", "date", change.alias("x"))
        .dropna(subset="x")
    )
    has_variance = (
        F.least(F.max("x") - F.min("x"), F.max("y") - F.min("y")) >= _MIN_SPAN
    )
    return (
        industries_df.selectExpr("industry", "date", "growth - 1 AS y")
        .join(changes_df, "date")
        .groupBy("industry", "series_code", "dataset")
        .agg(
            F.count("*").alias("days"),
            F.when(has_variance, F.regr_slope("y", "x")).alias("beta"),
            F.when(
                has_variance,
                F.covar_pop("x", "y") / F.stddev_pop("x") / F.stddev_pop("y"),
            ).alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )
