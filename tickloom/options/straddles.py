"""One-day returns of a long straddle (a call and a put with the same strike and expiry)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.options.activity import is_call, is_put
from tickloom.session import materialize

_STRADDLE_KEY = ["secid", "exdate", "strike_price"]


def compute_overnight_returns(
    quotes: DataFrame, target_days: int = 30, min_days: int = 7
) -> DataFrame:
    """Compute daily returns from holding each underlying's at-the-money straddle to the underlying's next quote date.

    Selects the expiry closest to ``target_days``, then the strike with call delta closest to 0.5. ``mid_growth``
    uses mid prices, whereas ``net_growth`` buys at the offer and sells at the bid. Both are null if the straddle
    has no valid quote on the ``exit_date``.
    """
    is_valid_quote = (is_call() | is_put()) & F.col("best_bid").between(
        0, F.col("best_offer")
    )

    def sum_leg_prices(price_column: str) -> Column:
        return F.when(
            F.count_if(is_valid_quote) == 2,
            F.sum(F.when(is_valid_quote, F.col(price_column))),
        )

    straddles = quotes.groupBy(*_STRADDLE_KEY, "date").agg(
        sum_leg_prices("best_bid").alias("bid"),
        sum_leg_prices("best_offer").alias("offer"),
        F.max(F.when(is_call(), F.col("delta"))).alias("delta"),
    )
    straddles = materialize(straddles, "straddles")

    days_to_expiry = F.datediff("exdate", "date")
    can_buy = (F.col("bid") > 0) & F.isnotnull("delta") & (days_to_expiry >= min_days)
    sort_key = F.struct(
        F.abs(days_to_expiry - target_days),
        "exdate",
        F.round(F.abs(F.col("delta") - 0.5), 6),
        "strike_price",
        "bid",
        "offer",
    )
    positions = (
        straddles.groupBy("secid", "date")
        .agg(F.min(F.when(can_buy, sort_key)).alias("bought"))
        .withColumn(
            "exit_date",
            F.lead("date").over(Window.partitionBy("secid").orderBy("date")),
        )
        .filter(F.isnotnull("bought"))
        .select("*", "bought.exdate", "bought.strike_price")
    )
    return positions.join(
        straddles.withColumnRenamed("date", "exit_date"),
        [*_STRADDLE_KEY, "exit_date"],
        "left",
    ).selectExpr(
        "secid",
        "date",
        "exdate",
        "strike_price",
        "exit_date",
        "(bid + offer) / (bought.bid + bought.offer) AS mid_growth",
        "bid / bought.offer AS net_growth",
    )
