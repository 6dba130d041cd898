"""Aggregate option quoting and trading activity, and detect invalid quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.datasets import OPTION_QUOTES
from tickloom.functions.dates import month_start
from tickloom.operators.ordered import with_preceding_max
from tickloom.operators.profile import distinct_sketch

CALL = "C"
PUT = "P"


def is_call() -> Column:
    return F.col("cp_flag") == CALL


def is_put() -> Column:
    return F.col("cp_flag") == PUT


def aggregate_daily_activity(quotes: DataFrame) -> DataFrame:
    """Compute daily volumes, open interest, put-call ratio and weighted mean implied volatility per underlying."""

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    call_volume, put_volume = (
        sum_or_zero(F.when(condition, F.col("volume")))
        for condition in (is_call(), is_put())
    )
    open_interest = F.col("open_interest")
    volatility = F.col("impl_volatility")
    weight = F.when(volatility.isNotNull() & (open_interest > 0), open_interest)
    return (
        quotes.filter(is_call() | is_put())
        .groupBy("secid", "date")
        .agg(
            F.count("*").alias("contracts"),
            call_volume.alias("call_volume"),
            put_volume.alias("put_volume"),
            sum_or_zero(open_interest).alias("open_interest"),
            F.try_divide(put_volume, call_volume).alias("put_call_ratio"),
            (F.sum(weight * volatility) / F.sum(weight)).alias("mean_volatility"),
        )
    )


def count_contracts(raw_quotes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct contracts and underlyings per month, per year and overall (``all``).

    Sketches are built once per month, then merged for the yearly and overall estimates.
    """
    contract_hash = F.xxhash64("secid", "exdate", "cp_flag", "strike_price")
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        raw_quotes.dropna(subset=OPTION_QUOTES.key)
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch(contract_hash).alias("contracts"),
            distinct_sketch(F.col("secid")).alias("underlyings"),
        )
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("contracts", "underlyings")
            ],
        )
    )


def find_quote_violations(quotes: DataFrame) -> DataFrame:
    """Find bids above their own offer (``crossed``) or the offer at a more in-the-money strike (``strike_order``).

    More in-the-money means a lower strike for a call and a higher one for a put. A running minimum of the offers,
    starting from the most in-the-money strike, avoids comparing strikes pairwise.
    """
    two_sided = quotes.filter(
        (is_call() | is_put()) & F.isnotnull("best_bid") & F.isnotnull("best_offer")
    )
    moneyness_order = F.when(is_call(), F.col("strike_price")).otherwise(
        -F.col("strike_price")
    )
    with_min_offer = with_preceding_max(
        two_sided.select(*OPTION_QUOTES.key, "best_bid", "best_offer"),
        "negated_least_offer",
        -F.col("best_offer"),
        group=["secid", "date", "exdate", "cp_flag"],
        order=moneyness_order,
    )
    bounds = {
        "crossed": F.col("best_offer"),
        "strike_order": -F.col("negated_least_offer"),
    }
    rules = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), bound.alias("bound"))
            for rule, bound in bounds.items()
        ]
    )
    return (
        with_min_offer.filter(F.col("best_bid") > F.least(*bounds.values()))
        .select(*OPTION_QUOTES.key, "best_bid", F.inline(rules))
        .filter(F.col("best_bid") > F.col("bound"))
        .select(*OPTION_QUOTES.key, "rule", "best_bid", "bound")
    )
