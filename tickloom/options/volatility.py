"""Implied volatility solving, smile fitting and constant-maturity interpolation."""

from __future__ import annotations

from functools import reduce
from itertools import starmap
from math import comb
from operator import add, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.datasets import OPTION_QUOTES
from tickloom.functions.pricing import implied_volatility
from tickloom.functions.values import interpolate
from tickloom.options.activity import is_call, is_put
from tickloom.session import materialize

MIN_DELTAS_TO_FIT = 4

_EXPIRY_KEY = ["secid", "date", "exdate"]


def strike_bucket(quotes: DataFrame) -> Column:
    """Hash strikes into as many buckets as there are shuffle partitions, regardless of strike spacing."""
    return F.pmod(
        F.xxhash64("strike_price"),
        F.lit(int(quotes.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def interpolate_constant_maturity(quotes: DataFrame, days: int = 30) -> DataFrame:
    """Interpolate each underlying's at-the-money volatility at ``days`` to expiry from the two bracketing expiries."""
    is_valid_call = (
        is_call()
        & (F.col("exdate") > F.col("date"))
        & F.isnotnull("delta")
        & (F.col("impl_volatility") > 0)
    )
    atm_sort_key = F.struct(F.round(F.abs(F.col("delta") - 0.5), 6), "strike_price")
    days_to_expiry = F.datediff("exdate", "date")
    near_days = F.when(days_to_expiry <= days, days_to_expiry)
    far_days = F.when(days_to_expiry >= days, days_to_expiry)
    bracketing_expiries = (
        quotes.filter(is_valid_call)
        .groupBy(*_EXPIRY_KEY)
        .agg(F.min_by("impl_volatility", atm_sort_key).alias("at_the_money"))
        .groupBy("secid", "date")
        .agg(
            F.max(near_days).alias("near_days"),
            F.max_by("at_the_money", near_days).alias("near"),
            F.min(far_days).alias("far_days"),
            F.min_by("at_the_money", far_days).alias("far"),
        )
    )
    volatility = interpolate(
        F.lit(days), *map(F.col, ("near_days", "near", "far_days", "far"))
    )
    return bracketing_expiries.select(
        "secid", "date", "near_days", "far_days", volatility.alias("volatility")
    )


def fit_smiles(quotes: DataFrame) -> DataFrame:
    """Fit each expiry's volatility as a least-squares quadratic in ``x``, the delta offset from at-the-money."""
    delta = F.col("delta")
    delta_in_range = (is_call() & delta.between(0.05, 0.95)) | (
        is_put() & delta.between(-0.95, -0.05)
    )
    points = quotes.filter(
        delta_in_range
        & (F.col("exdate") > F.col("date"))
        & (F.col("impl_volatility") > 0)
    ).select(
        *_EXPIRY_KEY,
        strike_bucket(quotes).alias("block"),
        F.when(is_call(), delta).alias("call_delta"),
        F.when(is_call(), delta - 0.5).otherwise(delta + 0.5).alias("x"),
        F.col("impl_volatility").alias("y"),
    )
    moments = _central_moments(points).filter(F.col("deltas") >= MIN_DELTAS_TO_FIT)

    # With u = x - centre, the terms 1, u and u**2 - alpha * u - u2 are orthogonal and can be fitted independently.
    centre, u1, u2, u3, u4, y0, y1, y2 = map(
        F.col, ("centre", "u1", "u2", "u3", "u4", "y0", "y1", "y2")
    )
    y1 -= (
        u1 * y0
    )  # Correct for rounding error in the centre; u1 is 0 in exact arithmetic
    alpha = F.try_divide(u3, u2)
    curvature = F.try_divide(y2 - alpha * y1 - u2 * y0, u4 - alpha * u3 - u2 * u2)
    slope = F.try_divide(y1, u2) - curvature * alpha
    return moments.select(
        *_EXPIRY_KEY,
        "quotes",
        (y0 - slope * centre + curvature * (centre * centre - u2)).alias("level"),
        (slope - 2 * curvature * centre).alias("skew"),
        curvature.alias("curvature"),
    )


def solve_missing_volatilities(quotes: DataFrame) -> DataFrame:
    """Solve for the implied ``volatility`` of quotes that lack one, and return it with the ``forward`` price used.

    The feed has no underlying price, so the forward is derived from put-call parity at the strike with the
    smallest absolute difference between call and put prices.
    """
    bid = F.col("best_bid")
    offer = F.col("best_offer")
    is_active_contract = (
        (is_call() | is_put())
        & (F.col("exdate") > F.col("date"))
        & (F.col("strike_price") > 0)
    )
    mid_prices = quotes.filter(is_active_contract & (bid > 0) & (bid <= offer)).select(
        *OPTION_QUOTES.key,
        ((bid + offer) / 2).alias("mid"),
        F.isnull("impl_volatility").alias("missing"),
    )
    mid_prices = materialize(mid_prices, "mid_prices")
    call_put_diff = F.max(F.when(is_call(), F.col("mid"))) - F.max(
        F.when(is_put(), F.col("mid"))
    )
    atm_sort_key = F.when(
        F.isnotnull("gap"), F.struct(F.round(F.abs("gap"), 6), "strike_price")
    )
    bucket = strike_bucket(quotes)
    forwards = (
        mid_prices.groupBy(*_EXPIRY_KEY, "strike_price")
        .agg(call_put_diff.alias("gap"))
        .groupBy(*_EXPIRY_KEY)
        .agg(
            F.min_by(F.col("strike_price") + F.col("gap"), atm_sort_key).alias(
                "forward"
            ),
            F.collect_set(bucket).alias("blocks"),
        )
        .filter(F.col("forward") > 0)
        .select(*_EXPIRY_KEY, "forward", F.explode("blocks").alias("block"))
    )
    volatility = implied_volatility(
        "mid", "forward", "strike_price", F.datediff("exdate", "date") / 365, is_call()
    )
    solver_inputs = (
        mid_prices.filter("missing")
        .withColumn("block", bucket)
        .join(forwards, [*_EXPIRY_KEY, "block"])
    )
    return solver_inputs.select(
        *OPTION_QUOTES.key, "forward", volatility.alias("volatility")
    )


def _central_moments(points: DataFrame) -> DataFrame:
    """Compute the per-expiry means of u**k (``uk``) and y * u**k (``yk``), where u = x - centre.

    ``deltas`` counts distinct call deltas, taking at most ``MIN_DELTAS_TO_FIT`` from each strike bucket.

    Raw powers of x would lose precision when the deltas are close together. Each bucket is therefore summed
    around its own mean, and the sums are then shifted to the expiry's mean using the binomial theorem.
    """
    bucket_window = Window.partitionBy(*_EXPIRY_KEY, "block")
    expiry_window = Window.partitionBy(*_EXPIRY_KEY)
    rank_window = bucket_window.orderBy(F.desc("call_delta"))
    full_bucket_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    terms = [("u", k) for k in range(5)] + [("y", k) for k in range(3)]

    def power(base: Column, k: int) -> Column:
        return reduce(mul, [base] * k, F.lit(1.0))

    def sum_bucket_powers(prefix: str, k: int) -> Column:
        term = power(F.col("x") - F.col("origin"), k)
        return F.sum(term * F.col("y") if prefix == "y" else term).alias(f"{prefix}{k}")

    def merge_bucket_moments(prefix: str, k: int) -> Column:
        shift = F.col("origin") - F.col("centre")
        binomial_terms = [
            comb(k, j) * power(shift, k - j) * F.col(f"{prefix}{j}")
            for j in range(k + 1)
        ]
        return (F.sum(reduce(add, binomial_terms)) / F.sum("u0")).alias(f"{prefix}{k}")

    top_deltas = [
        F.max(F.when(F.col("place") == n + 1, F.col("call_delta")))
        for n in range(MIN_DELTAS_TO_FIT)
    ]
    return (
        points.withColumns(
            {
                "origin": F.avg("x").over(full_bucket_window),
                "place": F.dense_rank().over(rank_window),
            }
        )
        .groupBy(*_EXPIRY_KEY, "block", "origin")
        .agg(
            F.array_compact(F.array(*top_deltas)).alias("deltas"),
            *starmap(sum_bucket_powers, terms),
        )
        .withColumn(
            "centre",
            F.sum(F.col("origin") * F.col("u0")).over(expiry_window)
            / F.sum("u0").over(expiry_window),
        )
        .groupBy(*_EXPIRY_KEY, "centre")
        .agg(
            F.sum("u0").cast("bigint").alias("quotes"),
            F.size(F.array_distinct(F.flatten(F.collect_list("deltas")))).alias(
                "deltas"
            ),
            *starmap(merge_bucket_moments, terms),
        )
    )
