"""Government yield curves.

Quotes are first averaged by date and maturity. This limits each daily curve to one point per maturity date,
regardless of the number of issues, so it always fits in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import years_between
from tickloom.functions.pricing import PAR
from tickloom.functions.values import interpolate
from tickloom.operators.asof import asof_lookup, build_calendar
from tickloom.session import materialize

TENORS = (0.25, 2.0, 5.0, 10.0, 30.0)
DECAY_RANGE = (0.5, 10.0)
MIN_MATURITIES_TO_FIT = 5

_COARSE_GRID_SIZE = 64
_FINE_GRID_SIZE = 129
_NEWTON_STEPS = 50

# Maximum allowed difference between a quote's price-implied and quoted yields, in percentage points.
_MAX_YIELD_GAP = 0.25


def curve_points(treasuries: DataFrame) -> DataFrame:
    """Return the mean yield (``rate``), issue count, yield variance and remaining ``years`` per date and maturity."""
    return (
        treasuries.where(F.isnotnull("tdyld") & (F.col("tdmat") > F.col("caldt")))
        .groupBy("caldt", "tdmat")
        .agg(
            F.avg("tdyld").alias("rate"),
            F.count("*").alias("issues"),
            F.var_pop("tdyld").alias("variance"),
        )
        .withColumn("years", years_between("caldt", "tdmat"))
    )


def interpolate_constant_maturities(
    treasuries: DataFrame, tenors: Sequence[float] = TENORS
) -> DataFrame:
    """Interpolate daily yields at fixed tenors, with flat extrapolation outside the quoted maturities."""
    years, tenor = F.col("years"), F.col("tenor")
    years_below = F.when(years <= tenor, years)
    years_above = F.when(years >= tenor, years)
    bracketed = (
        curve_points(treasuries)
        .withColumn(
            "tenor", F.explode(F.lit([float(tenor_years) for tenor_years in tenors]))
        )
        .groupBy("caldt", "tenor")
        .agg(
            F.max(years_below).alias("x0"),
            F.max_by("rate", years_below).alias("y0"),
            F.min(years_above).alias("x1"),
            F.min_by("rate", years_above).alias("y1"),
        )
    )
    rate = interpolate(tenor, *map(F.col, ("x0", "y0", "x1", "y1")))
    is_extrapolated = F.isnull("x0") | F.isnull("x1")
    return bracketed.select(
        "caldt", "tenor", rate.alias("rate"), is_extrapolated.alias("extrapolated")
    )


def with_nearest_yield(
    bonds: DataFrame, treasuries: DataFrame, date_col: str
) -> DataFrame:
    """Add ``treasury_yield``, the yield nearest to each row's ``maturity`` on the latest curve as of ``date_col``."""
    points = materialize(
        curve_points(treasuries).select("caldt", "tdmat", "rate"), "curve_points"
    )

    # Forward-fill curve dates over every calendar day. Dates after the last curve are clamped to its date.
    (last_curve_date,) = points.agg(F.max("caldt")).first()
    effective_dates = F.sequence(
        "caldt", F.coalesce(F.date_sub("next_day", 1), "caldt")
    )
    curve_calendar = build_calendar(points, "caldt").select(
        "caldt", F.explode(effective_dates).alias("served")
    )
    lookup_date = F.when(F.col(date_col) > last_curve_date, last_curve_date).otherwise(
        F.col(date_col)
    )
    bond_days = materialize(
        bonds.join(F.broadcast(curve_calendar), F.col("served") == lookup_date, "left"),
        "bond_days",
    )

    # Each point is the nearest from just past the midpoint with the previous maturity, so an as-of lookup finds it.
    prev_maturity = F.lag("tdmat").over(Window.partitionBy("caldt").orderBy("tdmat"))
    range_start = F.date_add(
        prev_maturity, F.floor(F.datediff("tdmat", prev_maturity) / 2).cast("int") + 1
    )
    yield_lookup = points.select(
        "caldt",
        F.coalesce(range_start, F.expr("DATE '0001-01-01'")).alias("maturity"),
        F.col("rate").alias("treasury_yield"),
    )
    return asof_lookup(bond_days, yield_lookup, by=["caldt"], on="maturity").select(
        *bonds.columns, "treasury_yield"
    )


def fit_nelson_siegel_curves(treasuries: DataFrame) -> DataFrame:
    """Fit daily Nelson-Siegel curves by least squares and return their level, slope, curvature, decay and RMSE."""
    schema = "caldt date, issues bigint, level double, slope double, curvature double, decay double, rmse double"
    points = _repartition_by_day(
        curve_points(treasuries.where(F.abs("tdyld") < np.inf)).drop("tdmat")
    )
    return points.groupBy("caldt").applyInPandas(_fit_day, schema)


def bootstrap_zero_curves(treasuries: DataFrame) -> DataFrame:
    """Bootstrap daily discount factors, zero rates and forward rates from prices.

    Rates are in percent and compounded semiannually, like the quoted yields. Forward rates are piecewise constant,
    each applying from the previous maturity. Issues with the same maturity are treated as one portfolio.

    The result has one row per date and quoted future maturity. ``issues`` counts the quotes used. ``rejected``
    counts those whose price is missing or invalid, inconsistent with their yield, or below the present value of
    their earlier coupons. Maturities with no valid quote are interpolated, or get null rates past the curve's end.
    """
    portfolios = (
        _validate_quotes(treasuries)
        .groupBy("caldt", "tdmat")
        .agg(
            F.count_if("sound").alias("issues"),
            F.count("*").alias("quotes"),
            *(
                F.avg(F.when(F.col("sound"), F.col(name))).alias(name)
                for name in ("price", "payment")
            ),
        )
        .withColumn("years", years_between("caldt", "tdmat"))
    )
    schema = """caldt date, tdmat date, years double, issues bigint, discount_factor double, zero_rate double,
        forward_rate double, rejected bigint"""
    return (
        _repartition_by_day(portfolios)
        .groupBy("caldt")
        .applyInPandas(_bootstrap_day, schema)
    )


def _repartition_by_day(points: DataFrame) -> DataFrame:
    """Repartition by date so Spark doesn't coalesce this small but compute-heavy input into a single task."""
    return points.repartition(
        points.sparkSession.sparkContext.defaultParallelism, "caldt"
    )


def _fit_day(points: pd.DataFrame) -> pd.DataFrame:
    """Fit a Nelson-Siegel curve for one date.

    The model is linear for a fixed decay, so only the decay is searched: first on a coarse grid, then on a fine
    grid around each local minimum.
    """
    if len(points) < MIN_MATURITIES_TO_FIT:
        return pd.DataFrame()
    years = points["years"].to_numpy()
    issue_counts = points["issues"].to_numpy()
    weights = np.sqrt(issue_counts)[:, None]
    target = points[["rate"]].to_numpy() * weights

    def solve_least_squares(decays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = years / decays[:, None]
        slope_loading = -np.expm1(-x) / x
        design_matrices = (
            np.stack(
                [np.ones_like(x), slope_loading, slope_loading - np.exp(-x)], axis=-1
            )
            * weights
        )
        betas = np.linalg.pinv(design_matrices, rcond=1e-12) @ target
        return betas[..., 0], ((design_matrices @ betas - target) ** 2).sum(axis=(1, 2))

    coarse_grid = np.geomspace(*DECAY_RANGE, _COARSE_GRID_SIZE)
    sse = np.pad(solve_least_squares(coarse_grid)[1], 1, constant_values=np.inf)
    local_minima = np.flatnonzero((sse[1:-1] < sse[:-2]) & (sse[1:-1] <= sse[2:]))
    padded_grid = np.pad(coarse_grid, 1, mode="edge")
    fine_grid = np.geomspace(
        padded_grid[local_minima], padded_grid[local_minima + 2], _FINE_GRID_SIZE
    ).ravel()
    betas, sse = solve_least_squares(fine_grid)
    best_idx = sse.argmin()
    rmse = np.sqrt(
        (sse[best_idx] + issue_counts @ points["variance"].to_numpy())
        / issue_counts.sum()
    )
    return pd.DataFrame(
        [
            (
                points["caldt"].iloc[0],
                issue_counts.sum(),
                *betas[best_idx],
                fine_grid[best_idx],
                rmse,
            )
        ]
    )


def _validate_quotes(treasuries: DataFrame) -> DataFrame:
    """Return each quote's dirty ``price`` and semiannual ``payment``, flagged ``sound`` if they match its yield.

    The feed has no coupon data, so each issue's coupon is the median of those implied by its quotes, using the
    yield and falling back to accrued interest. Bad prices must be rejected because they would distort the curve
    at all longer maturities.
    """
    years = years_between("caldt", "tdmat")
    price = F.col("price")
    payment = F.col("payment")
    num_payments = F.ceil(2 * years)
    first_period = 2 * years - num_payments + 1
    rate = F.log1p(F.col("tdyld") / 200)
    annuity = F.exp(-rate * first_period) * F.coalesce(
        F.try_divide(F.expm1(-rate * num_payments), F.expm1(-rate)), num_payments
    )
    principal_pv = PAR * F.exp(-rate * 2 * years)
    implied_payment = F.coalesce(
        F.try_divide(price - principal_pv, annuity),
        F.try_divide("tdaccint", 1 - first_period),
    )
    yield_gap = 100 * F.abs(
        F.try_divide(payment * annuity + principal_pv - price, price * years)
    )
    has_valid_price = F.coalesce((price > 0) & (price < np.inf), F.lit(False))
    is_valid = (
        has_valid_price
        & payment.isNotNull()
        & (F.coalesce(yield_gap, F.lit(0)) <= _MAX_YIELD_GAP)
    )
    return (
        treasuries.withColumn(
            "price", F.expr("if(tdnomprc > 0, tdnomprc, tdprc + tdaccint)")
        )
        .where(F.col("tdmat") > F.col("caldt"))
        .withColumn(
            "payment",
            F.median(F.when(has_valid_price, implied_payment)).over(
                Window.partitionBy("kycrspid")
            ),
        )
        .select(
            "caldt",
            "tdmat",
            "price",
            F.greatest(payment, F.lit(0.0)).alias("payment"),
            is_valid.alias("sound"),
        )
    )


def _bootstrap_day(portfolios: pd.DataFrame) -> pd.DataFrame:
    """Bootstrap one date's curve from portfolios with valid quotes and evaluate it at every quoted maturity."""
    knots, log_discounts = _bootstrap(
        portfolios[portfolios["issues"] > 0].sort_values("years")
    )
    years = portfolios["years"].to_numpy()
    log_discount = np.interp(years, knots, log_discounts, right=np.nan)
    forward = np.append(-np.diff(log_discounts) / np.diff(knots), np.nan)[
        np.searchsorted(knots, years) - 1
    ]
    issue_counts = portfolios["issues"].where(np.isin(years, knots), 0)
    return portfolios[["caldt", "tdmat", "years"]].assign(
        issues=issue_counts,
        discount_factor=np.exp(log_discount),
        zero_rate=200 * np.expm1(-log_discount / years / 2),
        forward_rate=200 * np.expm1(forward / 2),
        rejected=portfolios["quotes"] - issue_counts,
    )


def _bootstrap(portfolios: pd.DataFrame) -> tuple[list[float], list[float]]:
    """Return knots and log discount factors, solving in turn for the forward rate that reprices each portfolio."""
    knots, log_discounts = [0.0], [0.0]
    for bond in portfolios.itertuples():
        times = bond.years - 0.5 * np.arange(np.ceil(2 * bond.years))
        cash_flows = np.full(len(times), bond.payment)
        cash_flows[0] += PAR
        within_curve = times <= knots[-1]
        residual_pv = bond.price - cash_flows[within_curve] @ np.exp(
            np.interp(times[within_curve], knots, log_discounts)
        )
        if not 0 < residual_pv < np.inf:
            continue
        forward = _solve_flat_rate(
            cash_flows[~within_curve],
            times[~within_curve] - knots[-1],
            residual_pv / np.exp(log_discounts[-1]),
        )
        log_discounts.append(log_discounts[-1] - forward * (bond.years - knots[-1]))
        knots.append(bond.years)
    return knots, log_discounts


def _solve_flat_rate(
    cash_flows: np.ndarray, times: np.ndarray, target_pv: float
) -> float:
    """Solve for the continuously compounded rate that discounts ``cash_flows`` to ``target_pv``.

    The log of the present value is convex in the rate, so Newton's method converges from any initial guess.
    """
    rate = 0.0
    for _ in range(_NEWTON_STEPS):
        discounted_flows = cash_flows * np.exp(-rate * times)
        pv = discounted_flows.sum()
        step = np.log(pv / target_pv) * pv / (discounted_flows @ times)
        rate += step
        if abs(step) < 1e-12:
            break
    return rate
