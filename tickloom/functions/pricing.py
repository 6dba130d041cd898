"""Numerical solvers for pricing equations with no closed-form inverse, vectorised over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

PAR = 100.0
YIELD_RANGE = (-10.0, 100.0)
VOLATILITY_RANGE = (0.01, 5.0)

# Implied volatility is ill-conditioned when an option price is this close to its lower bound.
MIN_TIME_VALUE = 0.001

_BISECTION_STEPS = 48
_CONVERGENCE_TOLERANCE = 1e-13

# Hart's rational approximation of the normal tail, as given by West (2005); highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal CDF with an absolute error of about 1e-15."""
    abs_x = np.minimum(np.abs(x), 40.0)
    ratio = np.polyval(_TAIL_NUMERATOR, abs_x) / np.polyval(_TAIL_DENOMINATOR, abs_x)
    tail = np.exp(-abs_x * abs_x / 2) * ratio
    return np.where(x > 0, 1 - tail, tail)


def bisect(
    func: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    low: float,
    high: float,
) -> np.ndarray:
    """Solve ``func(x) == target`` element-wise by bisection on ``[low, high]``. ``func`` must be increasing."""
    lower = np.full(len(target), low)
    step = high - low
    for _ in range(_BISECTION_STEPS):
        step /= 2
        lower = np.where(func(lower + step) < target, lower + step, lower)
    return lower + step / 2


def bracketed_newton(
    residual_and_slope: Callable[
        [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ],
    initial_guesses: np.ndarray,
    low: float,
    high: float,
) -> np.ndarray:
    """Find the root of an increasing function in ``[low, high]`` for each non-NaN initial guess.

    ``residual_and_slope`` receives the current estimates and indices of the unconverged elements. The solver falls
    back to bisection when a Newton step would leave the bracket or exceed half the size of the step before last.
    """
    roots = initial_guesses.copy()
    active = np.flatnonzero(~np.isnan(roots))
    lower, upper = np.full(len(active), low), np.full(len(active), high)
    prev_step = prev_prev_step = upper - lower
    while len(active):
        x = roots[active]
        residual, slope = residual_and_slope(x, active)
        lower, upper = np.where(residual < 0, x, lower), np.where(
            residual < 0, upper, x
        )
        x_newton = x - residual / slope
        use_newton = (
            (lower <= x_newton)
            & (x_newton <= upper)
            & (2 * np.abs(x_newton - x) <= prev_prev_step)
        )
        roots[active] = np.where(use_newton, x_newton, (lower + upper) / 2)
        step = np.abs(roots[active] - x)
        unconverged = step > _CONVERGENCE_TOLERANCE
        active, lower, upper, prev_step, prev_prev_step = (
            values[unconverged] for values in (active, lower, upper, step, prev_step)
        )
    return roots


@F.pandas_udf(DoubleType())
def bond_yield(
    clean_price: pd.Series, coupon: pd.Series, years: pd.Series
) -> pd.Series:
    """Solve for a semi-annual coupon bond's yield in percent; return null if no solution is in ``YIELD_RANGE``."""
    payment = coupon.to_numpy() / 2
    periods = 2 * years.to_numpy()
    num_payments = np.ceil(periods)
    first_period = periods - num_payments + 1
    dirty_price = clean_price.to_numpy() + (1 - first_period) * payment

    def present_value(yield_pct: np.ndarray | float) -> np.ndarray:
        rate = np.log1p(yield_pct / 200)
        annuity = np.where(
            rate == 0, num_payments, np.expm1(-rate * num_payments) / np.expm1(-rate)
        )
        return np.where(
            payment > 0, payment * np.exp(-rate * first_period) * annuity, 0
        ) + PAR * np.exp(-rate * periods)

    low, high = YIELD_RANGE
    with np.errstate(all="ignore"):
        solvable = (present_value(high) <= dirty_price) & (
            dirty_price <= present_value(low)
        )
        yields = bisect(
            lambda yield_pct: -present_value(yield_pct), -dirty_price, low, high
        )
    return pd.Series(yields).where(solvable)


@F.pandas_udf(DoubleType())
def implied_volatility(
    price: pd.Series,
    forward: pd.Series,
    strike: pd.Series,
    years: pd.Series,
    is_call: pd.Series,
) -> pd.Series:
    """Solve for implied volatility under the undiscounted Black formula; return null if there is no solution."""
    target = price.to_numpy()
    forwards = forward.to_numpy()
    strikes = strike.to_numpy()
    signs = np.where(is_call, 1.0, -1.0)
    low, high = VOLATILITY_RANGE
    with np.errstate(all="ignore"):
        log_moneyness = np.log(forwards / strikes)
        sqrt_time = np.sqrt(years.to_numpy())

        def value_and_vega(
            volatility: np.ndarray | float, rows: np.ndarray | slice
        ) -> tuple[np.ndarray, np.ndarray]:
            sign = signs[rows]
            total_vol = volatility * sqrt_time[rows]
            d1 = log_moneyness[rows] / total_vol + total_vol / 2
            value = forwards[rows] * normal_cdf(sign * d1) - strikes[rows] * normal_cdf(
                sign * (d1 - total_vol)
            )
            return sign * value, forwards[rows] * sqrt_time[rows] * np.exp(
                -d1 * d1 / 2
            ) / np.sqrt(2 * np.pi)

        def residual_and_vega(
            volatility: np.ndarray, rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            value, vega = value_and_vega(volatility, rows)
            return value - target[rows], vega

        min_price, max_price = (
            value_and_vega(bound, slice(None))[0] for bound in VOLATILITY_RANGE
        )
        solvable = (min_price + MIN_TIME_VALUE < target) & (target < max_price)
        # Start at the price curve's inflection point, where Newton steps never overshoot (Manaster and Koehler, 1982).
        inflection = np.clip(np.sqrt(2 * np.abs(log_moneyness)) / sqrt_time, low, high)
        return pd.Series(
            bracketed_newton(
                residual_and_vega, np.where(solvable, inflection, np.nan), low, high
            )
        )
