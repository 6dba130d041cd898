"""Validate solved yields, implied volatilities and fitted curves by repricing with reference implementations."""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import product
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    load_current_pandas_df,
    day,
    create_df,
    collect_sorted_rows,
    to_pandas,
)
from tickloom.bonds import curves
from tickloom.bonds.queries import bootstrap_zero_curve, fit_treasury_curve
from tickloom.datasets import OPTION_QUOTES, TREASURY_DAYS
from tickloom.functions.pricing import (
    bond_yield,
    bracketed_newton,
    implied_volatility,
    normal_cdf,
)
from tickloom.options.queries import solve_implied_volatility
from tickloom.options.volatility import fit_smiles

TODAY = day("2022-01-03")


def cash_flows(coupon, years):
    times = np.arange(years, 0, -0.5)
    return times, coupon / 2 + 100 * (times == years)


def black_price(quote, volatility):
    def cdf(x):
        return math.erfc(-x / math.sqrt(2)) / 2

    sign = 1 if quote.cp_flag == "C" else -1
    total_vol = volatility * math.sqrt((quote.exdate - quote.date).days / 365)
    d1 = math.log(quote.forward / quote.strike_price) / total_vol + total_vol / 2
    return sign * (
        quote.forward * cdf(sign * d1)
        - quote.strike_price * cdf(sign * (d1 - total_vol))
    )


def nelson_siegel_basis(years, decay):
    x = years / decay
    return np.column_stack(
        [np.ones_like(x), (1 - np.exp(-x)) / x, (1 - np.exp(-x)) / x - np.exp(-x)]
    )


def test_normal_cdf_is_accurate_to_double_precision():
    points = np.linspace(-45, 45, 9001)
    np.testing.assert_allclose(
        normal_cdf(points), [math.erfc(-x / math.sqrt(2)) / 2 for x in points], 0, 1e-14
    )


def test_bond_yield_round_trips_through_price(spark):
    cases = [
        (y, c, t)
        for y in (-11.0, -9.0, 0.0, 4.5, 99.0, 101.0)
        for c in (0.0, 6.0)
        for t in (0.01, 2.0, 29.7)
    ]
    rows = []
    for yield_pct, coupon, years in cases:
        times, flows = cash_flows(coupon, years)
        clean_price = (
            flows @ (1 + yield_pct / 200) ** (-2 * times)
            - (1 - 2 * times[-1]) * coupon / 2
        )
        rows.append((yield_pct, clean_price, coupon, years))
    bonds_df = create_df(
        spark, "wanted double, price double, coupon double, years double", rows
    )
    for expected, actual in bonds_df.select(
        "wanted", bond_yield("price", "coupon", "years")
    ).collect():
        assert actual == (
            pytest.approx(expected, abs=1e-9) if -10 <= expected <= 100 else None
        )


@pytest.mark.parametrize(
    ("slope_error", "most_calls"), [(1.0, 12), (1e-3, 100), (-1.0, 100), (np.nan, 100)]
)
def test_bracketed_newton_converges_quickly_and_tolerates_bad_derivatives(
    slope_error, most_calls
):
    cubes = np.array([0.2, 8.0, 1.0, 124.0])
    calls = []

    def residual_and_derivative(points, indices):
        calls.append(indices)
        return points**3 - cubes[indices], 3 * points**2 * slope_error

    roots = bracketed_newton(
        residual_and_derivative, np.array([1.0, 1.0, np.nan, 5.0]), 0.01, 5.0
    )
    np.testing.assert_allclose(
        roots, np.cbrt([0.2, 8.0, np.nan, 124.0]), atol=1e-11, rtol=0
    )
    assert len(calls) <= most_calls


def test_implied_volatility_round_trips_over_full_range():
    cases = []
    for flag, strike, days, volatility in product(
        "CP", (5, 80, 100, 130, 900), (1, 30, 1500), (0.011, 0.3, 2, 4.9)
    ):
        expiry = TODAY + timedelta(days)
        quote = SimpleNamespace(
            cp_flag=flag, forward=100, strike_price=strike, date=TODAY, exdate=expiry
        )
        price = black_price(quote, volatility)
        expected = volatility if price > black_price(quote, 0.01) + 0.001 else np.nan
        cases.append((expected, price, 100.0, float(strike), days / 365, flag == "C"))
    expected, *args = map(pd.Series, zip(*cases))
    np.testing.assert_allclose(implied_volatility.func(*args), expected, rtol=1e-8)


def test_implied_volatilities_reproduce_mid_prices(spark, rough_feeds):
    quotes = load_current_pandas_df(rough_feeds, OPTION_QUOTES)
    quotes = quotes.query(
        "cp_flag in ['C', 'P'] and exdate > date and strike_price > 0 and 0 < best_bid <= best_offer"
    )
    quotes = quotes.assign(mid=(quotes.best_bid + quotes.best_offer) / 2)
    expiry_key = ["secid", "date", "exdate"]
    pairs = (
        quotes.pivot(
            index=[*expiry_key, "strike_price"], columns="cp_flag", values="mid"
        )
        .dropna()
        .reset_index()
    )
    pairs = pairs.assign(
        gap=(pairs.C - pairs.P).abs().round(6),
        parity=pairs.strike_price + pairs.C - pairs.P,
    )
    forwards = (
        pairs.sort_values(["gap", "strike_price"])
        .drop_duplicates(expiry_key)
        .query("parity > 0")
    )
    expected = quotes[quotes.impl_volatility.isna()].merge(
        forwards[[*expiry_key, "parity"]]
    )

    result = to_pandas(solve_implied_volatility(spark, rough_feeds))
    joined = expected.merge(result, on=list(OPTION_QUOTES.key))
    assert len(joined) == len(expected) == len(result)
    assert 0 < joined.volatility.count() < len(joined)
    np.testing.assert_allclose(joined.forward, joined.parity)
    for quote in joined.itertuples():
        if black_price(quote, 0.01) + 0.001 < quote.mid < black_price(quote, 5):
            assert black_price(quote, quote.volatility) == pytest.approx(
                quote.mid, abs=1e-9
            )
        else:
            assert math.isnan(quote.volatility)


@pytest.mark.parametrize("strike_step", [1, 300], ids=["one block", "several blocks"])
def test_fit_smiles_recovers_coefficients_from_closely_spaced_deltas(
    spark, strike_step
):
    rows = [
        (
            1,
            TODAY,
            TODAY + timedelta(30),
            "C",
            n * strike_step,
            delta,
            np.polyval([0.3, 0.1, 0.2], delta - 0.5),
        )
        for n, delta in enumerate([0.9400, 0.9401, 0.9403, 0.9407], 1)
    ]
    schema = """secid bigint, date date, exdate date, cp_flag string, strike_price double, delta double,
        impl_volatility double"""
    assert fit_smiles(create_df(spark, schema, rows)).first()[3:] == pytest.approx(
        (4, 0.2, 0.1, 0.3), rel=1e-6
    )
    assert fit_smiles(
        create_df(spark, schema, [*rows[:3], (*rows[3][:5], *rows[0][5:])])
    ).isEmpty()


def test_treasury_curve_fit_is_no_worse_than_grid_search(spark, rough_feeds):
    quotes = (
        load_current_pandas_df(rough_feeds, TREASURY_DAYS)
        .dropna(subset="tdyld")
        .query("tdmat > caldt")
    )
    quotes_by_date = {
        date: group
        for date, group in quotes.groupby("caldt")
        if group.tdmat.nunique() >= 5
    }
    result = to_pandas(fit_treasury_curve(spark, rough_feeds))
    assert sorted(result.caldt) == sorted(quotes_by_date)
    for fit in result.itertuples():
        group = quotes_by_date[fit.caldt]
        years, yields = (
            group.tdmat - group.caldt
        ).dt.days.to_numpy() / 365.25, group.tdyld.to_numpy()
        fitted = nelson_siegel_basis(years, fit.decay) @ (
            fit.level,
            fit.slope,
            fit.curvature,
        )
        design_matrices = [
            nelson_siegel_basis(years, decay) for decay in np.geomspace(0.5, 10, 200)
        ]
        min_mse = min(
            np.mean((design @ np.linalg.lstsq(design, yields)[0] - yields) ** 2)
            for design in design_matrices
        )
        assert fit.issues == len(group)
        assert 0.5 <= fit.decay <= 10
        assert fit.rmse == pytest.approx(
            np.sqrt(np.mean((fitted - yields) ** 2)), abs=1e-9
        )
        assert fit.rmse <= np.sqrt(min_mse) + 1e-5


def test_bootstrap_recovers_known_zero_curve(spark):
    terms = np.array([45, 200, 700, 1900, 3650, 10900])
    knots = np.r_[0, terms / 365.25]
    forwards = np.array([0.01, -0.002, 0.02, 0.035, 0.03, 0.05])
    log_discounts = np.r_[0, -np.cumsum(forwards * np.diff(knots))]
    rows = [
        (TODAY, TODAY, None, None, 0.0, 100.0),
        (TODAY, TODAY + timedelta(9), None, None, None, None),
    ]
    for term, coupon in [*zip(terms, (0, 1.5, 3, 0, 4.25, 5)), (terms[4], 1.0)]:
        times, flows = cash_flows(coupon, term / 365.25)
        price = flows @ np.exp(np.interp(times, knots, log_discounts))
        rows.append(
            (
                TODAY,
                TODAY + timedelta(int(term)),
                None,
                None,
                (1 - 2 * times[-1]) * coupon / 2,
                price,
            )
        )
    rows += [
        (TODAY, TODAY + timedelta(term), None, None, 0.0, math.inf)
        for term in (200, 12000)
    ]
    schema = "kycrspid int, caldt date, tdmat date, tdyld double, tdprc double, tdaccint double, tdnomprc double"
    quotes_df = create_df(
        spark, schema, [(issue_id, *row) for issue_id, row in enumerate(rows)]
    )
    unpriced, *priced, out_of_range = collect_sorted_rows(
        curves.bootstrap_zero_curves(quotes_df)
    )
    short_rate = 200 * np.expm1(forwards[0] / 2)
    assert unpriced[3:] == pytest.approx(
        (0, np.exp(-forwards[0] * 9 / 365.25), short_rate, short_rate, 1)
    )
    assert out_of_range[3:] == (0, None, None, None, 1)
    _, _, years, issue_counts, discounts, zero_rates, forward_rates, rejected_counts = (
        zip(*priced)
    )
    assert issue_counts == (1, 1, 1, 1, 2, 1)
    assert rejected_counts == (0, 1, 0, 0, 0, 0)
    np.testing.assert_allclose(discounts, np.exp(log_discounts[1:]))
    np.testing.assert_allclose(
        (1 + np.array(zero_rates) / 200) ** (-2 * np.array(years)), discounts
    )
    np.testing.assert_allclose(forward_rates, 200 * np.expm1(forwards / 2))


def test_zero_curve_includes_all_valid_quotes(spark, medium_feeds):
    quotes = load_current_pandas_df(medium_feeds, TREASURY_DAYS).query("tdmat > caldt")
    curve = to_pandas(bootstrap_zero_curve(spark, medium_feeds)).set_index(
        ["caldt", "tdmat"]
    )
    assert curve.issues.to_dict() == quotes.groupby(["caldt", "tdmat"]).size().to_dict()


def test_corrupt_quotes_do_not_distort_zero_curve_or_displace_valid_quotes(
    spark, rough_feeds, medium_feeds
):
    unmatured_quotes = load_current_pandas_df(rough_feeds, TREASURY_DAYS).query(
        "tdmat > caldt"
    )
    quotes = unmatured_quotes.query("tdyld > 0")
    valid_quotes = quotes.merge(load_current_pandas_df(medium_feeds, TREASURY_DAYS))
    curve = to_pandas(bootstrap_zero_curve(spark, rough_feeds)).set_index(
        ["caldt", "tdmat"]
    )
    assert curve.rejected.any()
    assert (curve.issues + curve.rejected).to_dict() == unmatured_quotes.groupby(
        ["caldt", "tdmat"]
    ).size().to_dict()
    zero_rates = curve.query("issues > 0").zero_rate
    abs_diffs = (zero_rates - quotes.groupby(["caldt", "tdmat"]).tdyld.mean()).abs()
    assert set(zip(valid_quotes.caldt, valid_quotes.tdmat)) <= set(zero_rates.index)
    assert abs_diffs.median() < 0.05
    assert abs_diffs.max() < 1
