"""Tests for bond trades, yield curves and option chains, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import day, create_df, collect_sorted_rows, get_partition_sizes
from tickloom.bonds import curves, tape
from tickloom.options import activity, volatility
from tickloom.streaming.jobs import TRADE_FEED_SCHEMA

TODAY = day("2022-03-07")
TREASURIES_SCHEMA = "caldt date, tdmat date, tdyld double"
CONTRACT_SCHEMA = (
    "secid bigint, date date, exdate date, cp_flag string, strike_price double"
)


def days_from_today(days):
    return TODAY + timedelta(days)


def test_cancellation_removes_only_matching_side_until_reported_again(spark):
    history = [
        (99.0, "B", "T"),
        (99.0, "S", "T"),
        (99.0, "B", "C"),
        (98.0, "B", "R"),
        (98.0, "B", "T"),
    ]
    history += [(97.0, "B", "C"), (0.0, "B", "T")]
    rows = [
        (seq, 0, "BOND", TODAY, None, 5.0, price, None, side, None, status)
        for seq, (price, side, status) in enumerate(history)
    ]
    reports_df = create_df(spark, TRADE_FEED_SCHEMA, rows + rows)
    assert [
        row[4:6] for row in collect_sorted_rows(tape.get_clean_trades(reports_df))
    ] == [(98.0, "B"), (99.0, "S")]
    collisions = collect_sorted_rows(tape.find_key_collisions(reports_df))
    assert [row[4:] for row in collisions] == [
        (98.0, 2, 2, "B", "T"),
        (99.0, 3, 3, "B", "C"),
    ]


def test_benchmark_uses_nearest_maturity_on_latest_curve_and_prefers_earlier_on_tie(
    spark,
):
    points = [
        (TODAY, days_from_today(100), 1.0),
        (TODAY, days_from_today(110), 2.0),
        (TODAY, days_from_today(110), 4.0),
        (days_from_today(5), days_from_today(99), 9.0),
    ]
    day_offsets = [(-1, 100), (0, None), (0, -50), (4, 105), (4, 106), (400, 105)]
    bonds_df = create_df(
        spark,
        "traded date, maturity date",
        [
            (days_from_today(trade_day), maturity_day and days_from_today(maturity_day))
            for trade_day, maturity_day in day_offsets
        ],
    )
    result_df = curves.with_nearest_yield(
        bonds_df, create_df(spark, TREASURIES_SCHEMA, points), "traded"
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        None,
        None,
        1.0,
        1.0,
        3.0,
        9.0,
    ]


def test_curve_uses_linear_interpolation_and_flat_extrapolation(spark):
    points_df = create_df(
        spark,
        TREASURIES_SCHEMA,
        [
            (TODAY, days_from_today(1461), 2.0),
            (TODAY, days_from_today(2922), 4.0),
            (TODAY, TODAY, 9.0),
        ],
    )
    rates = [
        row[1:]
        for row in collect_sorted_rows(
            curves.interpolate_constant_maturities(points_df, [1, 4, 5, 30])
        )
    ]
    assert rates == [
        (1.0, 2.0, True),
        (4.0, 2.0, False),
        (5.0, 2.5, False),
        (30.0, 4.0, True),
    ]


def test_curve_fit_drops_infinite_yield_and_uses_remaining_quotes(spark):
    quotes = [(TODAY, days_from_today(400 * i), 3.0) for i in range(1, 7)] + [
        (TODAY, days_from_today(400), float("inf"))
    ]
    (curve,) = curves.fit_nelson_siegel_curves(
        create_df(spark, TREASURIES_SCHEMA, quotes)
    ).collect()
    assert (curve.issues, curve.rmse) == (6, pytest.approx(0, abs=1e-9))


def test_bid_is_checked_against_all_deeper_in_the_money_strikes(spark):
    calls = [("C", 10.0, 4.0, 5.0), ("C", 20.0, 5.0, 9.0), ("C", 2000.0, 7.0, 6.0)]
    puts = [("P", 10.0, 3.0, 4.0), ("P", 20.0, 1.0, 2.0), ("p", 30.0, 0.0, 0.1)]
    rows = [(1, TODAY, days_from_today(9), *quote) for quote in calls + puts]
    violations_df = activity.find_quote_violations(
        create_df(spark, f"{CONTRACT_SCHEMA}, best_bid double, best_offer double", rows)
    )
    assert [row[3:] for row in collect_sorted_rows(violations_df)] == [
        ("C", 2000.0, "crossed", 7.0, 6.0),
        ("C", 2000.0, "strike_order", 7.0, 5.0),
        ("P", 10.0, "strike_order", 3.0, 2.0),
    ]


def test_constant_maturity_prefers_lower_strike_on_tie(spark):
    quotes = [
        (1, 20, 10.0, 0.6, 0.2),
        (1, 20, 20.0, 0.4, 0.9),
        (1, 60, 10.0, 0.5, 0.6),
        (2, 45, 10.0, 0.5, 0.4),
    ]
    rows = [
        (secid, TODAY, days_from_today(days_to_expiry), "C", *rest)
        for secid, days_to_expiry, *rest in quotes
    ]
    result_df = volatility.interpolate_constant_maturity(
        create_df(
            spark, f"{CONTRACT_SCHEMA}, delta double, impl_volatility double", rows
        )
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (20, 60, pytest.approx(0.3)),
        (None, 45, 0.4),
    ]


def test_chain_with_dense_strikes_is_spread_across_partitions(spark, plain_shuffles):
    rows = [
        (1, TODAY, days_from_today(9), "C", 1 + i / 1e6, 2.0, 3.0 if i else 1.0)
        for i in range(4000)
    ]
    chain_df = create_df(
        spark, f"{CONTRACT_SCHEMA}, best_bid double, best_offer double", rows
    )
    violations_df = activity.find_quote_violations(chain_df)
    assert [row[5:] for row in collect_sorted_rows(violations_df)] == [
        ("crossed", 2.0, 1.0)
    ] + [("strike_order", 2.0, 1.0)] * 3999
    assert len(get_partition_sizes(violations_df)) > 3
    assert (
        max(
            count
            for _, count in chain_df.groupBy(volatility.strike_bucket(chain_df))
            .count()
            .collect()
        )
        < 600
    )
