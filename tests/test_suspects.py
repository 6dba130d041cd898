"""Test vendor error detection using synthetic prices with injected errors."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from tests.support import (
    day,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_feeds,
)
from tickloom.quality import suspects
from tickloom.quality.queries import suspect_prices

START = day("2022-01-01")
DAYS_SCHEMA = "permno bigint, date date, prc double, vol double, cfacshr double, low double, high double"
EVENTS_SCHEMA = "permno bigint, date date, divamt double, facshr double"
TRADES_SCHEMA = "cusip_id string, trd_exctn_dt date, trd_exctn_tm string, entrd_vol_qt double, rptd_pr double, trc_st string"


def collect_flagged(scores_df):
    ranked_rows = sorted(
        suspects.rank_outliers(scores_df).collect(), key=lambda row: row.rank
    )
    assert [row.rank for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    return [
        (row.instrument, (row.date - START).days, row.reason) for row in ranked_rows
    ]


def test_flags_price_errors_but_not_crashes_splits_or_volatile_stocks(spark):
    rng = np.random.default_rng(9)
    stable_prices, volatile_prices = (
        50 * np.exp(np.cumsum(rng.normal(0, stddev, 200))) for stddev in (0.01, 0.15)
    )
    split_factors = np.where(np.arange(200) < 120, 2.0, 1.0)
    stable_prices *= split_factors
    stable_prices[90:] *= 0.5
    stable_prices[[20, 40, 60, 150, 170]] *= [10, 0, 1.3, -1, 0.7]
    volatile_prices[60] *= 1.3
    rows = [
        (
            1,
            START + timedelta(n),
            None if n == 21 else stable_prices[n],
            1.0,
            split_factors[n],
            None,
            None,
        )
        for n in range(200)
    ]
    rows += [
        (
            2,
            START + timedelta(n),
            volatile_prices[n],
            None,
            1.0,
            volatile_prices[n],
            1.1 * volatile_prices[n],
        )
        for n in range(200)
    ]
    rows += [(3, START, 10.05, None, 1.0, 9.9, 10.0)]
    special_dividend_df = create_df(
        spark, EVENTS_SCHEMA, [(1, START + timedelta(170), 8.0, 0.0)]
    )
    assert collect_flagged(
        suspects.score_stock_closes(
            create_df(spark, DAYS_SCHEMA, rows), special_dividend_df
        )
    ) == [
        ("1", 40, "not_positive"),
        ("1", 20, "decimal_shift"),
        ("1", 60, "outlier"),
        ("3", 0, "outlier"),
    ]


def test_flags_decimal_shifts_on_consecutive_boundary_and_event_days(
    spark, small_feeds, tmp_path
):
    closes = 50 * np.exp(np.cumsum(np.random.default_rng(11).normal(0, 0.01, 120)))
    closes[80:] *= 0.3
    closes_with_last_day_split = closes * np.where(np.arange(120) == 119, 0.5, 1)
    error_indices = [0, 20, 40, 41, 60, 119]
    closes[error_indices] *= 10
    bars = [
        (
            permno,
            START + timedelta(n),
            close,
            0.99 * close,
            1.01 * close,
            None if n == 20 else 1.0,
        )
        for permno, history in ((1, closes), (2, closes_with_last_day_split))
        for n, close in enumerate(history)
    ]
    events = [
        ("DIST", 1, START + timedelta(60), 0.01, 0.0),
        ("DIST", 2, START + timedelta(119), 0.0, 1.0),
    ]
    feeds = write_feeds(
        tmp_path,
        small_feeds,
        stock_days=("permno date prc low high cfacshr", *bars),
        stock_events=("event permno date divamt facshr", *events),
    )
    flagged_df = suspect_prices(spark, feeds).select("instrument", "date", "reason")
    assert collect_sorted_rows(flagged_df) == [
        ("1", START + timedelta(n), "decimal_shift") for n in error_indices
    ]


def test_stock_scoring_bounds_partition_size_and_sorts_twice(spark, monkeypatch):
    monkeypatch.setattr(suspects, "ROWS_PER_TASK", 500)
    rows = [
        (permno, START + timedelta(n), 10.0, 1.0, 1.0, 9.0, 11.0)
        for permno in range(2000)
        for n in range(5)
    ]
    scores_df = suspects.score_stock_closes(
        create_df(spark, DAYS_SCHEMA, rows), create_df(spark, EVENTS_SCHEMA, [])
    )
    partition_counts_df = scores_df.groupBy(F.spark_partition_id()).agg(
        F.count("expected_price")
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == len(rows)
    assert max(partition_sizes) < 2 * 500
    assert get_physical_plan(scores_df).count("- Sort ") == 2


def test_bond_trades_are_scored_per_bond_and_month(spark):
    prices = np.linspace(100, 60, 300) + np.random.default_rng(10).normal(0, 0.2, 300)
    prices[[30, 200]] *= [0.1, 1.35]
    rows = [
        ("BUSY", START + timedelta(n), "10:00:00", 1.0, price, "T")
        for n, price in enumerate(prices)
    ]
    rows += [
        ("BUSY", START, "11:00:00", 1.0, 5.0, "C"),
        ("ONCE", START, "11:00:00", 1.0, 20.0, "T"),
    ]
    rows += [
        ("THIN", START + timedelta(40 * n), "10:00:00", 1.0, p, "T")
        for n, p in enumerate([99, 98, 300, 100])
    ]
    rows += [
        ("SLOW", START + timedelta(200 * n), "10:00:00", 1.0, p, "T")
        for n, p in enumerate([99, 98, 97, 75])
    ]
    rows += [
        ("TWICE", START + timedelta(40 * n), "10:00:00", 1.0, p, "T")
        for n, p in enumerate([97, 970])
    ]
    assert sorted(
        collect_flagged(
            suspects.score_bond_trades(create_df(spark, TRADES_SCHEMA, rows))
        )
    ) == [
        ("BUSY", 30, "decimal_shift"),
        ("BUSY", 200, "outlier"),
        ("THIN", 80, "outlier"),
        ("TWICE", 40, "decimal_shift"),
    ]
