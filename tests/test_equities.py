"""Test point-in-time logic for stocks and financial statements on cases small enough to check by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import day, create_df, collect_sorted_rows
from tickloom.equities import lineage, portfolios, returns, universe
from tickloom.fundamentals import statements
from tickloom.quality import audits, coverage

DAYS_SCHEMA = "permno bigint, date date, ret double, prc double, shrout double"
DELISTINGS_SCHEMA = "permno bigint, dlstdt date, dlret double"
MEMBERSHIP_SCHEMA = "permno bigint, start date, ending date"


def march_date(day_of_month):
    return date(2022, 3, day_of_month)


def test_membership_intervals_are_inclusive_and_overlaps_count_once(spark):
    daily_df = create_df(
        spark, "permno bigint, date date", [(1, march_date(n)) for n in range(1, 13)]
    )
    intervals = [
        (march_date(2), march_date(6)),
        (march_date(3), march_date(4)),
        (march_date(9), march_date(8)),
        (march_date(11), None),
    ]
    membership_df = create_df(
        spark, MEMBERSHIP_SCHEMA, [(1, *interval) for interval in intervals]
    )
    members = collect_sorted_rows(
        universe.with_membership(daily_df, membership_df).filter("is_member")
    )
    assert [row[1].day for row in members] == [2, 3, 4, 5, 6, 11, 12]
    assert collect_sorted_rows(universe.compute_yearly_turnover(membership_df)) == [
        (2022, 2, 1)
    ]


def test_delisting_return_compounds_with_daily_return_or_adds_row(spark):
    daily_df = create_df(
        spark,
        DAYS_SCHEMA,
        [(1, march_date(1), 0.1, 5.0, 2.0), (2, march_date(1), None, -5.0, 2.0)],
    )
    delistings_df = create_df(
        spark,
        DELISTINGS_SCHEMA,
        [(1, march_date(1), -0.5), (2, march_date(2), -1.0), (3, march_date(2), None)],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            returns.compute_monthly_returns(daily_df, delistings_df)
        )
    ] == [
        (1, pytest.approx(0.55), 10_000.0),
        (1, 0.0, 10_000.0),
        (0, None, None),
    ]


def test_cumulative_growth_stays_zero_after_total_loss(spark):
    daily_df = create_df(
        spark,
        DAYS_SCHEMA,
        [
            (1, march_date(n), ret, 1.0, 1.0)
            for n, ret in enumerate([-0.5, 3.0, None, -1.5, 9.0], 1)
        ],
    )
    levels = [
        row[2:]
        for row in collect_sorted_rows(returns.compute_cumulative_returns(daily_df))
    ]
    assert levels == [
        (0.5, 1.0, 0.5),
        (2.0, 2.0, 1.0),
        (2.0, 2.0, 1.0),
        (0.0, 2.0, 0.0),
        (0.0, 2.0, 0.0),
    ]


def test_index_weights_use_lagged_market_cap(spark):
    previous_rows = [
        (1, march_date(1), None, 1.0, 1.0),
        (2, march_date(1), None, -3.0, 1.0),
    ]
    current_rows = [
        (1, march_date(2), 1.0, 99.0, 1.0),
        (2, march_date(2), 0.0, 3.0, 1.0),
        (3, march_date(2), 0.5, 9.0, 9.0),
    ]
    membership_df = create_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(permno, march_date(2), None) for permno in (1, 2, 3)],
    )
    assert collect_sorted_rows(
        portfolios.compute_index_growth(
            create_df(spark, DAYS_SCHEMA, previous_rows + current_rows), membership_df
        )
    ) == [(march_date(2), 3, 2, 1.5, 1.25)]


def test_survivor_universe_excludes_losses_of_delisted_members(spark):
    daily_df = create_df(spark, DAYS_SCHEMA, [(1, march_date(1), 0.5, 1.0, 1.0)])
    delistings_df = create_df(spark, DELISTINGS_SCHEMA, [(2, march_date(1), -1.0)])
    membership_df = create_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(1, march_date(1), None), (2, march_date(1), march_date(1))],
    )
    assert collect_sorted_rows(
        portfolios.compute_survivorship_bias(daily_df, delistings_df, membership_df)
    ) == [
        (2022, "historical", 2, 1, 0.75),
        (2022, "survivors", 1, 1, 1.5),
    ]


def test_momentum_skips_last_month_and_ranks_securities_without_forward_returns(spark):
    rows = [
        (permno, date(2021, month, 1), 1 + permno / 100)
        for permno in range(10)
        for month in range(1, 12)
    ]
    rows += [(permno, date(2021, 12, 1), 10.0 - permno) for permno in range(10)]
    rows += [(permno, date(2022, 1, 1), float(permno)) for permno in (0, 1, 9)]
    portfolios_df = portfolios.build_momentum_portfolios(
        create_df(spark, "permno bigint, month date, growth double", rows)
    )
    assert collect_sorted_rows(portfolios_df) == [
        (date(2022, 1, 1), 1, 2, 2, 0.5),
        (date(2022, 1, 1), 5, 2, 1, 9.0),
    ]


def test_families_link_transitively_on_complete_issuer_codes_only(spark):
    cusips = [
        (5, "AAAAAA10"),
        (3, "AAAAAA20"),
        (3, "BBBBBB10"),
        (9, "BBBBBB"),
        (1, "aaaaaa10"),
    ]
    cusips += [(6, "CCC CC10"), (7, "CCC CC10"), (6, "DDD"), (7, "DDD"), (8, None)]
    result = collect_sorted_rows(
        lineage.families(create_df(spark, "permno bigint, ncusip string", cusips))
    )
    assert result == [
        (1, 1, 1),
        (3, 3, 3),
        (5, 3, 3),
        (6, 6, 1),
        (7, 7, 1),
        (8, 8, 1),
        (9, 3, 3),
    ]


def test_gaps_count_only_trading_days(spark):
    observations = [(1, 1), (1, 1), (1, 9), (2, 2), (2, 7), (None, 5)]
    df = create_df(
        spark,
        "permno bigint, date date",
        [(permno, march_date(n)) for permno, n in observations],
    )
    assert collect_sorted_rows(coverage.find_gaps(df, "permno", "date")) == [
        (1, march_date(1), march_date(9), 2)
    ]


def test_splits_between_trading_days_reconcile_with_next_factor_change(spark):
    factors = [(1, 12.0), (4, 2.0), (5, 0.0), (6, 1.0), (7, 1.0)]
    daily_df = create_df(
        spark,
        "permno bigint, date date, cfacshr double",
        [(1, march_date(n), value) for n, value in factors],
    )
    events = [
        (1, march_date(n), factor)
        for n, factor in [(1, 5.0), (2, 1.0), (4, 2.0), (7, -0.5), (8, 1.0)]
    ]
    mismatches_df = audits.find_split_mismatches(
        daily_df, create_df(spark, "permno bigint, date date, facshr double", events)
    )
    assert collect_sorted_rows(mismatches_df) == [
        (1, march_date(6), march_date(4), 2.0, 1.0, 0),
        (1, march_date(7), march_date(6), 1.0, 0.5, 1),
    ]


def test_trailing_twelve_months_excludes_quarters_outside_window(spark):
    period_ends = [
        "2020-12-31",
        "2021-03-31",
        "2021-06-30",
        "2021-09-30",
        "2021-12-15",
        "2021-12-31",
        "2022-09-30",
    ]
    key_schema = "gvkey string, datadate date, indfmt string"
    quarterly_df = create_df(
        spark,
        f"{key_schema}, saleq double, niq double",
        [("1", day(end), "FS", 1.0, None) for end in period_ends],
    )
    annual_df = create_df(spark, f"{key_schema}, sale double, ni double", [])
    ttm_rows = [
        row[3:6]
        for row in collect_sorted_rows(
            statements.compute_trailing_twelve_months(quarterly_df, annual_df)
        )
    ]
    assert ttm_rows[2:] == [
        (3, None, None),
        (4, 4.0, None),
        (4, 4.0, None),
        (5, None, None),
        (3, None, None),
    ]
