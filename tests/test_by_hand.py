"""Tests for catalog queries against hand-calculated results on a small synthetic market dataset."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from tests.support import day, make_response_body, collect_sorted_rows, write_feeds
from tickloom.catalog import all_queries

MON, TUE, WED, THU = (
    day(f"2022-03-{day_of_month:02}") for day_of_month in (7, 8, 9, 10)
)
JAN, FEB, MAR, APR = (day(f"2022-0{month}-01") for month in (1, 2, 3, 4))
FY20 = day("2020-12-31")
FY21 = day("2021-12-31")
JOINED = day("2015-01-01")
NINE, TEN, ELEVEN = (datetime(2022, 3, 7, hour) for hour in (9, 10, 11))
EXPIRY = day("2022-04-08")

# Security 1 has a 2-for-1 split and a corrected close on Tuesday; security 2 left the index at the end of 2021.
WEEK_FEEDS = {
    "stock_days": (
        "batch permno date ret retx prc vol shrout cfacshr ticker exchange open high low",
        (0, 1, MON, 0.03, 0.01, 100.0, 10.0, 5.0, 2.0, "A", "X", 99.0, 101.0, 98.0),
        (0, 1, TUE, 0.1, 0.1, 50.0, 30.0, 10.0, 1.0, "A", "X", 52.0, 56.0, 51.0),
        (1, 1, TUE, 0.1, 0.1, 55.0, 30.0, 10.0, 1.0, "A", "X", 52.0, 56.0, 51.0),
        (
            0,
            2,
            MON,
            -0.01,
            None,
            -20.0,
            math.nan,
            1.0,
            0.0,
            "B_old",
            "X",
            None,
            19.0,
            18.0,
        ),
    ),
    "stock_events": (
        "event permno date distcd divamt facshr",
        ("DIST", 1, MON, 1232.0, 2.0, 0.0),
        ("DIST", 1, TUE, 5523.0, 0.0, 1.0),
        ("DIST", 1, WED, 1232.0, 0.0, None),
    ),
    "stock_names": (
        "permno namedt ticker comnam siccd",
        (1, JOINED, "OLD", "Old", 2011.0),
        (1, TUE, "A", "New", 3571.0),
    ),
    "index_spells": (
        "permno start ending",
        (1, JOINED, None),
        (2, JOINED, FY21),
        (3, FY20, FY21),
    ),
    "fundamentals": (
        "freq gvkey datadate indfmt sale cogs ni ceq csho prcc_f",
        ("A", "001", FY20, "INDL", 0.0, 1.0, -4.0, 0.0, 2.0, 10.0),
        ("A", "001", FY21, "INDL", 50.0, 30.0, 5.0, 25.0, 10.0, 10.0),
        ("Q", None, FY21, "FS", None, None, None, None, None, None),
    ),
    "run_log": (
        "run_id dataset ticker status timestamp error_message",
        (1, "bars", "A", "failed", NINE, "timeout"),
        (2, "bars", "A", "success", TEN, None),
        (2, "bars", "B_old", "failed", TEN, "unknown"),
        (3, "macro", None, None, ELEVEN, None),
    ),
    "bond_issues": (
        "issue_id issuer_id cusip maturity coupon principal_amt",
        ("1", "ACME", "AAA", day("2022-09-20"), 6.0, 1000.0),
        ("2", "OTHER", "AAA", day("2030-01-01"), 9.0, 5.0),
    ),
    "bond_trades": (
        "cusip_id trd_exctn_dt entrd_vol_qt rptd_pr side trc_st",
        ("AAA", MON, 100.0, 98.0, "B", "T"),
        ("AAA", MON, 300.0, 102.0, "S", "T"),
        ("AAA", MON, 900.0, 50.0, "S", "C"),
        ("AAA", APR, 50.0, 100.0, "B", "T"),
    ),
    "option_quotes": (
        "secid date exdate cp_flag strike_price best_bid best_offer volume open_interest impl_volatility delta",
        (7, MON, EXPIRY, "C", 50.0, 2.0, 3.0, 10.0, 1.0, 0.2, 0.55),
        (7, MON, EXPIRY, "P", 50.0, 1.0, 2.0, 5.0, 3.0, 0.4, -0.45),
        (7, MON, EXPIRY, "C", 51.0, 2.0, 3.0, None, None, 0.9, 0.5),
        (7, THU, EXPIRY, "C", 50.0, 5.0, 6.0, None, None, None, None),
        (7, THU, EXPIRY, "P", 50.0, 0.0, 1.0, None, None, None, None),
    ),
    "series_catalog": ("series_code dataset", ("G", "macro.growth"), ("N", "fx.spot")),
    "series_pages": (
        "series_code kind body",
        ("G", "latest", make_response_body((JAN, 3.0), (FEB, 5.0), (MAR, 6.0))),
        (
            "G",
            "vintages",
            make_response_body((JAN, 1.0, FEB, MON), (JAN, 3.0, TUE), (FEB, 4.0, MAR)),
        ),
    ),
}

# The bond has 197 days to maturity on Monday and 172 on April 1, and pays a coupon of 3 in between.
MARCH_VALUE = 101 + 3 * (2 - 394 / 365.25)
APRIL_VALUE = 100 + 3 * (1 - 344 / 365.25)

WEEK_EXPECTED = {
    "failed_runs": [("A", "bars", "timeout"), ("B_old", "bars", "unknown")],
    "run_status_counts": [
        ("bars", "failed", 2, TEN, ELEVEN),
        ("bars", "success", 1, TEN, ELEVEN),
    ],
    "last_run_time": [("bars", TEN, TEN), ("macro", ELEVEN, None)],
    "retry_failed_tickers": [("B_old", MON, None, 19.0, 18.0, 20.0, None, TEN)],
    "validation_checklist": [(3, 1, 3, MON, TUE, 1, 1, 2, 1, 1, 0, ELEVEN)],
    "membership_summary": [(3, 1)],
    "statement_summary": [("A", "INDL", 2, 1), ("Q", "FS", 1, 0)],
    "corporate_action_counts": [(1, 3, 1, 1, MON, TUE)],
    "coverage_by_ticker": [
        ("A", 2, MON, TUE, 0, 0, 0, 0, 0),
        ("B_old", 1, MON, MON, 1, 0, 0, 0, 1),
    ],
    "coverage_by_entity": [
        ("bond_trades", "AAA", 4, MON, APR),
        ("option_quotes", "7", 5, MON, THU),
        ("stock_days", "1", 2, MON, TUE),
        ("stock_days", "2", 1, MON, MON),
    ],
    "correction_history": [(1, TUE, 1, "prc", 0, 50.0, 55.0)],
    "orphan_references": [
        ("index_spells", "3", 1),
        ("series_catalog", "N", 1),
        ("stock_days", "2", 1),
    ],
    "bar_inconsistencies": [(2, MON, "close_outside_range", 20.0, 19.0)],
    "decode_price": [
        (1, MON, 100.0, False, 500e3),
        (1, TUE, 55.0, False, 550e3),
        (2, MON, 20.0, True, 20e3),
    ],
    "split_adjust": [
        (1, MON, 50.0, 20.0, 10.0),
        (1, TUE, 55.0, 30.0, 10.0),
        (2, MON, None, None, 0.0),
    ],
    "dividend_return": [
        (1, MON, 0.03, 0.01, 0.02),
        (1, TUE, 0.1, 0.1, 0.0),
        (2, MON, -0.01, None, None),
    ],
    "historical_universe": [(1, MON, 0.03, 100.0, 10.0), (1, TUE, 0.1, 55.0, 30.0)],
    "current_constituents": [(1, JOINED, "A", "New", None, None, 3571.0)],
    "industry_returns": [
        (MON, -1, 1, 0.99, 20e3),
        (MON, 20, 1, 1.03, 500e3),
        (TUE, 35, 1, 1.1, 550e3),
    ],
    "latest_statements": [
        ("001", 1, FY21, "INDL", 50.0, 5.0, 2),
        ("001", 2, FY20, "INDL", 0.0, -4.0, 2),
    ],
    "fundamental_ratios": [
        ("001", FY20, "INDL", 20.0, -5.0, None, None, None, None),
        ("001", FY21, "INDL", 100.0, 20.0, 4.0, 0.2, 0.4, 0.1),
    ],
    "bond_daily_prices": [
        ("AAA", MON, 2, 400.0, 98.0, 102.0, 101.0, 98.0, 102.0),
        ("AAA", APR, 1, 50.0, 100.0, 100.0, 100.0, 100.0, None),
    ],
    "issuer_liquidity": [
        ("ACME", MAR, 1, 2, 400.0, 0.4),
        ("ACME", APR, 1, 1, 50.0, 0.05),
    ],
    "bond_monthly_returns": [
        ("AAA", MAR, MON, 101.0, MARCH_VALUE, None, None),
        ("AAA", APR, APR, 100.0, APRIL_VALUE, 3.0, (APRIL_VALUE + 3) / MARCH_VALUE),
    ],
    "option_daily_activity": [
        (7, MON, 3, 10.0, 5.0, 4.0, 0.5, 0.35),
        (7, THU, 2, 0.0, 0.0, 0.0, None, None),
    ],
    "option_straddle_returns": [(7, MON, EXPIRY, 50.0, THU, 1.5, 1.0)],
    "revision_summary": [("G", 2, 3, 1, 1.0, 2.0, 29.5)],
    "reconcile_series_tables": [
        ("G", FEB, "different", 5.0, 4.0),
        ("G", MAR, "latest_only", 6.0, None),
    ],
    "stale_series": [
        ("G", "macro.growth", MAR, 29.5, 0, 0, False),
        ("N", "fx.spot", None, None, None, None, True),
    ],
}

# For 60 days from January 1, the returns of two securities alternate by +/-1% and +/-3% around means of 0% and 2%.
DAYS = [JAN + timedelta(offset) for offset in range(60)]
RETURN_SIGNS = [(-1) ** offset for offset in range(60)]
QUARTER_FEEDS = {
    "stock_days": (
        "permno date ret prc shrout",
        *((1, date, 0.01 * sign, 1.0, 1.0) for date, sign in zip(DAYS, RETURN_SIGNS)),
        *(
            (2, date, 0.02 + 0.03 * sign, 1.0, 1.0)
            for date, sign in zip(DAYS, RETURN_SIGNS)
        ),
    ),
    "index_spells": ("permno start ending", (1, JOINED, None), (2, DAYS[30], DAYS[40])),
    # Each first difference is half the previous one.
    "series_pages": (
        "series_code kind body",
        (
            "H",
            "latest",
            make_response_body(*((DAYS[n], 1 - 0.5**n) for n in range(12))),
        ),
    ),
}

# February has 14 up days and 14 down days. Security 2 leaves the index during the month and is sold at month end.
FIRST = (1.01 * 0.99) ** 14
SECOND = (1.05 * 0.99) ** 14
BOTH = (FIRST + SECOND) / 2
SOLD = 2 * SECOND / (FIRST + SECOND)

QUARTER_EXPECTED = {
    "market_betas": [(1, 60, -0.005, 0.5, 0.0), (2, 60, 0.005, 1.5, 0.0)],
    "index_entry_study": [
        (offset, 1, 1.0 if offset % 2 else 1.02) for offset in range(-10, 11)
    ],
    "forecast_series": [("H", 12, DAYS[11], 1 - 0.5**11, 1 - 0.5**12)],
    "portfolio_backtest": [
        (FEB, 2, BOTH, 1.0, 0.999 * BOTH, 0.999 * BOTH),
        (
            MAR,
            1,
            0.99,
            SOLD,
            0.99 * (1 - SOLD / 1000),
            0.999 * BOTH * 0.99 * (1 - SOLD / 1000),
        ),
    ],
}
EXPECTED = WEEK_EXPECTED | QUARTER_EXPECTED


@pytest.fixture(scope="module")
def results(
    spark, small_feeds, tmp_path_factory
) -> Iterator[dict[str, Future[list[tuple]]]]:
    week_dir, quarter_dir = (
        write_feeds(tmp_path_factory.mktemp("market"), small_feeds, **feeds)
        for feeds in (WEEK_FEEDS, QUARTER_FEEDS)
    )
    source_dirs = dict.fromkeys(
        [*WEEK_EXPECTED, "missing_value_counts", "delivery_inventory"], week_dir
    )
    source_dirs |= dict.fromkeys([*QUARTER_EXPECTED, "rolling_volatility"], quarter_dir)

    def run_query(name: str) -> list[tuple]:
        return collect_sorted_rows(all_queries()[name](spark, source_dirs[name]))

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in source_dirs}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(results, name):
    expected_rows = [
        tuple(pytest.approx(v, abs=1e-8) if isinstance(v, float) else v for v in row)
        for row in EXPECTED[name]
    ]
    assert results[name].result() == expected_rows


def test_missing_value_counts_include_nan_and_count_corrected_rows_once(results):
    counts = {
        row[1]: row[2:]
        for row in results["missing_value_counts"].result()
        if row[0] == "stock_days"
    }
    assert (counts["prc"], counts["retx"], counts["vol"]) == ((3, 0), (3, 1), (3, 1))


def test_delivery_inventory_counts_all_raw_rows(results):
    inventory = {row[0]: row[1:] for row in results["delivery_inventory"].result()}
    assert (inventory["stock_days"], inventory["treasury_days"]) == (
        (4, 2, 1, 3),
        (0, 0, None, None),
    )


def test_rolling_volatility_requires_twenty_returns(results):
    nineteenth, twentieth = results["rolling_volatility"].result()[18:20]
    assert nineteenth == (1, DAYS[18], 19, None, None)
    assert twentieth == (
        1,
        DAYS[19],
        20,
        pytest.approx(0.01 * math.sqrt(20 / 19 * 252)),
        None,
    )
