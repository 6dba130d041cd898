"""Test that approximate aggregates match exact results within their documented error bounds."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import load_current_pandas_df, to_pandas
from tickloom.datasets import OPTION_QUOTES, STOCK_DAYS
from tickloom.equities.queries import approx_size_breakpoints
from tickloom.options.queries import approx_contract_counts
from tickloom.quality.queries import approx_column_profile


@pytest.fixture(scope="module", params=["rough_feeds", "large_feeds"])
def feeds(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def quotes(feeds):
    return (
        pq.read_table(f"{feeds}/option_quotes.parquet")
        .to_pandas(date_as_object=False)
        .dropna(subset="date")
    )


def assert_percentile(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_contract_counts(spark, feeds, quotes):
    valid_quotes = quotes.dropna(subset=list(OPTION_QUOTES.key))
    period_labels = [
        valid_quotes.date.dt.strftime(date_format)
        for date_format in ("%Y-%m", "%Y", "all")
    ]
    quotes_by_period = {
        period: group
        for labels in period_labels
        for period, group in valid_quotes.groupby(labels)
    }
    result = approx_contract_counts(spark, feeds).collect()
    assert sorted(row.period for row in result) == sorted(quotes_by_period)
    for row in result:
        group = quotes_by_period[row.period]
        contract_count = len(
            group.drop_duplicates(["secid", "exdate", "cp_flag", "strike_price"])
        )
        assert row.row_count == len(group)
        assert row.contracts == pytest.approx(contract_count, rel=0.05, abs=2)
        assert row.underlyings == pytest.approx(group.secid.nunique(), rel=0.05, abs=2)


def test_column_profile(spark, feeds, quotes):
    numeric_columns = ["strike_price", *OPTION_QUOTES.value_columns]
    quotes_by_year = quotes.groupby(quotes.date.dt.year)
    groups = {
        (year, column): group[column].dropna()
        for year, group in quotes_by_year
        for column in numeric_columns
    }
    result = approx_column_profile(spark, feeds).collect()
    assert sorted(row[:2] for row in result) == sorted(
        key for key, values in groups.items() if len(values)
    )
    for row in result:
        values = groups[row.year, row.column_name]
        assert (row.non_null, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_percentile(values, estimate, quantile, 0.002)


def test_size_breakpoints(spark, feeds):
    stock_days = load_current_pandas_df(feeds, STOCK_DAYS)
    market_caps = stock_days.prc.abs() * stock_days.shrout * 1000
    caps_by_date = dict(list(market_caps[market_caps > 0].groupby(stock_days.date)))
    result = to_pandas(approx_size_breakpoints(spark, feeds)).sort_values(
        ["date", "decile"]
    )
    assert list(zip(result.date, result.decile)) == [
        (date, decile) for date in caps_by_date for decile in range(1, 10)
    ]
    assert result.groupby("date").breakpoint.is_monotonic_increasing.all()
    for row in result.itertuples():
        assert row.securities == len(caps_by_date[row.date])
        assert_percentile(
            caps_by_date[row.date].to_numpy(), row.breakpoint, row.decile / 10, 0.005
        )
