"""Test the delisting model's sample selection, out-of-sample accuracy and absence of look-ahead bias."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import load_current_pandas_df, day, to_pandas
from tickloom.datasets import DELISTINGS, STOCK_DAYS
from tickloom.equities import failure_risk
from tickloom.equities.queries import delisting_risk
from tickloom.sources.feeds import read_current_datasets

FIRST_SCORED_DATE = day("2022-12-31")


@pytest.fixture(scope="module")
def scored(spark, large_feeds):
    return to_pandas(delisting_risk(spark, large_feeds))


def test_samples_match_listed_securities_per_quarter(spark, rough_feeds):
    daily = load_current_pandas_df(rough_feeds, STOCK_DAYS)
    delistings = load_current_pandas_df(rough_feeds, DELISTINGS)
    expected = set()
    for (permno, quarter_end), count in (
        daily.groupby(["permno", daily.date + pd.offsets.QuarterEnd(0)])
        .ret.count()
        .items()
    ):
        events = delistings[delistings.permno == permno]
        if (
            count >= 20
            and FIRST_SCORED_DATE <= quarter_end.date() <= day("2023-09-30")
            and not (events.dlstdt <= quarter_end).any()
        ):
            is_failure = events.dlstcd.between(500, 599) & (
                events.dlstdt <= quarter_end + pd.offsets.QuarterEnd()
            )
            expected.add((permno, quarter_end, is_failure.any()))
    result = to_pandas(delisting_risk(spark, rough_feeds))
    assert sorted(zip(result.permno, result.quarter_end, result.failed)) == sorted(
        expected
    )
    assert result.risk.between(0, 1).all()


def test_failed_securities_have_higher_risk_scores_out_of_sample(scored):
    failed_scores = scored.risk[scored.failed].to_numpy()
    survivor_scores = scored.risk[~scored.failed].to_numpy()
    assert len(failed_scores) >= 20
    assert (failed_scores[:, None] > survivor_scores).mean() >= 0.75


def test_risk_scores_have_no_look_ahead_bias(spark, large_feeds, scored):
    daily_df, delistings_df = read_current_datasets(
        spark, large_feeds, STOCK_DAYS, DELISTINGS
    )
    as_of_dfs = daily_df.where(F.col("date") <= FIRST_SCORED_DATE), delistings_df.where(
        F.col("dlstdt") <= FIRST_SCORED_DATE
    )
    as_of_scores = to_pandas(
        failure_risk.score_samples(
            failure_risk.build_quarterly_samples(*as_of_dfs),
            FIRST_SCORED_DATE,
            FIRST_SCORED_DATE,
        )
    )
    full_history_scores = scored[scored.quarter_end == pd.Timestamp(FIRST_SCORED_DATE)]
    np.testing.assert_allclose(
        as_of_scores.sort_values("permno").risk,
        full_history_scores.sort_values("permno").risk,
        atol=1e-7,
    )
