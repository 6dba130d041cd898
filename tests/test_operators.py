"""Test the generic operators against plain Python, including code paths specific to large or skewed data."""

from __future__ import annotations

import random
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import day, create_df, get_physical_plan, collect_sorted_rows
from tickloom.operators import joins
from tickloom.operators.asof import (
    asof_join,
    asof_lookup,
    build_calendar,
    build_validity_intervals,
)
from tickloom.operators.components import connected_components
from tickloom.operators.filters import (
    in_covering_ranges,
    in_year,
    on_days,
    filter_by_values,
)
from tickloom.operators.merge import keep_last
from tickloom.operators.ordered import rank_within, with_preceding_max
from tickloom.operators.profile import first_distinct, profile
from tickloom.session import scratch_dir

START = day("2022-01-01")


def days_from_start(days):
    return START + timedelta(days)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test data still spans multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_keep_last_returns_entire_latest_row_per_key(spark):
    df = create_df(
        spark,
        "id int, seq int, value int",
        [(None, 1, 10), (None, 2, None), (1, 4, 30), (1, 3, 40)],
    )
    assert collect_sorted_rows(keep_last(df, ["id"], ["seq"])) == [
        (None, 2, None),
        (1, 4, 30),
    ]
    assert collect_sorted_rows(
        keep_last(df.repartition(3), ["id"])
    ) == collect_sorted_rows(keep_last(df.coalesce(1), ["id"]))


def test_keep_last_partially_deduplicates_before_single_shuffle(spark, small_feeds):
    df = spark.read.parquet(f"{small_feeds}/stock_days.parquet")
    plan = get_physical_plan(
        keep_last(df, ["permno", "date"], ["batch", "seq"]).select("permno", "ret")
    )
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.partition("Exchange")[2]
    assert "shrout" not in plan


def test_year_filter_is_pushed_down_as_date_range(spark, small_feeds):
    dates = [
        day("1992-12-31"),
        day("1993-01-01"),
        day("1993-12-31"),
        day("1994-01-01"),
        None,
    ]
    df = create_df(spark, "date date", [(date,) for date in dates])
    assert collect_sorted_rows(df.filter(in_year("date", 1993))) == [
        (dates[1],),
        (dates[2],),
    ]
    scan_df = spark.read.parquet(f"{small_feeds}/stock_days.parquet").filter(
        in_year("date", 2022)
    )
    assert "GreaterThanOrEqual(date,2022-01-01)" in get_physical_plan(scan_df)


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        [None],
        [None, days_from_start(3)],
        [days_from_start(n * n) for n in range(20)],
    ],
)
def test_date_filters_match_exact_days_or_covering_ranges(spark, wanted):
    df = create_df(
        spark, "date date", [(None,), *[(days_from_start(n),) for n in range(400)]]
    )
    assert [
        date for (date,) in collect_sorted_rows(df.filter(on_days("date", wanted)))
    ] == wanted
    range_filter = in_covering_ranges("date", wanted)
    included, excluded = (
        {date for (date,) in collect_sorted_rows(df.filter(predicate))}
        for predicate in (range_filter, ~range_filter)
    )
    assert set(wanted) <= included
    assert days_from_start(350) in excluded
    assert len(included) + len(excluded) == 401


def test_filter_by_values_accepts_list_or_dataframe(spark):
    df = create_df(spark, "value int, ticker string", [(1, "A"), (2, "a"), (3, None)])
    assert collect_sorted_rows(filter_by_values(df, "ticker", ["A"])) == [(1, "A")]
    assert collect_sorted_rows(
        filter_by_values(
            df, "ticker", create_df(spark, "ticker string", [("A",), ("A",)])
        )
    ) == [(1, "A")]
    assert filter_by_values(df, "ticker", []).isEmpty()
    assert filter_by_values(df, "ticker", None).count() == 3


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(spark, monkeypatch):
    df = create_df(
        spark, "id string, value int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    keys_df = create_df(spark, "id string", [("a",), ("a",), (None,), ("z" * 1000,)])
    assert collect_sorted_rows(joins.prefilter(df, keys_df)) == [
        (None, 4),
        ("a", 1),
        ("a", 2),
    ]
    assert collect_sorted_rows(joins.prefilter(df, keys_df, "left_anti")) == [("b", 3)]
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.prefilter(df, keys_df) is df


def test_lookup_join_matches_inner_join_on_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    facts_df = create_df(
        spark,
        "id int, value int",
        [(0 if value < 40 else value % 20, value) for value in range(100)],
    )
    lookup_df = create_df(
        spark, "id int, name string", [(key, f"n{key}") for key in range(15)]
    )
    joined_df = joins.lookup_join(facts_df, lookup_df, "id")
    assert "Union" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "id")
    )


@pytest.mark.parametrize("join", [asof_join, asof_lookup])
def test_asof_joins_use_latest_record_including_nulls(spark, join):
    facts_df = create_df(
        spark,
        "id int, date date",
        [
            (1, days_from_start(0)),
            (1, days_from_start(5)),
            (1, days_from_start(7)),
            (1, days_from_start(99)),
            (2, days_from_start(5)),
        ],
    )
    history_df = create_df(
        spark,
        "id int, date date, name string",
        [(1, None, "?"), (1, days_from_start(5), "a"), (1, days_from_start(8), None)],
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(join(facts_df, history_df, by=["id"], on="date"))
    ] == [None, "a", "a", None, None]


def test_build_calendar_indexes_distinct_dates(spark):
    df = create_df(
        spark,
        "date date",
        [(days_from_start(9),), (days_from_start(2),), (None,), (days_from_start(2),)],
    )
    assert collect_sorted_rows(build_calendar(df, "date")) == [
        (days_from_start(2), 0, days_from_start(9)),
        (days_from_start(9), 1, None),
    ]


def test_validity_intervals_start_when_values_change(spark):
    df = create_df(
        spark,
        "id int, date date, code int",
        [
            (1, days_from_start(2 * n), code)
            for n, code in enumerate([None, 7, 7, None])
        ],
    )
    assert collect_sorted_rows(
        build_validity_intervals(df, ["code"], by=["id"], on="date")
    ) == [
        (1, days_from_start(0), days_from_start(1), None),
        (1, days_from_start(2), days_from_start(5), 7),
        (1, days_from_start(6), None, None),
    ]


@pytest.mark.usefixtures("many_tasks")
def test_ranks_are_exact_across_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2]), rng.choice([0.0, 0.0, rng.random()]), n)
        for n in range(600)
    ]
    ranked_df = rank_within(
        create_df(spark, "part int, score double, id int", rows),
        ["part"],
        [F.desc("score"), "id"],
    )
    expected = set()
    for group_key in (None, 1, 2):
        group_rows = sorted(
            (row for row in rows if row[0] == group_key),
            key=lambda row: (-row[1], row[2]),
        )
        expected |= {
            (*row, rank, len(group_rows)) for rank, row in enumerate(group_rows, 1)
        }
    assert set(collect_sorted_rows(ranked_df)) == expected


@pytest.mark.usefixtures("many_tasks")
def test_preceding_max_propagates_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, 1]), n, rng.choice([None, None, rng.randrange(n + 1)]))
        for n in range(200)
    ]
    result_df = with_preceding_max(
        create_df(spark, "part int, place int, value int", rows),
        "best",
        F.col("value"),
        group=["part"],
        order=F.col("place"),
        block=F.floor(F.col("place") / 7),
    )
    assert set(collect_sorted_rows(result_df)) == {
        (
            group_key,
            position,
            value,
            max(
                (v for k, _, v in rows[:position] if k == group_key and v is not None),
                default=None,
            ),
        )
        for group_key, position, value in rows
    }


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "rows_per_task", [20, joins.ROWS_PER_TASK], ids=["hot", "even"]
)
def test_connected_components_handles_long_chains_and_large_stars(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    nodes = random.Random(3).sample(range(1000), 105)
    chain = nodes[:50]
    star = nodes[50:100]
    triangle = nodes[100:103]
    pair = nodes[103:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), leaf) for leaf in star],
        tuple(pair),
        tuple(pair[::-1]),
    ]
    edges += [*zip(triangle, triangle[1:] + triangle[:1]), (2000, 2000)]
    expected = [
        (node, min(component))
        for component in (chain, star, triangle, pair)
        for node in component
        if node > min(component)
    ]
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ) == sorted(expected)


def test_profile_ignores_nan_and_sign_of_zero(spark):
    df = create_df(
        spark,
        "x double, text string",
        [(0.0, "a"), (-0.0, "A"), (float("nan"), ""), (None, None)],
    )
    assert collect_sorted_rows(profile(df)) == [
        ("text", 2, "string", 4, 3, 3),
        ("x", 1, "double", 4, 2, 1),
    ]


def test_first_distinct_handles_heavily_duplicated_input(spark):
    df = create_df(spark, "id int", [(1,)] * 5000 + [(None,), (3,), (2,)])
    assert collect_sorted_rows(first_distinct(df, ["id"], 3)) == [(1,), (2,), (3,)]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch_dir(mock_spark, "rows")
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert scratch_dir(mock_spark, "rows").startswith("hdfs:///shared/tickloom/rows-")
