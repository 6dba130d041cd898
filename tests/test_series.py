"""Test response parsing and revision history. All responses, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    day,
    create_df,
    make_response_body,
    collect_sorted_rows,
    get_partition_sizes,
    write_feeds,
)
from tickloom.datasets import SERIES_LATEST, SERIES_VINTAGES
from tickloom.operators import joins
from tickloom.plans.series_loads import prepare_series_loads, refresh_series
from tickloom.series import models, queries, requests, revisions
from tickloom.sources import pages
from tickloom.sources.table import Table

CATALOG_SCHEMA = "series_code string, dataset string, name string, description string"
VINTAGE_SCHEMA = "series_code string, date date, value double, realtime_start date, realtime_end date"
READING_SCHEMA = "series_code string, month_end date, value double, earlier_value double, age_days int"
OPEN_END_DATE = date.max


def january_date(day_of_month):
    return date(2022, 1, day_of_month)


def make_observation(
    value, observation_date="2022-01-01", start="2022-01-02", end="9999-12-31"
):
    return {
        "realtime_start": start,
        "realtime_end": end,
        "date": observation_date,
        "value": value,
    }


def page(*observations, count=None):
    return json.dumps(
        {
            "count": len(observations) if count is None else count,
            "observations": observations,
        }
    )


def create_responses_df(spark, *entries):
    """Create a responses DataFrame in arrival order from dicts containing a body and optional field overrides."""
    defaults = {
        "batch": 0,
        "series_code": "007",
        "kind": "latest",
        "vintage_window": None,
        "page_offset": 0,
    }
    rows = [
        tuple({"seq": seq, **defaults, **entry}.values())
        for seq, entry in enumerate(entries)
    ]
    return create_df(spark, pages.RESPONSE_SCHEMA, rows)


def test_page_must_be_single_json_object_with_observations_array(spark):
    valid = page(make_observation("1"))
    malformed = [
        None,
        "",
        "null",
        valid[:-1],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid + "]",
    ]
    malformed += [
        valid.replace('"', "'"),
        '{"error_code": 500}',
        '{"observations": {}}',
        '{"observations": null}',
    ]
    bodies = [
        *malformed,
        f"\n {valid} \n",
        page(),
        '{"count": "many", "observations": []}',
    ]
    responses_df = create_responses_df(spark, *[{"body": body} for body in bodies])
    unreadable_df = requests.unreadable(pages.parse_observations(responses_df)).select(
        "seq", "position", "reason"
    )
    assert collect_sorted_rows(unreadable_df) == [
        (seq, -1, "page") for seq in range(len(malformed))
    ]
    assert [
        row[1]
        for row in collect_sorted_rows(
            pages.parse_page_row_counts(responses_df).select("seq", "received")
        )
    ] == [None] * 13 + [1, 0, 0]


def test_observations_are_validated_individually(spark):
    observations = [
        make_observation("1.5"),
        make_observation("."),
        make_observation(None),
        {"date": "2022-01-01"},
        make_observation("1,5"),
    ]
    observations += [
        make_observation("x", "2022-02-30"),
        make_observation("2", start="soon"),
        7,
        None,
    ]
    responses_df = create_responses_df(
        spark,
        {"body": page(*observations)},
        {"kind": "vintages", "body": page(*observations)},
    )
    parsed_df = pages.parse_observations(responses_df)
    errors = [
        row[2]
        for row in collect_sorted_rows(parsed_df.select("seq", "position", "problem"))
    ]
    assert errors[:9] == [None, None, None, None, "value", "date", None, "date", "date"]
    assert errors[9:] == [
        None,
        None,
        None,
        "date",
        "value",
        "date",
        "date",
        "date",
        "date",
    ]
    valid_df = (
        pages.filter_valid_observations(parsed_df)
        .where("seq = 0")
        .select("position", "value")
    )
    assert collect_sorted_rows(valid_df) == [(0, 1.5), (2, None), (3, None), (6, 2.0)]


def test_landed_responses_round_trip(spark, tmp_path):
    responses_df = create_responses_df(
        spark,
        {"body": None},
        {"body": '{"cut\n"é'},
        {"kind": "vintages", "body": page()},
    )
    pages.land_responses(responses_df, str(tmp_path))
    assert collect_sorted_rows(
        pages.read_landed_responses(spark, str(tmp_path)).select(*responses_df.columns)
    ) == collect_sorted_rows(responses_df)


def test_read_response_files_parses_request_metadata_from_path(spark, tmp_path):
    for offset, value in ((0, "1"), (100, "2")):
        partition_dir = (
            tmp_path
            / f"batch=3/kind=latest/series_code=007/vintage_window=0/page_offset={offset}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "page.json").write_text(
            page(make_observation(value)).replace(",", ",\n")
        )
    parsed_df = pages.parse_observations(
        pages.read_response_files(spark, str(tmp_path))
    )
    assert collect_sorted_rows(
        parsed_df.select("seq", "batch", "series_code", "value")
    ) == [(0, 3, "007", 1.0), (100, 3, "007", 2.0)]


def test_malformed_page_fails_batch_only_for_its_dataset(spark, tmp_path):
    catalog_df = create_df(
        spark,
        CATALOG_SCHEMA,
        [("007", "fx.spot", "fx", "A rate"), ("7", "macro/new", "gdp", "Output")],
    )
    responses_df = create_responses_df(
        spark,
        {"body": page(make_observation("1"), make_observation("2"))},
        {"batch": 1, "body": page(make_observation("3"))},
        {"batch": 1, "body": None},
        {"batch": 1, "series_code": "7", "body": page(make_observation("4"))},
        {"batch": 2, "series_code": "unlisted", "body": None},
        {"batch": 2, "body": page(make_observation("."))},
        {"batch": 3, "series_code": "7", "body": page()},
    )
    loads = prepare_series_loads(responses_df, catalog_df, SERIES_LATEST, str(tmp_path))
    assert [outcome.status for outcome in loads["fx.spot"].run()] == [
        "success",
        "failed",
        "success",
    ]
    assert [outcome.status for outcome in loads["macro/new"].run()] == [
        "success",
        "success",
    ]
    assert collect_sorted_rows(loads["fx.spot"].table.read()) == [
        ("007", january_date(1), 2.0, "A rate", "fx", 2022)
    ]
    assert collect_sorted_rows(loads["macro/new"].table.read()) == [
        ("7", january_date(1), 4.0, "Output", "gdp", 2022)
    ]


def test_revision_closes_open_vintage(spark, tmp_path):
    revised_body = page(
        make_observation("1", end="2022-01-09"),
        make_observation("2", start="2022-01-10"),
    )
    responses_df = create_responses_df(
        spark,
        {"kind": "vintages", "body": page(make_observation("1"))},
        {"batch": 1, "kind": "vintages", "body": revised_body},
    )
    catalog_df = create_df(
        spark, CATALOG_SCHEMA, [("007", "macro.growth", "gdp", "Output")]
    )
    (load,) = prepare_series_loads(
        responses_df, catalog_df, SERIES_VINTAGES, str(tmp_path)
    ).values()
    load.run()
    stored_df = load.table.read().select("value", "realtime_start", "realtime_end")
    assert collect_sorted_rows(stored_df) == [
        (1.0, january_date(2), january_date(9)),
        (2.0, january_date(10), OPEN_END_DATE),
    ]


def test_refresh_updates_only_requested_series_and_dates(spark, tmp_path):
    catalog_df = create_df(
        spark, CATALOG_SCHEMA, [(code, "fx.spot", "fx", "A rate") for code in "AB"]
    )
    body = page(
        make_observation("1", "2022-01-01"), make_observation("2", "2022-01-02")
    )
    responses_df = create_responses_df(
        spark, *[{"series_code": code, "body": body} for code in "AB"]
    )
    table = Table(spark, str(tmp_path), SERIES_LATEST)
    refresh_series(table, responses_df, catalog_df, ["B"], start=january_date(2))
    assert collect_sorted_rows(table.read().select("series_code", "value")) == [
        ("B", 2.0)
    ]


def test_missing_and_duplicate_pages_mark_request_incomplete(spark):
    partial_body = page(make_observation("1"), count=2)
    offsets = {"lost": [0], "retried": [0, 0], "whole": [0, 1]}
    entries = [
        {"series_code": code, "page_offset": offset, "body": partial_body}
        for code in offsets
        for offset in offsets[code]
    ]
    audit_df = requests.check_completeness(
        create_responses_df(spark, *entries, {"series_code": "empty", "body": page()})
    )
    complete_by_series = dict(audit_df.select("series_code", "complete").collect())
    assert complete_by_series == {
        "lost": False,
        "retried": False,
        "whole": True,
        "empty": True,
    }


@pytest.mark.parametrize(
    ("count", "sizes"), [(0, []), (2000, [2000]), (2001, [2000, 1])]
)
def test_release_dates_are_split_into_windows(spark, count, sizes):
    dates = [str(january_date(1) - timedelta(days)) for days in range(count)]
    bodies = [
        '{"vintage_dates": ["1999-01-01"]}',
        json.dumps({"vintage_dates": [*dates, *dates, "x", None, 5]}),
        "{",
    ]
    responses_df = create_responses_df(
        spark, *[{"kind": "vintage_dates", "body": body} for body in bodies]
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(requests.build_release_windows(responses_df))
    ] == sizes


def test_merges_consecutive_equal_vintages_except_across_withdrawal(spark):
    intervals = [
        (1.0, 1, 2),
        (1.0, 5, 6),
        (2.0, 7, 8),
        (1.0, 9, 10),
        (1.0, 13, 14),
        (None, 15, 16),
        (None, 17, 18),
    ]
    vintages_df = create_df(
        spark,
        VINTAGE_SCHEMA,
        [
            ("A", january_date(1), value, january_date(start), january_date(end))
            for value, start, end in intervals
        ],
    )
    releases_df = create_df(
        spark,
        "series_code string, releases array<date>",
        [("A", [january_date(n) for n in (1, 2, 5, 11, 13)])],
    )
    merged_rows = collect_sorted_rows(
        revisions.merge_consecutive_vintages(vintages_df, releases_df)
    )
    assert [
        (start.day, end.day, value, vintage_count)
        for _, _, start, end, value, vintage_count in merged_rows
    ] == [
        (1, 6, 1.0, 2),
        (7, 8, 2.0, 1),
        (9, 10, 1.0, 1),
        (13, 14, 1.0, 1),
        (15, 18, None, 2),
    ]


def test_point_in_time_lookup_excludes_unreleased_and_withdrawn_values(spark):
    intervals = [
        (1.0, january_date(5), january_date(9)),
        (2.0, january_date(10), january_date(14)),
        (3.0, january_date(20), OPEN_END_DATE),
    ]
    vintages_df = create_df(
        spark,
        VINTAGE_SCHEMA,
        [("A", january_date(1), *interval) for interval in intervals],
    )
    snapshots_df = revisions.known_on(
        vintages_df, [january_date(n) for n in (4, 9, 10, 15, 31)]
    )
    assert [(row[0].day, row[3]) for row in collect_sorted_rows(snapshots_df)] == [
        (9, 1.0),
        (10, 2.0),
        (31, 3.0),
    ]


def test_month_end_readings_fall_back_when_latest_value_is_withdrawn(spark):
    rows = [
        ("A", january_date(1), 1.0, january_date(31), OPEN_END_DATE),
        ("A", january_date(2), 2.0, day("2022-02-01"), day("2022-03-30")),
    ]
    readings_df = revisions.month_end_readings(
        create_df(spark, VINTAGE_SCHEMA, rows), day("2021-12-31"), day("2022-03-31")
    )
    assert [(row[1].month, row[3]) for row in collect_sorted_rows(readings_df)] == [
        (1, 1.0),
        (2, 2.0),
        (3, 1.0),
    ]


def test_nowcast_tracks_latent_factor_without_lookahead_bias(spark):
    rng = np.random.default_rng(5)
    months = [
        timestamp.date()
        for timestamp in pd.date_range("2010-01-31", periods=120, freq="ME")
    ]
    factor = rng.normal(size=len(months))
    series_specs = [("macro.growth", 1.0)] * 6 + [("macro.employment", -1.0)] * 2
    series_specs += [("macro.rates", 0.8), ("macro.rates", -0.8), ("fx.spot", 0.0)] * 8
    catalog_df = create_df(
        spark,
        "series_code string, dataset string",
        [(str(n), spec[0]) for n, spec in enumerate(series_specs)],
    )
    paths = [
        np.cumsum(spec[1] * factor + rng.normal(size=len(factor))) * 10 ** (n % 4)
        for n, spec in enumerate(series_specs)
    ]
    readings = [
        (str(n), *reading, 10)
        for n, path in enumerate(paths)
        for reading in zip(months[3:], path[3:], path)
    ]
    full_nowcast = (
        models.nowcast(create_df(spark, READING_SCHEMA, readings), catalog_df)
        .toPandas()
        .set_index("month_end")
        .sort_index()
    )
    true_activity = pd.Series(factor, months).rolling(3).sum()
    assert full_nowcast.activity[months[60:]].corr(true_activity) > 0.93

    truncated_df = create_df(
        spark, READING_SCHEMA, [row for row in readings if row[1] <= months[60]]
    )
    truncated_nowcast = (
        models.nowcast(truncated_df, catalog_df)
        .toPandas()
        .set_index("month_end")
        .sort_index()
    )
    pd.testing.assert_frame_equal(truncated_nowcast, full_nowcast.loc[: months[60]])


def test_nowcast_ignores_rebasing_and_does_not_apply_revisions_retroactively(
    spark, small_feeds, tmp_path_factory
):
    months = [
        timestamp.date()
        for timestamp in pd.date_range("2018-01-01", periods=40, freq="MS")
    ]
    levels = 100 * np.exp(
        np.cumsum(
            np.random.default_rng(6).normal(0.002, 0.01, (3, len(months))), axis=1
        )
    )
    revision_date = months[30] + timedelta(20)

    def compute_activity(revise):
        def generate_vintages(series_levels):
            for index, month in enumerate(months):
                release_date = month + timedelta(40)
                if release_date < revision_date:
                    yield month, series_levels[
                        index
                    ], release_date, revision_date - timedelta(1)
                yield month, revise(series_levels[index], index), max(
                    release_date, revision_date
                )

        bodies = {
            code: make_response_body(*generate_vintages(series_levels))
            for code, series_levels in zip("ABC", levels)
        }
        feeds = write_feeds(
            tmp_path_factory.mktemp("macro"),
            small_feeds,
            series_catalog=(
                "series_code dataset",
                *((code, "macro.growth") for code in "ABC"),
            ),
            series_pages=(
                "series_code kind body",
                *((code, "vintages", body) for code, body in bodies.items()),
            ),
        )
        return (
            queries.macro_nowcast(spark, feeds)
            .toPandas()
            .set_index("month_end")
            .activity.sort_index()
        )

    baseline = compute_activity(lambda value, _: value)
    pd.testing.assert_series_equal(
        compute_activity(lambda value, _: 0.8 * value), baseline
    )
    is_changed = (
        compute_activity(lambda value, index: value * 1.01**index) - baseline
    ).abs() > 1e-9
    assert is_changed.any()
    assert list(is_changed) == [
        month_end > revision_date for month_end in baseline.index
    ]


def test_future_dated_observation_does_not_mark_other_series_stale(
    spark, small_feeds, tmp_path
):
    days = {
        "FINE": range(1, 31),
        "MISTYPED": [*range(1, 11), 4000],
        "STOPPED": range(1, 11),
    }
    bodies = {
        code: make_response_body(
            *((january_date(1) + timedelta(n - 1), 1.0) for n in days[code])
        )
        for code in days
    }
    feeds = write_feeds(
        tmp_path,
        small_feeds,
        series_catalog=("series_code", *zip(days)),
        series_pages=(
            "series_code kind body",
            *((code, "latest", body) for code, body in bodies.items()),
        ),
    )
    staleness_df = queries.stale_series(spark, feeds)
    assert [row[4:] for row in collect_sorted_rows(staleness_df)] == [
        (0, 0, False),
        (1, 20, True),
        (0, 20, True),
    ]
    assert not any(
        row.stale
        for row in queries.stale_series(spark, feeds, as_of=january_date(12)).collect()
    )


@pytest.mark.parametrize(
    "budget", [0, joins.BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_catalog_join_keeps_skewed_series_distributed_across_partitions(
    spark, plain_shuffles, monkeypatch, budget
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    monkeypatch.setattr(pages, "PAGES_PER_TASK", 20)
    codes = [str(n if n % 3 else 0) for n in range(300)]
    responses_df = create_responses_df(
        spark, *({"series_code": code, "body": page()} for code in codes)
    ).repartition(8, "seq")
    catalog_df = create_df(
        spark,
        CATALOG_SCHEMA,
        [(code, "fx.spot", "", f"about {code}") for code in set(codes)],
    )
    joined_df = pages.join_pages_to_catalog(responses_df, catalog_df, SERIES_LATEST)
    assert collect_sorted_rows(joined_df.select("seq", "series_name")) == [
        (seq, f"about {code}") for seq, code in enumerate(codes)
    ]
    assert max(get_partition_sizes(joined_df.where("seq % 3 = 0"))) < 30
