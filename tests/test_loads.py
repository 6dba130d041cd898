"""Test load jobs: batch rejection, run logging, restarts and load options."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    day,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tickloom import datasets
from tickloom.bonds.queries import treasury_curve
from tickloom.operators import joins
from tickloom.plans import bars, queries
from tickloom.plans.actions import load_actions
from tickloom.plans.backfill import backfill, backfill_from_feed, load_new_slices
from tickloom.plans.batches import prepare_load
from tickloom.plans.data_root import (
    select_datasets,
    load_datasets,
    preview_datasets,
    save_table_spec,
)
from tickloom.plans.run_log import RunLog
from tickloom.series.queries import revision_summary
from tickloom.sources.feeds import read_feed_or_empty
from tickloom.sources.table import Table
from tickloom.spec import YEAR, Dataset, columns
from tickloom.sql import get_query_sql

CODES_DATASET = Dataset(
    name="codes",
    feed="codes",
    schema=columns("id int, date date, code smallint"),
    key=("id", "date"),
    split_by=YEAR,
    first_year=2020,
)
FEED_SCHEMA = "batch int, seq bigint, id int, date date, code double"
EARLY = day("2019-12-31")
FIRST = day("2020-01-01")
SECOND = day("2021-01-01")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), CODES_DATASET)


@pytest.mark.parametrize("together", [False, True])
def test_invalid_batch_is_rejected_atomically_and_later_batches_load(
    spark, table, together
):
    feed_rows = [
        (0, 9, 1, FIRST, 1.0),
        (0, 8, 1, FIRST, 2.0),
        (0, 7, 1, EARLY, 0.5),
        (1, 6, 1, FIRST, 3.0),
        (1, 5, 2, FIRST, 0.5),
        (2, 4, 3, None, 4.0),
        (3, 3, 4, SECOND, float("nan")),
    ]
    load = prepare_load(table, create_df(spark, FEED_SCHEMA, feed_rows))
    assert load.preview() == {"insert": 2, "update": 0, "unchanged": 0, "rejected": 2}
    outcomes = load.run(together=together)
    assert table.commits() == ([0, 1] if together else [0, 1, 2])
    assert [
        (outcome.batch, outcome.status, outcome.row_count) for outcome in outcomes
    ] == [
        (0, "success", 2),
        (1, "failed", 0),
        (2, "success", 0),
        (3, "success", 1),
    ]
    assert "code = 0.5" in outcomes[1].error
    assert collect_sorted_rows(table.read()) == [
        (1, FIRST, 1, 2020),
        (4, SECOND, None, 2021),
    ]
    assert load.preview(force=True) == {
        "insert": 0,
        "update": 0,
        "unchanged": 2,
        "rejected": 2,
    }


def test_load_resumes_from_first_new_or_changed_batch(spark, table):
    def run_load(feed_rows, **kwargs):
        return [
            outcome.status
            for outcome in prepare_load(
                table, create_df(spark, FEED_SCHEMA, feed_rows)
            ).run(**kwargs)
        ]

    def interrupt_after_repaired_batch(_, outcome):
        if outcome.batch == 1:
            raise KeyboardInterrupt

    initial_row = (0, 1, 1, FIRST, 1.0)
    invalid_row = (1, 2, 1, FIRST, 0.5)
    correction_row = (2, 3, 1, FIRST, 3.0)
    assert run_load([initial_row]) == ["success"]
    assert run_load([initial_row, invalid_row, correction_row]) == [
        "skipped",
        "failed",
        "success",
    ]

    repaired_rows = [initial_row, (1, 4, 1, FIRST, 2.0), correction_row]
    with pytest.raises(KeyboardInterrupt):
        run_load(repaired_rows, listener=interrupt_after_repaired_batch)
    assert run_load(repaired_rows) == ["skipped", "skipped", "success"]
    assert collect_sorted_rows(table.read()) == [(1, FIRST, 3, 2020)]

    assert run_load(repaired_rows, force=True, together=True) == ["success"] * 3
    assert collect_sorted_rows(table.read()) == [(1, FIRST, 3, 2020)]


def test_backfill_skips_existing_years_unless_forced(spark, table):
    initial_rows = [
        (0, 1, 1, EARLY, 1.0),
        (0, 2, 1, FIRST, 1.0),
        (0, 3, 1, SECOND, 1.0),
    ]
    corrected_df = create_df(
        spark,
        FEED_SCHEMA,
        [*initial_rows, (1, 4, 1, FIRST, 2.0), (1, 5, 1, SECOND, 2.0)],
    )
    assert backfill_from_feed(
        table, create_df(spark, FEED_SCHEMA, initial_rows), last_year=2020
    ) == [2020]
    initial_files = table.read(year=2020).inputFiles()
    assert backfill_from_feed(table, corrected_df) == [2021]
    assert backfill_from_feed(table, corrected_df) == []
    assert table.read(year=2020).inputFiles() == initial_files
    assert [row[2] for row in collect_sorted_rows(table.read())] == [1, 2]
    assert backfill_from_feed(table, corrected_df, force=True) == [2020, 2021]
    assert [row[2] for row in collect_sorted_rows(table.read())] == [2, 2]


def test_partially_written_year_is_not_committed(spark, table):
    rows_by_year = {
        2020: [(0, 1, 1, FIRST, 1.0)],
        2021: [(0, 2, 1, SECOND, 1.0), (0, 3, 2, SECOND, 0.5)],
    }
    with pytest.raises(Exception, match="doesn't convert"):
        backfill(
            table,
            lambda year: create_df(spark, FEED_SCHEMA, rows_by_year[year]).repartition(
                2
            ),
            rows_by_year,
        )
    assert table.years() == [2020]


def test_existing_slices_are_skipped_unless_forced(spark, table):
    table.upsert(create_df(spark, CODES_DATASET.schema, [(1, FIRST, 1)]))
    incoming_df = create_df(
        spark, CODES_DATASET.schema, [(1, SECOND, 2), (2, SECOND, 2)]
    )
    load_new_slices(table, incoming_df, ["id"])
    assert [row[:2] for row in collect_sorted_rows(table.read())] == [
        (1, FIRST),
        (2, SECOND),
    ]
    load_new_slices(table, incoming_df, ["id"], force=True)
    assert table.read().count() == 3


def test_datasets_are_selected_by_name_with_membership_first():
    selected = select_datasets(
        ["stock_days", "delistings", "index_membership"], skip=["delistings"]
    )
    assert [dataset.name for dataset in selected] == ["index_membership", "stock_days"]
    with pytest.raises(ValueError, match="unknown dataset 'prices'"):
        select_datasets(skip=["prices"])


def test_feed_failure_is_logged_and_does_not_block_other_datasets(
    spark, small_feeds, tmp_path
):
    source = tmp_path / "source"
    root = tmp_path / "root"
    source.mkdir()
    shutil.copy(f"{small_feeds}/bond_issues.parquet", source)
    membership = pq.read_table(f"{small_feeds}/index_spells.parquet")
    pq.write_table(membership.drop_columns("ending"), source / "index_spells.parquet")
    load_args = (
        spark,
        str(source),
        str(root),
        ["index_membership", "stock_names", "bond_issues"],
    )

    load_datasets(*load_args)
    errors = dict(
        RunLog(spark, str(root)).read().select("dataset", "error_message").collect()
    )
    assert "missing columns: ending" in errors["index_membership"]
    assert "PATH_NOT_FOUND" in errors["stock_names"]
    assert errors["bond_issues"] is None
    assert json.loads((root / "meta/schemas/bond_issues/1.0.0.json").read_text())[
        "key"
    ] == ["issue_id"]

    initial_entries = set(collect_sorted_rows(RunLog(spark, str(root)).read()))
    pq.write_table(membership, source / "index_spells.parquet")
    load_datasets(*load_args)
    assert initial_entries < set(collect_sorted_rows(RunLog(spark, str(root)).read()))
    for dataset in (datasets.INDEX_MEMBERSHIP, datasets.BOND_ISSUES):
        expected = run_sql(
            get_query_sql(getattr(queries, f"load_{dataset.name}")), small_feeds
        )
        assert_same_rows(
            Table.under(spark, str(root), dataset).read().toArrow(), expected
        )


def test_missing_feed_reads_as_empty_but_corrupt_feed_raises(spark, tmp_path):
    empty_df = read_feed_or_empty(spark, str(tmp_path), "codes", CODES_DATASET.schema)
    assert (empty_df.schema, empty_df.count()) == (CODES_DATASET.schema, 0)
    # Simulate a corrupt Parquet file.
    (tmp_path / "codes.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        read_feed_or_empty(spark, str(tmp_path), "codes", CODES_DATASET.schema)


def test_dry_run_does_not_modify_data_root(spark, small_feeds, tmp_path):
    previews = preview_datasets(spark, small_feeds, str(tmp_path), ["series_vintages"])
    expected = run_sql(
        get_query_sql(queries.load_series_vintages), small_feeds
    ).num_rows
    assert sum(counts["insert"] for counts in previews.values()) == expected
    assert not list(tmp_path.iterdir())


def test_query_results_match_between_data_root_and_feeds(spark, small_feeds, tmp_path):
    load_datasets(
        spark,
        small_feeds,
        str(tmp_path),
        ["treasury_days", "series_vintages"],
        together=True,
    )
    expected_curve = run_sql(
        f"FROM ({get_query_sql(treasury_curve)}) WHERE year(caldt) >= 1961", small_feeds
    )
    curve_df = treasury_curve(spark, str(tmp_path))
    assert "WindowGroupLimit" not in get_physical_plan(curve_df)
    assert_same_rows(curve_df.toArrow(), expected_curve)
    expected_vintages = run_sql(
        f"FROM ({get_query_sql(queries.load_series_vintages)}) WHERE value IS NOT NULL",
        small_feeds,
    )
    assert (
        sum(row.vintages for row in revision_summary(spark, str(tmp_path)).collect())
        == expected_vintages.num_rows
    )


def test_schema_change_requires_version_bump(spark, tmp_path):
    evolved_spec = replace(
        CODES_DATASET, schema=columns("id int, date date, code smallint, note string")
    )
    save_table_spec(spark, str(tmp_path), CODES_DATASET)
    with pytest.raises(ValueError, match="version is still"):
        save_table_spec(spark, str(tmp_path), evolved_spec)
    save_table_spec(spark, str(tmp_path), replace(evolved_spec, version="1.1.0"))


def test_run_log_has_one_entry_per_batch_and_ticker(spark, rough_feeds):
    expected = {}
    for feed, code_cols in {
        "stock_days": [],
        "stock_names": ["exchcd", "shrcd", "siccd"],
    }.items():
        feed_pdf = pq.read_table(f"{rough_feeds}/{feed}.parquet").to_pandas()
        rejected_batches = set(
            feed_pdf.batch[
                (
                    (feed_pdf[code_cols] % 1 > 0) | (feed_pdf[code_cols].abs() > 32767)
                ).any(axis=1)
            ]
        )
        for batch, ticker in zip(feed_pdf.batch, feed_pdf.ticker):
            entry = (
                feed,
                batch,
                ticker,
                "failed" if batch in rejected_batches else "success",
            )
            expected[entry] = expected.get(entry, 0) + (batch not in rejected_batches)
    log = collect_sorted_rows(queries.append_run_log(spark, rough_feeds))
    assert len(log) == len(expected)
    assert {row[:4]: row[4] for row in log} == expected
    assert all(
        timestamp and (error is not None) == (status == "failed")
        for *_, status, _, timestamp, error in log
    )


def test_bars_can_be_filtered_by_ticker_and_date(spark, small_feeds, tmp_path):
    all_bars = collect_sorted_rows(
        run_sql(get_query_sql(queries.load_daily_bars), small_feeds)
    )
    ticker = all_bars[-1][1]
    end_date = day("2022-06-30")
    bars_table = bars.load_member_bars(
        spark, small_feeds, str(tmp_path), day("2000-01-01"), end_date, [ticker]
    )
    expected = [row for row in all_bars if row[1] == ticker and row[2] <= end_date]
    assert expected
    assert collect_sorted_rows(bars_table.read()) == expected


def test_corporate_actions_can_be_filtered_by_type(spark, tmp_path):
    events = [
        (1, EARLY, 1.0, 0.5, 0.0),
        (1, FIRST, 1.0, 0.5, -0.75),
        (1, SECOND, None, 0.0, 0.0),
    ]
    distributions_df = create_df(
        spark,
        "permno bigint, date date, distcd double, divamt double, facshr double",
        events,
    )
    tables = load_actions(distributions_df, str(tmp_path), FIRST, splits_only=True)
    assert [path.name for path in tmp_path.iterdir()] == ["splits"]
    assert collect_sorted_rows(tables["split"].read()) == [(1, FIRST, 1.0, -0.75)]
    tables = load_actions(distributions_df, str(tmp_path), FIRST, dividends_only=True)
    assert collect_sorted_rows(tables["dividend"].read()) == [(1, FIRST, 1.0, 0.5)]
    with pytest.raises(ValueError, match="exclude each other"):
        load_actions(
            distributions_df, str(tmp_path), dividends_only=True, splits_only=True
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.load_daily_bars,
        queries.skip_loaded_tickers,
        queries.retry_failed_tickers,
    ],
)
def test_loads_return_same_rows_when_broadcast_threshold_is_exceeded(
    spark, rough_feeds, monkeypatch, query
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    assert_same_rows(
        query(spark, rough_feeds).toArrow(), run_sql(get_query_sql(query), rough_feeds)
    )
