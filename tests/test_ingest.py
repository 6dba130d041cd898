"""Test ingestion into a data root: filtered loads, dry runs, reruns and reports on the stored tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    day,
    create_df,
    make_response_body,
    collect_sorted_rows,
    write_feeds,
)
from tickloom import datasets
from tickloom.fundamentals.statements import RATIOS, SHARES
from tickloom.operators.conform import MissingColumnsError
from tickloom.plans import bars
from tickloom.plans.actions import load_actions
from tickloom.plans.data_root import Selection, load_datasets
from tickloom.plans.fundamentals import refresh_fundamentals
from tickloom.plans.ingest import ingest
from tickloom.plans.run_log import RunLog
from tickloom.plans.series_loads import refresh_series_tables
from tickloom.quality import queries as reports
from tickloom.quality import stored
from tickloom.sources import pages
from tickloom.sources.feeds import HISTORY, read_feed
from tickloom.sources.table import Table

MON = day("2022-03-07")
TUE = day("2022-03-08")
WED = day("2022-03-09")
FILED = day("2021-12-31")
DISTRIBUTION_SCHEMA = (
    "permno bigint, date date, distcd double, divamt double, facshr double"
)

# Synthetic test data. The invalid fqtr of 1.5 causes the second batch of quarterly statements to be rejected.
MARKET_FEEDS = {
    "index_spells": (
        "batch permno start ending",
        (0, 1, FILED, None),
        (0, 2, FILED, None),
        (1, 2, FILED, TUE),
    ),
    "stock_days": (
        "batch permno date prc ticker exchange",
        (0, 1, MON, 10.0, "A", "X"),
        (1, 2, TUE, 20.0, "B", "X"),
        (2, 1, WED, 11.0, "A", "X"),
        (2, 3, WED, 30.0, "C", "X"),
    ),
    "stock_events": (
        "event permno date distcd divamt",
        ("DIST", 1, MON, 1.0, 0.5),
        ("DIST", 3, MON, 1.0, 0.7),
    ),
    "fundamentals": (
        "batch freq gvkey datadate fqtr csho prcc_f",
        (0, "A", "01", FILED, None, 2.0, 3.0),
        (0, "A", "02", FILED, None, 2.0, 4.0),
        (1, "A", "01", FILED, None, 2.0, 5.0),
        (1, "A", "02", FILED, None, 2.0, 6.0),
        (0, "Q", "01", FILED, 4.0, None, None),
        (1, "Q", "01", MON, 1.0, None, None),
        (1, "Q", "02", MON, 1.5, None, None),
    ),
    "series_catalog": (
        "series_code dataset name description",
        ("R", "macro.rates", "r", "R"),
    ),
    "series_pages": (
        "series_code kind body",
        ("R", "latest", make_response_body((FILED, 1.0), (MON, 2.0))),
    ),
}


@pytest.fixture(scope="module")
def feeds(small_feeds, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("market"), small_feeds, **MARKET_FEEDS)


@pytest.fixture(scope="module")
def root(spark, feeds, tmp_path_factory):
    root_dir = str(tmp_path_factory.mktemp("root"))
    ingest(spark, feeds, root_dir, MON, WED)
    load_datasets(
        spark, feeds, root_dir, ["stock_days", "distributions"], together=True
    )
    return root_dir


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_check_tables_reports_stored_rows_and_rejected_batches_without_writing(
    spark, root
):
    mtimes_before = get_file_mtimes(root)
    report = collect_sorted_rows(stored.check_tables(spark, root))
    assert [row[:8] for row in report] == [
        ("annual", 2, 2, FILED, FILED, None, None, 0),
        ("bars", 3, 2, MON, WED, None, 12, 0),
        ("dividends", 1, 1, MON, MON, None, None, 0),
        ("membership", 2, 2, FILED, FILED, 1, None, 0),
        ("quarterly", 1, 1, FILED, FILED, None, None, 1),
        ("splits", 0, 0, None, None, None, None, 0),
    ]
    assert all(
        last_run and ("fqtr = 1.5" in (error or "")) == failed
        for *_, failed, error, last_run in report
    )
    assert get_file_mtimes(root) == mtimes_before


def test_check_tables_treats_missing_table_as_empty(spark, tmp_path):
    assert {
        (row[1], *row[7:])
        for row in collect_sorted_rows(stored.check_tables(spark, str(tmp_path)))
    } == {(0, 0, None, None)}


def test_reports_run_on_data_root_and_exclude_rejected_batch(spark, root):
    assert collect_sorted_rows(reports.validation_checklist(spark, root))[0][:-1] == (
        2,
        1,
        4,
        MON,
        WED,
        2,
        0,
        2,
        2,
        1,
        1,
    )
    assert collect_sorted_rows(reports.statement_summary(spark, root)) == [
        ("A", None, 2, 2),
        ("Q", None, 1, 1),
    ]
    assert [
        row[1] for row in collect_sorted_rows(reports.failed_runs(spark, root))
    ] == ["quarterly_statements"]
    assert ("quarterly_statements", "failed", 1) in [
        row[:3] for row in collect_sorted_rows(reports.run_status_counts(spark, root))
    ]
    stale_datasets = [
        name
        for name, last_attempt, last_success in collect_sorted_rows(
            reports.last_run_time(spark, root)
        )
        if last_success < last_attempt
    ]
    assert stale_datasets == ["quarterly_statements"]
    assert [
        row[:2] for row in collect_sorted_rows(reports.coverage_by_ticker(spark, root))
    ] == [("A", 2), ("B", 1)]
    assert [
        row[1:3] for row in collect_sorted_rows(reports.coverage_by_entity(spark, root))
    ] == [("1", 2), ("2", 1), ("3", 1)]
    assert collect_sorted_rows(reports.trading_gaps(spark, root)) == [(1, MON, WED, 1)]


def test_ingest_is_idempotent(spark, feeds, root):
    summary_before = collect_sorted_rows(stored.summarize_outputs(spark, root))
    assert ("series", "R", 1, MON, MON, 2.0) in summary_before
    assert ingest(spark, feeds, root, MON, WED).has_failures()
    assert collect_sorted_rows(stored.summarize_outputs(spark, root)) == summary_before


def test_ingest_applies_filters_and_skips_stages(spark, feeds, tmp_path):
    ingest(
        spark,
        feeds,
        str(tmp_path),
        tickers=["B"],
        series=[],
        skip=["actions", "fundamentals"],
    )
    outputs = [
        row[:2]
        for row in collect_sorted_rows(stored.summarize_outputs(spark, str(tmp_path)))
    ]
    assert outputs == [
        ("bars", "B"),
        ("membership", "1"),
        ("membership", "2"),
        ("tickers", "B"),
    ]
    with pytest.raises(ValueError, match="unknown stages"):
        ingest(spark, feeds, str(tmp_path), skip=["prices"])


def test_only_selected_companies_are_validated_and_loaded(spark, feeds, tmp_path):
    def read_column(spec, name):
        return collect_sorted_rows(
            Table.under(spark, str(tmp_path), spec)
            .read()
            .select("gvkey", name)
            .dropna()
        )

    refresh_fundamentals(spark, feeds, str(tmp_path), batches=HISTORY)
    refresh_fundamentals(spark, feeds, str(tmp_path), ["01"], shares=False)
    assert read_column(datasets.QUARTERLY_STATEMENTS, "fqtr") == [("01", 1), ("01", 4)]
    assert read_column(RATIOS, "market_cap") == [("01", 10.0), ("02", 8.0)]
    assert read_column(SHARES, "market_cap") == [("01", 6.0), ("02", 8.0)]


def test_dry_runs_write_nothing(spark, feeds, tmp_path):
    root = str(tmp_path)
    log = RunLog(spark, str(tmp_path))
    events_df = create_df(spark, DISTRIBUTION_SCHEMA, [(1, MON, 1.0, 0.5, 1.0)])
    series_inputs = pages.read_responses(spark, feeds, pages.LATEST), read_feed(
        spark, feeds, "series_catalog"
    )
    previews = [
        bars.load_member_bars(spark, feeds, root, log=log, dry_run=True),
        *load_actions(events_df, root, log=log, dry_run=True).values(),
        *refresh_series_tables(
            *series_inputs, datasets.SERIES_LATEST, root, dry_run=True
        ).values(),
    ]
    assert [
        preview_df.filter("action = 'insert'").count() for preview_df in previews
    ] == [3, 1, 1, 2]
    assert not get_file_mtimes(root)


def test_corporate_action_corrected_to_zero_is_deleted(spark, tmp_path):
    initial_rows = [
        (1, MON, None, 0.5, 1.0),
        (1, TUE, 1.0, 0.5, 1.0),
        (2, MON, 1.0, 0.5, 1.0),
    ]
    corrected_df = create_df(
        spark, DISTRIBUTION_SCHEMA, [(1, MON, None, 0.0, 0.0), (1, TUE, 1.0, 0.6, None)]
    )
    load_actions(create_df(spark, DISTRIBUTION_SCHEMA, initial_rows), str(tmp_path))
    previews = load_actions(corrected_df, str(tmp_path), dry_run=True)
    assert [row[-1] for row in collect_sorted_rows(previews["dividend"])] == [
        "delete",
        "update",
    ]
    tables = load_actions(corrected_df, str(tmp_path))
    assert collect_sorted_rows(tables["dividend"].read()) == [
        (1, TUE, 1.0, 0.6),
        (2, MON, 1.0, 0.5),
    ]
    assert collect_sorted_rows(tables["split"].read()) == [(2, MON, 1.0, 1.0)]


def test_run_log_is_persisted_before_next_batch_starts(
    spark, feeds, tmp_path, monkeypatch
):
    log_snapshots, original_upsert = [], Table.upsert

    def upsert_spy(table, *args, **kwargs):
        log_snapshots.append(
            collect_sorted_rows(
                RunLog(spark, str(tmp_path)).read().select("batch", "stored_rows")
            )
        )
        original_upsert(table, *args, **kwargs)

    monkeypatch.setattr(Table, "upsert", upsert_spy)
    load_datasets(spark, feeds, str(tmp_path), ["stock_days"])
    assert log_snapshots == [[], [(0, 1)], [(0, 1), (1, 2)]]


def test_filtered_load_does_not_count_as_full_load(spark, feeds, tmp_path):
    table = Table.under(spark, str(tmp_path), datasets.STOCK_DAYS)
    load_args = (spark, feeds, str(tmp_path), ["stock_days"], ())
    load_datasets(
        *load_args,
        Selection(start=TUE, ids={"permno": [1], "gvkey": ["01"]}),
        together=True,
    )
    assert collect_sorted_rows(table.read().select("prc")) == [(11.0,)]
    load_datasets(*load_args, together=True)
    assert table.read().count() == 4


def test_new_file_with_missing_columns_is_rejected_without_data_loss(
    spark, small_feeds, tmp_path
):
    feed_dir = tmp_path / "stock_days.parquet"
    root = f"{tmp_path}/root"
    feed_dir.mkdir()
    stock_days = pq.read_table(f"{small_feeds}/stock_days.parquet")
    for batch in (0, 1):
        pq.write_table(
            stock_days.filter(pc.field("batch") == batch), feed_dir / f"{batch}.parquet"
        )
    load_datasets(spark, str(tmp_path), root, ["stock_days"], together=True)
    rows_before = collect_sorted_rows(
        Table.under(spark, root, datasets.STOCK_DAYS).read()
    )

    pq.write_table(
        stock_days.filter(pc.field("batch") == 2).drop_columns(["prc", "ticker"]),
        feed_dir / "2.parquet",
    )
    (outcome,) = load_datasets(spark, str(tmp_path), root, ["stock_days"])
    assert "missing columns: prc in" in outcome.error
    assert outcome.error.endswith("/2.parquet")
    assert (
        collect_sorted_rows(Table.under(spark, root, datasets.STOCK_DAYS).read())
        == rows_before
        != []
    )
    with pytest.raises(MissingColumnsError, match="prc, ticker in"):
        bars.load_bars(
            create_df(spark, datasets.INDEX_MEMBERSHIP.schema, []), str(tmp_path), root
        )
