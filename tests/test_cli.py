"""Tests for the command-line interface."""

from __future__ import annotations

import json
import re
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, day, collect_sorted_rows, run_sql
from tickloom import cli, datasets
from tickloom.catalog import all_queries
from tickloom.plans.bars import TICKER_MAPPING
from tickloom.plans.run_log import RunLog
from tickloom.sources.series_tables import get_series_table
from tickloom.sources.table import Table
from tickloom.sql import get_query_sql
from tickloom.streaming.jobs import RUN_HEALTH


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/root"


@pytest.fixture
def run(spark, small_feeds, root, monkeypatch, capsys):
    """Provide a CLI runner that expands the SOURCE and ROOT placeholders, checks the exit code and returns stdout."""
    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    placeholders = {"SOURCE": f"--source={small_feeds}", "ROOT": f"--root={root}"}

    def run_command(command: str, status: int = 0) -> str:
        assert (
            cli.main([placeholders.get(arg, arg) for arg in command.split()]) == status
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def expected(small_feeds):
    return lambda name: run_sql(get_query_sql(all_queries()[name]), small_feeds)


def test_lists_queries_when_no_command_is_given(run):
    assert [line.split()[0] for line in run("").splitlines()] == list(all_queries())


def test_load_exits_nonzero_on_rejected_batches(run):
    assert "unchanged=0" in run("load SOURCE ROOT --only stock_names --dry-run")
    run("load SOURCE ROOT --only stock_names", status=1)
    assert "insert=0 update=0" in run("load SOURCE ROOT --only stock_names --dry-run")
    assert "doesn't convert" in run("status ROOT")


def test_bars_writes_run_log_and_ticker_mapping(spark, run, root):
    run("bars SOURCE ROOT --start 2023-07-01")
    logged_ticker_count = (
        RunLog(spark, root).read().select("ticker").dropna().distinct().count()
    )
    assert (
        Table.under(spark, root, TICKER_MAPPING).read().count()
        == logged_ticker_count
        > 0
    )
    assert "is_delisted" in run("export ticker_mapping ROOT")
    run("bars SOURCE ROOT --retry-failed")


def test_actions_and_series_accept_filter_options(spark, run, root, small_feeds):
    run("actions SOURCE ROOT --dividends-only --start 2022-01-01")
    series = pq.read_table(f"{small_feeds}/series_catalog.parquet").to_pylist()[0]
    run(f"series SOURCE ROOT --series {series['series_code']} --end 2022-12-31")
    stored_rows = (
        get_series_table(spark, root, datasets.SERIES_LATEST, series["dataset"])
        .read()
        .collect()
    )
    assert {row.series_code for row in stored_rows} == {series["series_code"]}
    assert max(row.date for row in stored_rows).year == 2022
    assert series["name"] in run(f"export series_latest/{series['dataset']} ROOT")
    assert RunLog(spark, root).read().filter("status = 'success'").count() == 2


def test_backfill_resumes_after_last_loaded_year(run, tmp_path, expected):
    run("backfill treasury_days SOURCE ROOT --last-year 2021")
    assert run("backfill treasury_days SOURCE ROOT") == "years read: 2022 2023\n"
    run(f"export treasury_days ROOT --output {tmp_path}/plain")
    assert_same_rows(pq.read_table(tmp_path / "plain"), expected("load_treasury_days"))


def test_import_casts_parquet_files_to_declared_schema(spark, run, root, tmp_path):
    membership_data = {
        "permno": [7.0, float("nan")],
        "start": ["1993-01-04", "1994-01-03"],
        "ending": [None, "1995-01-02"],
    }
    pq.write_table(pa.table(membership_data), tmp_path / "spells.parquet")
    run(f"import index_membership {tmp_path}/spells.parquet ROOT")
    stored_df = Table.under(spark, root, datasets.INDEX_MEMBERSHIP).read()
    assert collect_sorted_rows(stored_df) == [
        (None, day("1994-01-03"), day("1995-01-02")),
        (7, day("1993-01-04"), None),
    ]


def test_stream_processes_available_data_and_exits(
    spark, run, root, small_feeds, tmp_path, expected
):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{small_feeds}/run_log.parquet", tmp_path / "landing")
    run(f"stream run-health --landing {tmp_path}/landing ROOT")
    assert_same_rows(
        Table.under(spark, root, RUN_HEALTH).read().toArrow(),
        expected("stream_run_health"),
    )


def test_query_prints_or_writes_results(run, tmp_path, expected):
    assert "distinct_values" in run("inspect run_log SOURCE --counts")
    assert "current_members" in run("query membership_summary SOURCE")
    run(f"query monthly_returns SOURCE --output {tmp_path}/result")
    assert_same_rows(pq.read_table(tmp_path / "result"), expected("monthly_returns"))
