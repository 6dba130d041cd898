"""Test streaming jobs with late and duplicate input, and with crashes between a write and its checkpoint."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import day, create_df, collect_sorted_rows
from tickloom.sources.pages import RESPONSE_SCHEMA
from tickloom.sources.table import Table
from tickloom.streaming import jobs
from tickloom.streaming.landing import Landing

MONDAY = day("2022-03-07")
TUESDAY = day("2022-03-08")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to the landing zone, runs a job on all available data and returns its table."""

    def land_and_run(job, schema, rows, **job_kwargs):
        create_df(spark, schema, rows).coalesce(1).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        return job(spark, Landing(f"{tmp_path}/landing"), str(tmp_path), **job_kwargs)

    return land_and_run


def make_trade_report(
    seq, time="09:05:00", price=100.0, status="T", side="B", executed=MONDAY, batch=0
):
    return (seq, batch, "BOND", executed, time, 1000.0, price, None, side, None, status)


def make_quote(seq, batch, bid, quote_date=MONDAY):
    return (seq, batch, 1, quote_date, TUESDAY, "C", 50.0, bid, *[None] * 8)


def test_late_arriving_quote_does_not_overwrite_newer_quote(spark, deliver, tmp_path):
    deliver(
        jobs.follow_quotes,
        jobs.QUOTE_FEED_SCHEMA,
        [make_quote(1, 2, 2.0), make_quote(2, 0, 9.0, day("1995-12-31"))],
    )
    table = deliver(jobs.follow_quotes, jobs.QUOTE_FEED_SCHEMA, [make_quote(5, 1, 1.0)])
    assert collect_sorted_rows(table.read().select("best_bid")) == [(2.0,)]

    commits = table.commits()
    jobs.follow_quotes(spark, Landing(f"{tmp_path}/landing"), str(tmp_path))
    assert table.commits() == commits


@pytest.mark.parametrize("column", ["best_bid", "date"])
def test_missing_column_fails_stream_and_leaves_table_unchanged(
    spark, deliver, tmp_path, column
):
    table = deliver(jobs.follow_quotes, jobs.QUOTE_FEED_SCHEMA, [make_quote(1, 0, 2.0)])
    create_df(spark, jobs.QUOTE_FEED_SCHEMA, [make_quote(2, 1, 3.0)]).drop(
        column
    ).write.parquet(f"{tmp_path}/landing/next")
    with pytest.raises(StreamingQueryException, match=f"missing columns: {column} in"):
        jobs.follow_quotes(spark, Landing(f"{tmp_path}/landing"), str(tmp_path))
    assert collect_sorted_rows(table.read().select("best_bid")) == [(2.0,)]


def test_bond_bars_include_late_reports_and_ignore_duplicates(deliver):
    deliver(
        jobs.follow_bond_bars,
        jobs.TRADE_FEED_SCHEMA,
        [
            make_trade_report(1),
            make_trade_report(2, executed=TUESDAY),
            make_trade_report(3, "noon"),
        ],
    )
    late_reports = [
        make_trade_report(4, "9:05:00", side="S"),
        make_trade_report(5, "9:00:00", 101.0),
        make_trade_report(6, "9:00:00", 102.0),
    ]
    table = deliver(jobs.follow_bond_bars, jobs.TRADE_FEED_SCHEMA, late_reports)
    assert collect_sorted_rows(table.read().drop("cusip_id", "year")) == [
        (MONDAY, 9, 3, 3000.0, 101.0, 102.0, 100.0, 100.0),
        (TUESDAY, 9, 1, 1000.0, 100.0, 100.0, 100.0, 100.0),
    ]


def test_cancellation_matches_late_arriving_trade(deliver):
    cancellations = [
        make_trade_report(10, status="C", batch=1),
        make_trade_report(11, status="R", executed=None, batch=1),
    ]
    table = deliver(jobs.follow_cancellations, jobs.TRADE_FEED_SCHEMA, cancellations)
    assert collect_sorted_rows(table.read().select("cancel_seq", "trade_seq")) == [
        (10, None),
        (11, None),
    ]

    trades = [
        make_trade_report(1),
        make_trade_report(2**40),
        make_trade_report(12, batch=1),
        make_trade_report(9, side="S", batch=1),
        make_trade_report(3, executed=None),
    ]
    table = deliver(jobs.follow_cancellations, jobs.TRADE_FEED_SCHEMA, trades)
    assert collect_sorted_rows(table.read().select("cancel_seq", "trade_seq")) == [
        (10, 2**40),
        (11, 3),
    ]


def test_micro_batch_replay_after_crash_is_idempotent(deliver, monkeypatch):
    def make_log_entry(run_id, status):
        return (
            run_id,
            "bars",
            None,
            status,
            datetime(2022, 3, 7, 23, 59, tzinfo=UTC),
            10,
            None,
        )

    def upsert_then_crash(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        raise OSError("power cut")

    original_upsert = Table.upsert
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "upsert", upsert_then_crash)
        deliver(
            jobs.follow_run_health,
            jobs.LOG_FEED_SCHEMA,
            [make_log_entry(1, "success"), make_log_entry(2, "failed")],
        )
    table = deliver(
        jobs.follow_run_health,
        jobs.LOG_FEED_SCHEMA,
        [make_log_entry(3, "success"), make_log_entry(4, "FAILED")],
    )
    assert collect_sorted_rows(table.read()) == [("bars", MONDAY, 4, 1, 20, True)]


def test_quarantines_malformed_records_and_loads_valid_ones(spark, deliver, tmp_path):
    # All responses, including the malformed ones, are synthetic.
    observation_template = '{"date": "2022-01-01", "realtime_start": "2022-02-01", "realtime_end": "9999-12-31", "value": "%s"}'
    bodies = [
        '{"observations": [%s, %s]}'
        % (observation_template % "1.5", observation_template % "n/a"),
        '{"observations": [',
    ]
    catalog_schema = (
        "series_code string, dataset string, name string, description string"
    )
    table = deliver(
        jobs.follow_vintages,
        RESPONSE_SCHEMA,
        [(seq, 0, "007", "vintages", 0, 0, body) for seq, body in enumerate(bodies)],
        catalog=create_df(
            spark, catalog_schema, [("007", "macro.rates", "rate", "A rate")]
        ),
    )
    assert collect_sorted_rows(
        table.read().select("series_code", "value", "category")
    ) == [("007", 1.5, "rate")]
    quarantined_df = Table.under(spark, str(tmp_path), jobs.QUARANTINE).read()
    assert collect_sorted_rows(quarantined_df.select("seq", "position", "reason")) == [
        (0, 1, "value"),
        (1, -1, "page"),
    ]


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path):
    for seq in range(2):
        quotes_df = create_df(
            spark, jobs.QUOTE_FEED_SCHEMA, [make_quote(seq, 0, float(seq))]
        )
        quotes_df.coalesce(1).write.parquet(f"{tmp_path}/landing", mode="append")
    table = jobs.follow_quotes(
        spark, Landing(f"{tmp_path}/landing", max_bytes_per_increment=1), str(tmp_path)
    )
    assert table.commits() == [0, 1, 2]
    assert collect_sorted_rows(table.read().select("best_bid")) == [(1.0,)]
