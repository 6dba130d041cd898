"""The command line: ``python -m tickloom <command>``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import all_queries
from tickloom.datasets import (
    DATASETS,
    DISTRIBUTIONS,
    SERIES_DATASETS,
    SERIES_LATEST,
    SERIES_VINTAGES,
)
from tickloom.operators.profile import profile
from tickloom.plans import bars
from tickloom.plans.actions import load_actions
from tickloom.plans.backfill import backfill_from_database, backfill_from_feed
from tickloom.plans.data_root import Selection, load_datasets, preview_datasets
from tickloom.plans.fundamentals import refresh_fundamentals
from tickloom.plans.ingest import STAGES, ingest
from tickloom.plans.run_log import RunLog
from tickloom.plans.series_loads import refresh_series_tables
from tickloom.quality import runs, stored
from tickloom.session import DEFAULT_WORKERS, get_session, materialize
from tickloom.sources import database, pages
from tickloom.sources.feeds import read_current_rows, delivered_rows, read_feed
from tickloom.sources.series_tables import get_series_table
from tickloom.sources.table import Table
from tickloom.streaming import jobs
from tickloom.streaming.landing import Landing

_STREAMS = {
    "quotes": jobs.follow_quotes,
    "vintages": jobs.follow_vintages,
    "bond-bars": jobs.follow_bond_bars,
    "cancellations": jobs.follow_cancellations,
    "run-health": jobs.follow_run_health,
}

_MAX_DISPLAY_ROWS = 50
_TABLE_HELP = "a table under the root, for series one such as series_latest/fx.spot"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load failed or a batch was rejected."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(options.log_level)
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return 0
    return options.command(get_session(options.master), options) or 0


def _load(spark: SparkSession, options: Namespace) -> int:
    """Load the declared datasets from a folder of feeds or from their tables in a database."""
    selection = Selection(
        options.start, options.end, {column: values for column, *values in options.ids}
    )
    chosen = (
        spark,
        options.database or options.source,
        options.root,
        options.only,
        options.skip,
        selection,
    )
    if options.dry_run:
        for table, counts in preview_datasets(*chosen, force=options.force).items():
            print(table, *[f"{action}={count}" for action, count in counts.items()])
        return 0
    outcomes = load_datasets(
        *chosen, together=options.together, force=options.force, workers=options.workers
    )
    return int(any(outcome.error for outcome in outcomes))


def _ingest(spark: SparkSession, options: Namespace) -> int:
    """Load all that a backtest of a period needs: membership, bars, corporate actions, statements and series."""
    lists = {
        name: getattr(options, name)
        for name in ("tickers", "companies", "series", "skip")
    }
    return int(
        ingest(
            spark, options.source, options.root, options.start, options.end, **lists
        ).has_failures()
    )


def _bars(spark: SparkSession, options: Namespace) -> int:
    """Load the price bars of past and present index members, and update the ticker mapping."""
    log = RunLog(spark, options.root)
    tickers = options.tickers
    if options.retry_failed:
        tickers = runs.get_latest_failures(log.read(), bars.DAILY_BARS.name)
    period = (options.start, options.end)
    result = bars.load_member_bars(
        spark,
        options.source,
        options.root,
        *period,
        tickers,
        log,
        dry_run=options.dry_run,
    )
    if options.dry_run:
        _print_changes({bars.DAILY_BARS.name: result})
    else:
        bars.update_ticker_mapping(spark, options.root, log)
    return int(log.has_failures())


def _actions(spark: SparkSession, options: Namespace) -> None:
    """Load dividends and splits into tables of their own."""
    distributions = read_current_rows(
        spark, options.source, DISTRIBUTIONS, null_keys=True
    )
    log = RunLog(spark, options.root)
    switches = {
        name: getattr(options, name)
        for name in ("dividends_only", "splits_only", "dry_run")
    }
    results = load_actions(
        distributions, options.root, options.start, options.end, log, **switches
    )
    if options.dry_run:
        _print_changes(results)


def _fundamentals(spark: SparkSession, options: Namespace) -> int:
    """Load the statements of all or chosen companies, and update their ratios and shares outstanding."""
    log = RunLog(spark, options.root)
    switches = dict.fromkeys(options.skip, False)
    refresh_fundamentals(
        spark, options.source, options.root, options.companies, log, **switches
    )
    return int(log.has_failures())


def _series(spark: SparkSession, options: Namespace) -> None:
    """Refresh the newest values, or the revision history, of chosen economic series."""
    declared = SERIES_VINTAGES if options.vintages else SERIES_LATEST
    if options.files:
        responses = pages.read_response_files(spark, options.files)
    else:
        responses = pages.read_responses(
            spark, options.source, declared.selector["kind"]
        )
    catalog = read_feed(spark, options.source, "series_catalog")
    chosen = (options.series, options.start, options.end)
    results = refresh_series_tables(
        responses, catalog, declared, options.root, *chosen, dry_run=options.dry_run
    )
    if options.dry_run:
        _print_changes(results)


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Upsert a dataset, or one year of it, from a SQL database."""
    dataset = DATASETS[options.dataset]
    with RunLog(spark, options.root).attempt(
        Table.under(spark, options.root, dataset)
    ) as table:
        rows = database.fetch(
            spark,
            options.database,
            options.table or dataset.name,
            dataset,
            options.year,
        )
        table.upsert(materialize(rows, "fetched"))


def _import(spark: SparkSession, options: Namespace) -> None:
    """Upsert plain Parquet files, such as another tool's copy of a dataset."""
    table = _get_table(spark, options.root, options.table)
    with RunLog(spark, options.root).attempt(table):
        table.upsert(spark.read.parquet(*options.files))


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load the years that a dataset still lacks, oldest first."""
    dataset = DATASETS[options.dataset]
    table = Table.under(spark, options.root, dataset)
    with RunLog(spark, options.root).attempt(table):
        if options.database:
            source = options.table or dataset.name
            last_year = options.last_year or date.today().year
            years = backfill_from_database(
                table, options.database, source, last_year, force=options.force
            )
        else:
            delivered = delivered_rows(spark, options.source, dataset)
            years = backfill_from_feed(
                table, delivered, last_year=options.last_year, force=options.force
            )
    print("years read:", *years)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table up to date from files that land in a folder."""
    inputs = [spark, Landing(options.landing, poll_interval=options.poll), options.root]
    if options.job == "vintages":
        if not options.source:
            raise SystemExit(
                "the vintages job needs --source, the folder with the series catalog"
            )
        inputs.append(read_feed(spark, options.source, "series_catalog"))
    _STREAMS[options.job](*inputs)


def _inspect(spark: SparkSession, options: Namespace) -> None:
    """List the columns of a feed or of a database table."""
    if options.database:
        rows = database.open_table(spark, options.database, options.table)
    else:
        rows = read_feed(spark, options.source, options.table)
    if options.counts:
        profile(rows).show(len(rows.columns), truncate=False)
    else:
        print(*[f"{name:24}{kind}" for name, kind in rows.dtypes], sep="\n")
    if options.sample:
        rows.show(3)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Show a stored table, or write it as plain Parquet for other tools."""
    table = _get_table(spark, options.root, options.table)
    _write_or_show(
        table.read(options.start, options.end, commit=options.commit), options.output
    )


def _status(spark: SparkSession, options: Namespace) -> None:
    """Summarise the run log of a data root and list its failures, newest first."""
    log = RunLog(spark, options.root).read()
    counts = runs.status_counts(log).orderBy("dataset", "status")
    counts.show(counts.count(), truncate=False)
    _write_or_show(
        runs.failures(log, "batch", "timestamp").orderBy("timestamp", ascending=False),
        options.output,
    )


def _check(spark: SparkSession, options: Namespace) -> int:
    """Run the after-load checklist on the tables and the log of a data root."""
    report = stored.check_tables(spark, options.root)
    _write_or_show(report, options.output)
    return int(not report.filter("failed_batches > 0").isEmpty())


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on feeds or, if it is an analysis, on a data root."""
    _write_or_show(all_queries()[options.name](spark, options.source), options.output)


def _get_table(spark: SparkSession, data_root: str, name: str) -> Table:
    declared, _, series_dataset = name.partition("/")
    if declared not in DATASETS:
        return Table.open(spark, f"{data_root}/{name}")
    dataset = DATASETS[declared]
    if (dataset in SERIES_DATASETS) != bool(series_dataset):
        raise SystemExit(f"name {_TABLE_HELP}")
    if series_dataset:
        return get_series_table(spark, data_root, dataset, series_dataset)
    return Table.under(spark, data_root, dataset)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _print_changes(previews: Mapping[str, DataFrame]) -> None:
    for name, changes in previews.items():
        print(
            name,
            *[
                f"{action}={count}"
                for action, count in sorted(changes.groupBy("action").count().collect())
            ],
        )


def _database_from(path: str) -> database.Database:
    return database.Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom",
        description="Load, maintain and analyse market data with Spark.",
    )
    parser.add_argument("--master", help="Spark master; by default Spark's own setting")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.set_defaults(command=None)
    commands = parser.add_subparsers(title="commands")
    shared = {
        "--source": {"help": "folder of delivered feeds"},
        "--root": {"help": "folder of stored tables"},
        "--database": {
            "type": _database_from,
            "metavar": "FILE",
            "help": "JSON file of connection settings",
        },
        "--table": {"help": "table in the database; by default the dataset's name"},
        "--output": {
            "help": "write all rows to this new Parquet folder instead of showing some"
        },
        "--start": {"type": date.fromisoformat, "help": "first date, as YYYY-MM-DD"},
        "--end": {"type": date.fromisoformat, "help": "last date, as YYYY-MM-DD"},
        "--tickers": {"nargs": "+", "metavar": "TICKER"},
        "--companies": {"nargs": "+", "metavar": "GVKEY"},
        "--series": {"nargs": "+", "metavar": "CODE"},
        "--dry-run": {
            "action": "store_true",
            "help": "count the changes without making them",
        },
    }

    def command(
        function: Callable, required: str = "", optional: str = "", one_of: str = ""
    ) -> ArgumentParser:
        added = commands.add_parser(
            function.__name__[1:], help=function.__doc__, description=function.__doc__
        )
        added.set_defaults(command=function)
        for flag in required.split() + optional.split():
            added.add_argument(flag, required=flag in required, **shared[flag])
        if one_of:
            group = added.add_mutually_exclusive_group(required=True)
            for flag in one_of.split():
                group.add_argument(flag, **shared[flag])
        return added

    load = command(
        _load, "--root", "--start --end --dry-run", one_of="--source --database"
    )
    load.add_argument(
        "--ids",
        nargs="+",
        action="append",
        default=[],
        metavar=("COLUMN", "VALUE"),
        help="only these",
    )
    load.add_argument(
        "--only",
        nargs="+",
        choices=DATASETS,
        metavar="DATASET",
        help="any of %(choices)s",
    )
    load.add_argument(
        "--skip", nargs="+", choices=DATASETS, metavar="DATASET", default=[]
    )
    load.add_argument(
        "--workers", type=int, default=DEFAULT_WORKERS, help="datasets loaded at once"
    )
    load.add_argument(
        "--together",
        action="store_true",
        help="merge all batches in one rewrite of each table",
    )
    load.add_argument(
        "--force",
        action="store_true",
        help="also load the batches that a table already holds",
    )

    everything = command(
        _ingest, "--source --root", "--start --end --tickers --companies --series"
    )
    everything.add_argument("--skip", nargs="+", choices=STAGES, default=[])

    chosen = command(
        _bars, "--source --root", "--start --end --dry-run"
    ).add_mutually_exclusive_group()
    chosen.add_argument("--tickers", **shared["--tickers"])
    chosen.add_argument(
        "--retry-failed",
        action="store_true",
        help="only tickers whose last load failed",
    )

    kinds = command(
        _actions, "--source --root", "--start --end --dry-run"
    ).add_mutually_exclusive_group()
    kinds.add_argument("--dividends-only", action="store_true")
    kinds.add_argument("--splits-only", action="store_true")

    fundamentals = command(_fundamentals, "--source --root", "--companies")
    fundamentals.add_argument(
        "--skip",
        nargs="+",
        choices=["annual", "quarterly", "ratios", "shares"],
        default=[],
    )

    series = command(_series, "--source --root", "--start --end --series --dry-run")
    series.add_argument(
        "--vintages", action="store_true", help="refresh the revision history instead"
    )
    series.add_argument(
        "--files", help="read responses saved one per file here, instead of the feed"
    )

    fetch = command(_fetch, "--database --root", "--table")
    tabular = [name for name, found in DATASETS.items() if found not in SERIES_DATASETS]
    fetch.add_argument("dataset", choices=tabular)
    fetch.add_argument("--year", type=int)

    plain = command(_import, "--root")
    plain.add_argument("table", help=_TABLE_HELP)
    plain.add_argument("files", nargs="+")

    backfill = command(_backfill, "--root", "--table", one_of="--source --database")
    backfill.add_argument(
        "dataset",
        choices=[name for name, found in DATASETS.items() if found.first_year],
    )
    backfill.add_argument("--last-year", type=int)
    backfill.add_argument(
        "--force", action="store_true", help="load stored years again"
    )

    stream = command(_stream, "--root", "--source")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("--landing", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--poll",
        metavar="INTERVAL",
        help="keep running and look this often, as '5 minutes'",
    )

    inspect = command(_inspect, one_of="--source --database")
    inspect.add_argument("table")
    inspect.add_argument(
        "--counts", action="store_true", help="count values and distinct values"
    )
    inspect.add_argument("--sample", action="store_true", help="show three rows")

    export = command(_export, "--root", "--start --end --output")
    export.add_argument("table", help=_TABLE_HELP)
    export.add_argument(
        "--commit", type=int, help="read the table as it was after this commit"
    )

    command(_status, "--root", "--output")
    command(_check, "--root", "--output")

    query = command(_query, "--source", "--output")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    return parser
