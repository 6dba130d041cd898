"""End-to-end ingestion of the data needed to backtest index members over a date range."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.datasets import DISTRIBUTIONS, INDEX_MEMBERSHIP, SERIES_LATEST
from tickloom.equities.universe import filter_overlapping_memberships
from tickloom.operators.joins import filter_by_skewed_values
from tickloom.plans import bars
from tickloom.plans.actions import load_actions
from tickloom.plans.batches import LoadOutcome
from tickloom.plans.data_root import Selection, load_dataset
from tickloom.plans.fundamentals import refresh_fundamentals
from tickloom.plans.run_log import RunLog
from tickloom.session import run_concurrently
from tickloom.sources.feeds import read_current_rows
from tickloom.sources.table import Table

STAGES = ("membership", "bars", "actions", "fundamentals", "series")

logger = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    source_dir: str,
    data_root: str,
    start: date | None = None,
    end: date | None = None,
    *,
    tickers: Sequence[str] | None = None,
    companies: Sequence[str] | None = None,
    series: Sequence[str] | None = None,
    skip: Sequence[str] = (),
) -> RunLog:
    """Run all ``STAGES`` not listed in ``skip`` and return the run log.

    Membership runs first because its table determines which securities' bars and corporate actions are loaded.
    Statements are loaded for all dates. A failure is logged and stops only its own stage. Ingestion is idempotent.
    """
    if unknown := sorted(set(skip) - set(STAGES)):
        raise ValueError(f"unknown stages {unknown}; choose from {', '.join(STAGES)}")
    log = RunLog(spark, data_root)

    def read_memberships() -> DataFrame:
        return Table.under(spark, data_root, INDEX_MEMBERSHIP).read()

    def load_prices() -> None:
        bars.load_bars(
            read_memberships(), source_dir, data_root, start, end, tickers, log
        )
        bars.update_ticker_mapping(spark, data_root, log)

    def load_corporate_actions() -> None:
        distributions = read_current_rows(
            spark, source_dir, DISTRIBUTIONS, null_keys=True
        )
        member_distributions = filter_by_skewed_values(
            distributions,
            "permno",
            filter_overlapping_memberships(read_memberships(), start, end),
        )
        load_actions(member_distributions, data_root, start, end, log)

    series_filter = Selection(start, end, {"series_code": series})
    jobs = {
        "membership": lambda: load_dataset(
            spark, source_dir, data_root, INDEX_MEMBERSHIP, log
        ),
        "bars": load_prices,
        "actions": load_corporate_actions,
        "fundamentals": lambda: refresh_fundamentals(
            spark, source_dir, data_root, companies, log
        ),
        "series": lambda: load_dataset(
            spark, source_dir, data_root, SERIES_LATEST, log, series_filter
        ),
    }

    def run_stage(stage: str) -> None:
        try:
            jobs[stage]()
        except Exception as error:
            logger.exception("%s failed", stage)
            log.record(LoadOutcome.of_error(stage, error))

    for stages in (STAGES[:1], STAGES[1:]):
        run_concurrently(
            spark, run_stage, [stage for stage in stages if stage not in skip]
        )
    return log
