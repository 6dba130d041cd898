"""Cleaning and aggregation of bond trade reports.

Counterparty reports, cancellations and reversals all share the original trade's key, so the stored table, which
keeps one row per key, can't distinguish them. These functions therefore operate on the raw reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.datasets import BOND_TRADES
from tickloom.functions.parsing import parse_second_of_day
from tickloom.operators.joins import prefilter
from tickloom.operators.merge import keep_last
from tickloom.operators.ordered import with_preceding_max
from tickloom.spec import ARRIVAL_ORDER, YEAR, TableSpec, columns

VALID_STATUS = "T"
REVERSAL_STATUSES = ("C", "R")

KEY_WITH_SIDE = (*BOND_TRADES.key, "side")

CLEAN_TAPE = TableSpec(
    name="clean_bond_trades",
    schema=columns(
        """cusip_id string, trd_exctn_dt date, trd_exctn_tm string, entrd_vol_qt double, rptd_pr double,
        side string, yld_pt double, asof_cd string"""
    ),
    key=KEY_WITH_SIDE,
    split_by=YEAR,
)

# Each trade's reports are scanned in blocks of at most 2**18 sequence numbers.
_SEQ_BLOCK_BITS = 18


def is_usable() -> Column:
    """Return a predicate for reports with a valid status, non-null CUSIP and date, and positive volume and price."""
    has_cusip_and_date = F.isnotnull("cusip_id") & F.isnotnull("trd_exctn_dt")
    return (
        (F.col("trc_st") == VALID_STATUS)
        & has_cusip_and_date
        & (F.col("entrd_vol_qt") > 0)
        & (F.col("rptd_pr") > 0)
    )


def get_clean_trades(reports: DataFrame) -> DataFrame:
    """Build ``CLEAN_TAPE`` rows by keeping the latest report per trade and side, then dropping unusable ones."""
    return (
        keep_last(reports, KEY_WITH_SIDE, ARRIVAL_ORDER)
        .filter(is_usable())
        .select(*CLEAN_TAPE.columns)
    )


def find_key_collisions(reports: DataFrame) -> DataFrame:
    """Find trade keys with multiple sides or statuses, along with the side and status that deduplication keeps."""
    latest_report = F.max(F.struct(*ARRIVAL_ORDER, "side", "trc_st"))
    return (
        reports.select(*KEY_WITH_SIDE, "trc_st", *ARRIVAL_ORDER)
        .distinct()
        .groupBy(*BOND_TRADES.key)
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct(F.struct("side", "trc_st")).alias("variants"),
            latest_report["side"].alias("kept_side"),
            latest_report["trc_st"].alias("kept_status"),
        )
        .filter(F.col("variants") > 1)
    )


def match_cancellations(reports: DataFrame) -> DataFrame:
    """Match each cancellation or reversal to the latest preceding valid report of its trade (``trade_seq``)."""
    candidates = reports.filter(
        F.col("trc_st").isin(VALID_STATUS, *REVERSAL_STATUSES)
    ).select(*KEY_WITH_SIDE, "trc_st", *ARRIVAL_ORDER)
    cancelled_keys = candidates.filter(F.col("trc_st") != VALID_STATUS).select(
        *KEY_WITH_SIDE
    )
    arrival_order = F.struct(*ARRIVAL_ORDER)
    matched = with_preceding_max(
        prefilter(candidates, cancelled_keys).distinct(),
        "trade",
        F.when(F.col("trc_st") == VALID_STATUS, arrival_order),
        group=KEY_WITH_SIDE,
        order=arrival_order,
        block=F.struct("batch", F.shiftright("seq", _SEQ_BLOCK_BITS)),
    )
    return matched.filter(F.col("trc_st") != VALID_STATUS).select(
        F.col("seq").alias("cancel_seq"),
        "cusip_id",
        "trd_exctn_dt",
        "trc_st",
        F.col("trade.seq").alias("trade_seq"),
    )


def extract_executions(reports: DataFrame) -> DataFrame:
    """Return usable reports with a valid execution time, parsed into the ``second`` of the day.

    The result is not deduplicated: both sides of a trade and any repeated reports produce identical rows.
    """
    second_of_day = parse_second_of_day(F.col("trd_exctn_tm")).alias("second")
    executions = reports.filter(is_usable()).select(
        "cusip_id", "trd_exctn_dt", second_of_day, "entrd_vol_qt", "rptd_pr"
    )
    return executions.filter(F.isnotnull("second"))


def hourly_bars(executed: DataFrame) -> DataFrame:
    """Deduplicate the output of ``extract_executions`` and aggregate it into hourly OHLCV bars per bond.

    Executions within the same second are ordered by ascending price.
    """
    tick = F.struct("second", "rptd_pr")
    return (
        executed.distinct()
        .groupBy(
            "cusip_id", "trd_exctn_dt", F.expr("int(second div 3600)").alias("hour")
        )
        .agg(
            F.count("*").alias("trades"),
            F.sum("entrd_vol_qt").alias("volume"),
            F.min(tick)["rptd_pr"].alias("open"),
            F.max("rptd_pr").alias("high"),
            F.min("rptd_pr").alias("low"),
            F.max(tick)["rptd_pr"].alias("close"),
        )
    )
