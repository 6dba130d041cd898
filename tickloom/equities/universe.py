"""Point-in-time index membership and security names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.equities.returns import with_delistings
from tickloom.functions.market import market_cap
from tickloom.operators.asof import asof_join, build_validity_intervals
from tickloom.operators.filters import in_range, filter_by_values
from tickloom.operators.merge import keep_last
from tickloom.spec import YEAR, TableSpec, columns

PANEL = TableSpec(
    name="point_in_time_panel",
    schema=columns(
        """permno bigint, date date, total_ret double, market_cap double, delisted boolean, ticker string,
        comnam string"""
    ),
    key=("permno", "date"),
    split_by=YEAR,
)

_CLASSIFICATION_COLUMNS = ("exchcd", "shrcd", "siccd")


def filter_overlapping_memberships(
    membership_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the index membership intervals that overlap the period."""
    starts_by_period_end = F.isnotnull("start") & in_range("start", end=end)
    return membership_df.filter(
        starts_by_period_end & (F.isnull("ending") | in_range("ending", start=start))
    )


def filter_period_members(
    daily_df: DataFrame, membership_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the full history of every security that was an index member at any point in the period."""
    return filter_by_values(
        daily_df, "permno", filter_overlapping_memberships(membership_df, start, end)
    )


def with_membership(daily_df: DataFrame, membership_df: DataFrame) -> DataFrame:
    """Add ``is_member``: whether the date falls in one of the security's membership intervals, bounds inclusive."""
    joined_df = asof_join(
        daily_df, _build_membership_history(membership_df), by=["permno"], on="date"
    )
    return joined_df.select(*daily_df.columns, _is_member().alias("is_member"))


def with_names(daily_df: DataFrame, names_df: DataFrame, *fields: str) -> DataFrame:
    """Add ``fields`` from the name record effective on each row's date."""
    return asof_join(
        daily_df, _build_name_history(names_df, *fields), by=["permno"], on="date"
    )


def build_panel(
    daily_df: DataFrame,
    delistings_df: DataFrame,
    membership_df: DataFrame,
    names_df: DataFrame,
) -> DataFrame:
    """Build the ``PANEL`` rows: point-in-time members with delisting-adjusted returns, market caps and names."""
    facts_df = with_delistings(daily_df, delistings_df).select(
        "permno", "date", "total_ret", market_cap().alias("market_cap"), "delisted"
    )
    histories = _build_membership_history(membership_df), _build_name_history(
        names_df, "ticker", "comnam"
    )
    return (
        asof_join(facts_df, *histories, by=["permno"], on="date")
        .filter(_is_member())
        .select(*PANEL.columns)
    )


def build_classification_history(names_df: DataFrame) -> DataFrame:
    """Build validity intervals for each security's exchange, share type and industry."""
    return build_validity_intervals(
        names_df.select("permno", "namedt", *_CLASSIFICATION_COLUMNS),
        _CLASSIFICATION_COLUMNS,
        by=["permno"],
        on="namedt",
    )


def get_current_constituents(
    membership_df: DataFrame, names_df: DataFrame
) -> DataFrame:
    """Return current index members with the start of their open membership interval and latest name and codes."""
    members_df = (
        membership_df.filter(F.isnull("ending"))
        .groupBy("permno")
        .agg(F.min("start").alias("member_since"))
    )
    latest_names_df = keep_last(names_df, ["permno"], ["namedt"]).select(
        "permno", "ticker", "comnam", *_CLASSIFICATION_COLUMNS
    )
    return members_df.join(latest_names_df, "permno", "left")


def compute_yearly_turnover(membership_df: DataFrame) -> DataFrame:
    """Count index entries and exits per year, merging overlapping or adjacent membership intervals."""
    security_window = Window.partitionBy("permno").orderBy("date")
    is_entry = F.coalesce(
        F.datediff("date", F.lag("member_until").over(security_window)) > 1, F.lit(True)
    )
    is_exit = F.coalesce(
        F.datediff(F.lead("date").over(security_window), "member_until") > 1,
        F.lit(True),
    )
    event_dates = F.array(
        F.when(is_entry, F.col("date")),
        F.when(is_exit, F.nullif("member_until", F.lit(date.max))),
    )
    return (
        _build_membership_history(
            membership_df.filter(
                F.isnull("ending") | (F.col("ending") >= F.col("start"))
            )
        )
        .select(event_dates.alias("moves"))
        .select(F.posexplode("moves").alias("is_exit", "day"))
        .filter(F.isnotnull("day"))
        .groupBy(F.year("day").alias("year"))
        .agg(
            F.sum(1 - F.col("is_exit")).alias("entries"),
            F.sum("is_exit").alias("exits"),
        )
    )


def _build_membership_history(membership_df: DataFrame) -> DataFrame:
    """Compute the running maximum end date at each membership start, so overlapping intervals count once."""
    cumulative_window = Window.partitionBy("permno").orderBy("start")
    member_until = F.max(F.coalesce("ending", F.lit(date.max))).over(cumulative_window)
    valid_df = membership_df.filter(F.isnotnull("start"))
    return valid_df.select(
        "permno", F.col("start").alias("date"), member_until.alias("member_until")
    )


def _is_member() -> Column:
    return F.coalesce(F.col("date") <= F.col("member_until"), F.lit(False))


def _build_name_history(names_df: DataFrame, *fields: str) -> DataFrame:
    return names_df.select("permno", F.col("namedt").alias("date"), *fields)
