"""Metrics from annual and quarterly statements. Inputs must have one row per company, period and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import month_number
from tickloom.spec import TableSpec, columns

_KEY = ("gvkey", "datadate", "indfmt")

RATIOS = TableSpec(
    name="fundamental_ratios",
    schema=columns(
        """gvkey string, datadate date, indfmt string, market_cap double, pe double, pb double, roe double,
        gross_margin double, net_margin double"""
    ),
    key=_KEY,
)

SHARES = TableSpec(
    name="shares_outstanding",
    schema=columns(
        "freq string, gvkey string, datadate date, indfmt string, shares double, market_cap double"
    ),
    key=("freq", *_KEY),
)


def union_statements(
    annual_df: DataFrame, quarterly_df: DataFrame, **fields: tuple[str, str]
) -> DataFrame:
    """Union annual and quarterly statements, tagging each row with ``freq``.

    ``fields`` maps each output column to its ``(annual, quarterly)`` source columns.
    """

    def align_schema(df: DataFrame, freq: str, source_index: int) -> DataFrame:
        renamed_cols = [
            F.col(source_cols[source_index]).alias(name)
            for name, source_cols in fields.items()
        ]
        return df.select(F.lit(freq).alias("freq"), *_KEY, *renamed_cols)

    return align_schema(annual_df, "A", 0).union(align_schema(quarterly_df, "Q", 1))


def compute_shares_outstanding(
    annual_df: DataFrame, quarterly_df: DataFrame
) -> DataFrame:
    """Build the ``SHARES`` rows: shares outstanding and market cap for each statement."""
    statements_df = union_statements(
        annual_df, quarterly_df, shares=("csho", "cshoq"), price=("prcc_f", "prccq")
    )
    return statements_df.select(
        *SHARES.key, "shares", (F.col("shares") * F.col("price")).alias("market_cap")
    )


def get_latest_statements(annual_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return each company's latest ``limit`` statements, with its total statement count.

    Counting separately lets Spark apply the per-company limit before the shuffle.
    """
    valid_df = annual_df.filter(F.isnotnull("gvkey") & F.isnotnull("datadate"))
    recency_window = Window.partitionBy("gvkey").orderBy(
        F.desc("datadate"), F.asc_nulls_last("indfmt")
    )
    ranked_df = valid_df.select(
        "gvkey",
        F.row_number().over(recency_window).alias("position"),
        "datadate",
        "indfmt",
        F.col("sale").alias("revenue"),
        F.col("ni").alias("net_income"),
    )
    counts_df = valid_df.groupBy("gvkey").agg(F.count("*").alias("statements"))
    return ranked_df.filter(F.col("position") <= limit).join(counts_df, "gvkey")


def ratios(annual_df: DataFrame) -> DataFrame:
    """Build the ``RATIOS`` rows. Division by zero returns null, and negative ratios are preserved."""
    market_cap = F.col("csho") * F.col("prcc_f")
    return annual_df.select(
        *_KEY,
        market_cap.alias("market_cap"),
        F.try_divide(market_cap, "ni").alias("pe"),
        F.try_divide(market_cap, "ceq").alias("pb"),
        F.try_divide("ni", "ceq").alias("roe"),
        F.try_divide(F.col("sale") - F.col("cogs"), "sale").alias("gross_margin"),
        F.try_divide("ni", "sale").alias("net_margin"),
    )


def compute_trailing_twelve_months(
    quarterly_df: DataFrame, annual_df: DataFrame
) -> DataFrame:
    """Compute trailing twelve-month sales and income per quarter, joined to the annual statement of the same date.

    Completeness is checked by calendar month rather than row count, so an older quarter never fills a gap.
    """
    company_window = Window.partitionBy("gvkey", "indfmt")
    ordered_window = company_window.orderBy("month", "datadate")
    before_ttm_window = company_window.orderBy("month").rangeBetween(
        Window.unboundedPreceding, -12
    )
    quarter_count = F.row_number().over(ordered_window) - F.count("*").over(
        before_ttm_window
    )
    ttm_window = ordered_window.rowsBetween(-3, 0)

    def sum_if_complete(name: str) -> Column:
        return F.when(
            (quarter_count == 4) & (F.count(name).over(ttm_window) == 4),
            F.sum(name).over(ttm_window),
        )

    ttm_df = quarterly_df.withColumn("month", month_number("datadate")).select(
        *_KEY,
        quarter_count.alias("quarters"),
        sum_if_complete("saleq").alias("trailing_sales"),
        sum_if_complete("niq").alias("trailing_income"),
    )
    reported_df = annual_df.select(
        *_KEY, F.col("sale").alias("annual_sales"), F.col("ni").alias("annual_income")
    )
    return ttm_df.join(reported_df, list(_KEY), "left")
