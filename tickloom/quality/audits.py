"""Consistency audits that reconcile related records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.market import closing_price, is_split
from tickloom.operators.merge import keep_last

SPLIT_TOLERANCE = 0.001
RETURN_TOLERANCE = 0.001


def find_corrections(
    source_df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per value changed by a later batch. All ``value_columns`` must have the same type."""
    versions = keep_last(source_df, [*key_columns, "batch"], ["seq"])
    previous_version = F.lag(F.struct("batch", *value_columns)).over(
        Window.partitionBy(*key_columns).orderBy("batch")
    )
    changes = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("previous.batch").alias("previous_batch"),
            F.col("previous")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in value_columns
    ]
    return (
        versions.withColumn("previous", previous_version)
        .filter(F.isnotnull("previous"))
        .select(*key_columns, "batch", F.inline(F.array(*changes)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_split_mismatches(
    daily_prices: DataFrame, distributions: DataFrame
) -> DataFrame:
    """Find days where the cumulative split factor's change doesn't match the splits reported since the prior day."""
    factors = daily_prices.filter(F.col("cfacshr") > 0).select(
        "permno", "date", F.struct("date", "cfacshr").alias("day")
    )
    splits = (
        distributions.filter(is_split() & F.isnotnull("permno") & F.isnotnull("date"))
        .groupBy("permno", "date")
        .agg(
            F.product(1 + F.col("facshr")).alias("ratio"), F.count("*").alias("events")
        )
    )
    # Sort splits before same-day factor rows, so a split shares its previous date with the row that should reflect it.
    preceding_window = (
        Window.partitionBy("permno")
        .orderBy("date", F.isnotnull("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor_changes = (
        factors.unionByName(splits, allowMissingColumns=True)
        .withColumn("previous", F.last("day", ignorenulls=True).over(preceding_window))
        .groupBy("permno", F.col("previous.date").alias("previous_date"))
        .agg(
            F.max("day.date").alias("date"),
            F.max(F.col("previous.cfacshr") / F.col("day.cfacshr")).alias("implied"),
            F.coalesce(F.product("ratio"), F.lit(1.0)).alias("reported"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("splits"),
        )
    )
    return factor_changes.filter(
        F.abs(F.col("implied") - F.col("reported")) > SPLIT_TOLERANCE
    ).select("permno", "date", "previous_date", "implied", "reported", "splits")


def find_bar_violations(daily_prices: DataFrame) -> DataFrame:
    """Return one row per daily bar and violated ``rule``, with the ``found`` and ``expected`` values.

    Open and close must lie between low and high, and the price return must match the relative change in the
    split-adjusted close. The return is checked only when the previous row is from the previous weekday.
    """
    window = Window.partitionBy("permno").orderBy("date")
    adjusted_close = F.when(
        (closing_price() > 0) & (F.col("cfacshr") > 0),
        closing_price() / F.col("cfacshr"),
    )
    is_consecutive = F.datediff("date", F.lag("date").over(window)) <= F.when(
        F.weekday("date") == 0, 3
    ).otherwise(1)
    implied_return = F.when(
        is_consecutive, adjusted_close / F.lag(adjusted_close).over(window) - 1
    )
    low, high = F.col("low"), F.col("high")

    def get_violated_bound(price: Column) -> Column:
        return F.when(price < low, low).when(price > high, high)

    has_return_mismatch = F.abs(F.col("retx") - F.col("implied")) > RETURN_TOLERANCE
    rules = {
        "low_above_high": (low, F.when(low > high, high)),
        "open_outside_range": (F.col("open"), get_violated_bound(F.col("open"))),
        "close_outside_range": (closing_price(), get_violated_bound(closing_price())),
        "return_mismatch": (
            F.col("retx"),
            F.when(has_return_mismatch, F.col("implied")),
        ),
    }
    rule_structs = [
        F.struct(
            F.lit(rule).alias("rule"), actual.alias("found"), expected.alias("expected")
        )
        for rule, (actual, expected) in rules.items()
    ]
    results = daily_prices.withColumn("implied", implied_return).select(
        "permno", "date", F.inline(F.array(*rule_structs))
    )
    return results.filter(F.isnotnull("expected"))
