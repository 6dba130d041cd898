"""Helpers for column name quoting, missing values and interpolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(df: DataFrame, column_names: Sequence[str] | None = None) -> DataFrame:
    """Select the given columns (all by default), replacing NaN with null.

    Vendors use NaN for missing data, but Spark treats it as a regular value.
    """

    def build_select_expr(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            return f"nanvl({name}, cast(null as {field.dataType.simpleString()})) as {name}"
        return name

    return df.selectExpr(
        *[build_select_expr(df.schema[name]) for name in column_names or df.columns]
    )


def interpolate(x: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Linearly interpolate at ``x``. If an input is null or ``x0 == x1``, fall back to ``y0``, then ``y1``."""
    return F.coalesce(y0 + (y1 - y0) * F.try_divide(x - x0, x1 - x0), y0, y1)
