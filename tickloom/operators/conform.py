"""Cast input data to a declared schema without silent data loss."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from tickloom.functions.dates import utc_day
from tickloom.functions.parsing import parse_date, parse_number
from tickloom.functions.values import nan_to_null
from tickloom.operators.merge import keep_last
from tickloom.spec import TableSpec

ERROR_COLUMN = "problem"

_INTEGER_BITS = {ShortType(): 16, IntegerType(): 32, LongType(): 64}
_MANTISSA_BITS = {FloatType(): 24, DoubleType(): 53}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


class _Conversion(NamedTuple):
    value: Column
    reason: Column


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any missing columns. The check is case-sensitive."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")


def project_to_schema(
    df: DataFrame, schema: StructType, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the schema's columns in order, followed by ``extra_columns``, and replace NaN with null."""
    columns = list(dict.fromkeys([*schema.fieldNames(), *extra_columns]))
    require_columns(df, columns)
    return nan_to_null(df, columns)


def cast_to_schema(
    df: DataFrame, schema: StructType, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project and cast to the schema, recording each row's first cast error in the ``problem`` column."""
    projected = project_to_schema(df, schema, extra_columns)
    conversions = _build_conversions(df, schema)
    errors = [
        _error_message(name, conversion) for name, conversion in conversions.items()
    ]
    return projected.withColumns(
        {
            **{name: conversion.value for name, conversion in conversions.items()},
            ERROR_COLUMN: F.coalesce(*errors, F.lit(None).cast("string")),
        }
    )


def cast_to_schema_or_fail(
    df: DataFrame, schema: StructType, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project and cast to the schema. An invalid or lossy cast fails the job that evaluates it."""
    projected = project_to_schema(df, schema, extra_columns)
    checked_casts = {
        name: F.when(conversion.reason.isNull(), conversion.value).otherwise(
            F.raise_error(_error_message(name, conversion))
        )
        for name, conversion in _build_conversions(df, schema).items()
    }
    return projected.withColumns(checked_casts) if checked_casts else projected


def conform(df: DataFrame, spec: TableSpec, order_by: Sequence[str] = ()) -> DataFrame:
    """Cast to the table's schema, then deduplicate on the cast key, keeping the last row per key."""
    converted = cast_to_schema_or_fail(df, spec.schema, order_by)
    return keep_last(converted, spec.key, order_by).select(*spec.columns)


def find_type_violations(
    df: DataFrame, schema: StructType, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per invalid or lossy cast, with its ``column_name``, ``value`` as a string and ``reason``."""
    projected = project_to_schema(df, schema, id_columns)
    checks = [
        F.struct(F.lit(name), F.col(name).cast("string"), conversion.reason)
        for name, conversion in _build_conversions(df, schema).items()
    ]
    check_type = "struct<column_name: string, value: string, reason: string>"
    check_array = F.array(*[check.cast(check_type) for check in checks]).cast(
        f"array<{check_type}>"
    )
    return projected.select(*id_columns, F.inline(check_array)).filter(
        F.col("reason").isNotNull()
    )


def _build_conversions(df: DataFrame, schema: StructType) -> dict[str, _Conversion]:
    source_types = {field.name: field.dataType for field in df.schema}
    return {
        field.name: _build_conversion(
            F.col(field.name), source_types[field.name], field.dataType
        )
        for field in schema
        if source_types[field.name] != field.dataType
    }


def _build_conversion(value: Column, source: DataType, target: DataType) -> _Conversion:
    """Build expressions for the cast value and the failure reason, which is null if the cast is lossless.

    Even an ANSI cast truncates fractions, overflows floats to infinity and loses precision on large integers.
    """
    is_number = isinstance(source, (NumericType, StringType))
    reason = F.lit(None)
    if is_number and target in _INTEGER_BITS:
        converted, reason = _to_integer(value, source, target)
    elif is_number and target in _MANTISSA_BITS:
        converted, reason = _to_float(value, source, target)
    elif (source, target) == (StringType(), DateType()):
        converted = parse_date(value)
    elif (source, target) == (TimestampType(), DateType()):
        converted = utc_day(value)
    else:
        converted = value.try_cast(target)
    return _Conversion(
        converted,
        F.coalesce(reason, F.when(value.isNotNull() & converted.isNull(), "format")),
    )


def _to_integer(value: Column, source: DataType, target: DataType) -> _Conversion:
    number = exact = value
    if source == StringType():
        number = parse_number(value)
        exact = F.when(number.isNotNull(), value.try_cast("decimal(38, 18)"))
    converted = exact.try_cast(target)
    limit = 2 ** (_INTEGER_BITS[target] - 1)
    out_of_range = (number.isNotNull() & converted.isNull()) | ~exact.between(
        -limit, limit - 1
    )
    if source in _MANTISSA_BITS:
        # In floating point, the maximum integer can be indistinguishable from the maximum plus one.
        out_of_range |= value >= float(limit)
    return _Conversion(
        converted, F.when(out_of_range, "range").when(exact != converted, "fraction")
    )


def _to_float(value: Column, source: DataType, target: DataType) -> _Conversion:
    number = parse_number(value) if source == StringType() else value
    converted = number.cast(target)
    reason = F.when((F.abs(converted) == float("inf")) & (converted != number), "range")
    if isinstance(source, IntegralType):
        max_exact_int = 2 ** _MANTISSA_BITS[target]
        reason = F.when(~value.between(-max_exact_int, max_exact_int), "precision")
    return _Conversion(converted, reason)


def _error_message(name: str, conversion: _Conversion) -> Column:
    return F.concat(
        F.lit(f"{name} = "),
        F.col(name).cast("string"),
        F.lit(" doesn't convert: "),
        conversion.reason,
    )
