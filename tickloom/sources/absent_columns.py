"""Detect columns that are missing from some Parquet files in a directory.

Spark infers the schema from one file and reads columns missing from other files as null, so an upsert would
overwrite valid values. This module reads missing columns as sentinel values instead. The check costs little more
than reading the footers, since column statistics rule out the sentinel in files that contain the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tickloom.functions.values import quoted
from tickloom.operators.conform import MissingColumnsError

# An extreme value per type that never occurs in source data. Booleans have no unused value to act as a sentinel.
_SENTINELS = {
    "smallint": "-32761",
    "int": "-2147483641",
    "bigint": "-9223372036854775801",
    "float": "-3.4028201E38",
    "double": "-1.7976931348623101E308",
    "string": "\U0010ffff absent",
    "date": "+123456-07-08",
    "timestamp": "+123456-07-08 00:00:00Z",
    "timestamp_ntz": "+123456-07-08 00:00:00",
}


def require_in_every_file(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise an error naming the file and columns if a non-empty file under ``path`` is missing ``schema`` columns."""
    df = spark.read.schema(with_sentinel_defaults(schema)).parquet(path)
    if (
        error_row := df.filter(_has_any_sentinel(schema))
        .select(_missing_columns_message(schema))
        .first()
    ):
        raise MissingColumnsError(error_row[0])


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return the schema with each column defaulting to its sentinel when missing from a file."""

    def add_sentinel_default(field: StructField) -> StructField:
        sentinel = _sentinel_sql(field)
        return StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinel} if sentinel else {},
        )

    return StructType(list(map(add_sentinel_default, schema)))


def fail_on_sentinels(df: DataFrame) -> DataFrame:
    """Make the job fail if a file is missing a column. Apply right after a read using ``with_sentinel_defaults``."""
    sentinel_check = F.when(
        _has_any_sentinel(df.schema), F.raise_error(_missing_columns_message(df.schema))
    ).otherwise(True)
    return df.filter(sentinel_check).select(
        *(F.col(quoted(name)).alias(name, metadata={}) for name in df.columns)
    )


def _sentinel_sql(field: StructField) -> str | None:
    data_type = field.dataType
    literal = _SENTINELS.get(data_type.simpleString())
    if isinstance(data_type, DecimalType):
        literal = f"-{'9' * data_type.precision}E-{data_type.scale}"
    return literal and f"CAST('{literal}' AS {data_type.simpleString()})"


def _sentinel_predicates(schema: StructType) -> dict[str, str]:
    return {
        field.name: f"{quoted(field.name)} = {_sentinel_sql(field)}"
        for field in schema
        if _sentinel_sql(field)
    }


def _has_any_sentinel(schema: StructType) -> Column:
    return F.expr(" OR ".join(_sentinel_predicates(schema).values()) or "false")


def _missing_columns_message(schema: StructType) -> Column:
    missing_columns = F.concat_ws(
        ", ",
        *(
            F.when(F.expr(predicate), name)
            for name, predicate in _sentinel_predicates(schema).items()
        ),
    )
    return F.format_string(
        "missing columns: %s in %s", missing_columns, F.col("_metadata.file_path")
    )
