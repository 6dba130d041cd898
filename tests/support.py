"""Helpers shared by the tests."""

from __future__ import annotations

import json
import math
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.spec import Dataset

FEEDS = (
    "stock_days",
    "stock_events",
    "stock_names",
    "index_spells",
    "fundamentals",
    "bond_issues",
    "bond_trades",
    "treasury_days",
    "option_quotes",
    "series_catalog",
    "series_pages",
    "run_log",
)

day = date.fromisoformat


def create_df(
    spark: SparkSession, schema: str | StructType, rows: list[tuple]
) -> DataFrame:
    """A small DataFrame, built through Arrow so that reading it starts no Python workers."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_feeds(output_dir: Path, reference_dir: str, **feeds: tuple) -> str:
    """Write every feed to Parquet using the schemas in ``reference_dir`` and return the output directory.

    Each feed is passed as a tuple: a string of space-separated column names, followed by the rows.
    Omitted feeds are empty and omitted columns are null, except that ``seq`` defaults to the row
    index and ``batch`` to 0.
    """
    for feed in FEEDS:
        header, *rows = feeds.get(feed, [""])
        input_records = [dict(zip(header.split(), row, strict=True)) for row in rows]
        records = [
            {"seq": seq, "batch": 0, **values}
            for seq, values in enumerate(input_records)
        ]
        schema = pq.read_schema(f"{reference_dir}/{feed}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{feed}.parquet"
        )
    return str(output_dir)


def make_response_body(*observations: tuple) -> str:
    """Build a mock JSON response from ``(date, value[, realtime_start[, realtime_end]])`` tuples."""

    def to_record(
        observation_date: date,
        value: float,
        start: date = date.min,
        end: date = date.max,
    ) -> dict[str, str]:
        return {
            "date": str(observation_date),
            "value": str(value),
            "realtime_start": str(start),
            "realtime_end": str(end),
        }

    return json.dumps(
        {"observations": [to_record(*observation) for observation in observations]}
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*column_values),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(statement: str, source_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB with each Parquet file in ``source_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}', can_have_nan = true)"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""

    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype).partition("[")[0]
        )

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, format_type(field.type)) for field in table.schema]

    def is_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
        return left == right

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def load_current_pandas_df(source_dir: str, dataset: Dataset) -> pd.DataFrame:
    """Load the latest record for each key of a dataset using pandas, dropping rows with null keys."""
    pdf = pq.read_table(f"{source_dir}/{dataset.feed}.parquet").to_pandas(
        date_as_object=False
    )
    for column, value in dataset.selector.items():
        pdf = pdf[pdf[column] == value]
    pdf = pdf.rename(columns=dict(dataset.renames)).dropna(subset=list(dataset.key))
    return pdf.sort_values(["batch", "seq"]).drop_duplicates(
        list(dataset.key), keep="last"
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)
