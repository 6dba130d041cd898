"""Append-only Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.conform import cast_to_schema_or_fail
from tickloom.operators.filters import distinct_days, on_days
from tickloom.session import empty_frame
from tickloom.sources.folder import StorageDirectory


class AppendLog:
    """An append-only table with no key. Each append writes its own directory, so jobs can append concurrently."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = StorageDirectory(spark, path)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. Atomic on file systems with atomic directory renames."""
        append_dir = f"append-{uuid4().hex}"
        staging_dir = f"_drafts/{append_dir}"
        cast_to_schema_or_fail(df, self.schema).write.parquet(
            self.folder.path_of(staging_dir), compression="snappy"
        )
        self.folder.publish(staging_dir, append_dir)
        return self._scan(self.folder.path_of(append_dir))

    def read(self) -> DataFrame:
        """Read all appended rows, or return an empty DataFrame if the log doesn't exist."""
        return (
            self._scan(self.folder.path)
            if self.folder.exists()
            else empty_frame(self.spark, self.schema)
        )

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )


class DatePartitionedLog:
    """An append-only log partitioned by date, so the cost of reading a few days doesn't grow with its history.

    Appends are partitioned by month, in directories named for their min and max day, e.g. ``2022-03/07-08-<id>``.
    A read lists only the relevant months and scans only directories whose range includes a requested day.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day_column: str
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.day_column = day_column
        self.folder = StorageDirectory(spark, path)

    def append(self, df: DataFrame) -> list[date | None]:
        """Append rows and return their distinct dates. Months are published one by one, so retries can duplicate rows."""
        append_id = uuid4().hex
        staging_dir = f"_drafts/{append_id}"
        month = F.coalesce(
            F.substring(F.col(self.day_column).cast("string"), 1, 7),
            F.lit(_format_month(None)),
        )
        partitioned_df = (
            cast_to_schema_or_fail(df, self.schema)
            .withColumn("filed", month)
            .hint("rebalance", "filed")
        )
        partitioned_df.sortWithinPartitions("filed", self.day_column).write.parquet(
            self.folder.path_of(staging_dir), partitionBy="filed", compression="snappy"
        )
        days = distinct_days(self._scan([staging_dir]), self.day_column)
        for month in set(map(_format_month, days)):
            month_days = [
                _format_day_of_month(day) for day in days if _format_month(day) == month
            ]
            self.folder.publish(
                f"{staging_dir}/filed={month}",
                f"{month}/{min(month_days)}-{max(month_days)}-{append_id}",
            )
        return days

    def read(self, days: Sequence[date | None]) -> DataFrame:
        """Read all rows for the given days. None selects rows with a null date."""
        directories = []
        for month in set(map(_format_month, days)):
            requested_days = {
                _format_day_of_month(day) for day in days if _format_month(day) == month
            }
            for name in self.folder.children(month):
                min_day, max_day, _ = name.split("-")
                if any(
                    min_day <= day_of_month <= max_day
                    for day_of_month in requested_days
                ):
                    directories.append(f"{month}/{name}")
        return self._scan(directories).filter(on_days(self.day_column, days))

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder.path_of, directories), recursiveFileLookup=True
        )


def _format_month(day: date | None) -> str:
    return day.isoformat()[:7] if day else "undated"


def _format_day_of_month(day: date | None) -> str:
    return day.isoformat()[8:] if day else "00"
