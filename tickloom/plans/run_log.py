"""Append-only log of all loads under a data root."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.batches import FAILED, SUCCESS, LoadListener, LoadOutcome
from tickloom.sources.feeds import RUN_LOG_PATH
from tickloom.sources.journal import AppendLog
from tickloom.sources.table import Table
from tickloom.spec import columns

LOG_SCHEMA = columns(
    """run_id bigint, dataset string, batch int, ticker string, status string, timestamp timestamp,
    row_count bigint, stored_rows bigint, error_message string"""
)


class RunLog:
    """Writes log entries under a single ``run_id`` and reads entries from all runs."""

    def __init__(
        self, spark: SparkSession, data_root: str, run_id: int | None = None
    ) -> None:
        self.spark = spark
        self.run_id = time.time_ns() // 1000 if run_id is None else run_id
        self._journal = AppendLog(spark, f"{data_root}/{RUN_LOG_PATH}", LOG_SCHEMA)

    def read(self) -> DataFrame:
        return self._journal.read()

    def has_failures(self) -> bool:
        """Return whether any load in this run failed or had a batch rejected."""
        return (
            not self.read()
            .filter((F.col("run_id") == self.run_id) & (F.col("status") == FAILED))
            .isEmpty()
        )

    def record(self, outcome: LoadOutcome, stored_rows: int | None = None) -> None:
        """Append an entry for a load outcome, with the table's row count after the load."""
        entry = {
            **self._entry(outcome),
            "ticker": F.lit(None),
            "stored_rows": F.lit(stored_rows),
        }
        typed_columns = [
            entry[field.name].cast(field.dataType).alias(field.name)
            for field in LOG_SCHEMA
        ]
        self._journal.append(
            self.spark.range(1, numPartitions=1).select(*typed_columns)
        )

    @contextmanager
    def attempt(self, table: Table) -> Iterator[Table]:
        """Log the outcome of an unbatched table load run in this context. Exceptions are logged and re-raised."""
        try:
            yield table
        except Exception as error:
            self.record(LoadOutcome.of_error(table.spec.name, error))
            raise
        self.per_batch(table, LoadOutcome(table.spec.name, SUCCESS))

    def per_batch(self, table: Table, outcome: LoadOutcome) -> None:
        """Log a batch's outcome before the next batch starts. Used as a ``PreparedLoad.run`` listener."""
        self.record(outcome, table.read().count())

    def per_ticker(self, source_df: DataFrame) -> LoadListener:
        """Return a ``PreparedLoad.run`` listener that logs one entry per ticker for each batch of ``source_df``."""

        def record_batch(_: Table, outcome: LoadOutcome) -> None:
            ticker_counts = (
                source_df.filter(F.col("batch") == outcome.batch)
                .groupBy("ticker")
                .count()
            )
            entry = self._entry(outcome)
            entry["row_count"] = F.lit(0) if outcome.error else F.col("count")
            self._journal.append(ticker_counts.withColumns(entry))

        return record_batch

    def _entry(self, outcome: LoadOutcome) -> dict[str, Column]:
        values = {
            "run_id": self.run_id,
            "dataset": outcome.table,
            "batch": outcome.batch,
            "status": outcome.status,
            "timestamp": outcome.finished,
            "row_count": outcome.row_count,
            "stored_rows": None,
            "error_message": outcome.error,
        }
        return {name: F.lit(value) for name, value in values.items()}
