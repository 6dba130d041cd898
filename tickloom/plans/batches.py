"""Load source batches into a table in order, rejecting batches that fail schema validation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.operators.conform import ERROR_COLUMN, conform, cast_to_schema
from tickloom.operators.filters import in_loaded_years
from tickloom.sources.table import WriteStats, Table, build_write_stats_aggregates
from tickloom.spec import ARRIVAL_ORDER, TableSpec

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOutcome:
    """The result of loading one batch. ``batch`` is None when the result applies to the whole load."""

    table: str
    status: str
    batch: int | None = None
    row_count: int | None = None
    error: str | None = None
    finished: datetime = field(default_factory=lambda: datetime.now(UTC))

    @classmethod
    def of_error(cls, table: str, error: Exception) -> LoadOutcome:
        return cls(table, FAILED, error=f"{type(error).__name__}: {error}")


LoadListener = Callable[[Table, LoadOutcome], None]


@dataclass(frozen=True)
class PreparedLoad:
    """Source batches for one table that have been validated but not yet written.

    Attributes:
        rows: The rows of all batches, cast to the table schema.
        checks: The results of ``validate_batches``, one per batch in ascending order.
        order_by: The ordering columns used to deduplicate rows with the same key.
    """

    table: Table
    rows: DataFrame
    checks: Sequence[Row]
    order_by: Sequence[str] = ARRIVAL_ORDER

    def run(
        self,
        listener: LoadListener | None = None,
        *,
        together: bool = False,
        force: bool = False,
    ) -> list[LoadOutcome]:
        """Upsert the valid batches in ascending order and report every batch's outcome to ``listener``.

        Each commit records which batches are loaded. Unless ``force`` is set, the load resumes from the first
        new or changed batch. All later batches are replayed so that their corrections are not overwritten.

        ``together`` merges the batches in a single upsert. This gives the same result with only one rewrite,
        which suits a backlog, but leaves no intermediate state to read between batches.
        """
        pending_checks = self._pending(force)
        if together and pending_checks:
            self._upsert(pending_checks)
        outcomes = []
        for check in self.checks:
            if check in pending_checks and not together:
                self._upsert([check])
            outcomes.append(self._outcome(check, loaded=check in pending_checks))
            if listener:
                listener(self.table, outcomes[-1])
        return outcomes

    def accepted(self) -> DataFrame:
        """Return the rows that an initially empty table would contain after ``run``."""
        return conform(self._rows_of(self._sound()), self.table.spec, self.order_by)

    def changes(self, *, force: bool = False) -> DataFrame:
        """Return each key that ``run`` would write, with its ``action``: insert, update or unchanged."""
        return self.table.preview(self._rows_of(self._pending(force)), self.order_by)

    def preview(self, *, force: bool = False) -> dict[str, int]:
        """Count the keys that ``run`` would insert, update or leave unchanged, and the rows it would reject."""
        action_counts = self.changes(force=force).groupBy("action").count()
        rejected_count = sum(check.row_count for check in self.checks if check.problems)
        return {
            "insert": 0,
            "update": 0,
            "unchanged": 0,
            **dict(action_counts.collect()),
            "rejected": rejected_count,
        }

    def _sound(self) -> list[Row]:
        return [
            check for check in self.checks if check.row_count and not check.problems
        ]

    def _pending(self, force: bool) -> list[Row]:
        loaded_fingerprints = [] if force else self.table.note().get("batches", [])
        return list(
            dropwhile(
                lambda check: _batch_fingerprint(check) in loaded_fingerprints,
                self._sound(),
            )
        )

    def _rows_of(self, checks: Sequence[Row]) -> DataFrame:
        return self.rows.filter(F.col("batch").isin([check.batch for check in checks]))

    def _upsert(self, checks: Sequence[Row]) -> None:
        partitions = sorted(
            {partition for check in checks for partition in check.splits}
        )
        write_stats = WriteStats(partitions, sum(check.key_bytes for check in checks))
        loaded_fingerprints = [
            _batch_fingerprint(check)
            for check in self._sound()
            if check.batch <= checks[-1].batch
        ]
        self.table.upsert(
            self._rows_of(checks),
            self.order_by,
            footprint=write_stats,
            note={"batches": loaded_fingerprints},
        )

    def _outcome(self, check: Row, *, loaded: bool) -> LoadOutcome:
        table_name = self.table.spec.name
        if check.problems:
            error = f"{check.problems} of {check.row_count} rows are invalid, for example: {check.example}"
            logger.warning("%s: batch %s rejected: %s", table_name, check.batch, error)
            return LoadOutcome(table_name, FAILED, check.batch, 0, error)
        if check.row_count and not loaded:
            return LoadOutcome(table_name, SKIPPED, check.batch, 0)
        logger.info(
            "%s: batch %s loaded, %s rows", table_name, check.batch, check.row_count
        )
        return LoadOutcome(table_name, SUCCESS, check.batch, check.row_count)


def prepare_load(table: Table, source_df: DataFrame) -> PreparedLoad:
    """Validate the source batches of a ``Dataset`` against its spec.

    A missing column raises an error. A value that can't be cast to its declared type fails only its own batch.
    """
    typed_df = cast_to_schema(source_df, table.spec.schema, ARRIVAL_ORDER)
    load_predicate = in_loaded_years(table.spec)
    return PreparedLoad(
        table,
        typed_df.filter(load_predicate),
        validate_batches(typed_df, table.spec, load_predicate),
    )


def validate_batches(
    df: DataFrame, spec: TableSpec, load_predicate: Column, per: Sequence[str] = ()
) -> list[Row]:
    """Validate all batches and collect their stats in one pass, returning a summary row per batch and ``per`` group."""
    row_error = F.when(load_predicate, F.col(ERROR_COLUMN))
    checks = df.groupBy(*per, "batch").agg(
        F.count_if(load_predicate).alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(row_error).alias("problems"),
        F.min(row_error).alias("example"),
        *build_write_stats_aggregates(df, spec, load_predicate),
    )
    return sorted(checks.collect(), key=lambda check: check.batch)


def _batch_fingerprint(check: Row) -> list[int]:
    """Return a fingerprint that changes if a batch is resent with different rows (sequence numbers are never reused)."""
    return [check.batch, check.row_count, check.first_seq, check.last_seq]
