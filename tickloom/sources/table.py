"""Keyed Parquet tables with atomic upserts.

Overwriting a Parquet directory in place loses data if the job fails midway. Instead, every write goes to a new
directory and takes effect through a small commit file that lists the active directories::

    stock_days/
        _data/write=1-9f2c/year=2022/part-....snappy.parquet
        _data/write=1-9f2c/year=2023/...    March is superseded
        _data/write=2-41ab/year=2023/...    holds March only
        _commits/00000002.json              March 2023 from the second write, the rest from the first

A commit maps each logical partition (a *split* in the API) to a directory, and a write replaces whole partitions.
A table with a directory per year has monthly logical partitions, so a correction rewrites only one month. Files
are sorted by date, which lets readers skip a directory's superseded months.

Data files are never modified, moved or deleted. Readers get snapshot isolation, a failed write leaves only an
orphaned directory, and all earlier snapshots remain readable. Each table supports one writer at a time. The
underscore prefixes make a plain Parquet read of the table directory fail instead of mixing snapshots.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tickloom.operators import joins
from tickloom.operators.conform import conform, cast_to_schema_or_fail
from tickloom.operators.filters import (
    in_covering_ranges,
    distinct_days,
    in_months,
    in_range,
)
from tickloom.operators.merge import (
    classify_changes,
    keep_last,
    merge_by_version,
    merge_new_wins,
)
from tickloom.session import empty_frame, scratch_dir
from tickloom.sources.folder import StorageDirectory
from tickloom.spec import DAY, MONTH, PERIOD_PREFIX_LENGTHS, YEAR, TableSpec

_DATA_DIR = "_data"
_COMMITS_DIR = "_commits"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_PARTITION_VALUE_LENGTH = 64

# Partition value for rows with a null year or partition column, and for an unpartitioned table's only partition.
_NULL_PARTITION_VALUE = ""

# An upsert writes rows from unexpected months under this year so that they can be detected.
_SENTINEL_YEAR = 2**31 - 1


class TableError(RuntimeError):
    """Raised when a directory doesn't contain the requested table, or on a concurrent write conflict."""


class WriteStats(NamedTuple):
    """The partitions affected by incoming rows and, if known, the rows' total key size and dates."""

    splits: Sequence[str]
    key_bytes: float = math.inf
    days: Sequence[date | None] = ()

    @classmethod
    def of_rows(cls, spec: TableSpec, df: DataFrame) -> WriteStats:
        """Compute the stats in a single pass over ``df``."""
        return cls(
            *df.agg(*build_write_stats_aggregates(df, spec, F.lit(True))).first()
        )

    @classmethod
    def of_days(cls, spec: TableSpec, days: Sequence[date | None]) -> WriteStats:
        """Derive the stats from the rows' dates. The table must be date-partitioned or unpartitioned."""
        partitions = {
            (
                _format_period(spec, day)
                if day and spec.split_by
                else _NULL_PARTITION_VALUE
            )
            for day in days
        }
        return cls(sorted(partitions), days=days)


class _Snapshot(NamedTuple):
    """Table state at a commit: each partition's directory. ``trimmed`` lists the partially superseded directories."""

    commit: int
    folders: Mapping[str, str]
    trimmed: Collection[str]
    note: dict

    def touched_by(self, footprint: WriteStats) -> list[str]:
        return [
            partition for partition in footprint.splits if partition in self.folders
        ]

    def followed_by(self, written_dirs: Mapping[str, str], note: dict) -> _Snapshot:
        active_dirs = {**self.folders, **written_dirs}
        superseded_dirs = {
            *self.trimmed,
            *(self.folders[p] for p in written_dirs if p in self.folders),
        }
        return _Snapshot(
            self.commit + 1,
            active_dirs,
            sorted(superseded_dirs.intersection(active_dirs.values())),
            note,
        )


_EMPTY_SNAPSHOT = _Snapshot(0, {}, [], {})


def build_write_stats_aggregates(
    df: DataFrame, spec: TableSpec, condition: Column
) -> list[Column]:
    """Build ``WriteStats`` aggregates for rows matching ``condition``, so they can share a pass with other checks."""
    partition = _build_partition_column(spec).cast("string")
    if spec.split_by == YEAR:
        partition = F.concat(
            partition, F.lit("-"), F.month(spec.date_column).cast("string")
        )
    partition = F.coalesce(partition, F.lit(_NULL_PARTITION_VALUE))
    return [
        F.collect_set(F.when(condition, partition)).alias("splits"),
        F.coalesce(
            F.sum(F.when(condition, joins.estimate_row_bytes(df, spec.key))), F.lit(0)
        ).alias("key_bytes"),
    ]


class Table:
    """A table defined by ``spec`` and stored at ``path``. Nothing is created until the first write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = StorageDirectory(spark, path)
        self._data = StorageDirectory(spark, self.folder.path_of(_DATA_DIR))
        self._commits: list[int] = []

    @classmethod
    def under(cls, spark: SparkSession, data_root: str, spec: TableSpec) -> Table:
        """Return the table at its default location under a data root."""
        return cls(spark, f"{data_root}/{spec.name}", spec)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table using the spec from its latest commit."""
        commits_dir = StorageDirectory(spark, f"{path}/{_COMMITS_DIR}")
        commits = commits_dir.children()
        if not commits:
            raise TableError(f"there is no table at {path}")
        return cls(
            spark,
            path,
            TableSpec.from_description(commits_dir.read_json(commits[-1])["table"]),
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession, spec: TableSpec) -> Table:
        """Return a new, not yet written table in the session's shared scratch space."""
        return cls(spark, scratch_dir(spark, spec.name), spec)

    def read(
        self,
        start: date | None = None,
        end: date | None = None,
        *,
        year: int | None = None,
        commit: int | None = None,
    ) -> DataFrame:
        """Read the table, adding a ``year`` column if it is partitioned by year.

        ``start`` and ``end`` (inclusive), or ``year``, filter on the key's first date column; other date partitions
        are pruned without being listed. ``commit`` reads an earlier snapshot. A missing table reads as empty.
        """
        if year is not None:
            if start or end:
                raise ValueError("ask for a year or for a date range, not for both")
            start, end = date(year, 1, 1), date(year, 12, 31)
        snapshot = self._state(commit)
        if start is None and end is None:
            return self._scan(snapshot, snapshot.folders)
        partitions = snapshot.folders
        if self.spec.split_by in PERIOD_PREFIX_LENGTHS:
            first, last = (
                _parse_period(_format_period(self.spec, day))
                for day in (start or date.min, end or date.max)
            )
            partitions = [
                p for p in partitions if p and first <= _parse_period(p) <= last
            ]
        return self._scan(snapshot, partitions).filter(
            in_range(self.spec.date_column, start, end)
        )

    def commits(self) -> list[int]:
        """Return the available commit numbers, oldest first. Commit 0 is the empty table."""
        if not self._commits:
            self._commits = [
                int(name.removesuffix(".json"))
                for name in self.folder.children(_COMMITS_DIR)
            ]
        while self._commits and self.folder.exists(
            _commit_file_path(self._commits[-1] + 1)
        ):
            self._commits.append(self._commits[-1] + 1)
        return list(self._commits)

    def note(self) -> dict:
        """Return the commit metadata last set by an upsert, such as load progress. ``replace`` clears it."""
        return dict(self._state().note)

    def years(self) -> list[int]:
        """Return the years that have stored rows."""
        if self.spec.split_by not in PERIOD_PREFIX_LENGTHS:
            raise ValueError(f"{self.spec.name} isn't split by a period")
        return sorted(
            {
                _parse_period(partition)[0]
                for partition in self._state().folders
                if partition
            }
        )

    def unused_folders(self, keep_commits: int = 1) -> list[str]:
        """List directories not referenced by the latest ``keep_commits`` snapshots, for a retention policy to expire.

        In-progress writes count as unreferenced, so call this only when no job is writing.
        """
        referenced = {
            name
            for commit in self.commits()[-keep_commits:]
            for name in self._state(commit).folders.values()
        }
        referenced_parents = {
            name.partition("/")[0] for name in referenced
        } - referenced
        candidates = set(self._data.children()) - referenced_parents
        candidates.update(
            name
            for write_dir in referenced_parents
            for name in self._splits_in(write_dir).values()
        )
        return [self._data.path_of(name) for name in sorted(candidates - referenced)]

    def upsert(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        *,
        footprint: WriteStats | None = None,
        note: dict | None = None,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Insert rows with new keys and replace rows with existing keys. The operation is idempotent.

        Args:
            df: Incoming rows with all columns in the spec. A value that can't be cast fails the whole upsert.
                It is evaluated more than once, so a source that can change must be materialized first.
            order_by: Ordering columns used to deduplicate rows of ``df`` that share a key.
            footprint: Precomputed write stats, which save a pass over ``df``.
            note: Metadata that replaces the table's ``note`` in the same commit as the rows.
            before_commit: Callback that receives the table's pending contents and can raise to abort the upsert.
        """
        spec, snapshot = self.spec, self._state()
        order_by = spec.versioned_by or order_by
        df = cast_to_schema_or_fail(df, spec.schema, order_by)
        footprint = footprint or WriteStats.of_rows(spec, df)
        if not footprint.splits:
            return
        written_dirs = self._write(
            self._merge(snapshot, df, order_by, footprint), snapshot, footprint.splits
        )
        next_snapshot = snapshot.followed_by(
            written_dirs, snapshot.note if note is None else note
        )
        if before_commit:
            before_commit(self._scan(next_snapshot, next_snapshot.folders))
        self._commit(next_snapshot)

    def preview(self, df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Return each key in ``df`` with the ``action`` that ``upsert`` would take, without writing anything."""
        df = cast_to_schema_or_fail(df, self.spec.schema, order_by)
        snapshot = self._state()
        existing_df = self._scan(
            snapshot, snapshot.touched_by(WriteStats.of_rows(self.spec, df))
        )
        return classify_changes(
            existing_df, conform(df, self.spec, order_by), self.spec.key
        )

    def replace(self, df: DataFrame, *, keep_other_splits: bool = False) -> None:
        """Overwrite the table with ``df``, which must have one row per key.

        With ``keep_other_splits``, overwrite only the physical partitions (e.g. whole years) present in ``df``.
        """
        snapshot = self._state()
        written_dirs = self._write(
            cast_to_schema_or_fail(df, self.spec.schema), snapshot
        )
        self._commit(
            (
                snapshot if keep_other_splits else snapshot._replace(folders={})
            ).followed_by(written_dirs, note={})
        )

    def _merge(
        self,
        snapshot: _Snapshot,
        df: DataFrame,
        order_by: Sequence[str],
        footprint: WriteStats,
    ) -> DataFrame:
        """Return the merged contents of the affected partitions, shuffling as few existing rows as possible."""
        spec = self.spec
        affected_partitions = snapshot.touched_by(footprint)
        if not affected_partitions:
            return keep_last(df, spec.key, order_by).select(*spec.columns)
        existing_df = self._scan(snapshot, affected_partitions).select(*spec.columns)
        merge = merge_by_version if spec.versioned_by else merge_new_wins
        can_broadcast_keys = footprint.key_bytes <= joins.BROADCAST_BYTES
        if can_broadcast_keys or not spec.key_dates:
            return merge(
                existing_df, df, spec.key, order_by, broadcast_keys=can_broadcast_keys
            )
        may_match = in_covering_ranges(
            spec.date_column, footprint.days or distinct_days(df, spec.date_column)
        )
        return existing_df.filter(~may_match).unionByName(
            merge(existing_df.filter(may_match), df, spec.key, order_by)
        )

    def _state(self, commit: int | None = None) -> _Snapshot:
        commits = self.commits()
        if commit is not None and commit not in commits:
            raise TableError(f"{self.folder.path} has no commit {commit}")
        if not commits:
            if any(
                name == _DATA_DIR or not name.startswith(("_", "."))
                for name in self.folder.children()
            ):
                raise TableError(
                    f"{self.folder.path} holds files but no commit: it is damaged or no table"
                )
            return _EMPTY_SNAPSHOT
        commit = commits[-1] if commit is None else commit
        record = self.folder.read_json(_commit_file_path(commit))
        self._check_declaration(record["table"])
        return _Snapshot(
            commit,
            self._by_split(record["folders"]),
            record.get("trimmed", []),
            record["note"],
        )

    def _check_declaration(self, stored_spec: dict) -> None:
        """Check spec compatibility. Schema evolution may only add columns, which read as null for existing rows."""
        current_spec = self.spec.describe()
        same_layout = all(
            stored_spec[field] == current_spec[field] for field in ("key", "split_by")
        )
        if not (
            same_layout
            and stored_spec["columns"].items() <= current_spec["columns"].items()
        ):
            raise TableError(
                f"{self.folder.path} was written as {stored_spec}, which doesn't fit {current_spec}"
            )

    def _scan(self, snapshot: _Snapshot, partitions: Iterable[str]) -> DataFrame:
        """Read partitions using one scan for fully selected directories and a filtered scan per write for the rest."""
        partitions = set(partitions)
        partial_dirs = {
            *snapshot.trimmed,
            *(name for p, name in snapshot.folders.items() if p not in partitions),
        }
        full_dirs = set()
        months_by_write = defaultdict(list)
        for partition in sorted(partitions):
            if snapshot.folders[partition] in partial_dirs:
                months_by_write[snapshot.folders[partition].partition("/")[0]].append(
                    partition
                )
            else:
                full_dirs.add(snapshot.folders[partition])
        scans = (
            [self._scan_folders(full_dirs)] if full_dirs or not months_by_write else []
        )
        for months in months_by_write.values():
            df = self._scan_folders(
                {snapshot.folders[partition] for partition in months}
            )
            scans.append(
                df.filter(in_months(self.spec.date_column, map(_parse_period, months)))
            )
        return reduce(DataFrame.union, scans)

    def _scan_folders(self, directories: Iterable[str]) -> DataFrame:
        schema = StructType(list(self.spec.schema))
        if self.spec.split_by == YEAR:
            schema.add(YEAR, IntegerType())
        paths = [self._data.path_of(name) for name in sorted(directories)]
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*paths).select(*schema.fieldNames())

    def _write(
        self,
        df: DataFrame,
        snapshot: _Snapshot,
        expected: Collection[str] | None = None,
    ) -> dict[str, str]:
        """Write ``df`` to a new directory and return a partition-to-directory mapping.

        If ``expected`` is given, every row must belong to one of those partitions.
        """
        if snapshot.commit == 0 and not self.commits():
            self._commit(_EMPTY_SNAPSHOT)
        write_dir = f"write={snapshot.commit + 1}-{uuid4().hex[:12]}"
        if self.spec.split_by is None:
            df.write.parquet(self._data.path_of(write_dir), compression="snappy")
            return {_NULL_PARTITION_VALUE: write_dir}
        partition_col = (
            YEAR if self.spec.split_by == YEAR else f"by_{self.spec.split_by}"
        )
        value = _build_partition_column(self.spec)
        if partition_col == YEAR and expected is not None:
            is_expected_month = in_months(
                self.spec.date_column, [_parse_period(p) for p in expected if p]
            )
            value = F.when(value.isNull() | is_expected_month, value).otherwise(
                _SENTINEL_YEAR
            )
        output_df = df.withColumn(partition_col, value)
        if partition_col == YEAR:
            output_df = output_df.sortWithinPartitions(YEAR, self.spec.date_column)
        elif self.spec.split_by in (MONTH, DAY):
            # Rebalance so that each task doesn't write a small file to each of the many partition directories.
            output_df = output_df.hint("rebalance", partition_col)
        output_df.write.partitionBy(partition_col).parquet(
            self._data.path_of(write_dir), compression="snappy"
        )

        actual_dirs = self._by_split(self._splits_in(write_dir))
        written_dirs = (
            actual_dirs
            if expected is None
            else {p: actual_dirs[p] for p in expected if p in actual_dirs}
        )
        if set(written_dirs.values()) != set(actual_dirs.values()):
            raise TableError(
                f"the rows for {self.folder.path} changed after they were measured"
            )
        return written_dirs

    def _by_split(self, directories: Mapping[str, str]) -> dict[str, str]:
        """Map logical partitions to directories, expanding each year into its twelve months."""
        partition_dirs = {}
        for partition, name in directories.items():
            is_year = (
                self.spec.split_by == YEAR
                and partition
                and len(_parse_period(partition)) == 1
            )
            partition_dirs |= (
                {f"{partition}-{month}": name for month in range(1, 13)}
                if is_year
                else {partition: name}
            )
        return partition_dirs

    def _splits_in(self, write_dir: str) -> dict[str, str]:
        return {
            _parse_partition_value(child): f"{write_dir}/{child}"
            for child in self._data.children(write_dir)
            if "=" in child
        }

    def _commit(self, snapshot: _Snapshot) -> None:
        record = {
            "table": self.spec.describe(),
            "folders": snapshot.folders,
            "trimmed": snapshot.trimmed,
            "note": snapshot.note,
        }
        try:
            self.folder.create_json(_commit_file_path(snapshot.commit), record)
        except FileExistsError as error:
            raise TableError(
                f"another job wrote to {self.folder.path} meanwhile; run this one again"
            ) from error


def _commit_file_path(commit: int) -> str:
    return f"{_COMMITS_DIR}/{commit:08d}.json"


def _build_partition_column(spec: TableSpec) -> Column:
    """Build the expression for a row's partition directory value.

    Values that can't be used as directory names are hashed, so the source column is kept in the data files.
    """
    if spec.split_by is None:
        return F.lit(None)
    if spec.split_by == YEAR:
        # Spark sorts all rows by the partition value before writing, which is much cheaper for an integer.
        return F.year(spec.date_column)
    if spec.split_by in PERIOD_PREFIX_LENGTHS:
        return F.substring(
            F.col(spec.date_column).cast("string"),
            1,
            PERIOD_PREFIX_LENGTHS[spec.split_by],
        )
    encoded = F.url_encode(F.col(spec.split_by).cast("string"))
    is_valid_name = F.length(encoded).between(1, _MAX_PARTITION_VALUE_LENGTH) & (
        encoded != _HIVE_DEFAULT_PARTITION
    )
    return F.when(is_valid_name, encoded).otherwise(
        F.concat(F.lit("~"), F.sha2(encoded, 256))
    )


def _format_period(spec: TableSpec, day: date) -> str:
    return (
        f"{day.year}-{day.month}"
        if spec.split_by == YEAR
        else day.isoformat()[: PERIOD_PREFIX_LENGTHS[spec.split_by]]
    )


def _parse_period(period: str) -> tuple[int, ...]:
    """Parse a date partition value into its year and, if present, its month and day."""
    return tuple(map(int, re.findall(r"^-\d+|\d+", period)))


def _parse_partition_value(dir_name: str) -> str:
    value = unquote(dir_name.partition("=")[2])
    return _NULL_PARTITION_VALUE if value == _HIVE_DEFAULT_PARTITION else value
