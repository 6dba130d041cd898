"""Declarations of stored tables: their columns, key and folder layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

YEAR = "year"
MONTH = "month"
DAY = "day"

# The periods that a table can be split by, each with the length of the start of an ISO date that names it.
PERIODS = {YEAR: len("2022"), MONTH: len("2022-03"), DAY: len("2022-03-07")}

# Of two delivered rows with one key, the one that is greater in these columns is the newer.
ARRIVAL = ("batch", "seq")

_TYPES = {
    "smallint": ShortType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}


def columns(ddl: str) -> StructType:
    """Build a flat schema from ``"name type, name type"``. Unlike ``fromDDL`` it needs no session."""
    pairs = (item.split() for item in ddl.split(","))
    return StructType([StructField(name, _TYPES[kind]) for name, kind in pairs])


ARRIVAL_SCHEMA = columns("seq bigint, batch int")


@dataclass(frozen=True)
class TableSpec:
    """What a stored table holds.

    Attributes:
        name: Name of the table, and its folder under a data root.
        schema: Stored columns in order. Each must be present in a load; each may be null.
        key: Columns that identify a row. Nulls in a key equal each other.
        split_by: ``YEAR``, ``MONTH`` or ``DAY`` for a folder per period of the key's first date, the name of
            a key column for a folder per value, or None. An upsert rewrites the folders that it touches, and
            of a year only the months, so the larger a table is, the finer it should be split.
        versioned_by: Stored columns that say which of two rows is newer. Without them an incoming
            row always replaces the stored one; with them the order of arrival doesn't matter.
        version: Version of this declaration, saved with the data.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    split_by: str | None = None
    versioned_by: tuple[str, ...] = ()
    version: str = "1.0.0"

    def __post_init__(self) -> None:
        undeclared = [
            name for name in (*self.key, *self.versioned_by) if name not in self.columns
        ]
        if undeclared:
            raise ValueError(f"{self.name} doesn't declare the columns {undeclared}")
        if self.split_by not in (None, *PERIODS, *self.key):
            raise ValueError(
                f"{self.name} can only be split by a period or by a key column"
            )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def key_dates(self) -> list[str]:
        return [name for name in self.key if self.schema[name].dataType == DateType()]

    @property
    def date_column(self) -> str:
        """The first date in the key: the column that years and date ranges apply to."""
        if not self.key_dates:
            raise ValueError(
                f"{self.name} has no date in its key, so it has no years or date ranges"
            )
        return self.key_dates[0]

    def describe(self) -> dict:
        """The declaration as plain data, in the form in which it is saved."""
        return {
            "name": self.name,
            "version": self.version,
            "columns": {
                column.name: column.dataType.simpleString() for column in self.schema
            },
            "key": list(self.key),
            "split_by": self.split_by,
            "versioned_by": list(self.versioned_by),
        }

    @staticmethod
    def from_description(saved: dict) -> TableSpec:
        """The inverse of ``describe``."""
        schema = columns(
            ", ".join(f"{name} {kind}" for name, kind in saved["columns"].items())
        )
        key = tuple(saved["key"])
        versioned_by = tuple(saved["versioned_by"])
        return TableSpec(
            saved["name"],
            schema,
            key,
            saved["split_by"],
            versioned_by,
            saved["version"],
        )


@dataclass(frozen=True, kw_only=True)
class Dataset(TableSpec):
    """A table together with the feed that fills it.

    Attributes:
        feed: Name of the delivered table.
        selector: Column values that pick this dataset's rows out of a feed shared with others.
        renames: Delivered column names mapped to the declared ones, where they differ.
        first_year: Rows dated before this year, and undated rows, are not loaded.
        derived_from: Delivered columns that a load needs although they aren't stored.
        source_table: The table that holds the dataset in a SQL database, if that isn't its ``name``.
    """

    feed: str
    selector: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)
    first_year: int | None = None
    derived_from: tuple[str, ...] = ()
    source_table: str | None = None
