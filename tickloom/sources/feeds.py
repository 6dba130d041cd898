"""Readers for raw vendor feeds.

A source directory holds one Parquet file or directory per feed, named ``<feed>.parquet``. Each row also has
``batch``, its delivery number, and ``seq``, its arrival sequence number. Corrections are delivered as new rows
with the same key; the *current* row for a key is the one that arrived last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.values import nan_to_null
from tickloom.operators.conform import cast_to_schema_or_fail, require_columns
from tickloom.operators.merge import keep_last
from tickloom.session import empty_frame
from tickloom.sources.absent_columns import require_in_every_file
from tickloom.sources.folder import StorageDirectory
from tickloom.sources.table import Table
from tickloom.spec import ARRIVAL_ORDER, Dataset

# The first batch is the initial historical load; later batches add new rows and corrections.
FIRST_UPDATE_BATCH = 1
ALL_BATCHES = range(-(2**31), 2**31)
HISTORY = range(ALL_BATCHES.start, FIRST_UPDATE_BATCH)
UPDATES = range(FIRST_UPDATE_BATCH, ALL_BATCHES.stop)

RUN_LOG_PATH = "meta/run_log"


def read_feed(
    spark: SparkSession, source_dir: str, feed: str, complete: Sequence[str] = ()
) -> DataFrame:
    """Read a feed, converting NaN to null. Raise if a column in ``complete`` is missing from some of its files.

    The schema is inferred from the files, because an explicit schema would silently fill missing columns with nulls.
    """
    path = f"{source_dir}/{feed}.parquet"
    df = spark.read.parquet(path)
    if complete and len(df.inputFiles()) > 1:
        require_in_every_file(
            spark,
            path,
            StructType([field for field in df.schema if field.name in complete]),
        )
    return nan_to_null(df)


def read_feed_or_empty(
    spark: SparkSession, source_dir: str, feed: str, schema: StructType
) -> DataFrame:
    """Read a feed cast to ``schema``, or return an empty DataFrame if it is missing. A corrupt feed still raises."""
    try:
        return cast_to_schema_or_fail(read_feed(spark, source_dir, feed), schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_frame(spark, schema)


def delivered_rows(
    spark: SparkSession, source_dir: str, dataset: Dataset, batches: range = ALL_BATCHES
) -> DataFrame:
    """Read a dataset's raw rows for the given batches, applying column renames but keeping the source types."""
    required_columns = [
        *ARRIVAL_ORDER,
        *dataset.selector,
        *dataset.renames,
        *dataset.columns,
        *dataset.derived_from,
    ]
    df = read_feed(spark, source_dir, dataset.feed, required_columns)
    require_columns(df, [*ARRIVAL_ORDER, *dataset.selector])
    if batches != ALL_BATCHES:
        df = df.filter(F.col("batch").between(batches.start, batches.stop - 1))
    for column, value in dataset.selector.items():
        df = df.filter(F.col(column) == value)
    return df.withColumnsRenamed(dict(dataset.renames)) if dataset.renames else df


def is_data_root(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a run log, which marks it as a data root rather than a feed directory."""
    return StorageDirectory(spark, path).exists(RUN_LOG_PATH)


def stored_rows(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame | None:
    """Read the dataset's table (empty if never loaded) if ``path`` is a data root; otherwise return None."""
    table = Table.under(spark, path, dataset)
    if table.commits():
        return table.read()
    has_feed = StorageDirectory(spark, path).exists(f"{dataset.feed}.parquet")
    return None if has_feed or not is_data_root(spark, path) else table.read()


def read_current_rows(
    spark: SparkSession, source_dir: str, dataset: Dataset, *, null_keys: bool = False
) -> DataFrame:
    """Return the latest row for each key. Rows with a null key column are dropped unless ``null_keys`` is set.

    ``source_dir`` may also be a data root. Its tables are already deduplicated, which avoids a shuffle.
    """
    df = stored_rows(spark, source_dir, dataset)
    if df is None:
        df = keep_last(
            delivered_rows(spark, source_dir, dataset), dataset.key, ARRIVAL_ORDER
        )
    return (
        df
        if null_keys
        else df.filter(" AND ".join(f"{name} IS NOT NULL" for name in dataset.key))
    )


def read_current_datasets(
    spark: SparkSession, source_dir: str, *datasets: Dataset, null_keys: bool = False
) -> list[DataFrame]:
    """Call ``read_current_rows`` for each dataset."""
    return [
        read_current_rows(spark, source_dir, dataset, null_keys=null_keys)
        for dataset in datasets
    ]


def split_initial_and_incremental(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into its initial load and its incremental batches."""
    return df.filter(F.col("batch") < FIRST_UPDATE_BATCH), df.filter(
        F.col("batch") >= FIRST_UPDATE_BATCH
    )
