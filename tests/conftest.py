"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support import FEEDS, get_physical_plan
from tickloom.session import get_session

_NON_NULLABLE_COLUMNS = {
    "seq",
    "batch",
    "event",
    "freq",
    "kind",
    "series_code",
    "run_id",
}
_FEEDS_WITH_DUPLICATES = {
    "stock_days",
    "bond_trades",
    "treasury_days",
    "option_quotes",
    "run_log",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session with a large UTC offset to verify that results do not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def plain_shuffles(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and adaptive query execution so tests see a job's own partitioning."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every subsequent Parquet write in the module, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="session")
def small_feeds() -> str:
    return _get_sample_feeds_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_feeds() -> str:
    return _get_sample_feeds_dir("sf0.01")


@pytest.fixture(scope="session")
def large_feeds() -> str:
    return _get_sample_feeds_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_feeds(medium_feeds: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the medium feeds and inject synthetic bad data: nulls, invalid numbers, shifted dates and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for feed in FEEDS:
        table = pq.read_table(f"{medium_feeds}/{feed}.parquet")
        if feed != "series_catalog":
            table = pa.table(
                {name: _corrupt_column(table, name, rng) for name in table.column_names}
            )
        if feed in _FEEDS_WITH_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
        pq.write_table(table, output_dir / f"{feed}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_feeds(small_feeds: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for feed in FEEDS:
        pq.write_table(
            pq.read_schema(f"{small_feeds}/{feed}.parquet").empty_table(),
            output_dir / f"{feed}.parquet",
        )
    return str(output_dir)


def _get_sample_feeds_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def _corrupt_column(
    table: pa.Table, column_name: str, rng: np.random.Generator
) -> pa.ChunkedArray:
    """Randomly corrupt a column's values. Rows that share a ``seq`` are duplicates, so they get the same changes."""
    row_keys = (
        table["seq"].to_numpy()
        if "seq" in table.column_names
        else np.arange(len(table))
    )

    def replace_randomly(
        values: pa.ChunkedArray, replacement: object
    ) -> pa.ChunkedArray:
        mask = rng.random(row_keys.max() + 1)[row_keys] < 0.015
        return pc.if_else(mask, replacement, values)

    column = table[column_name]
    if column_name == "batch":
        return replace_randomly(column, pa.scalar(3, column.type))
    if column_name in _NON_NULLABLE_COLUMNS:
        return column
    if pa.types.is_floating(column.type):
        column = replace_randomly(
            replace_randomly(replace_randomly(column, pc.negate(column)), 0.0), np.nan
        )
    if pa.types.is_date(column.type):
        column = replace_randomly(
            column,
            pc.subtract(column.cast(pa.int32()), np.int32(100)).cast(column.type),
        )
    return replace_randomly(column, None)
