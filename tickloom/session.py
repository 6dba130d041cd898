"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_WORKERS = 8

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # A load runs many short jobs, so enlarge the codegen cache and disable column call-site capture.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results don't depend on these settings, so any other session also works."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the Spark optimizer recognizes as an empty relation."""
    null_exprs = [f"cast(null as {field.dataType.simpleString()})" for field in schema]
    return (
        spark.range(0)
        .selectExpr(*null_exprs)
        .toDF(*schema.fieldNames())
        .filter("false")
    )


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is accessible to all executors."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickloom-")
        context.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/tickloom/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet, partitioned by ``split_by``, and read it back.

    Use this for intermediate results that are reused. Unlike a cache, the copy survives executor loss,
    and each read benefits from column pruning.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, prefix)
    df.write.partitionBy(*split_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = DEFAULT_WORKERS,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
