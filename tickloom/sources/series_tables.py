"""Stored series tables: one table per catalog dataset for each of the two series specs."""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import empty_frame
from tickloom.sources.folder import StorageDirectory
from tickloom.sources.table import Table
from tickloom.spec import Dataset

_DATASET_PARTITION_PREFIX = "dataset="


def get_series_table(
    spark: SparkSession, data_root: str, spec: Dataset, dataset: str
) -> Table:
    """Return the latest-value or history table for a catalog dataset."""
    path = (
        f"{data_root}/{spec.name}/{_DATASET_PARTITION_PREFIX}{quote(dataset, safe='')}"
    )
    return Table(spark, path, replace(spec, name=f"{spec.name}/{dataset}"))


def list_stored_datasets(
    spark: SparkSession, data_root: str, spec: Dataset
) -> list[str]:
    """List the catalog datasets that have a stored table."""
    directories = StorageDirectory(spark, data_root).children(spec.name)
    return [
        unquote(name.removeprefix(_DATASET_PARTITION_PREFIX))
        for name in directories
        if name.startswith(_DATASET_PARTITION_PREFIX)
    ]


def union_series_tables(
    spark: SparkSession, data_root: str, spec: Dataset
) -> DataFrame:
    """Union all stored tables for ``spec``, adding a ``dataset`` column that identifies each row's source."""
    combined_df = empty_frame(spark, spec.schema).select(
        F.lit("").alias("dataset"), "*"
    )
    for dataset in list_stored_datasets(spark, data_root, spec):
        df = (
            get_series_table(spark, data_root, spec, dataset)
            .read()
            .select(*spec.columns)
        )
        combined_df = combined_df.unionByName(df.withColumn("dataset", F.lit(dataset)))
    return combined_df
