"""Window computations for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import null_safe_join
from tickloom.session import materialize


def rank_within(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's exact 1-based ``rank`` within its group, and the ``group_size``.

    ``order_by`` must have no ties. Rows are range-partitioned evenly across group boundaries, and a rank is the
    row's position in its partition plus the group's row count in earlier partitions. The partitions are
    materialized because their boundaries are sampled and could change on recomputation.
    """
    partitioned = df.repartitionByRange(*group, *order_by).sortWithinPartitions(
        *group, *order_by
    )
    indexed = materialize(
        partitioned.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        ),
        "ranking",
    )
    group_window = Window.partitionBy(*group)
    offsets = (
        indexed.groupBy(*group, "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            *group,
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return null_safe_join(indexed, offsets, [*group, "_slice"], "inner").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "group_size"
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    group: Sequence[str],
    order: Column,
    block: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value`` over the group's strictly preceding rows in ``order``.

    ``order`` must be unique within a group. ``block`` is a coarser ordering that splits a group into blocks that
    each fit one task. The running maximum is computed per block and combined with the maximum of earlier blocks.
    Without ``block``, the blocks are range partitions, materialized as in ``rank_within``.
    """
    tagged = df.withColumn("_value", value)
    if block is None:
        partitioned = tagged.repartitionByRange(*group, order)
        tagged = materialize(
            partitioned.withColumn("_block", F.spark_partition_id()), "sweep"
        )
    else:
        tagged = tagged.withColumn("_block", block)
    block_key = [*group, "_block"]
    preceding_rows = (
        Window.partitionBy(*block_key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_block_max = (
        tagged.groupBy(*block_key)
        .agg(F.max("_value").alias("_value"))
        .select(*block_key, F.max("_value").over(preceding_blocks).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    with_local_max = tagged.withColumn("_nearby", F.max("_value").over(preceding_rows))
    return null_safe_join(
        with_local_max, preceding_block_max, block_key, "left"
    ).select(*df.columns, F.greatest("_nearby", "_carried").alias(output_col))
