"""Find exact duplicates by distributed most-significant-digit radix partitioning, comparing bytes, not hashes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import (
    WHITE_SPACE,
    select_documents,
    null_to_empty,
    remove_characters,
)
from tickloom.llm.shuffles import salted_join, materialize_with_shuffle_cleanup

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16


def normalise_text(text: Column | str) -> Column:
    """Build the deduplication key by removing ASCII whitespace and treating null as empty."""
    return remove_characters(null_to_empty(text), WHITE_SPACE)


def find_exact_duplicates(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and select a canonical row for each group.

    Returns ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept`` for each row. The row with the
    most code points is kept, with ties broken by smallest id, nulls last. Null, empty and blank texts form one group.
    Identical rows count as duplicates: exactly one row per group is kept.
    """
    sort_key = F.struct(
        (-F.length(null_to_empty("text"))).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    normalized_df = select_documents(docs, carry).select(
        "carried",
        sort_key.alias("preference"),
        normalise_text("text").cast("binary").alias("rest"),
    )
    bucketed_df = _partition_by_bytes(normalized_df)

    duplicates_df = bucketed_df.filter("group_size > 1")
    canonical_df = duplicates_df.groupBy("level", "bucket").agg(
        F.min(F.struct("preference", "row")).alias("keeper"),
        F.count("*").alias("count"),
    )
    resolved_df = salted_join(
        duplicates_df,
        materialize_with_shuffle_cleanup(canonical_df, "keepers"),
        ["level", "bucket"],
        ["row"],
    ).drop("count")
    unique_df = bucketed_df.filter("group_size = 1").withColumn(
        "keeper", F.struct("preference", "row")
    )
    return resolved_df.unionByName(unique_df).select(
        "carried.*",
        F.col("keeper.preference.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
    )


def _partition_by_bytes(df: DataFrame) -> DataFrame:
    """Assign rows with identical ``rest`` bytes the same ``level`` and ``bucket``, a ``group_size`` and a ``row`` id.

    Each level splits the open buckets by their next digit. A bucket is final when it has one row or its texts are
    fully consumed; only the unread bytes of the others pass to the next level. Digits widen at each level: the first,
    which resolves most documents, is short, and a text of n bytes takes O(log n) levels. Buckets are only
    counted, never collected, so they can be any size.
    """
    df = df.withColumn("parent", F.lit(0).cast("long"))
    width = FIRST_DIGIT_BYTES
    finalized_dfs = []
    while True:
        df = df.withColumns(
            {
                "digit": F.substring("rest", 1, width),
                "rest": F.substr("rest", F.lit(width + 1)),
            }
        )
        buckets_df = (
            df.groupBy("parent", "digit")
            .count()
            .withColumn("bucket", F.monotonically_increasing_id())
        )
        needs_split = (F.col("count") > 1) & (F.length("digit") == width)
        level_df = salted_join(
            df,
            materialize_with_shuffle_cleanup(buckets_df, "buckets"),
            ["parent", "digit"],
            ["preference"],
        ).select(
            "carried",
            "preference",
            F.lit(len(finalized_dfs)).alias("level"),
            "bucket",
            F.col("count").alias("group_size"),
            F.monotonically_increasing_id().alias("row"),
            F.when(needs_split, F.col("rest")).alias("rest"),
            needs_split.alias("open"),
        )
        level_df = materialize_with_shuffle_cleanup(level_df, "radix-level")
        finalized_dfs.append(level_df.filter("NOT open").drop("rest", "open"))
        df = level_df.filter("open").select(
            "carried", "preference", "rest", F.col("bucket").alias("parent")
        )
        if df.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs)
        width = min(width * DIGIT_GROWTH, 2**30)
