"""Profile any table: column types, null counts, distinct counts and sample rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import nan_to_null, quoted
from tickloom.session import materialize

# 2**14 registers take 8 KiB and give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.05%.
_QUANTILE_SKETCH_SIZE = 8_192

# The relative rank error of ``percentile_approx`` is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

_SKETCHES_PER_MERGE = 500
_OVERSAMPLING_FACTOR = 10


def distinct_sketch(value: Column) -> Column:
    """Aggregate integers or strings into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _SKETCH_BITS)


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and exact row, non-null and distinct counts.

    The table is unpivoted in a single scan, with one value column per data type to avoid casts. Equal values
    are partially aggregated before the shuffle.
    """
    dtypes = list(dict.fromkeys(dtype for _, dtype in df.dtypes))

    def build_struct_sql(position: int, name: str, column_type: str) -> str:
        slots = [
            quoted(name) if dtype == column_type else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        ]
        return f"struct({position} AS position, {', '.join(f'{slot} AS slot_{i}' for i, slot in enumerate(slots))})"

    # An all-null row, excluded from the counts, ensures that an empty table still reports its columns.
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(None).cast(dtype) for _, dtype in df.dtypes]
    )
    structs = ", ".join(
        build_struct_sql(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    )
    unpivoted = nan_to_null(df).union(null_row).selectExpr(f"inline(array({structs}))")
    is_non_null = F.expr(
        " OR ".join(f"{slot} IS NOT NULL" for slot in unpivoted.columns[1:])
    )
    names, types = (
        F.element_at(F.lit(list(items)), F.col("position")) for items in zip(*df.dtypes)
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(
            (F.sum("count") - 1).alias("row_count"),
            F.sum(F.when(is_non_null, F.col("count")).otherwise(0)).alias("non_null"),
            F.count_if(is_non_null).alias("distinct_values"),
        )
        .withColumns({"column_name": names, "data_type": types})
        .select(
            "column_name",
            "position",
            "data_type",
            "row_count",
            "non_null",
            "distinct_values",
        )
    )


def approx_profile(
    df: DataFrame,
    group: Sequence[str],
    columns: Sequence[str],
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Profile double columns per group: exact count, min and max, and approximate distinct count and percentiles.

    A column is omitted for groups in which it has no values. Only sketches are shuffled, and they are merged in
    two stages so that no task receives a sketch from every partition, even when there are few groups.
    """

    def summarize_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            distinct_sketch(F.when(F.isnotnull(name), F.xxhash64(name))).alias(
                "distinct"
            ),
            F.kll_sketch_agg_double(name, _QUANTILE_SKETCH_SIZE).alias("ranks"),
        )

    kll_sketch = F.kll_merge_agg_double("ranks", _QUANTILE_SKETCH_SIZE)
    return (
        nan_to_null(df)
        .withColumn("_bundle", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy(*group, "_bundle")
        .agg(F.array(*map(summarize_column, columns)).alias("columns"))
        .select(*group, F.inline("columns"))
        .filter(F.col("non_null") > 0)
        .groupBy(*group, "column_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_values"),
            *[
                F.kll_sketch_get_quantile_double(kll_sketch, F.lit(q)).alias(label)
                for label, q in percentiles.items()
            ],
        )
    )


def count_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per given column with the table's ``row_count`` and the number of null or NaN values."""
    total = F.count("*")
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            total.alias("row_count"),
            (total - F.count(name)).alias("missing"),
        )
        for name in columns
    ]
    return (
        nan_to_null(df)
        .agg(F.array(*summaries).alias("columns"))
        .select(F.inline("columns"))
    )


def first_distinct(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` distinct rows, nulls last, as a sample that doesn't depend on the file layout.

    An oversampled top-N query needs no shuffle and almost always yields enough distinct rows. The whole
    table is deduplicated only if that query returns too few.
    """
    order = [F.asc_nulls_last(name) for name in order_by]
    top_rows = materialize(
        df.orderBy(*order).limit(limit * _OVERSAMPLING_FACTOR).distinct(),
        "leading_rows",
    )
    candidates = top_rows if top_rows.count() >= limit else df.distinct()
    return candidates.orderBy(*order).limit(limit)
