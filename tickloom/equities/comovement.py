"""Return comovement: correlated peers, clusters, PCA factors and the minimum-variance portfolio.

All four represent a security as a vector of demeaned returns with one entry per trading day, filling missing
returns with 0. The vector dimension is bounded by the trading calendar; the number of vectors is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.equities.market import MIN_RETURNS
from tickloom.equities.returns import TRADING_DAYS_PER_YEAR
from tickloom.operators.clustering import k_means
from tickloom.operators.least_variance import solve_min_variance_weights
from tickloom.operators.neighbours import find_nearest_neighbours
from tickloom.operators.vectors import truncated_svd, to_column
from tickloom.session import materialize


def find_correlated_peers(daily_df: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each security's most correlated peers. The search is approximate, but the correlations are exact."""
    return find_nearest_neighbours(_build_unit_vectors(daily_df), num_peers).toDF(
        "permno", "peer", "correlation"
    )


def cluster_by_returns(daily_df: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each security's k-means ``cluster`` and its ``distance`` from the centroid."""
    vectors_df = _build_unit_vectors(daily_df)
    if vectors_df.isEmpty():
        return daily_df.sparkSession.createDataFrame(
            [], "permno bigint, cluster int, distance double"
        )
    return k_means(vectors_df, num_clusters).select(
        F.col("id").alias("permno"), "cluster", "distance"
    )


def compute_pca_factors(daily_df: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute the daily ``score`` and ``explained`` variance ratio of each principal component of returns."""
    histories_df = _build_return_histories(daily_df)
    calendar = _collect_trading_days(histories_df)
    eigenvalues = np.empty(0)
    components = np.empty((0, 0))
    total_sum_of_squares = 1.0
    if len(calendar):
        eigenvalues, components = truncated_svd(
            _build_vectors(histories_df, calendar), len(calendar), num_factors
        )
        (total_sum_of_squares,) = histories_df.agg(F.sum("sum_of_squares")).first()
    scores = {
        "factor": np.repeat(
            np.arange(1, len(eigenvalues) + 1, dtype=np.int32), len(calendar)
        ),
        "date": pa.array(np.tile(calendar, len(eigenvalues))).cast(pa.date32()),
        "score": components.T.ravel(),
        "explained": np.repeat(eigenvalues / total_sum_of_squares, len(calendar)),
    }
    return daily_df.sparkSession.createDataFrame(pa.table(scores))


def compute_min_variance_weights(
    daily_df: DataFrame, covariance_weight: float = 0.9
) -> DataFrame:
    """Compute each security's ``weight`` in the fully invested, long-only minimum-variance portfolio.

    Sample covariances are shrunk by multiplying by ``covariance_weight``, to avoid overitting to spurious
    correlations. Securities with constant returns are excluded.
    """
    histories_df = (
        _build_return_histories(daily_df)
        .filter(F.col("sum_of_squares") > 0)
        .withColumn("days", F.size("day").cast("bigint"))
    )
    calendar = _collect_trading_days(histories_df)
    weights_df = histories_df.select("id", F.lit(0.0).alias("weight"))
    if len(calendar):
        vectors_df = materialize(
            _build_vectors(histories_df, calendar, F.sqrt(F.col("days") - 1)), "vectors"
        )
        weights_df = solve_min_variance_weights(
            vectors_df, len(calendar), covariance_weight
        )
    volatility = F.sqrt(
        TRADING_DAYS_PER_YEAR * F.col("sum_of_squares") / (F.col("days") - 1)
    )
    return histories_df.join(weights_df, "id").select(
        F.col("id").alias("permno"), "days", volatility.alias("volatility"), "weight"
    )


def _build_return_histories(daily_df: DataFrame) -> DataFrame:
    """Materialize one row of finite returns per security, requiring at least ``MIN_RETURNS`` observations."""
    has_variance = F.min("ret") < F.max("ret")
    histories_df = (
        daily_df.filter(F.abs("ret") < np.inf)
        .groupBy(F.col("permno").alias("id"))
        .agg(
            F.collect_list(F.struct(F.unix_date("date").alias("day"), "ret")).alias(
                "entries"
            ),
            F.when(has_variance, F.avg("ret")).otherwise(F.min("ret")).alias("mean"),
            F.when(has_variance, F.var_pop("ret") * F.count("*"))
            .otherwise(0.0)
            .alias("sum_of_squares"),
        )
        .filter((F.size("entries") >= MIN_RETURNS) & (F.col("sum_of_squares") < np.inf))
    )
    return materialize(
        histories_df.select(
            "id", "entries.day", "entries.ret", "mean", "sum_of_squares"
        ),
        "histories",
    )


def _collect_trading_days(histories_df: DataFrame) -> np.ndarray:
    return np.sort(
        histories_df.select(F.explode("day").alias("day"))
        .distinct()
        .toArrow()["day"]
        .to_numpy()
    )


def _build_unit_vectors(daily_df: DataFrame) -> DataFrame:
    """Materialize unit vectors whose dot products are correlations, excluding securities with constant returns."""
    histories_df = _build_return_histories(daily_df).filter(F.col("sum_of_squares") > 0)
    return materialize(
        _build_vectors(
            histories_df, _collect_trading_days(histories_df), F.sqrt("sum_of_squares")
        ),
        "vectors",
    )


def _build_vectors(
    histories_df: DataFrame, calendar: np.ndarray, divisor: Column | None = None
) -> DataFrame:
    def to_dense_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = batch["day"].value_parent_indices().to_numpy()
            col_idx = np.searchsorted(calendar, batch["day"].flatten().to_numpy())
            matrix = np.zeros((batch.num_rows, len(calendar)))
            matrix[row_idx, col_idx] = (
                batch["ret"].flatten().to_numpy() - batch["mean"].to_numpy()[row_idx]
            )
            matrix /= batch["divisor"].to_numpy()[:, None]
            yield pa.record_batch({"id": batch["id"], "vector": to_column(matrix)})

    with_divisor_df = histories_df.withColumn(
        "divisor", F.lit(1.0) if divisor is None else divisor
    )
    return with_divisor_df.mapInArrow(
        to_dense_vectors, "id bigint, vector array<double>"
    )
