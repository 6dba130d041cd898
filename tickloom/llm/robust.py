"""Mahalanobis distances from minimum covariance determinant (MCD) estimates, for any number of groups at once.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's rows with the smallest covariance
determinant. It is fitted with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) from two
deterministic initial estimates, then reweighted. As in the regularised MCD of Boudt et al. (2020), the identity is
added to every covariance matrix so that a mostly constant feature cannot make it singular. Scale each feature so
that a difference of one unit is negligible.

Only native Spark expressions are used. Each step is a single pass that aggregates moments by distance bucket, so
a group's rows are never sorted or collected, and the estimates stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.shuffles import salted_join
from tickloom.operators.joins import BROADCAST_BYTES
from tickloom.session import materialize

SUPPORT = 0.75

_REWEIGHT_LEVEL = 0.975
_BANDS_PER_DOUBLING = 8
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_quantile(level: float, dimensions: int) -> float:
    """Approximate the chi-square quantile (Wilson and Hilferty, 1931), a squared-distance cutoff for normal data."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions
        * (1 - variance + NormalDist().inv_cdf(level) * math.sqrt(variance)) ** 3
    )


def fit_estimates(
    points: DataFrame, features: Sequence[str], support: float = SUPPORT
) -> DataFrame:
    """Fit and materialize one estimate per ``scope``: ``count``, plus ``mean_*`` and ``inverse_*_*`` by feature index.

    ``points`` needs a non-null integer ``scope``, a ``row`` id and finite ``features``, and should be materialized.
    """
    points = _with_indexed_features(points, features)
    n_features = len(features)
    estimates = materialize(_starts(points, n_features), "estimates")
    while True:
        estimates = materialize(
            _concentration_step(
                _with_distance(points, estimates, n_features), n_features, support
            ),
            "estimates",
        )
        # The loop converges because a C-step never increases a determinant, and determinants are at least one.
        if estimates.filter(
            F.col("log_det") < F.col("least_before") - _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break

    log_det_window = Window.partitionBy("scope").orderBy(F.round("log_det", 9), "start")
    best_estimates = (
        estimates.withColumn("place", F.row_number().over(log_det_window))
        .filter("place = 1")
        .drop("place")
    )
    inliers = _with_distance(
        points, materialize(best_estimates, "estimates"), n_features
    ).filter(F.col("distance") <= chi_square_quantile(_REWEIGHT_LEVEL, n_features))
    moments = inliers.groupBy("scope", "count").agg(*_moment_aggregates(n_features))
    return materialize(
        _invert_covariance(
            moments, n_features, _consistency_factor(_REWEIGHT_LEVEL, n_features)
        ),
        "estimates",
    )


def with_squared_distances(
    points: DataFrame, estimates: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``distance``, each point's squared Mahalanobis distance from the estimate for its ``scope``."""
    return _with_distance(
        _with_indexed_features(points, features), estimates, len(features)
    ).select(*points.columns, "distance")


def join_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to ``groups`` with a broadcast join if ``groups`` is small enough, or a salted join otherwise.

    ``df`` needs a ``row`` id. ``groups`` should be materialized and have only numeric columns, including ``count``.
    """
    if groups.count() * 8 * (1 + len(groups.columns)) <= BROADCAST_BYTES:
        return df.join(F.broadcast(groups), key)
    return salted_join(df, groups, [key], ["row"])


def _with_indexed_features(points: DataFrame, features: Sequence[str]) -> DataFrame:
    return points.withColumns(
        {f"x{index}": F.col(name) for index, name in enumerate(features)}
    )


def _pairs(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _moment_terms(size: int) -> list[tuple[str, str]]:
    """Return a (column name, SQL expression to average) pair for each first and second moment."""
    means = [(f"mean_{i}", f"x{i}") for i in range(size)]
    return means + [(f"product_{i}_{j}", f"x{i} * x{j}") for i, j in _pairs(size)]


def _moment_aggregates(size: int) -> list[Column]:
    return [F.expr(f"avg({expr}) AS {name}") for name, expr in _moment_terms(size)]


def _starts(points: DataFrame, size: int) -> DataFrame:
    """Build two initial estimates per group: classical mean and covariance, and medians with identity covariance."""
    # Rounding keeps the cardinality low for the median aggregate, regardless of row count.
    medians = [F.expr(f"median(rint(x{i} * 4) / 4) AS median_{i}") for i in range(size)]
    classical = _invert_covariance(
        points.groupBy("scope").agg(
            F.count("*").alias("count"), *medians, *_moment_aggregates(size)
        ),
        size,
        1.0,
    )
    return classical.withColumn("start", F.explode(F.lit([0, 1]))).selectExpr(
        "scope",
        "count",
        "start",
        "double('inf') AS log_det",
        "double('inf') AS least_before",
        *(f"if(start = 0, mean_{i}, median_{i}) AS mean_{i}" for i in range(size)),
        *(
            f"if(start = 0, inverse_{i}_{j}, {int(i == j)}) AS inverse_{i}_{j}"
            for i, j in _pairs(size)
        ),
    )


def _with_distance(points: DataFrame, estimates: DataFrame, size: int) -> DataFrame:
    terms = (
        f"{2 - (i == j)} * inverse_{i}_{j} * (x{i} - mean_{i}) * (x{j} - mean_{j})"
        for i, j in _pairs(size)
    )
    return join_groups(points, estimates, "scope").withColumn(
        "distance", F.expr(" + ".join(terms))
    )


def _concentration_step(points: DataFrame, size: int, support: float) -> DataFrame:
    """Refit each group on its nearest ``support`` fraction of rows. The boundary bucket gets a partial weight."""
    group_cols = ["scope", "count", "start", "least_before"]
    bucket = F.floor(
        F.log2(F.greatest("distance", F.lit(1 / 16))) * _BANDS_PER_DOUBLING
    )
    bucket_sums = (
        points.withColumn("least_before", F.least("least_before", "log_det"))
        .groupBy(*group_cols, bucket.alias("band"))
        .agg(
            F.count("*").alias("rows"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in _moment_terms(size)),
        )
    )
    support_size = F.ceil(F.col("count") * support)
    preceding_count = F.sum("rows").over(
        Window.partitionBy("scope", "start").orderBy("band")
    ) - F.col("rows")
    moments = (
        bucket_sums.withColumn(
            "weight",
            F.least(F.lit(1.0), (support_size - preceding_count) / F.col("rows"))
            / support_size,
        )
        .filter("weight > 0")
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"sum(weight * {name}) AS {name}")
                for name, _ in _moment_terms(size)
            )
        )
    )
    return _invert_covariance(moments, size, _consistency_factor(support, size))


def _consistency_factor(fraction: float, size: int) -> float:
    """Return the factor that corrects the covariance bias from trimming normal data to the nearest ``fraction``."""
    variance = 2 / (9 * (size + 2))
    cube_root = (chi_square_quantile(fraction, size) / (size + 2)) ** (1 / 3)
    return fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


def _invert_covariance(moments: DataFrame, size: int, factor: float) -> DataFrame:
    """Replace the second moments with the inverse covariance and ``log_det``, using the sweep operator."""

    def entry_col(i: int, j: int) -> str:
        return f"inverse_{min(i, j)}_{max(i, j)}"

    def sweep_expr(i: int, j: int, pivot: int) -> str:
        if pivot not in (i, j):
            return f"{entry_col(i, j)} - {entry_col(i, pivot)} * {entry_col(pivot, j)} / {entry_col(pivot, pivot)}"
        return f"{-1 if i == j else entry_col(i, j)} / {entry_col(pivot, pivot)}"

    passthrough_cols = [
        name for name in moments.columns if not name.startswith("product_")
    ]
    pairs = _pairs(size)
    matrix = moments.selectExpr(
        *passthrough_cols,
        "0D AS log_det",
        *(
            f"{factor}D * (product_{i}_{j} - mean_{i} * mean_{j}) + {int(i == j)} AS {entry_col(i, j)}"
            for i, j in pairs
        ),
    )
    for pivot in range(size):
        matrix = matrix.selectExpr(
            *passthrough_cols,
            f"log_det + ln({entry_col(pivot, pivot)}) AS log_det",
            *(f"{sweep_expr(i, j, pivot)} AS {entry_col(i, j)}" for i, j in pairs),
        )
    return matrix.selectExpr(
        *passthrough_cols,
        "log_det",
        *(f"-{entry_col(i, j)} AS {entry_col(i, j)}" for i, j in pairs),
    )
