"""k-means for rows with an ``id`` and a dense, high-dimensional ``vector``.

Spark's built-in k-means compares such vectors one at a time, and fails if fewer than k of them are distinct.
Here each iteration is a matrix product per task, shared by all random starts. Every start is initialized, fitted
and evaluated on the full dataset. The input is read once per iteration and should be materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.vectors import sum_over_blocks, to_column, to_matrix

NUM_STARTS = 64

_SHARED_PASSES = 6
_MAX_PASSES = 200
_CONVERGENCE_FRACTION = 0.002
_SAME_POINT_TOLERANCE = 1e-6


def k_means(df: DataFrame, k: int, num_starts: int = NUM_STARTS) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` from that cluster's centroid.

    All starts run their first Lloyd iterations together. The lowest-cost start then continues until at most
    ``_CONVERGENCE_FRACTION`` of the rows are reassigned. There are fewer than ``k`` clusters only if there are fewer
    distinct vectors.
    """
    centroids = _init_centroids(df, k, num_starts)
    for _ in range(_SHARED_PASSES):
        means, sizes, _ = _lloyd_iteration(df, centroids, centroids)
        converged = np.allclose(means, centroids)
        centroids = means
        if converged:
            break
    # The total sum of squares is constant, so the start with the largest explained sum of squares has the lowest cost.
    explained_ss = (sizes * (centroids**2).sum(axis=2)).sum(axis=1)
    centroids = centroids[[explained_ss.round(9).argmax()]]
    previous = None

    for _ in range(_MAX_PASSES):
        means, sizes, num_reassigned = _lloyd_iteration(
            df, centroids, centroids if previous is None else previous
        )
        if not sizes.all():
            centroids = _init_centroids(df, k, 1, means[:, sizes[0] > 0])
            previous = None
        elif (
            previous is not None
            and num_reassigned <= _CONVERGENCE_FRACTION * sizes.sum()
        ):
            return _assign_clusters(df, previous[0], centroids[0])
        else:
            centroids, previous = means, centroids
    raise RuntimeError(f"k-means didn't settle in {_MAX_PASSES} passes")


def _init_centroids(
    df: DataFrame, k: int, num_starts: int, centroids: np.ndarray | None = None
) -> np.ndarray:
    """Extend each start to up to ``k`` centroids with k-means++, one pass per centroid. Axis 0 indexes the starts."""
    while centroids is None or centroids.shape[1] < k:
        sampled = _sample_next_centroids(df, num_starts, centroids)
        if len(sampled) < num_starts:
            break
        new_centroids = to_matrix(sampled)[:, None]
        centroids = (
            new_centroids
            if centroids is None
            else np.concatenate([centroids, new_centroids], axis=1)
        )
    return centroids


def _sample_next_centroids(
    df: DataFrame, num_starts: int, centroids: np.ndarray | None
) -> pa.ChunkedArray:
    """Sample one vector per start, weighted by its squared distance from that start's nearest centroid.

    Each row draws an exponential variate with its weight as the rate, and the smallest is selected. The variates
    come from hashes of the ids, so the sample doesn't depend on the partitioning. Nothing is sampled for a start
    whose centroids already include every distinct vector.
    """
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"])
            weights = np.ones((len(points), num_starts))
            if centroids_bc.value is not None:
                weights = (points**2).sum(axis=1)[
                    :, None
                ] + _partial_squared_distances(points, centroids_bc.value).min(axis=2)
            variates = -np.log((to_matrix(batch["lots"]) % 2**52 + 0.5) / 2**52)
            priorities = (
                np.where(weights > _SAME_POINT_TOLERANCE**2, weights, 0) / variates
            )
            candidates = {
                "start": np.arange(num_starts),
                "speed": priorities.max(axis=0),
            }
            yield pa.record_batch(
                {**candidates, "vector": to_column(points[priorities.argmax(axis=0)])}
            )

    centroid_index = F.lit(0 if centroids is None else centroids.shape[1])
    hashes = F.transform(
        F.sequence(F.lit(1), F.lit(num_starts)),
        lambda start: F.xxhash64("id", centroid_index, start),
    )
    sampled = (
        df.select("vector", hashes.alias("lots"))
        .mapInArrow(sample_batches, "start bigint, speed double, vector array<double>")
        .filter("speed > 0")
        .groupBy("start")
        .agg(F.max_by("vector", "speed").alias("vector"))
        .toArrow()
    )
    centroids_bc.destroy()
    return sampled.sort_by("start")["vector"]


def _lloyd_iteration(
    df: DataFrame, centroids: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the cluster means and sizes for all starts, and the number of reassignments relative to ``previous``."""
    totals = sum_over_blocks(df, _cluster_totals, (centroids, previous)).reshape(
        *centroids.shape[:2], -1
    )
    sums = totals[..., :-2]
    sizes = totals[..., -2:-1]
    num_reassigned = totals[..., -1]
    return (
        np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids),
        sizes[..., 0],
        num_reassigned.sum(),
    )


def _assign_clusters(
    df: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid, and the ``distance`` from its entry in ``means``."""
    model_bc = df.sparkSession.sparkContext.broadcast((centroids, means))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignment_centroids, cluster_means = model_bc.value
        for batch in batches:
            points = to_matrix(batch["vector"])
            cluster = (
                _partial_squared_distances(points, assignment_centroids)
                .argmin(axis=1)
                .astype(np.int32)
            )
            distance = np.linalg.norm(points - cluster_means[cluster], axis=1)
            yield batch.append_column("cluster", pa.array(cluster)).append_column(
                "distance", pa.array(distance)
            )

    schema = "id bigint, vector array<double>, cluster int, distance double"
    return df.select("id", "vector").mapInArrow(assign_batches, schema)


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances minus the points' squared norms, which don't affect which centroid is nearest."""
    return (centroids**2).sum(axis=-1) - 2 * np.tensordot(points, centroids, (1, -1))


def _cluster_totals(
    points: np.ndarray, shared: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the vector sum, point count and reassigned point count for each cluster of each start."""
    centroids, previous = shared
    cluster = _partial_squared_distances(points, centroids).argmin(axis=2)
    previous_cluster = (
        cluster
        if previous is centroids
        else _partial_squared_distances(points, previous).argmin(axis=2)
    )
    membership = cluster[..., None] == np.arange(centroids.shape[1])
    num_reassigned = (
        (membership & (cluster != previous_cluster)[..., None]).sum(axis=0).ravel()
    )
    membership = membership.reshape(len(points), -1).T.astype(float)
    return np.column_stack(
        [membership @ points, membership.sum(axis=1), num_reassigned]
    )
