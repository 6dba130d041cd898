"""Approximate nearest neighbours among unit vectors, with a bounded number of comparisons per row and iteration.

Rows are compared only within small candidate groups, identified by the ``meeting`` column. The initial groups are
runs of rows with similar random-projection hashes. NN-Descent (Dong, Charikar and Li, 2011) then groups each row
(the ``host``) with its current neighbours and reverse neighbours (the ``guests``) until the neighbour lists converge.

The search assumes that a neighbour's neighbour is likely to be a neighbour. That doesn't hold for vectors that are
pure noise, where recall falls as the number of vectors grows.

Shuffling vectors is the main cost. Groups are therefore partitioned by a locality hash of their host (``district``),
so that groups in the same task share most of their members, and vectors are quantized to 16 bits. Full-precision
vectors are used only for the final reranking of each row's top candidates.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import rank_within
from tickloom.operators.vectors import sum_over_blocks, to_column, to_matrix
from tickloom.session import materialize

CANDIDATE_LIST_SIZE = 20

_NUM_ORDERINGS = 6
_CONVERGENCE_FRACTION = 0.02
_EXTRA_RERANK_CANDIDATES = 2
_BYTES_PER_TASK = 64 * 2**20
_MATCH_SCHEMA = "id bigint, neighbour bigint, similarity double"
_VECTOR_DTYPES = {"code": np.dtype(np.int16), "exact": np.dtype(np.float64)}


def find_nearest_neighbours(
    df: DataFrame, k: int, list_length: int = CANDIDATE_LIST_SIZE
) -> DataFrame:
    """Return ``k`` matches for each row (``id``, unit ``vector``), as ``neighbour`` and exact ``similarity``.

    Each row tracks ``list_length`` candidates; longer lists improve recall but cost more. ``df`` is read
    several times and should be materialized.
    """
    count, width = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    if count < 2:
        return df.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    length = max(k, list_length)
    projected = materialize(_project(df, count, width), "projections")
    host_hashes = projected.select(F.col("id").alias("host"), "district")
    members = _initial_candidate_groups(projected, 2 * length + 2)
    graph = None
    # Neighbour lists improve monotonically, so the loop converges.
    for iteration in itertools.count():
        matches = _compare(
            materialize(members, "meetings"), projected, "code", width, length
        )
        matches = matches.withColumn("since", F.lit(iteration))
        merged = (matches if graph is None else matches.unionByName(graph)).groupBy(
            "id", "neighbour"
        )
        merged = merged.agg(
            F.min_by("similarity", "since").alias("similarity"),
            F.min("since").alias("since"),
        )
        graph = materialize(_top_k_matches(merged, length), "neighbours")
        if (
            graph.filter(F.col("since") == iteration).count()
            <= _CONVERGENCE_FRACTION * count * length
        ):
            break
        members = _explode_group_members(
            _next_candidate_groups(graph, length, iteration, count * length),
            host_hashes,
        )
    candidates = _top_k_matches(graph, k + _EXTRA_RERANK_CANDIDATES).groupBy(
        F.col("id").alias("host")
    )
    groups = candidates.agg(F.collect_list("neighbour").alias("guests")).withColumn(
        "sitting", F.lit(0)
    )
    exact = _compare(
        materialize(_explode_group_members(groups, host_hashes), "meetings"),
        projected,
        "exact",
        width,
        k,
    )
    exact = exact.groupBy("id", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    return _top_k_matches(exact.withColumn("since", F.lit(iteration)), k).drop("since")


def _project(df: DataFrame, count: int, width: int) -> DataFrame:
    """Serialize each vector in exact and quantized form, and compute a 64-bit random-projection hash per ordering.

    ``district`` is an additional hash whose directions are multiplied by the data's covariance, so that it
    captures common structure rather than noise. It affects only partitioning, not group membership.
    """
    sums = sum_over_blocks(
        df, _moments, np.random.default_rng(1).normal(size=(width, 64))
    )
    mean = sums[1:, 0] / count
    cov_directions = sums[1:, 1:] - np.outer(sums[1:, 0], sums[0, 1:]) / count

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(0).normal(size=(width, 64 * _NUM_ORDERINGS))
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            signs = np.packbits(vectors @ directions > 0, axis=1).view(np.int64)
            locality = (
                np.packbits((vectors - mean) @ cov_directions > 0, axis=1)
                .view(">i8")
                .ravel()
                .astype(np.int64)
            )
            scale = np.iinfo(_VECTOR_DTYPES["code"]).max / np.abs(vectors).max(
                axis=1, keepdims=True
            )
            quantized = np.rint(vectors * scale).astype(_VECTOR_DTYPES["code"])
            exact, code = (
                pa.array([vector.tobytes() for vector in matrix])
                for matrix in (vectors, quantized)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "exact": exact,
                    "code": code,
                    "signs": to_column(signs),
                    "district": locality,
                }
            )

    return df.mapInArrow(
        project,
        "id bigint, exact binary, code binary, signs array<bigint>, district bigint",
    )


def _moments(block: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Sum the products of vector components and projections. Row 0 and column 0 hold their plain sums."""
    ones = np.ones((len(block), 1))
    return np.hstack([ones, block]).T @ np.hstack([ones, block @ directions])


def _initial_candidate_groups(projected: DataFrame, size: int) -> DataFrame:
    """Split each hash ordering into evenly sized groups of at most ``size`` rows, regardless of hash collisions."""
    hashes = projected.select("id", F.posexplode("signs").alias("ordering", "signs"))
    ranked = rank_within(
        hashes, ["ordering"], ["signs", F.xxhash64("id", "ordering"), "id"]
    )
    bucket = F.floor(
        (F.col("rank") - 0.5) / F.col("group_size") * F.ceil(F.col("group_size") / size)
    )
    return ranked.select(
        F.xxhash64("ordering", bucket).alias("meeting"), "id"
    ).withColumn("district", F.col("meeting"))


def _next_candidate_groups(
    graph: DataFrame, length: int, last_iteration: int, max_edges: int
) -> DataFrame:
    """Group each row with its neighbours and reverse neighbours.

    A row with many reverse neighbours is salted into several groups, with ``sitting`` as the salt. Groups with
    no new edge are skipped, because their members have already been compared.
    """
    reverse_edges = graph.select(F.col("neighbour").alias("host"), "id", "since")
    salt_counts = reverse_edges.groupBy("host").agg(
        F.ceil(F.count("*") / length).alias("sittings")
    )
    reverse_with_counts = lookup_join(reverse_edges, salt_counts, "host", max_edges)
    forward_edges = graph.select(
        F.col("id").alias("host"), F.col("neighbour").alias("id"), "since"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("sittings", F.lit(1)) - 1))
    return (
        reverse_with_counts.withColumn(
            "sitting", F.pmod(F.xxhash64("id", "host"), F.col("sittings"))
        )
        .unionByName(
            forward_edges.join(salt_counts, "host", "left").withColumn(
                "sitting", all_salts
            )
        )
        .groupBy("host", "sitting")
        .agg(F.collect_set("id").alias("guests"), F.max("since").alias("since"))
        .filter(F.col("since") == last_iteration)
    )


def _explode_group_members(groups: DataFrame, host_hashes: DataFrame) -> DataFrame:
    """Return one row per group member, including the host, tagged with the host's locality hash."""
    return groups.join(host_hashes, "host").select(
        F.xxhash64("host", "sitting").alias("meeting"),
        F.expr("explode(array_append(guests, host)) AS id"),
        "district",
    )


def _guests(seats: DataFrame, vector_bytes: int) -> DataFrame:
    """Assign groups to tasks and collect the group ids (``meetings``) per ``task`` and member ``id``.

    ``seats`` has one row per group member. A skewed ``district`` is split across several tasks.
    """
    parallelism = seats.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, seats.count() * vector_bytes // _BYTES_PER_TASK + 1)
    partitioned = seats.repartitionByRange(num_tasks, "district", "meeting").withColumn(
        "task", F.spark_partition_id()
    )
    return partitioned.groupBy("task", "id").agg(
        F.collect_set("meeting").alias("meetings")
    )


def _compare(
    seats: DataFrame, projected: DataFrame, form: str, width: int, length: int
) -> DataFrame:
    """Return each row's top matches within each task's groups. A task receives a vector once for all its groups."""

    def score_groups(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        memberships = table["meetings"].combine_chunks()
        vectors = np.frombuffer(
            b"".join(table[form].to_pylist()), _VECTOR_DTYPES[form]
        ).reshape(len(ids), -1)
        group_ids = memberships.flatten().to_numpy()
        member_indices = memberships.value_parent_indices().to_numpy()
        order = np.argsort(group_ids)
        neighbours = np.full((len(ids), length), -1)
        best = np.full((len(ids), length), -np.inf)
        for members in np.split(
            member_indices[order], np.flatnonzero(np.diff(group_ids[order])) + 1
        ):
            group_vectors = vectors[members].astype(np.float64, copy=False)
            gram = group_vectors @ group_vectors.T
            similarity = gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
            np.fill_diagonal(similarity, -np.inf)
            scores = np.hstack(
                [
                    np.where(
                        np.isin(neighbours[members], members), -np.inf, best[members]
                    ),
                    similarity,
                ]
            )
            indices = np.hstack(
                [neighbours[members], np.broadcast_to(members, similarity.shape)]
            )
            top = np.argpartition(-scores, length - 1, axis=1)[:, :length]
            best[members], neighbours[members] = (
                np.take_along_axis(arr, top, axis=1) for arr in (scores, indices)
            )
        row, col = np.nonzero(best > -np.inf)
        return pa.table(
            {
                "id": ids[row],
                "neighbour": ids[neighbours[row, col]],
                "similarity": best[row, col],
            }
        )

    assigned = _guests(seats, width * _VECTOR_DTYPES[form].itemsize)
    return (
        assigned.join(projected.select("id", form), "id")
        .groupBy("task")
        .applyInArrow(score_groups, _MATCH_SCHEMA)
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep each row's top ``k`` matches. Ties go to the older match, so duplicate vectors don't prevent convergence."""
    best_first = Window.partitionBy("id").orderBy(
        -F.round("similarity", 12), "since", F.xxhash64("id", "neighbour")
    )
    return (
        matches.withColumn("place", F.row_number().over(best_first))
        .filter(F.col("place") <= k)
        .drop("place")
    )
