"""Linear algebra on a tall matrix whose rows are the ``vector`` column of a DataFrame.

The rows stay distributed. Only results whose size doesn't depend on the number of rows are collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

Shared = TypeVar("Shared")

_OVERSAMPLING_DIMENSIONS = 125
_RETAINED_BLOCKS = 3
_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-6
_ZERO_TOLERANCE = 1e-13


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a NumPy matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_blocks(
    df: DataFrame, block_fn: Callable[[np.ndarray, Shared], np.ndarray], shared: Shared
) -> np.ndarray:
    """Sum the matrices returned by ``block_fn(block, shared)`` over all blocks of rows.

    Each task computes a partial sum of its blocks, and a shuffle combines the partial sums by matrix row.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(shared)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(to_matrix(batch["vector"]), broadcast.value)
            for batch in batches
            if batch.num_rows
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"line": np.arange(len(total)), "values": to_column(total)}
            )

    summed_rows = (
        df.select("vector")
        .mapInArrow(sum_partition, "line bigint, values array<double>")
        .groupBy("line")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values"))
        .toArrow()
    )
    broadcast.destroy()
    return to_matrix(summed_rows.sort_by("line")["values"])


def truncated_svd(df: DataFrame, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest squared singular values and their right singular vectors as columns.

    Fewer are returned if the rank is below ``k``. Uses subspace iteration with a thick restart: each pass over the
    data extends the subspace with the residuals of the leading Ritz vectors and drops the trailing ones. Stops when
    the top ``k`` residuals are within tolerance, and raises RuntimeError if they don't converge in ``_MAX_PASSES``.
    """
    block = k + _OVERSAMPLING_DIMENSIONS
    basis = product = np.empty((width, 0))
    residuals = np.random.default_rng(0).normal(size=(width, block))
    for _ in range(_MAX_PASSES):
        added = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, added])
        product = np.hstack([product, sum_over_blocks(df, _gram_product, added)])
        values, rotation = np.linalg.eigh(basis.T @ product)
        values = values[::-1][: _RETAINED_BLOCKS * block]
        rotation = rotation[:, ::-1][:, : _RETAINED_BLOCKS * block]
        basis = basis @ rotation
        product = product @ rotation
        residuals = (product - basis * values)[:, :block]
        noise_floor = _ZERO_TOLERANCE * values[0]
        if (
            np.linalg.norm(residuals[:, :k], axis=0)
            <= _CONVERGENCE_TOLERANCE * values[:k] + noise_floor
        ).all():
            nonzero = np.flatnonzero(values[:k] > noise_floor)
            return values[nonzero], basis[:, nonzero]
    raise RuntimeError(f"the leading directions didn't settle in {_MAX_PASSES} passes")


def _gram_product(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return block.T @ (block @ basis)
