"""Run NumPy and Arrow kernels over text in bounded-size slices, regardless of Spark's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 2**20


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string (in bytes) or list (in items) when flattened, then the total size."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return prefix_sums(sizes.fill_null(0).to_numpy())


def prefix_sums(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_flat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]


def build_list_array(offsets: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``items`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    offsets = prefix_sums(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` string bytes or list items. An oversized value gets its own slice."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_rows(
    batches: Iterable[pa.RecordBatch], large_column: str, max_size: int = SLICE_SIZE
) -> Iterator[tuple]:
    """Yield a partition's rows as tuples, converting one slice at a time."""
    for batch in batches:
        for row_slice in iter_slices(batch[large_column], max_size):
            yield from zip(*(column.to_pylist() for column in batch[row_slice].columns))


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, max_size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of its inputs, sized by the first input array."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0], max_size):
                yield kernel(*(array[row_slice] for array in arrays))

    return F.arrow_udf(apply, return_type)
