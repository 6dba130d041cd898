"""Compute longest common prefix (LCP) lengths, capped at a threshold, from a Burrows-Wheeler transform (BWT).

This is the method of Beller, Gog, Ohlebusch and Schnattinger (2013), stopped at the threshold. The text is treated
as cyclic, so it needs no sentinel; callers ignore the strings that wrap around.
"""

from __future__ import annotations

import numpy as np

from tickloom.llm.batches import prefix_sums, expand_ranges


def as_uint64_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a sliding-window view that reads the eight bytes at each offset as one integer."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the cyclic text's suffix positions by at least ``depth`` bytes, using generalized prefix doubling."""
    # Pack the position and its key into one 64-bit word if that leaves enough bits for two ranks.
    position_bits = len(text).bit_length() if 3 * len(text).bit_length() <= 64 else 0
    sorted_bytes = (64 - position_bits) // 8
    keys = as_uint64_view(np.resize(text, len(text) + 7), ">u8").astype(np.uint64) >> (
        64 - 8 * sorted_bytes
    )
    order, sorted_keys = _sort_with_indices(keys, position_bits)
    while sorted_bytes < depth:
        ranks = np.zeros(len(text), np.uint32)
        ranks[order[1:]] = np.cumsum(
            sorted_keys[1:] != sorted_keys[:-1], dtype=np.uint32
        )
        rank_bits = max(1, int(ranks[order[-1]]).bit_length())
        ranks_per_key = min(
            (64 - position_bits) // rank_bits, -(-depth // sorted_bytes)
        )
        keys = ranks.astype(np.uint64)
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * sorted_bytes)
        order, sorted_keys = _sort_with_indices(keys, position_bits)
        sorted_bytes *= ranks_per_key
    return order


def _sort_with_indices(
    keys: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Packing positions into unused bits is faster than ``argsort``."""
    if not position_bits:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << position_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (2**position_bits - 1)).view(np.int64), packed >> position_bits


def compute_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length in bytes of each sorted suffix and its predecessor, capped at ``threshold``.

    ``bwt`` holds the byte before each sorted suffix. Pass n extends the intervals of strings of n bytes
    backwards by one byte. Where a new interval ends at a boundary with no LCP value yet, the suffixes on either
    side share exactly n bytes, and only those intervals are extended further.
    """
    index = _RunLengthIndex(bwt)
    lcp = np.full(len(bwt) + 1, threshold, np.min_scalar_type(threshold))
    lcp[[0, -1]] = 0
    starts, ends = np.array([0]), np.array([len(bwt)])
    for length in range(threshold):
        starts, ends = index.extend(starts, ends)
        is_unset = lcp[ends] == threshold
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = length
    return lcp[:-1]


class _RunLengthIndex:
    """A run-length encoded BWT with its last-to-first (LF) mapping. Repetitive text produces few runs."""

    def __init__(self, bwt: np.ndarray):
        is_boundary = np.concatenate([[False], bwt[1:] != bwt[:-1]])
        boundaries = np.concatenate([[0], np.flatnonzero(is_boundary), [len(bwt)]])
        symbols = bwt[boundaries[:-1]]
        run_lengths = np.diff(boundaries)
        symbol_order = np.argsort(symbols, kind="stable")
        self._run_at = np.cumsum(is_boundary, dtype=np.int32)
        self._starts = boundaries[:-1].astype(np.int32)
        self._ends = boundaries[1:].astype(np.int32)
        self._shift = np.empty(len(run_lengths), np.int32)
        self._shift[symbol_order] = (
            prefix_sums(run_lengths[symbol_order])[:-1] - boundaries[symbol_order]
        )

        same_symbol = symbols[symbol_order[1:]] == symbols[symbol_order[:-1]]
        prev_runs = symbol_order[:-1][same_symbol]
        next_runs = symbol_order[1:][same_symbol]
        self._previous_alike = np.full(len(run_lengths), -1, np.int32)
        self._next_alike = np.full(len(run_lengths), len(run_lengths), np.int32)
        self._previous_alike[next_runs], self._next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given disjoint suffix array intervals, return the intervals of their strings with any one byte prepended."""
        first_run = self._run_at[starts]
        last_run = self._run_at[ends - 1]
        run_counts = last_run - first_run + 1
        runs = expand_ranges(first_run, run_counts)
        interval_ids = np.repeat(np.arange(len(starts)), run_counts)
        start_indices = np.flatnonzero(
            self._previous_alike[runs] < first_run[interval_ids]
        )
        end_indices = np.flatnonzero(self._next_alike[runs] > last_run[interval_ids])
        start_runs = runs[start_indices]
        end_runs = runs[end_indices]
        new_starts = (
            np.maximum(self._starts[start_runs], starts[interval_ids[start_indices]])
            + self._shift[start_runs]
        )
        new_ends = (
            np.minimum(self._ends[end_runs], ends[interval_ids[end_indices]])
            + self._shift[end_runs]
        )
        # The new intervals are disjoint too, so sorting pairs each start with its end.
        return np.sort(new_starts), np.sort(new_ends)
