"""Plan a bin packing from the number of items of each length.

Items of equal length are interchangeable, so the plan consists of runs of identically packed bins. Its size depends
only on the capacity C: each length opens or splits at most two runs, and each placement in a run at least
halves its remaining capacity, giving O(C log C) placements regardless of the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, repeat
from typing import NamedTuple


class Placement(NamedTuple):
    """Each of ``bins`` bins, from ``first_bin`` on, gets ``copies`` items of one length, starting at ``offset``."""

    length: int
    first_bin: int
    bins: int
    copies: int
    offset: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Fix the bins that dominance proves optimal, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining_counts = reduce_by_dominance(counts, capacity)
    placements, next_bin = [], 0
    for lengths, num_bins in fixed_bins:
        placements += [
            Placement(length, next_bin, num_bins, 1, sum(lengths[:i]))
            for i, length in enumerate(lengths)
        ]
        next_bin += num_bins
    return placements + best_fit(remaining_counts, capacity, next_bin)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Apply the Martello-Toth (1990) reduction. Return the fixed (packing, bin count) pairs and remaining item counts.

    A packing dominates another if the other's items can be grouped so that each group fits in place of one of its
    own. If one packing dominates all that share an item with it, some optimal solution contains it. Removing items
    only removes alternatives, so the packing is reused until its items run out. Passes repeat until none is found.
    """
    unpacked = _UnpackedItems(counts)
    fixed_bins = []
    converged = False
    while not converged:
        converged = True
        for length in unpacked.lengths[::-1]:
            while unpacked.counts[length] and (
                packing := _find_dominant_packing(unpacked, length, capacity - length)
            ):
                fixed_bins.append((packing, unpacked.take_all(packing)))
                converged = False
    return fixed_bins, dict(+unpacked.counts)


def best_fit(
    counts: Mapping[int, int], capacity: int, first_bin: int = 0
) -> list[Placement]:
    """Place each item, longest first, in the fullest bin with enough free space."""
    placements = []
    # Runs are (free space, first bin, bin count), fullest first. Unopened bins form one run large enough for all items.
    runs = [(capacity, first_bin, sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, run_start, run_size = runs.pop(bisect_left(runs, (length,)))
            copies = min(free_space // length, remaining)
            num_bins = min(run_size, remaining // copies)
            placements.append(
                Placement(length, run_start, num_bins, copies, capacity - free_space)
            )
            remaining -= num_bins * copies
            insort(runs, (free_space - copies * length, run_start, num_bins))
            if num_bins < run_size:
                insort(runs, (free_space, run_start + num_bins, run_size - num_bins))
    return placements


def _find_dominant_packing(
    unpacked: _UnpackedItems, item: int, free_space: int
) -> tuple[int, ...] | None:
    """Return a dominant packing of ``item`` and up to two more items that fit in ``free_space``, or None."""
    second = unpacked.longest(free_space, besides=[item])
    if not second:
        return (item,)
    if second == free_space or not unpacked.fit(2, free_space, besides=[item]):
        return item, second
    if unpacked.fit(3, free_space, besides=[item]):
        return None
    third = unpacked.longest(free_space - second, besides=[item, second])
    if third:
        return (
            None
            if unpacked.fit(2, free_space, besides=[item], longer_than=third)
            else (item, second, third)
        )
    for shorter in unpacked.lengths[: bisect_right(unpacked.lengths, free_space // 2)]:
        if (
            unpacked.spare(shorter, [item])
            and shorter + unpacked.longest(free_space - shorter, [item, shorter])
            > second
        ):
            return None
    return item, second


class _UnpackedItems:
    """A multiset of unpacked item lengths. ``besides`` lists reserved items to exclude from a query."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def spare(self, length: int, besides: Sequence[int]) -> int:
        return self.counts[length] - besides.count(length)

    def longest(self, free_space: int, besides: Sequence[int]) -> int:
        """Return the length of the longest available item that fits, or 0."""
        candidates = (
            self.lengths[i]
            for i in reversed(range(bisect_right(self.lengths, free_space)))
        )
        return next((length for length in candidates if self.spare(length, besides)), 0)

    def fit(
        self,
        num_items: int,
        free_space: int,
        besides: Sequence[int],
        longer_than: int = 0,
    ) -> bool:
        """Return whether ``num_items`` available items fit together in ``free_space``."""
        shortest = list(islice(self._ascending(longer_than, besides), num_items))
        return len(shortest) == num_items and sum(shortest) <= free_space

    def take_all(self, packing: Sequence[int]) -> int:
        """Fill as many bins as possible with ``packing``, remove the items used, and return the bin count."""
        required = Counter(packing)
        num_bins = min(
            self.counts[length] // copies for length, copies in required.items()
        )
        for length, copies in required.items():
            self.counts[length] -= num_bins * copies
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
        return num_bins

    def _ascending(self, longer_than: int, besides: Sequence[int]) -> Iterator[int]:
        for i in range(bisect_right(self.lengths, longer_than), len(self.lengths)):
            yield from repeat(self.lengths[i], self.spare(self.lengths[i], besides))
