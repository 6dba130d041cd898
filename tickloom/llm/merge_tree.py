"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree holds ``rank * width + i`` for the pair that starts at symbol ``i``, and each internal
node holds the minimum of its children. The root is therefore the leftmost pair with the lowest rank. A merge
updates three leaves, so a word of n symbols takes O(n log n) steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tickloom.llm.batches import prefix_sums, expand_ranges

_TOMBSTONE = -1
_MIN_WORDS_PER_BATCH = 16
_SYMBOLS_PER_BATCH = 2**16


class Merges:
    """BPE merge rules in rank order, each a row of (left, right, merged) token ids."""

    def __init__(self, merges: np.ndarray):
        self._pairs = pd.Index(merges[:, 0].astype(np.int64) << 32 | merges[:, 1])
        self._results = merges[:, 2].astype(np.int64)
        self._unranked = len(merges)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fully merge each word ``symbols[offsets[i]:offsets[i + 1]]`` and return the new symbols and offsets."""
        symbols = symbols.copy()
        word_lengths = np.diff(offsets)
        # Each row ends with at least one padding cell, which is the "no neighbour" sentinel for both ends.
        widths = 1 << np.frexp(word_lengths)[1].astype(np.int64)
        for width in np.unique(widths[word_lengths > 1]).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(_MIN_WORDS_PER_BATCH, _SYMBOLS_PER_BATCH // width)
            for word_indices in np.split(
                bucket, range(batch_size, len(bucket), batch_size)
            ):
                symbol_indices = expand_ranges(
                    offsets[word_indices], word_lengths[word_indices]
                )
                symbol_mask = np.arange(width) < word_lengths[word_indices, None]
                rows = np.full(symbol_mask.shape, _TOMBSTONE)
                rows[symbol_mask] = symbols[symbol_indices]
                if len(word_indices) >= _MIN_WORDS_PER_BATCH:
                    self._merge_in_step(rows)
                else:
                    rows[:] = [self._merge_alone(row) for row in rows]
                symbols[symbol_indices] = rows[symbol_mask]
        live_mask = symbols != _TOMBSTONE
        return symbols[live_mask], prefix_sums(live_mask)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._unranked, ranks)

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build one segment tree per row, with the root at index 1 and the children of node n at 2n and 2n + 1."""
        n_rows, width = rows.shape
        trees = np.zeros((n_rows, 2 * width), np.int64)
        ranks = self._ranks(rows.ravel(), np.roll(rows.ravel(), -1)).reshape(rows.shape)
        trees[:, width:] = ranks * width + np.arange(width)
        while width > 1:
            children = trees[:, width : 2 * width]
            trees[:, width // 2 : width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            width //= 2
        return trees

    def _merge_in_step(self, rows: np.ndarray) -> None:
        """Merge a batch of words in place. Each vectorised pass applies one merge to every unfinished word."""
        width = rows.shape[1]
        depth = width.bit_length() - 1
        position_mask = width - 1
        tree = self._trees(rows).ravel()
        symbols = rows.ravel()
        prev_pos = np.arange(-1, rows.size - 1)
        next_pos = np.arange(1, rows.size + 1)
        prev_pos[::width] += width
        starts = np.arange(0, rows.size, width)
        while len(starts := starts[tree[2 * starts + 1] < self._unranked * width]):
            root = tree[2 * starts + 1]
            pos = starts + (root & position_mask)
            left, deleted = prev_pos[pos], next_pos[pos]
            right = next_pos[deleted]
            symbols[pos], symbols[deleted] = self._results[root >> depth], _TOMBSTONE
            next_pos[pos], prev_pos[right] = right, pos
            leaf_updates = (
                (deleted, self._unranked),
                (left, self._ranks(symbols[left], symbols[pos])),
                (pos, self._ranks(symbols[pos], symbols[right])),
            )
            tree_offsets = 2 * starts
            for leaf_pos, rank in leaf_updates:
                node = tree_offsets + width + (leaf_pos & position_mask)
                min_value = rank * width + (leaf_pos & position_mask)
                tree[node] = min_value
                for _ in range(depth):
                    min_value = np.minimum(min_value, tree[node ^ 1])
                    node = (node + tree_offsets) >> 1
                    tree[node] = min_value

    def _merge_alone(self, row: np.ndarray) -> list[int]:
        """Merge one word in plain Python. NumPy's per-call overhead would dominate for a single very long word."""
        width = len(row)
        tree = self._trees(row[None])[0].tolist()
        symbols = row.tolist()
        prev_pos = [width - 1, *range(width - 1)]
        next_pos = list(range(1, width + 1))

        def update_leaf(leaf_pos: int, right_pos: int) -> None:
            pair = symbols[leaf_pos] << 32 | symbols[right_pos]
            node = width + leaf_pos
            tree[node] = (
                self._pairs.get_loc(pair) if pair in self._pairs else self._unranked
            ) * width + leaf_pos
            while node > 1 and tree[node >> 1] != (
                min_value := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = min_value

        while tree[1] < self._unranked * width:
            rank, pos = divmod(tree[1], width)
            deleted = next_pos[pos]
            right = next_pos[deleted]
            symbols[pos], symbols[deleted] = int(self._results[rank]), _TOMBSTONE
            next_pos[pos], prev_pos[right] = right, pos
            update_leaf(deleted, right)
            update_leaf(prev_pos[pos], pos)
            update_leaf(pos, right)
        return symbols
