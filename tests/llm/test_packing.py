"""Test sequence packing against exhaustive search and per-item best-fit decreasing."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import best_fit_remaining_capacities, min_bin_count
from tests.llm.support import documents, generate_text
from tests.support import create_df
from tickloom.llm import bin_plan, packing


def get_remaining_capacities(placements, capacity):
    """Return each bin's remaining capacity, asserting that the placements are contiguous."""
    used_by_bin = Counter()
    for length, first_bin, n_bins, items_per_bin, offset in placements:
        for bin_id in range(first_bin, first_bin + n_bins):
            assert used_by_bin[bin_id] == offset
            used_by_bin[bin_id] += items_per_bin * length
    assert sorted(used_by_bin) == list(range(len(used_by_bin)))
    return sorted(capacity - used for used in used_by_bin.values())


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 40), max_size=9)
    | st.lists(st.integers(9, 22), min_size=5, max_size=10)
)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining = bin_plan.reduce_by_dominance(Counter(lengths), 40)
    assert all(sum(pattern) <= 40 for pattern, _ in fixed_bins)
    assert Counter(
        length for pattern, n_bins in fixed_bins for length in pattern * n_bins
    ) + Counter(remaining) == Counter(lengths)
    assert sum(n_bins for _, n_bins in fixed_bins) + min_bin_count(
        Counter(remaining).elements(), 40
    ) == min_bin_count(lengths, 40)


def test_dominance_reduction_packs_single_items_pairs_and_triples():
    assert bin_plan.reduce_by_dominance({99: 2, 70: 5, 30: 6, 45: 1, 24: 1}, 100) == (
        [((99,), 2), ((70, 30), 5), ((45, 30, 24), 1)],
        {},
    )
    assert bin_plan.reduce_by_dominance({60: 1, 10: 9}, 100) == ([], {60: 1, 10: 9})


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_best_fit_matches_per_item_best_fit(counts):
    assert get_remaining_capacities(
        bin_plan.best_fit(counts, 30), 30
    ) == best_fit_remaining_capacities(Counter(counts).elements(), 30)
    assert (
        min(get_remaining_capacities(bin_plan.plan_bins(counts, 30), 30), default=0)
        >= 0
    )


def test_plan_for_billions_of_items_is_compact_and_near_optimal():
    counts = {
        length: int(3e7 * np.exp(-length / 700)) + length % 97
        for length in range(1, 4097)
    }
    plan = bin_plan.plan_bins(counts, 4096)
    assert len(plan) < 30_000
    lower_bound = sum(length * count for length, count in counts.items()) / 4096
    assert (
        max(placement.first_bin + placement.bins for placement in plan)
        < 1.001 * lower_bound
    )


def test_packed_sequences_preserve_all_tokens_without_gaps(spark, word_tokenizer):
    rows = [(n, generate_text(n, n % 23)) for n in range(80)] + [
        (80, None),
        (81, generate_text(1, 3000)),
        (None, "no id"),
    ]
    rows += [(82, "a " * 63), (83, "a " * 64), (84, "twice"), (84, "twice")]
    packed_df = packing.pack(
        packing.tokenize_and_chunk(documents(spark, rows), word_tokenizer, 1, 64), 64
    )

    encoded = [
        [*ids, 1]
        for ids in word_tokenizer.encode(
            pa.array([text or "" for _, text in rows])
        ).to_pylist()
    ]
    expected = Counter(
        (doc_id, start // 64, start, *ids[start : start + 64])
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, len(ids), 64)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    )
    sequence_lengths = list(map(len, sequences.values()))
    assert max(sequence_lengths) <= 64
    assert (
        sum(sequence_lengths)
        == sum(map(len, encoded))
        > 64 * (len(sequence_lengths) - 2)
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long, row string, offset string"
    (row,) = packing.pack(
        create_df(spark, schema, [(1, 0, 8, "mine", "replaced")]), 8
    ).collect()
    assert row.asDict() == {
        "doc_id": 1,
        "piece": 0,
        "length": 8,
        "row": "mine",
        "sequence_id": 0,
        "offset": 0,
    }
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_df(
                spark, schema, [(1, 0, length, "", "") for length in (None, 0, 9, 1)]
            ),
            8,
        )
