"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import defaultdict

from tests.llm.brute_force import split_words
from tests.llm.support import collect_sorted_by_id, documents
from tickloom.llm.exact_dedup import (
    DIGIT_GROWTH,
    FIRST_DIGIT_BYTES,
    find_exact_duplicates,
)


def test_groups_texts_that_differ_or_end_at_radix_digit_boundaries(spark):
    boundaries = [FIRST_DIGIT_BYTES, FIRST_DIGIT_BYTES * (1 + DIGIT_GROWTH), 100_000]
    prefixes = [
        "x" * (boundary + offset) for boundary in boundaries for offset in (-1, 0, 1)
    ]
    texts = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ("", " ", "é", "è", "\x00", "\té")
    ]
    texts += [None, "", " \t\n\x0b\x0c\r", " ", "a b", "ab ", "AB"] + [
        "one hot text " * 10
    ] * 700
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    ]

    actual = collect_sorted_by_id(
        find_exact_duplicates(documents(spark, enumerate(texts)))
    )
    assert [
        (row["doc_id"], row["keep_id"], row["group_size"]) for row in actual
    ] == sorted(expected)
    assert all(row["kept"] == (row["doc_id"] == row["keep_id"]) for row in actual)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (2, "d"),
    ]
    actual = collect_sorted_by_id(
        find_exact_duplicates(documents(spark, rows), carry=["text", "rest"])
    )
    assert len(actual) == len(rows)
    retained_rows = [
        (row["text"], row["doc_id"], row["keep_id"], row["group_size"])
        for row in actual
        if row["kept"]
    ]
    assert sorted(retained_rows) == [
        ("a", 1, 1, 2),
        ("b", 2, 2, 2),
        ("c", None, None, 2),
        ("d", 2, 2, 1),
    ]
    assert {row["rest"] for row in actual} == {"in the way"}
