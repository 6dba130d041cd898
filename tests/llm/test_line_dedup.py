"""Test line deduplication against the brute-force reference implementation."""

from __future__ import annotations

import random

from tests.llm.brute_force import deduplicate_line_windows
from tests.llm.support import collect_sorted_by_id, documents
from tickloom.llm.line_dedup import remove_repeated_lines


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny\nb\nc\nd", "a\nb\nz\nc\nd"]
    actual = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, enumerate(texts)))
    )
    assert [
        (row["text"], row["n_lines"], row["n_removed_lines"]) for row in actual
    ] == [
        (texts[0], 4, 0),
        ("x\ny", 9, 7),
        (texts[2], 5, 0),
    ]
    assert actual[1]["removed"] == [{"start": 1, "end": 5}, {"start": 6, "end": 9}]


def test_matches_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(2)
    lines = ["", " ", "a", "ab", "b", "é\r", "menu"]
    texts = [
        None,
        "",
        "\n\n\n\n",
        "\n\n\n\n",
        "a\nbc\nd",
        "ab\nc\nd",
        "\n".join(map(str, range(30_000))) * 2,
    ]
    texts += ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)]
    texts += ["home\nabout\ncontact"] * 300
    actual = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, enumerate(texts)))
    )
    assert [
        (row["text"], row["removed"]) for row in actual
    ] == deduplicate_line_windows(texts)


def test_orders_null_ids_last_and_treats_duplicate_rows_as_one_document(spark):
    rows = [
        (None, "a\nb\nc\nmine"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (6, "d\ne\nf\n1"),
        (6, "d\ne\nf\n2"),
    ]
    actual = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, rows), carry=["lines", "a.b"])
    )
    assert [row["text"] for row in actual if row["doc_id"] != 6] == [
        "a\nb\nc",
        "a\nb\nc",
        "mine",
    ]
    assert sorted(row["n_removed_lines"] for row in actual if row["doc_id"] == 6) == [
        0,
        3,
    ]
    assert {(row["lines"], row["a.b"]) for row in actual} == {
        ("in the way", "in the way")
    }
