"""Tests for substring deduplication and its longest common prefix (LCP) array against a brute-force reference."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import deduplicate_substrings
from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tickloom.llm import anchors, bwt, substring_dedup
from tickloom.llm.substring_dedup import remove_duplicate_substrings


def assert_matches_brute_force(spark, texts, length, **kwargs):
    actual = collect_sorted_by_id(
        remove_duplicate_substrings(
            documents(spark, enumerate(texts)), length, **kwargs
        )
    )
    assert [(row["removed"], row["kept"]) for row in actual] == deduplicate_substrings(
        texts, length
    )
    assert [row["n_bytes"] for row in actual] == [
        len((text or "").encode()) for text in texts
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    text=st.lists(
        st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abab" * 5]),
        min_size=1,
        max_size=40,
    ).map(b"".join),
    threshold=st.integers(1, 40),
)
def test_lcp_array_matches_brute_force_up_to_threshold(text, threshold):
    data = np.frombuffer(text, np.uint8)
    suffix_array = bwt.build_suffix_array(data, threshold)
    prefixes = [
        (text * (threshold + 1))[start : start + threshold] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert bwt.compute_lcp_array(data[suffix_array - 1], threshold).tolist() == expected


def test_handles_threshold_length_repeats_overlaps_and_edge_case_texts(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=400))
    long_text = generate_text(2, 60_000)
    texts = [
        None,
        "",
        passage,
        f"1{passage[:99]}1",
        f"2{passage[:100]}2",
        passage[300:],
        f"{passage[7:150]}3{passage}",
    ]
    texts += [
        "z" * 100,
        "y" * 101,
        "xw" * 5000,
        "v" * 60,
        "v" * 60,
        "é" * 80,
        long_text,
        f"{long_text[9000:200_000]} new",
    ]
    assert_matches_brute_force(spark, texts, 100)


def test_oversized_shards_are_split_without_changing_results(spark, monkeypatch):
    max_shard_sizes = []

    def shard_candidates_spy(*args):
        fragments_df = original_shard_candidates(*args)
        sizes_df = (
            fragments_df.selectExpr("home", "part", "length(bytes) AS size")
            .groupBy("home", "part")
            .sum("size")
        )
        max_shard_sizes.append(
            max((size for *_, size in sizes_df.collect()), default=0)
        )
        return fragments_df

    original_shard_candidates = substring_dedup.shard_candidates
    monkeypatch.setattr(substring_dedup, "shard_candidates", shard_candidates_spy)
    rng = random.Random(3)
    texts = [generate_text(0, 12)] * 400 + [
        f"{generate_text(n, 4)}one common phrase{generate_text(-n - 1, 4)}"
        for n in range(400)
    ]
    texts += [
        "".join(rng.choices(["ab", "a", "bbbbbbb"], k=rng.randrange(40)))
        for _ in range(60)
    ]
    texts += [generate_text(1000, 1500), generate_text(1000, 1500)[7:]]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 20, shard_bytes=4000)
    assert len(max_shard_sizes) > 1
    assert max(max_shard_sizes) < 2 * 4000


def test_singleton_anchors_are_filtered_before_routing(spark, monkeypatch):
    anchor_counts = []
    original_routes = anchors._routes

    def routes_spy(spans_df, *args):
        anchor_counts.extend(
            count for _, count in spans_df.groupBy("anchor").count().collect()
        )
        return original_routes(spans_df, *args)

    monkeypatch.setattr(anchors, "_routes", routes_spy)
    assert_matches_brute_force(
        spark, [generate_text(n % 40, 300) for n in range(41)], 100
    )
    assert min(anchor_counts) == 2


def test_hot_anchor_is_spread_across_buckets_without_losing_spans():
    spans = np.zeros(9000, anchors._SPAN_DTYPE)
    spans["source"] = np.arange(9000)
    spans["anchor"][:1000] = np.random.default_rng(5).integers(
        -(2**63), 2**63, 900
    )[np.arange(1000) % 900]
    bucketed_spans = pa.Table.from_batches(
        [anchors._bucket_spans(chunk, 16) for chunk in np.split(spans, [500, 5000])]
    )
    repeats_by_bucket = [
        anchors._find_repeated_spans(
            bucketed_spans.filter(bucketed_spans["bucket"].to_numpy() == n)
        )
        for n in range(16)
    ]
    assert sorted(pa.concat_tables(repeats_by_bucket)["source"].to_pylist()) == [
        *range(100),
        *range(900, 9000),
    ]
    assert max(map(len, repeats_by_bucket)) < 9000 / 16


@pytest.mark.parametrize("size", [2**21 - 1, 2**21])
def test_suffix_array_is_sorted_with_and_without_packed_positions(size):
    text = np.random.default_rng(6).integers(254, 256, size, np.uint8)
    suffix_array = bwt.build_suffix_array(text, 48)
    prefixes = np.ndarray(size, "S48", np.resize(text, size + 47), strides=(1,))[
        suffix_array
    ]
    assert (np.bincount(suffix_array, minlength=size) == 1).all()
    assert (prefixes[:-1] <= prefixes[1:]).all()


def test_handles_duplicate_and_null_ids_and_preserves_character_boundaries(spark):
    rows = [
        (1, "éabcdefghé"),
        (1, "éabcdefghé"),
        (None, "©abcdefghè."),
        (2, "0123456789+"),
        (2, "0123456789-"),
    ]
    actual = collect_sorted_by_id(
        remove_duplicate_substrings(
            documents(spark, rows), 8, whole_characters=True, carry=["bytes"]
        )
    )
    assert [row["kept"].decode() for row in actual if row["doc_id"] != 2] == [
        "éabcdefghé",
        "éabcdefghé",
        ".",
    ]
    assert sorted(len(row["kept"]) for row in actual if row["doc_id"] == 2) == [1, 11]
    assert {row["bytes"] for row in actual} == {"in the way"}


def test_rejects_min_length_too_short_for_anchors(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_duplicate_substrings(documents(spark, []), 7)
