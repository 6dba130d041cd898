"""Tests for SimHash fingerprinting and clustering against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tests.support import create_df
from tickloom.llm import simhash


def test_fingerprints_and_components_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É b",
        "é B",
        "a b c d",
        "a b c d e",
        "a b\x1cc",
        generate_text(0, 20_000),
    ]
    texts += [
        " ".join(generate_text(seed, 500).split()[3 * step :])
        for seed in (1, 2)
        for step in range(40)
    ]
    texts += ["a hot copy of five words"] * 300
    fingerprints = [brute_force.simhash(text) for text in texts]
    components = brute_force.hamming_components(fingerprints, 4)
    assert any(
        (fingerprints[root] ^ value).bit_count() > 4
        for root, value in zip(components, fingerprints)
    )
    actual = collect_sorted_by_id(
        simhash.find_near_duplicates(documents(spark, enumerate(texts)))
    )
    assert [
        (row["fingerprint"] % 2**64, row["component_id"]) for row in actual
    ] == list(zip(fingerprints, components))


@pytest.mark.parametrize(("distance", "segments"), [(4, 2), (4, 3), (7, 3), (1, 3)])
def test_edges_preserve_components_across_segment_layouts_and_skewed_buckets(
    spark, distance, segments
):
    rng = random.Random(distance)

    def flip_random_bits(value, count, bits=range(64)):
        return reduce(xor, (1 << bit for bit in rng.sample(bits, count)), value)

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, distance + i % 2)
            for i, centre in enumerate(centres)
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randrange(10), range(44, 64))
        for _ in range(300)
    }
    fingerprints = sorted(value - 2**64 * (value >> 63) for value in fingerprints)

    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    labels = {value: position for position, value in enumerate(fingerprints)}
    for edge in set(
        simhash.find_near_duplicate_edges(
            fingerprints_df, distance, segments, block_size=32
        ).collect()
    ):
        low, high = sorted(labels[value] for value in edge)
        labels = {
            value: low if label == high else label for value, label in labels.items()
        }
    assert list(labels.values()) == brute_force.hamming_components(
        fingerprints, distance
    )


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    text = generate_text(1, 300)
    rows = [
        (3, text),
        (3, text),
        (4, text.replace(" ", "\n")),
        (None, text),
        (5, None),
        (6, ""),
        (7, generate_text(2, 300)),
    ]
    actual = collect_sorted_by_id(
        simhash.drop_near_duplicates(documents(spark, rows), carry=["fingerprint"])
    )
    assert [(row["doc_id"], row["text"]) for row in actual] == [
        rows[0],
        rows[4],
        rows[6],
    ]
    assert {row["fingerprint"] for row in actual} == {"in the way"}


def test_duplicate_and_null_ids_are_deduplicated_by_text_without_skew(
    spark, plain_shuffles
):
    originals = [
        (1, generate_text(0, 40)),
        (2, generate_text(1, 40)),
        *((None, generate_text(seed, 40)) for seed in range(2, 200)),
    ]
    duplicates = [
        (2, generate_text(0, 40)),
        (None, generate_text(1, 40)),
        originals[-1],
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, originals + duplicates)
    )
    rows = deduplicated_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:2] for row in rows) == Counter(originals)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
