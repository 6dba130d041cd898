"""Cluster near-duplicate documents using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import get_offsets, prefix_sums, expand_ranges, sliced_udf
from tickloom.llm.columns import corpus_sort_keys, select_documents, null_to_empty
from tickloom.llm.shuffles import salted_join
from tickloom.operators.components import connected_components
from tickloom.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 512

_SEED = 42
_MAX_PAIRS_PER_BATCH = 2**20
# Above this many fingerprints, random collisions with three segments cost more than the larger Hamming balls of two.
_TWO_SEGMENT_THRESHOLD = 50_000_000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in the XXH64 of over half of the shingles.

    Words are split on ASCII whitespace, A to Z are lowercased, and repeated shingles count each time. A text
    with too few words is a single shingle. Null, empty and blank texts return zero.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return sliced_udf(kernel, "long")(null_to_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits, so all texts without words
    form one component. Duplicate rows are preserved. Rows with a null id are matched like any other, and a component
    with only null ids has a null ``component_id``.
    """
    return _assign_components(docs, F.col("doc_id"), shingle_words, max_distance).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns and ``text`` of the one row with the smallest id in each component.

    Null ids sort last, and identical rows are deduplicated. Different texts with the same id are evaluated separately
    and ordered by their hash. That hash is part of the join key, so null or frequent ids do not cause skew.
    """
    sort_keys = corpus_sort_keys()
    rank = F.struct(*(column.alias(name) for name, column in sort_keys.items()))
    duplicates = (
        _assign_components(docs, rank, shingle_words, max_distance)
        .filter("rank <> least")
        .select("rank.*")
    )
    retained = (
        select_documents(docs, carry)
        .withColumns(sort_keys)
        .join(duplicates, list(sort_keys), "left_anti")
    )
    return retained.dropDuplicates(list(sort_keys)).select("carried.*", "text")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` is a materialized column of distinct ``fingerprint`` values. Each bit segment has its own hash
    table. Two close fingerprints are within a small radius in at least one segment, so each bucket probes the buckets
    in that Hamming ball, and candidates are compared on all bits. Skewed buckets are split into blocks that are
    compared in different tasks, and each task returns a spanning forest of its matches rather than every pair.
    """
    segments = segments or (3 if fingerprints.count() < _TWO_SEGMENT_THRESHOLD else 2)
    layout = _plan_segments(min(segments, max_distance + 1), max_distance)
    values = [F.col("fingerprint").bitwiseAND(_bitmask(bits)) for bits, _ in layout]
    entries = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*values)).alias("segment", "value")
    )
    buckets = (
        entries.groupBy("segment", "value")
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / block_size))
    )
    buckets = materialize(buckets, "buckets")
    segment_tables = materialize(
        salted_join(entries, buckets, ["segment", "value"], ["fingerprint"])
        .groupBy(
            "segment",
            "value",
            "count",
            F.pmod(F.hash("fingerprint"), F.col("blocks")).alias("block"),
        )
        .agg(F.collect_list("fingerprint").alias("members")),
        "segment-tables",
    )

    probe_masks = F.array(
        *(
            F.lit(np.array(_hamming_ball_masks(bits, radius), np.int64))
            for bits, radius in layout
        )
    )
    probes = (
        segment_tables.withColumn("flips", F.explode(probe_masks[F.col("segment")]))
        .withColumn("probe", F.col("value").bitwiseXOR(F.col("flips")))
        .filter("probe < value OR (probe = value AND count > 1)")
        .select(
            "segment", F.col("probe").alias("value"), F.col("members").alias("visitors")
        )
    )
    candidates = (
        probes.join(buckets, ["segment", "value"])
        .repartition("visitors")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(segment_tables, ["segment", "value", "block"])
        .select("visitors", "members")
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "one long, other long"
    )


def _assign_components(
    docs: DataFrame, rank: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``rank``, ``fingerprint`` and ``least``, the minimum rank in its connected component."""
    hashed = select_documents(docs).select(
        rank.alias("rank"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed, "fingerprints")
    distinct = hashed.groupBy("fingerprint").agg(
        F.min("rank").alias("rank"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct-fingerprints")

    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_stats = with_roots.groupBy("root").agg(
        F.min("rank").alias("least"), F.count("*").alias("count")
    )
    components = salted_join(
        with_roots, materialize(component_stats, "groups"), ["root"], ["fingerprint"]
    )
    components = materialize(
        components.select("fingerprint", "least", F.col("copies").alias("count")),
        "components",
    )
    return salted_join(hashed, components, ["fingerprint"], ["rank"]).select(
        "rank", "fingerprint", "least"
    )


def _plan_segments(num_segments: int, max_distance: int) -> list[tuple[range, int]]:
    """Return each segment's bit range and radius. Exceeding every radius takes ``max_distance + 1`` differing bits."""
    radius, remainder = divmod(max_distance, num_segments)
    boundaries = [
        -(-64 * segment // num_segments) for segment in range(num_segments + 1)
    ]
    return [
        (range(*boundaries[i : i + 2]), radius if i <= remainder else radius - 1)
        for i in range(num_segments)
    ]


def _hamming_ball_masks(bits: range, radius: int) -> list[int]:
    return [
        _bitmask(flipped)
        for size in range(radius + 1)
        for flipped in combinations(bits, size)
    ]


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    results = np.zeros((len(texts), 8), np.uint8)
    for row, text in enumerate(texts.to_pylist()):
        if normalized := b" ".join(text.lower().split()):
            spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
            starts, ends = [0, *(spaces + 1).tolist()], [
                *spaces[shingle_words - 1 :].tolist(),
                len(normalized),
            ]
            shingles = (normalized[start:end] for start, end in zip(starts, ends))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(ends)
            )
            byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
            bit_counts = (
                np.bincount(byte_bins.ravel(), minlength=2048).reshape(8, 256)
                @ _BYTE_TO_BITS
            )
            results[row] = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return pa.array(results.view("<i8").ravel())


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's ``visitors`` and ``members`` by Hamming distance and yield spanning forests of the matches."""
    for batch in batches:
        queries, members = (column.flatten().to_numpy() for column in batch.columns)
        query_counts = np.diff(get_offsets(batch["visitors"]))
        offsets = get_offsets(batch["members"])
        starts = np.repeat(offsets[:-1], query_counts)
        sizes = np.repeat(np.diff(offsets), query_counts)
        split_points = (
            np.flatnonzero(np.diff(prefix_sums(sizes)[:-1] // _MAX_PAIRS_PER_BATCH)) + 1
        )
        for chunk in np.split(np.arange(len(queries)), split_points):
            src = np.repeat(queries[chunk], sizes[chunk])
            dst = members[expand_ranges(starts[chunk], sizes[chunk])]
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                _spanning_forest(src[is_match], dst[is_match]), ["one", "other"]
            )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to one from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]
