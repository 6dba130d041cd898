"""Partition a corpus so that all occurrences of any substring of a given length land in the same shard.

A *window* is the substring of that length at some position. Its *anchor* is a long substring determined only by
the window's content (a mod-minimizer; Groot Koerkamp and Pibiri, 2024), so equal windows have equal anchors, and
adjacent windows usually share one. A *span* (``stretches`` in signatures) is a run of consecutive windows with the
same anchor. A window whose anchor is unique can't be a duplicate and is dropped. Most anchors are unique, so spans
are shuffled as packed binary buffers (``parcels``), and only those with repeated anchors are expanded into rows.

Each repeated anchor is assigned a shard key, ``home``, derived from one of the text regions that contain it. The
anchors of a duplicated passage get the same key, so the passage is shuffled once rather than once per anchor.
Hashes are used only for routing: a collision adds work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import get_flat_bytes, get_offsets, expand_ranges, iter_slices
from tickloom.llm.bwt import as_uint64_view
from tickloom.llm.shuffles import salted_join, materialize_with_shuffle_cleanup

MIN_WINDOW = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCAN_BYTES = 2**18
_TEXT_BYTES_PER_TASK = 32 * 2**20
_BUCKETS_PER_TASK = 16
_SPANS_PER_SORT = 2**19
_SPAN_DTYPE = np.dtype(
    [("anchor", "<i8"), ("source", "<i8"), ("offset", "<i4"), ("windows", "<i4")]
)


def max_anchor_slack(length: int) -> int:
    """Return the number of possible start positions in a window for an anchor of about half its length."""
    return (length - MIN_WINDOW) // 2 + 1


def shard_candidates(
    sources: DataFrame, length: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Extract candidate duplicate windows from ``sources`` and assign them to shards of about ``shard_bytes``.

    Each source row and output fragment holds the ``bytes`` at offset ``start`` of the document identified by
    ``order_id`` and ``order_tie``. Anchors are ``length - slack + 1`` bytes long. Fragments also have a shard key
    (``home``) and a salt (``part``). A key with too much data for one shard is split into parts and flagged as
    ``divided``; its equal windows may then land in different parts. The fragments of a part are contiguous
    within a single partition.
    """
    # Size regions so that their distinct windows fill at most half a shard, even with one fragment per window.
    region = max(1, shard_bytes // (2 * length))
    sources = sources.withColumn("source", F.xxhash64("order_id", "order_tie", "start"))
    eligible_df = sources.filter(F.length("bytes") >= length).select("source", "bytes")
    # Shuffle size is a poor proxy for indexing cost, so set the partition count explicitly.
    (total_bytes,) = eligible_df.agg(F.sum(F.length("bytes"))).first()
    parallelism = sources.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (
        (total_bytes or 0) // (parallelism * _TEXT_BYTES_PER_TASK) + 1
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["bytes"], _SCAN_BYTES)
        )
        for spans in _batch_spans(
            _extract_spans(chunk, length, slack, region) for chunk in chunks
        ):
            yield _bucket_spans(spans, num_partitions * _BUCKETS_PER_TASK)

    def iter_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["bytes"]):
                yield _extract_fragments(batch[row_slice], length, region)

    spans_df = (
        eligible_df.mapInArrow(
            scan_partition, "bucket long, unsure binary, sure binary"
        )
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _find_repeated_spans, "anchor long, source long, offset int, windows int"
        )
    )
    routes_df = _routes(
        materialize_with_shuffle_cleanup(spans_df, "anchors"),
        length,
        region,
        shard_bytes,
    )
    fragments_df = sources.join(routes_df, "source").mapInArrow(
        iter_fragments,
        "order_id long, order_tie long, start long, bytes binary, home long, parts long",
    )
    salt = F.pmod(F.xxhash64("order_id", "order_tie", "start"), F.col("parts"))
    fragments_df = fragments_df.withColumns(
        {"part": salt, "divided": F.col("parts") > 1}
    ).drop("parts")
    return fragments_df.repartition(
        num_partitions, "home", "part"
    ).sortWithinPartitions("home", "part")


def _batch_spans(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield spans in batches large enough to pack efficiently and small enough to sort."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= _SPANS_PER_SORT:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _bucket_spans(stretches: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Serialise spans into at most one row per bucket.

    Two spans are enough to show that an anchor repeats, so only the first two go to the anchor's hash bucket, as
    ``unsure``. The rest are confirmed repeats (``sure``) and are spread evenly to avoid skew from common phrases.
    """
    stretches = stretches.take(np.argsort(stretches["anchor"]))
    is_confirmed = np.zeros(len(stretches), bool)
    is_confirmed[2:] = stretches["anchor"][2:] == stretches["anchor"][:-2]
    candidates = stretches.compress(~is_confirmed)
    confirmed = stretches.compress(is_confirmed)
    bucket_edges = np.arange(num_buckets + 1)
    candidate_offsets = np.searchsorted(
        (((candidates["anchor"] >> 32) + 2**31) * num_buckets) >> 32, bucket_edges
    )
    confirmed_offsets = bucket_edges * len(confirmed) // num_buckets
    columns = {
        "bucket": bucket_edges[:-1],
        "unsure": _serialize_spans(candidates, candidate_offsets),
        "sure": _serialize_spans(confirmed, confirmed_offsets),
    }
    return pa.record_batch(columns).filter(
        np.diff(candidate_offsets + confirmed_offsets) > 0
    )


def _serialize_spans(stretches: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * _SPAN_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(stretches),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _find_repeated_spans(parcels: pa.Table) -> pa.Table:
    """Deserialise a bucket's spans and return a row for each one whose anchor occurs more than once."""
    candidates, confirmed = (
        np.frombuffer(b"".join(parcels[name].to_pylist()), _SPAN_DTYPE)
        for name in ("unsure", "sure")
    )
    order = np.argsort(candidates["anchor"])
    same_anchor = np.diff(candidates["anchor"][order]) == 0
    is_repeated = np.zeros(len(candidates), bool)
    is_repeated[1:] = same_anchor
    is_repeated[:-1] |= same_anchor
    spans = np.concatenate([candidates.take(order[is_repeated]), confirmed])
    return pa.table({name: spans[name].copy() for name in _SPAN_DTYPE.names})


def _routes(
    stretches: DataFrame, length: int, region: int, shard_bytes: int
) -> DataFrame:
    """Collect each source's spans in offset order, each with its shard key and that key's number of parts."""
    bytes_per_key = F.sum(F.col("all_windows") + F.col("count") * (length - 1)).over(
        Window.partitionBy("home")
    )
    shard_keys_df = (
        stretches.groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            F.sum("windows").alias("all_windows"),
            F.min(F.xxhash64("source", F.floor(F.col("offset") / region))).alias(
                "home"
            ),
        )
        .select(
            "anchor",
            "count",
            "home",
            F.ceil(bytes_per_key / shard_bytes).alias("parts"),
        )
    )
    routed_df = salted_join(
        stretches,
        materialize_with_shuffle_cleanup(shard_keys_df, "homes"),
        ["anchor"],
        ["source", "offset"],
    )
    sorted_routes = F.sort_array(
        F.collect_set(F.struct("offset", "windows", "home", "parts"))
    )
    return materialize_with_shuffle_cleanup(
        routed_df.repartition("source")
        .groupBy("source")
        .agg(sorted_routes.alias("routes")),
        "routes",
    )


def _extract_spans(
    sources: pa.RecordBatch, length: int, slack: int, region: int
) -> np.ndarray:
    """Return a record for each run of consecutive windows that share an anchor and start in the same region."""
    data = get_flat_bytes(sources["bytes"])
    offsets = get_offsets(sources["bytes"])
    words = as_uint64_view(data)
    window_counts = np.diff(offsets) - length + 1
    anchor_positions = _find_anchor_positions(words, length, slack)

    is_boundary = np.concatenate(
        [[True], anchor_positions[1:] != anchor_positions[:-1], [True]]
    )
    region_counts = -(-window_counts // region)
    is_boundary[
        np.repeat(offsets[:-1], region_counts)
        + expand_ranges(np.zeros_like(region_counts), region_counts) * region
    ] = True
    is_boundary[offsets[:-1] + window_counts] = True
    boundaries = np.flatnonzero(is_boundary)
    row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] - offsets[row_idx] < window_counts[row_idx]
    starts = boundaries[:-1][in_bounds]
    sizes = np.diff(boundaries)[in_bounds]
    row_idx = row_idx[in_bounds]

    last_word_offset = length - slack + 1 - 8
    anchor_starts = anchor_positions[starts].astype(np.int64)
    anchor_hashes = np.zeros(len(starts), np.uint64)
    for word_offset in (*range(0, last_word_offset, 8), last_word_offset):
        anchor_hashes = (
            anchor_hashes ^ words[anchor_starts + word_offset]
        ) * _HASH_MULTIPLIER
        anchor_hashes ^= anchor_hashes >> 29
    spans = np.empty(len(starts), _SPAN_DTYPE)
    spans["anchor"], spans["source"] = (
        anchor_hashes.view(np.int64),
        sources["source"].to_numpy()[row_idx],
    )
    spans["offset"], spans["windows"] = starts - offsets[row_idx], sizes
    return spans


def _find_anchor_positions(words: np.ndarray, length: int, slack: int) -> np.ndarray:
    """Return each window's anchor position: its start plus its minimum-hash 8-byte word's offset modulo ``slack``."""
    positions = np.arange(len(words), dtype=np.uint32)
    min_hashes = words * _HASH_MULTIPLIER
    min_hashes &= np.uint64(0xFFFFFFFF00000000)
    min_hashes |= positions
    words_covered, words_per_window = 1, length - 7
    while words_covered < words_per_window:
        step = min(words_covered, words_per_window - words_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        words_covered += step
    min_positions = min_hashes.astype(np.uint32)
    return (
        min_positions
        - (min_positions - positions[: len(min_positions)]) // slack * slack
    )


def _extract_fragments(
    sources: pa.RecordBatch, length: int, region: int
) -> pa.RecordBatch:
    """Merge adjacent spans with the same region and shard key into fragments, and extract their bytes."""
    row_idx = np.repeat(
        np.arange(len(sources)), np.diff(get_offsets(sources["routes"]))
    )
    offsets, window_counts, shard_keys, part_counts = (
        field.to_numpy() for field in sources["routes"].flatten().flatten()
    )
    ends = offsets + window_counts
    extends_previous = (
        (row_idx[1:] == row_idx[:-1])
        & (shard_keys[1:] == shard_keys[:-1])
        & (offsets[1:] == ends[:-1])
        & (offsets[1:] % region > 0)
    )
    first_idx = np.flatnonzero(np.append(True, ~extends_previous))
    last_idx = np.flatnonzero(np.append(~extends_previous, True))
    texts = sources["bytes"].to_pylist()
    row_idx = row_idx[first_idx]
    byte_ranges = zip(
        row_idx.tolist(),
        offsets[first_idx].tolist(),
        (ends[last_idx] + length - 1).tolist(),
    )
    return pa.record_batch(
        {
            "order_id": sources["order_id"].take(row_idx),
            "order_tie": sources["order_tie"].take(row_idx),
            "start": sources["start"].to_numpy()[row_idx] + offsets[first_idx],
            "bytes": pa.array(
                [
                    texts[source_idx][start:stop]
                    for source_idx, start, stop in byte_ranges
                ],
                pa.binary(),
            ),
            "home": shard_keys[first_idx],
            "parts": part_counts[first_idx],
        }
    )
