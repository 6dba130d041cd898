"""Deduplicate long substrings across a corpus using suffix arrays, keeping the first occurrence.

No machine holds a suffix array of the whole corpus. The text is sharded so that identical substrings are co-located
(see ``anchors``). Each task sorts a shard's suffixes, derives the LCP array, capped at the minimum length, from the
Burrows-Wheeler transform (see ``bwt``), and marks all but the earliest suffix in each LCP interval of that length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.anchors import MIN_WINDOW, shard_candidates, max_anchor_slack
from tickloom.llm.batches import (
    prefix_sums,
    expand_ranges,
    iter_rows,
    sliced_udf,
    find_true_runs,
)
from tickloom.llm.bwt import compute_lcp_array, build_suffix_array
from tickloom.llm.columns import corpus_sort_keys, select_documents, null_to_empty
from tickloom.llm.shuffles import (
    ending_stalled_workers,
    materialize_with_shuffle_cleanup,
)

MIN_LENGTH = 100
SHARD_BYTES = 2 * 2**20

_INDEX_BYTES = 2**17
# A shard of the default size is indexed in a few seconds, so a worker with no output for this long has stalled.
_IDLE_TIMEOUT_SECONDS = 120
_NO_POSITION = np.iinfo(np.int64).max
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("removed", pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
        ("kept", pa.binary()),
    ]
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Substrings may overlap,
    never span documents and are matched against the original input. Returns each row's ``doc_id``, ``carry`` columns,
    ``n_bytes``, ``removed`` (the merged spans as ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes).
    With ``whole_characters``, spans are extended to character boundaries so that ``kept`` is valid UTF-8.

    Null text is treated as empty. Null ids sort last, different texts with the same id are ordered by their hash, and
    duplicate rows count as one document whose result is repeated. ``shard_bytes`` bounds memory per task and does not
    affect the result.
    """
    if not MIN_WINDOW <= min_length <= shard_bytes // 2:
        raise ValueError(f"min_length must be from {MIN_WINDOW} to half of shard_bytes")
    sort_keys = corpus_sort_keys()
    corpus = select_documents(docs, carry).withColumns(
        {**sort_keys, "bytes": null_to_empty("text").cast("binary")}
    )
    with ending_stalled_workers(
        docs.sparkSession, _IDLE_TIMEOUT_SECONDS * -(-shard_bytes // SHARD_BYTES)
    ):
        spans = _find_duplicate_spans(
            _split_into_chunks(corpus, min_length, shard_bytes // 2),
            min_length,
            shard_bytes,
        )
    spans = spans.groupBy(*sort_keys).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    removal_udf = sliced_udf(
        partial(_remove_spans, whole_characters=whole_characters),
        "struct<removed: array<struct<start: long, end: long>>, kept: binary>",
    )
    return (
        corpus.join(spans, list(sort_keys), "left")
        .select(
            "carried",
            F.length("bytes").cast("long").alias("n_bytes"),
            removal_udf("bytes", "spans").alias("cut"),
        )
        .select("carried.*", "n_bytes", "cut.*")
    )


def _split_into_chunks(corpus: DataFrame, length: int, size: int) -> DataFrame:
    """Split texts into overlapping chunks so that each substring of ``length`` bytes is contained in exactly one."""
    starts = F.sequence(
        F.lit(0).cast("long"),
        F.greatest(F.length("bytes") - length, F.lit(0)),
        F.lit(size),
    )
    chunk = F.substr("bytes", F.col("start") + 1, F.lit(size + length - 1))
    return corpus.withColumn("start", F.explode(starts)).select(
        "order_id", "order_tie", "start", chunk.alias("bytes")
    )


def _find_duplicate_spans(
    pending: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the occurrences of each substring after its first.

    A passage or phrase that is too frequent for one shard is split across several. Each shard marks its local
    duplicates, and its first occurrences are resharded with longer anchors. Each pass therefore leaves fewer
    duplicates and separates substrings that only share a phrase.
    """
    spans, slack = [], max_anchor_slack(length)
    while True:
        results = (
            shard_candidates(pending, length, slack, shard_bytes)
            .select(
                "home", "part", "order_id", "order_tie", "start", "bytes", "divided"
            )
            .mapInArrow(
                partial(_search_shards, length=length),
                "order_id long, order_tie long, start long, end long, bytes binary",
            )
        )
        results = materialize_with_shuffle_cleanup(results, "repeats")
        spans.append(results.filter("bytes IS NULL").drop("bytes"))
        pending = results.filter("bytes IS NOT NULL").drop("end")
        slack = max(1, slack // 4)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, spans)


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards for duplicates sequentially, batching small shards into one index."""
    fragments, buffered_bytes = [], 0
    for _, rows in groupby(iter_rows(batches, "bytes"), key=lambda row: row[:2]):
        shard = {row[2:] for row in rows}
        fragments += shard
        buffered_bytes += sum(len(text) for *_, text, _ in shard)
        if buffered_bytes >= _INDEX_BYTES:
            yield from _search_fragments(fragments, length)
            fragments, buffered_bytes = [], 0
    if buffered_bytes:
        yield from _search_fragments(fragments, length)


def _search_fragments(fragments: list[tuple], length: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans, then the first occurrences in split shards, with their bytes for the next pass."""
    ids, tiebreaks, starts, texts, is_split = zip(*sorted(fragments))
    ids = np.array(ids)
    tiebreaks = np.array(tiebreaks)
    starts = np.array(starts)
    sizes = np.array(list(map(len, texts)))
    joined = b"".join(texts)
    offsets = prefix_sums(sizes)

    doc_indices = prefix_sums((ids[1:] != ids[:-1]) | (tiebreaks[1:] != tiebreaks[:-1]))
    is_window = np.arange(length, len(joined) + length) <= np.repeat(offsets[1:], sizes)
    positions = np.where(
        is_window, expand_ranges((doc_indices << 32) + starts, sizes), _NO_POSITION
    )
    is_duplicate = is_window & _occurs_earlier(
        np.frombuffer(joined, np.uint8), positions, length
    )
    is_pending = is_window & ~is_duplicate & np.repeat(is_split, sizes)

    for mask, with_bytes in ((is_duplicate, False), (is_pending, True)):
        left, right = find_true_runs(mask)
        right, row = right + length - 1, np.searchsorted(offsets, left, "right") - 1
        shift = starts[row] - offsets[row]
        contents = [
            joined[start:end] if with_bytes else None
            for start, end in zip(left.tolist(), right.tolist())
        ]
        columns = [
            ids[row],
            tiebreaks[row],
            left + shift,
            right + shift,
            pa.array(contents, pa.binary()),
        ]
        yield pa.record_batch(
            columns, ["order_id", "order_tie", "start", "end", "bytes"]
        )


def _occurs_earlier(text: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the offsets whose next ``length`` bytes also occur at an earlier corpus position."""
    suffixes = build_suffix_array(text, length)
    intervals = np.flatnonzero(compute_lcp_array(text[suffixes - 1], length) < length)
    sorted_positions = positions[suffixes]
    first_positions = np.repeat(
        np.minimum.reduceat(sorted_positions, intervals),
        np.diff(intervals, append=len(text)),
    )
    is_duplicate = np.empty(len(text), bool)
    is_duplicate[suffixes] = sorted_positions > first_positions
    return is_duplicate


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    """Merge each text's sorted spans where they overlap or are adjacent, and remove them from the text."""
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        boundaries = []
        for span in text_spans or ():
            start, end = span["start"], span["end"]
            while whole_characters and start > 0 and _is_continuation_byte(text[start]):
                start -= 1
            while (
                whole_characters
                and end < len(text)
                and _is_continuation_byte(text[end])
            ):
                end += 1
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, end]
        starts, ends = boundaries[::2], boundaries[1::2]
        remaining_bytes = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        results.append((list(zip(starts, ends)), remaining_bytes))
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80
