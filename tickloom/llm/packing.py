"""Bin-pack documents into training sequences, splitting only those that exceed the sequence length.

Packing is global, not per partition. The plan is computed from a histogram of piece lengths (see ``bin_plan``),
and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.values import quoted
from tickloom.llm.batches import get_offsets, prefix_sums, expand_ranges, iter_slices
from tickloom.llm.bin_plan import Placement, plan_bins
from tickloom.llm.bpe import ENCODE_SLICE_SIZE, Tokenizer
from tickloom.llm.columns import select_documents, sanitize_text
from tickloom.operators.ordered import rank_within
from tickloom.session import materialize

SEQUENCE_LENGTH = 4096


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` as
    little-endian 32-bit integers. A null or empty text produces one piece containing only ``eos_id``. Rows with a
    null or duplicate id are processed like any other document.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], ENCODE_SLICE_SIZE):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    tokenizer.encode(batch["text"][row_slice]),
                    eos_id,
                    capacity,
                )

    texts = select_documents(docs).select("doc_id", sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, overwriting those columns if present.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Any other columns are materialized once and shuffled
    once. Pieces of equal length are placed in id order, and duplicate rows each get their own slot. Raises
    ValueError if a length is null, below 1 or above ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_struct = F.struct(*map(quoted, pieces.columns)).alias("whole")
    indexed_pieces = materialize(
        pieces.select(row_struct, F.monotonically_increasing_id().alias("row")),
        "pieces",
    )
    lengths = indexed_pieces.select(
        "row", "whole.doc_id", "whole.piece", "whole.length"
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(lengths.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    plan = _build_placement_table(
        pieces.sparkSession, plan_bins(length_counts, capacity)
    )

    assignments = (
        rank_within(lengths, ["length"], ["doc_id", "piece", "row"])
        .join(F.broadcast(plan), "length")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .filter("slot >= 0 AND slot < bins * copies")
        .selectExpr(
            "row",
            "first_bin + slot div copies AS sequence_id",
            "offset + slot % copies * length AS offset",
        )
    )
    return indexed_pieces.join(assignments, "row").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = get_offsets(encoded)
    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        capacity, doc_lengths[doc_indices] - piece_indices * capacity
    )
    buffers = [
        None,
        pa.py_buffer(prefix_sums(piece_lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ).cast(pa.binary()),
        }
    )


def _build_placement_table(
    spark: SparkSession, placements: Sequence[Placement]
) -> DataFrame:
    """Build a DataFrame of placements, adding ``first_rank``: the per-length rank of each one's first piece."""
    placed_counts, rows = Counter(), []
    for placement in placements:
        rows.append(
            {**placement._asdict(), "first_rank": placed_counts[placement.length] + 1}
        )
        placed_counts[placement.length] += placement.bins * placement.copies
    schema = pa.schema(
        [(name, pa.int64()) for name in (*Placement._fields, "first_rank")]
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
