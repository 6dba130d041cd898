"""Convert conversations to token ids and loss masks for fine-tuning.

A turn is ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline. Roles and texts are
encoded separately and the two special tokens are inserted as reserved ids, so content can never produce them and no
token crosses a mask boundary. Control strings in content are also escaped, so that the decoded text
stays unambiguous for tools that re-encode it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    SLICE_SIZE,
    build_list_array,
    get_offsets,
    prefix_sums,
    expand_ranges,
    iter_rows,
    sliced_udf,
)
from tickloom.llm.bpe import Tokenizer
from tickloom.llm.columns import sanitize_text

START, END = "<|im_start|>", "<|im_end|>"
TARGET_ROLE = "assistant"
TURNS_PER_ROW = 1024

_FORMATTED_SCHEMA = (
    "conv_id long, block long, part int, input_ids array<int>, loss_mask array<boolean>"
)
_TURNS_TYPE = (
    "array<struct<role: string, text: string, learned: string, formatted: string>>"
)


def escape(text: str) -> str:
    """Insert a backslash inside every ``<|``, adding another to sequences that are already escaped."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def get_special_token_ids(tokenizer: Tokenizer) -> tuple[int, int]:
    """Return the reserved ids of ``START`` and ``END``, the first two ids after the vocabulary."""
    return tokenizer.size, tokenizer.size + 1


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    learn_to_stop: bool = False,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``input_ids`` and a ``loss_mask``.

    The mask is true for assistant texts and, with ``learn_to_stop``, their end tokens. A conversation is normally
    one row. One too long for a task is split into rows to be concatenated in ``block`` and ``part`` order: each block
    of ``turns_per_row`` turn numbers is formatted independently, in parts of at most ``turns_per_row`` turns.

    A null role or text is treated as empty, and null turn numbers sort last. Turns with the same number are ordered by
    role and text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    """
    if not tokenizer.lossless:
        raise ValueError(
            "conversations need a tokenizer that gives their texts back unchanged"
        )
    return (
        _assign_blocks(turns, turns_per_row)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(
            partial(
                _format_partition,
                tokenizer=tokenizer,
                learn_to_stop=learn_to_stop,
                limit=turns_per_row,
            ),
            _FORMATTED_SCHEMA,
        )
    )


def find_split_conversations(
    turns: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Return the ``conv_id`` of each conversation that is formatted as multiple rows, without reading the text."""
    grouped = _assign_blocks(turns, turns_per_row).groupBy("conv_id")
    is_split = (F.min("block") < F.max("block")) | (F.count("*") > turns_per_row)
    return grouped.agg(is_split.alias("divided")).filter("divided").select("conv_id")


def decode_conversations(formatted: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode token ids and loss masks into ``turns``, to inspect the model's inputs and training targets.

    Each turn has its ``role`` and ``text``, the text selected by the mask (``learned``), and its ``formatted`` form.
    """
    turns = sliced_udf(partial(_parse_turns, tokenizer=tokenizer), _TURNS_TYPE)(
        "input_ids", "loss_mask"
    )
    return formatted.select("conv_id", "block", "part", turns.alias("turns"))


def _assign_blocks(turns: DataFrame, turns_per_row: int) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    block = F.call_function("div", turn, F.lit(turns_per_row))
    columns = {
        "block": block,
        "turn": turn,
        "role": sanitize_text("role"),
        "text": sanitize_text("text"),
    }
    return turns.select(
        F.col("conv_id").cast("long"),
        *(column.alias(name) for name, column in columns.items()),
    )


def _format_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    learn_to_stop: bool,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Group a partition's sorted turns into rows of at most ``limit`` turns, and yield them in batches."""
    rows = {}
    buffered_size = 0
    current_key = None
    turn_index = 0
    for conv_id, block, role, text in iter_rows(batches, "text"):
        turn_index = turn_index + 1 if (conv_id, block) == current_key else 0
        current_key = (conv_id, block)
        if turn_index % limit == 0 and buffered_size >= SLICE_SIZE:
            yield _assemble_batch(rows, tokenizer, learn_to_stop)
            rows, buffered_size = {}, 0
        rows.setdefault((conv_id, block, turn_index // limit), []).append((role, text))
        buffered_size += len(START) + len(role) + len(text)
    if rows:
        yield _assemble_batch(rows, tokenizer, learn_to_stop)


def _assemble_batch(
    rows: dict[tuple, list[tuple[str, str]]], tokenizer: Tokenizer, learn_to_stop: bool
) -> pa.RecordBatch:
    roles, texts = zip(*(turn for turns in rows.values() for turn in turns))
    role_ids = tokenizer.encode(pa.array([quote(role, safe=" ") for role in roles]))
    body_ids = tokenizer.encode(pa.array([escape(text) for text in texts]))
    role_sizes = np.diff(get_offsets(role_ids))
    body_sizes = np.diff(get_offsets(body_ids))

    turn_starts = prefix_sums(role_sizes + body_sizes + 4)
    body_starts = turn_starts[:-1] + role_sizes + 2
    body_ends = body_starts + body_sizes
    ids = np.full(turn_starts[-1], _get_newline_id(tokenizer), np.int32)
    ids[turn_starts[:-1]], ids[body_ends] = get_special_token_ids(tokenizer)
    ids[expand_ranges(turn_starts[:-1] + 1, role_sizes)] = role_ids.flatten().to_numpy()
    ids[expand_ranges(body_starts, body_sizes)] = body_ids.flatten().to_numpy()

    is_target = np.array([role == TARGET_ROLE for role in roles])
    mask_deltas = np.zeros(len(ids), np.int8)
    mask_deltas[body_starts[is_target]] += 1
    mask_deltas[body_ends[is_target] + learn_to_stop] -= 1

    offsets = turn_starts[prefix_sums([len(turns) for turns in rows.values()])]
    conv_ids, blocks, parts = zip(*rows)
    return pa.record_batch(
        {
            "conv_id": pa.array(conv_ids, pa.int64()),
            "block": pa.array(blocks, pa.int64()),
            "part": pa.array(parts, pa.int32()),
            "input_ids": build_list_array(offsets, ids),
            "loss_mask": build_list_array(offsets, np.cumsum(mask_deltas) > 0),
        }
    )


def _parse_turns(
    input_ids: pa.Array, loss_mask: pa.Array, tokenizer: Tokenizer
) -> pa.Array:
    ids = input_ids.flatten().to_numpy()
    mask = loss_mask.flatten().to_numpy(zero_copy_only=False)
    turn_starts, body_ends = (
        np.flatnonzero(ids == token_id) for token_id in get_special_token_ids(tokenizer)
    )
    newlines = np.flatnonzero(ids == _get_newline_id(tokenizer))
    role_ends = newlines[np.searchsorted(newlines, turn_starts)]
    turn_ends = np.append(turn_starts[1:], len(ids))

    def decode_spans(
        tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[str]:
        sizes = ends - starts
        return tokenizer.decode(
            build_list_array(prefix_sums(sizes), tokens[expand_ranges(starts, sizes)])
        ).to_pylist()

    target_offsets = prefix_sums(mask)
    segments = zip(
        decode_spans(ids, turn_starts + 1, role_ends),
        decode_spans(ids, role_ends + 1, body_ends),
        decode_spans(ids, body_ends + 1, turn_ends),
        decode_spans(ids[mask], target_offsets[turn_starts], target_offsets[turn_ends]),
    )
    turns = [
        {
            "role": unquote(role),
            "text": unescape(body),
            "learned": unescape(target_text),
            "formatted": f"{START}{role}\n{body}{END}{suffix}",
        }
        for role, body, suffix, target_text in segments
    ]
    return build_list_array(
        np.searchsorted(turn_starts, get_offsets(input_ids)), pa.array(turns)
    )


def _get_newline_id(tokenizer: Tokenizer) -> int:
    return tokenizer.encode(pa.array(["\n"]))[0][0].as_py()
