"""Byte-level BPE encoding and decoding of text columns, with the vocabulary of a ``tokenizer.json`` file.

No shuffle is needed. Each task applies merges once per distinct word in a slice of texts (see ``merge_tree``) and
copies the ids to every occurrence. The file is read on the driver and its lookup tables are serialized with the tasks.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column

from tickloom.llm.batches import (
    get_flat_bytes,
    build_list_array,
    get_offsets,
    prefix_sums,
    expand_ranges,
    sliced_udf,
)
from tickloom.llm.columns import sanitize_text
from tickloom.llm.merge_tree import Merges

ENCODE_SLICE_SIZE = 8 * 2**20

# The ByteLevel pre-tokenizer's pattern, which keeps each word's leading space.
_SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pattern for vocabularies with an end-of-word suffix, which drops whitespace, and the normalizers applied first.
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text as token ids without truncation. Null and empty texts produce an empty array."""
    return sliced_udf(tokenizer.encode, "array<int>", ENCODE_SLICE_SIZE)(
        sanitize_text(text)
    )


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to text. A null array is treated as empty, and null or unknown ids are skipped."""
    return sliced_udf(tokenizer.decode, "string")(ids)


def round_trip(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return a struct of the token ``ids`` and their ``decoded`` text, computed in a single Python UDF."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    return sliced_udf(
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
        ENCODE_SLICE_SIZE // 2,
    )(sanitize_text(text))


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


class Tokenizer:
    """A byte-level BPE tokenizer for Arrow arrays that matches the output of the ``tokenizers`` library.

    Two configurations are supported: lossless, where words keep their leading space, and lowercasing, which
    drops whitespace and adds an end-of-word suffix. Any other raises ValueError. If ``special_tokens`` is False,
    special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str | Path, special_tokens: bool = True):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = model["vocab"] | added_tokens
        alphabet = _byte_alphabet()
        self.lossless = _is_lossless(config)
        self.size = max(vocabulary.values()) + 1

        pattern = _SPACED_WORD_PATTERN if self.lossless else _BARE_WORD_PATTERN
        self._pattern = regex.compile(pattern)
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        self._normalizer = tokenizers.Tokenizer.from_str(config_json).normalizer
        self._special = added_tokens if special_tokens else {}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        word_suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet], np.int32
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = Merges(np.array(merges, np.int32).reshape(-1, 3))

        # Without a decoder, decoding joins the raw vocabulary tokens with spaces.
        self._separator = b"" if config["decoder"] else b" "
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if config["decoder"] and token not in added_tokens
                else token.encode()
            )
            for token, token_id in vocabulary.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. The texts must not be null."""
        if self.lossless:
            return self._encode_chunks(texts)
        return _encode_distinct(pc.ascii_split_whitespace(texts), self._encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = get_offsets(ids)
        in_vocab = (flat_ids >= 0) & (flat_ids < self.size)
        if not in_vocab.all():
            flat_ids = flat_ids[in_vocab]
            offsets = prefix_sums(in_vocab)[offsets]
        joined = pc.binary_join(
            build_list_array(offsets, self._spellings.take(flat_ids)), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        # Fast path: Latin text is already normalized, and all Unicode versions classify and lowercase it identically.
        slow_path_mask = pc.match_substring_regex(chunks, r"[^\x00-\x{24F}]")
        for token in self._special:
            slow_path_mask = pc.or_(slow_path_mask, pc.match_substring(chunks, token))
        find_words = self._pattern.findall
        normalize_case = str if self.lossless else str.lower
        words = [
            (
                self._unusual_words(chunk)
                if use_slow_path
                else find_words(normalize_case(chunk))
            )
            for chunk, use_slow_path in zip(
                chunks.to_numpy(False), slow_path_mask.to_numpy(False).tolist()
            )
        ]
        return _encode_distinct(
            pa.array(words, pa.list_(pa.string())), self._encode_words
        )

    def _unusual_words(self, chunk: str) -> list[str]:
        """Split any text into special tokens and words, using the Unicode tables the vocabulary was built with."""
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data = get_flat_bytes(words)
        offsets = get_offsets(words)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        symbols, offsets = self._merges.apply(symbols, offsets)
        sizes = np.diff(offsets)
        for token, token_id in self._special.items():
            if (word_index := pc.index(words, token).as_py()) >= 0:
                symbols[offsets[word_index]], sizes[word_index] = token_id, 1
        return build_list_array(
            prefix_sums(sizes), symbols[expand_ranges(offsets[:-1], sizes)]
        )


def _encode_distinct(parts: pa.ListArray, encode_parts) -> pa.ListArray:
    """Encode each distinct string once, then concatenate the token ids of each list's strings."""
    dict_array = parts.flatten().dictionary_encode()
    ids = encode_parts(dict_array.dictionary).take(dict_array.indices)
    return build_list_array(get_offsets(ids)[get_offsets(parts)], ids.flatten())


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    ]


def _is_lossless(config: dict) -> bool:
    """Return True for a lossless config and False for a lowercasing one. Raise ValueError for any other."""
    model = config["model"]
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    is_byte_level = (
        "merges" in model
        and not any(map(model.get, unsupported_options))
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and (config["decoder"] or last_step)["type"] == "ByteLevel"
    )
    if (
        is_byte_level
        and not normalizer
        and not splits
        and last_step.get("use_regex", True)
    ):
        return True
    uses_bare_words = [split.get("pattern") for split in splits] == [
        {"Regex": _BARE_WORD_PATTERN}
    ]
    if (
        is_byte_level
        and uses_bare_words
        and (normalizer or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
    ):
        return False
    raise ValueError(
        "only byte-level BPE files that are lossless, or lower-casing with word ends, are supported"
    )
