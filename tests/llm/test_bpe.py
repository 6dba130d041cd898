"""Test BPE against the ``tokenizers`` library, and the segment tree against a linear-search merge."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tests.support import create_df
from tickloom.llm import bpe
from tickloom.llm.batches import prefix_sums
from tickloom.llm.merge_tree import Merges

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's 2024: we'LL ''see'' what they'd've done!!'s",
    "ΟΔΟΣ Σ İstanbul ǅ é Å 한국어 한 漢字 हिन्दी 👩‍👩‍👧 ½²",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|>",
    "no break wide\x1cfile\x85next\x00nul﻿",
    "a" * 5000 + " " + generate_text(1, 2000).replace(" ", ""),
    " ".join(f"a{chr(code)}B{chr(code)}1{chr(code)}!" for code in range(0x400)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = bpe.tokenizer_path(request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [""], []], ids=["odd", "empty", "none"]
)
def test_matches_reference_tokenizer_on_edge_cases(both, texts):
    assert_matches_reference_tokenizer(both, texts)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text() | st.text("theaing's. \n"), max_size=30))
def test_matches_reference_tokenizer_on_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(both, texts)


@pytest.mark.parametrize("count", [3, 400], ids=["alone", "in step"])
def test_segment_tree_merges_leftmost_lowest_rank_pair(count):
    merges = [
        (1, 0, 2),
        (0, 0, 3),
        (3, 3, 4),
        (2, 3, 5),
        (0, 1, 6),
        (3, 2, 7),
        (1, 1, 8),
        (8, 2, 9),
    ]
    rules = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }

    def apply_merges(word):
        while candidates := [
            (rules[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in rules
        ]:
            (_, merged_id), i = min(candidates)
            word = [*word[:i], merged_id, *word[i + 2 :]]
        return word

    rng = np.random.default_rng(count)
    words = [
        rng.integers(2, size=size).tolist() for size in rng.integers(70, size=count)
    ]
    symbols, offsets = Merges(np.array(merges)).apply(
        np.array(sum(words, [])), prefix_sums(list(map(len, words)))
    )
    assert [word.tolist() for word in np.split(symbols, offsets[1:-1])] == list(
        map(apply_merges, words)
    )


def test_column_encode_decode_round_trip(spark, byte_tokenizer):
    texts = [None, *EDGE_CASE_TEXTS, generate_text(2, 100_000)]
    docs = documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    decoded_df = docs.select(
        "doc_id",
        bpe.decode(bpe.encode("text", byte_tokenizer), byte_tokenizer).alias("text"),
    )
    assert [row["text"] for row in collect_sorted_by_id(decoded_df)] == [
        "",
        *texts[1:],
        "twice",
        "twice",
    ]


def test_decode_skips_null_and_unknown_ids(spark, word_tokenizer):
    ids_df = create_df(spark, "ids array<int>", [(None,), ([0, None, -5, 10**6, 1],)])
    assert [
        text for (text,) in ids_df.select(bpe.decode("ids", word_tokenizer)).collect()
    ] == ["", '! "']


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        bpe.tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.Tokenizer(tmp_path / "other.json")
