"""Shared tokenizer and table fixtures for the text operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tickloom.llm.bpe import Tokenizer, tokenizer_path


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer(tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def empty_corpus(small_feeds: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("no-documents")
    for filename in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_feeds}/{filename}").empty_table(),
            output_dir / filename,
        )
    return str(output_dir)
