"""Test the corpus pipeline on synthetic documents containing toxic text, duplicates and repeated passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df
from tickloom.session import materialize


def test_each_stage_removes_only_its_target_content(spark, tmp_path, word_tokenizer):
    menu = "Home\nAbout\nContact"
    passage = generate_text(1000, 60)
    article = generate_text(1001, 2000)
    texts = {n: generate_text(n, 50) for n in range(100)}
    texts |= {
        n: f"{generate_text(n, 50)} numbskull dunderhead" for n in range(100, 120)
    }
    texts |= {
        200: f"{menu}\n{generate_text(200, 50)}",
        201: f"{generate_text(201, 50)}\n{menu}",
        202: menu,
    }
    texts |= {
        300: article,
        301: f"{article} more",
        400: f"{generate_text(400, 300)}({passage})",
    }
    texts |= {
        401: f"{generate_text(401, 300)}[{passage}]",
        402: passage,
        500: None,
        None: generate_text(501, 50),
    }
    rows = [
        (doc_id, text, "xx", None, len(text or ""))
        for doc_id, text in [*texts.items(), (0, texts[0])]
    ]
    docs = documents(spark, rows, "lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, int(n >= 100)) for n in range(115)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    expected_changes = [
        (range(100, 120), {}),
        ([202], {201: generate_text(201, 50)}),
        ([301], {}),
        ([402], {401: f"{generate_text(401, 300)}[]"}),
    ]
    expected_dtypes = docs.dtypes[:5]
    for (name, stage), (dropped_ids, edited_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(
            stage(spark, with_conflicting_columns(docs), str(tmp_path)), name
        )
        texts = {
            doc_id: text
            for doc_id, text in (texts | edited_texts).items()
            if doc_id not in dropped_ids
        }
        assert docs.dtypes == expected_dtypes
        assert set(docs.collect()) == {
            (doc_id, text, "xx", None, len(text or ""))
            for doc_id, text in texts.items()
        }

    chunks = collect_sorted_by_id(
        corpus_pipeline.STAGES[-1][1](
            spark, with_conflicting_columns(docs), str(tmp_path)
        ).orderBy("piece")
    )
    expected_ids = word_tokenizer.encode(
        pa.array([text or "" for text in texts.values()])
    ).to_pylist()
    packed_ids = np.frombuffer(b"".join(chunk["ids"] for chunk in chunks), "<u4")
    assert packed_ids.tolist() == [token for ids in expected_ids for token in (*ids, 1)]


def test_empty_corpus_returns_empty_output(spark, empty_corpus):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
    assert packed_df.isEmpty()
