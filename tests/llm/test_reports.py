"""Test the built-in text reports on the sample tables and on empty tables."""

from __future__ import annotations

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from tests.llm import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tickloom.llm import queries
from tickloom.llm.bpe import tokenizer_path
from tickloom.llm.quality import BASE_COLUMNS
from tickloom.sql import get_query_sql

REPORTS = [
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_copies,
    queries.exact_copies,
    queries.repeated_strings,
    queries.language_predictions,
    queries.packing_plan,
    queries.token_digests,
    queries.without_repeated_lines,
]


@pytest.fixture(scope="module")
def results(spark, medium_feeds, large_feeds):
    """Run the reports concurrently and sort each by ``doc_id``. Toxicity needs the labels from the large dataset."""

    def run_report(report):
        sf_dir = large_feeds if report is queries.toxicity_scores else medium_feeds
        return report(spark, sf_dir).toArrow().sort_by("doc_id")

    with ThreadPoolExecutor(5) as pool:
        return dict(zip(REPORTS, pool.map(run_report, REPORTS)))


@pytest.fixture(scope="module")
def docs(medium_feeds):
    return (
        pq.read_table(f"{medium_feeds}/documents.parquet").sort_by("doc_id").to_pandas()
    )


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(str(tokenizer_path(queries.VOCABULARY)))


@pytest.fixture(scope="module")
def token_ids(docs, library):
    return [
        encoding.ids
        for encoding in library.encode_batch(list(docs.text), add_special_tokens=False)
    ]


def columns(table, *names):
    return list(zip(*(table[name].to_pylist() for name in names)))


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def assign_folds(doc_ids, n_folds):
    return np.array([zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in doc_ids])


def test_token_digests_match_reference_tokenizer(results, library, token_ids):
    assert columns(
        results[queries.token_digests], "n_tokens", "ids_sha256", "decoded_sha256"
    ) == [
        (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for ids in token_ids
    ]


def test_toxicity_on_held_out_documents(results, large_feeds):
    scores = results[queries.toxicity_scores].to_pandas()
    assert (scores.held_out == (assign_folds(scores.doc_id, 5) == 0)).all()
    assert (scores.predicted == (scores.score >= 0.5)).all()
    holdout = scores[scores.held_out].merge(
        pq.read_table(f"{large_feeds}/labels.parquet").to_pandas()
    )
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.9
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.005


def test_language_on_held_out_documents(results, docs):
    predictions = results[queries.language_predictions].to_pandas()
    assert (predictions.held_out == (assign_folds(predictions.doc_id, 4) == 2)).all()
    assert (predictions.lang_pred == docs.lang)[predictions.held_out].mean() > 0.99
    assert predictions.score.between(0, 1).all()


def test_quality_filter_has_high_recall_and_low_false_positive_rate(
    results, docs, medium_feeds
):
    actual = results[queries.quality_verdicts]
    assert columns(actual, *BASE_COLUMNS) == list(
        map(brute_force.base_statistics, docs.text)
    )
    labelled = actual.to_pandas().merge(
        pq.read_table(f"{medium_feeds}/labels.parquet").to_pandas()
    )
    retention_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99
    assert retention_rates[0] < 0.05


def test_packing_uses_minimum_number_of_sequences(results, docs, token_ids):
    plan = results[queries.packing_plan]
    expected_chunks = [
        (
            doc_id,
            start,
            zlib.crc32(np.array([*ids, 1][start : start + 4096], "<u4").tobytes()),
        )
        for doc_id, ids in zip(docs.doc_id, token_ids)
        for start in range(0, len(ids) + 1, 4096)
    ]
    assert sorted(columns(plan, "doc_id", "start", "ids_crc32")) == expected_chunks
    placements = plan.to_pandas().sort_values(["sequence_id", "offset"])
    end_offsets = placements.groupby("sequence_id").length.cumsum()
    assert (end_offsets == placements.offset + placements.length).all()
    assert end_offsets.max() <= 4096
    assert placements.sequence_id.nunique() == -(-placements.length.sum() // 4096)


def test_line_dedup_matches_brute_force_and_sql(results, docs, medium_feeds):
    actual = results[queries.without_repeated_lines]
    sql = get_query_sql(queries.without_repeated_lines)
    assert columns(actual, "text", "removed") == brute_force.deduplicate_line_windows(
        docs.text
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        run_sql(sql, medium_feeds)
    )


def test_exact_dedup_matches_sql(results, medium_feeds):
    assert_same_rows(
        results[queries.exact_copies],
        run_sql(get_query_sql(queries.exact_copies), medium_feeds),
    )


def test_substring_dedup_matches_brute_force(results, docs):
    assert columns(
        results[queries.repeated_strings], "n_removed", "n_spans", "kept_sha256"
    ) == [
        (
            len(text.encode()) - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for text, (removed_spans, retained_bytes) in zip(
            docs.text, brute_force.deduplicate_substrings(docs.text, 100)
        )
    ]


def test_near_dedup_matches_brute_force(results, docs):
    fingerprints = list(map(brute_force.simhash, docs.text))
    assert columns(results[queries.near_copies], "fingerprint", "component_id") == [
        (f"{value:016x}", docs.doc_id[root])
        for value, root in zip(
            fingerprints, brute_force.hamming_components(fingerprints, 4)
        )
    ]


def test_empty_input_returns_empty_output_with_same_columns(
    spark, results, empty_corpus
):
    with ThreadPoolExecutor(5) as pool:
        for report, actual in zip(
            REPORTS,
            pool.map(lambda report: report(spark, empty_corpus).toArrow(), REPORTS),
        ):
            assert_same_rows(actual, results[report].slice(0, 0))
