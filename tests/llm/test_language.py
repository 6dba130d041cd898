"""Test language identification on synthetic languages."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tickloom.llm import language
from tickloom.llm.language import fit_language_filters

# Use ten languages so that each filter slot needs more than one byte.
ALPHABETS = [
    "abcd",
    "cdef",
    "efgh",
    "ijkl",
    "mnop",
    "qrst",
    "uvwx",
    "αβγδ",
    "абвг",
    "漢字文語",
]


def predict_languages(spark, filters, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", filters.identify("text").alias("guess")
    )
    return [
        (row["guess"]["lang"], row["guess"]["score"])
        for row in collect_sorted_by_id(predictions_df)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (
            None,
            f"{generate_text(1, 3000, alphabet)} {generate_text(2, 20, 'abcd')}",
            alphabet,
        )
        for alphabet in ALPHABETS
    ]
    rows += [rows[0], (1, None, "abcd"), (2, "zzzz", None), (3, "123", "digits")]
    rows += [(4, "yy", "tie-b"), (5, "yy", "tie-a")]
    return fit_language_filters(documents(spark, rows, "lang string"))


def test_identifies_language_of_unseen_texts(spark, filters):
    predictions = predict_languages(
        spark,
        filters,
        [generate_text(3, 12, alphabet).upper() for alphabet in ALPHABETS],
    )
    assert [lang for lang, _ in predictions] == ALPHABETS
    assert min(score for _, score in predictions) > 0.9


def test_handles_edge_case_texts(spark, filters):
    mostly_greek = (
        f"{generate_text(4, 60_000, 'abcd')} {generate_text(5, 90_000, 'αβγδ')}"
    )
    predictions = predict_languages(
        spark, filters, [None, "", "12 + 3 ́!", "yy", "zzzz", mostly_greek]
    )
    assert predictions[:5] == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("tie-a", 1),
        ("abcd", 0),
    ]
    assert predictions[5] == ("αβγδ", pytest.approx(0.6, abs=0.02))
    assert "digits" not in filters.languages


def test_corrects_for_false_positives_in_saturated_filter(spark):
    rows = [
        (1, generate_text(1, 1500, "абвгдежзиклмнопрст"), "crowded"),
        (2, generate_text(2, 1500, "ab"), "sparse"),
    ]
    small_filters = fit_language_filters(
        documents(spark, rows, "lang string"), slot_bits=13
    )
    text = f"{generate_text(3, 200, 'ab')} {generate_text(4, 300, 'mnopqrstuvwxyz')}"
    assert small_filters.false_positive_rates[0] > 0.5
    assert predict_languages(spark, small_filters, [text])[0][0] == "sparse"
    assert (
        predict_languages(
            spark, replace(small_filters, false_positive_rates=np.zeros(2)), [text]
        )[0][0]
        == "crowded"
    )


def test_predicts_undetermined_without_training_data(spark):
    assert predict_languages(
        spark, fit_language_filters(documents(spark, [], "lang string")), ["words"]
    ) == [("und", 0)]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_filters(
            documents(spark, [(1, "a", "x"), (2, "b", "y")], "lang string")
        )
