"""Tests for toxicity scoring, filtering and training. All insults and labels are synthetic test data."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import levenshtein
from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tests.support import create_df
from tickloom.llm import lexicon
from tickloom.llm.lexicon import LexiconAutomaton, Term, allowed_edits
from tickloom.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic
from tickloom.llm.toxicity_training import fit_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
HANDCRAFTED_MODEL = ToxicityModel(
    [Term("idiot", 6.0), Term("worthless", 6.0)], frozenset({"idiom"})
)


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score("text").alias("score")
    )
    return [row["score"] for row in collect_sorted_by_id(scored_df)]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    entries=st.lists(
        st.tuples(st.text("ab", min_size=3, max_size=11), st.booleans()), max_size=12
    ),
    words=st.lists(
        st.text("ab", max_size=13) | st.text("abc", max_size=7),
        min_size=20,
        max_size=40,
    ),
)
def test_automaton_matches_exactly_the_terms_within_edit_distance(entries, words):
    terms = [Term(text, 1.0, is_stem) for text, is_stem in entries]
    automaton = LexiconAutomaton(terms)
    for word in [*words, *(term.text[1:] + "c" for term in terms)]:
        distances = {term: levenshtein(word, term.text) for term in terms}
        distances |= {
            term: 0 for term in terms if term.stem and word.startswith(term.text)
        }
        assert automaton.matches(word) == {
            term: n for term, n in distances.items() if n <= allowed_edits(term.text)
        }


def test_transition_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(lexicon, "_MAX_TRANSITIONS", 3)
    automaton = LexiconAutomaton(HANDCRAFTED_MODEL.terms)
    actual = [automaton.matches(word) for word in ("idiot", "id1ot", "w0rthles", "x")]
    assert [list(matches.values()) for matches in actual] == [[0], [1], [2], []]


def test_flags_misspelled_insults_but_not_quotations_or_allowlisted_words(spark):
    toxic = [
        "What an IDIOT.",
        "you id1ot",
        "a w0rthles reply from you",
        'He said "hello" to that idiot and then "bye".',
        "I said you are an idiot",
        f"{generate_text(1, 100_000)} you idiot",
    ]
    clean = [
        None,
        "",
        "an old idiom",
        'She shouted "you idiot" and left.',
        "«Idiot», fit-il.",
        "The word idiot",
    ]
    scores = score_texts(spark, HANDCRAFTED_MODEL, toxic + clean)
    assert [score >= THRESHOLD for score in scores] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert all(0 < score < 1 for score in scores)


@pytest.mark.parametrize(
    "stray",
    ["", 'A 27" screen. ', '"An unclosed quotation. '],
    ids=["none", "inch", "unclosed"],
)
def test_unmatched_quote_does_not_invert_later_quoted_spans(spark, stray):
    quote_styles = ['"{}"', "“{}”", "„{}“", "»{}!«", "«{}»", "« {} »", '"¡{}!"']
    quoted = [
        f"{stray}It read {style.format('you idiot')}, no less."
        for style in quote_styles
    ]
    unquoted = [
        f"{stray}{style.format('Fine')}, you idiot, is not {style.format('good')}."
        for style in quote_styles
    ]
    scores = score_texts(spark, HANDCRAFTED_MODEL, quoted + unquoted)
    assert [score >= THRESHOLD for score in scores] == [False] * len(quoted) + [
        True
    ] * len(unquoted)


def test_drop_toxic_preserves_columns_and_filters_rows_independently(spark):
    docs_df = documents(
        spark,
        [(1, "fine"), (1, "fine"), (1, "you idiot"), (None, "idiot!"), (None, None)],
    )
    filtered_df = drop_toxic(docs_df, HANDCRAFTED_MODEL)
    assert filtered_df.columns == docs_df.columns
    assert [row["text"] for row in collect_sorted_by_id(filtered_df)] == [
        "fine",
        "fine",
        None,
    ]


def test_fit_learns_words_and_stems_but_ignores_incidental_words_in_near_duplicates(
    spark,
):
    insults = ["numbskull", "dunderhead", "blockhead"]
    texts = [
        f"{generate_text(n, 30)} {insults[n % 3]} grump{'wxyzq'[n % 5]}{n} {insults[n % 2]}"
        for n in range(60)
    ]
    texts += [
        f"bystander {' '.join(insults)} {generate_text(0, 20)} {n}" for n in range(10)
    ]
    texts += [
        f"{generate_text(n, 30)} {'blockheat' * (n % 50 == 0)}" for n in range(100, 400)
    ]
    labels = [(n, int(n < 70)) for n in range(len(texts))] + [
        (0, 1),
        (0, 0),
        (None, 1),
        (80, None),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, [*enumerate(texts), (999, None)]),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    assert {(term.text, term.stem) for term in model.terms} == {
        *((word, False) for word in insults),
        ("grump", True),
    }
    assert model.innocent == {"blockheat"}

    unseen_phrases = [
        "grumpier grumpiest",
        "numbsku1l dunderhed",
        "blockheat blockheat",
        "bystander",
        '"numbskull dunderhead"',
    ]
    scores = score_texts(
        spark,
        model,
        [f"{generate_text(500, 30)} {phrase}" for phrase in unseen_phrases],
    )
    assert [score >= THRESHOLD for score in scores] == [True, True, False, False, False]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 0)]], ids=["none", "only toxic", "only clean"]
)
def test_model_trained_without_both_classes_flags_nothing(spark, labels):
    model = fit_toxicity(
        documents(spark, [(0, "you idiot")]), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert score_texts(spark, model, ["you idiot"])[0] < THRESHOLD
