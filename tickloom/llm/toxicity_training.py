"""Train a toxicity model's lexicon, allowlist and coefficients on labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import sliced_udf
from tickloom.llm.columns import select_documents, sanitize_text
from tickloom.llm.lexicon import LexiconAutomaton, Term
from tickloom.llm.toxicity import PRIOR, ToxicityModel, tokenize
from tickloom.session import materialize

MAX_EXAMPLES = 50_000
MAX_CANDIDATES = 20_000
MAX_ALLOWLIST_WORDS = 100_000

_MAX_TERM_LENGTH = 32
_STEM_LENGTHS = range(4, 11)
_MIN_LIFT = 10
_MIN_LOG_LIKELIHOOD_RATIO = 8
_VOTES_PER_TEXT = 3
_MIN_VOTES = 3


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` labelled documents are sampled, by lowest id hash. Null ids and null labels are
    ignored. Identical texts are deduplicated and count as toxic if any of their labels is toxic. Without both toxic
    and clean words, the lexicon is empty and nothing is classified as toxic. The model is serialized with every task,
    so it is limited to ``MAX_CANDIDATES`` terms and ``MAX_ALLOWLIST_WORDS`` allowlisted words.
    """
    sampled_labels = (
        labels.select(
            F.col("doc_id").cast("long"),
            (F.col("toxic").cast("int") > 0).alias("toxic"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        select_documents(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(sanitize_text("text").alias("text"))
    )
    examples = materialize(examples.agg(F.max("toxic").alias("toxic")), "examples")
    label_counts = F.expr("count_if(toxic) AS in_toxic"), F.expr(
        "count_if(NOT toxic) AS in_clean"
    )
    vocabulary = materialize(
        _explode_distinct_words(examples).groupBy("word").agg(*label_counts),
        "vocabulary",
    )

    terms = _learn_terms(examples, vocabulary)
    if not terms:
        return ToxicityModel(())
    model = _calibrate_fuzzy_matches(terms, vocabulary)
    train_rows = (
        examples.select(
            model.evidence("text").alias("evidence"),
            "toxic",
            F.xxhash64("text").alias("order"),
        )
        .orderBy("order")
        .limit(max_examples)
        .collect()
    )
    features = np.array([[1.0, *row.evidence] for row in train_rows])
    targets = np.array([row.toxic for row in train_rows])
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            features, targets, np.array(PRIOR)
        ).tolist(),
    )


def _explode_distinct_words(examples: DataFrame) -> DataFrame:
    """Return one row per example and distinct word of 2 to ``_MAX_TERM_LENGTH`` characters."""

    def get_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(dict.fromkeys(tokenize(text))) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    words = F.explode(sliced_udf(get_distinct_words, "array<string>")("text")).alias(
        "word"
    )
    exploded = examples.select(F.xxhash64("text").alias("example"), "toxic", words)
    return exploded.filter(F.length("word").between(2, _MAX_TERM_LENGTH))


def _candidate_terms(word: Column) -> Column:
    """Generate the terms that would match a word exactly: the word itself, and its prefixes as stems."""
    lengths = F.filter(
        F.lit(list(_STEM_LENGTHS)), lambda length: length <= F.length(word)
    )
    stems = F.transform(
        lengths,
        lambda length: F.struct(
            F.left(word, length).alias("term"), F.lit(True).alias("stem")
        ),
    )
    return F.inline(
        F.array_append(stems, F.struct(word.alias("term"), F.lit(False).alias("stem")))
    )


def _learn_terms(examples: DataFrame, vocabulary: DataFrame) -> list[Term]:
    """Select the words and stems that best predict the toxic label.

    Candidates must meet the minimum lift and log-likelihood ratio (LLR). Benign words can pass both thresholds
    when a toxic text has near-duplicates, so each toxic text votes only for its top few candidates.
    """
    total_toxic, total_clean = vocabulary.agg(
        F.sum("in_toxic"), F.sum("in_clean")
    ).first()
    if not total_toxic or not total_clean:
        return []
    toxic = F.col("in_toxic")
    clean = F.col("in_clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    smoothed_clean = clean + 0.5
    llr = toxic * F.log(toxic / (toxic + clean) / base_rate)
    llr += clean * F.log(smoothed_clean / (toxic + smoothed_clean) / (1 - base_rate))
    # Sort by descending LLR, breaking ties in favour of the most specific term.
    sort_key = F.struct(
        (-llr).alias("doubt"),
        "stem",
        (-F.length("term")).alias("breadth"),
        "term",
        "weight",
    )
    candidates = (
        vocabulary.select(_candidate_terms(F.col("word")), "in_toxic", "in_clean")
        .groupBy("term", "stem")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .withColumn(
            "weight", F.log(toxic / total_toxic / (smoothed_clean / total_clean))
        )
        .filter(
            (F.col("weight") >= F.log(F.lit(_MIN_LIFT)))
            & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
        .select("term", "stem", sort_key.alias("merit"))
        .orderBy("merit")
        .limit(MAX_CANDIDATES)
    )
    selected_terms = (
        _explode_distinct_words(examples.filter("toxic"))
        .select("example", "word", _candidate_terms(F.col("word")))
        .join(F.broadcast(candidates), ["term", "stem"])
        .groupBy("example", "word")
        .agg(F.min("merit").alias("merit"))
        .groupBy("example")
        .agg(
            F.slice(F.sort_array(F.collect_set("merit")), 1, _VOTES_PER_TEXT).alias(
                "votes"
            )
        )
        .select(F.inline("votes"))
        .groupBy("term", "weight", "stem")
        .count()
        .filter(F.col("count") >= _MIN_VOTES)
    )
    return sorted(
        Term(row.term, row.weight, row.stem) for row in selected_terms.collect()
    )


def _calibrate_fuzzy_matches(
    terms: Sequence[Term], vocabulary: DataFrame
) -> ToxicityModel:
    """Allowlist false-positive fuzzy matches from clean texts, and lower the ``trust`` of terms prone to them.

    The number of false positives seen only once estimates how many are still unseen (Good, 1953).
    """
    automaton = LexiconAutomaton(terms)

    def find_fuzzy_matches(words: pa.Array) -> pa.Array:
        results = (automaton.matches(word).items() for word in words.to_pylist())
        return pa.array(
            [[term.text for term, edits in matches if edits] for matches in results],
            pa.list_(pa.string()),
        )

    false_positives = (
        vocabulary.filter("in_clean > 0 AND 2 * in_clean >= in_toxic")
        .select(
            "word",
            "in_clean",
            sliced_udf(find_fuzzy_matches, "array<string>")("word").alias("near"),
        )
        .filter("size(near) > 0")
        .orderBy(F.desc("in_clean"), "word")
        .limit(MAX_ALLOWLIST_WORDS)
        .collect()
    )
    singleton_counts = Counter(
        text for row in false_positives if row.in_clean == 1 for text in row.near
    )
    calibrated_terms = [
        term._replace(trust=1 / (1 + singleton_counts[term.text]) ** 2)
        for term in terms
    ]
    return ToxicityModel(
        calibrated_terms, frozenset(row.word for row in false_positives)
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit MAP coefficients under a unit-variance normal prior, using Newton's method with step halving."""

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + np.sum((coefficients - prior) ** 2) / 2
        )

    coefficients = prior
    while True:
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (probabilities - targets) + coefficients - prior
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        previous_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > previous_loss:
            step /= 2
        coefficients = coefficients - step
        if previous_loss - compute_loss(coefficients) < 1e-8:
            return coefficients
