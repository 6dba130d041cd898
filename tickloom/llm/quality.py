"""Filter low-quality text with two fixed rules, followed by outlier detection per language and source.

Only native Spark expressions run on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import WHITE_SPACE, has_word, null_to_empty, remove_characters
from tickloom.llm.robust import (
    SUPPORT,
    chi_square_quantile,
    fit_estimates,
    join_groups,
    with_squared_distances,
)
from tickloom.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

CONFIDENCE_LEVEL = 0.999
MIN_GROUP_SIZE = 50

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# (expression, scale) per feature. The expression transforms a statistic to be roughly normal, and the scale is
# the variation that is always tolerated in ordinary prose.
_FEATURES = {
    "size": ("ln(n_words)", 1.0),
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "variety": ("ln(n_distinct_words) / ln(n_words)", 0.04),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.15),
}


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are zero for null, empty or blank text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_lines`` counts non-blank
    lines, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by an 8-gram that occurs more than once in the text.
    """
    text = null_to_empty(text)
    split_text = F.struct(
        F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
    )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(remove_characters(text, SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return _bind_once(split_text, compute_counts)


def score_quality(
    docs: DataFrame,
    level: float = CONFIDENCE_LEVEL,
    min_group_size: int = MIN_GROUP_SIZE,
    support: float = SUPPORT,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, the Mahalanobis ``distance`` and ``kept`` for each row.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or if over 30% of its
    words are repeated. These rows get a null distance and are excluded from fitting. Other rows are kept if their
    distance is within the ``level`` quantile for normally distributed data. ``support`` is the fraction of each
    group assumed to be inliers.

    Each document is scored against the estimate for its ``lang`` and ``source``, with null treated as a distinct
    value. Groups with fewer than ``min_group_size`` documents fall back to the language estimate, then to the corpus
    estimate. Duplicate rows and rows with a null id are counted like any other.
    """
    fail_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scopes = {
        "by_source": _group_id("lang", "source"),
        "by_language": _group_id("lang"),
        "by_corpus": _group_id(),
    }
    doc_stats = materialize(
        docs.select(
            "doc_id", "lang", "source", F.inline(F.array(text_statistics("text")))
        )
        .withColumns(
            {
                **scopes,
                "base_failed": F.expr(fail_condition),
                "row": F.monotonically_increasing_id(),
            }
        )
        .drop("lang", "source"),
        "text-statistics",
    )
    features = {name: F.expr(expr) / scale for name, (expr, scale) in _FEATURES.items()}
    points = (
        doc_stats.filter("NOT base_failed")
        .withColumns(features)
        .withColumn("scope", F.col("by_corpus"))
    )
    for scope_col in ("by_language", "by_source"):
        group_sizes = materialize(points.groupBy(scope_col).count(), "group-sizes")
        scope = F.when(F.col("count") >= min_group_size, F.col(scope_col)).otherwise(
            F.col("scope")
        )
        points = (
            join_groups(points, group_sizes, scope_col)
            .withColumn("scope", scope)
            .drop("count")
        )
    points = materialize(points, "points")

    # Fit each pooled estimate on all documents in its group, but only if some document is scored against it.
    members = points.select(
        "row",
        *features,
        F.col("scope").alias("own"),
        F.explode(F.array(*scopes)).alias("scope"),
    )
    scope_usage = members.groupBy("scope").agg(
        F.count("*").alias("count"), F.expr("bool_or(own = scope) AS used")
    )
    members = join_groups(
        members, materialize(scope_usage.filter("used"), "group-sizes"), "scope"
    )
    members = materialize(members.select("scope", "row", *features), "members")

    scored = with_squared_distances(
        points, fit_estimates(members, list(features), support), list(features)
    )
    cutoff = chi_square_quantile(level, len(features))
    return scored.unionByName(
        doc_stats.filter("base_failed"), allowMissingColumns=True
    ).select(
        "doc_id",
        *BASE_COLUMNS,
        F.coalesce(F.col("distance") <= cutoff, F.lit(False)).alias("kept"),
        F.sqrt(F.abs("distance")).alias("distance"),
    )


def _group_id(*col_names: str) -> Column:
    """Hash the given columns into a null-safe group id."""
    return F.xxhash64(
        F.lit(len(col_names)),
        *(part for name in col_names for part in (F.isnull(name), F.col(name))),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per use in a lambda."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Only n-grams with a duplicate hash are compared as text."""

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = F.transform(
            hashes, lambda value, i: F.shiftleft(value, 32).bitwiseOR(i)
        )
        candidates = _filter_duplicates(
            indexed_hashes, lambda value: F.shiftright(value, 32)
        )
        starts = F.transform(
            candidates, lambda value: value.bitwiseAND(2**31 - 1).cast("int")
        )
        duplicates = _filter_duplicates(
            F.transform(starts, build_ngram), lambda ngram: ngram["text"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            _bind_once(F.sort_array(duplicates["start"]), count_covered_words)
        )

    return F.when(
        F.size(words) > REPEAT_WINDOW,
        _bind_once(_window_hashes(words, REPEAT_WINDOW), count_from_hashes),
    ).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash every window of ``width`` words by recursively combining the hashes of two half-width windows."""
    if width == 1:
        return words
    step = width // 2

    def combine_hashes(half_hashes: Column) -> Column:
        n_windows = F.size(half_hashes) - step
        return F.zip_with(
            F.slice(half_hashes, 1, n_windows),
            F.slice(half_hashes, 1 + step, n_windows),
            lambda a, b: F.xxhash64(a, b),
        )

    return _bind_once(_window_hashes(words, width - step), combine_hashes)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Sorting the items must also order them by ``key``."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _bind_once(F.sort_array(items), filter_sorted)
