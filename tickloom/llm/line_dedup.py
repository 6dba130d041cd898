"""Deduplicate runs of lines across the corpus to remove boilerplate such as menus, footers and licences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import corpus_sort_keys, select_documents, has_word

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every line covered by a window of consecutive lines that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by line number. Windows overlap, must match exactly and are computed
    on the original text. Returns one row per input row with ``doc_id``, the ``carry`` columns, the remaining ``text``,
    ``n_lines``, ``n_removed_lines`` and ``removed`` (merged line ranges with ``start`` and exclusive ``end``).

    Texts shorter than a window are unchanged, as are null texts, which have zero lines. Windows containing only
    blank lines are ignored. Null ids sort last, and different texts with the same id are ordered by hash. Duplicate
    rows are treated as one document, and each gets the same result.

    Only first occurrences are computed, using an aggregation with a map-side combine; every other window is a
    duplicate. Windows are never used as a join key, so frequent ones cannot cause join skew.
    """
    sort_keys = corpus_sort_keys()
    doc_lines = (
        select_documents(docs, carry)
        .withColumns({**sort_keys, "lines": F.split("text", "\n")})
        .select("carried", *sort_keys, "lines")
    )
    starts = F.filter(
        _positions(F.size("lines") - window_size + 1),
        lambda start: _any_line_has_word(_window_lines(start, window_size)),
    )
    windows = F.transform(
        starts,
        lambda start: F.struct(
            start.alias("start"), *_fingerprint(_window_lines(start, window_size))
        ),
    )
    first_occurrences = (
        doc_lines.select(*sort_keys, F.inline(windows))
        .groupBy("high", "low")
        .agg(F.min(F.struct(*sort_keys, "start")).alias("first"))
        .select("first.*")
        .groupBy(*sort_keys)
        .agg(F.collect_list("start").alias("firsts"))
    )

    duplicate_starts = F.array_except(starts, F.coalesce("firsts", F.array()))
    removed_positions = F.array_distinct(
        F.flatten(
            F.transform(
                duplicate_starts,
                lambda start: F.sequence(start, start + window_size - 1),
            )
        )
    )
    remaining_lines = F.transform(
        F.array_except(_positions(F.size("lines")), "covered"),
        lambda index: F.get("lines", index),
    )
    return (
        doc_lines.join(first_occurrences, list(sort_keys), "left")
        .withColumn("covered", removed_positions)
        .select(
            "carried",
            F.when(
                F.col("lines").isNotNull(), F.array_join(remaining_lines, "\n")
            ).alias("text"),
            F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.size("covered").cast("long").alias("n_removed_lines"),
            _merge_into_runs(F.col("covered")).alias("removed"),
        )
        .select("carried.*", "text", "n_lines", "n_removed_lines", "removed")
    )


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _window_lines(start: Column, size: int) -> list[Column]:
    return [F.get("lines", start + offset) for offset in range(size)]


def _any_line_has_word(lines: Sequence[Column]) -> Column:
    return F.exists(F.array(*lines), has_word)


def _fingerprint(lines: Sequence[Column]) -> tuple[Column, Column]:
    """Return a 128-bit window hash as two columns. A 64-bit hash would collide on a web-scale corpus."""
    return F.xxhash64(*lines).alias("high"), F.xxhash64(
        F.lit(1), *reversed(lines)
    ).alias("low")


def _merge_into_runs(positions: Column) -> Column:
    """Merge ascending positions into contiguous ``[start, end)`` ranges."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
