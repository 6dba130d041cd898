"""Column expressions shared by the document operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import quoted

WHITE_SPACE = " \t\n\x0b\x0c\r"


def select_documents(
    docs: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``carried``, which nests the id and passthrough columns to avoid name clashes."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    passthrough = F.struct(doc_id, *map(quoted, passthrough_cols))
    return docs.select(
        doc_id, F.col("text").cast("string").alias("text"), passthrough.alias("carried")
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs by replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def remove_characters(text: Column, characters: str) -> Column:
    """Remove the given characters from the text. A few literal replacements are faster than one regex."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def corpus_sort_keys() -> dict[str, Column]:
    """Return two non-null sort keys that together order and identify documents.

    Documents are ordered by id, nulls last, and then by a hash of the text. Only duplicate rows tie.
    """
    return {
        "order_id": F.coalesce("doc_id", F.lit(2**63 - 1)),
        "order_tie": F.xxhash64("text"),
    }
