"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use themselves, plus one that requires quoting.
CONFLICTING_COLUMNS = "count row start bytes lines carried kept score rest source_id fingerprint length offset block a.b".split()

SYLLABLES = "ba ke li mo nu ra se ti vo zu é ß".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("in the way") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, with conflicting columns that operators must tolerate."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_conflicting_columns(create_df(spark, schema, list(rows)).repartition(3))


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by ``doc_id``, with nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()
