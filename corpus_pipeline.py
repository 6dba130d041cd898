"""Build packed training sequences from raw documents: filter toxic content, deduplicate at three levels, then pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last returns exactly the ``documents`` columns. Null and empty texts pass through the stages that edit text, but a
document is dropped if one of those stages removes all of its text. See each operator's documentation for how it
handles null ids, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.columns import has_word
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.packing import pack
from tickloom.llm.queries import read_table, train_toxicity_model, build_training_pieces
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.substring_dedup import remove_duplicate_substrings
from tickloom.llm.toxicity import drop_toxic
from tickloom.session import materialize

_METADATA_COLUMNS = ("lang", "source", "n_chars")
_COLUMNS = ("doc_id", "text", *_METADATA_COLUMNS)
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs.select(*_COLUMNS), train_toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of three or more consecutive lines that appear earlier in the corpus."""
    return _apply_text_edits(
        remove_repeated_lines(docs, carry=_METADATA_COLUMNS), F.col("text")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, carry=_METADATA_COLUMNS).select(*_COLUMNS)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 100 or more bytes that appear earlier in the corpus."""
    _limit_arrow_batch_size(spark)
    docs = docs.select(*_COLUMNS, F.isnotnull("text").alias("has_text"))
    deduplicated_df = remove_duplicate_substrings(
        docs, whole_characters=True, carry=[*_METADATA_COLUMNS, "has_text"]
    )
    return _apply_text_edits(
        deduplicated_df, F.when(F.col("has_text"), F.col("kept").cast("string"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and sequence position (see ``packing.assemble_sequences``)."""
    _limit_arrow_batch_size(spark)
    return pack(build_training_pieces(docs))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and the workers retain their memory between stages.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * 2**20)


def _apply_text_edits(df: DataFrame, new_text: Column) -> DataFrame:
    """Update ``text`` and ``n_chars``, dropping documents left with no words after deleting the ``removed`` spans."""
    is_modified = F.size("removed") > 0
    return (
        df.withColumn("text", new_text)
        .filter(~is_modified | has_word(F.col("text")))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*_COLUMNS)
    )
