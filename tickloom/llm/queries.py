"""Predefined reports that each run one operator over a directory of documents.

When an operator's output is as large as the corpus, the report returns sizes and digests instead, which are enough
to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, exact_dedup, packing
from tickloom.llm.language import fit_language_filters
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.quality import score_quality
from tickloom.llm.simhash import find_near_duplicates
from tickloom.llm.substring_dedup import remove_duplicate_substrings
from tickloom.llm.toxicity import THRESHOLD, ToxicityModel
from tickloom.llm.toxicity_training import fit_toxicity

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(bpe.tokenizer_path(VOCABULARY, tokenizer_dir))
    tokenized = read_table(spark, source_dir).select(
        "doc_id", bpe.round_trip("text", tokenizer).alias("coded")
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out one of five folds for evaluation."""
    train_labels = read_table(spark, source_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_toxicity(read_table(spark, source_dir), train_labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction; ``held_out`` flags the fold excluded from training."""
    score = train_toxicity_model(spark, source_dir).score("text")
    scored = read_table(spark, source_dir).select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with filters fitted on three of four folds; ``held_out`` flags the rest."""
    docs = read_table(spark, source_dir)
    held_out = _in_fold(2, of=4)
    prediction = fit_language_filters(docs.filter(~held_out)).identify("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its group's outlier check."""
    return score_quality(read_table(spark, source_dir))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that each fit in a sequence, and add a checksum of the token ids."""
    tokenizer = bpe.Tokenizer(bpe.tokenizer_path(VOCABULARY, tokenizer_dir))
    return packing.tokenize_and_chunk(docs, tokenizer, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packing_plan(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing.pack(
        build_training_pieces(read_table(spark, source_dir), tokenizer_dir).drop("ids")
    )


def without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove runs of three or more lines from each document if they occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, source_dir))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and report which document in each group is kept."""
    docs = read_table(spark, source_dir).withColumn(
        "text_sha256", F.sha2(exact_dedup.normalise_text("text"), 256)
    )
    dedup_results = exact_dedup.find_exact_duplicates(docs, carry=["text_sha256"])
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, with a digest of the rest."""
    return remove_duplicate_substrings(read_table(spark, source_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    dedup_results = find_near_duplicates(read_table(spark, source_dir))
    return dedup_results.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
