"""Identify languages with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its typical n-grams. All use the same hash functions and are stored together,
with one bit per language in each slot, so the AND of an n-gram's slots gives every language that contains it.
A text is assigned the language with the most hits, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import sliced_udf, iter_slices
from tickloom.llm.columns import sanitize_text
from tickloom.session import materialize

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
SLOT_BITS = 20
MAX_LANGUAGES = 512
MIN_FREQUENCY = 4e-6
MIN_RELATIVE_FREQUENCY = 0.25

_ROLLING_HASH_PRIME = np.uint64(0x100000001B3)
# Odd multipliers, one per Bloom filter hash function.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: ``slots[i, s]`` holds slot ``s`` for languages ``8 * i`` to ``8 * i + 7``."""

    languages: Sequence[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray
    orders: Sequence[int]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``lang`` and ``score``, the estimated fraction of matching n-grams.

        A text that is null, empty or has no letters gets ``und`` with score 0, as does every text if no language was
        fitted. Ties resolve to the language that sorts first.
        """
        return sliced_udf(
            self._identify, "struct<lang: string, score: double>", 2**18
        )(sanitize_text(text))

    def _identify(self, texts: pa.Array) -> pa.Array:
        code_points, row_ids, has_letter = _to_code_points(texts)
        hits = np.zeros((len(self.languages), len(texts)))
        totals = np.zeros(len(texts))
        for ngrams, ngram_row_ids in _hash_ngrams(code_points, row_ids, self.orders):
            counts = np.diff(
                np.searchsorted(
                    ngram_row_ids, np.arange(len(texts) + 1, dtype=row_ids.dtype)
                )
            )
            has_ngrams, totals = counts > 0, totals + counts
            row_starts = (np.cumsum(counts) - counts)[has_ngrams]
            masks = np.bitwise_and.reduce(
                [
                    self.slots.take(indices, axis=1)
                    for indices in _hash_to_slots(ngrams, self.slots.shape[1])
                ]
            )
            for lang_index in range(len(self.languages)):
                in_filter = masks[lang_index // 8] >> lang_index % 8 & 1
                hits[lang_index, has_ngrams] += np.add.reduceat(
                    in_filter, row_starts, dtype=np.int32
                )

        fp_rates = self.false_positive_rates[:, None]
        hit_rates = (hits / np.maximum(totals, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        hit_rates = np.vstack([hit_rates.clip(0, 1), np.zeros(len(texts))])
        best_indices = np.where(
            has_letter, hit_rates.argmax(axis=0), len(self.languages)
        )
        scores = hit_rates[best_indices, np.arange(len(texts))]
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def fit_language_filters(
    examples: DataFrame, orders: Sequence[int] = ORDERS, slot_bits: int = SLOT_BITS
) -> LanguageFilters:
    """Fit the filters on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    An n-gram is typical of a language if its frequency there is at least ``MIN_FREQUENCY`` and at least
    ``MIN_RELATIVE_FREQUENCY`` times its highest in any language, which excludes quoted foreign text. The first rule
    also bounds the inserts per task. The filters use ``2 ** slot_bits`` bits per language, and more than
    ``MAX_LANGUAGES`` languages raise ValueError. A language whose texts have no letters is skipped.
    """
    examples = examples.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            for lang_index, language in enumerate(languages.dictionary):
                texts = batch["text"].filter(languages.indices.to_numpy() == lang_index)
                ngrams, counts = _count_ngrams(texts, orders)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    def build_bloom_filter(typical_ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        for indices in _hash_to_slots(
            typical_ngrams["gram"].to_numpy().view(np.uint64), len(bits)
        ):
            bits[indices] = True
        return pa.table(
            {"lang": typical_ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    counts = examples.mapInArrow(
        count_partition_ngrams, "lang string, gram long, count long"
    ).groupBy("lang", "gram")
    counts = materialize(counts.agg(F.sum("count").alias("count")), "ngram-counts")
    totals = materialize(
        counts.groupBy("lang").agg(F.sum("count").alias("total")), "ngram-totals"
    )
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    filters = sorted(
        counts.join(F.broadcast(totals), "lang")
        .withColumn("share", F.col("count") / F.col("total"))
        .filter(F.col("share") >= MIN_FREQUENCY)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= MIN_RELATIVE_FREQUENCY * F.col("greatest"))
        .select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang string, bits binary")
        .collect()
    )

    slots = np.zeros((-(-len(filters) // 8), 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(filters))
    for lang_index, (_, packed) in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        slots[lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = bits.mean()
    return LanguageFilters(
        [language for language, _ in filters],
        slots,
        fill_ratios ** len(_HASH_MULTIPLIERS),
        tuple(orders),
    )


def _hash_to_slots(ngrams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' slot indices for each hash function. ``size`` must be a power of two."""
    mixed = ngrams ^ ngrams >> 31
    return (
        (mixed * multiplier >> 65 - size.bit_length()).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, space-padded words, their row ids, and a mask of rows with letters."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    row_ids = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    distinct = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(distinct[-1] + 1, np.uint32)
    char_map[distinct] = [
        code if unicodedata.category(chr(code))[0] in "LM" else _SPACE
        for code in distinct.tolist()
    ]
    code_points = char_map.take(code_points)
    is_space = code_points == _SPACE
    keep_mask = np.append(
        True, ~(is_space[1:] & is_space[:-1] & (row_ids[1:] == row_ids[:-1]))
    )
    return (
        code_points[keep_mask],
        row_ids[keep_mask],
        np.array([any(map(str.isalpha, text)) for text in padded]),
    )


def _hash_ngrams(
    code_points: np.ndarray, row_ids: np.ndarray, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their row ids for each order, skipping n-grams that cross a text boundary."""
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = hashes[:-1] * _ROLLING_HASH_PRIME + code_points[order - 1 :]
        if order in orders:
            same_row = row_ids[: len(hashes)] == row_ids[order - 1 :]
            yield hashes[same_row], row_ids[order - 1 :][same_row]


def _count_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = [
        np.unique(ngrams, return_counts=True)
        for row_slice in iter_slices(texts)
        for ngrams, _ in _hash_ngrams(*_to_code_points(texts[row_slice])[:2], orders)
    ]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    distinct, inverse_indices = np.unique(ngrams, return_inverse=True)
    return distinct.view(np.int64), np.bincount(inverse_indices, counts).astype(
        np.int64
    )
