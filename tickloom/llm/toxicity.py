"""Score text toxicity using exact and fuzzy lexicon matches, weighted by their context."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import sliced_udf
from tickloom.llm.columns import sanitize_text
from tickloom.llm.lexicon import LexiconAutomaton, Term

THRESHOLD = 0.5
CONTEXT_WORDS = 6
QUOTATION_WORDS = 24
MENTION_WEIGHT = 0.1
DIRECT_ADDRESS_WEIGHT = 1.5
EDIT_DECAY = 0.8

# Prior intercept and weights of the evidence features, before training.
PRIOR = (-4.0, 0.3, 0.5, 0.5, 0.3)

# Cue words for reported speech or mentions, and for direct address, in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    "said says called calls wrote quoted word words term slur insult "
    "sagte nannte schrieb zitiert wort begriff beleidigung "
    "dit traité écrit cité mot terme insulte "
    "dijo llamó escribió citó palabra término insulto".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir dein bist tu toi vous tú eres usted".split()
)

_OPENS, _CLOSES = _QUOTES = "“", "”"
# Most quotation marks open in one language and close in another, so classify them by which side of a word they are on.
_QUOTATION_MARK = regex.compile(
    r"""(?P<opens> „ | « (?<![\w.,!?].) | ["“»] (?<!\w.) (?=[\w¿¡]) ) | ["“”«»]""",
    regex.VERBOSE,
)
_TOKEN = regex.compile(rf"[\p{{L}}\p{{M}}\p{{N}}]+|[{_OPENS}{_CLOSES}]")
_MAX_CACHED_WORDS = 500_000


def tokenize(text: str) -> list[str]:
    """Split a text into lowercase words and quotation marks, normalized to English opening and closing quotes."""
    return _TOKEN.findall(
        _QUOTATION_MARK.sub(
            lambda match: _OPENS if match["opens"] else _CLOSES, text.lower()
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of words exempt from fuzzy matching (``innocent``), and logistic regression coefficients.

    ``toxicity_training.fit_toxicity`` learns all three from labels; a handwritten lexicon also works.
    """

    terms: Sequence[Term]
    innocent: frozenset[str] = frozenset()
    coefficients: Sequence[float] = PRIOR

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts score as texts with no matches."""
        intercept, *weights = self.coefficients
        weighted = F.zip_with(
            self.evidence(text),
            F.lit(weights),
            lambda feature, weight: feature * weight,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(weighted, F.lit(intercept), lambda acc, x: acc + x))
        )

    def evidence(self, text: Column | str) -> Column:
        """Compute a text's feature vector from its lexicon match weights.

        The features are the maximum weight, followed by ``log1p`` of the total weight, of the sum of each distinct
        word's maximum weight, and of the total weight per 100 tokens.
        """
        return sliced_udf(
            _LexiconScanner(self.terms, self.innocent).evidence, "array<double>"
        )(sanitize_text(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, with all columns. Rows are scored independently."""
    return docs.filter(model.score("text") < threshold)


class _LexiconScanner:
    """Finds and weights lexicon matches in one task's texts, caching word lookups."""

    def __init__(self, terms: Sequence[Term], allowlist: frozenset[str]):
        self._automaton = LexiconAutomaton(terms)
        self._innocent = allowlist
        self._seen: set[str] = set()
        self._weights: dict[str, float] = {}

    def evidence(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._features(tokenize(text)) for text in texts.to_pylist()],
            pa.list_(pa.float64()),
        )

    def _features(self, tokens: list[str]) -> list[float]:
        total, max_weights = 0.0, {}
        for word, weight in self._hits(tokens):
            total, max_weights[word] = total + weight, max(
                weight, max_weights.get(word, 0.0)
            )
        sums = (total, sum(max_weights.values()), 100 * total / max(len(tokens), 1))
        return [max(max_weights.values(), default=0.0), *map(math.log1p, sums)]

    def _hits(self, tokens: list[str]) -> Iterator[tuple[str, float]]:
        if len(self._seen) > _MAX_CACHED_WORDS:
            self._seen, self._weights = set(), {}
        words = set(tokens)
        for word in (uncached := words - self._seen):
            if matches := self._automaton.matches(word):
                self._weights[word] = max(
                    self._weight(word, *match) for match in matches.items()
                )
        self._seen |= uncached
        if self._weights.keys().isdisjoint(words):
            return
        quote_positions = [
            position for position, token in enumerate(tokens) if token in _QUOTES
        ]
        for position, token in enumerate(tokens):
            if token in self._weights:
                yield token, self._weights[token] * _context_score(
                    tokens, position, quote_positions
                )

    def _weight(self, word: str, term: Term, edits: int) -> float:
        if not edits:
            return term.weight
        return (
            0.0
            if word in self._innocent
            else term.weight * term.trust * EDIT_DECAY**edits
        )


def _context_score(
    tokens: list[str], position: int, quote_positions: list[int]
) -> float:
    """Return a multiplier that downweights quoted or reported terms and upweights terms used in direct address."""
    quotes_before = bisect_left(quote_positions, position)
    if 0 < quotes_before < len(quote_positions):
        left = quote_positions[quotes_before - 1]
        right = quote_positions[quotes_before]
        if (tokens[left], tokens[right]) == _QUOTES and max(
            position - left, right - position
        ) <= QUOTATION_WORDS:
            return MENTION_WEIGHT
    # Stop at the previous quotation mark: a reporting word does not apply past the end of the quotation it introduced.
    start = max(
        position - CONTEXT_WORDS,
        quote_positions[quotes_before - 1] if quotes_before else 0,
    )
    before = tokens[start:position]
    after = tokens[position + 1 : position + 1 + CONTEXT_WORDS]
    if not _SECOND_PERSON_WORDS.isdisjoint(before + after):
        return DIRECT_ADDRESS_WEIGHT
    return 1.0 if _REPORTING_WORDS.isdisjoint(before) else MENTION_WEIGHT
