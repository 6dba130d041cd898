"""Fuzzy-match words against all terms of a lexicon in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

_MAX_TRANSITIONS = 500_000


class Term(NamedTuple):
    """A lexicon entry. A ``stem`` also matches as a prefix of any word.

    ``weight`` is the score of a match, and ``trust`` is the fraction of that score a fuzzy match retains.
    """

    text: str
    weight: float
    stem: bool = False
    trust: float = 1.0


def allowed_edits(text: str) -> int:
    """Return a term's maximum edit distance. Short terms must match exactly to avoid false positives."""
    return 0 if len(text) < 5 else 1 if len(text) < 9 else 2


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with a lexicon trie, determinized lazily.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance.
    A branch is pruned as soon as it needs more edits than any term below it allows. Transitions are cached, so
    after warm-up a word costs one lookup per character, regardless of lexicon size.
    """

    def __init__(self, terms: Sequence[Term]):
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term.text:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].terms.append(term)
            for node in path:
                node.allowed = max(node.allowed, allowed_edits(term.text))
        self._forget()

    def matches(self, word: str) -> dict[Term, int]:
        """Return the terms matching ``word``, each with its Levenshtein distance, or 0 for a stem's prefix match."""
        if self._transitions > _MAX_TRANSITIONS:
            self._forget()
        state, dead_state = self._start, self._dead
        for char in word:
            state = state.after.get(char) or self._follow(state, char)
            if state is dead_state:
                break
        return state.matches

    def _forget(self) -> None:
        self._states, self._transitions = {}, 0
        self._dead = self._state([], frozenset())
        self._start = self._state([(self._root, 0)], frozenset())

    def _follow(self, state: _AutomatonState, char: str) -> _AutomatonState:
        frontier = [(node, edits + 1) for node, edits in state.nodes]
        for node, edits in state.nodes:
            frontier += [
                (child, edits + (label != char))
                for label, child in node.children.items()
            ]
        self._transitions += 1
        state.after[char] = self._state(frontier, state.stems)
        return state.after[char]

    def _state(
        self, frontier: list[tuple[_TrieNode, int]], stems: frozenset[Term]
    ) -> _AutomatonState:
        """Get or create the state for the ``frontier`` nodes and their descendants reachable through deletions."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.allowed + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        candidates = {
            term: edits for node, edits in min_edits.items() for term in node.terms
        }
        stems |= {term for term, edits in candidates.items() if term.stem and not edits}
        key = frozenset(min_edits.items()), stems
        if key not in self._states:
            matched_terms = {
                term: edits
                for term, edits in candidates.items()
                if edits <= allowed_edits(term.text)
            }
            self._states[key] = _AutomatonState(
                *key, matched_terms | dict.fromkeys(stems, 0)
            )
        return self._states[key]


class _TrieNode:
    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.terms: list[Term] = []
        self.allowed = 0


class _AutomatonState:
    def __init__(
        self,
        nodes: frozenset[tuple[_TrieNode, int]],
        stems: frozenset[Term],
        matches: dict[Term, int],
    ):
        self.nodes = nodes
        self.stems = stems
        self.matches = matches
        self.after: dict[str, _AutomatonState] = {}
