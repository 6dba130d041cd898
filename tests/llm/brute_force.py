"""Brute-force reference implementations of the operators. Texts must be passed in corpus order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations, groupby

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def flag_repeated_windows(
    sequences: Iterable[Sequence], length: int, is_eligible=lambda window: True
) -> list[list[bool]]:
    """Return a mask for each sequence marking the items covered by a previously seen, eligible window."""
    seen, masks = set(), []
    for items in sequences:
        mask = [False] * len(items)
        for start in range(len(items) - length + 1):
            window = items[start : start + length]
            if window in seen and is_eligible(window):
                mask[start : start + length] = [True] * length
            seen.add(window)
        masks.append(mask)
    return masks


def find_runs(flags: Sequence[bool]) -> list[dict[str, int]]:
    runs, start = [], 0
    for flag, group in groupby(flags):
        end = start + len(list(group))
        runs += [{"start": start, "end": end}] if flag else []
        start = end
    return runs


def deduplicate_substrings(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    return [
        (
            find_runs(mask),
            bytes(byte for byte, is_duplicate in zip(data, mask) if not is_duplicate),
        )
        for data, mask in zip(encoded, flag_repeated_windows(encoded, length))
    ]


def deduplicate_line_windows(
    texts: Sequence[str | None], window_size: int = 3
) -> list[tuple[str | None, list[dict]]]:
    doc_lines = [() if text is None else tuple(text.split("\n")) for text in texts]
    return [
        (
            (
                "\n".join(
                    line for line, is_duplicate in zip(lines, mask) if not is_duplicate
                )
                if lines
                else None
            ),
            find_runs(mask),
        )
        for lines, mask in zip(
            doc_lines,
            flag_repeated_windows(
                doc_lines, window_size, lambda window: split_words("".join(window))
            ),
        )
    ]


def simhash(text: str | None, size: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(fingerprints: Sequence[int], max_distance: int) -> list[int]:
    """Return the lowest index in each fingerprint's connected component, linking pairs within ``max_distance`` bits."""
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            (fingerprints[i] ^ fingerprints[j]) % 2**64
        ).bit_count() <= max_distance and labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def min_bin_count(lengths: Iterable[int], capacity: int) -> int:
    @cache
    def search(items: tuple[int, ...], remaining: tuple[int, ...]) -> int:
        if not items:
            return len(remaining)
        candidates = [
            (*remaining[:i], free - items[0], *remaining[i + 1 :])
            for i, free in enumerate((*remaining, capacity))
        ]
        return min(
            search(items[1:], tuple(sorted(candidate)))
            for candidate in candidates
            if min(candidate) >= 0
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


def best_fit_remaining_capacities(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return each bin's remaining capacity after running best-fit decreasing one item at a time."""
    remaining = []
    for length in sorted(lengths, reverse=True):
        best_capacity = min(
            (free for free in remaining if free >= length), default=capacity
        )
        if best_capacity < capacity:
            remaining.remove(best_capacity)
        remaining.append(best_capacity - length)
    return sorted(remaining)
