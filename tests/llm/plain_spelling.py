"""Brute-force reference implementation of spelling variants: try every edit of every word."""

from __future__ import annotations

import re


def alphabetic_words(text: str | None) -> list[str]:
    tokens = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens]


def find_edit_neighbors(words: set[str]) -> dict[str, set[str]]:
    alphabet = ["", *set("".join(words))]
    neighbors = {}
    for word in words:
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        candidates = {
            prefix + char + suffix for prefix, suffix in splits for char in alphabet
        }
        neighbors[word] = (candidates & words) - {word}
    return neighbors


def find_variants(counts: dict[str, int]) -> list[tuple]:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word, sorted by word."""
    neighbors = find_edit_neighbors(set(counts))
    forms = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = (
            best if best is not None and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    return [
        (
            word,
            forms[word],
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word in sorted(counts)
    ]
