"""Polynomial prefix hashes of a single text, computed locally within a task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np

# Three primes just below 2^31, each with an arbitrary base, for a combined 93-bit hash.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_103_515_245, 1_664_525_123, 1_812_433_253)

# Matching code points needed to realign texts after a mismatch. Shorter matches occur by chance.
ANCHOR = 16

_MODULUS_COLUMN = np.array(MODULI, np.uint64)[:, None]


class PowerTable:
    """Cached powers of the bases. Each task keeps one table that grows to fit its longest text."""

    def __init__(self) -> None:
        self._table = np.ones((len(MODULI), 1), np.uint64)

    def up_to(self, exponent: int) -> np.ndarray:
        """Return one row per modulus, with at least the powers from 0 to ``exponent``."""
        while (num_powers := self._table.shape[1]) <= exponent:
            multipliers = np.array(
                [[pow(base, num_powers, m)] for base, m in zip(BASES, MODULI)],
                np.uint64,
            )
            self._table = np.hstack(
                [self._table, self._table * multipliers % _MODULUS_COLUMN]
            )
        return self._table


class PrefixHashes:
    """A text's modular prefix sums of ``(code point + 1) * base ** position``.

    After one pass over the text, the hash of any span is the difference of two entries.
    """

    def __init__(self, text: str, powers: PowerTable) -> None:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)
        self.length = len(code_points)
        self._powers = powers
        table = powers.up_to(self.length)
        terms = code_points * table[:, : self.length]
        # Defer modular reduction until a span is queried, unless the prefix sums could overflow.
        if code_points.sum() >= 2**33:
            terms %= _MODULUS_COLUMN
        sums = np.zeros((len(MODULI), self.length + 1), np.uint64)
        np.add.accumulate(terms, axis=1, out=sums[:, 1:])
        self._lanes = list(zip(MODULI, map(memoryview, sums), map(memoryview, table)))

    def fingerprint(self) -> str:
        """Return the length and hashes of the full text as 32 hexadecimal digits."""
        hashes = (sums[self.length] % modulus for modulus, sums, _ in self._lanes)
        return "".join(f"{value:08x}" for value in (self.length, *hashes))

    def same_span(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        """Return whether two spans match by hash. Out-of-bounds spans never match."""
        max_length = min(self.length - start, other.length - other_start)
        if min(start, other_start, length) < 0 or length > max_length:
            return False
        for (modulus, sums, powers), (_, other_sums, other_powers) in zip(
            self._lanes, other._lanes
        ):
            span_hash = (sums[start + length] - sums[start]) * other_powers[other_start]
            other_hash = (
                other_sums[other_start + length] - other_sums[other_start]
            ) * powers[start]
            if (span_hash - other_hash) % modulus:
                return False
        return True

    def common_extension(
        self, start: int, other: PrefixHashes, other_start: int
    ) -> int:
        """Return the number of matching code points from two positions, using binary search."""
        max_length = min(self.length - start, other.length - other_start)
        return _longest_match_length(
            max_length, lambda n: self.same_span(start, other, other_start, n)
        )

    def common_suffix(self, other: PrefixHashes) -> int:
        """Return the length of the longest common suffix, in code points."""
        max_length = min(self.length, other.length)
        return _longest_match_length(
            max_length,
            lambda n: self.same_span(self.length - n, other, other.length - n, n),
        )

    def likeness(self, other: PrefixHashes) -> float:
        """Return the fraction of the longer text that matches in order; 1 only for equal texts.

        This counts the common prefix, the common suffix and the matches between them.
        """
        min_length, max_length = sorted((self.length, other.length))
        prefix_length = self.common_extension(0, other, 0)
        suffix_length = self.common_suffix(other)
        matched_length = min(prefix_length + suffix_length, min_length)
        if min_length - matched_length >= ANCHOR:
            matched_length += sum(
                self._inner_matches(other, prefix_length, suffix_length)
            )
        return matched_length / max_length if max_length else 1.0

    def _inner_matches(
        self, other: PrefixHashes, prefix_length: int, suffix_length: int
    ) -> Iterator[int]:
        """Yield match lengths, realigning at the anchor that skips the fewest total code points.

        Each search scans no further than it then advances, so all searches add up to one pass.
        """
        reference_pos = max(self.length, other.length)
        anchors, other_anchors = (
            text._anchors(prefix_length, text.length - suffix_length, reference_pos)
            for text in (self, other)
        )
        nearest = other_anchors.take(
            other_anchors.searchsorted(anchors >> 32 << 32), mode="clip"
        )
        shared = anchors[anchors >> 32 == nearest >> 32]
        by_position = memoryview(np.sort(shared << 32 | shared >> 32))
        by_hash = memoryview(other_anchors)
        pos = other_pos = prefix_length
        while True:
            best_match = None
            for entry in by_position[bisect_left(by_position, pos << 32) :]:
                start, anchor_hash = divmod(entry, 1 << 32)
                if best_match and start + other_pos >= sum(best_match):
                    break
                for candidate in by_hash[
                    bisect_left(by_hash, anchor_hash << 32 | other_pos) :
                ]:
                    other_hash, other_start = divmod(candidate, 1 << 32)
                    if other_hash != anchor_hash or (
                        best_match and start + other_start >= sum(best_match)
                    ):
                        break
                    if self.same_span(start, other, other_start, ANCHOR):
                        best_match = start, other_start
            if best_match is None:
                return
            pos, other_pos = best_match
            max_length = (
                min(self.length - pos, other.length - other_pos) - suffix_length
            )
            length = min(self.common_extension(pos, other, other_pos), max_length)
            yield length
            pos, other_pos = pos + length, other_pos + length

    def _anchors(self, start: int, end: int, reference_pos: int) -> np.ndarray:
        """Return sorted ``hash << 32 | position`` values for all ``ANCHOR``-length spans in range.

        Hashes use the first modulus and are normalised as if each span began at ``reference_pos``.
        """
        modulus, sums, _ = self._lanes[0]
        sums = np.asarray(sums)[start : end + 1]
        span_sums = (sums[ANCHOR:] - sums[:-ANCHOR]) % modulus
        hashes = (
            span_sums
            * self._powers.up_to(reference_pos)[0, reference_pos - start :: -1][
                : len(span_sums)
            ]
            % modulus
        )
        return np.sort(
            hashes << 32 | np.arange(start, start + len(span_sums), dtype=np.uint64)
        )


def _longest_match_length(max_length: int, is_match: Callable[[int], bool]) -> int:
    """Return the greatest length up to ``max_length`` that satisfies ``is_match``.

    Length 3 is checked first because unrelated texts usually diverge within three code points.
    """
    if not is_match(3):
        max_length = min(max_length, 2)
    return bisect_left(
        range(1, max_length + 1), True, key=lambda length: not is_match(length)
    )
