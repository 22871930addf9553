"""Task-local shingling, b-bit MinHash signatures and exact Jaccard comparison."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import xxhash

from tonegauge.llm.batches import (
    TokenizedBatch,
    splitmix64_finalize,
    lengths_to_offsets,
    concat_ranges,
)

# A signature keeps 8 bits per MinHash value, so a chunk of 8 symbols fits one 64-bit integer.
SYMBOL_BITS = 8
CHUNK_SYMBOLS = 8


class ShingleSets(NamedTuple):
    """Sorted sets in a flat array. Set ``i`` is ``members[offsets[i]:offsets[i + 1]]``."""

    members: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of members in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(part)
            for part in np.split(self.members, self.offsets[1:-1])
        ]


def hashed_shingles(batch: TokenizedBatch, width: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are consistent across tasks."""
    columns, offsets = _shingle_columns(batch.hashes(), batch.offsets, width)
    shingles = next(columns)
    for column in columns:
        shingles = splitmix64_finalize(shingles) + column
    return _build_distinct_sets(shingles, offsets)


def exact_shingles(batch: TokenizedBatch, width: int) -> ShingleSets:
    """Return each text's shingles as dense integer ids that are collision-free within the batch."""
    columns, offsets = _shingle_columns(
        batch.codes.astype(np.int64) + 1, batch.offsets, width
    )
    shingles = next(columns)
    for column in columns:
        shingles = np.unique(shingles << 32 | column, return_inverse=True)[1]
    return _build_distinct_sets(shingles, offsets)


def compute_signatures(sets: ShingleSets, n_chunks: int) -> np.ndarray:
    """Compute MinHash signatures of hashed sets, shaped ``(n_sets, n_chunks, CHUNK_SYMBOLS)``."""
    seeds = splitmix64_finalize(
        np.arange(1, n_chunks * CHUNK_SYMBOLS + 1, dtype=np.uint64)
    )
    min_hashes = np.zeros((len(seeds), len(sets.offsets) - 1), np.uint64)
    non_empty = np.flatnonzero(sets.sizes())
    if len(non_empty):
        members = (splitmix64_finalize(sets.members) >> 32).astype(np.uint32)
        starts = sets.offsets[non_empty]
        permuted = np.empty_like(members)
        for row, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.multiply(members, multiplier, out=permuted)
            min_hashes[row, non_empty] = np.minimum.reduceat(permuted, starts)
    symbols = splitmix64_finalize(min_hashes.T + seeds) >> (64 - SYMBOL_BITS)
    return np.ascontiguousarray(symbols, np.uint8).reshape(-1, n_chunks, CHUNK_SYMBOLS)


def merge_similar(
    labels: np.ndarray,
    sets: ShingleSets,
    signatures: np.ndarray,
    max_distance: int,
    threshold: Fraction,
) -> np.ndarray:
    """Merge candidates whose exact Jaccard similarity meets the threshold under their lowest label.

    Two sets are candidates if any chunk of their signatures has a symbol-level Hamming distance of
    at most ``max_distance``. Sets that already share a label are skipped, so a group of near
    duplicates costs about one comparison per member.
    """
    labels, sizes = labels.copy(), sets.sizes()
    member_mask = np.zeros(sets.members.max(initial=0) + 1, np.int32)
    for row in np.flatnonzero(sizes):
        later_rows = slice(row + 1, None)
        candidates = (
            row
            + 1
            + np.flatnonzero(
                (labels[later_rows] != labels[row]) & (sizes[later_rows] > 0)
            )
        )
        distances = np.bitwise_count(
            (signatures[candidates] != signatures[row]).view(np.uint64)
        )
        candidates = candidates[(distances <= max_distance).any(axis=(1, 2))]
        if not len(candidates):
            continue
        row_members = sets.members[sets.offsets[row] : sets.offsets[row + 1]]
        member_mask[row_members] = 1
        hits = member_mask[
            sets.members[concat_ranges(sets.offsets[candidates], sizes[candidates])]
        ]
        member_mask[row_members] = 0
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _shingle_columns(words: np.ndarray, offsets: np.ndarray, width: int):
    """Return an array per word position, plus offsets. A short text is one zero-padded shingle."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    starts = concat_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    columns = (
        np.where(
            starts + position < ends, words.take(starts + position, mode="clip"), 0
        )
        for position in range(width)
    )
    return columns, lengths_to_offsets(counts)


def _build_distinct_sets(values: np.ndarray, offsets: np.ndarray) -> ShingleSets:
    for part in np.split(values, offsets[1:-1]):
        part.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return ShingleSets(
        values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
    )
