"""Executor-side helpers for passage removal: hashing text units and removing spans.

Positions are word offsets within a document. Only ``remove_word_spans`` converts them to code
point offsets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tonegauge.llm.batches import (
    splitmix64_finalize,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    window_hashes,
)


class Units(NamedTuple):
    """Word spans ``[start, end)`` within the rows of a batch.

    Units with the same ``digest`` are candidate duplicates. They are equal if ``detail`` also
    matches.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray
    detail: np.ndarray


def find_lines_and_stretches(
    texts: pa.Array, min_line_words: int, passage_words: int | None
) -> list[Units]:
    """Return lines with at least ``min_line_words`` words, and stretches that cover all passages.

    A passage's anchor is its minimizer: the smallest hash among its n-grams, where n is half the
    passage length. Identical passages therefore have the same anchor regardless of position.
    Consecutive passages that share an anchor form a stretch, whose ``digest`` is derived from the
    anchor and whose ``detail`` combines the hashes of all its passages.
    """
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    hashes = words.hashes()
    line_offsets = words.offsets
    offsets = line_offsets[lengths_to_offsets(lines.value_lengths().to_numpy())]

    eligible_lines = np.flatnonzero(np.diff(line_offsets) >= min_line_words)
    starts = line_offsets[eligible_lines]
    ends = line_offsets[eligible_lines + 1]
    digests = [
        xxhash.xxh3_64_intdigest(hashes[start:end]) for start, end in zip(starts, ends)
    ]
    line_units = _build_units(offsets, starts, ends, np.array(digests, np.uint64))
    if passage_words is None:
        return [line_units]

    ngram_size = (passage_words + 1) // 2
    ngram_hashes = window_hashes(hashes, ngram_size)
    passage_counts = np.maximum(np.diff(offsets) - passage_words + 1, 0)
    passage_starts = concat_ranges(offsets[:-1], passage_counts)
    anchors = _sliding_minimum(ngram_hashes, passage_words - ngram_size + 1)[
        passage_starts
    ]
    prefix_hashes = ngram_hashes[passage_starts]
    is_boundary = np.ones(len(passage_starts) + 1, bool)
    # In periodic text, an equal n-gram replaces the anchor as it slides out; start a new stretch.
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (prefix_hashes == anchors)[:-1]
    is_boundary[lengths_to_offsets(passage_counts)] = True
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    stretches = _build_units(
        offsets,
        passage_starts[first],
        passage_starts[last] + passage_words,
        splitmix64_finalize(anchors[first]),
    )
    passage_hashes = splitmix64_finalize(
        splitmix64_finalize(prefix_hashes)
        + ngram_hashes[passage_starts + passage_words - ngram_size]
    )
    return [
        line_units,
        stretches._replace(detail=np.add.reduceat(passage_hashes, first)),
    ]


def find_candidate_passages(
    texts: pa.Array, candidate_spans: pa.Array, passage_words: int
) -> Units:
    """Return the passages that start within one of their row's ``candidate_spans``."""
    words = split_words(texts)
    span_starts, span_ends = (
        field.to_numpy() for field in candidate_spans.flatten().flatten()
    )
    row_offsets = np.repeat(
        words.offsets[:-1], candidate_spans.value_lengths().to_numpy()
    )
    starts = concat_ranges(row_offsets + span_starts, span_ends - span_starts)
    digests = window_hashes(words.hashes(), passage_words)[starts]
    return _build_units(words.offsets, starts, starts + passage_words, digests)


def compare_in_batch(units: Units) -> dict[str, np.ndarray]:
    """Flag duplicate units within a single batch, whose rows must be sorted by rank.

    Returns three masks: ``later`` marks duplicates of an earlier unit, ``mixed`` marks units whose
    digest is shared by unequal units, and ``leads`` marks the first unit with each digest.
    """
    position = units.row << 32 | units.start

    def group_and_flag_first(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unique_keys, group_ids = np.unique(keys, return_inverse=True)
        min_positions = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_positions, group_ids, position)
        return group_ids, position == min_positions[group_ids]

    group_ids, is_first_in_group = group_and_flag_first(units.digest)
    is_first_occurrence = (
        group_and_flag_first(units.digest + units.detail)[1]
        if units.detail.any()
        else is_first_in_group
    )
    is_mixed = (
        np.bincount(
            group_ids[is_first_occurrence & ~is_first_in_group],
            minlength=len(group_ids),
        )[group_ids]
        > 0
    )
    return {
        "later": ~is_first_occurrence,
        "mixed": is_mixed,
        "leads": is_first_in_group,
    }


def remove_word_spans(text: str, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove spans of words from ``text``.

    Returns the remaining text, the merged spans as code point offsets, and the number of words
    removed.

    Whitespace is kept on only one side of a removed span, preferring a side with a line break. If
    the span is at the start or end of the text, the whitespace on both sides is dropped.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    in_word = (code_points != 32) & ((code_points < 9) | (code_points > 13))
    word_starts, word_ends = _run_boundaries(in_word)
    is_removed = _coverage_counts(starts, ends, len(word_starts)) > 0
    pieces, spans, cursor = [], [], 0
    for start_idx, end_idx in zip(
        *(bounds.tolist() for bounds in _run_boundaries(is_removed))
    ):
        start = int(word_starts[start_idx])
        end = int(word_ends[end_idx - 1])
        spans.append({"start": start, "end": end})
        left = word_ends[start_idx - 1] if start_idx else 0
        right = word_starts[end_idx] if end_idx < len(word_starts) else len(text)
        pieces.append(text[cursor:left])
        if start_idx and end_idx < len(word_starts):
            pieces.append(
                text[left:start] if "\n" in text[left:start] else text[end:right]
            )
        cursor = right
    return {
        "text": "".join(pieces) + text[cursor:],
        "spans": spans,
        "words": int(is_removed.sum()),
    }


def _build_units(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, digests: np.ndarray
) -> Units:
    row = np.searchsorted(offsets, starts, "right") - 1
    return Units(
        row, starts - offsets[row], ends - offsets[row], digests, np.zeros_like(digests)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _coverage_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1])


def _run_boundaries(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
