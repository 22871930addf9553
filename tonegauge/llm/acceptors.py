"""Task-local minimal acceptors for word lists, and their composition with a one-edit transducer.

Operations are vectorized over whole levels of states. A word is an array of code points, identified
by its index in its list. The acceptor numbers its paths in the same order (Lucchesi and
Kowaltowski, 1993), so a path through a composition identifies both words without rebuilding them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from tonegauge.llm.batches import lengths_to_offsets, concat_ranges

_LABEL_BITS = 21

# The transducer copies characters before and after its single edit, and accepts only after it.
# Every other state represents a character that was just inserted or deleted, and must copy a
# different character next. An edit within a run of identical characters therefore counts only at
# the end of the run, so each word pair has at most one path.
_BEFORE_EDIT, _AFTER_EDIT = -2, -1


class Acceptor(NamedTuple):
    """A deterministic acyclic automaton whose final states are exactly those with no outgoing arcs.

    State ``s`` has ``remaining[s]`` characters left to read. Its arcs span
    ``first_arc[s]:first_arc[s + 1]``, sorted by ``label``. Following an arc advances the word index
    by ``skipped``. ``initial`` holds the start state of each word list.
    """

    first_arc: np.ndarray
    label: np.ndarray
    target: np.ndarray
    skipped: np.ndarray
    remaining: np.ndarray
    initial: np.ndarray


class _Arcs(NamedTuple):
    """Arcs of a composition, each with a source state, word index increments and a target state."""

    source: np.ndarray
    left_skipped: np.ndarray
    right_skipped: np.ndarray
    left: np.ndarray
    mode: np.ndarray
    right: np.ndarray


def build_minimal_acceptor(
    code_points: np.ndarray, offsets: np.ndarray, list_ids: np.ndarray
) -> Acceptor:
    """Build the minimal acceptor for the words ``code_points[offsets[i]:offsets[i + 1]]``.

    ``list_ids`` holds each word's list ID, ascending from 0. Words within a list must be distinct,
    of equal length and sorted in ascending order. A trie is built for each list, then states with
    identical arcs are merged bottom-up (Revuz, 1992), both within and across lists.
    """
    lengths = np.diff(offsets)
    num_roots = int(list_ids[-1]) + 1
    word_ids = np.arange(len(list_ids))
    node = list_ids
    num_nodes = num_roots
    levels = []
    for depth in range(lengths.max()):
        is_active = lengths[word_ids] > depth
        word_ids = word_ids[is_active]
        node = node[is_active]
        label = code_points[offsets[word_ids] + depth]
        is_new = _run_start_mask(node) | _run_start_mask(label)
        levels.append((node[is_new], label[is_new], lengths[word_ids[is_new]] - depth))
        node = num_nodes + np.cumsum(is_new) - 1
        num_nodes = node[-1] + 1
    parent, label, height = map(np.concatenate, zip(*levels))
    # Trie arc i leads to node num_roots + i.
    by_height = np.argsort(height, kind="stable")

    # All leaves merge into state 0, the only final state.
    node_to_state = np.zeros(num_nodes, np.int64)
    word_count = np.ones(num_nodes + 1, np.int64)
    num_states, merged = 1, []
    for arcs in np.split(by_height, lengths_to_offsets(np.bincount(height))[2:-1]):
        targets = node_to_state[num_roots + arcs]
        starts = np.flatnonzero(_run_start_mask(parent[arcs]))
        degrees = np.diff(starts, append=len(arcs))
        representatives, classes = _group_equal_runs(
            targets << _LABEL_BITS | label[arcs], starts, degrees
        )
        node_to_state[parent[arcs[starts]]] = num_states + classes
        kept_idx = concat_ranges(starts[representatives], degrees[representatives])
        degrees = degrees[representatives]
        word_offsets = lengths_to_offsets(word_count[targets[kept_idx]])
        state_offsets = word_offsets[lengths_to_offsets(degrees)]
        word_count[num_states : num_states + len(representatives)] = np.diff(
            state_offsets
        )
        skipped = word_offsets[:-1] - np.repeat(state_offsets[:-1], degrees)
        remaining = height[arcs[starts[representatives]]]
        merged.append(
            (degrees, remaining, label[arcs[kept_idx]], targets[kept_idx], skipped)
        )
        num_states += len(representatives)
    degrees, remaining, *arc_columns = map(np.concatenate, zip(*merged))
    first_arc = lengths_to_offsets(np.append(0, degrees))
    return Acceptor(
        first_arc, *arc_columns, np.append(0, remaining), node_to_state[:num_roots]
    )


def find_one_edit_pairs(
    acceptor: Acceptor, left_list_ids: np.ndarray, right_list_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the word pairs accepted by acceptor ∘ one edit ∘ acceptor for the given list pairs.

    Returns three arrays: the list pair index, the left word index and the right word index. An edit
    substitutes a character, or inserts or deletes one before a different character. Append an end
    marker to every word to include edits at the end of a word.

    The reachable part of the composition is built level by level, so shared states are expanded
    only once. It is then trimmed to states that can reach a final state, and its paths are
    enumerated.
    """
    lookup = _ArcLookup(acceptor)
    left = acceptor.initial[left_list_ids]
    right = acceptor.initial[right_list_ids]
    mode = np.full(len(left), _BEFORE_EDIT)
    levels = []
    while len(left):
        is_final = (left == 0) & (right == 0) & (mode == _AFTER_EDIT)
        arcs = _compose_arcs(lookup, left, mode, right)
        _, pair_id = np.unique(
            arcs.left * len(acceptor.remaining) + arcs.right, return_inverse=True
        )
        key = (pair_id << _LABEL_BITS) + arcs.mode - _BEFORE_EDIT
        _, representatives, target = np.unique(
            key, return_index=True, return_inverse=True
        )
        levels.append(
            (is_final, arcs.source, target, arcs.left_skipped, arcs.right_skipped)
        )
        left = arcs.left[representatives]
        mode = arcs.mode[representatives]
        right = arcs.right[representatives]

    trimmed, reaches_final = [], np.zeros(0, bool)
    for is_final, source, *arc_columns in reversed(levels):
        live_arcs = np.flatnonzero(reaches_final[arc_columns[0]])
        live_arcs = live_arcs[np.argsort(source[live_arcs], kind="stable")]
        degrees = np.bincount(source[live_arcs], minlength=len(is_final))
        trimmed.append(
            (is_final, degrees, *(column[live_arcs] for column in arc_columns))
        )
        reaches_final = is_final | (degrees > 0)

    state = np.arange(len(left_list_ids))
    paths = np.array([state, 0 * state, 0 * state])
    matches = [np.empty((3, 0), np.int64)]
    for is_final, degrees, target, left_skipped, right_skipped in reversed(trimmed):
        matches.append(paths[:, is_final[state]])
        out_arcs = concat_ranges(lengths_to_offsets(degrees)[state], degrees[state])
        paths = np.repeat(paths, degrees[state], axis=1)
        state = target[out_arcs]
        paths[1:] += left_skipped[out_arcs], right_skipped[out_arcs]
    return tuple(np.concatenate(matches, axis=1))


class _ArcLookup:
    def __init__(self, acceptor: Acceptor) -> None:
        self.acceptor = acceptor
        self._degrees = np.diff(acceptor.first_arc)
        sources = np.repeat(np.arange(len(self._degrees)), self._degrees)
        self._keys = sources << _LABEL_BITS | acceptor.label

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs as two arrays: source positions in ``states`` and arc IDs."""
        degrees = self._degrees[states]
        arcs = concat_ranges(self.acceptor.first_arc[states], degrees)
        return np.repeat(np.arange(len(states)), degrees), arcs

    def labelled(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each state's outgoing arc with the given label, or -1 if there is none."""
        search_keys = states << _LABEL_BITS | labels
        arcs = np.searchsorted(self._keys, search_keys)
        return np.where(self._keys.take(arcs, mode="clip") == search_keys, arcs, -1)


def _compose_arcs(
    lookup: _ArcLookup, left: np.ndarray, mode: np.ndarray, right: np.ndarray
) -> _Arcs:
    """Build the copy, substitution, deletion and insertion arcs from the given composition states.

    Only the edit type that leaves both sides with the same number of remaining characters is tried.
    """
    _, label, target, skipped, remaining, _ = lookup.acceptor
    can_delete, can_substitute, can_insert = (
        (mode == _BEFORE_EDIT) & (remaining[left] - remaining[right] == length_diff)
        for length_diff in (1, 0, -1)
    )

    def advance_both(
        source: np.ndarray,
        left_arcs: np.ndarray,
        right_arcs: np.ndarray,
        next_mode: ArrayLike,
    ):
        next_mode = np.broadcast_to(next_mode, len(source))
        return _Arcs(
            source,
            skipped[left_arcs],
            skipped[right_arcs],
            target[left_arcs],
            next_mode,
            target[right_arcs],
        )

    source, left_arcs = lookup.leaving(left)
    matching_arcs = lookup.labelled(right[source], label[left_arcs])
    can_copy = (matching_arcs >= 0) & (mode[source] != label[left_arcs])
    mode_after_copy = np.minimum(mode[source[can_copy]], _AFTER_EDIT)
    copies = advance_both(
        source[can_copy], left_arcs[can_copy], matching_arcs[can_copy], mode_after_copy
    )

    edit_source = source[can_delete[source]]
    deleted_arcs = left_arcs[can_delete[source]]
    deletions = _Arcs(
        edit_source,
        skipped[deleted_arcs],
        np.zeros_like(edit_source),
        target[deleted_arcs],
        label[deleted_arcs],
        right[edit_source],
    )

    edit_source = source[can_substitute[source]]
    old_arcs = left_arcs[can_substitute[source]]
    old_idx, new_arcs = lookup.leaving(right[edit_source])
    differs = label[old_arcs[old_idx]] != label[new_arcs]
    old_idx = old_idx[differs]
    new_arcs = new_arcs[differs]
    substitutions = advance_both(
        edit_source[old_idx], old_arcs[old_idx], new_arcs, _AFTER_EDIT
    )

    state_idx, new_arcs = lookup.leaving(right[can_insert])
    edit_source = np.flatnonzero(can_insert)[state_idx]
    insertions = _Arcs(
        edit_source,
        np.zeros_like(edit_source),
        skipped[new_arcs],
        left[edit_source],
        label[new_arcs],
        target[new_arcs],
    )
    return _Arcs(
        *map(np.concatenate, zip(copies, substitutions, deletions, insertions))
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _group_equal_runs(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical runs into classes. Return a representative per class and each run's class."""
    _, values = np.unique(values, return_inverse=True)
    classes = np.zeros(len(starts), np.int64)
    runs = np.arange(len(starts))
    next_class_id = 1
    for position in range(lengths.max()):
        runs = runs[lengths[runs] > position]
        prefix_keys = classes[runs] * len(values) + values[starts[runs] + position]
        unique_keys, refined_classes = np.unique(prefix_keys, return_inverse=True)
        classes[runs], next_class_id = (
            next_class_id + refined_classes,
            next_class_id + len(unique_keys),
        )
    return np.unique(classes, return_index=True, return_inverse=True)[1:]
