"""Viterbi search passes for conversation repair, run on sorted Arrow batches inside a task.

A conversation is decoded in blocks of rows. If it has several, each block is first summarised by
its minimum-cost path between each pair of states. The same search then runs over these summaries,
one step per block, to determine each block's entry and exit states.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

from tonegauge.llm.dialogue_grammar import END, NO_ROLE, START, STATES, RowEdits
from tonegauge.llm.survivors import SurvivorPaths

# A path through a block. Paths with the same entry state are ordered by their edit codes.
BLOCK_PATH_FIELDS = "entry long, exit long, cost long, steps long, turns long"
# A block's entry and exit states, and the indices of its first edit and first repaired turn.
BOUNDARY_FIELDS = "entry long, exit long, step long, position long"
EDIT_FIELDS = "letters string, roles string, step long, position long"

TransitionTable = Mapping[tuple, list[list[RowEdits]]]


class _BlockPath(NamedTuple):
    target: int
    cost: int
    steps: int
    turns: int


def find_block_paths(moves: TransitionTable, slack: int, block: pa.Table) -> pa.Table:
    """Find a block's minimum-cost paths from every state, pruning those that cannot be optimal."""
    block = block.sort_by("place")
    transition_keys = list(
        zip(*(block[name].to_pylist() for name in ("initial", "fault", "exit")))
    )
    paths = []
    for entry in STATES:
        survivors = SurvivorPaths(entry, slack)
        prefix = [
            edits for key in transition_keys for edits in survivors.advance(moves[key])
        ]
        for state, suffix in survivors.suffixes():
            _, roles, costs, _ = zip(*prefix, *suffix)
            num_edits = sum(map(len, roles))
            num_deleted = "".join(roles).count(NO_ROLE)
            paths.append((entry, state, sum(costs), num_edits, num_edits - num_deleted))
    block_key = block.select(["conversation", "block"]).take([0])
    path_array = pa.StructArray.from_arrays(
        list(zip(*paths)), _field_names(BLOCK_PATH_FIELDS)
    )
    return block_key.append_column(
        "crossings", pa.ListArray.from_arrays([0, len(path_array)], path_array)
    )


def chain_blocks(
    slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each block's boundary from block paths sorted by conversation and block."""

    def resolve_boundaries(blocks: Iterable[tuple[list[dict]]]) -> Iterator[tuple]:
        state = END
        for (paths,) in blocks:
            if state == END:
                survivors = SurvivorPaths(START, slack)
                state = START
                step = 0
                position = 0
            by_entry = groupby(paths, itemgetter("entry"))
            get_fields = itemgetter("exit", "cost", "steps", "turns")
            transitions = [
                [_BlockPath(*get_fields(path)) for path in group]
                for _, group in by_entry
            ]
            for best_path in survivors.advance(transitions):
                yield state, best_path.target, step, position
                state = best_path.target
                step = step + best_path.steps
                position = position + best_path.turns

    return _attach_search_results(
        batches, ["crossings"], resolve_boundaries, BOUNDARY_FIELDS
    )


def edit_rows(
    moves: TransitionTable, slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode each row's edits. A block's first row must have ``border`` and its last ``exit``."""

    def decode_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for boundary, *transition_key in rows:
            if boundary:
                survivors = SurvivorPaths(boundary["entry"], slack)
                step = boundary["step"]
                position = boundary["position"]
            for edit_codes, roles, _, _ in survivors.advance(
                moves[tuple(transition_key)]
            ):
                yield edit_codes, roles, step, position
                step = step + len(roles)
                position = position + len(roles) - roles.count(NO_ROLE)

    return _attach_search_results(
        batches, ["border", "initial", "fault", "exit"], decode_rows, EDIT_FIELDS
    )


def _attach_search_results(
    batches: Iterable[pa.RecordBatch],
    input_cols: list[str],
    search_fn: Callable,
    fields_ddl: str,
) -> Iterator[pa.RecordBatch]:
    """Pair each ``row`` value with its result. Batches are buffered only until results are final."""
    pending: deque[pa.Array] = deque()

    def iter_rows() -> Iterator[tuple]:
        for batch in filter(len, batches):
            pending.append(batch["row"])
            yield from zip(*(batch[name].to_pylist() for name in input_cols))

    results = search_fn(iter_rows())
    for first_result in results:
        passthrough = pending.popleft()
        columns = zip(first_result, *islice(results, len(passthrough) - 1))
        yield pa.record_batch(
            [passthrough, *map(pa.array, columns)], ["row", *_field_names(fields_ddl)]
        )


def _field_names(fields_ddl: str) -> list[str]:
    return [field.split()[0] for field in fields_ddl.split(",")]
