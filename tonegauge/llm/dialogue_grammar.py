"""A state machine for valid conversation role sequences, and the edits that produce them.

A valid conversation is empty, or an optional system turn followed by user/assistant turn pairs:
``(s?(ua)+)?`` in role initials. Edit codes are also initials: Delete, Insert, Keep and Rerole.
Ties between equal-cost repairs are broken lexicographically by edit codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Terminal state, reached after a conversation's last row.
END = len(STATES)

ROLE_NAMES = {"u": "user", "a": "assistant"}
# Placeholder for an unrecognized role initial, and for the role of a deleted row.
NO_ROLE = "-"

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)
# A third consecutive insertion would only return to the state reached by the first.
_MAX_INSERTS = 2


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a ``truncated`` row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and no cost may be negative"
            )

    @property
    def slack(self) -> int:
        """Upper bound on the difference in remaining repair cost between any two states.

        Two insertions reach a state that can replay the other's edits, except a kept system turn.
        """
        return _MAX_INSERTS * self.insert + self.delete


class RowEdits(NamedTuple):
    """One row's edit and its adjacent insertions, with the role resulting from each edit."""

    letters: str
    roles: str
    cost: int
    target: int


def best_row_transitions(
    costs: EditCosts, initial: str, fault: str | None, target: int | None
) -> list[list[RowEdits]]:
    """Return a row's minimum-cost edits from each state to each next state, or just ``target``."""
    transitions = []
    for state in STATES:
        candidates = list(_enumerate_row_edits(costs, state, initial, fault))
        if target == END:
            extended = (
                edits
                for candidate in candidates
                for edits in _with_inserts(costs, candidate)
            )
            candidates = [
                edits._replace(target=END)
                for edits in extended
                if edits.target in _ACCEPTING_STATES
            ]
        best: dict[int, RowEdits] = {}
        for edits in sorted(candidates, key=lambda edits: (edits.cost, edits.letters)):
            best.setdefault(edits.target, edits)
        transitions.append(
            sorted(edits for edits in best.values() if target in (None, edits.target))
        )
    return transitions


def build_transition_table(costs: EditCosts) -> dict[tuple, list[list[RowEdits]]]:
    """Precompute ``best_row_transitions`` for every role initial, fault and target state."""
    keys = product(("s", *ROLE_NAMES, NO_ROLE), (None, *FAULTS), (None, *STATES, END))
    return {key: best_row_transitions(costs, *key) for key in keys}


def _enumerate_row_edits(
    costs: EditCosts, state: int, initial: str, fault: str | None
) -> Iterator[RowEdits]:
    penalty = costs.truncated if fault == TRUNCATED else 0
    for prefix in _with_inserts(costs, RowEdits("", "", 0, state)):
        yield _append_edit(prefix, "D", NO_ROLE, costs.delete)
        if fault not in (BLANK, DUPLICATE):
            yield _append_edit(
                prefix, "R", _expected_role(prefix.target), costs.rerole + penalty
            )
            if (prefix.target, initial) in _TRANSITIONS:
                yield _append_edit(prefix, "K", initial, penalty)


def _with_inserts(costs: EditCosts, edits: RowEdits) -> Iterator[RowEdits]:
    for _ in range(_MAX_INSERTS + 1):
        yield edits
        edits = _append_edit(edits, "I", _expected_role(edits.target), costs.insert)


def _append_edit(edits: RowEdits, edit_code: str, role: str, cost: int) -> RowEdits:
    target = edits.target if role == NO_ROLE else _TRANSITIONS[edits.target, role]
    return RowEdits(
        edits.letters + edit_code, edits.roles + role, edits.cost + cost, target
    )


def _expected_role(state: int) -> str:
    return "a" if state == AFTER_USER else "u"
