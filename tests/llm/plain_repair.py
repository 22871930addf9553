"""Naive reference implementation of conversation repair: uniform-cost search over edit scripts."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import pairwise

from tonegauge.llm.dialogue_grammar import EditCosts


def label_faults(turns: list[tuple]) -> list[tuple]:
    """Sort the ``(turn, role, text)`` rows and append each row's fault label, or ``None``."""
    rows = [(turn, role or "", text or "") for turn, role, text in turns]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    labeled_rows = []
    for turn, role, text in rows:
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        checks = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in [row[1:3] for row in labeled_rows],
            "truncated": not non_whitespace.endswith(tuple(".!?")),
        }
        labeled_rows.append((turn, role, text, next(filter(checks.get, checks), None)))
    return labeled_rows


def repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and ``(role, text)`` rows of the minimum-cost repair."""
    rows = label_faults(turns)
    heap = [(0, "", ())]
    visited = set()
    while True:
        cost, script, result = heapq.heappop(heap)
        n_consumed = len(script.replace("I", ""))
        role_codes = "".join(role[:1] or "?" for role, _ in result)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (n_consumed, role_codes) in visited
        ):
            continue
        if n_consumed == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, script, result
        visited.add((n_consumed, role_codes))

        edits = [
            ("I", costs.insert, [(new_role, "")]) for new_role in ("user", "assistant")
        ]
        for _, role, text, fault in rows[n_consumed : n_consumed + 1]:
            edits.append(("D", costs.delete, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits.append(("K", penalty, [(role, text)]))
                edits += [
                    ("R", costs.rerole + penalty, [(r, text)])
                    for r in ("user", "assistant")
                ]
        for op, edit_cost, added_turns in edits:
            heapq.heappush(
                heap, (cost + edit_cost, script + op, (*result, *added_turns))
            )


def report(turns: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return gap, fault and invalid transition counts, cost, edit script and repaired digest."""
    rows, (cost, script, result) = label_faults(turns), repair(turns, costs)
    turn_numbers = {row[0] for row in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    faults = [
        [row[3] for row in rows].count(name)
        for name in ("blank", "duplicate", "truncated")
    ]
    n_invalid = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    transcript = "\n".join(f"{role}:{text}" for role, text in result)
    return (
        n_gaps,
        *faults,
        n_invalid,
        cost,
        script,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
