"""Online Viterbi decoding that emits each transition as soon as later input cannot change it.

The lowest-cost path into each state, its *survivor*, is a leaf in a tree of backpointers. Nodes are
reference counted, so a branch is freed when its last survivor is dropped. Once the root has a
single child, all survivors share that ancestor: its transition is finalized and it becomes the
root. Memory therefore scales with the unresolved suffix rather than the input length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from typing import Protocol


class Transition(Protocol):
    """A weighted transition into the ``target`` state. Implementations may add other fields."""

    target: int
    cost: int


class _Node:
    __slots__ = ("move", "parent", "references")

    def __init__(self, transition: Transition | None, parent: _Node | None) -> None:
        # A new node starts with one reference as a survivor. Each child adds another.
        self.move = transition
        self.parent = parent
        self.references = 1
        if parent:
            parent.references += 1

    def release(self) -> None:
        node = self
        node.references -= 1
        while not node.references:
            node.parent, node = None, node.parent
            node.references -= 1


class SurvivorPaths:
    """Tracks the lowest-cost paths from ``state`` through the steps processed so far.

    Cost ties go to the path whose first differing transition is listed earlier. Survivors are kept
    in that order, so tie-breaking accounts for the full unresolved suffixes, regardless of length,
    without traversing them.

    ``beam_threshold`` is an upper bound on the difference in remaining cost between any two states,
    for any input. A survivor that trails the best by more can neither win nor tie, and is pruned.
    Without pruning, a state reachable only from the start would retain its branch indefinitely.
    """

    def __init__(self, state: int, beam_threshold: int) -> None:
        self._slack = beam_threshold
        self._root = _Node(None, None)
        self._alive = [(state, 0, self._root)]
        self._levels: deque[list[_Node]] = deque()

    @property
    def unresolved_steps(self) -> int:
        """The number of steps whose transitions are not yet finalized."""
        return len(self._levels)

    def advance(self, transitions: Sequence[Sequence[Transition]]) -> list[Transition]:
        """Advance one step and return the newly finalized transitions.

        ``transitions[state]`` lists the transitions available from each state. If they all share
        one target, a single survivor remains and all pending steps are finalized.
        """
        best: dict[int, tuple[int, Transition, _Node]] = {}
        for state, cost, node in self._alive:
            for transition in transitions[state]:
                if (
                    transition.target not in best
                    or cost + transition.cost < best[transition.target][0]
                ):
                    # Reinsert the key to keep the dictionary in tie-breaking order.
                    best.pop(transition.target, None)
                    best[transition.target] = cost + transition.cost, transition, node

        max_cost = min(cost for cost, _, _ in best.values()) + self._slack
        parents, self._alive = self._alive, [
            (target, cost, _Node(transition, parent))
            for target, (cost, transition, parent) in best.items()
            if cost <= max_cost
        ]
        self._levels.append([node for _, _, node in self._alive])
        for _, _, node in parents:
            node.release()

        finalized = []
        while self._levels and self._root.references == 1:
            self._root = next(
                node for node in self._levels.popleft() if node.references
            )
            self._root.parent = None
            finalized.append(self._root.move)
        return finalized

    def suffixes(self) -> Iterator[tuple[int, list[Transition]]]:
        """Yield each survivor's state and unresolved transitions, in tie-breaking order."""
        for state, _, node in self._alive:
            transitions = []
            while node is not self._root:
                transitions.append(node.move)
                node = node.parent
            yield state, transitions[::-1]
