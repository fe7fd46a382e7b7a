"""Compute minimum-cost repairs of role signatures, memoised per node of a suffix-sharing graph.

A signature has one symbol per turn: `s`, `u`, `a` or `o` for a system, user, assistant or other
role (upper case if the text is truncated), or `x` for a turn that must be deleted. It ends with
`END`, or with the digit of the grammar state required by the rest of its conversation.

A node of the directed acyclic word graph (DAWG) consists of a symbol and its successor node, so
signatures with a common suffix share that suffix's nodes. The graph is minimised incrementally
from reversed signatures in sorted order: a node that a signature does not share with the previous
one cannot be shared with any earlier one either (Daciuk, Mihov, Watson and Watson, 2000).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from operator import attrgetter
from os.path import commonprefix
from typing import NamedTuple

# The states of the grammar (s?(ua)+)? over role initials.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
END, MUST_GO = "$", "x"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)
_ROLE_BY_STATE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
# An edit determines the next state, so breaking cost ties on the first edit yields the
# lexicographically smallest audit string.
_REPAIR_SORT_KEY = attrgetter("cost", "edit")


class Repair(NamedTuple):
    """A linked list of edits: remaining `cost`, first `edit`, resulting `state` and the `rest`."""

    cost: float
    edit: str = ""
    state: int = START
    rest: Repair | None = None

    def audit(self) -> str:
        """Return the audit string, with one letter per edit."""
        return "".join(step.edit for step in self._steps())

    def plan(self) -> list[tuple[int | None, str | None]]:
        """Return (source turn index, new role) for each repaired turn; either may be None."""
        turns, index = [], 0
        for step in self._steps():
            if step.edit == INSERT:
                turns.append((None, _ROLE_BY_STATE[step.state]))
                continue
            if step.edit != DELETE:
                turns.append(
                    (index, _ROLE_BY_STATE[step.state] if step.edit == REROLE else None)
                )
            index += 1
        return turns

    def _steps(self) -> Iterator[Repair]:
        step = self
        while step.rest is not None:
            yield step
            step = step.rest


# A node holds the best repair of its suffix from each grammar state.
Node = Sequence[Repair]


class SuffixDawg:
    """A DAWG that keeps only the latest signature's nodes, so the longest one bounds memory."""

    def __init__(self) -> None:
        self.nodes_made = 0
        self._latest = ""
        self._path: list[Node] = []

    def add(self, reversed_signature: str) -> Node:
        """Add a reversed signature and return the node for the original's first symbol."""
        prefix_length = len(commonprefix([self._latest, reversed_signature]))
        del self._path[prefix_length:]
        for symbol in reversed_signature[prefix_length:]:
            self._path.append(
                _prepend_symbol(symbol, self._path[-1])
                if self._path
                else _build_sink_node(symbol)
            )
        self.nodes_made += len(reversed_signature) - prefix_length
        self._latest = reversed_signature
        return self._path[-1]


def _build_sink_node(terminator: str) -> Node:
    if terminator == END:
        return _relax_inserts(
            [Repair(0 if state in _ACCEPTING_STATES else math.inf) for state in STATES]
        )
    return [Repair(0 if state == int(terminator) else math.inf) for state in STATES]


def _prepend_symbol(symbol: str, next_node: Node) -> Node:
    penalty = TRUNCATION_COST * symbol.isupper()
    best_repairs = []
    for state in STATES:
        candidates = [_build_repair(DELETE, state, next_node)]
        if symbol != MUST_GO:
            candidates.append(
                _build_repair(REROLE, _next_expected_state(state), next_node, penalty)
            )
        if next_state := _TRANSITIONS.get((state, symbol.lower())):
            candidates.append(_build_repair(KEEP, next_state, next_node, penalty))
        best_repairs.append(min(candidates, key=_REPAIR_SORT_KEY))
    return _relax_inserts(best_repairs)


def _relax_inserts(repairs: list[Repair]) -> Node:
    """Update each state's repair in place if starting with an insert is better.

    An insert consumes no symbol, so it stays within the node. Inserts from all other states lead
    to `AFTER_USER`, so that state is relaxed first.
    """
    for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
        repairs[state] = min(
            repairs[state],
            _build_repair(INSERT, _next_expected_state(state), repairs),
            key=_REPAIR_SORT_KEY,
        )
    return repairs


def _build_repair(edit: str, state: int, node: Node, penalty: int = 0) -> Repair:
    return Repair(
        EDIT_COSTS[edit] + penalty + node[state].cost, edit, state, node[state]
    )


def _next_expected_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
