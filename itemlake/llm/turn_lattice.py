"""Edit lattice for making a conversation's roles match ``(s?(ua)+)?``: one layer per turn, one node per state."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import product
from typing import NamedTuple

from itemlake.llm.auction import Arc, Layer, compute_prices, trace_shortest_path

# The state tracks the role of the most recent turn, if any.
STATES = EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit (keeping a turn is free), plus a penalty for truncated turns that are not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "costs must not be negative, and inserting must cost something"
            )

    def of(self, edit: str, fault: str | None) -> int:
        penalty = self.truncated if fault == TRUNCATED and edit != DELETE else 0
        return (
            penalty
            + {DELETE: self.delete, INSERT: self.insert, KEEP: 0, REROLE: self.rerole}[
                edit
            ]
        )


class Kind(NamedTuple):
    """The turn properties that determine its arcs: its role's initial (empty unless s, u or a) and its fault."""

    initial: str
    fault: str | None

    @classmethod
    def of(cls, role: str | None, fault: str | None) -> "Kind":
        return cls(role[0] if role and role[0] in "sua" else "", fault)


def expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def state_after(role: str) -> int:
    return {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}[role[0]]


class TurnLattice:
    """A lattice in which each arc edits one turn, preceded by at most one insertion.

    Two consecutive insertions can always be dropped or deferred to the end of the conversation.
    """

    def __init__(self, costs: EditCosts):
        self.costs = costs
        kinds = (Kind(*kind) for kind in product(("", "s", "u", "a"), (None, *FAULTS)))
        self._layers = {
            kind: [sorted(self._arcs(kind, state)) for state in STATES]
            for kind in kinds
        }
        self._closings = [
            INSERT * {AFTER_SYSTEM: 2, AFTER_USER: 1}.get(state, 0) for state in STATES
        ]
        self._closing_costs = [
            len(closing_edits) * costs.insert for closing_edits in self._closings
        ]

    def edits(
        self,
        kinds: Sequence[Kind],
        start_state: int = EMPTY,
        end_state: int | None = None,
    ) -> str:
        """Return the minimum-cost edit script to ``end_state``, or to a valid ending if it is None.

        Ties are broken lexicographically.
        """
        layers = [self._layers[kind] for kind in kinds]
        final_costs = (
            self._closing_costs if end_state is None else _initial_costs(end_state)
        )
        path = trace_shortest_path(
            layers, compute_prices(layers, final_costs, [start_state]), start_state
        )
        closing_edits = (
            self._closings[path[-1].head if path else start_state]
            if end_state is None
            else ""
        )
        return "".join(arc.label for arc in path) + closing_edits

    def condense(self, kinds: Sequence[Kind]) -> Layer:
        """Collapse turns into one layer with an arc per reachable state pair, labelled with its minimum-cost edits."""
        layers = [self._layers[kind] for kind in kinds]
        condensed = [[] for _ in STATES]
        for end_state in STATES:
            prices = compute_prices(layers, _initial_costs(end_state), STATES)
            for start_state in STATES:
                if prices[0][start_state] < math.inf:
                    label = "".join(
                        arc.label
                        for arc in trace_shortest_path(layers, prices, start_state)
                    )
                    condensed[start_state].append(
                        Arc(label, prices[0][start_state], end_state)
                    )
        return [sorted(arcs) for arcs in condensed]

    def chain(self, condensed: Sequence[Layer]) -> list[Arc]:
        """Return the shortest path through the condensed layers of a whole conversation."""
        return trace_shortest_path(
            condensed, compute_prices(condensed, self._closing_costs, [EMPTY]), EMPTY
        )

    def _arcs(self, kind: Kind, state: int) -> Iterator[Arc]:
        yield Arc(DELETE, self.costs.delete, state)
        if kind.fault in (BLANK, DUPLICATE):
            return
        if state == EMPTY and kind.initial == "s":
            yield Arc(KEEP, self.costs.of(KEEP, kind.fault), AFTER_SYSTEM)
        for prefix, role in (
            ("", expected_role(state)),
            (INSERT, expected_role(state_after(expected_role(state)))),
        ):
            edit = KEEP if kind.initial == role[0] else REROLE
            cost = len(prefix) * self.costs.insert + self.costs.of(edit, kind.fault)
            yield Arc(prefix + edit, cost, state_after(role))


def _initial_costs(target_state: int) -> list[float]:
    return [0 if state == target_state else math.inf for state in STATES]
