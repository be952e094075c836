"""Find the minimum-cost edits that give a sequence of turns a valid role order, using bidirectional Dijkstra.

A valid conversation is either empty or an optional system turn followed by pairs of user and assistant turns. Roles are
identified by their first letter. A lattice node is the number of rows consumed and the grammar state. An edge is an
edit, coded by its initial: Delete, Insert, Keep or Rerole. A path's codes form its *edit script* (the audit string).
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
END = len(STATES)
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Maps each state to its expected role and the resulting state.
_EXPECTED_TRANSITIONS = {
    **dict.fromkeys(STATES, ("user", AFTER_USER)),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
}
_CLOSING, _OPEN = "closing", "open"

Node = tuple[int, int]
Edges = Callable[[Node], Iterable[tuple[str, int, Node]]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for a truncated turn that is not deleted. Keeping a turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every change must cost something, and nothing may cost less than nothing."
            )


class TurnSignature(NamedTuple):
    """The properties of a turn that the search depends on: the first letter of its role and its fault, if any."""

    initial: str
    fault: str | None


class _Transition(NamedTuple):
    edit: str
    cost: int
    state: int
    rows: int
    next_state: int


class _LatticeLayer(NamedTuple):
    leaving: list[list[_Transition]]
    arriving: list[list[_Transition]]


def find_min_cost_edits(
    shapes: Sequence[TurnSignature],
    costs: EditCosts = EditCosts(),
    entry: int = START,
    leave: int = END,
) -> tuple[int, str] | None:
    """Return the minimum cost and edit script from state ``entry`` to ``leave``, consuming all ``shapes``.

    Ties are broken in ASCII order. Only a path to ``END`` may insert after the last row. Returns None if unreachable.
    """
    return make_cached_search(costs)(tuple(shapes), entry, leave)


def make_cached_search(
    costs: EditCosts,
) -> Callable[[tuple[TurnSignature, ...], int, int], tuple[int, str] | None]:
    """Return a memoized ``find_min_cost_edits``, since most conversations in a task share a few signature sequences."""
    return lru_cache(maxsize=1024)(
        partial(
            _bidirectional_search,
            lru_cache(maxsize=4096)(partial(_build_layer, costs=costs)),
        )
    )


def _bidirectional_search(
    place: Callable[..., _LatticeLayer],
    shapes: Sequence[TurnSignature],
    entry: int,
    leave: int,
) -> tuple[int, str] | None:
    lattice = _Lattice(shapes, place, closes=leave == END)
    source = (0, entry)
    target = (len(shapes), leave)
    forward, backward, best_cost = (
        _Frontier(source, lattice.after),
        _Frontier(target, lattice.before),
        math.inf,
    )
    # Use <= rather than < so that every minimum-cost meeting node is found.
    while (
        forward.heap
        and backward.heap
        and forward.heap[0][0] + backward.heap[0][0] <= best_cost
    ):
        active, opposite = (
            (forward, backward)
            if forward.heap[0][0] <= backward.heap[0][0]
            else (backward, forward)
        )
        for node in active.advance():
            best_cost = min(
                best_cost, active.cost[node] + opposite.cost.get(node, math.inf)
            )
    if best_cost == math.inf:
        return None

    # Reconstruct the lexicographically smallest script over all meeting nodes, to avoid storing a string per node.
    meeting_nodes = [
        node
        for node, cost in forward.cost.items()
        if backward.cost.get(node) == best_cost - cost
    ]
    cost_to_target = backward.cost | {
        node: best_cost - forward.cost[node]
        for node in forward.leading_to(meeting_nodes, lattice.before)
    }
    node, edits = source, []
    while node != target:
        remaining_cost = cost_to_target[node]
        edit, node = min(
            (edit, neighbour)
            for edit, cost, neighbour in lattice.after(node)
            if cost_to_target.get(neighbour) == remaining_cost - cost
        )
        edits.append(edit)
    return best_cost, "".join(edits)


def reachable_states(entry: int) -> Sequence[int]:
    """Return the states reachable from ``entry``. ``START`` and ``AFTER_SYSTEM`` can't be re-entered."""
    return STATES[min(entry, AFTER_USER) :]


def apply_edits(
    turns: Iterable[dict], edit_script: str, entry: int = START
) -> Iterator[dict]:
    """Yield the edited turns (``turn``, ``role``, ``text``). Inserted turns have no number and an empty text."""
    state, turns = entry, iter(turns)
    for edit in edit_script:
        turn = {"turn": None, "text": ""} if edit == "I" else next(turns)
        if edit == "K":
            state = _state_after_keep(state, turn["role"][:1])
            yield turn
        elif edit != "D":
            role, state = _EXPECTED_TRANSITIONS[state]
            yield {**turn, "role": role}


def _state_after_keep(state: int, role_initial: str) -> int | None:
    if state == START and role_initial == "s":
        return AFTER_SYSTEM
    role, next_state = _EXPECTED_TRANSITIONS[state]
    return next_state if role_initial == role[0] else None


class _Lattice:
    """Outgoing and incoming transitions of each node, indexed by state and shared by rows with the same signature."""

    def __init__(
        self,
        shapes: Sequence[TurnSignature],
        place: Callable[..., _LatticeLayer],
        closes: bool,
    ):
        end_marker = _CLOSING if closes else _OPEN
        self._places = [place(*pair) for pair in pairwise([None, *shapes, end_marker])]

    def after(self, node: Node) -> list[tuple[str, int, Node]]:
        row, state = node
        return [
            (edit, cost, (row + consumed, next_state))
            for edit, cost, _, consumed, next_state in self._places[row].leaving[state]
        ]

    def before(self, node: Node) -> list[tuple[str, int, Node]]:
        row, state = node
        return [
            (edit, cost, (row - consumed, prev_state))
            for edit, cost, prev_state, consumed, _ in self._places[row].arriving[state]
        ]


def _build_layer(
    previous: TurnSignature | None, following: TurnSignature | str, costs: EditCosts
) -> _LatticeLayer:
    """Build each state's transitions between two rows. After the last row, ``following`` is _CLOSING or _OPEN."""
    non_consuming = (
        []
        if following == _OPEN
        else [
            _Transition("I", costs.insert, state, 0, _EXPECTED_TRANSITIONS[state][1])
            for state in STATES
        ]
    )
    if following == _CLOSING:
        non_consuming += [
            _Transition("", 0, state, 0, END) for state in (START, AFTER_ASSISTANT)
        ]
    outgoing = [
        *non_consuming,
        *(
            _consuming_transitions(following, costs)
            if isinstance(following, TurnSignature)
            else ()
        ),
    ]
    incoming = [
        *non_consuming,
        *(_consuming_transitions(previous, costs) if previous else ()),
    ]
    return _LatticeLayer(
        [
            [transition for transition in outgoing if transition.state == state]
            for state in (*STATES, END)
        ],
        [
            [transition for transition in incoming if transition.next_state == state]
            for state in (*STATES, END)
        ],
    )


def _consuming_transitions(
    signature: TurnSignature, costs: EditCosts
) -> Iterator[_Transition]:
    penalty = costs.truncated if signature.fault == TRUNCATED else 0
    for state in STATES:
        yield _Transition("D", costs.delete, state, 1, state)
        if signature.fault not in (BLANK, DUPLICATE):
            yield _Transition(
                "R", costs.rerole + penalty, state, 1, _EXPECTED_TRANSITIONS[state][1]
            )
            if (next_state := _state_after_keep(state, signature.initial)) is not None:
                yield _Transition("K", penalty, state, 1, next_state)


class _Frontier:
    """State of Dijkstra's search from one end of the lattice."""

    def __init__(self, origin: Node, edges: Edges):
        self.cost = {origin: 0}
        self.heap = [(0, origin)]
        self._edges = edges

    def advance(self) -> list[Node]:
        """Pop the lowest-cost node, relax its edges and return the neighbours whose cost improved."""
        path_cost, node = heapq.heappop(self.heap)
        improved = []
        if path_cost == self.cost[node]:
            for _, cost, neighbour in self._edges(node):
                if path_cost + cost < self.cost.get(neighbour, math.inf):
                    self.cost[neighbour] = path_cost + cost
                    heapq.heappush(self.heap, (path_cost + cost, neighbour))
                    improved.append(neighbour)
        return improved

    def leading_to(self, nodes: Iterable[Node], reverse_edges: Edges) -> set[Node]:
        """Return ``nodes`` and every node on a shortest path from the origin to any of them."""
        visited = set(nodes)
        stack = list(visited)
        while stack:
            node = stack.pop()
            for _, cost, neighbour in reverse_edges(node):
                if (
                    neighbour not in visited
                    and self.cost.get(neighbour) == self.cost[node] - cost
                ):
                    visited.add(neighbour)
                    stack.append(neighbour)
        return visited
