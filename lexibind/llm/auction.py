"""Find the minimum-cost edits that make the roles in a run of turns alternate, using an auction algorithm.

Each lattice node encodes the number of turns consumed and a state of the role pattern ``(s?(ua)+)?``; each arc is
an edit. The search follows Bertsekas, "An Auction Algorithm for Shortest Paths" (1991). It maintains one path from
the origin and a price for every node. The path is extended along a tight arc, whose cost equals the price
difference between its endpoints. If there is none, the last node's price is raised and the path contracts.

Turns are encoded as one character each: ``s`` (system), ``u`` (user), ``a`` (assistant) or ``o`` (other), in
upper case if the text is truncated, or ``x`` for a turn that must be deleted. ``$`` ends the conversation.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5
UNUSABLE, END_MARK = "x", "$"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)
N_STATES = 5

# Transition table for a run of turns: the reachable (exit state, minimum cost) pairs for each entry state.
# Pairs are sorted lexicographically by edit sequence.
type Crossings = Sequence[Sequence[Sequence[int]]]


class Arc(NamedTuple):
    """An edit, its cost and its target node. The arc that ends a conversation has an empty ``edit``."""

    edit: str
    cost: int
    head: int

    @property
    def state(self) -> int:
        """The state after the edit."""
        return self.head % N_STATES


def build_lattice(pattern: str) -> list[list[Arc]]:
    """Return each node's outgoing arcs, sorted by edit. An insertion belongs to the turn that follows it."""

    def generate_arcs(index: int, symbol: str, state: int) -> Iterator[Arc]:
        offset = index * N_STATES
        next_offset = (index + 1) * N_STATES
        expected_role, next_state = (
            ("a", AFTER_ASSISTANT) if state == AFTER_USER else ("u", AFTER_USER)
        )
        truncation_penalty = TRUNCATION_COST * symbol.isupper()
        if symbol != END_MARK:
            yield Arc(DELETE, EDIT_COSTS[DELETE], next_offset + state)
        elif state in (START, AFTER_ASSISTANT):
            yield Arc("", 0, next_offset + FINISHED)
        yield Arc(INSERT, EDIT_COSTS[INSERT], offset + next_state)
        if symbol.lower() == "s" and state == START:
            yield Arc(
                KEEP, EDIT_COSTS[KEEP] + truncation_penalty, next_offset + AFTER_SYSTEM
            )
        if symbol not in (UNUSABLE, END_MARK):
            edit = KEEP if symbol.lower() == expected_role else REROLE
            yield Arc(
                edit, EDIT_COSTS[edit] + truncation_penalty, next_offset + next_state
            )

    arcs = [
        list(generate_arcs(index, symbol, state))
        for index, symbol in enumerate(pattern)
        for state in range(N_STATES)
    ]
    return arcs + [[] for _ in range(N_STATES)]


def find_shortest_paths(pattern: str, entry: int) -> Iterator[list[Arc]]:
    """Yield the shortest path to each reachable exit state, breaking ties lexicographically by edit sequence."""
    arcs = build_lattice(pattern)
    remaining_exits = _find_reachable_exits(arcs, entry)
    prices = [0] * len(arcs)
    path = [entry]
    while remaining_exits:
        node = path[-1]
        if node in remaining_exits:
            remaining_exits.remove(node)
            yield _trace_tight_path(arcs, prices, entry)
        bids = [arc.cost + prices[arc.head] for arc in arcs[node]]
        min_bid = min(bids, default=math.inf)
        if prices[node] == min_bid:
            path.append(arcs[node][bids.index(min_bid)].head)
        else:
            prices[node] = min_bid
            if node != entry:
                path.pop()


def find_shortest_path(pattern: str, entry: int, exit_state: int) -> list[Arc]:
    """Return the path from ``find_shortest_paths`` that ends in ``exit_state``."""
    return next(
        path
        for path in find_shortest_paths(pattern, entry)
        if path[-1].state == exit_state
    )


def crossings(pattern: str) -> Crossings:
    """Return the minimum cost of traversing ``pattern`` from each entry state to each reachable exit state."""
    paths_by_entry = (
        sorted(find_shortest_paths(pattern, entry)) for entry in range(FINISHED)
    )
    return [
        [(path[-1].state, sum(arc.cost for arc in path)) for path in paths]
        for paths in paths_by_entry
    ]


def chained(runs: Sequence[Crossings]) -> Crossings:
    """Compose the transition tables of consecutive ``runs`` into one."""
    return [
        [(states[-1], cost) for states, cost in _enumerate_routes(runs, entry)]
        for entry in range(FINISHED)
    ]


def states_between(
    runs: Sequence[Crossings], entry: int, exit_state: int
) -> tuple[int, ...]:
    """Return the states before, between and after ``runs`` on the shortest path from ``entry`` to ``exit_state``."""
    return next(
        states
        for states, _ in _enumerate_routes(runs, entry)
        if states[-1] == exit_state
    )


def _find_reachable_exits(arcs: list[list[Arc]], origin: int) -> set[int]:
    """Return the terminal nodes reachable from ``origin``. The auction would never finish for an unreachable one."""
    visited, frontier = set(), {origin}
    while frontier:
        visited |= frontier
        frontier = {arc.head for node in frontier for arc in arcs[node]} - visited
    return {node for node in visited if not arcs[node]}


def _trace_tight_path(
    arcs: list[list[Arc]], prices: list[float], node: int
) -> list[Arc]:
    """Follow the first tight arc from each node.

    When the auction reaches an exit its prices are optimal for that exit, so every shortest path to it is tight.
    The auction also tries arcs in this order and prices only rise, so the first tight arc is never a dead end.
    """
    path = []
    while arcs[node]:
        path.append(
            next(
                arc for arc in arcs[node] if prices[node] == arc.cost + prices[arc.head]
            )
        )
        node = path[-1].head
    return path


def _enumerate_routes(
    runs: Sequence[Crossings], entry: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return the minimum-cost route through ``runs`` to each reachable exit state, as (states, cost) pairs.

    No path through a run is a prefix of another, so extending routes in order preserves lexicographic order.
    """
    routes = [((entry,), 0)]
    for run in runs:
        extended = [
            ((*states, state), cost + run_cost)
            for states, cost in routes
            for state, run_cost in run[states[-1]]
        ]
        best_index_by_state = {}
        for index in sorted(range(len(extended)), key=lambda index: extended[index][1]):
            best_index_by_state.setdefault(extended[index][0][-1], index)
        routes = [extended[index] for index in sorted(best_index_by_state.values())]
    return routes
