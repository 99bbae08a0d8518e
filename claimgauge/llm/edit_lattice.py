"""Find the minimum-cost edits that give a sequence of turns a valid role order, using bidirectional Dijkstra.

A lattice node pairs the number of rows consumed with a *state*: the initial of the last role emitted, or ``START``.
A *problem* is a string with one character for the entry state, one per row, and one for the exit state. Each row is
encoded as its role's initial or ``OTHER`` (upper case if truncated), or as ``SPOILT`` if it must be deleted.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from math import inf
from typing import NamedTuple

START, END, ANY = "^", "$", "?"
OTHER, SPOILT = "o", "-"
# Roles allowed after each state. Inserted and reassigned turns get the first role listed.
ROLE_TRANSITIONS = {START: "us", "s": "u", "u": "a", "a": "u"}
FINAL_STATES = (START, "a")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3

Node = tuple[int, str]


class Edge(NamedTuple):
    """A weighted, directed edge. A node's outgoing edges have distinct labels and sort by label."""

    label: str | int
    cost: int
    tail: Node
    head: Node


def find_shortest_path(
    source: Node, target: Node, layers: Sequence[Sequence[Edge]]
) -> list[Edge] | None:
    """Return the minimum-cost path, breaking ties lexicographically by label, or None if there is no path.

    ``layers`` holds each layer's outgoing edges, which end in the same layer or the next.
    """

    def out_edges(node: Node) -> Iterator[Edge]:
        return (edge for edge in layers[node[0]] if edge.tail == node)

    def in_edges(node: Node) -> Iterator[Edge]:
        return (
            edge
            for layer in layers[max(node[0] - 1, 0) : node[0] + 1]
            for edge in layer
            if edge.head == node
        )

    forward_dist, backward_dist = distances = {source: 0}, {target: 0}
    heaps, best_cost = ([(0, source)], [(0, target)]), inf
    # Continue through ties so that every node on every shortest path is settled in at least one direction.
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best_cost:
        is_backward = heaps[1][0][0] < heaps[0][0][0]
        active_dist, (distance, node) = distances[is_backward], heapq.heappop(
            heaps[is_backward]
        )
        if distance > active_dist[node]:
            continue
        for edge in in_edges(node) if is_backward else out_edges(node):
            neighbor = edge.tail if is_backward else edge.head
            cost = distance + edge.cost
            if cost < active_dist.get(neighbor, inf):
                active_dist[neighbor] = cost
                heapq.heappush(heaps[is_backward], (cost, neighbor))
                best_cost = min(
                    best_cost, cost + distances[not is_backward].get(neighbor, inf)
                )
    if best_cost == inf:
        return None

    # Backtrack from all meeting nodes to the source, so every node on a shortest path has its distance to the target.
    stack = [
        node
        for node in forward_dist
        if forward_dist[node] + backward_dist.get(node, inf) == best_cost
    ]
    while stack:
        node = stack.pop()
        for edge in in_edges(node):
            tail_dist = forward_dist.get(edge.tail, inf)
            if (
                tail_dist + edge.cost == forward_dist[node]
                and backward_dist.get(edge.tail) != best_cost - tail_dist
            ):
                backward_dist[edge.tail] = best_cost - tail_dist
                stack.append(edge.tail)
    path, node = [], source
    while node != target:
        path.append(
            min(
                edge
                for edge in out_edges(node)
                if edge.cost + backward_dist.get(edge.head, inf) == backward_dist[node]
            )
        )
        node = path[-1].head
    return path


def find_min_cost_edits(problem: str) -> list[Edge] | None:
    """Return a problem's minimum-cost edits. Trailing insertions are allowed only at the ``END`` of a conversation."""
    entry_state, *rows, exit_state = problem
    layers = [
        [*_build_insertion_edges(index), *_generate_row_edges(index, row)]
        for index, row in enumerate(rows)
    ]
    final_edges = [
        Edge("", 0, (len(rows), state), (len(rows), END)) for state in FINAL_STATES
    ]
    layers.append(
        [*_build_insertion_edges(len(rows)), *final_edges] if exit_state == END else []
    )
    return find_shortest_path((0, entry_state), (len(rows), exit_state), layers)


def format_audit(edits: Iterable[Edge]) -> str:
    return "".join(edit.label for edit in edits)


def sum_edit_costs(edits: Iterable[Edge]) -> int:
    return sum(edit.cost for edit in edits)


def crossings_of(problem: str) -> list[tuple[str, str, int]]:
    """Return a segment's feasible (entry, exit, cost) transitions, sorted by audit. Either state may be ``ANY``."""
    entries, exits = (
        ROLE_TRANSITIONS if state == ANY else state
        for state in (problem[0], problem[-1])
    )
    paths = {
        (entry, exit_): find_min_cost_edits(entry + problem[1:-1] + exit_)
        for entry in entries
        for exit_ in exits
    }
    transitions = sorted(
        (format_audit(edits), *states, sum_edit_costs(edits))
        for states, edits in paths.items()
        if edits
    )
    return [transition[1:] for transition in transitions]


def find_optimal_boundary_states(
    segments: Sequence[Sequence[tuple[str, str, int]]],
) -> list[tuple[str, str]]:
    """Given each segment's transitions, return its entry and exit states on the conversation's optimal path.

    A segment's audit strings all end with the edit of its last row, so none is a prefix of another. The smallest
    overall audit therefore uses the smallest audit of each segment in turn, and a transition's index can be its label.
    """
    layers = [
        [
            Edge(label, cost, (index, entry), (index + 1, exit_))
            for label, (entry, exit_, cost) in enumerate(transitions)
        ]
        for index, transitions in enumerate([*segments, []])
    ]
    path = find_shortest_path((0, START), (len(segments), END), layers)
    return [(edge.tail[1], edge.head[1]) for edge in path]


def _build_insertion_edges(index: int) -> list[Edge]:
    return [
        Edge(INSERT, EDIT_COSTS[INSERT], (index, state), (index, roles[0]))
        for state, roles in ROLE_TRANSITIONS.items()
    ]


def _generate_row_edges(index: int, row: str) -> Iterator[Edge]:
    role = row.lower()
    truncation_penalty = TRUNCATION_COST * row.isupper()
    for state, roles in ROLE_TRANSITIONS.items():
        yield Edge(DELETE, EDIT_COSTS[DELETE], (index, state), (index + 1, state))
        if role in roles:
            yield Edge(
                KEEP,
                EDIT_COSTS[KEEP] + truncation_penalty,
                (index, state),
                (index + 1, role),
            )
        if row != SPOILT:
            yield Edge(
                REROLE,
                EDIT_COSTS[REROLE] + truncation_penalty,
                (index, state),
                (index + 1, roles[0]),
            )
