"""Knuth's lightest derivation (1977), for minimum-cost editing of rows into a regular language.

An item states that a span of rows can take an automaton from one state to another. Items are
ordered by cost, then by audit (the string of edit codes). Three rules define the hypergraph:

    axiom    a transition of a single row                       -> an item for that row
    insert   a transition that consumes no row + a one-row item -> an item for that row
    join     items of two sibling spans that meet in a state    -> an item for their parent span

Both deduction rules add costs and concatenate audits. They are superior functions: inserts have a
positive cost, and at equal cost the audits of shorter spans rank first. They are also monotone,
because an audit ends with its span's last row and so is never a prefix of a competing audit. The
minimum item on the agenda is therefore final, and the search stops once the goal is finalized.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from heapq import heappop, heappush
from typing import NamedTuple


class Transition(NamedTuple):
    source: int
    target: int
    cost: int
    audit: str


def find_min_cost_transitions(
    rows: Sequence[Iterable[Transition]],
    inserts: Sequence[Transition] = (),
    goal: tuple[int, int] | None = None,
) -> dict[tuple[int, int], Transition]:
    """Return the minimum-cost transition across all ``rows`` for each pair of states.

    If ``goal`` is given, the search stops once that pair is found, so others may be missing.
    The span ``level, index`` covers up to 2**level rows, starting at row ``index << level``.
    """
    root_level = (len(rows) - 1).bit_length()
    agenda: list[tuple[int, int, str, int, Transition]] = []
    chart: dict[tuple[int, int], dict[tuple[int, int], Transition]] = defaultdict(dict)

    def enqueue(level: int, index: int, transition: Transition) -> None:
        if transition[:2] not in chart[level, index]:
            heappush(
                agenda, (transition.cost, level, transition.audit, index, transition)
            )

    def combine(level: int, index: int, left: Transition, right: Transition) -> None:
        if left.target == right.source:
            cost = left.cost + right.cost
            audit = left.audit + right.audit
            enqueue(level, index, Transition(left.source, right.target, cost, audit))

    for index, transitions in enumerate(rows):
        for transition in transitions:
            enqueue(0, index, transition)
    while agenda and goal not in chart[root_level, 0]:
        _, level, _, index, transition = heappop(agenda)
        if transition[:2] in chart[level, index]:
            continue
        chart[level, index][transition[:2]] = transition
        for insert in inserts if level == 0 else ():
            combine(0, index, insert, transition)
        if level < root_level and (index ^ 1) << level >= len(rows):
            enqueue(level + 1, index // 2, transition)
        for sibling in chart[level, index ^ 1].values():
            combine(
                level + 1,
                index // 2,
                *((sibling, transition) if index % 2 else (transition, sibling))
            )
    return chart[root_level, 0]


def compact_transitions(transitions: Iterable[Transition]) -> list[Transition]:
    """Collapse a span to a single row by replacing each audit with one order-preserving letter."""
    sorted_transitions = sorted(transitions, key=lambda transition: transition.audit)
    return [
        transition._replace(audit=chr(ord("a") + rank))
        for rank, transition in enumerate(sorted_transitions)
    ]


def find_min_cost_path(
    rows: Sequence[Sequence[Transition]], source: int, target: int
) -> list[Transition]:
    """Return each row's transition on the minimum-cost path from ``source`` to ``target``.

    Each row must be the output of `compact_transitions`.
    """
    audit = find_min_cost_transitions(rows, goal=(source, target))[source, target].audit
    return [
        transitions[ord(letter) - ord("a")] for transitions, letter in zip(rows, audit)
    ]
