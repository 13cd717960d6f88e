"""Filter execution orders, represented as paths through the lattice of filter subsets.

A state is a bitmask of the filters that have already run. What a filter removes depends only on
that state, so the ``n!`` orders share ``n * 2 ** (n - 1)`` edges.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

MAX_FILTERS = 12


class Edge(NamedTuple):
    """A transition that applies ``filter`` (with mask ``bit``) after the filters in ``state``.

    ``reaching`` counts the paths from the initial state to this edge, and ``leaving`` counts the
    paths from this edge to the final state.
    """

    state: int
    filter: str
    bit: int
    reaching: int
    leaving: int


class OrderLattice:
    """All orders of ``names`` that satisfy the ``(earlier, later)`` constraints in ``before``."""

    def __init__(self, names: Sequence[str], before: Iterable[tuple[str, str]] = ()):
        if not 0 < len(names) <= MAX_FILTERS:
            raise ValueError(
                f"An audit takes 1 to {MAX_FILTERS} filters, not {len(names)}"
            )
        self.bits = {name: 1 << index for index, name in enumerate(names)}
        self._needs = dict.fromkeys(names, 0)
        for earlier, later in before:
            self._needs[later] |= self.bits[earlier]
        self._full = sum(self.bits.values())

        # Transitions always increase the state, so one pass in each direction counts all paths.
        transitions = [
            (state, *transition)
            for state in range(self._full)
            for transition in self._moves(state)
        ]
        paths_to = Counter({0: 1})
        paths_from = Counter({self._full: 1})
        for state, _, bit in transitions:
            paths_to[state | bit] += paths_to[state]
        for state, _, bit in reversed(transitions):
            paths_from[state] += paths_from[state | bit]
        self.order_count = paths_from[0]
        if not self.order_count:
            raise ValueError("No order keeps all the pairs of before")
        edges = (
            Edge(src, name, bit, paths_to[src], paths_from[src | bit])
            for src, name, bit in transitions
        )
        self.edges = [edge for edge in edges if edge.reaching]

    def orders(self, state: int = 0) -> Iterator[tuple[str, ...]]:
        """Yield every valid order of the filters that are not in ``state``."""
        if state == self._full:
            yield ()
        for name, bit in self._moves(state):
            yield from ((name, *rest) for rest in self.orders(state | bit))

    def path(self, order: Sequence[str]) -> Iterator[tuple[int, str]]:
        """Yield ``(state, filter name)`` for each step of a complete order or a prefix of one."""
        state = 0
        for name in order:
            if name not in dict(self._moves(state)):
                raise ValueError(f"{name!r} cannot run at its place in {order!r}")
            yield state, name
            state |= self.bits[name]

    def _moves(self, state: int) -> Iterator[tuple[str, int]]:
        for name, bit in self.bits.items():
            if not state & bit and not self._needs[name] & ~state:
                yield name, bit
