"""Deterministic weighted finite-state transducers and their composition (Mohri, 1997).

Weights are log odds that are summed along a path. Arcs store weight names rather than values, so the values can
be learned without rebuilding the transducer.
"""

from collections.abc import Callable, Collection, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

Weights = tuple[str, ...]


class Arc(NamedTuple):
    """A transition, with its target state, output symbols and weight names."""

    state: Hashable
    output: tuple[str, ...]
    weights: Weights = ()


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer states and start state 0. States whose final weights are None are non-accepting."""

    arcs: list[dict[str, Arc]]
    finals: list[Weights | None]

    @classmethod
    def from_rules(
        cls,
        alphabet: Collection[str],
        start_state: Hashable,
        transition_fn: Callable[[Hashable, str], Arc],
        final_weights_fn: Callable[[Hashable], Weights | None] = lambda state: (),
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start_state`` via ``transition_fn``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            outgoing_arcs = {
                symbol: transition_fn(state, symbol) for symbol in alphabet
            }
            for arc in outgoing_arcs.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in outgoing_arcs.items()
                }
            )
        return cls(arcs, [final_weights_fn(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other`` and combines the weights of both."""

        def get_transition(states: tuple[int, int], symbol: str) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.read(first.output, states[1])
            return Arc(
                (first.state, second.state),
                second.output,
                first.weights + second.weights,
            )

        def get_final_weights(states: tuple[int, int]) -> Weights | None:
            first = self.finals[states[0]]
            second = other.finals[states[1]]
            return None if first is None or second is None else first + second

        return self.from_rules(self.arcs[0], (0, 0), get_transition, get_final_weights)

    def read(self, symbols: Iterable[str], state: int = 0) -> Arc:
        """Consume ``symbols`` starting from ``state`` and return the whole path as a single arc."""
        output, weights = [], []
        for symbol in symbols:
            state, arc_output, arc_weights = self.arcs[state][symbol]
            output += arc_output
            weights += arc_weights
        return Arc(state, tuple(output), tuple(weights))

    def weigh(self, symbols: Iterable[str]) -> Weights | None:
        """Return the path and final weights for an accepted input, or None if it is rejected."""
        path = self.read(symbols)
        final_weights = self.finals[path.state]
        return None if final_weights is None else path.weights + final_weights
