"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol.

A path's weight is the product of its arc weights and its last state's final weight, so a weight of
0 rejects the input (Mohri, "Finite-state transducers in language and speech processing", 1997).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

# Transition function: (state, input symbol) -> (next state, output symbol, weight).
Step = Callable[[Hashable, str], tuple[Hashable, str, float]]


@dataclass(frozen=True)
class Transducer:
    """A table of each state's arcs, keyed by input symbol, and final weight. Starts in state 0."""

    arcs: list[dict[str, tuple[int, str, float]]]
    finals: list[float]

    @classmethod
    def build(
        cls,
        alphabet: Iterable[str],
        start_state: Hashable,
        transition: Step,
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Tabulate the states that can be reached from the start."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        while len(arcs) < len(states):
            outgoing_arcs = {}
            for symbol in alphabet:
                next_state, output_symbol, weight = transition(
                    states[len(arcs)], symbol
                )
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                outgoing_arcs[symbol] = state_ids[next_state], output_symbol, weight
            arcs.append(outgoing_arcs)
        return cls(arcs, [final_weight(state) for state in states])

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def transition(
            states: tuple[int, int], symbol: str
        ) -> tuple[tuple[int, int], str, float]:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output_symbol, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        def final_weight(states: tuple[int, int]) -> float:
            return self.finals[states[0]] * other.finals[states[1]]

        return Transducer.build(list(self.arcs[0]), (0, 0), transition, final_weight)

    def run(self, symbols: Iterable[str]) -> tuple[list[str], float]:
        """Return the output symbols and path weight for an input sequence."""
        state, output, weight = 0, [], 1.0
        for symbol in symbols:
            state, output_symbol, arc_weight = self.arcs[state][symbol]
            output.append(output_symbol)
            weight *= arc_weight
        return output, weight * self.finals[state]
