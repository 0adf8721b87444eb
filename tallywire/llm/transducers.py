"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights multiply along a path. A missing arc or a final weight of zero rejects the input.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

import numpy as np

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer defined by a start state, a transition function and a final weight function."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc | None]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def arc(state: tuple, symbol: int) -> Arc | None:
        if (first_arc := first.arc(state[0], symbol)) is None or (
            second_arc := second.arc(state[1], first_arc[1])
        ) is None:
            return None
        return (
            (first_arc[0], second_arc[0]),
            second_arc[1],
            first_arc[2] * second_arc[2],
        )

    return Transducer(
        (first.start, second.start),
        arc,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


@dataclass(frozen=True)
class Automaton:
    """A transducer's input projection, stored as tables indexed by ``[symbol, state]``. The start state is 0."""

    successors: np.ndarray
    weights: np.ndarray
    finals: np.ndarray

    @classmethod
    def of(cls, transducer: Transducer, num_symbols: int) -> "Automaton":
        """Build transition tables for the states ``transducer`` can reach on symbols in ``range(num_symbols)``."""
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        arcs = []
        for state in states:
            for symbol in range(num_symbols):
                successor, _, weight = transducer.arc(state, symbol) or (
                    state,
                    symbol,
                    0.0,
                )
                if successor not in state_ids:
                    state_ids[successor] = len(states)
                    states.append(successor)
                arcs.append((state_ids[successor], weight))
        successors, weights = np.array(arcs).reshape(len(states), num_symbols, 2).T
        return cls(
            successors.astype(np.intp),
            weights.copy(),
            np.array([transducer.final(state) for state in states]),
        )

    def reading_weights(
        self, symbols: Sequence[int], substitutions: dict[int, int]
    ) -> dict[int, float]:
        """Map each position in ``substitutions`` to the path weight of ``symbols`` with only that symbol replaced.

        A single forward-backward pass computes all weights, regardless of the number of substitutions.
        """
        state, weight, forward = 0, 1.0, {}
        for position in range(max(substitutions) + 1):
            if position in substitutions:
                forward[position] = state, weight
            state, weight = (
                self.successors[symbols[position], state],
                weight * self.weights[symbols[position], state],
            )
        backward, path_weights = self.finals, {}
        for position in reversed(range(min(substitutions), len(symbols))):
            if position in substitutions:
                (state, weight), symbol = forward[position], substitutions[position]
                path_weights[position] = (
                    weight
                    * self.weights[symbol, state]
                    * backward[self.successors[symbol, state]]
                )
            backward = (
                self.weights[symbols[position]]
                * backward[self.successors[symbols[position]]]
            )
        return path_weights
