"""Deterministic weighted finite-state transducers, stored as transition arrays.

Each transition consumes one input symbol, emits one output symbol, and adds its weight to the path weight.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np

TransitionFn = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """Transition tables indexed by state and input symbol. State 0 is the start state and all states are final."""

    targets: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls, transition_fn: TransitionFn, start_state: Hashable, num_symbols: int
    ) -> Transducer:
        """Build tables for all reachable states. ``transition_fn`` maps (state, symbol) to (state, output, weight)."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            for symbol in range(num_symbols):
                target, output, weight = transition_fn(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs.append((state_ids[target], int(output), float(weight)))
        return cls(
            *(
                np.array(column).reshape(-1, num_symbols)
                for column in zip(*arcs, strict=True)
            )
        )

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other`` and sums their weights."""

        def transition(
            state: tuple[int, int], symbol: int
        ) -> tuple[Hashable, int, float]:
            first_arc = state[0], symbol
            second_arc = state[1], self.outputs[first_arc]
            target = int(self.targets[first_arc]), int(other.targets[second_arc])
            return (
                target,
                other.outputs[second_arc],
                self.weights[first_arc] + other.weights[second_arc],
            )

        return Transducer.build(transition, (0, 0), self.targets.shape[1])

    def path_weights(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the total path weight of each symbol sequence delimited by ``bounds``."""
        targets = memoryview(self.targets)
        weights = memoryview(self.weights)
        inputs = symbols.tolist()
        totals = np.zeros(len(bounds) - 1)
        for i, (start, stop) in enumerate(
            zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
        ):
            state, total = 0, 0.0
            for symbol in inputs[start:stop]:
                state, total = targets[state, symbol], total + weights[state, symbol]
            totals[i] = total
        return totals
