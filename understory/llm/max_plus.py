"""Find the best path through a chain of transfer matrices with a (max, +) associative scan."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the maximum weight from each start state of ``left`` to each end state of ``right``."""
    return (left[:, :, None] + right).max(axis=1)


def best_path_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each matrix boundary on a maximum-weight path from state 0 to state 0.

    Adjacent matrices are multiplied in pairs, the shorter chain is solved recursively, and its
    states determine the middle state of each pair. The pairs at each level are independent.
    """
    if len(matrices) == 1:
        if matrices[0][0, 0] == -np.inf:
            raise ValueError("no path leads through the matrices")
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = best_path_states(
        [*(max_plus_product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), start_state, end_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [start_state, int(np.argmax(left[start_state] + right[:, end_state]))]
    return states + outer_states[len(pairs) :]
