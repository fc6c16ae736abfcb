"""A k-d tree that uses median splits to partition vectors into roughly equal-sized leaves."""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np

AXIS_SAMPLE_ROWS = 256
SEARCH_RADIUS_MARGIN = 1 + 1e-9


def tolerating_overflow(function: Callable) -> Callable:
    """Suppress NumPy overflow and invalid-value warnings in a function that handles inf and NaN."""

    @functools.wraps(function)
    def wrapper(*args: object) -> object:
        with np.errstate(over="ignore", invalid="ignore"):
            return function(*args)

    return wrapper


class KdTree:
    """A complete binary tree of axis-aligned splits whose leaves cover the entire space.

    Node ``i`` has children ``2i`` and ``2i + 1``. ``low`` and ``high`` hold a node's bounds along
    its split axis, which is enough to incrementally track a vector's distance to its bounding box.
    """

    def __init__(self, vectors: np.ndarray, min_leaves: int) -> None:
        self.depth = max(min_leaves - 1, 0).bit_length()
        self.leaves = 1 << self.depth
        self.axis = np.zeros(self.leaves, dtype=np.intp)
        self.cut = np.full(self.leaves, np.inf)
        self.low = np.full(self.leaves, -np.inf)
        self.high = np.full(self.leaves, np.inf)
        self._split(1, vectors, {}, {})

    @tolerating_overflow
    def _split(
        self, node: int, vectors: np.ndarray, lower_bounds: dict, upper_bounds: dict
    ) -> None:
        if node >= self.leaves or len(vectors) < 2:
            return
        axis = int(
            vectors[:: 1 + len(vectors) // AXIS_SAMPLE_ROWS].var(axis=0).argmax()
        )
        values = vectors[:, axis]
        split = np.partition(values, len(values) // 2)[len(values) // 2]
        if split == values.min():
            split = np.nextafter(split, np.inf)
        self.axis[node], self.cut[node] = axis, split
        self.low[node], self.high[node] = lower_bounds.get(
            axis, -np.inf
        ), upper_bounds.get(axis, np.inf)
        self._split(
            2 * node,
            vectors.compress(values < split, 0),
            lower_bounds,
            upper_bounds | {axis: split},
        )
        self._split(
            2 * node + 1,
            vectors.compress(values >= split, 0),
            lower_bounds | {axis: split},
            upper_bounds,
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each vector."""
        row_offsets = np.arange(len(vectors)) * vectors.shape[1]
        nodes = np.ones(len(vectors), dtype=np.intp)
        for _ in range(self.depth):
            values = vectors.take(row_offsets + self.axis.take(nodes))
            nodes = 2 * nodes + (values >= self.cut.take(nodes))
        return nodes - self.leaves

    @tolerating_overflow
    def within_reach(
        self, vectors: np.ndarray, reach: float | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and leaf indices for every leaf within distance ``reach`` of a vector.

        The first ``len(vectors)`` entries are the leaves that contain the vectors, in input order.
        """
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=np.intp)
        # Squared search radius minus the squared distance to the node's bounding box.
        slack = np.broadcast_to(np.square(reach * SEARCH_RADIUS_MARGIN), len(vectors))
        for _ in range(self.depth):
            values = vectors.take(rows * vectors.shape[1] + self.axis.take(nodes))
            split_offset = values - self.cut.take(nodes)
            box_offset = values - values.clip(
                self.low.take(nodes), self.high.take(nodes)
            )
            far_slack = slack - (split_offset * split_offset - box_offset * box_offset)
            far_indices = np.flatnonzero(~(far_slack < 0))
            nodes = 2 * nodes + (split_offset >= 0)
            rows = np.concatenate([rows, rows.take(far_indices)])
            nodes = np.concatenate([nodes, nodes.take(far_indices) ^ 1])
            slack = np.concatenate([slack, far_slack.take(far_indices)])
        return rows, nodes - self.leaves
