"""Vector index regions: the leaves of a top-level projection tree that routes to shards.

Each vector is stored in exactly one region. A query is routed to the regions ranked highest by the
tree's priority queue, so on clustered data it searches only a few shards.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from understory.llm.projection_trees import (
    ProjectionForest,
    row_norms,
    project_to_sphere,
)

# Maximum number of coordinates in the training sample, which also bounds the size of the tree.
MAX_SAMPLE_VALUES = 1 << 22
MIN_SAMPLE_PER_REGION = 16
MAX_SAMPLE_PER_REGION = 512
# Queries are routed in batches sized so their queues access about this many coordinates.
MAX_QUEUE_VALUES = 1 << 24


class Regions(NamedTuple):
    """A routing ``tree`` over fixed-dimension vectors and its sample's max norm, ``radius``."""

    tree: ProjectionForest
    radius: float

    @staticmethod
    def sample_size(wanted: int, dim: int) -> int:
        """Return the number of vectors to sample for ``wanted`` regions."""
        return max(min(MAX_SAMPLE_PER_REGION * wanted, MAX_SAMPLE_VALUES // dim), 1)

    @classmethod
    def fit(cls, sample: np.ndarray, wanted: int, seed: int) -> Regions:
        """Fit ``wanted`` regions, rounded up to a power of two, or as many as the sample allows."""
        distinct = np.unique(sample, axis=0)
        leaf_size = max(
            len(distinct) >> (wanted - 1).bit_length(), MIN_SAMPLE_PER_REGION
        )
        return cls(
            ProjectionForest.grow(distinct, 1, leaf_size, seed),
            row_norms(distinct).max(),
        )

    @property
    def width(self) -> int:
        return self.tree.directions.shape[1] - 1

    @property
    def size(self) -> int:
        return len(self.tree.leaves)

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector, region) pairs assigning each vector to the region that stores it."""
        points = project_to_sphere(vectors, self.radius)
        nodes = np.zeros(len(vectors), np.int64)
        for _ in range(self.size.bit_length() - 1):
            is_right = (
                np.vecdot(self.tree.directions[nodes], points)
                > self.tree.thresholds[nodes]
            )
            nodes = 2 * nodes + 1 + is_right
        return np.arange(len(vectors)), nodes - len(self.tree.directions)

    def visits(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, region) pairs with at least ``wanted`` top-ranked regions per query."""
        batch_size = MAX_QUEUE_VALUES // (wanted * self.width) + 1
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(0, len(queries), batch_size):
            query_ids, region_ids = self.tree.best_leaves(
                queries[offset : offset + batch_size], wanted
            )
            pairs.append([offset + query_ids, region_ids])
        return tuple(np.concatenate(pairs, axis=1))

    def visits_needed(
        self,
        queries: np.ndarray,
        neighbor_counts: np.ndarray,
        recall: float,
        min_visits: int,
    ) -> int:
        """Estimate the regions to visit per query to reach ``recall``, starting at ``min_visits``.

        ``neighbor_counts[query, region]`` is the number of a query's true neighbors in a region.
        """
        num_visits = min_visits
        while (
            num_visits < self.size
            and neighbor_counts[self.visits(queries, num_visits)].sum()
            < recall * neighbor_counts.sum()
        ):
            num_visits = math.ceil(1.25 * num_visits)
        return min(num_visits, self.size)
