"""A random-projection forest for maximum inner product search over one bounded shard of vectors.

An extra coordinate gives all vectors the same norm, so the largest inner product corresponds to
the smallest angle (Bachrach et al., 2014). Each node splits its vectors at the median of their
projections onto a random direction, so every tree is complete and can be stored as an array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Approximate number of steps to process the priority queue; each step pops several nodes.
QUEUE_STEPS = 12


class ProjectionForest(NamedTuple):
    """Internal nodes and leaves of a forest. With ``t`` trees, nodes 0 to ``t - 1`` are the roots,
    node ``n`` has children ``2n + t`` and ``2n + t + 1``, and leaves follow the internal nodes.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(
        cls, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> ProjectionForest:
        """Build trees with ``leaf_size`` to ``2 * leaf_size`` rows per leaf, or all if fewer."""
        rng = np.random.default_rng(seed)
        points = project_to_sphere(vectors, row_norms(vectors).max())
        depth = max((len(points) // leaf_size).bit_length() - 1, 0)
        rows_per_leaf = -(-len(points) >> depth)
        # Pad by repeating the first few rows, so every node splits evenly.
        members = np.tile(np.arange(rows_per_leaf << depth) % len(points), (trees, 1))
        directions = [points[:0]]
        thresholds = [points[:0, 0]]
        for _ in range(depth):
            num_nodes = len(members)
            half = members.shape[1] // 2
            # Project onto the line through two random members to adapt to the data distribution.
            pivots = np.take_along_axis(
                members, rng.integers(2 * half, size=(num_nodes, 2)), axis=1
            )
            noise = rng.normal(0, 1e-6, (num_nodes, points.shape[1]))
            direction = normalize_rows(
                points[pivots[:, 0]] - points[pivots[:, 1]] + noise
            )
            by_tree = zip(np.split(members, trees), np.split(direction, trees))
            projections = np.concatenate(
                [np.matvec(points[rows], normals) for rows, normals in by_tree]
            )
            order = np.argpartition(projections, (half - 1, half), axis=1)
            median_pair = np.take_along_axis(
                projections, order[:, half - 1 : half + 1], axis=1
            )
            directions.append(direction)
            thresholds.append(median_pair.mean(axis=1))
            members = np.take_along_axis(members, order, axis=1).reshape(
                2 * num_nodes, half
            )
        return cls(
            np.concatenate(directions),
            np.concatenate(thresholds),
            members.astype(np.int32),
        )

    @property
    def trees(self) -> int:
        return len(self.leaves) - len(self.directions)

    def leaves_holding(self, num_rows: int) -> int:
        """Return the number of leaves guaranteed to contain ``num_rows`` distinct rows.

        The bound relies on each row appearing at most twice per tree.
        """
        return self.trees * ((2 * num_rows - 1) // self.leaves.shape[1]) + 1

    def best_leaves(
        self, queries: np.ndarray, wanted: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) pairs with at least ``wanted`` top leaves per query, from any tree.

        Each query has one priority queue for all trees. A node's priority is the query's minimum
        signed margin to the ancestor hyperplanes, negative if the query is on the opposite side.
        The search is vectorized over queries, each popping its top few nodes per step.
        """
        num_internal = len(self.directions)
        trees = self.trees
        wanted = min(wanted, len(self.leaves))
        points = np.pad(normalize_rows(queries), ((0, 0), (0, 1)))
        query_ids = np.arange(len(points))
        remaining = np.full(len(points), wanted)
        nodes = np.tile(np.arange(trees), (len(points), 1))
        priorities = np.full(nodes.shape, np.inf, np.float32)
        pairs = []
        while len(query_ids):
            num_pops = min(max(trees, 3 * wanted // QUEUE_STEPS), nodes.shape[1])
            top_indices = np.argpartition(-priorities, num_pops - 1)[:, :num_pops]
            slots = np.arange(len(query_ids))[:, None], top_indices
            node, priority = nodes[slots], priorities[slots]
            is_leaf = (node >= num_internal) & (priority > -np.inf)
            pairs.append(
                [query_ids[is_leaf.nonzero()[0]], node[is_leaf] - num_internal]
            )
            remaining -= is_leaf.sum(axis=1)
            if not (is_active := remaining > 0).any():
                break

            priority[node >= num_internal] = -np.inf
            node = np.minimum(node, num_internal - 1)
            margin = (
                np.matvec(self.directions[node], points[query_ids])
                - self.thresholds[node]
            )
            nodes[slots], priorities[slots] = 2 * node + trees, np.minimum(
                priority, -margin
            )
            nodes = np.hstack([nodes, 2 * node + trees + 1])[is_active]
            priorities = np.hstack([priorities, np.minimum(priority, margin)])[
                is_active
            ]
            query_ids = query_ids[is_active]
            remaining = remaining[is_active]
        return tuple(np.concatenate(pairs, axis=1))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows of any magnitude to unit L2 norm, returned as float32."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of non-zero rows of any magnitude, capped at the largest finite float."""
    max_abs = np.abs(vectors).max(axis=1)
    with np.errstate(over="ignore"):
        return np.nan_to_num(
            max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
        )


def project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Clip and scale rows by ``radius``, then append a coordinate that gives each unit norm."""
    norm_ratios = (np.minimum(row_norms(vectors), radius) / radius)[:, None]
    return np.hstack(
        [norm_ratios * normalize_rows(vectors), np.sqrt(1 - norm_ratios**2)]
    ).astype(np.float32)
