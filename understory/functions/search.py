"""Exact nearest-neighbor and radius search over vector sets that fit in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from understory.functions.kdtree import KdTree, tolerating_overflow

# Pruning is less effective in high dimensions, so fewer and larger leaves are faster there.
NARROW_LEAF_ROWS, WIDE_LEAF_ROWS = 128, 320

# Batch sizes: scores computed per block, and (vector, leaf) visits generated per batch.
BLOCK_CELLS = 1 << 16
MAX_VISITS = 1 << 21

# Up to this many targets and coordinates, brute force is faster than filtering candidates first.
MEASURED_TARGETS, MEASURED_VALUES = 16, 128


class MatchPairs(NamedTuple):
    """Matched pairs of query indices (``rows``) and target indices, with their distances."""

    rows: np.ndarray
    targets: np.ndarray
    distances: np.ndarray

    @classmethod
    def concat(cls, parts: Iterable[MatchPairs]) -> MatchPairs:
        empty = (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def select(self, indexer: np.ndarray) -> MatchPairs:
        """Select matches by integer index or boolean mask."""
        if indexer.dtype == bool:
            if indexer.all():
                return self
            indexer = np.flatnonzero(indexer)
        return MatchPairs(*(column.take(indexer) for column in self))

    def nearest(self, count: int) -> MatchPairs:
        """Return the ``count`` nearest matches per row, ordered by row, distance and target."""
        size = self.rows.max(initial=-1) + 1
        sentinel = np.iinfo(np.intp).max
        targets = np.full((count, size), sentinel)
        distances = np.full((count, size), np.inf)
        remaining = self
        for rank in range(count):
            if rank:
                remaining = remaining.select(
                    remaining.targets != targets[rank - 1].take(remaining.rows)
                )
            np.minimum.at(distances[rank], remaining.rows, remaining.distances)
            tied = np.flatnonzero(
                remaining.distances == distances[rank].take(remaining.rows)
            )
            np.minimum.at(targets[rank], remaining.rows[tied], remaining.targets[tied])
        ranked = MatchPairs(
            np.arange(size).repeat(count), targets.T.ravel(), distances.T.ravel()
        )
        return ranked.select(ranked.targets != sentinel)

    def reach(self, size: int, count: int) -> np.ndarray:
        """Return each row's search radius for better matches. Call after :meth:`nearest`."""
        match_counts = np.bincount(self.rows, minlength=size)
        radii = np.full(size, np.inf)
        radii[match_counts == count] = self.distances[
            np.cumsum(match_counts)[match_counts == count] - 1
        ]
        return radii


def to_inclusive_radius(radius: float) -> float:
    """Convert an exclusive ``radius`` to an inclusive one. Zero still matches identical vectors."""
    return float(np.nextafter(radius, 0.0))


@tolerating_overflow
def row_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances, summing in the same order as the Spark expression."""
    squares = left - right
    squares *= squares
    total = np.zeros(squares.shape[:-1])
    for dim in range(squares.shape[-1]):
        total += squares[..., dim]
    return np.sqrt(total)


class VectorIndex:
    """An index of target vectors grouped by k-d tree leaf, so searches can prune distant leaves."""

    def __init__(self, targets: np.ndarray) -> None:
        size, width = targets.shape
        leaf_size = NARROW_LEAF_ROWS if width <= 3 else WIDE_LEAF_ROWS
        self.targets = targets
        self._few = 0 < size <= MEASURED_TARGETS and targets.size <= MEASURED_VALUES
        self.tree = KdTree(targets, -(-size // leaf_size))
        leaf_groups = _group_by_leaf(np.arange(size), self.tree.home(targets))
        self._blocks = {
            leaf: _LeafBlock(indices, targets.take(indices, axis=0))
            for leaf, indices in leaf_groups
        }

    def within(self, vectors: np.ndarray, radius: float) -> MatchPairs:
        """Return all (vector, target) pairs at most ``radius`` apart."""
        return self._search(vectors, np.full(len(vectors), radius), count=None)

    def nearest(
        self,
        vectors: np.ndarray,
        count: int = 1,
        radius: float = np.inf,
        effort: float = 1.0,
    ) -> MatchPairs:
        """Find each vector's ``count`` nearest targets within ``radius``, breaking ties by index.

        An ``effort`` below 1 makes the search approximate by pruning leaves beyond that fraction
        of the current search radius.
        """
        size = len(vectors)
        radii = np.full(size, radius)
        if count == 1 and self._few:
            matches = _nearest_brute_force(vectors, self.targets)
            return matches.select(matches.distances <= radii)
        own_leaf_matches = self._visit(
            vectors, np.arange(size), self.tree.home(vectors), radii, count
        )
        own_leaf_matches = own_leaf_matches.nearest(count)
        if self.tree.leaves == 1:
            return own_leaf_matches
        radii = np.minimum(radii, own_leaf_matches.reach(size, count))
        other_leaf_matches = self._search(vectors, radii, count, effort, skip_home=True)
        return MatchPairs.concat([own_leaf_matches, other_leaf_matches]).nearest(count)

    def covers(self, vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of the vectors that have a target at most ``radius`` away."""
        matches = self._search(vectors, np.full(len(vectors), radius), count=1)
        return np.bincount(matches.rows, minlength=len(vectors)) > 0

    def _search(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        count: int | None,
        effort: float = 1.0,
        skip_home: bool = False,
    ) -> MatchPairs:
        """Search the leaves within range, batching the vectors if too few leaves are pruned."""
        search_radii = radii * effort
        batch_size = max(len(vectors), 1)
        results = []
        if len(vectors) * self.tree.leaves > MAX_VISITS:
            sample = slice(None, None, 1 + len(vectors) // 64)
            sample_visits, _ = self.tree.within_reach(
                vectors[sample], search_radii[sample]
            )
            batch_size = 1 + MAX_VISITS * len(search_radii[sample]) // len(
                sample_visits
            )
        for start in range(0, len(vectors), batch_size):
            batch = slice(start, start + batch_size)
            rows, leaves = self.tree.within_reach(vectors[batch], search_radii[batch])
            to_visit = slice(len(search_radii[batch]) if skip_home else 0, None)
            results.append(
                self._visit(
                    vectors, rows[to_visit] + start, leaves[to_visit], radii, count
                )
            )
        return MatchPairs.concat(results)

    def _visit(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
        radii: np.ndarray,
        count: int | None,
    ) -> MatchPairs:
        return MatchPairs.concat(
            self._blocks[leaf].compare(
                indices, vectors.take(indices, axis=0), radii.take(indices), count
            )
            for leaf, indices in _group_by_leaf(rows, leaves)
            if leaf in self._blocks
        )


class _LeafBlock:
    """The targets of one leaf, preprocessed for scoring by matrix multiplication."""

    @tolerating_overflow
    def __init__(self, members: np.ndarray, targets: np.ndarray) -> None:
        shifted = targets - targets[0]
        squared_norms = np.einsum("ij,ij->i", shifted, shifted)
        self.members = members
        self.targets = targets
        self.weights = np.concatenate([-2 * shifted, squared_norms[:, None]], axis=1)
        self.largest_norm = squared_norms.max()

    @tolerating_overflow
    def compare(
        self,
        rows: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        count: int | None,
    ) -> MatchPairs:
        """Find candidate pairs by matrix multiplication, then compute their exact distances.

        A score is the squared distance minus the vector's squared norm. The multiplication loses
        precision, so the threshold is widened by a bound on the rounding error. If a vector's
        scores may overflow, all of its pairs are kept as candidates.
        """
        size, width = vectors.shape
        shifted = np.ones((width + 1, size))
        np.subtract(vectors.T, self.targets[0][:, None], out=shifted[:width])
        squared_norms = np.einsum("ij,ij->j", shifted[:width], shifted[:width])
        error_bounds = 4 * (squared_norms + self.largest_norm) * ((width + 8) * 5e-16)
        thresholds = radii * radii - squared_norms
        use_top_k = count is not None and count < len(self.targets)
        use_top_k = use_top_k and (count == 1 or np.isinf(radii).any())

        candidates = []
        batch_size = 64 + BLOCK_CELLS // len(self.targets)
        for start in range(0, size, batch_size):
            batch = slice(start, start + batch_size)
            scores = self.weights @ shifted[:, batch]
            threshold = thresholds[batch]
            if use_top_k:
                threshold = np.minimum(threshold, _top_k_threshold(scores, count))
            is_candidate = scores <= threshold + error_bounds[batch]
            is_candidate[:, np.isinf(error_bounds[batch])] = True
            flat_indices = np.flatnonzero(is_candidate)
            target_indices = flat_indices // scores.shape[1]
            candidates.append(
                (
                    start + flat_indices - target_indices * scores.shape[1],
                    target_indices,
                )
            )

        query_indices, target_indices = map(np.concatenate, zip(*candidates))
        distances = row_distances(
            vectors.take(query_indices, axis=0),
            self.targets.take(target_indices, axis=0),
        )
        matches = MatchPairs(
            rows.take(query_indices), self.members.take(target_indices), distances
        )
        return matches.select(distances <= radii.take(query_indices))


def _nearest_brute_force(vectors: np.ndarray, targets: np.ndarray) -> MatchPairs:
    column_major = np.asfortranarray(vectors)
    size = len(vectors)
    nearest_indices = np.zeros(size, np.intp)
    min_distances = np.full(size, np.inf)
    for index, target in enumerate(targets):
        distances = row_distances(column_major, target)
        np.putmask(nearest_indices, distances < min_distances, index)
        np.fmin(min_distances, distances, out=min_distances)
    return MatchPairs(np.arange(size), nearest_indices, min_distances)


def _group_by_leaf(
    rows: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    sorted_rows = rows.take(np.argsort(leaves)) if leaves.any() else rows
    sizes = np.bincount(leaves)
    for leaf, end in zip(
        np.flatnonzero(sizes).tolist(), np.cumsum(sizes[sizes > 0]).tolist()
    ):
        yield leaf, sorted_rows[end - sizes[leaf] : end]


def _top_k_threshold(scores: np.ndarray, count: int) -> np.ndarray:
    """Return an upper bound on the ``count``-th smallest score in each column.

    Sorting the minimums of a few groups of targets is much faster than sorting all scores.
    """
    if count == 1:
        return scores.min(axis=0)
    num_groups = min(4 * count, len(scores))
    truncated = scores[: len(scores) // num_groups * num_groups]
    return np.sort(truncated.reshape(-1, num_groups, scores.shape[1]).min(axis=0).T)[
        :, count - 1
    ]
