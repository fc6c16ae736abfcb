"""Sequential NumPy reference implementations of clustering, sharing no code with the library.

Points are the rows of a matrix, in priority order, and are identified by row index.
"""

from typing import NamedTuple

import numpy as np


def distances(points, other_points):
    return np.sqrt(
        sum(np.subtract.outer(x, y) ** 2 for x, y in zip(points.T, other_points.T))
    )


def leaders(points, t2):
    candidates = np.arange(len(points))
    leader_ids = []
    while len(candidates):
        leader_ids.append(int(candidates[0]))
        dists = distances(points[candidates], points[candidates[:1]])[:, 0]
        candidates = candidates[(dists >= t2) & (dists > 0)]
    return leader_ids


def assign_canopies(points, t1, t2, leader_ids=None):
    """Return, for each point, the leader indices of the canopies it belongs to."""
    leader_ids = np.array(
        leaders(points, t2) if leader_ids is None else leader_ids, int
    )
    memberships = []
    for dists in distances(points, points[leader_ids]):
        if (dists == 0).any():
            memberships.append(set(leader_ids[dists == 0].tolist()))
        else:
            end = np.flatnonzero(dists < t2)[0] + 1
            memberships.append(set(leader_ids[:end][dists[:end] <= t1].tolist()))
    return memberships


def assign_local_canopies(points, shards, t1, t2):
    memberships = [None] * len(points)
    for shard in set(shards):
        shard_rows = [row for row, row_shard in enumerate(shards) if row_shard == shard]
        for row, canopies in zip(
            shard_rows, assign_canopies(points[shard_rows], t1, t2)
        ):
            memberships[row] = {shard_rows[leader] for leader in canopies}
    return memberships


def assign_merged_canopies(points, shards, t1, t2):
    first_row_by_vector = {}
    for row, point in enumerate(points):
        first_row_by_vector.setdefault(tuple(point), row)
    rows = list(first_row_by_vector.values())
    local_memberships = assign_local_canopies(
        points[rows], [shards[row] for row in rows], t1, t2
    )
    local_leaders = sorted(set().union(*local_memberships))
    merged = dict(
        zip(local_leaders, assign_canopies(points[rows][local_leaders], t1, t2))
    )
    memberships = [
        {rows[local_leaders[i]] for leader in canopies for i in merged[leader]}
        for canopies in local_memberships
    ]
    canopies_by_vector = dict(zip(first_row_by_vector, memberships))
    return [canopies_by_vector[tuple(point)] for point in points]


def nearest(points, centers):
    return distances(points, centers).argmin(axis=1)


def squared_cost(points, centers):
    return float((distances(points, np.array(centers)).min(axis=1) ** 2).sum())


def first_shared(memberships):
    def assign_labels(points, centers):
        labels = nearest(points, centers)
        for cluster in reversed(range(len(centers))):
            matching_rows = np.flatnonzero((points == centers[cluster]).all(axis=1))
            center_canopies = set().union(*(memberships[row] for row in matching_rows))
            labels[
                [
                    row
                    for row, canopies in enumerate(memberships)
                    if canopies & center_canopies
                ]
            ] = cluster
        return labels

    return assign_labels


def nearest_shared(memberships, t1):
    def assign_labels(points, centers):
        dists = distances(points, centers)
        labels = dists.argmin(axis=1)
        for row, canopies in enumerate(memberships):
            shares_canopy = (dists[list(canopies)] <= t1).any(axis=0)
            if shares_canopy.any():
                labels[row] = np.where(shares_canopy, dists[row], np.inf).argmin()
        return labels

    return assign_labels


class KMeansStep(NamedTuple):
    centers: np.ndarray
    labels: np.ndarray
    n: np.ndarray
    cost: np.ndarray
    moved: np.ndarray


def kmeans(points, centers, iterations=10, rule=nearest, epsilon=1e-4):
    steps, centers = [], np.array(centers, float)
    while len(steps) < iterations and not (steps and steps[-1].moved.sum() < epsilon):
        labels = rule(points, centers)
        means = centers.copy()
        cost = np.zeros(len(centers))
        for cluster in set(labels.tolist()):
            means[cluster] = points[labels == cluster].mean(axis=0)
            cost[cluster] = distances(
                points[labels == cluster], centers[[cluster]]
            ).sum()
        sizes = np.bincount(labels, minlength=len(centers))
        steps.append(
            KMeansStep(
                means, labels, sizes, cost, np.linalg.norm(means - centers, axis=1)
            )
        )
        centers = means
    return steps


def connected_components(points, radius):
    """Label each point with the smallest row index in its connected component."""
    adjacency = distances(points, points) < radius
    labels = np.full(len(points), -1)
    for root in range(len(points)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def decayed_kmeans(daily_batches, centers):
    centers = np.array(centers, float)
    weights = np.zeros(len(centers))
    counts = np.zeros(len(centers), int)
    for points in map(np.array, daily_batches):
        weights /= 2
        labels = nearest(points, centers)
        for cluster in set(labels.tolist()):
            members = points[labels == cluster]
            centers[cluster] = weights[cluster] * centers[cluster] + members.sum(axis=0)
            weights[cluster] += len(members)
            centers[cluster] /= weights[cluster]
            counts[cluster] += len(members)
    return centers, weights, counts
