"""Compute the elbow curve: k-means cost as a function of the number of clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.functions.batches import to_vectors
from understory.functions.search import VectorIndex
from understory.operators.centers import Centers
from understory.operators.kmeans import KMeansRun, ScoredModel, fit_batch, score
from understory.operators.nearest import with_nearest_center
from understory.operators.sampling import sample_initial_centers
from understory.operators.sizing import max_broadcast_vectors, repartition_for_cache
from understory.settings import DEFAULT_SEED
from understory.workspace import cached

# A model has converged once another update would reduce its cost by at most this fraction.
MIN_RELATIVE_GAIN = 0.005
CORESET_SIZE = 320
TRIALS_PER_CENTER = 6


def compute_elbow_curve(
    points: DataFrame, max_k: int, width: int, seed: int = DEFAULT_SEED
) -> list[ScoredModel]:
    """Fit a converged model for each k from 1 to ``max_k``, capped at the distinct vector count.

    One pass summarizes the points into a fixed-size weighted coreset, which provides good initial
    centers. All models are then refined together on the full table. No cluster is left empty, and a
    model that costs more than the previous one is reinitialized from it, so cost never increases
    with k.
    """
    with cached(
        repartition_for_cache(points.select("id", "features"), width)
    ) as cached_points:
        pending = _init_greedy_kmeans_pp(
            _build_coreset(cached_points, max_k, width, seed), max_k, seed
        )
        curve: list[ScoredModel] = []
        while pending:
            results, pending = score(cached_points, pending), []
            for result in results:
                centers, sizes = result.centers, result.totals.n
                if not sizes.all():
                    pending.append(
                        _add_farthest_points(
                            cached_points, centers.vectors[sizes > 0], len(centers)
                        )
                    )
                elif result.gain > MIN_RELATIVE_GAIN and _has_center_shift(result):
                    pending.append(result.updated())
                elif pending:
                    pending.append(centers)
                elif curve and result.cost > curve[-1].cost:
                    pending.append(
                        _add_farthest_points(
                            cached_points, curve[-1].centers.vectors, len(centers)
                        )
                    )
                else:
                    curve.append(result)
    return curve


def _has_center_shift(result: ScoredModel) -> bool:
    """Return whether an update would move the centers by more than floating-point error."""
    return not np.allclose(
        result.updated().vectors, result.centers.vectors, rtol=1e-12, atol=0
    )


def _build_coreset(
    points: DataFrame, min_size: int, width: int, seed: int
) -> pa.RecordBatch:
    """Assign points to a bounded set of distinct vectors and return each cluster's mean and weight."""
    sample_size = min(points.count(), CORESET_SIZE, max_broadcast_vectors(width))
    if not sample_size:
        return pa.record_batch({"features": to_vectors(np.empty((0, width)))})
    sampled = sample_initial_centers(points, sample_size, [seed], width)[
        seed
    ].centers.vectors
    (scored,) = score(
        points,
        [_add_farthest_points(points, np.unique(sampled + 0.0, axis=0), min_size)],
    )
    means = scored.totals.means(scored.centers).vectors
    # The mean of identical vectors must equal that vector exactly, with no rounding error.
    means = np.where(scored.totals.cost[:, None] == 0, scored.centers.vectors, means)
    return pa.record_batch({"features": to_vectors(means), "weight": scored.totals.n})


def _init_greedy_kmeans_pp(
    coreset: pa.RecordBatch, max_k: int, seed: int
) -> list[Centers]:
    """Return initial centers for each k using greedy k-means++.

    Each set extends the previous one with the best of a few candidates sampled in proportion to cost.
    """
    if not len(coreset):
        return []
    vectors = np.stack(coreset["features"].to_numpy(False))
    weights = coreset["weight"].to_numpy()
    rng = np.random.default_rng(seed % 2**32)
    initial_centers = [Centers.numbered([np.average(vectors, axis=0, weights=weights)])]
    while len(initial_centers) < min(max_k, len(coreset)):
        current = initial_centers[-1].vectors
        costs = weights * VectorIndex(current).nearest(vectors).distances ** 2
        candidates = vectors[
            rng.choice(len(coreset), TRIALS_PER_CENTER, p=costs / costs.sum())
        ]
        trials = [
            fit_batch(coreset, KMeansRun(Centers.numbered([*current, candidate])))
            for candidate in candidates
        ]
        initial_centers.append(
            min(trials, key=lambda run: run.last_totals.squared_cost.sum()).centers
        )
    return initial_centers


def _add_farthest_points(points: DataFrame, vectors: np.ndarray, k: int) -> Centers:
    """Add the point farthest from ``vectors`` until there are ``k`` or no distinct points remain."""
    while len(vectors) < k:
        labeled = with_nearest_center(
            points, Centers.numbered(vectors), vectors.shape[1]
        )
        farthest = (
            labeled.where("distance > 0").orderBy(F.desc("distance"), "id").first()
        )
        if farthest is None:
            break
        vectors = np.vstack([vectors, farthest.features])
    return Centers.numbered(vectors)
