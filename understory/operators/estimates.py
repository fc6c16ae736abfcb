"""Low-cost estimates for sizing canopy clustering jobs and choosing radii."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.functions.batches import to_matrix
from understory.functions.search import row_distances
from understory.functions.vectors import fingerprint
from understory.operators.sampling import sample_rows
from understory.settings import DEFAULT_SEED
from understory.workspace import checkpoint

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

RING_ROWS = 4_096


def count_distinct_vectors(points: DataFrame, key: str) -> DataFrame:
    """Return the exact row count ``n`` and the ``distinct_estimate`` of vectors per ``key``.

    The table-wide ``overall_estimate`` comes from the union of the per-group HyperLogLog sketches,
    so the points are scanned once.
    """
    sketch = F.hll_sketch_agg(fingerprint("features"), SKETCH_BITS)
    groups = checkpoint(
        points.groupBy(key).agg(F.count("*").alias("n"), sketch.alias("sketch"))
    )
    overall_estimate = groups.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).scalar()
    group_estimate = F.hll_sketch_estimate("sketch").alias("distinct_estimate")
    return groups.select(
        key, "n", group_estimate, overall_estimate.alias("overall_estimate")
    )


def estimate_distance_quantiles(
    points: DataFrame,
    percents: Sequence[int],
    width: int,
    rank_error: float = 0.001,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the pairwise ``distance`` between different points at each percentile ``pct``.

    Sampled points are hash-partitioned into randomly ordered rings, and each point is paired with
    the next few in its ring. The work is constant for large tables, and the result is effectively
    exact for very small ones.

    ``rank_error`` bounds the standard error of an estimate's rank, as a fraction of all pairs. The
    variance is at most 1 / (4 x pairs) from sampling pairs and 1 / (2 x points) from sampling
    points, and the variance budget is split evenly between the two.
    """
    if not 0 < rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, got {rank_error}")
    num_points = max(points.count(), 1)
    sample_size = min(num_points, math.ceil(1 / rank_error**2))
    pairs_per_point = math.ceil(0.5 / rank_error**2 / sample_size)

    def compute_ring_distances(ring: pa.Table) -> pa.Table:
        vectors = to_matrix(ring.sort_by("seat")["features"], width)
        offsets = range(1, min(pairs_per_point + 1, len(vectors)))
        distances = [
            row_distances(vectors, np.roll(vectors, offset, axis=0))
            for offset in offsets
        ]
        return pa.table({"distance": np.concatenate([np.empty(0), *distances])})

    shuffle_key = F.xxhash64(F.lit("seat"), F.lit(seed), "id").alias("seat")
    sampled = sample_rows(points, sample_size / num_points, seed).select(
        "features", shuffle_key
    )
    rings = sampled.groupBy(F.pmod("seat", F.lit(math.ceil(sample_size / RING_ROWS))))
    probabilities = [pct / 100 for pct in percents]
    quantiles = F.percentile_approx(
        "distance", probabilities, math.ceil(4 / rank_error)
    )
    estimates = rings.applyInArrow(compute_ring_distances, "distance double").agg(
        quantiles.alias("distance")
    )
    estimates = estimates.withColumn("pct", F.lit(list(percents)))
    return estimates.select(F.inline(F.arrays_zip("pct", "distance")))
