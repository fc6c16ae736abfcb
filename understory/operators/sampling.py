"""Seeded sampling that is independent of storage layout and partitioning.

Random values come from hashing the seed with each row's ``id``, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from understory.functions.batches import to_matrix
from understory.operators.centers import Centers, Model
from understory.operators.sizing import max_broadcast_vectors
from understory.workspace import checkpoint


class InitialCenters(NamedTuple):
    """Initial centers and the ids of the rows they were sampled from.

    If there are too many centers to broadcast, they remain a DataFrame with the ids in its ``id``
    column.
    """

    centers: Model
    ids: list | None

    def first(self, k: int) -> InitialCenters:
        """Return the first ``k`` centers, equivalent to sampling ``k`` rows with the same seed."""
        if isinstance(self.centers, DataFrame):
            return InitialCenters(self.centers.where(F.col("cluster_id") < k), None)
        return InitialCenters(Centers.numbered(self.centers.vectors[:k]), self.ids[:k])


def count_points(points: DataFrame, weight_column: str | None = None) -> int:
    """Return the row count, or the sum of ``weight_column`` if given."""
    return (
        points.agg(F.sum(weight_column)).first()[0] or 0
        if weight_column
        else points.count()
    )


def sample_k_points(
    points: DataFrame, k: int, seeds: Sequence[int], weight_column: str | None = None
) -> DataFrame:
    """Sample ``k`` points per ``seed`` uniformly without replacement, with ``cluster_id`` from 0.

    Each point gets an exponentially distributed arrival time, and the ``k`` earliest are selected.
    A row of weight w represents w points, so it can be sampled up to w times. Rows that arrive
    after a cutoff are filtered out during the scan; the probability that fewer than ``k`` remain is
    below 1e-20.
    """
    total = count_points(points, weight_column)
    if total < k:
        raise ValueError(f"cannot draw {k} starting centers from {total} points")
    fraction = (k + 10 * math.sqrt(k) + 100) / total
    cutoff = -math.log1p(-fraction) if fraction < 1 else math.inf
    weight_sql = weight_column or "1"

    def interarrival_sql(copy_index: str) -> str:
        return f"-ln({_uniform_sql(f'seed, id, {copy_index}')}) / ({weight_sql} - {copy_index})"

    candidates = (
        points.withColumn(
            "seed", F.explode(F.lit(sorted(set(seeds))).cast("array<bigint>"))
        )
        .where(F.expr(interarrival_sql("0L")) <= cutoff)
        .withColumn(
            "_copy", F.expr(f"explode(sequence(0L, least({weight_sql}, {k}) - 1))")
        )
    )
    arrival_time = F.sum(F.expr(interarrival_sql("_copy"))).over(
        Window.partitionBy("seed", "id").orderBy("_copy")
    )
    with_arrival = candidates.repartition("seed").withColumn("_arrival", arrival_time)
    rank = F.row_number().over(Window.partitionBy("seed").orderBy("_arrival", "id"))
    sampled = with_arrival.withColumn("_place", rank).where(F.col("_place") <= k)
    return sampled.selectExpr(
        "seed", "bigint(_place - 1) AS cluster_id", "id", "features"
    )


def sample_initial_centers(
    points: DataFrame,
    k: int,
    seeds: Sequence[int],
    width: int,
    weight_column: str | None = None,
) -> dict[int, InitialCenters]:
    """Return the initial centers for each seed, sampled with :func:`sample_k_points`."""
    sampled = sample_k_points(points, k, seeds, weight_column)
    if k > max_broadcast_vectors(width):
        checkpointed = checkpoint(
            sampled.withColumnRenamed("features", "center").hint("rebalance")
        )
        return {
            seed: InitialCenters(checkpointed.where(F.col("seed") == seed), None)
            for seed in seeds
        }
    sampled = sampled.toArrow().sort_by("cluster_id")
    centers_by_seed = {}
    for seed in seeds:
        rows = sampled.filter(pc.equal(sampled["seed"], seed))
        centers = Centers.numbered(to_matrix(rows["features"], width))
        centers_by_seed[seed] = InitialCenters(centers, rows["id"].to_pylist())
    return centers_by_seed


def sample_rows(points: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``."""
    return (
        points.where(F.expr(_uniform_sql(f"{seed}L, id")) < fraction)
        if fraction < 1
        else points
    )


def _uniform_sql(keys: str) -> str:
    """Return SQL for a uniform value strictly between 0 and 1, derived by hashing ``keys``."""
    return f"((shiftrightunsigned(xxhash64({keys}), 12) + 0.5D) / {2**52})"
