"""Canopy leader selection.

In ascending ``id`` order, a point becomes a leader unless an earlier leader is within the radius.

The rule is defined sequentially but can be parallelized with identical results. Each point depends
only on earlier points, so each round resolves the earliest remaining rows independently, then uses
their leaders to prune candidates across the whole table. Dense data finishes in a few small rounds.
When most points are leaders, rounds grow geometrically and are resolved per tile or, for vectors
with too many dimensions to tile, on the graph of neighbor pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from understory import limits
from understory.functions.batches import cast_to_schema, to_matrix
from understory.functions.kdtree import KdTree
from understory.functions.search import VectorIndex, to_inclusive_radius, row_distances
from understory.operators.features import deduplicate_points
from understory.operators.proximity import prune_within_radius, radius_join
from understory.operators.sizing import (
    max_broadcast_vectors,
    max_task_rows,
    num_partitions,
    ensure_parallelism,
)
from understory.operators.tiles import (
    Routing,
    PartitionSample,
    group_by_task,
    route_rows,
)
from understory.workspace import checkpoint

log = logging.getLogger(__name__)

# Each round prunes the next, so rows in a round have at most roughly this many close neighbors.
ROUND_GROWTH_FACTOR = 64
CUTOFF_SAMPLE_ROWS = 64

# Halo widths to try, as multiples of the radius, and the maximum average tile copies per row.
HALO_RADIUS_FACTORS = (5.0, 1.01)
MAX_HALO_REPLICATION = 6

# Iteration limit for resolving a round's neighbor pairs; rows in longer chains remain candidates.
MAX_PAIR_ITERATIONS = 6

# Use a brute-force scan when the rows' pairwise differences contain at most this many values.
DIRECT_SCAN_VALUES = 32_768


class RoundResult(NamedTuple):
    """Result of one round of leader selection."""

    leaders: DataFrame
    # Remaining candidates, before pruning; None if the round resolved all of them.
    open_rows: DataFrame | None
    # Whether so many rows became leaders that rounds of this size make little progress.
    sparse: bool
    # Number of leaders held in driver memory rather than in a checkpoint.
    held_rows: int
    # Whether long chains of neighbors stalled the round; a sequential scan handles those best.
    chained: bool = False


def select_leaders(points: DataFrame, radius: float, width: int) -> DataFrame:
    """Return the canopy leaders, with ``id`` as ``canopy_id`` and ``features`` as ``center``.

    Leaders are at least ``radius`` apart, and every other point equals an earlier leader or is
    closer than ``radius`` to one. The result is independent of the input partitioning.
    """
    return reduce(DataFrame.unionByName, iter_leader_rounds(points, radius, width))


def iter_leader_rounds(
    points: DataFrame, radius: float, width: int
) -> Iterator[DataFrame]:
    """Yield the leaders one round at a time, so that callers can stop early."""
    candidates = points
    remaining = math.inf
    round_size = limits.FIRST_WAVE_ROWS
    driver_rows = 0
    has_long_chains = False
    while remaining:
        result = None
        if min(round_size, remaining) > limits.MIN_TASK_ROWS:
            in_round = (
                F.lit(True)
                if remaining <= round_size
                else _id_prefix_condition(candidates, round_size)
            )
            result = _resolve_by_tile(candidates, in_round, radius, width)
            if result is None and not has_long_chains:
                result = _resolve_by_pairs(candidates, in_round, radius, width)
        if result is None:
            round_size = min(round_size, max_task_rows(width))
            result = _resolve_in_single_task(
                candidates, min(round_size, remaining + 1), radius, width
            )
        driver_rows = driver_rows + result.held_rows
        has_long_chains = result.chained
        yield (
            result.leaders
            if driver_rows <= max_broadcast_vectors(width)
            else checkpoint(result.leaders)
        )
        if result.open_rows is None:
            return
        centers = result.leaders.select("canopy_id", "center")
        candidates = checkpoint(
            prune_within_radius(result.open_rows, centers, radius, width)
        )
        prev_remaining = remaining
        remaining = candidates.count()
        log.info(
            "radius %g: %d candidates remain after a wave of %d",
            radius,
            remaining,
            round_size,
        )
        # Grow the round if progress stalls, or if a larger one would finish the rest in one task.
        if (
            result.sparse
            or remaining > prev_remaining / 2
            or remaining <= limits.MIN_TASK_ROWS
        ):
            round_size *= ROUND_GROWTH_FACTOR


def as_leaders(points: DataFrame) -> DataFrame:
    """Rename ``id`` to ``canopy_id`` and ``features`` to ``center`` to match the leader schema."""
    other_cols = [name for name in points.columns if name not in ("id", "features")]
    return points.select(
        F.col("id").alias("canopy_id"), F.col("features").alias("center"), *other_cols
    )


def select_local_leaders(table: pa.Table, radius: float, width: int) -> pa.Table:
    """Return the leaders of an in-memory table whose points depend on no points outside it."""
    sorted_table = table.sort_by("id")
    vectors = to_matrix(sorted_table["features"], width)
    leaders, _ = _scan(
        vectors, np.arange(len(vectors)), np.zeros(len(vectors), bool), radius
    )
    return sorted_table.take(leaders)


def _scan(
    vectors: np.ndarray, indices: np.ndarray, uncertain_mask: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the leader rule to ``indices`` in order; return the leader and unresolved indices.

    Rows flagged in ``uncertain_mask`` may have an earlier neighbor outside this task. They can be
    pruned but cannot become leaders, and the flag propagates to their later neighbors.
    """
    max_distance = to_inclusive_radius(radius)
    if len(indices) * (len(indices) - 1) * vectors.shape[1] <= DIRECT_SCAN_VALUES:
        adjacency = np.triu(
            row_distances(vectors[indices, None], vectors[None, indices])
            <= max_distance,
            1,
        )
        pruned = np.zeros(len(indices), bool)
        uncertain = uncertain_mask[indices]
        for row in np.flatnonzero(adjacency.any(axis=1)):
            if not pruned[row]:
                target_mask = uncertain if uncertain[row] else pruned
                target_mask[adjacency[row]] = True
        return indices[~pruned & ~uncertain], indices[~pruned & uncertain]

    left, right = np.split(indices, [len(indices) // 2])
    leaders, unresolved = _scan(vectors, left, uncertain_mask, radius)
    right = right[~VectorIndex(vectors[leaders]).covers(vectors[right], max_distance)]
    if len(unresolved):
        uncertain_mask[right] |= VectorIndex(vectors[unresolved]).covers(
            vectors[right], max_distance
        )
    right_leaders, right_unresolved = _scan(vectors, right, uncertain_mask, radius)
    return np.concatenate([leaders, right_leaders]), np.concatenate(
        [unresolved, right_unresolved]
    )


def _id_prefix_condition(candidates: DataFrame, size: int) -> Column:
    """Return a predicate that selects approximately the first ``size`` candidates by ``id``."""
    sample_df = candidates.select("id").sample(
        min(CUTOFF_SAMPLE_ROWS / size, 1.0), seed=0
    )
    prefix_df = sample_df.orderBy("id").limit(CUTOFF_SAMPLE_ROWS)
    cutoff_df = prefix_df.agg(
        F.when(F.count("*") == CUTOFF_SAMPLE_ROWS, F.max("id")).alias("last")
    )
    return F.coalesce(F.col("id") <= checkpoint(cutoff_df).scalar(), F.lit(True))


def _resolve_in_single_task(
    candidates: DataFrame, size: int, radius: float, width: int
) -> RoundResult:
    """Resolve the first ``size`` candidates by ``id`` in a single task."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            leaders = select_local_leaders(
                pa.Table.from_batches(batch_list), radius, width
            )
            input_count = pa.repeat(sum(map(len, batch_list)), leaders.num_rows)
            yield from leaders.append_column("_seen", input_count).to_batches()

    # Each partition emits its own first `size` rows, so prefilter when there are many partitions.
    prefilter = num_partitions(candidates) * size > limits.MERGED_ROWS
    input_df = (
        candidates.where(_id_prefix_condition(candidates, 2 * size))
        if prefilter
        else candidates
    )
    round_df = input_df.orderBy("id").limit(size).coalesce(1)
    schema = StructType([*candidates.schema, StructField("_seen", LongType())])
    collected = round_df.mapInArrow(resolve_partition, schema).toArrow()
    all_resolved = not prefilter and (
        not collected.num_rows or collected["_seen"][0].as_py() < size
    )
    leaders_df = candidates.sparkSession.createDataFrame(
        collected.drop_columns("_seen")
    )
    remaining_df = None if all_resolved else candidates
    return RoundResult(
        as_leaders(leaders_df),
        remaining_df,
        collected.num_rows > size / 4,
        collected.num_rows,
    )


def _resolve_by_tile(
    candidates: DataFrame, in_round: Column, radius: float, width: int
) -> RoundResult | None:
    """Resolve nearly all of a large round in one shuffle; unresolved rows remain candidates.

    Each tile is scanned together with a halo of surrounding points. Dependency chains are short, so
    uncertainty at the halo boundary rarely propagates into the tile. Returns None if the points are
    too close together, given their dimensionality, to be tiled.
    """
    round_df = candidates.where(in_round)
    plan = _plan_halos(round_df, radius, width)
    if plan is None:
        return None
    tree, halo = plan
    schema = StructType([*round_df.schema, StructField("_leads", BooleanType())])

    def route(batch: pa.RecordBatch) -> Routing:
        return Routing(*tree.within_reach(to_matrix(batch["features"], width), halo))

    def resolve_tile(table: pa.Table) -> pa.Table:
        tile_id = table["task"][0].as_py()
        sorted_table = table.drop_columns("task").sort_by("id")
        vectors = to_matrix(sorted_table["features"], width)
        row_indices, leaf_ids = tree.within_reach(vectors, (halo - radius) * 0.99)
        uncertain_mask = (
            np.bincount(row_indices[leaf_ids == tile_id], minlength=len(vectors)) == 0
        )
        leaders, unresolved = _scan(
            vectors, np.arange(len(vectors)), uncertain_mask, radius
        )
        retained = np.concatenate([leaders, unresolved])
        flagged = sorted_table.take(retained).append_column(
            "_leads", [np.arange(len(retained)) < len(leaders)]
        )
        return cast_to_schema(
            flagged.filter(tree.home(vectors[retained]) == tile_id), schema
        )

    tiles = group_by_task(route_rows(round_df, route), tree.leaves)
    flagged_df = checkpoint(tiles.applyInArrow(resolve_tile, schema))
    leaders_df = as_leaders(flagged_df.where("_leads").drop("_leads"))
    unresolved_df = flagged_df.where("NOT _leads").drop("_leads")
    remaining_df = unresolved_df.unionByName(candidates.where(~in_round))
    return RoundResult(
        leaders_df,
        None if remaining_df.isEmpty() else remaining_df,
        sparse=True,
        held_rows=0,
    )


def _resolve_by_pairs(
    candidates: DataFrame, in_round: Column, radius: float, width: int
) -> RoundResult:
    """Resolve a large round on its sparse graph of neighbor pairs, built by a distributed join.

    In each iteration, rows with no earlier neighbor become leaders and prune their later neighbors.
    """
    deduped_df = deduplicate_points(candidates.where(in_round), width)
    round_df = checkpoint(deduped_df.select(*candidates.columns))
    targets_df = round_df.selectExpr("id AS earlier", "features AS center")
    neighbors_df = radius_join(
        ensure_parallelism(round_df.select("id", "features")),
        targets_df,
        to_inclusive_radius(radius),
        width,
    )
    pairs_df = checkpoint(neighbors_df.where("earlier < id").select("id", "earlier"))
    for _ in range(MAX_PAIR_ITERATIONS):
        if pairs_df.isEmpty():
            break
        leader_pairs_df = pairs_df.join(
            pairs_df.selectExpr("id AS earlier"), "earlier", "left_anti"
        )
        pruned_ids = checkpoint(leader_pairs_df.select("id").distinct())
        round_df = round_df.join(pruned_ids, "id", "left_anti")
        pairs_df = pairs_df.join(pruned_ids, "id", "left_anti")
        pairs_df = checkpoint(
            pairs_df.join(pruned_ids.toDF("earlier"), "earlier", "left_anti")
        )
    leaders_df = as_leaders(checkpoint(round_df.join(pairs_df, "id", "left_anti")))
    remaining_df = round_df.join(pairs_df, "id", "left_semi").unionByName(
        candidates.where(~in_round)
    )
    return RoundResult(
        leaders_df,
        None if remaining_df.isEmpty() else remaining_df,
        True,
        0,
        not pairs_df.isEmpty(),
    )


def _plan_halos(
    round_df: DataFrame, radius: float, width: int
) -> tuple[KdTree, float] | None:
    """Return a tiling and the widest halo within the task and shuffle limits, or None."""
    sample = PartitionSample.draw(round_df.select("features"), width)
    vectors = to_matrix(sample.rows["features"], width)
    tree = sample.fit_tree(vectors)
    max_replication = min(MAX_HALO_REPLICATION, (tree.leaves + 1) / 2)
    # Use a small subsample to reject oversized halos before routing the whole sample.
    subsample = vectors[:: 1 + len(vectors) // CUTOFF_SAMPLE_ROWS]
    for halo in (radius * factor for factor in HALO_RADIUS_FACTORS):
        if len(tree.within_reach(subsample, halo)[0]) <= max_replication * len(
            subsample
        ):
            tile_sizes = sample.loads(tree.within_reach(vectors, halo)[1], tree.leaves)
            if tile_sizes.max() <= MAX_HALO_REPLICATION * max_task_rows(width):
                return tree, halo
    return None
