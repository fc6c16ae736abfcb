"""Canopy membership.

A point's owner is the first leader, in leader order, inside the tight radius. A point equal to a
leader belongs only to that canopy. Any other point belongs to the canopy of each leader within the
loose radius, up to and including its owner.

Owners are found first, since few leaders lie within the tight radius of a point. The loose-radius
search runs only for points that differ from their owner, so the cost stays linear when most points
are leaders.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.functions.batches import small_frame, with_batch_columns
from understory.functions.search import MatchPairs, to_inclusive_radius
from understory.functions.vectors import aggregate_per_dimension
from understory.operators.leaders import select_leaders
from understory.operators.proximity import radius_join, shuffled_radius_join
from understory.operators.sizing import repartition_for_cache, ensure_parallelism
from understory.operators.targets import Targets, matches_field
from understory.settings import Radii
from understory.workspace import checkpoint


def build_canopies(points: DataFrame, radii: Radii, width: int) -> DataFrame:
    """Select leaders from ``points`` in ``id`` order and add each point's ``canopies``.

    ``points`` is read several times, so it should be a table scan or a checkpoint.
    """
    leaders = select_leaders(points.select("id", "features"), radii.t2, width)
    return with_canopies(ensure_parallelism(points), leaders, radii, width)


def with_canopy_ids(points: DataFrame, radii: Radii, width: int) -> DataFrame:
    """Like :func:`build_canopies`, but add only each point's ``canopy_ids``."""
    leaders = select_leaders(points.select("id", "features"), radii.t2, width)
    joined = with_canopies(repartition_for_cache(points, width), leaders, radii, width)
    return joined.withColumn("canopy_ids", F.col("canopies.canopy_id")).drop("canopies")


def with_leader_vectors(
    points: DataFrame, radii: Radii, width: int, name: str = "leaders"
) -> DataFrame:
    """Like :func:`build_canopies`, but add only each point's leader vectors, as column ``name``."""
    leaders = select_leaders(points.select("id", "features"), radii.t2, width)
    leaders = leaders.withColumn("leader", F.col("center"))
    joined = with_canopies(repartition_for_cache(points, width), leaders, radii, width)
    return joined.withColumn(name, F.col("canopies.leader")).drop("canopies")


def with_canopies(
    points: DataFrame, leaders: DataFrame, radii: Radii, width: int
) -> DataFrame:
    """Add ``canopies``: the ``distance`` and leader columns of each membership, owner last.

    Every point must have an owner in ``leaders``, which are ordered by ``canopy_id``.
    """
    if (
        joined := _with_canopies_by_broadcast(points, leaders, radii, width)
    ) is not None:
        return joined
    member = F.struct("distance", *leaders.drop("center").columns).alias("member")
    sorted_members = F.sort_array(F.collect_list(F.struct("canopy_id", member)))
    members = _find_members_by_shuffle(points, leaders, radii, width)
    canopy_lists = members.groupBy("id").agg(sorted_members["member"].alias("canopies"))
    return points.join(canopy_lists, "id").select(*points.columns, "canopies")


def canopy_members(
    points: DataFrame, leaders: DataFrame, radii: Radii, width: int
) -> DataFrame:
    """Return one row per membership: the point's ``id``, ``distance`` and the leader's columns."""
    joined = _with_canopies_by_broadcast(
        points.select("id", "features"), leaders, radii, width
    )
    if joined is None:
        return _find_members_by_shuffle(points, leaders, radii, width)
    return joined.select("id", F.inline("canopies"))


def find_canopy_owners(
    points: DataFrame, leaders: DataFrame, radius: float, width: int
) -> DataFrame:
    """Return each point's ``id`` and the ``canopy_id`` of the first leader closer than ``radius``."""
    pairs = radius_join(
        points.select("id", "features"), leaders, to_inclusive_radius(radius), width
    )
    return pairs.groupBy("id").agg(F.min("canopy_id").alias("canopy_id"))


def build_canopy_lists(
    points: pa.RecordBatch | pa.Table, leaders: Targets, radii: Radii
) -> pa.ListArray:
    """Build the ``canopies`` column for one batch of points."""
    vectors = leaders.vectors_of(points)
    owners = _find_owners(vectors, leaders, radii.t2)
    matches = [owners]
    non_leaders = owners.select(owners.distances > 0)
    for offset, index in leaders.by_age:
        non_leaders = non_leaders.select(non_leaders.targets > offset)
        rows, targets, distances = index.within(vectors[non_leaders.rows], radii.t1)
        loose_pairs = MatchPairs(non_leaders.rows[rows], offset + targets, distances)
        matches.append(
            loose_pairs.select(loose_pairs.targets < non_leaders.targets[rows])
        )
    pairs = MatchPairs.concat(matches)
    order = np.argsort(pairs.rows * len(leaders.vectors) + pairs.targets, kind="stable")
    return leaders.as_lists(pairs.select(order), len(vectors))


def _find_owners(vectors: np.ndarray, leaders: Targets, radius: float) -> MatchPairs:
    """Find each vector's first leader closer than ``radius``.

    A vector equal to a leader has no other leader within that radius.
    """
    matches = []
    unmatched_rows = np.arange(len(vectors))
    for offset, index in leaders.by_age:
        tight_pairs = index.within(vectors[unmatched_rows], to_inclusive_radius(radius))
        first_leader = np.full(len(unmatched_rows), len(index.targets))
        np.minimum.at(first_leader, tight_pairs.rows, tight_pairs.targets)
        rows, targets, distances = tight_pairs.select(
            tight_pairs.targets == first_leader[tight_pairs.rows]
        )
        matches.append(MatchPairs(unmatched_rows[rows], offset + targets, distances))
        unmatched_rows = unmatched_rows[first_leader == len(index.targets)]
    return MatchPairs.concat(matches)


def _with_canopies_by_broadcast(
    points: DataFrame, leaders: DataFrame, radii: Radii, width: int
) -> DataFrame | None:
    local_leaders = Targets.if_small(leaders, width)
    if local_leaders is None:
        return None

    def match_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [build_canopy_lists(batch, local_leaders, radii)]

    return with_batch_columns(
        points,
        [matches_field("canopies", leaders)],
        match_batch,
        local_leaders.batch_rows,
    )


def _find_members_by_shuffle(
    points: DataFrame, leaders: DataFrame, radii: Radii, width: int
) -> DataFrame:
    points = points.select("id", "features")
    leader_columns = leaders.drop("center").columns
    tight_pairs = shuffled_radius_join(
        points, leaders, to_inclusive_radius(radii.t2), width
    )
    owner = F.min_by(F.struct("distance", *leader_columns), "canopy_id").alias("owner")
    owners = checkpoint(tight_pairs.groupBy("id").agg(owner).select("id", "owner.*"))
    non_leaders = owners.where("distance > 0").selectExpr("id", "canopy_id AS _owner")
    loose_pairs = shuffled_radius_join(
        checkpoint(points.join(non_leaders, "id")), leaders, radii.t1, width
    )
    return owners.unionByName(loose_pairs.where("canopy_id < _owner").drop("_owner"))


def summarize_canopies(points_with_canopies: DataFrame, width: int) -> DataFrame:
    """Compute each canopy's size ``n``, exclusive member count, ``radius`` and ``centroid``."""
    members = points_with_canopies.select(
        "features", (F.size("canopies") == 1).alias("exclusive"), F.inline("canopies")
    )
    return members.groupBy("canopy_id").agg(
        F.count("*").alias("n"),
        F.count_if("exclusive").alias("n_exclusive"),
        F.max("distance").alias("radius"),
        aggregate_per_dimension("avg", "features", width).alias("centroid"),
    )


def compute_canopy_overlaps(points_with_canopies: DataFrame) -> DataFrame:
    """Compute ``n_shared`` and the Jaccard index for each pair of canopies with a common member.

    Pairs are generated once per distinct set of canopies, not once per point. These sets are small,
    since leader spacing limits how many leaders fit within the loose radius of a point.
    """
    canopy_sets = checkpoint(
        points_with_canopies.groupBy(F.col("canopies.canopy_id").alias("ids")).count()
    )
    members = canopy_sets.select(
        "ids", "count", F.posexplode("ids").alias("place", "canopy_a")
    )
    sizes = members.groupBy("canopy_a").agg(F.sum("count").alias("size_a"))
    subsequent_ids = F.slice("ids", F.col("place") + 2, F.size("ids"))
    intersections = (
        members.select("canopy_a", F.explode(subsequent_ids).alias("canopy_b"), "count")
        .groupBy("canopy_a", "canopy_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("n_shared")
    return (
        intersections.join(sizes, "canopy_a")
        .join(sizes.toDF("canopy_b", "size_b"), "canopy_b")
        .select(
            "canopy_a",
            "canopy_b",
            "n_shared",
            (F.col("n_shared") / union_size).alias("jaccard"),
        )
    )


def compute_canopy_statistics(
    points: DataFrame, t2: float, t1_values: Sequence[float], width: int
) -> DataFrame:
    """Compute canopy count, size and overlap statistics for each loose radius ``t1``.

    Canopies are built only once: leaders depend on ``t2`` alone, and the memberships at the largest
    ``t1`` are a superset of all others.
    """
    points_with_canopies = build_canopies(points, Radii(max(t1_values), t2), width)
    ids_within_t1 = F.filter(
        "canopies", lambda canopy: canopy["distance"] <= F.col("t1")
    )["canopy_id"]
    members = points_with_canopies.select(
        "canopies", F.explode(F.lit(list(t1_values))).alias("t1")
    )
    members = members.select(
        "t1", F.posexplode(ids_within_t1).alias("place", "canopy_id")
    )
    sizes = members.groupBy("t1", "canopy_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("place") == 1).alias("joined_second")
    )
    stats = sizes.groupBy("t1").agg(
        F.count("*").alias("n_canopies"),
        F.sum("n").alias("n_memberships"),
        F.max("n").alias("largest"),
        F.count_if(F.col("n") == 1).alias("n_singletons"),
        F.sum("joined_second").alias("n_overlapping"),
    )
    requested_radii = small_frame(
        points.sparkSession, [(t1, t2) for t1 in t1_values], "t1 double, t2 double"
    )
    return requested_radii.join(stats, "t1", "left").fillna(0)
