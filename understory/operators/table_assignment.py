"""Join-based canopy assignment rules, for models that are too large to broadcast.

Each rule selects a center for a subset of the points; the rest fall back to their nearest center.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.functions.vectors import distance
from understory.operators.features import join_by_vector
from understory.operators.nearest import with_nearest_center
from understory.operators.proximity import radius_join
from understory.operators.skew import salted_join
from understory.workspace import checkpoint


def assign_with_selector(
    points: DataFrame,
    centers: DataFrame,
    width: int,
    selector: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign points to clusters, adding ``cluster_id``, ``distance`` and ``via_canopy``.

    ``selector`` receives the points with a unique ``_point`` key, and returns ``_point`` and
    ``cluster_id``. Points it omits are assigned to their nearest center.
    """
    keyed_df = checkpoint(points.withColumn("_point", F.monotonically_increasing_id()))
    joined = checkpoint(
        keyed_df.join(selector(keyed_df), "_point", "left").drop("_point")
    )
    matched_df = with_center_distance(
        joined.where("cluster_id IS NOT NULL"), centers, width
    )
    unmatched_df = joined.where("cluster_id IS NULL").drop("cluster_id")
    fallback_df = with_nearest_center(unmatched_df, centers, width)
    return matched_df.withColumn("via_canopy", F.lit(True)).unionByName(
        fallback_df.withColumn("via_canopy", F.lit(False))
    )


def find_first_shared_centers(
    points: DataFrame, centers: DataFrame, canopy_ids: str
) -> DataFrame:
    """For each point, find the lowest-id center equal to a member of one of its canopies."""
    canopy = F.explode(canopy_ids).alias("canopy")
    min_cluster_id = F.min("cluster_id").alias("cluster_id")
    distinct_centers = centers.groupBy(F.col("center").alias("features")).agg(
        min_cluster_id
    )
    center_points = join_by_vector(
        points.select("features", canopy_ids), distinct_centers
    )
    canopy_clusters = checkpoint(
        center_points.select("cluster_id", canopy).groupBy("canopy").agg(min_cluster_id)
    )
    candidates = salted_join(
        points.select("_point", canopy), canopy_clusters, ["canopy"]
    )
    return candidates.groupBy("_point").agg(min_cluster_id)


def nearest_shared_centers(
    points: DataFrame, centers: DataFrame, leaders: str, radius: float, width: int
) -> DataFrame:
    """For each point, find the nearest of the centers within ``radius`` of any of its leaders."""
    members = points.select("_point", "features", F.explode(leaders).alias("leader"))
    distinct_leaders = checkpoint(members.select("leader").distinct()).selectExpr(
        "*", "leader AS features"
    )
    nearby_centers = radius_join(
        distinct_leaders, centers.withColumn("position", F.col("center")), radius, width
    )
    candidates = salted_join(members, nearby_centers.drop("distance"), ["leader"])
    nearest = F.min(F.struct(distance("features", "position", width), "cluster_id"))
    return candidates.groupBy("_point").agg(nearest["cluster_id"].alias("cluster_id"))


def with_center_distance(
    assigned: DataFrame, centers: DataFrame, width: int
) -> DataFrame:
    """Add each point's ``distance`` to the center identified by its ``cluster_id``."""
    joined = salted_join(assigned, centers, ["cluster_id"])
    return joined.select(
        *assigned.columns, distance("features", "center", width).alias("distance")
    )
