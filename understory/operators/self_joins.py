"""Radius and nearest-neighbor self-joins.

Vectors are deduplicated first, keeping the lowest ``id``. Otherwise, a large group of duplicates
would dominate the neighbor lists and produce a quadratic number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.functions.search import to_inclusive_radius
from understory.operators.features import deduplicate_points
from understory.operators.proximity import shuffled_radius_join, with_tiled_neighbors
from understory.workspace import checkpoint


def find_close_pairs(points: DataFrame, radius: float, width: int) -> DataFrame:
    """Return pairs closer than ``radius`` as the lower ``id``, ``neighbor_id`` and ``distance``."""
    pairs = shuffled_radius_join(
        *_prepare_self_join(points, width), to_inclusive_radius(radius), width
    )
    return pairs.where("id < neighbor_id").select("id", "neighbor_id", "distance")


def find_nearest_neighbors(
    points: DataFrame, k: int, width: int, effort: float = 1.0
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each vector, excluding the vector itself.

    The output columns are ``id``, ``rank``, ``neighbor_id`` and ``distance``. With ``effort`` below
    1, a true neighbor can be missed, but only if it is farther than ``effort`` times the largest
    distance returned for that vector.
    """
    matched = with_tiled_neighbors(
        *_prepare_self_join(points, width), k + 1, width, effort
    )
    ranked = matched.select("id", F.posexplode("neighbors").alias("rank", "found"))
    # Rank 0 is the vector itself.
    return ranked.where("rank > 0").select(
        "id", "rank", "found.neighbor_id", "found.distance"
    )


def _prepare_self_join(points: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    distinct_points = checkpoint(
        deduplicate_points(points["id", "features"], width)["id", "features"]
    )
    return distinct_points, distinct_points.toDF("neighbor_id", "center")
