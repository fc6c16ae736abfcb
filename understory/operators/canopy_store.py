"""Persisted canopies that can be updated incrementally with new points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.operators.canopies import canopy_members
from understory.operators.leaders import select_leaders
from understory.operators.proximity import prune_within_radius
from understory.settings import Radii
from understory.sources.incremental import IncrementalTable
from understory.workspace import checkpoint

LEADER_SCHEMA = "generation long, canopy_id long, center array<double>"
MEMBER_SCHEMA = "id long, generation long, canopy_id long, distance double"


class CanopyStore:
    """Stores leaders by generation: 0 for the initial build, then one per incremental update.

    Leaders are ordered by generation and then by id, so existing leaders never change.
    Incoming points whose id already has memberships are skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, radii: Radii, width: int
    ) -> None:
        self.radii = radii
        self.width = width
        self.leaders = IncrementalTable(spark, f"{folder}/centers", LEADER_SCHEMA)
        self.members = IncrementalTable(spark, f"{folder}/members", MEMBER_SCHEMA)

    def build(self, points: DataFrame) -> None:
        """Store the leaders of ``points`` as generation 0, unless a generation already exists."""
        if self.leaders.last_batch() is None:
            self._open_canopies(points, 0)

    def extend(self, points: DataFrame) -> None:
        """Create canopies for new points far from all stored leaders, and store all memberships."""
        new_points = checkpoint(points.join(self.members.read(), "id", "left_anti"))
        if new_points.isEmpty():
            return
        generation = (self.leaders.last_batch() or 0) + 1
        uncovered_points = prune_within_radius(
            new_points, self._ordered(generation), self.radii.t2, self.width
        )
        self._open_canopies(uncovered_points, generation)
        memberships = canopy_members(
            new_points, self._ordered(generation + 1), self.radii, self.width
        )
        self.members.commit(
            generation, memberships.select("id", "canopy_id.*", "distance")
        )

    def _open_canopies(self, points: DataFrame, generation: int) -> None:
        leaders = select_leaders(points, self.radii.t2, self.width)
        leaders_with_generation = leaders.withColumn("generation", F.lit(generation))
        self.leaders.commit(generation, leaders_with_generation.hint("rebalance"))

    def _ordered(self, before_generation: int) -> DataFrame:
        sort_key = F.struct("generation", "canopy_id").alias("canopy_id")
        return self.leaders.read(before_generation).select(sort_key, "center")
