"""Streaming jobs that monitor coverage of fixed canopies or build canopies incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.vectors import is_vector
from understory.operators.leaders import select_leaders
from understory.operators.proximity import prune_within_radius, with_neighbors
from understory.settings import Radii
from understory.sources.incremental import IncrementalTable
from understory.streaming.job import MicroBatch, DeduplicatedReadingStore, StreamJob

LEADER_SCHEMA = "canopy_id long, center array<double>"


class UncoveredAlertJob(StreamJob):
    """Emits one alert per reading farther than ``t1`` from every canopy leader of ``points``."""

    def __init__(
        self, state_dir: str, points: DataFrame, radii: Radii, width: int
    ) -> None:
        super().__init__(points.sparkSession, state_dir)
        self.radii = radii
        self.width = width
        self.alerts = DeduplicatedReadingStore(
            self.spark, f"{state_dir}/alerts", "canopy_id long, distance double"
        )
        self.leaders = IncrementalTable(
            self.spark, f"{state_dir}/leaders", LEADER_SCHEMA
        )
        if self.leaders.last_batch() is None:
            self.leaders.commit(
                0, select_leaders(points, radii.t2, width).hint("rebalance")
            )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = batch.where(is_vector("features", self.width))
        readings_df = valid_df.select("reading_id", "received_at", "features")
        neighbors_df = with_neighbors(readings_df, self.leaders.read(), 1, self.width)
        nearest_df = neighbors_df.select(
            "reading_id", "received_at", F.inline_outer("neighbors")
        )
        is_uncovered = F.isnull("distance") | (F.col("distance") > self.radii.t1)
        self.alerts.admit(nearest_df.where(is_uncovered), MicroBatch(batch, batch_id))

    def result(self) -> DataFrame:
        return self.alerts.read().select("reading_id", "canopy_id", "distance")


class IncrementalCanopyJob(StreamJob):
    """Creates a canopy for each reading that is at least ``radius`` from all existing centers.

    No deduplication state is needed: the canopy that covers a reading also covers its duplicates.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, radius: float, width: int
    ) -> None:
        super().__init__(spark, state_dir)
        self.radius = radius
        self.width = width
        self.leaders = IncrementalTable(spark, f"{state_dir}/leaders", LEADER_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = batch.where(is_vector("features", self.width))
        points = valid_df.selectExpr("reading_id AS id", "features")
        uncovered_df = prune_within_radius(
            points, self.leaders.read(before=batch_id), self.radius, self.width
        )
        new_leaders_df = select_leaders(uncovered_df, self.radius, self.width)
        self.leaders.commit(batch_id, new_leaders_df.hint("rebalance"))

    def result(self) -> DataFrame:
        return self.leaders.read()
