"""A table of each account's current cluster, maintained by upserting batches of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.operators.centers import Model, load_if_small
from understory.operators.nearest import with_nearest_center
from understory.operators.skew import salted_join
from understory.sources.incremental import IncrementalTable
from understory.streaming.replay import compute_range_upper_bounds
from understory.workspace import checkpoint

CURRENT_CLUSTER_SCHEMA = "point_id long, cluster_id long, distance double, reading_id long, observed_at timestamp"


class ClusterUpsertJob:
    """Keeps the latest observation per account, so batches can be reordered or replayed safely."""

    def __init__(
        self, spark: SparkSession, table_path: str, model: Model, width: int
    ) -> None:
        self.model = load_if_small(model, width)
        self.width = width
        self.table = IncrementalTable(
            spark, table_path, CURRENT_CLUSTER_SCHEMA, _get_latest_per_point, fan_in=4
        )

    def load(self, points_df: DataFrame) -> None:
        """Run the initial load from known points. Does nothing if the table already exists."""
        initial_columns = {
            "point_id": F.col("id"),
            "reading_id": F.lit(None),
            "observed_at": F.lit(None),
        }
        self.table.commit(0, self._labeled(points_df).withColumns(initial_columns))

    def merge(self, readings_df: DataFrame) -> None:
        """Upsert accounts from one batch of readings, which must have valid vectors."""
        self.table.append(
            _get_latest_per_point(self._labeled(_drop_incomplete_readings(readings_df)))
        )

    def catch_up(self, readings_df: DataFrame, batches: int) -> None:
        """Upsert readings newer than their account's stored row, in at most ``batches`` batches.

        Recency is based on event time rather than arrival time, so late readings are not missed.
        """
        pending_df = _drop_incomplete_readings(readings_df)
        received_micros = F.unix_micros("received_at")
        if self.table.last_batch():
            ordering_key = F.struct("observed_at", "reading_id")
            stored_df = self.table.read().select(
                "point_id", ordering_key.alias("_stored")
            )
            joined_df = salted_join(pending_df, stored_df, ["point_id"], "left")
            pending_df = checkpoint(
                joined_df.where(F.isnull("_stored") | (ordering_key > F.col("_stored")))
            )
        for upper_bound in compute_range_upper_bounds(
            pending_df, received_micros, batches
        ):
            self.merge(pending_df.where(received_micros <= upper_bound))
            pending_df = pending_df.where(received_micros > upper_bound)

    def _labeled(self, rows: DataFrame) -> DataFrame:
        return with_nearest_center(rows, self.model, self.width)


def _drop_incomplete_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.dropna(subset=["point_id", "observed_at"])


def _get_latest_per_point(rows: DataFrame) -> DataFrame:
    # Nulls sort first, so any reading takes precedence over the row from the initial load.
    latest_record = F.max(
        F.struct("observed_at", "reading_id", "cluster_id", "distance")
    )
    return (
        rows.groupBy("point_id")
        .agg(latest_record.alias("newest"))
        .select("point_id", "newest.*")
    )
