"""Score streaming readings with a fixed model."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from understory.functions.dates import utc_day
from understory.functions.vectors import is_vector
from understory.operators.centers import Model, load_if_small
from understory.operators.features import quarantine_invalid_vectors
from understory.operators.nearest import with_nearest_center
from understory.operators.skew import lookup_join, with_previous
from understory.sources.incremental import IncrementalTable
from understory.streaming.job import MicroBatch, DeduplicatedReadingStore, StreamJob
from understory.workspace import checkpoint

READING_ORDER = ["observed_at", "reading_id"]


class ScoringJob(StreamJob):
    """A job that applies one model, which is loaded once unless it is too large to broadcast."""

    def __init__(
        self, spark: SparkSession, folder: str, model: Model, width: int
    ) -> None:
        super().__init__(spark, folder)
        self.model = load_if_small(model, width)
        self.width = width

    def label(self, batch: DataFrame, *required_cols: str) -> DataFrame:
        """Assign the nearest center to readings with a valid vector and non-null ``required_cols``."""
        valid_df = batch.dropna(subset=required_cols).where(
            is_vector("features", self.width)
        )
        return with_nearest_center(valid_df, self.model, self.width)


class ReadingScorer(ScoringJob):
    """Labels each reading exactly once, regardless of lateness, and quarantines invalid ones."""

    def __init__(
        self, spark: SparkSession, folder: str, model: Model, width: int
    ) -> None:
        super().__init__(spark, folder, model, width)
        labeled_schema = "point_id long, cluster_id long, distance double"
        self.labeled = DeduplicatedReadingStore(
            spark, f"{folder}/labeled", labeled_schema
        )
        quarantine_schema = "point_id long, observed_at timestamp, features array<double>, problem string"
        self.quarantine = DeduplicatedReadingStore(
            spark, f"{folder}/quarantine", quarantine_schema
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        micro_batch = MicroBatch(batch, batch_id)
        valid_df = quarantine_invalid_vectors(
            batch, self.width, partial(self.quarantine.admit, batch=micro_batch)
        )
        self.labeled.admit(
            with_nearest_center(valid_df, self.model, self.width), micro_batch
        )

    def result(self) -> DataFrame:
        return self.labeled.read().select(
            "reading_id", "point_id", "cluster_id", "distance"
        )


class DailyClusterStatsJob(ScoringJob):
    """Aggregates reading count and cost by observation date and cluster.

    Lateness depends on a reading's own ``received_at`` and ``observed_at``, not on a watermark.
    Late readings count only toward ``n_late`` and are written to the side table ``late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        width: int,
        allowed_delay: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder, model, width)
        self.allowed_micros = allowed_delay // timedelta(microseconds=1)
        reading_schema = "observed_at timestamp, received_at timestamp, cluster_id long, distance double"
        stats_schema = (
            "observed_day date, cluster_id long, n long, cost double, n_late long"
        )
        self.seen = DeduplicatedReadingStore(
            spark, f"{folder}/readings", reading_schema
        )
        self.late = IncrementalTable(
            spark, f"{folder}/late", f"reading_id long, {reading_schema}"
        )
        self.stats = IncrementalTable(
            spark, f"{folder}/stats", stats_schema, _aggregate_daily_stats
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_df = self.seen.admit(
            self.label(batch, "observed_at"), MicroBatch(batch, batch_id)
        )
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("observed_at")
            > self.allowed_micros
        )
        self.late.commit(batch_id, new_df.where(is_late))
        metrics_df = new_df.select(
            utc_day("observed_at").alias("observed_day"),
            "cluster_id",
            (~is_late).cast("long").alias("n"),
            F.when(is_late, 0.0).otherwise(F.col("distance") ** 2).alias("cost"),
            is_late.cast("long").alias("n_late"),
        )
        self.stats.commit(batch_id, _aggregate_daily_stats(metrics_df))

    def result(self) -> DataFrame:
        return self.stats.read()


class ClusterChangeDetector(ScoringJob):
    """Records each reading whose cluster differs from that of the account's previous reading.

    The latest reading per account is kept as state, which is enough for in-order batches. Stored
    change records are read only when a reading arrives out of order, starting from the earliest
    such reading. The change record of its successor is then recomputed, which updates or retracts
    the stored one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: Model, width: int
    ) -> None:
        super().__init__(spark, folder, model, width)
        reading_schema = "point_id long, observed_at timestamp, cluster_id long"
        latest_schema = f"{reading_schema}, reading_id long"
        change_schema = f"{latest_schema}, from_id long, batch_id long"
        self.seen = DeduplicatedReadingStore(
            spark, f"{folder}/readings", reading_schema
        )
        self.latest = IncrementalTable(
            spark, f"{folder}/latest", latest_schema, _get_latest_readings
        )
        self.verdicts = IncrementalTable(
            spark, f"{folder}/verdicts", change_schema, _get_latest_change_records
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_df = self.seen.admit(
            self.label(batch, "point_id", "observed_at"), MicroBatch(batch, batch_id)
        )
        columns = self.latest.schema.names
        stored_df = self._around(new_df, batch_id).selectExpr(
            *columns, "false AS is_new"
        )
        combined_df = new_df.selectExpr(*columns, "true AS is_new").unionByName(
            stored_df
        )
        lag_value = F.struct("cluster_id", "is_new")
        lagged_df = with_previous(
            combined_df, "point_id", READING_ORDER, lag_value, "previous"
        )
        change_records_df = lagged_df.where("is_new OR previous.is_new").selectExpr(
            *columns, "previous.cluster_id AS from_id", f"{batch_id} AS batch_id"
        )
        self.verdicts.commit(batch_id, change_records_df)
        self.latest.commit(batch_id, _get_latest_readings(new_df))

    def result(self) -> DataFrame:
        changes_df = self.verdicts.read().where("from_id <> cluster_id")
        return changes_df.selectExpr(
            "reading_id", "point_id", "observed_at", "from_id", "cluster_id AS to_id"
        )

    def _around(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored predecessor and all successors of each account's earliest new reading."""
        sort_key = F.struct(*READING_ORDER)
        earliest_new_df = new_df.groupBy("point_id").agg(F.min(sort_key).alias("since"))
        state_df = checkpoint(
            self.latest.read(batch_id).join(earliest_new_df, "point_id")
        )
        in_order_df = state_df.where(sort_key < F.col("since"))
        late_df = state_df.where(sort_key > F.col("since"))
        (min_late_micros,) = late_df.agg(
            F.min(F.unix_micros("since.observed_at"))
        ).first()
        if min_late_micros is None:
            return in_order_df

        recent_df = self.verdicts.read(batch_id).where(
            f"observed_at >= timestamp_micros({min_late_micros})"
        )
        joined_df = lookup_join(
            recent_df, late_df.select("point_id", "since"), ["point_id"]
        )
        successors_df = checkpoint(joined_df.where(sort_key > F.col("since")))
        # Derive the predecessor from the first successor's from_id. Its null timestamp sorts first.
        predecessor_df = successors_df.groupBy("point_id").agg(
            F.min_by("from_id", sort_key).alias("cluster_id")
        )
        dfs = in_order_df, successors_df, predecessor_df.dropna()
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _aggregate_daily_stats(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n", "cost", "n_late"))
    return rows.groupBy("observed_day", "cluster_id").agg(*sums)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*READING_ORDER, "cluster_id")).alias("latest")
    return readings.groupBy("point_id").agg(latest).select("point_id", "latest.*")


def _get_latest_change_records(verdicts: DataFrame) -> DataFrame:
    # Including observed_at in the window partition keys allows predicate pushdown on it.
    latest_batch_id = F.max("batch_id").over(Window.partitionBy(*READING_ORDER))
    with_latest_df = verdicts.withColumn("latest", latest_batch_id)
    return with_latest_df.where("batch_id = latest").drop("latest")
