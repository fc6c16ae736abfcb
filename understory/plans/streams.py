"""Incremental jobs that backfill from their stored input and return their final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from understory.functions.vectors import explode_coordinates
from understory.plans.common import ACCOUNT_RADII
from understory.sources.tables import POINT_WIDTH, TSV_WIDTH, Tables
from understory.streaming.canopies import IncrementalCanopyJob, UncoveredAlertJob
from understory.streaming.current_clusters import ClusterUpsertJob
from understory.streaming.daily_kmeans import DailyKMeans
from understory.streaming.ingest import PointIngestJob
from understory.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    replay_files,
    replay_readings,
)
from understory.streaming.retraining import DriftRetrainingJob
from understory.streaming.scoring import (
    ClusterChangeDetector,
    DailyClusterStatsJob,
    ReadingScorer,
)
from understory.workspace import resolve_output_dir


def upsert_point_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the accounts, then upsert each account's current cluster from batches of readings."""
    tables = Tables(spark, data_dir)
    table_dir = f"{resolve_output_dir(spark, output)}/current_clusters"
    job = ClusterUpsertJob(spark, table_dir, tables.model("live"), POINT_WIDTH)
    job.load(tables.points())
    job.catch_up(tables.readings(), DEFAULT_NUM_BATCHES)
    return job.table.read()


def stream_ingest_tsv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest export files into a table of deduplicated, weighted points."""
    job = PointIngestJob(spark, resolve_output_dir(spark, output), TSV_WIDTH)
    return replay_files(Tables(spark, data_dir).raw("tsv_lines"), job)


def stream_score_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming reading exactly once with the ``live`` model."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    job = ReadingScorer(spark, output_dir, tables.model("live"), POINT_WIDTH)
    return replay_readings(tables.raw("point_feed"), job)


def stream_daily_cluster_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate cluster size and cost by event day; count readings over a day late separately."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    job = DailyClusterStatsJob(spark, output_dir, tables.model("live"), POINT_WIDTH)
    return replay_readings(tables.raw("point_feed"), job)


def stream_cluster_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect accounts that change cluster, correcting earlier results for late readings."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    job = ClusterChangeDetector(spark, output_dir, tables.model("live"), POINT_WIDTH)
    return replay_readings(tables.raw("point_feed"), job)


def stream_uncovered_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming reading outside every canopy of the known accounts."""
    tables = Tables(spark, data_dir)
    job = UncoveredAlertJob(
        resolve_output_dir(spark, output), tables.points(), ACCOUNT_RADII, POINT_WIDTH
    )
    return replay_readings(tables.raw("point_feed"), job)


def stream_canopy_centers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally add a canopy center for each reading beyond ``t2`` of all existing centers."""
    job = IncrementalCanopyJob(
        spark, resolve_output_dir(spark, output), ACCOUNT_RADII.t2, POINT_WIDTH
    )
    return replay_readings(Tables(spark, data_dir).raw("point_feed"), job)


def stream_kmeans_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the ``live`` model daily with streaming k-means, using a decay factor of 0.5."""
    tables = Tables(spark, data_dir)
    job = DailyKMeans(spark, resolve_output_dir(spark, output), tables.start("live"))
    model = replay_readings(tables.raw("point_feed"), job)
    return model.select("cluster_id", explode_coordinates("center"), "weight", "n")


def stream_retrain_on_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain and replace the ``live`` model on drift, and return the model after each batch."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    job = DriftRetrainingJob(spark, output_dir, tables.centers("live"), ACCOUNT_RADII)
    return replay_readings(tables.raw("point_feed"), job)
