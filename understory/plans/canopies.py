"""Jobs that build and summarize canopies. Rows are prioritized by key for deterministic results."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.batches import small_frame
from understory.functions.vectors import explode_coordinates, distance
from understory.operators import canopies
from understory.operators.canopy_store import CanopyStore
from understory.operators.features import deduplicate_points, expand_duplicates
from understory.operators.leaders import select_leaders
from understory.operators.sharded_canopies import ShardedCanopies
from understory.operators.skew import lookup_join
from understory.plans.common import ACCOUNT_RADII
from understory.settings import Radii
from understory.sources.folders import write_and_read_back
from understory.sources.tables import EMBEDDING_WIDTH, POINT_WIDTH, Tables
from understory.workspace import checkpoint, materialize_pages, resolve_output_dir

EMBEDDING_RADII = Radii(1.35, 1.30)
RADII_PER_PASS = 256

SWEEP_SCHEMA = (
    "t1 double, t2 double, n_canopies long, n_memberships long, largest long, n_singletons long, "
    "n_overlapping long"
)


def canopy_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the canopy leaders: well-separated accounts that together cover all accounts."""
    return select_leaders(
        Tables(spark, data_dir).points(), ACCOUNT_RADII.t2, POINT_WIDTH
    )


def canopy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to overlapping canopies, returning one row per membership."""
    members_df = _build_canopy_members(
        Tables(spark, data_dir).points(), ACCOUNT_RADII, POINT_WIDTH
    )
    return members_df.selectExpr("canopy_id", "id AS point_id", "distance")


def embedding_canopies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build overlapping canopies over high-dimensional embeddings."""
    members_df = _build_canopy_members(
        Tables(spark, data_dir).embeddings(), EMBEDDING_RADII, EMBEDDING_WIDTH
    )
    return members_df.selectExpr("canopy_id", "id AS vec_id", "distance")


def local_canopies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build canopies independently per store. Accounts with no store form their own shard."""
    points = Tables(spark, data_dir).points("store_id AS shard")
    assigned_df = ShardedCanopies(
        points, ACCOUNT_RADII, POINT_WIDTH
    ).with_local_canopies()
    return assigned_df.selectExpr(
        "shard AS store_id",
        "explode(canopies.canopy_id) AS canopy_id",
        "id AS point_id",
    )


def merge_canopy_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export batch's local leaders to the global canopies they merge into."""
    merged_df = _build_canopies_by_batch(Tables(spark, data_dir)).merged_leaders()
    return merged_df.selectExpr(
        "explode(canopies.canopy_id) AS canopy_id",
        "id AS local_canopy_id",
        "shard AS batch_id",
    )


def merged_canopy_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build canopies per export batch, merge them, and write the global centers and members."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    sharded_canopies = _build_canopies_by_batch(tables)
    leaders_df = write_and_read_back(
        sharded_canopies.global_leaders.hint("rebalance"), f"{output_dir}/centers"
    )
    vector_canopies_df = checkpoint(
        sharded_canopies.with_global_canopies().drop("shard")
    )
    assigned_df = expand_duplicates(vector_canopies_df, tables.points(), POINT_WIDTH)
    pairs_df = assigned_df.select(
        "id", "features", F.explode("canopy_ids").alias("canopy_id")
    )
    members_df = lookup_join(
        pairs_df, leaders_df, ["canopy_id"], width=POINT_WIDTH
    ).select(
        "canopy_id",
        F.col("id").alias("point_id"),
        distance("features", "center", POINT_WIDTH).alias("distance"),
    )
    return write_and_read_back(members_df, f"{output_dir}/members")


def canopy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each canopy as a cluster: centroid, size, exclusive member count and radius."""
    assigned_df = canopies.build_canopies(
        Tables(spark, data_dir).points(), ACCOUNT_RADII, POINT_WIDTH
    )
    summary_df = canopies.summarize_canopies(assigned_df, POINT_WIDTH)
    return summary_df.select(
        "canopy_id", explode_coordinates("centroid"), "n", "n_exclusive", "radius"
    )


def canopy_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared account count and Jaccard similarity of each overlapping canopy pair."""
    assigned_df = canopies.build_canopies(
        Tables(spark, data_dir).points(), ACCOUNT_RADII, POINT_WIDTH
    )
    return canopies.compute_canopy_overlaps(assigned_df)


def canopy_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute canopy count, size and overlap statistics for each valid requested pair of radii."""
    tables = Tables(spark, data_dir)
    valid_requests_df = tables.raw("run_requests").where(
        "t2 > 0 AND t1 > t2 AND t1 < double('infinity')"
    )
    radius_pairs = (
        valid_requests_df.select("t1", "t2")
        .distinct()
        .orderBy("t2", "t1")
        .toLocalIterator()
    )
    pages = (
        canopies.compute_canopy_statistics(
            tables.points(), t2, [pair.t1 for pair in page], POINT_WIDTH
        )
        for t2, t2_group in itertools.groupby(radius_pairs, key=lambda pair: pair.t2)
        for page in itertools.batched(t2_group, RADII_PER_PASS)
    )
    return materialize_pages(pages, small_frame(spark, [], SWEEP_SCHEMA))


def extend_canopies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the account canopies, then add the readings, creating canopies where none is close."""
    tables = Tables(spark, data_dir)
    store = CanopyStore(
        spark, resolve_output_dir(spark, output), ACCOUNT_RADII, POINT_WIDTH
    )
    store.build(tables.points())
    readings_df = tables.readings().selectExpr("reading_id AS id", "features")
    store.extend(readings_df.dropDuplicates(["id"]))
    return store.members.read().selectExpr(
        "id AS reading_id", "generation > 0 AS is_new", "canopy_id", "distance"
    )


def _build_canopy_members(points: DataFrame, radii: Radii, width: int) -> DataFrame:
    return canopies.canopy_members(
        points, select_leaders(points, radii.t2, width), radii, width
    )


def _build_canopies_by_batch(tables: Tables) -> ShardedCanopies:
    deduplicated_df = deduplicate_points(
        tables.points("batch_id AS shard"), POINT_WIDTH
    )
    return ShardedCanopies(checkpoint(deduplicated_df), ACCOUNT_RADII, POINT_WIDTH)
