"""Jobs on spatial data, where the number of canopies and hubs grows with the table size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.operators.canopies import canopy_members, find_canopy_owners
from understory.operators.centroids import compute_assignment_costs
from understory.operators.components import find_linked_groups
from understory.operators.features import deduplicate_points
from understory.operators.grid import grid_radius_join
from understory.operators.leaders import select_leaders
from understory.operators.nearest import with_tied_nearest_center
from understory.operators.proximity import with_neighbors
from understory.operators.self_joins import find_nearest_neighbors
from understory.operators.sharded_canopies import ShardedCanopies
from understory.operators.sizing import ensure_parallelism
from understory.operators.table_kmeans import TableKMeansRun
from understory.settings import QUICK_ITERATIONS, Radii
from understory.sources.folders import write_and_read_back
from understory.sources.tables import PLACE_WIDTH, Tables
from understory.workspace import checkpoint, resolve_output_dir

MAP_RADII = Radii(7.0, 3.0)
# Distances within this tolerance are ties, since a floating-point mean depends on summation order.
DISTANCE_TIE_TOLERANCE = 1e-9


def place_canopy_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select well-separated canopy centers and count the places owned by each."""
    places_df = Tables(spark, data_dir).places()
    leaders_df = select_leaders(places_df, MAP_RADII.t2, PLACE_WIDTH)
    owners_df = find_canopy_owners(
        ensure_parallelism(places_df), leaders_df, MAP_RADII.t2, PLACE_WIDTH
    )
    return owners_df.groupBy("canopy_id").agg(F.count("*").alias("n_owned"))


def place_canopies_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build overlapping canopies over all places, selecting centers in hash order.

    Hash order keeps dependency chains short even when ids are spatially correlated. The hash is
    collision-free on 64-bit ids.
    """
    places_df = Tables(spark, data_dir).places()
    hashed_df = places_df.select(
        F.xxhash64("id").alias("id"), "features", places_df.id.alias("place_id")
    )
    leaders_df = select_leaders(hashed_df, MAP_RADII.t2, PLACE_WIDTH)
    return canopy_members(
        ensure_parallelism(places_df), leaders_df, MAP_RADII, PLACE_WIDTH
    ).selectExpr(
        "place_id AS canopy_id", "canopy_id AS pick_order", "id AS place_id", "distance"
    )


def place_local_canopies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build canopies independently per address source. Places without one form their own shard."""
    tables = Tables(spark, data_dir)
    shards_df = tables.raw("place_shards").toDF("id", "shard")
    places_df = checkpoint(tables.places().join(shards_df, "id", "left"))
    assigned_df = ShardedCanopies(
        places_df, MAP_RADII, PLACE_WIDTH
    ).with_local_canopies()
    members_df = assigned_df.select("shard", "id", F.inline("canopies"))
    return members_df.selectExpr(
        "shard AS shard_id", "canopy_id", "id AS place_id", "distance"
    )


def place_kmeans_from_hubs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run k-means on homes with the hubs as initial centers, and write each home's assignment.

    The model has one center per hub, so it stays a DataFrame throughout.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    homes_df = ensure_parallelism(tables.places("home"))
    hubs_df = tables.places("hub").toDF("cluster_id", "center")
    assign = partial(
        with_tied_nearest_center,
        ties_up_to=lambda min_distance: min_distance + DISTANCE_TIE_TOLERANCE,
    )
    run = TableKMeansRun(hubs_df, PLACE_WIDTH, QUICK_ITERATIONS)
    run.iterate(homes_df, assign)
    model_df = write_and_read_back(run.centers, f"{output_dir}/model")

    assigned_df = assign(homes_df, model_df, PLACE_WIDTH)
    labeled_df = assigned_df.selectExpr("id AS home_id", "cluster_id", "distance")
    costs_df = compute_assignment_costs(
        write_and_read_back(labeled_df, f"{output_dir}/labeled"), ["cluster_id"]
    )
    return model_df.join(costs_df, "cluster_id", "left").selectExpr(
        "cluster_id",
        "center[0] AS x",
        "center[1] AS y",
        "coalesce(n, 0) AS n",
        "coalesce(squared_cost, 0) AS cost",
        f"{len(run.steps)} AS iterations",
    )


def place_hub_radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each home to all hubs within the loose radius."""
    tables = Tables(spark, data_dir)
    homes_df = ensure_parallelism(tables.places("home"))
    pairs_df = grid_radius_join(homes_df, _load_hubs(tables), MAP_RADII.t1, PLACE_WIDTH)
    return pairs_df.selectExpr("hub_id", "id AS home_id", "distance")


def place_nearest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each home's exact nearest hub, with no distance limit."""
    tables = Tables(spark, data_dir)
    homes_df = ensure_parallelism(tables.places("home"))
    matched_df = with_neighbors(
        homes_df, checkpoint(_load_hubs(tables)), 1, PLACE_WIDTH
    )
    nearest_df = matched_df.select("id", F.inline_outer("neighbors"))
    return nearest_df.selectExpr("id AS home_id", "hub_id", "distance")


def place_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each position's five exact nearest neighbors, to gauge density when choosing radii."""
    neighbors_df = find_nearest_neighbors(
        Tables(spark, data_dir).places(), 5, PLACE_WIDTH
    )
    return neighbors_df.withColumnRenamed("id", "place_id")


def place_linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, with an edge between places closer than the tight radius.

    No component affects another's canopy centers, so each can be processed independently.
    """
    components_df = find_linked_groups(
        Tables(spark, data_dir).places(), MAP_RADII.t2, PLACE_WIDTH
    )
    return components_df.withColumnRenamed("id", "place_id")


def _load_hubs(tables: Tables) -> DataFrame:
    """Load hubs deduplicated by position, keeping the lowest id."""
    hubs_df = deduplicate_points(tables.places("hub"), PLACE_WIDTH)
    return hubs_df.selectExpr("id AS hub_id", "features AS center")
