"""Jobs that compute distances and similarities between accounts and to stored centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from understory.functions.vectors import explode_coordinates, is_nonzero
from understory.operators import nearest
from understory.operators.centroids import compute_group_centroids
from understory.operators.pairs import with_pair_metrics
from understory.operators.self_joins import find_close_pairs, find_nearest_neighbors
from understory.operators.sizing import ensure_parallelism
from understory.plans.common import ACCOUNT_RADII
from understory.sources.folders import write_and_read_back
from understory.sources.tables import POINT_WIDTH, Tables
from understory.workspace import resolve_output_dir

NEAR_DUPLICATE_RADIUS = 1.0
NUM_NEIGHBORS = 5
NEIGHBOR_SEARCH_EFFORT = 0.5


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance for each account pair in ``point_pairs``."""
    return _load_pair_metrics(Tables(spark, data_dir)).select("pair_id", "distance")


def pair_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity for each account pair in ``point_pairs``."""
    return _load_pair_metrics(Tables(spark, data_dir)).select("pair_id", "cosine")


def store_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean usage vector of each store."""
    points_df = Tables(spark, data_dir).points("store_id").dropna(subset="store_id")
    centroids_df = compute_group_centroids(points_df, ["store_id"], POINT_WIDTH)
    return centroids_df.select("store_id", explode_coordinates("center"), "n")


def predict_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label every account with its nearest center in the ``live`` model and write the labels."""
    tables = Tables(spark, data_dir)
    points_df = tables.raw("points").select("point_id", "features")
    labeled_df = nearest.predict(points_df, tables.model("live"), POINT_WIDTH).drop(
        "features"
    )
    return write_and_read_back(
        labeled_df, f"{resolve_output_dir(spark, output)}/labeled"
    )


def nearest_center_large_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's exact nearest and second-nearest centers in the ``fine`` model."""
    tables = Tables(spark, data_dir)
    points_df = ensure_parallelism(tables.points())
    matched_df = nearest.with_two_nearest_centers(
        points_df, tables.model("fine"), POINT_WIDTH
    )
    return matched_df.drop("features").withColumnRenamed("id", "point_id")


def most_similar_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each account with nonzero usage to the closest ``live`` center by cosine similarity."""
    tables = Tables(spark, data_dir)
    centers_df = tables.model("live").where(is_nonzero("center"))
    active_df = tables.points().where(is_nonzero("features"))
    matched_df = nearest.with_most_similar_center(active_df, centers_df, POINT_WIDTH)
    return matched_df.selectExpr("id AS point_id", "cluster_id", "cosine")


def loose_radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account to all ``live`` centers within the loose radius."""
    tables = Tables(spark, data_dir)
    points_df = tables.points()
    centers_df = tables.model("live")
    pairs_df = nearest.join_centers_within_radius(
        points_df, centers_df, ACCOUNT_RADII.t1, POINT_WIDTH
    )
    return pairs_df.selectExpr("cluster_id", "id AS point_id", "distance")


def tight_radius_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates for new canopies: accounts outside every ``live`` center's tight radius."""
    tables = Tables(spark, data_dir)
    points_df = tables.points()
    centers_df = tables.model("live")
    candidates_df = nearest.exclude_points_near_centers(
        points_df, centers_df, ACCOUNT_RADII.t2, POINT_WIDTH
    )
    return candidates_df.selectExpr("id AS point_id", "features")


def near_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of distinct vectors closer than ``NEAR_DUPLICATE_RADIUS``."""
    pairs_df = find_close_pairs(
        Tables(spark, data_dir).points(), NEAR_DUPLICATE_RADIUS, POINT_WIDTH
    )
    return pairs_df.toDF("left_id", "right_id", "distance")


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five nearest neighbors per distinct vector, trading recall for fewer comparisons."""
    points_df = Tables(spark, data_dir).points()
    neighbors_df = find_nearest_neighbors(
        points_df, NUM_NEIGHBORS, POINT_WIDTH, NEIGHBOR_SEARCH_EFFORT
    )
    return neighbors_df.withColumnRenamed("id", "point_id")


def _load_pair_metrics(tables: Tables) -> DataFrame:
    return with_pair_metrics(tables.raw("point_pairs"), tables.points(), POINT_WIDTH)
