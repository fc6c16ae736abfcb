"""Standalone jobs for each k-means step: initialize, assign, update, check convergence, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.vectors import explode_coordinates, is_vector
from understory.operators import centroids
from understory.operators import model_costs as costs
from understory.operators.assignment import assign_first_shared, assign_nearest_shared
from understory.operators.centers import Centers, Model, load_if_small, required
from understory.operators.nearest import with_nearest_center, with_nearest_of_each
from understory.operators.sampling import sample_k_points
from understory.operators.sizing import ensure_parallelism
from understory.plans.common import ACCOUNT_RADII
from understory.settings import DEFAULT_EPSILON
from understory.sources.tables import POINT_WIDTH, Tables

NO_SHARED_CENTER = -1


def sample_start_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 12 accounts as initial centers for each of 20 seeds."""
    sampled = sample_k_points(
        Tables(spark, data_dir).points(), k=12, seeds=range(1, 21)
    )
    return sampled.selectExpr(
        "int(seed) AS seed", "cluster_id", "id AS point_id", "features AS center"
    )


def shared_canopy_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest ID of a ``start`` center sharing a canopy with each account, or -1."""
    tables = Tables(spark, data_dir)
    centers = _load_start_model(tables)
    sentinel = F.lit(NO_SHARED_CENTER).cast("long")
    if isinstance(centers, Centers) and not len(centers):
        return tables.points().select(
            F.col("id").alias("point_id"), sentinel.alias("cluster_id")
        )
    shared_id = F.when(F.col("via_canopy"), F.col("cluster_id")).otherwise(sentinel)
    assigned = assign_first_shared(tables.points(), centers, ACCOUNT_RADII, POINT_WIDTH)
    return assigned.select(F.col("id").alias("point_id"), shared_id.alias("cluster_id"))


def canopy_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to the first ``start`` center sharing a canopy, or the nearest overall."""
    tables = Tables(spark, data_dir)
    centers = required(_load_start_model(tables))
    assigned = assign_first_shared(tables.points(), centers, ACCOUNT_RADII, POINT_WIDTH)
    return assigned.selectExpr("id AS point_id", "cluster_id", "distance", "via_canopy")


def nearest_shared_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to the nearest ``start`` center in their canopies, or the nearest overall."""
    tables = Tables(spark, data_dir)
    centers = required(_load_start_model(tables))
    assigned = assign_nearest_shared(
        tables.points(), centers, ACCOUNT_RADII, POINT_WIDTH
    )
    return assigned.selectExpr("id AS point_id", "cluster_id", "distance", "via_canopy")


def canopy_shortcut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often canopy assignment misses the nearest center, and the distance it adds."""
    tables = Tables(spark, data_dir)
    centers = _load_start_model(tables)
    assigned = assign_first_shared(tables.points(), centers, ACCOUNT_RADII, POINT_WIDTH)
    assigned = assigned.where("via_canopy")
    assigned = assigned.selectExpr(
        "features", "cluster_id AS shortcut_id", "distance AS detour"
    )
    return (
        with_nearest_center(assigned, centers, POINT_WIDTH)
        .groupBy("shortcut_id", F.col("cluster_id").alias("nearest_id"))
        .agg(
            F.count("*").alias("n"), F.expr("sum(detour - distance) AS extra_distance")
        )
    )


def update_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means update of the ``live`` model; return cluster sums, sizes and new centers."""
    tables = Tables(spark, data_dir)
    model = tables.model("live")
    labeled = with_nearest_center(tables.points(), model, POINT_WIDTH)
    sums = centroids.compute_cluster_sums(labeled, POINT_WIDTH)
    exploded = centroids.update_centers(model, sums, POINT_WIDTH).select(
        "*", explode_coordinates("center")
    )
    return exploded.selectExpr("cluster_id", "dim", "n", "total[dim] AS total", "value")


def center_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored models for convergence by measuring center shift after one more update."""
    tables = Tables(spark, data_dir)
    model_names = ["start", "live", "trial"]
    group_cols = ["model_name"]
    models = {name: tables.model(name) for name in model_names}
    labeled = with_nearest_of_each(tables.points(), models, POINT_WIDTH)
    sums = centroids.compute_cluster_sums(labeled, POINT_WIDTH, group_cols)
    stored_centers = _load_valid_centers(tables).where(
        F.col("model_name").isin(model_names)
    )
    updated_centers = centroids.update_centers(
        stored_centers, sums, POINT_WIDTH, group_cols
    )
    return centroids.center_shift(updated_centers, DEFAULT_EPSILON, group_cols)


def model_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored model on the accounts by sum of distances and of squared distances."""
    tables = Tables(spark, data_dir)
    return costs.model_costs(
        ensure_parallelism(tables.points()), _load_valid_centers(tables), POINT_WIDTH
    )


def _load_start_model(tables: Tables) -> Model:
    return load_if_small(tables.model("start"), POINT_WIDTH)


def _load_valid_centers(tables: Tables) -> DataFrame:
    return tables.raw("centers").where(is_vector("center", POINT_WIDTH))
