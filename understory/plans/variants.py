"""Jobs for k-means variants that differ in assignment rule, scaling, initialization or grouping."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.vectors import (
    distance,
    divide_elementwise,
    multiply_elementwise,
)
from understory.operators.assignment import MaxCosineRule, NearestSharedCanopyRule
from understory.operators.canopies import with_leader_vectors
from understory.operators.centroids import compute_group_centroids
from understory.operators.features import (
    compute_standard_deviations,
    normalize_vectors,
    quantize_points,
)
from understory.operators.grouped_kmeans import fit_per_group
from understory.operators.kmeans import KMeansRun, fit, create_run
from understory.operators.model_selection import compute_canopy_seeds, fit_on_sample
from understory.operators.nearest import with_most_similar_center
from understory.operators.sizing import repartition_for_cache
from understory.plans.common import (
    ACCOUNT_RADII,
    explode_centers,
    explode_final_centers,
)
from understory.settings import DEFAULT_EPSILON, QUICK_ITERATIONS
from understory.sources.folders import write_and_read_back
from understory.sources.models import save_centers
from understory.sources.tables import EMBEDDING_WIDTH, POINT_WIDTH, Tables
from understory.workspace import resolve_output_dir


def refit_stored_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the ``live`` model on the current accounts and save it, preserving cluster IDs."""
    tables = Tables(spark, data_dir)
    run = create_run(tables.model("live"), POINT_WIDTH)
    fit(repartition_for_cache(tables.points(), POINT_WIDTH), [run])
    save_centers(spark, run.centers, f"{resolve_output_dir(spark, output)}/model")
    return explode_final_centers(spark, run)


def nearest_shared_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train k-means, assigning each account to the nearest candidate center in its canopies."""
    tables = Tables(spark, data_dir)
    points = with_leader_vectors(tables.points(), ACCOUNT_RADII, POINT_WIDTH)
    run = create_run(
        tables.model("start"),
        POINT_WIDTH,
        rule=NearestSharedCanopyRule(ACCOUNT_RADII.t1),
    )
    fit(points, [run])
    return explode_final_centers(spark, run)


def canopy_seeded_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with k and the initial centers from canopies with at least 1% of accounts."""
    points = Tables(spark, data_dir).points()
    run = KMeansRun(
        compute_canopy_seeds(points, ACCOUNT_RADII, min_percent=1, width=POINT_WIDTH)
    )
    fit(repartition_for_cache(points, POINT_WIDTH), [run])
    return explode_final_centers(spark, run)


def bucketed_weighted_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize accounts into weighted 10-hour grid cells and refit the ``trial`` model on them."""
    tables = Tables(spark, data_dir)
    points = tables.points().where(F.array_min("features") >= 0)
    run = create_run(tables.model("trial"), POINT_WIDTH, weight="weight")
    fit(quantize_points(points, 10.0, POINT_WIDTH), [run])
    return explode_centers(run.outcome(spark), F.col("n_rows").alias("n_cells"), "n")


def standardized_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the ``trial`` model on standardized features and report centers in original units."""
    tables = Tables(spark, data_dir)
    points = tables.points()
    initial_centers = tables.model("trial")
    stddevs = compute_standard_deviations(points, POINT_WIDTH)
    scale = np.where(stddevs > 0, stddevs, 1.0)
    run = create_run(
        initial_centers.withColumn("center", divide_elementwise("center", scale)),
        POINT_WIDTH,
    )
    scaled_features = divide_elementwise("features", scale).alias("features")
    fit(repartition_for_cache(points, POINT_WIDTH).select(scaled_features), [run])

    unscaled_center = multiply_elementwise("center", scale).alias("center")
    stddevs_col = F.lit(stddevs.tolist()).alias("deviations")
    model = run.outcome(spark).select("cluster_id", unscaled_center, stddevs_col, "n")
    saved_model = write_and_read_back(
        model.orderBy("cluster_id"), f"{resolve_output_dir(spark, output)}/model"
    )
    exploded = explode_centers(saved_model, "deviations", "n")
    return exploded.selectExpr(
        "cluster_id", "dim", "value", "deviations[dim] AS sd_value", "n"
    )


def cosine_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings by cosine similarity, initializing from the per-label centroids."""
    points = normalize_vectors(
        Tables(spark, data_dir).embeddings("label"), EMBEDDING_WIDTH
    )
    labeled = points.dropna(subset="label").selectExpr(
        "features", "bigint(label) AS cluster_id"
    )
    initial_centers = compute_group_centroids(labeled, ["cluster_id"], EMBEDDING_WIDTH)
    run = create_run(
        initial_centers, EMBEDDING_WIDTH, epsilon=0.0, rule=MaxCosineRule()
    )
    fit(points, [run])
    assigned = with_most_similar_center(
        points.drop("label"), run.centers, EMBEDDING_WIDTH
    )
    return assigned.selectExpr("id AS vec_id", "cluster_id", "cosine")


def kmeans_per_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the ``live`` model separately for each store, and save the per-store centers."""
    tables = Tables(spark, data_dir)
    points = tables.points("store_id").dropna(subset="store_id")
    initial_centers = tables.centers("live")
    models = fit_per_group(
        points, "store_id", initial_centers, QUICK_ITERATIONS, DEFAULT_EPSILON
    )
    saved_models = write_and_read_back(
        models, f"{resolve_output_dir(spark, output)}/models"
    )
    initial_centers_df = F.broadcast(
        initial_centers.to_frame(spark).withColumnRenamed("center", "origin")
    )
    shift_col = distance("center", "origin", POINT_WIDTH).alias("moved")
    joined = saved_models.join(initial_centers_df, "cluster_id")
    return joined.select("store_id", "cluster_id", "n", shift_col, "iterations")


def sampled_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the ``trial`` model on a 10% sample for speed, and score it on all accounts."""
    tables = Tables(spark, data_dir)
    result = fit_on_sample(
        tables.points(), tables.start("trial"), fraction=0.1, min_rows=5_000
    )
    return explode_centers(
        result.to_frame(spark), "n", F.col("squared_cost").alias("cost")
    )
