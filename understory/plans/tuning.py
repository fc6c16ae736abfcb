"""Jobs for tuning shards, canopy radii, initial centers and the number of clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.batches import small_frame
from understory.functions.vectors import explode_coordinates
from understory.operators import estimates, model_selection
from understory.operators.elbow import compute_elbow_curve
from understory.plans.common import ACCOUNT_RADII
from understory.settings import QUICK_ITERATIONS
from understory.sources.models import save_centers
from understory.sources.tables import POINT_WIDTH, Tables
from understory.workspace import resolve_output_dir


def approx_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vector counts per export batch and overall to size the canopy workload."""
    return estimates.count_distinct_vectors(
        Tables(spark, data_dir).points("batch_id"), "batch_id"
    )


def approx_pair_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of pairwise account distances to help choose ``t1`` and ``t2``."""
    points = Tables(spark, data_dir).points()
    percentiles = [1, 2, 5, 10, 25, 50, 75, 90]
    return estimates.estimate_distance_quantiles(points, percentiles, POINT_WIDTH)


def tune_tight_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a tight radius (``t2``) that yields 50 to 100 canopies, and return their leaders."""
    points = Tables(spark, data_dir).points()
    result = model_selection.tune_tight_radius(
        points, fewest=50, most=100, width=POINT_WIDTH
    )
    return result.leaders.select("canopy_id", F.lit(result.radius).alias("t2"))


def kmeans_best_of_restarts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run five random restarts with k=8 on the same canopies, and save the lowest-cost model."""
    points = Tables(spark, data_dir).points()
    runs = model_selection.train_restarts(
        points, 8, range(1, 6), ACCOUNT_RADII, POINT_WIDTH
    )
    best_seed = min(runs, key=lambda seed: runs[seed].result.cost)
    save_centers(
        spark,
        runs[best_seed].result.centers,
        f"{resolve_output_dir(spark, output)}/model",
    )
    rows = [
        (seed, run.start_ids, run.result.cost, seed == best_seed)
        for seed, run in runs.items()
    ]
    return small_frame(
        spark, rows, "seed int, start_ids array<long>, cost double, is_best boolean"
    )


def kmeans_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for each k from 1 to 16 and report its cost, to choose the number of clusters."""
    curve = compute_elbow_curve(Tables(spark, data_dir).points(), 16, POINT_WIDTH)
    rows = [
        (len(model.centers), cluster_id, center, int(n), model.cost)
        for model in curve
        for cluster_id, (center, n) in enumerate(
            zip(model.centers.vectors, model.totals.n)
        )
    ]
    schema = "k int, cluster_id long, center array<double>, n long, cost double"
    models = small_frame(spark, rows, schema)
    return models.select("k", "cluster_id", explode_coordinates("center"), "n", "cost")


def cross_validate_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ``live`` and ``trial`` models as initializations by 5-fold cross-validation."""
    tables = Tables(spark, data_dir)
    models = {name: tables.model(name) for name in ("live", "trial")}
    return model_selection.cross_validate(
        tables.points(), models, 5, QUICK_ITERATIONS, POINT_WIDTH
    )


def compare_assignment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from the ``start`` model with each canopy rule and with none, and compare costs."""
    tables = Tables(spark, data_dir)
    points = tables.points()
    initial_centers = tables.model("start")
    return model_selection.compare_rules(
        points, initial_centers, ACCOUNT_RADII, POINT_WIDTH
    )
