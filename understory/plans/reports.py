"""Reports on the account and reading clusters assigned by the ``live`` model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from understory.operators import diagnostics, labels, trends
from understory.operators.nearest import with_nearest_center
from understory.sources.tables import POINT_WIDTH, Tables


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how accounts would be reassigned if the ``trial`` model replaced ``live``."""
    tables = Tables(spark, data_dir)
    live = tables.model("live")
    trial = tables.model("trial")
    transitions = diagnostics.compare_models(tables.points(), live, trial, POINT_WIDTH)
    return transitions.withColumnsRenamed(
        {"current_id": "live_id", "proposed_id": "trial_id"}
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature statistics for each cluster and compare them with the population."""
    tables = Tables(spark, data_dir)
    return diagnostics.cluster_profiles(_labeled(tables, tables.points()), POINT_WIDTH)


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts nearest to each cluster center, deduplicated by feature vector."""
    tables = Tables(spark, data_dir)
    labeled = _labeled(tables, tables.points())
    exemplars = diagnostics.cluster_exemplars(labeled, count=10, width=POINT_WIDTH)
    return exemplars.selectExpr("cluster_id", "rank", "id AS point_id", "distance")


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose distance to the center exceeds their cluster's 99th percentile."""
    tables = Tables(spark, data_dir)
    outliers = diagnostics.find_cluster_outliers(
        _labeled(tables, tables.points()), percent=99
    )
    return outliers.withColumnRenamed("id", "point_id")


def approx_cluster_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radii that contain 50%, 90% and 99% of each cluster."""
    tables = Tables(spark, data_dir)
    radii = diagnostics.estimate_cluster_radii(
        _labeled(tables, tables.points()), [50, 90, 99]
    )
    return radii.select("cluster_id", "pct", "n", "radius")


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster silhouette scores for the ``live`` and ``trial`` models."""
    tables = Tables(spark, data_dir)
    models = {name: tables.model(name) for name in ("live", "trial")}
    return diagnostics.compute_cluster_silhouettes(tables.points(), models, POINT_WIDTH)


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cluster's least separated neighbor, which is a candidate for merging."""
    tables = Tables(spark, data_dir)
    return diagnostics.cluster_separation(
        tables.points(), tables.model("live"), POINT_WIDTH
    )


def cluster_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's most frequent manually labeled account type and its label purity."""
    tables = Tables(spark, data_dir)
    examples = labels.build_labeled_examples(tables.points(), tables.labels())
    return labels.compute_label_purity(_labeled(tables, examples))


def nearest_centroid_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's type from the nearest centroid of the manually labeled types."""
    tables = Tables(spark, data_dir)
    classified = labels.classify_by_centroid(
        tables.points(), tables.labels(), POINT_WIDTH
    )
    return classified.withColumnRenamed("id", "point_id")


def store_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's cluster distribution and its lift over the overall distribution."""
    tables = Tables(spark, data_dir)
    points = tables.points("store_id").dropna(subset="store_id")
    return diagnostics.compute_cluster_mix(_labeled(tables, points), "store_id")


def cluster_migration_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week account transitions between clusters."""
    tables = Tables(spark, data_dir)
    readings = tables.readings().dropna(subset=["point_id", "observed_at"])
    return trends.compute_weekly_migration(_labeled(tables, readings))


def cluster_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each week's readings from the ``live`` model's centers."""
    tables = Tables(spark, data_dir)
    readings = (
        tables.readings().dropna(subset="observed_at").dropDuplicates(["reading_id"])
    )
    return trends.compute_weekly_drift(
        _labeled(tables, readings), tables.model("live"), POINT_WIDTH
    )


def _labeled(tables: Tables, df: DataFrame) -> DataFrame:
    return with_nearest_center(df, tables.model("live"), POINT_WIDTH)
