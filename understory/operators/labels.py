"""Cluster labeling and point classification from manual labels (``id``, ``label``)."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.operators.centroids import compute_group_centroids
from understory.operators.proximity import with_neighbors
from understory.operators.skew import salted_join
from understory.workspace import checkpoint


def build_labeled_examples(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to points, returning one row per matched point and distinct label.

    Labels are trimmed and lowercased (ASCII only) before deduplication. Empty labels are dropped.
    """
    normalized = F.translate(
        F.trim("label"), string.ascii_uppercase, string.ascii_lowercase
    )
    cleaned_df = (
        labels.select("id", normalized.alias("label")).where("label <> ''").distinct()
    )
    return salted_join(cleaned_df, points.select("id", "features"), ["id"])


def compute_label_purity(examples: DataFrame) -> DataFrame:
    """Return each cluster's most frequent label (``top_label``) and its share (``purity``)."""
    counts_df = examples.groupBy("cluster_id", "label").count()
    return counts_df.groupBy("cluster_id").agg(
        F.sum("count").alias("n_labels"),
        F.min_by("label", F.struct(-F.col("count"), "label")).alias("top_label"),
        (F.max("count") / F.sum("count")).alias("purity"),
    )


def classify_by_centroid(points: DataFrame, labels: DataFrame, width: int) -> DataFrame:
    """Assign each point the label of the nearest label centroid, as ``predicted``.

    ``agrees`` is true if the prediction matches any of the point's labels, and null if the point
    is unlabeled.
    """
    examples = checkpoint(build_labeled_examples(points, labels))
    centroids = compute_group_centroids(examples, ["label"], width)
    centroids = checkpoint(
        centroids.select(F.col("label").alias("predicted"), "center")
    )

    def classify(df: DataFrame) -> DataFrame:
        matched_df = with_neighbors(df, centroids, 1, width)
        return matched_df.select(*df.drop("features").columns, F.inline("neighbors"))

    agreement_df = (
        classify(examples).groupBy("id").agg(F.expr("any(label = predicted) AS agrees"))
    )
    classified_df = classify(points.select("id", "features")).join(
        agreement_df, "id", "left"
    )
    return classified_df.select("id", "predicted", "distance", "agrees")
