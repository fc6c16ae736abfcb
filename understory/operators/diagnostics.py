"""Clustering diagnostics. ``labeled`` inputs have ``cluster_id`` and ``distance`` columns.

Each report aggregates before it shuffles. Window functions run only over those aggregates, whose
size is bounded by the model, or over evenly sized partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from understory import limits
from understory.functions.batches import to_matrix
from understory.functions.search import row_distances
from understory.functions.vectors import distance, aggregate_per_dimension
from understory.operators.centers import Model
from understory.operators.centroids import compute_group_centroids
from understory.operators.features import deduplicate_points
from understory.operators.nearest import (
    with_label_columns,
    with_nearest_center,
    with_nearest_of_each,
    with_two_nearest_centers,
)
from understory.operators.sizing import busy_groups
from understory.operators.skew import lookup_join, with_rank
from understory.workspace import checkpoint

SKETCH_ACCURACY = 10_000
BOUND_SAMPLE_FRACTION = 0.01
MAX_SEPARATION_VALUES = 1 << 20
SEPARATION_SCHEMA = "cluster_id long, rival_id long, ratio double"
PROFILE_AGGREGATES = {
    "mean_value": "avg",
    "sd_value": "stddev_pop",
    "min_value": "min",
    "max_value": "max",
}


def share_within(*keys: str) -> Column:
    """Return a row's ``n`` as a fraction of the total over all rows with the same ``keys``."""
    return F.col("n") / F.sum("n").over(Window.partitionBy(*keys))


def cluster_profiles(labeled: DataFrame, width: int) -> DataFrame:
    """Compute the mean, standard deviation, range and ``contrast`` per cluster and ``dim``.

    ``contrast`` is the z-score of the cluster mean relative to all points. Population statistics
    are pooled from the per-cluster aggregates, so the points are scanned once.
    """
    clusters = labeled.groupBy("cluster_id").agg(
        F.count("*").alias("n"),
        *(
            aggregate_per_dimension(func, "features", width).alias(name)
            for name, func in PROFILE_AGGREGATES.items()
        ),
    )
    dim_stats = F.posexplode(F.arrays_zip(*PROFILE_AGGREGATES)).alias("dim", "of")
    profiles = clusters.select("*", dim_stats).select("cluster_id", "dim", "n", "of.*")

    dim_window = Window.partitionBy("dim")

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("n") * value).over(dim_window) / F.sum("n").over(dim_window)

    profiles = profiles.withColumn(
        "_offset", F.col("mean_value") - weighted_mean(F.col("mean_value"))
    )
    variance = weighted_mean(F.col("sd_value") ** 2 + F.col("_offset") ** 2)
    has_variance = F.min("min_value").over(dim_window) < F.max("max_value").over(
        dim_window
    )
    contrast = F.when(has_variance, F.try_divide("_offset", F.sqrt(variance)))
    return profiles.withColumn("contrast", contrast).drop("_offset")


def cluster_exemplars(labeled: DataFrame, count: int, width: int) -> DataFrame:
    """Return the ``count`` distinct vectors nearest each center, with their exact ``rank``.

    The k-th smallest distance in a sample is an upper bound on the k-th smallest overall. Filtering
    on that bound first means only a few candidates are shuffled instead of the whole table.
    """
    cluster_window = Window.partitionBy("cluster_id")
    sampled = (
        labeled.sample(BOUND_SAMPLE_FRACTION, seed=0)
        .select("cluster_id", "distance")
        .distinct()
    )
    ranked = sampled.withColumn(
        "rank", F.row_number().over(cluster_window.orderBy("distance"))
    )
    bounds = ranked.where(f"rank = {count}").selectExpr(
        "cluster_id", "distance AS bound"
    )
    with_bounds = lookup_join(labeled, checkpoint(bounds), ["cluster_id"], "left")
    candidates = with_bounds.where("bound IS NULL OR distance <= bound").drop("bound")
    rank = F.row_number().over(cluster_window.orderBy("distance", "id"))
    return (
        deduplicate_points(candidates, width)
        .withColumn("rank", rank)
        .where(f"rank <= {count}")
    )


def find_cluster_outliers(labeled: DataFrame, percent: int) -> DataFrame:
    """Return the points beyond their cluster's ``cutoff``, the exact ``percent`` distance percentile.

    A quantile sketch gives a guaranteed lower bound on the cutoff, so only the tail is ranked.
    """
    lower_quantile = max(percent / 100 - 4 / SKETCH_ACCURACY, 0.0)
    lower_bounds = labeled.groupBy("cluster_id").agg(
        F.expr(f"count(*) * {100 - percent} DIV 100 + 1 AS cutoff_rank"),
        F.percentile_approx("distance", lower_quantile, SKETCH_ACCURACY).alias("floor"),
    )
    with_bounds = lookup_join(
        labeled["id", "cluster_id", "distance"],
        checkpoint(lower_bounds),
        ["cluster_id"],
    )
    tail = checkpoint(with_bounds.where("distance >= floor"))
    ranked = with_rank(tail, "cluster_id", [F.desc("distance"), "id"], "rank")
    cutoffs = ranked.where("rank = cutoff_rank").selectExpr(
        "cluster_id", "distance AS cutoff"
    )
    outliers = lookup_join(tail, checkpoint(cutoffs), ["cluster_id"]).where(
        "distance > cutoff"
    )
    return outliers.select("id", "cluster_id", "distance", "cutoff")


def estimate_cluster_radii(labeled: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate the ``radius`` containing ``pct`` percent of each cluster, using a quantile sketch."""
    radii = F.percentile_approx(
        "distance", [pct / 100 for pct in percents], SKETCH_ACCURACY
    )
    clusters = labeled.groupBy("cluster_id").agg(
        F.count("*").alias("n"), radii.alias("radius")
    )
    clusters = clusters.withColumn("pct", F.lit(list(percents)))
    return clusters.select("cluster_id", "n", F.inline(F.arrays_zip("pct", "radius")))


def compute_cluster_silhouettes(
    points: DataFrame, models: Mapping[str, DataFrame], width: int
) -> DataFrame:
    """Compute the mean center-based silhouette per cluster and per model in a single scan.

    Each point scores (b - a) / b, where a and b are its distances to the nearest and
    second-nearest distinct centers.
    """
    min_cluster_id = F.min("cluster_id").alias("cluster_id")
    deduplicated = {
        name: centers.groupBy("center").agg(min_cluster_id)
        for name, centers in models.items()
    }
    score = F.expr(
        "coalesce(try_divide(second_distance - distance, second_distance), 0D)"
    )
    clusters = (
        with_nearest_of_each(
            points.select("features"), deduplicated, width, with_two_nearest_centers
        )
        .groupBy("model_name", "cluster_id")
        .agg(F.count("*").alias("n"), F.avg(score).alias("silhouette"))
    )
    model_window = Window.partitionBy("model_name")
    model_score = F.sum(F.col("n") * F.col("silhouette")).over(model_window) / F.sum(
        "n"
    ).over(model_window)
    return clusters.withColumn("model_silhouette", model_score)


def cluster_separation(points: DataFrame, model: Model, width: int) -> DataFrame:
    """Compute each cluster's ``scatter`` and the ``rival_id`` with the highest Davies-Bouldin ``ratio``.

    A distant cluster with high scatter can have the highest ratio, so all pairs are compared, block
    by block.
    """
    labeled = with_nearest_center(points.select("features"), model, width)
    centroids = checkpoint(compute_group_centroids(labeled, ["cluster_id"], width))
    scatters = (
        lookup_join(labeled, centroids.drop("n"), ["cluster_id"], width=width)
        .groupBy("cluster_id")
        .agg(F.avg(distance("features", "center", width)).alias("scatter"))
    )
    clusters = checkpoint(centroids.join(scatters, "cluster_id"))
    rival_id = F.min_by("rival_id", F.struct(-F.col("ratio"), "rival_id")).alias(
        "rival_id"
    )
    block_ratios = _max_ratios_by_block(clusters, width).groupBy("cluster_id")
    max_ratios = block_ratios.agg(rival_id, F.max("ratio").alias("ratio"))
    return clusters.drop("center").join(max_ratios, "cluster_id", "left")


def compare_models(
    points: DataFrame, current: Model, proposed: Model, width: int
) -> DataFrame:
    """Cross-tabulate the points' cluster assignments by ``current_id`` and ``proposed_id``."""
    models = {"current_id": current, "proposed_id": proposed}
    labeled = with_label_columns(points.select("features"), models, width)
    cluster_ids = (F.col(name)["cluster_id"].alias(name) for name in models)
    transitions = labeled.groupBy(*cluster_ids).agg(F.count("*").alias("n"))
    size_window = Window.partitionBy("current_id").orderBy(F.desc("n"), "proposed_id")
    return transitions.withColumns(
        {
            "share": share_within("current_id"),
            "best_match": F.row_number().over(size_window) == 1,
        }
    )


def compute_cluster_mix(labeled: DataFrame, key: str) -> DataFrame:
    """Compute each cluster's ``share`` of each ``key`` group and its ``lift`` over the overall share."""
    counts = checkpoint(labeled.groupBy(key, "cluster_id").agg(F.count("*").alias("n")))
    sizes = counts.groupBy("cluster_id").agg(F.sum("n").alias("n"))
    expected_share = (F.col("n") / counts.agg(F.sum("n")).scalar()).alias("_expected")
    overall_shares = checkpoint(sizes.select("cluster_id", expected_share))
    mix = lookup_join(
        counts.withColumn("share", share_within(key)), overall_shares, ["cluster_id"]
    )
    return mix.select(
        key, "cluster_id", "n", "share", F.expr("share / _expected AS lift")
    )


def _max_ratios_by_block(clusters: DataFrame, width: int) -> DataFrame:
    """Find each cluster's highest Davies-Bouldin ratio per block, with one task per block pair."""

    def compute_max_ratios(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({})
        right = right.sort_by("cluster_id")
        ids, scatter = (np.asarray(right[name]) for name in ("cluster_id", "scatter"))
        vectors = to_matrix(right["center"], width)
        results = []
        for batch in left.to_batches(1 + MAX_SEPARATION_VALUES // vectors.size):
            distances = row_distances(
                to_matrix(batch["center"], width)[:, None], vectors
            )
            is_self_pair = np.asarray(batch["cluster_id"])[:, None] == ids
            ratios = np.full(distances.shape, -1.0)
            np.divide(
                np.asarray(batch["scatter"])[:, None] + scatter,
                distances,
                ratios,
                where=~is_self_pair,
            )
            max_ratios = {
                "rival_id": ids[ratios.argmax(axis=1)],
                "ratio": ratios.max(axis=1),
            }
            results.append(pa.table({"cluster_id": batch["cluster_id"]} | max_ratios))
        return pa.concat_tables(results)

    num_blocks = 1 + clusters.count() // limits.MIN_TILE_ROWS

    def group_by_block_pair(hash_column: str, replica_column: str) -> GroupedData:
        replicated = clusters.toDF(*clusters.columns).selectExpr(
            "*",
            f"pmod(xxhash64(cluster_id), {num_blocks}) AS {hash_column}",
            f"explode(sequence(0L, {num_blocks - 1})) AS {replica_column}",
        )
        return busy_groups(
            replicated,
            ["row", "column"],
            num_blocks * num_blocks * limits.MIN_TILE_ROWS,
        )

    cogrouped = group_by_block_pair("row", "column").cogroup(
        group_by_block_pair("column", "row")
    )
    return cogrouped.applyInArrow(compute_max_ratios, SEPARATION_SCHEMA).where(
        "ratio >= 0"
    )
