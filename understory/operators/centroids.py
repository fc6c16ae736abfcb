"""The k-means update step as DataFrame operations, for any number of models at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.functions.vectors import array_of, distance, aggregate_per_dimension


def compute_group_centroids(
    points: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Compute the mean vector ``center`` and size ``n`` of each group."""
    return points.groupBy(*keys).agg(
        aggregate_per_dimension("avg", "features", width).alias("center"),
        F.count("*").alias("n"),
    )


def compute_cluster_sums(
    assignments: DataFrame, width: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the vector sum ``total`` and size ``n`` of each non-empty cluster."""
    return assignments.groupBy(*group_by, "cluster_id").agg(
        aggregate_per_dimension("sum", "features", width).alias("total"),
        F.count("*").alias("n"),
    )


def update_centers(
    centers: DataFrame,
    cluster_sums: DataFrame,
    width: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Set each center to its cluster mean and add the distance ``moved``.

    Empty clusters keep their previous center.
    """
    joined = centers.join(cluster_sums, [*group_by, "cluster_id"], "left")
    mean = array_of(f"total[{dim}] / n" for dim in range(width))
    updated = joined.withColumn(
        "_new", F.when(F.col("n") > 0, mean).otherwise(F.col("center"))
    )
    return updated.withColumns(
        {
            "n": F.coalesce("n", F.lit(0)),
            "total": F.coalesce("total", F.lit([0.0] * width)),
            "moved": distance("center", "_new", width),
            "center": F.col("_new"),
        }
    ).drop("_new")


def center_shift(
    updated_centers: DataFrame, epsilon: float, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each model's total center shift and whether it is below ``epsilon`` (converged)."""
    return updated_centers.groupBy(*group_by).agg(
        F.sum("moved").alias("shift"),
        F.max("moved").alias("max_moved"),
        F.count_if(F.col("n") == 0).cast("int").alias("n_empty"),
        (F.sum("moved") < epsilon).alias("converged"),
    )


def compute_assignment_costs(
    assignments: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute count ``n``, total distance (training cost) and total squared distance (model cost)."""
    return assignments.groupBy(*group_by).agg(
        F.count("*").alias("n"),
        F.expr("coalesce(sum(distance), 0D) AS distance_cost"),
        F.expr("coalesce(sum(distance * distance), 0D) AS squared_cost"),
    )
