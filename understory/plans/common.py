"""Settings and output formatting helpers shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.vectors import explode_coordinates
from understory.operators.kmeans import AnyKMeansRun
from understory.settings import Radii

# Canopy radii for account usage vectors, in hours.
ACCOUNT_RADII = Radii(30.0, 20.0)


def explode_centers(centers: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode centers into one row per cluster and dimension.

    The output columns are ``cluster_id``, ``dim`` and ``value``, followed by ``extra_columns``.
    """
    return centers.select("cluster_id", explode_coordinates("center"), *extra_columns)


def explode_final_centers(spark: SparkSession, run: AnyKMeansRun) -> DataFrame:
    """Apply :func:`explode_centers` to a finished run, adding final sizes and iteration count."""
    iterations = F.lit(len(run.steps)).alias("iterations")
    return explode_centers(run.outcome(spark), "n", iterations)
