"""Weekly trends in labeled readings. Weeks are based on ``observed_at`` and start Monday, UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from understory.functions.dates import utc_week_start
from understory.functions.vectors import distance, aggregate_per_dimension
from understory.operators.diagnostics import share_within


def compute_weekly_migration(labeled_df: DataFrame) -> DataFrame:
    """Count the accounts (``n``) in cluster ``from_id`` one week and in ``to_id`` the next.

    An account's cluster for a week comes from its latest reading in that week. Aggregating to it
    first leaves one row per account and week, regardless of reading count or duplicate deliveries.
    """
    latest_cluster = F.max(F.struct("observed_at", "reading_id", "cluster_id"))[
        "cluster_id"
    ]
    week_start = utc_week_start("observed_at").alias("week_start")
    weekly_df = labeled_df.groupBy("point_id", week_start).agg(
        latest_cluster.alias("to_id")
    )
    account_window = Window.partitionBy("point_id").orderBy("week_start")
    is_consecutive = F.lag("week_start").over(account_window) == F.date_sub(
        "week_start", 7
    )
    lagged_df = weekly_df.withColumn(
        "from_id", F.when(is_consecutive, F.lag("to_id").over(account_window))
    )
    transitions_df = lagged_df.dropna(subset="from_id")
    return transitions_df.groupBy("week_start", "from_id", "to_id").agg(
        F.count("*").alias("n")
    )


def compute_weekly_drift(
    labeled_df: DataFrame, centers: DataFrame, width: int
) -> DataFrame:
    """Compute ``n``, ``share``, ``mean_distance`` and centroid ``drift`` per week and cluster."""
    week_start = utc_week_start("observed_at").alias("week_start")
    weekly_df = labeled_df.groupBy(week_start, "cluster_id").agg(
        F.count("*").alias("n"),
        aggregate_per_dimension("avg", "features", width).alias("mean"),
        F.avg("distance").alias("mean_distance"),
    )
    return weekly_df.join(centers, "cluster_id").select(
        "week_start",
        "cluster_id",
        "n",
        share_within("week_start").alias("share"),
        distance("mean", "center", width).alias("drift"),
        "mean_distance",
    )
