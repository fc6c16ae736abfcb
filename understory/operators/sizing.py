"""Size checks that guard every collect, broadcast and single-task step."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from understory import limits

# Leave headroom in each partition, since a shuffle does not distribute rows perfectly evenly.
TASK_FILL_RATIO = 0.9


def collect_if_small(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return None if it exceeds ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as settings or metadata; raise if it exceeds ``max_rows``."""
    table = collect_if_small(frame, max_rows)
    if table is None:
        raise ValueError(f"more than {max_rows} {description}")
    return table


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``rows``, its maximum size, is small enough."""
    return F.broadcast(frame) if rows <= limits.BROADCAST_ROWS else frame


def max_broadcast_vectors(width: int) -> int:
    """Return the maximum number of ``width``-dimensional vectors that may be broadcast."""
    return min(limits.BROADCAST_ROWS, limits.MAX_BROADCAST_VALUES // width)


def num_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def num_partitions(frame: DataFrame) -> int:
    """Return the partition count of a scan, checkpoint or cached DataFrame."""
    return frame.rdd.getNumPartitions()


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), num_cores(spark))


def max_task_rows(width: int) -> int:
    """Return the maximum number of ``width``-dimensional vectors that one task may hold."""
    return min(limits.MAX_TASK_ROWS, limits.MAX_TASK_VALUES // width)


def task_rows(spark: SparkSession, total_rows: int, min_rows: int, width: int) -> int:
    """Return the rows per core, raised to ``min_rows`` and then capped at the per-task limit."""
    return min(
        max(math.ceil(total_rows / num_cores(spark)), min_rows), max_task_rows(width)
    )


def busy_groups(frame: DataFrame, keys: Sequence[str], rows: int) -> GroupedData:
    """Repartition and group roughly ``rows`` rows by ``keys`` for compute-intensive work.

    Adaptive execution sizes partitions by bytes only, and would coalesce a modest table into one or
    two tasks. A large table gets more tasks than there are shuffle partitions, to bound task size.
    """
    num_tasks = min(
        num_shuffle_partitions(frame.sparkSession), 1 + rows // limits.MIN_TILE_ROWS
    )
    num_tasks = max(num_tasks, math.ceil(rows / limits.MAX_TASK_ROWS))
    return frame.repartition(num_tasks, *keys).groupBy(*keys)


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a small scan or checkpoint across all cores. Large inputs are not shuffled."""
    cores = num_cores(frame.sparkSession)
    if 2 * num_partitions(frame) > cores:
        return frame
    return (
        frame.repartition(cores, "id")
        if "id" in frame.columns
        else frame.repartition(cores)
    )


def repartition_for_cache(frame: DataFrame, width: int) -> DataFrame:
    """Like :func:`ensure_parallelism`, but keep partitions within the task row limit for caching.

    Spark partitions a table by compressed size, which is a small fraction of the in-memory size of
    the rows once their canopies are added.
    """
    partition_sizes = frame.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows or max_partition_rows <= max_task_rows(width):
        return ensure_parallelism(frame)
    cores = num_cores(frame.sparkSession)
    num_waves = math.ceil(total_rows / (TASK_FILL_RATIO * max_task_rows(width) * cores))
    return frame.repartition(num_waves * cores)
