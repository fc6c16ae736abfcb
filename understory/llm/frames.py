"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from understory.operators.skew import hot_keys_from_counts, salted_join
from understory.workspace import checkpoint

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark delete its upstream shuffle files.

    The files are no longer needed, but would otherwise fill the disks until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a materialized ``df`` whose ``key`` is duplicated, with its ``count``.

    The hottest keys are salted, and adaptive query execution handles any remaining skew.
    """
    counts = checkpoint_and_cleanup(df.groupBy(key).count().where("count > 1"))
    return salted_join(
        df, counts.hint("shuffle_hash"), [key], hot=hot_keys_from_counts(counts, key)
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` ranges into a sorted ``spans`` array per key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    with_run_ids = flagged.withColumn("run", F.sum("opens").over(window))
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = with_run_ids.groupBy(*keys, "run").agg(span.alias("span"))
    return merged.groupBy(*keys).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
