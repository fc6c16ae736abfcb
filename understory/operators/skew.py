"""Skew-resistant joins, grouping and window functions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from understory import limits
from understory.operators.sizing import (
    broadcast_if_small,
    max_broadcast_vectors,
    busy_groups,
    num_cores,
    task_rows,
)
from understory.workspace import checkpoint

MAX_HOT_KEYS = 256
SAMPLED_ROWS_PER_HOT_KEY = 50


def hot_keys(frame: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Detect hot keys from a sample and map each key's hash to its number of salt buckets.

    Any hot keys beyond ``MAX_HOT_KEYS`` are left for adaptive execution to split.
    """
    fraction = min(SAMPLED_ROWS_PER_HOT_KEY / limits.HOT_KEY_ROWS, 1.0)
    threshold = fraction * limits.HOT_KEY_ROWS
    max_buckets = 4 * num_cores(frame.sparkSession)
    counts = frame.sample(fraction, seed=0).groupBy(F.xxhash64(*on)).count()
    hot_counts = (
        counts.where(f"count >= {threshold}")
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        key_hash: min(math.ceil(4 * count / threshold), max_buckets)
        for key_hash, count in hot_counts
    }


def hot_keys_from_counts(
    counts: DataFrame, key: str, size: str = "count"
) -> dict[int, int]:
    """Like :func:`hot_keys`, but use stored per-key counts in ``size`` to avoid a data scan."""
    hot_counts = counts.where(F.col(size) >= limits.HOT_KEY_ROWS).orderBy(F.desc(size))
    buckets_sql = f"int(least(ceil(4 * {size} / {limits.HOT_KEY_ROWS}), {4 * num_cores(counts.sparkSession)}))"
    return dict(
        hot_counts.select(F.xxhash64(key), F.expr(buckets_sql)).take(MAX_HOT_KEYS)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys in ``facts`` to spread them across tasks.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    hot = hot_keys(facts, on) if hot is None else hot
    if not hot:
        return facts.join(lookup, list(on), how)
    hash_sql = f"xxhash64({', '.join(on)})"
    map_entries = ", ".join(f"{key_hash}L, {count}" for key_hash, count in hot.items())
    num_buckets = F.expr(
        f"if({hash_sql} IN ({', '.join(map(str, hot))}), map({map_entries})[{hash_sql}], 1)"
    )
    facts = facts.withColumn("_salt", F.pmod(F.hash("*"), num_buckets))
    lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return facts.join(lookup, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    width: int = 1,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join to a materialized table, by broadcast if its row count is small and salted otherwise.

    ``width`` is the dimension of any vectors in ``lookup``. Passing known ``hot`` keys skips the
    scan of ``facts`` that would detect them.
    """
    if lookup.count() <= max_broadcast_vectors(width):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, hot)


class GroupSizeSplitter:
    """Separate groups that fit in one task from oversized groups that must be distributed.

    Null keys are treated as a regular group.
    """

    def __init__(self, frame: DataFrame, key: str, width: int) -> None:
        self.key = key
        self._oversized: DataFrame | None = None
        group_sizes = frame.groupBy(F.col(key).alias("_key")).count()
        total_rows, max_group_rows = group_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
        self._rows = total_rows or 0
        row_limit = task_rows(
            frame.sparkSession, self._rows, limits.MIN_TASK_ROWS, width
        )
        if total_rows and max_group_rows > row_limit:
            oversized = group_sizes.where(F.col("count") > row_limit).select(
                "_key",
                F.monotonically_increasing_id().alias("group_number"),
                F.ceil(F.col("count") / min(row_limit, limits.MIN_TASK_ROWS)).alias(
                    "pieces"
                ),
            )
            oversized = checkpoint(oversized)
            self._oversized = broadcast_if_small(oversized, oversized.count())

    @property
    def has_large(self) -> bool:
        return self._oversized is not None

    def small(self, frame: DataFrame) -> GroupedData:
        """Return the groups of ``frame`` that fit in one task."""
        small_df = self._match(frame, "left_anti") if self.has_large else frame
        return busy_groups(small_df, [self.key], self._rows)

    def large(self, frame: DataFrame) -> DataFrame:
        """Return rows of oversized groups, with ``group_number`` and the split count ``pieces``."""
        return self._match(frame, "inner").drop("_key")

    def _match(self, frame: DataFrame, how: str) -> DataFrame:
        return frame.join(
            self._oversized, F.col(self.key).eqNullSafe(F.col("_key")), how
        )


def with_rank(
    frame: DataFrame, key: str, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add ``row_number`` per non-null ``key`` without shuffling an entire key to one task."""
    partitioned = _partition_by_range(frame, key, order)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_sizes = partitioned.groupBy(key, "_slice").count()
    local_window = Window.partitionBy(key, "_slice").orderBy(*order)
    rank = F.row_number().over(local_window) + F.coalesce("_carried", F.lit(0))
    joined = _join_boundary_values(
        partitioned, slice_sizes, key, F.sum("count").over(preceding_window)
    )
    return joined.select(*frame.columns, rank.alias(name))


def with_previous(
    frame: DataFrame, key: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the ``lag`` of a non-null ``value`` per non-null ``key``, as in :func:`with_rank`."""
    partitioned = _partition_by_range(frame, key, order)
    last_values = partitioned.groupBy(key, "_slice").agg(
        F.max_by(value, F.struct(*order)).alias("last")
    )
    local_window = Window.partitionBy(key, "_slice").orderBy(*order)
    cross_slice_window = Window.partitionBy(key).orderBy("_slice")
    previous = F.coalesce(F.lag(value).over(local_window), "_carried")
    joined = _join_boundary_values(
        partitioned, last_values, key, F.lag("last").over(cross_slice_window)
    )
    return joined.select(*frame.columns, previous.alias(name))


def _partition_by_range(
    frame: DataFrame, key: str, order: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows into even slices, checkpointing to freeze the sampled boundaries."""
    partitioned = frame.repartitionByRange(key, *order)
    return checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))


def _join_boundary_values(
    partitioned: DataFrame, summary: DataFrame, key: str, carry_expr: Column
) -> DataFrame:
    # Only a slice's first key can start in an earlier slice, so there is at most one row per slice.
    boundary_values = summary.select(
        key, "_slice", carry_expr.alias("_carried")
    ).dropna(subset="_carried")
    return partitioned.join(F.broadcast(boundary_values), [key, "_slice"], "left")
