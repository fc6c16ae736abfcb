"""Backfill a streaming job from a stored table.

Rows are split into consecutive ranges and written unchanged to the job's inbox, one delivery per
range. After each delivery the job resumes from its checkpoint, processes the new data and stops,
like a scheduled run. Rerunning a backfill delivers only rows whose keys were not yet delivered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.sources.folders import (
    list_dir,
    require_published_dir,
    move,
    publish,
    write_table,
)
from understory.sources.text_points import write_line_files
from understory.streaming.job import StreamJob, line_stream, reading_stream
from understory.workspace import checkpoint

DEFAULT_NUM_BATCHES = 3
LINE_KEY_SCHEMA = "file_id long, line_no long"


def compute_range_upper_bounds(
    df: DataFrame, range_col: Column, num_ranges: int
) -> list[int]:
    """Split an integer column into up to ``num_ranges`` equal-width ranges.

    Return the inclusive upper bound of each range.
    """
    low, high = df.agg(F.min(range_col), F.max(range_col)).first()
    if low is None:
        return []
    return sorted(
        {low + (high - low) * (i + 1) // num_ranges for i in range(num_ranges)}
    )


class _ReplayTransport(NamedTuple):
    """Write and read callbacks for one input format. Deliveries are identified by directory name."""

    lay_out: Callable[[DataFrame, str, Sequence[str]], str]
    delivered_keys: Callable[[str, Sequence[str]], DataFrame]
    open_stream: Callable[[SparkSession, str], DataFrame]


def replay_readings(
    readings: DataFrame, job: StreamJob, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream stored readings through ``job`` in order of arrival, and return its result."""

    def write_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> str:
        return publish(
            job.spark, df.write.format("parquet").partitionBy("delivery"), path
        )

    def read_delivered_keys(inbox: str, partitions: Sequence[str]) -> DataFrame:
        return job.spark.read.schema("reading_id long").parquet(
            inbox, recursiveFileLookup=True
        )

    transport = _ReplayTransport(write_partitions, read_delivered_keys, reading_stream)
    return _replay(readings, F.unix_micros("received_at"), transport, job, deliveries)


def replay_files(
    lines: DataFrame, job: StreamJob, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream stored lines through ``job`` as text files, and return its result."""
    # Text files have no key columns, so keys are saved next to the inbox before each delivery.
    keys_dir = f"{job.folder}/delivered_keys"

    def write_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> str:
        for partition in partitions:
            write_table(
                df.where(partition).select("file_id", "line_no"),
                f"{keys_dir}/{partition}",
            )
        return write_line_files(df, path, under=["delivery"])

    def read_delivered_keys(inbox: str, partitions: Sequence[str]) -> DataFrame:
        paths = (
            require_published_dir(job.spark, f"{keys_dir}/{partition}")
            for partition in partitions
        )
        return job.spark.read.schema(LINE_KEY_SCHEMA).parquet(*paths)

    transport = _ReplayTransport(write_partitions, read_delivered_keys, line_stream)
    return _replay(lines, F.col("file_id"), transport, job, deliveries)


def _replay(
    df: DataFrame,
    range_col: Column,
    transport: _ReplayTransport,
    job: StreamJob,
    deliveries: int,
) -> DataFrame:
    spark, inbox = job.spark, f"{job.folder}/inbox"
    if delivered_partitions := list_dir(spark, inbox):
        job.catch_up(transport.open_stream(spark, inbox))
        keys_df = transport.delivered_keys(inbox, delivered_partitions)
        df = checkpoint(df.join(keys_df, keys_df.columns, "left_anti"))
    next_id = 1 + max(
        (int(name.removeprefix("delivery=")) for name in delivered_partitions),
        default=0,
    )
    if upper_bounds := dict(
        enumerate(compute_range_upper_bounds(df, range_col, deliveries), next_id)
    ):
        partitions = [f"delivery={delivery_id}" for delivery_id in upper_bounds]
        delivery_col = F.coalesce(
            *(F.when(range_col <= bound, i) for i, bound in upper_bounds.items())
        )
        bucketed_df = df.withColumn("delivery", delivery_col)
        staging_dir = transport.lay_out(bucketed_df, f"{job.folder}/outbox", partitions)
        staged_partitions = list_dir(spark, staging_dir)
        for partition in (name for name in partitions if name in staged_partitions):
            move(spark, f"{staging_dir}/{partition}", f"{inbox}/{partition}")
            job.catch_up(transport.open_stream(spark, inbox))
    return job.result()
