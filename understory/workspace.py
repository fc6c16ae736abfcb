"""Store intermediate data in the cluster's shared checkpoint directory or in executor caches."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_UNION_INPUTS = 64


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    Only a local-mode session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="understory-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir
        or f"{ensure_shared_dir(spark).rstrip('/')}/output-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    ensure_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_pages(pages: Iterable[DataFrame], empty_df: DataFrame) -> DataFrame:
    """Checkpoint each page of a result as it is produced, and return the union of all pages."""
    union_df = empty_df
    for page_number, page in enumerate(pages, 1):
        union_df = union_df.unionByName(checkpoint(page))
        if page_number % MAX_UNION_INPUTS == 0:
            union_df = checkpoint(union_df.hint("rebalance"))
    return union_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
