"""Fit a separate k-means model per group, for any number of groups and any size skew."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from understory.functions.batches import to_matrix, to_vectors
from understory.functions.vectors import aggregate_per_dimension
from understory.operators.centers import Centers
from understory.operators.centroids import update_centers
from understory.operators.kmeans import (
    KMeansRun,
    ClusterTotals,
    fit_batch,
    make_batch_aggregator,
)
from understory.operators.skew import GroupSizeSplitter
from understory.workspace import cached, checkpoint

MODEL_SCHEMA = "cluster_id long, center array<double>, n long, iterations int"
SUM_SCHEMA = "cluster_id long, n long, total array<double>"


def fit_per_group(
    points: DataFrame,
    key: str,
    initial_centers: Centers,
    max_iterations: int,
    epsilon: float,
) -> DataFrame:
    """Fit k-means to each ``key`` group, starting from ``initial_centers``.

    Returns the columns ``key``, ``cluster_id``, ``center``, ``n`` and ``iterations``.

    A group small enough for one task is shuffled once and fitted there. Larger groups are split
    into chunks and iterated together, with their models stored in a DataFrame.
    """
    if max_iterations < 1:
        raise ValueError("fitting per group needs at least one iteration")
    if not len(initial_centers):
        points = points.limit(0)
    splitter = GroupSizeSplitter(points, key, initial_centers.width)

    def fit_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        run = fit_batch(batch, KMeansRun(initial_centers, max_iterations, epsilon))
        model = run.centers.to_table(
            n=run.steps[-1].n, iterations=np.int32(len(run.steps))
        )
        return _prepend_key_column(model, group, key)

    small_groups = splitter.small(points.select(key, "features"))
    models = small_groups.applyInArrow(
        fit_group, _keyed_schema(points, key, MODEL_SCHEMA)
    )
    if not splitter.has_large:
        return models
    large_groups = splitter.large(points.select(key, "id", "features"))
    return models.unionByName(
        _fit_large_groups(large_groups, key, initial_centers, max_iterations, epsilon)
    )


def _fit_large_groups(
    points: DataFrame,
    key: str,
    initial_centers: Centers,
    max_iterations: int,
    epsilon: float,
) -> DataFrame:
    width = initial_centers.width

    def init_model(group: pa.Table) -> pa.Table:
        model = initial_centers.to_table(
            n=0, iterations=np.int32(0), pieces=group["pieces"][0].as_py()
        )
        return _prepend_key_column(model, group, key)

    def compute_partial_sums(chunk: pa.Table, model: pa.Table) -> pa.Table:
        if not chunk.num_rows or not model.num_rows:
            return pa.table({})
        model = model.sort_by("cluster_id")
        centers = Centers(
            model["cluster_id"].to_numpy(), to_matrix(model["center"], width)
        )
        (batch,) = chunk.combine_chunks().to_batches()
        totals = ClusterTotals(
            make_batch_aggregator(KMeansRun(centers))(
                batch, to_matrix(batch["features"], width)
            )
        )
        sums = {
            "cluster_id": centers.ids,
            "n": totals.n,
            "total": to_vectors(totals.sums),
        }
        return _prepend_key_column(pa.table(sums), chunk, key)

    groups = points.select(key, "pieces").distinct().groupBy(key)
    schema = _keyed_schema(points, key, f"{MODEL_SCHEMA}, pieces long")
    models = checkpoint(
        groups.applyInArrow(init_model, schema).withColumn("active", F.lit(True))
    )
    chunks = points.select(
        key, "features", F.pmod(F.xxhash64("id"), "pieces").alias("piece")
    )
    with cached(chunks.repartition(key, "piece")) as chunks:
        for iteration in range(1, max_iterations + 1):
            active = models.where("active").drop("n")
            if active.isEmpty():
                break
            replicated = active.withColumn(
                "piece", F.expr("explode(sequence(0L, pieces - 1))")
            )
            cogrouped = chunks.groupBy(key, "piece").cogroup(
                replicated.groupBy(key, "piece")
            )
            sums = (
                cogrouped.applyInArrow(
                    compute_partial_sums, _keyed_schema(points, key, SUM_SCHEMA)
                )
                .groupBy(key, "cluster_id")
                .agg(
                    F.sum("n").alias("n"),
                    aggregate_per_dimension("sum", "total", width).alias("total"),
                )
            )
            is_active = F.sum("moved").over(Window.partitionBy(key)) >= epsilon
            updated = update_centers(active, sums, width, [key])
            updated = updated.withColumns(
                {"iterations": F.lit(iteration), "active": is_active}
            )
            converged = models.where("NOT active")
            models = checkpoint(updated.select(*models.columns).unionByName(converged))
    return models.drop("pieces", "active")


def _keyed_schema(points: DataFrame, key: str, ddl: str) -> StructType:
    return StructType([points.schema[key], *StructType.fromDDL(ddl)])


def _prepend_key_column(table: pa.Table, group: pa.Table, key: str) -> pa.Table:
    return table.add_column(0, key, pa.repeat(group[key][0], table.num_rows))
