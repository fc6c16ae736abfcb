"""Group points by the connected components of their radius graph."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from understory import limits
from understory.functions.batches import to_matrix
from understory.functions.search import VectorIndex, to_inclusive_radius
from understory.functions.vectors import append_group_coordinate
from understory.operators.features import deduplicate_points
from understory.operators.grid import (
    MAX_GRID_WIDTH,
    cell_columns,
    explode_neighbor_cells,
)
from understory.operators.proximity import with_neighbors
from understory.operators.sizing import broadcast_if_small, busy_groups
from understory.operators.skew import salted_join
from understory.workspace import checkpoint

REPRESENTATIVES_PER_CLIQUE = 16
CLIQUES_PER_BLOCK = 16_384


def find_linked_groups(points: DataFrame, radius: float, width: int) -> DataFrame:
    """Return each point's ``id``, ``group_id`` (the lowest id in its group) and ``group_size``.

    Points closer than ``radius`` share an edge. The full edge list is never materialized, since it
    grows quadratically in dense regions. Instead, space is partitioned into cliques (grid cells
    small enough that all their points are linked), each with a few representative points. Blocks of
    cliques are connected within tasks, and only cross-block edges form the distributed graph. If a
    clique has more points than representatives and still borders another group, all its points are
    checked, so the result is exact.
    """
    if width > MAX_GRID_WIDTH or not radius > 0:
        raise ValueError(
            f"needs a positive radius and at most {MAX_GRID_WIDTH} coordinates"
        )
    keys = [f"_clique{dim}" for dim in range(width)]
    cell_size = 0.999 * radius / math.sqrt(width)
    clique_columns = {
        key: F.rint(F.col("features")[dim] / cell_size) for dim, key in enumerate(keys)
    }

    points = points.select("id", "features")
    positions = checkpoint(
        deduplicate_points(points, width).withColumns(clique_columns)
    )
    roots = _compute_block_roots(positions, keys, radius, cell_size, width)
    clique_stats = positions.groupBy(*keys).agg(
        F.min("id").alias("first_id"),
        F.sum("weight").alias("n"),
        (F.count("*") > REPRESENTATIVES_PER_CLIQUE).alias("crowded"),
    )
    cliques = checkpoint(
        roots.join(clique_stats, keys).withColumn("label", F.array_min("roots"))
    )
    cross_block_edges = cliques.select(
        F.col("label").alias("a"), F.explode("roots").alias("b")
    )
    cliques = _merge_labels(cliques.drop("roots"), cross_block_edges)
    if not cliques.where("crowded").isEmpty():
        cliques = checkpoint(cliques)
        cliques = _merge_labels(
            cliques, _find_missed_links(cliques, positions, keys, radius, width)
        )

    groups = cliques.groupBy("label").agg(
        F.min("first_id").alias("group_id"), F.sum("n").alias("group_size")
    )
    clique_groups = salted_join(cliques.select(*keys, "label"), groups, ["label"])
    keyed_points = points.withColumns(clique_columns).drop("features")
    return salted_join(keyed_points, clique_groups, keys).drop(*keys, "label")


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` of its component.

    While the graph is too large for one task, it is contracted: each node merges into the first
    node of its neighborhood under a new random ordering. Each round shrinks the graph by a constant
    factor, regardless of its shape.
    """
    edges = checkpoint(edges.where("a <> b").distinct())
    num_edges = edges.count()
    if num_edges <= limits.MAX_TASK_ROWS:
        roots = edges.groupBy(F.lit(True)).applyInArrow(
            _label_components, "node long, root long"
        )
        return broadcast_if_small(checkpoint(roots), 2 * num_edges)

    adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    first_neighbor = F.min_by("other", F.xxhash64(F.lit(seed), "other"))
    parents = checkpoint(adjacency.groupBy("node").agg(first_neighbor.alias("parent")))
    for endpoint in ("a", "b"):
        edges = salted_join(edges, parents.toDF(endpoint, "parent"), [endpoint])
        edges = edges.drop(endpoint).withColumnRenamed("parent", endpoint)
    roots = connected_components(edges, seed + 1).withColumnRenamed("node", "parent")
    resolved = salted_join(parents, roots, ["parent"], "left")
    return checkpoint(
        resolved.select("node", F.coalesce("root", "parent").alias("root"))
    )


def _compute_block_roots(
    positions: DataFrame, keys: list[str], radius: float, cell_size: float, width: int
) -> DataFrame:
    """Collect the ``roots`` of each clique's representatives from every block they are in or near."""

    def label_block(block: pa.Table) -> pa.Table:
        vectors = to_matrix(block["features"], width)
        edges = VectorIndex(vectors).within(vectors, to_inclusive_radius(radius))
        roots = block["id"].take(
            _find_component_roots(len(vectors), edges.rows, edges.targets)
        )
        clique_roots = block.select(keys).append_column("root", roots)
        return clique_roots.group_by(clique_roots.column_names).aggregate([])

    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
    representatives = positions.withColumn("_place", rank).where(
        F.col("_place") <= REPRESENTATIVES_PER_CLIQUE
    )
    block_size = cell_size * CLIQUES_PER_BLOCK ** (1 / width)
    blocks = explode_neighbor_cells(
        representatives.drop("_place"), "features", width, block_size, radius
    )
    schema = ", ".join(f"{key} double" for key in keys) + ", root long"
    by_block = busy_groups(blocks, cell_columns(width), positions.count())
    labeled = by_block.applyInArrow(label_block, schema)
    return labeled.groupBy(*keys).agg(F.collect_set("root").alias("roots"))


def _find_missed_links(
    cliques: DataFrame, positions: DataFrame, keys: list[str], radius: float, width: int
) -> DataFrame:
    """Find edges from ``crowded`` cliques to nearby cliques in other groups, checking all points."""
    neighbor_keys = [f"{key}_near" for key in keys]
    # An edge is shorter than twice the cell size, so it spans at most two cells along each axis.
    offsets = F.lit(
        [list(offset) for offset in itertools.product(range(-2, 3), repeat=width)]
    )
    dense_cliques = cliques.where("crowded").select(*keys, "label", F.explode(offsets))
    dense_cliques = dense_cliques.toDF(*keys, "a", "step")
    shifted_keys = {
        name: F.col(keys[dim]) + F.col("step")[dim]
        for dim, name in enumerate(neighbor_keys)
    }
    neighbor_cliques = cliques.select(*keys, "label").toDF(*neighbor_keys, "b")
    borders = (
        dense_cliques.withColumns(shifted_keys)
        .join(neighbor_cliques, neighbor_keys)
        .where("a <> b")
    )
    borders = checkpoint(borders.withColumn("border", F.monotonically_increasing_id()))
    if borders.isEmpty():
        return borders.select("a", "b")
    # One edge is enough to merge two groups, so only find each point's nearest neighbor per border.
    vectors = positions.select(*keys, "features")
    augmented = append_group_coordinate("features", "border", radius)
    queries = salted_join(vectors, borders, keys).select(
        "a", augmented.alias("features")
    )
    targets = salted_join(
        vectors.toDF(*neighbor_keys, "features"), borders, neighbor_keys
    )
    targets = checkpoint(targets.select("b", augmented.alias("center")))
    matched = with_neighbors(checkpoint(queries), targets, 1, width + 1)
    nearest = matched.select("a", F.inline("neighbors"))
    return nearest.where(F.col("distance") < radius).select("a", "b")


def _merge_labels(cliques: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(edges).withColumnRenamed("node", "label")
    merged = cliques.join(roots, "label", "left")
    return merged.withColumn("label", F.coalesce("root", "label")).drop("root")


def _label_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = _find_component_roots(len(nodes), *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[roots]})


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, for an in-memory graph of ``size`` nodes."""
    labels = np.arange(size)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels
