"""Exact radius and nearest-neighbor joins between points (``features``) and targets (``center``).

A small target table is broadcast, so the points are never shuffled. A large one is co-partitioned
with the points by grid cell or by tile. The first target column must be a unique id, which is used
to break ties, and the two sides must not share column names.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from understory.functions.batches import map_each_batch, with_batch_columns
from understory.functions.search import to_inclusive_radius
from understory.operators.grid import MAX_GRID_WIDTH, grid_radius_join
from understory.operators.targets import Targets, joined_schema, matches_field
from understory.operators.tiles import Routing, TileLayout
from understory.workspace import checkpoint


def radius_join(
    points: DataFrame, targets: DataFrame, radius: float, width: int
) -> DataFrame:
    """Join points to targets within ``radius``, returning non-vector columns and ``distance``."""
    small_targets = Targets.if_small(targets, width)
    if small_targets is None:
        return shuffled_radius_join(points, targets, radius, width)
    join_batch = partial(small_targets.joined_within, radius=radius)
    return map_each_batch(
        points, join_batch, joined_schema(points, targets), small_targets.batch_rows
    )


def shuffled_radius_join(
    points: DataFrame, targets: DataFrame, radius: float, width: int
) -> DataFrame:
    """Run :func:`radius_join` as a shuffle join, for when both sides are large."""
    if width <= MAX_GRID_WIDTH:
        return grid_radius_join(points, targets, radius, width)
    tiles = TileLayout(targets, width)
    return tiles.join(
        points,
        targets,
        route=partial(tiles.within_reach, reach=radius),
        probe=partial(Targets.joined_within, radius=radius),
        schema=joined_schema(points, targets),
    )


def prune_within_radius(
    points: DataFrame, targets: DataFrame, radius: float, width: int
) -> DataFrame:
    """Drop the points that equal a target or lie closer than ``radius`` to one."""
    inclusive_radius = to_inclusive_radius(radius)
    small_targets = Targets.if_small(targets, width)
    if small_targets is None:
        matched = shuffled_radius_join(
            points.select("id", "features"), targets, inclusive_radius, width
        )
        return points.join(matched.select("id"), "id", "left_anti").select(
            *points.columns
        )
    return map_each_batch(
        points,
        partial(small_targets.beyond, radius=inclusive_radius),
        points.schema,
        small_targets.batch_rows,
    )


def with_neighbors(
    points: DataFrame, targets: DataFrame, k: int, width: int
) -> DataFrame:
    """Add ``neighbors``: the ``k`` nearest targets at any distance, sorted by distance, then id."""
    small_targets = Targets.if_small(targets, width)
    if small_targets is None:
        return with_tiled_neighbors(points, targets, k, width)

    def find_neighbors(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            small_targets.as_lists(
                small_targets.index.nearest(small_targets.vectors_of(batch), k),
                len(batch),
            )
        ]

    return with_batch_columns(
        points,
        [matches_field("neighbors", targets)],
        find_neighbors,
        small_targets.batch_rows,
    )


def with_tiled_neighbors(
    points: DataFrame, targets: DataFrame, k: int, width: int, effort: float = 1.0
) -> DataFrame:
    """Run :func:`with_neighbors` as a two-pass shuffle join, for when both sides are large.

    The first pass finds candidate neighbors in each point's home tile, which bounds its search
    radius. Only points whose search radius overlaps other tiles are shuffled a second time. The
    result is exact unless ``effort`` is below 1, which scales the search radius by that factor.
    """
    tiles = TileLayout(targets, width)
    neighbors_field = matches_field("neighbors", targets)

    def route_to_other_tiles(batch: pa.RecordBatch) -> Routing:
        return tiles.away(batch, batch["_reach"].to_numpy())

    def search_home_tile(
        tile_targets: Targets, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        matches = tile_targets.index.nearest(
            tile_targets.vectors_of(batch), k, effort=effort
        )
        search_radii = effort * matches.reach(len(batch), k)
        is_resolved = (
            np.bincount(tiles.away(batch, search_radii).rows, minlength=len(batch)) == 0
        )
        batch = batch.append_column(
            "neighbors", tile_targets.as_lists(matches, len(batch))
        )
        return batch.append_column("_reach", pa.array(search_radii, mask=is_resolved))

    def search_other_tile(
        tile_targets: Targets, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        max_distances = batch["_reach"].to_numpy() / effort
        matches = tile_targets.index.nearest(
            tile_targets.vectors_of(batch), k, max_distances, effort
        )
        return batch.select(["_row"]).append_column(
            "neighbors", tile_targets.as_lists(matches, len(batch))
        )

    # The row id also allows large groups of duplicate rows to be spread across tasks.
    with_row_id = checkpoint(points.withColumn("_row", F.monotonically_increasing_id()))
    first_pass_schema = StructType(
        [*with_row_id.schema, neighbors_field, StructField("_reach", DoubleType())]
    )
    first_pass = checkpoint(
        tiles.join(
            with_row_id, targets, tiles.home, search_home_tile, first_pass_schema
        )
    )
    unresolved = first_pass.where("_reach IS NOT NULL")

    queries = unresolved.select("_row", "features", "_reach")
    second_pass_schema = StructType([first_pass.schema["_row"], neighbors_field])
    second_pass = tiles.join(
        queries,
        targets,
        route_to_other_tiles,
        search_other_tile,
        second_pass_schema,
        "_reach",
    )
    candidates = (
        second_pass.select("_row", F.explode("neighbors").alias("rival"))
        .groupBy("_row")
        .agg(F.collect_list("rival").alias("_rivals"))
    )
    top_k = F.slice(F.sort_array(F.concat("neighbors", "_rivals")), 1, k)
    merged = unresolved.join(candidates, "_row", "left").select(
        *points.columns, F.coalesce(top_k, "neighbors").alias("neighbors")
    )
    return first_pass.where("_reach IS NULL").drop("_row", "_reach").unionByName(merged)
