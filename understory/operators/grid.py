"""Radius joins between two large tables of low-dimensional vectors, as equi-joins on grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.functions.vectors import distance
from understory.operators.skew import salted_join

# A search radius overlaps up to 2 ** width cells, so grids only suit up to three dimensions.
MAX_GRID_WIDTH = 3
SEARCH_RADIUS_MARGIN = 1 + 1e-9


def cell_columns(width: int) -> list[str]:
    """Return the names of the columns that identify a grid cell."""
    return [f"_cell{dim}" for dim in range(width)]


def with_home_cell(
    df: DataFrame, vector_column: str, width: int, cell_size: float
) -> DataFrame:
    """Add the coordinates of the grid cell that contains each vector."""
    names = cell_columns(width)
    return df.withColumns(
        {
            name: F.floor(F.col(vector_column)[dim] / cell_size)
            for dim, name in enumerate(names)
        }
    )


def explode_neighbor_cells(
    df: DataFrame, vector_column: str, width: int, cell_size: float, reach: float
) -> DataFrame:
    """Replicate each row to every grid cell that may contain a point within ``reach`` of it."""
    for dim, name in enumerate(cell_columns(width)):
        value = F.col(vector_column)[dim]
        margin = reach * SEARCH_RADIUS_MARGIN
        cells = F.sequence(
            F.floor((value - margin) / cell_size), F.floor((value + margin) / cell_size)
        )
        df = df.withColumn(name, F.explode(cells))
    return df


def grid_radius_join(
    points: DataFrame, targets: DataFrame, radius: float, width: int
) -> DataFrame:
    """Join points to targets at most ``radius`` away, replacing the vectors with their ``distance``.

    Each point belongs to exactly one cell, so there are no duplicate pairs. Skewed cells are salted.
    """
    cell_size = 2 * radius or 1.0
    join_keys = cell_columns(width)
    candidates = salted_join(
        with_home_cell(points, "features", width, cell_size),
        explode_neighbor_cells(targets, "center", width, cell_size, radius),
        join_keys,
    )
    with_distance = candidates.withColumn(
        "distance", distance("features", "center", width)
    )
    return with_distance.where(F.col("distance") <= radius).drop(
        "features", "center", *join_keys
    )
