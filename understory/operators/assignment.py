"""Rules for assigning points to k-means clusters.

Canopy membership is stored in a column of the points, so each rule needs only the point's own row
and the centers. No iteration joins or shuffles the points, unless the model is too large to
broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from understory.functions.batches import to_matrix, to_vectors, with_batch_columns
from understory.functions.search import MatchPairs, VectorIndex, row_distances
from understory.operators import table_assignment
from understory.operators.canopies import with_canopies, with_leader_vectors
from understory.operators.centers import Centers, Model, load_if_small
from understory.operators.leaders import select_leaders
from understory.operators.nearest import (
    find_most_similar_centers,
    with_most_similar_center,
    with_nearest_center,
)
from understory.operators.sizing import ensure_parallelism
from understory.settings import Radii
from understory.workspace import checkpoint


class Assignment(NamedTuple):
    """The index of the assigned center and the distance to it, for each row of a batch."""

    places: np.ndarray
    distances: np.ndarray
    via_canopy: np.ndarray
    # Indices of the centers that exactly match a row, with one entry per matching row.
    equalled: np.ndarray

    def redirect(self, pairs: MatchPairs) -> Assignment:
        """Reassign the rows in ``pairs``, in place, to the centers selected via their canopies."""
        self.places[pairs.rows] = pairs.targets
        self.distances[pairs.rows] = pairs.distances
        self.via_canopy[pairs.rows] = True
        return self


Assigner = Callable[[pa.RecordBatch, np.ndarray], Assignment]


class NearestCenterRule:
    """Base rule: assign each point to the nearest center, breaking ties by lowest cluster id."""

    name = "nearest"
    # Columns the rule reads in addition to the features.
    columns: tuple[str, ...] = ()

    def knows(self, centers: np.ndarray) -> bool:
        """Return whether the rule is already prepared for these centers."""
        return True

    def prepare(self, points: DataFrame, centers: np.ndarray) -> None:
        """Look up and cache any data the rule needs for these centers."""

    def columns_for(self, centers: np.ndarray) -> tuple[str, ...]:
        """Return the subset of ``columns`` required for these centers."""
        return self.columns

    def assigner(self, centers: np.ndarray) -> Assigner:
        """Return a function that assigns a batch and its vectors to these centers."""
        index = VectorIndex(centers)

        def assign(batch: pa.RecordBatch, vectors: np.ndarray) -> Assignment:
            _, indices, distances = index.nearest(vectors)
            return Assignment(
                indices, distances, np.zeros(len(batch), bool), indices[distances == 0]
            )

        return assign

    def by_table(self, points: DataFrame, centers: DataFrame, width: int) -> DataFrame:
        """Add ``cluster_id`` and ``distance`` using a DataFrame of centers of any size."""
        return with_nearest_center(points, centers, width)


class FirstSharedCanopyRule(NearestCenterRule):
    """Assign each point to the lowest-id center that shares a canopy, falling back to the nearest.

    A center belongs to a canopy only while it equals one of the canopy's members. ``column`` holds
    each point's canopy ids, and ``leaders`` optionally lists the canopies for reporting.
    """

    name = "first_shared"

    def __init__(
        self, column: str = "canopy_ids", leaders: DataFrame | None = None
    ) -> None:
        self.columns = (column,)
        self.leaders = leaders
        self._canopies_of: dict[tuple[float, ...], list] = {}

    def knows(self, centers: np.ndarray) -> bool:
        return all(tuple(center) in self._canopies_of for center in centers.tolist())

    def prepare(self, points: DataFrame, centers: np.ndarray) -> None:
        if self.knows(centers):
            return
        # Identical vectors have the same canopies, so this collects at most one row per center.
        members = (
            filter_points_matching_centers(points, centers)
            .select("features", *self.columns)
            .distinct()
        )
        self._canopies_of |= {tuple(center): [] for center in centers.tolist()}
        self._canopies_of |= {
            tuple(vector): canopies for vector, canopies in members.collect()
        }

    def columns_for(self, centers: np.ndarray) -> tuple[str, ...]:
        return self.columns if self._first_centers(centers) else ()

    def assigner(self, centers: np.ndarray) -> Assigner:
        assign_nearest = super().assigner(centers)
        center_by_canopy = self._first_centers(centers)
        if not center_by_canopy:
            return assign_nearest
        (column,), no_center = self.columns, len(centers)
        canopy_ids = pa.array(list(center_by_canopy))
        center_indices = np.array([*center_by_canopy.values(), no_center])

        def assign(batch: pa.RecordBatch, vectors: np.ndarray) -> Assignment:
            canopy_indices = pc.index_in(batch[column].flatten(), canopy_ids).fill_null(
                len(canopy_ids)
            )
            first_center = np.full(len(batch), no_center)
            np.minimum.at(
                first_center,
                _parent_row_indices(batch[column]),
                center_indices[canopy_indices.to_numpy()],
            )
            rows = np.flatnonzero(first_center != no_center)
            distances = row_distances(vectors[rows], centers[first_center[rows]])
            return assign_nearest(batch, vectors).redirect(
                MatchPairs(rows, first_center[rows], distances)
            )

        return assign

    def by_table(self, points: DataFrame, centers: DataFrame, width: int) -> DataFrame:
        def select_centers(keyed_points: DataFrame) -> DataFrame:
            return table_assignment.find_first_shared_centers(
                keyed_points, centers, *self.columns
            )

        return table_assignment.assign_with_selector(
            points, centers, width, select_centers
        )

    def _first_centers(self, centers: np.ndarray) -> dict:
        """Map each canopy that contains a center to the index of its first center."""
        center_by_canopy = {}
        for center_index, center in enumerate(centers.tolist()):
            for canopy in self._canopies_of.get(tuple(center), ()):
                center_by_canopy.setdefault(canopy, center_index)
        return center_by_canopy


class NearestSharedCanopyRule(NearestCenterRule):
    """Assign each point to the nearest center within ``radius`` of one of its canopy leaders.

    Falls back to the nearest center overall. ``column`` holds the vectors of each point's leaders.
    """

    name = "nearest_shared"

    def __init__(self, radius: float, column: str = "leaders") -> None:
        self.radius = radius
        self.columns = (column,)

    def assigner(self, centers: np.ndarray) -> Assigner:
        assign_nearest = super().assigner(centers)
        index = VectorIndex(centers)
        (column,), radius = self.columns, self.radius

        def assign(batch: pa.RecordBatch, vectors: np.ndarray) -> Assignment:
            matches = index.within(
                to_matrix(batch[column].flatten(), vectors.shape[1]), radius
            )
            rows = _parent_row_indices(batch[column])[matches.rows]
            distances = row_distances(vectors[rows], centers[matches.targets])
            candidates = MatchPairs(rows, matches.targets, distances)
            return assign_nearest(batch, vectors).redirect(candidates.nearest(1))

        return assign

    def by_table(self, points: DataFrame, centers: DataFrame, width: int) -> DataFrame:
        search_kwargs = {
            "leaders": self.columns[0],
            "radius": self.radius,
            "width": width,
        }
        select_centers = partial(
            table_assignment.nearest_shared_centers, centers=centers, **search_kwargs
        )
        return table_assignment.assign_with_selector(
            points, centers, width, select_centers
        )


class MaxCosineRule(NearestCenterRule):
    """Assign each point to the center with the highest cosine similarity."""

    name = "most_similar"

    def assigner(self, centers: np.ndarray) -> Assigner:
        def assign(batch: pa.RecordBatch, vectors: np.ndarray) -> Assignment:
            indices, _ = find_most_similar_centers(vectors, centers)
            distances = row_distances(vectors, centers[indices])
            return Assignment(
                indices, distances, np.zeros(len(batch), bool), indices[distances == 0]
            )

        return assign

    def by_table(self, points: DataFrame, centers: DataFrame, width: int) -> DataFrame:
        matched = checkpoint(
            with_most_similar_center(points, centers, width).drop("cosine")
        )
        return table_assignment.with_center_distance(matched, centers, width)


def assign_first_shared(
    points: DataFrame, model: Model, radii: Radii, width: int
) -> DataFrame:
    """Assign points with :class:`FirstSharedCanopyRule`, building canopies over all points."""
    leaders = select_leaders(points.select("id", "features"), radii.t2, width)

    def add_canopy_ids(df: DataFrame) -> DataFrame:
        joined = with_canopies(df, leaders, radii, width)
        return joined.withColumn("canopy_ids", F.col("canopies.canopy_id")).drop(
            "canopies"
        )

    rule = FirstSharedCanopyRule()
    model = load_if_small(model, width)
    if isinstance(model, Centers):
        rule.prepare(
            add_canopy_ids(filter_points_matching_centers(points, model.vectors)),
            model.vectors,
        )
    return with_assignment(
        add_canopy_ids(ensure_parallelism(points)), model, rule, width
    ).drop("canopy_ids")


def assign_nearest_shared(
    points: DataFrame, model: Model, radii: Radii, width: int
) -> DataFrame:
    """Assign points with :class:`NearestSharedCanopyRule`, building canopies over all points."""
    points_with_leaders = with_leader_vectors(points, radii, width)
    model = load_if_small(model, width)
    return with_assignment(
        points_with_leaders, model, NearestSharedCanopyRule(radii.t1), width
    ).drop("leaders")


def filter_points_matching_centers(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Return the points whose feature vector equals one of ``centers``."""
    centers_df = points.sparkSession.createDataFrame(
        pa.table({"features": to_vectors(centers)})
    )
    # Prefilter on the first coordinate to drop most rows before the join hashes whole vectors.
    candidates = points.where(
        F.col("features")[0].isin((centers[:, 0] + 0.0).tolist() + [-0.0])
    )
    return candidates.join(F.broadcast(centers_df), "features", "left_semi")


def with_assignment(
    points: DataFrame, centers: Model, rule: NearestCenterRule, width: int
) -> DataFrame:
    """Add ``cluster_id``, ``distance`` and ``via_canopy`` using a rule prepared for these centers.

    Returns no rows if there are no centers.
    """
    if isinstance(centers, DataFrame):
        return rule.by_table(points, centers, width)
    assign = rule.assigner(centers.vectors)

    def assign_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        result = assign(batch, to_matrix(batch["features"], centers.width))
        return [centers.ids[result.places], result.distances, result.via_canopy]

    fields = [
        StructField("cluster_id", LongType()),
        StructField("distance", DoubleType()),
        StructField("via_canopy", BooleanType()),
    ]
    return with_batch_columns(
        points if len(centers) else points.limit(0), fields, assign_batch
    )


def _parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element of the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
