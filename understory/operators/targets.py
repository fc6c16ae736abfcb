"""The build side of a distance join, for targets that fit in one task's memory."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from understory.functions.batches import to_matrix
from understory.functions.search import MatchPairs, VectorIndex
from understory.operators.sizing import max_broadcast_vectors, collect_if_small

DISTANCE_FIELD = StructField("distance", DoubleType())
QUERIES_PER_LEAF = 128
INITIAL_PREFIX_SIZE = 48
PREFIX_GROWTH_FACTOR = 8


class Targets:
    """A bounded, in-memory set of rows with a ``center`` vector, sorted by the first column."""

    def __init__(self, table: pa.Table, width: int) -> None:
        sorted_table = table.sort_by(table.column_names[0])
        self.width = width
        self.vectors = to_matrix(sorted_table["center"], width)
        self.columns = {
            name: sorted_table[name].combine_chunks()
            for name in table.column_names
            if name != "center"
        }

    @classmethod
    def if_small(cls, targets: DataFrame, width: int) -> Targets | None:
        """Collect the targets, or return None if too many to broadcast in a task closure."""
        table = collect_if_small(targets, max_broadcast_vectors(width))
        return None if table is None else cls(table, width)

    @cached_property
    def index(self) -> VectorIndex:
        """An index over all targets, for searches that do not depend on target order."""
        return VectorIndex(self.vectors)

    @cached_property
    def by_age(self) -> list[tuple[int, VectorIndex]]:
        """``(start offset, index)`` pairs for consecutive target segments of increasing size.

        The first few leaders cover most points in a dense table, so those searches can stop early.
        """
        segments, start, end = [], 0, INITIAL_PREFIX_SIZE
        while start < len(self.vectors):
            segments.append((start, VectorIndex(self.vectors[start:end])))
            start, end = end, PREFIX_GROWTH_FACTOR * end
        return segments

    @property
    def batch_rows(self) -> int:
        """The number of points per search batch needed to amortize the cost of visiting a leaf."""
        return QUERIES_PER_LEAF * self.index.tree.leaves

    def vectors_of(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return to_matrix(batch["features"], self.width)

    def joined_within(self, batch: pa.RecordBatch, radius: float) -> pa.RecordBatch:
        """Return one row for each point-target pair at most ``radius`` apart."""
        pairs = self.index.within(self.vectors_of(batch), radius)
        points = batch.drop_columns("features").take(pairs.rows)
        return pa.record_batch(
            dict(zip(points.schema.names, points.columns)) | self._take(pairs)
        )

    def beyond(self, batch: pa.RecordBatch, radius: float) -> pa.RecordBatch:
        """Return the points that are farther than ``radius`` from every target."""
        for _, index in self.by_age:
            batch = batch.filter(~index.covers(self.vectors_of(batch), radius))
        return batch

    def as_lists(self, pairs: MatchPairs, num_points: int) -> pa.ListArray:
        """Group the matches into one list per point. ``pairs`` must be sorted by row."""
        matches = self._take(pairs)
        offsets = np.cumsum(
            np.bincount(pairs.rows + 1, minlength=num_points + 1), dtype=np.int32
        )
        structs = pa.StructArray.from_arrays(list(matches.values()), list(matches))
        return pa.ListArray.from_arrays(offsets, structs)

    def _take(self, pairs: MatchPairs) -> dict[str, pa.Array]:
        matched_columns = {
            name: column.take(pairs.targets) for name, column in self.columns.items()
        }
        return {"distance": pa.array(pairs.distances)} | matched_columns


def matches_field(name: str, targets: DataFrame) -> StructField:
    """Return the output field of :meth:`Targets.as_lists`: ``distance``, then target columns."""
    return StructField(
        name, ArrayType(StructType([DISTANCE_FIELD, *targets.drop("center").schema]))
    )


def joined_schema(points: DataFrame, targets: DataFrame) -> StructType:
    """Return the output schema of :meth:`Targets.joined_within`."""
    return StructType(
        [
            *points.drop("features").schema,
            DISTANCE_FIELD,
            *targets.drop("center").schema,
        ]
    )
