"""Spatial partitioning: shuffle vectors of any dimension so that nearby vectors are co-located.

Tiles are the leaves of a k-d tree fitted to a bounded sample, so they are smaller where the data is
dense. Rows the tree cannot separate, such as large numbers of duplicates, are split by hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.group import GroupedData
from pyspark.sql.types import IntegerType, StructField, StructType

from understory import limits
from understory.functions.batches import cast_to_schema, map_each_batch, to_matrix
from understory.functions.kdtree import KdTree
from understory.operators.sizing import num_shuffle_partitions, task_rows
from understory.operators.targets import Targets

SAMPLED_ROWS_PER_TILE = 256
PROBE_BATCH_ROWS = 32_768


class Routing(NamedTuple):
    """Row indices of a batch and their destinations. A row appears once per destination."""

    rows: np.ndarray
    destinations: np.ndarray


Router = Callable[[pa.RecordBatch | pa.Table], Routing]


@dataclass(frozen=True)
class PartitionSample:
    """A bounded uniform sample of a table, with the target number of table rows per task."""

    rows: pa.Table
    fraction: float
    task_rows: int

    @classmethod
    def draw(cls, frame: DataFrame, width: int) -> PartitionSample:
        total_rows = max(frame.count(), 1)
        rows_per_task = task_rows(
            frame.sparkSession, total_rows, limits.MIN_TILE_ROWS, width
        )
        fraction = min(
            SAMPLED_ROWS_PER_TILE / rows_per_task,
            limits.TILE_SAMPLE_VALUES / width / total_rows,
            1.0,
        )
        return cls(frame.sample(fraction, seed=0).toArrow(), fraction, rows_per_task)

    def fit_tree(self, vectors: np.ndarray) -> KdTree:
        """Fit a k-d tree whose leaves each cover about ``task_rows`` table rows."""
        num_tiles = math.ceil(0.9 * len(vectors) / self.fraction / self.task_rows)
        return KdTree(vectors, min(num_tiles, len(vectors) // 8))

    def loads(self, destinations: np.ndarray, size: int) -> np.ndarray:
        """Estimate the table rows per destination from the destinations of the sampled rows."""
        return np.bincount(destinations, minlength=size) / self.fraction

    def pieces(self, destinations: np.ndarray, size: int) -> SplitIndex:
        """Split each destination whose estimated row count is well above ``task_rows``."""
        return SplitIndex(
            np.maximum(np.rint(self.loads(destinations, size) / self.task_rows), 1)
        )


class SplitIndex:
    """Assign consecutive ids to the splits of each destination."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.astype(np.intp)
        self.first = np.cumsum(self.counts) - self.counts
        self.total = int(self.counts.sum())

    def one(self, destinations: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Select one split of each destination by salt."""
        return self.first[destinations] + salts % self.counts[destinations]

    def every(self, rows: np.ndarray, destinations: np.ndarray) -> Routing:
        """Replicate each row to every split of its destination."""
        counts = self.counts[destinations]
        offsets = self.first[destinations] - (np.cumsum(counts) - counts)
        return Routing(
            np.repeat(rows, counts),
            np.repeat(offsets, counts) + np.arange(counts.sum()),
        )


class TileLayout:
    """Partitioning for the target side of a join: each target is in one partition of one tile."""

    def __init__(self, targets: DataFrame, width: int) -> None:
        sample = PartitionSample.draw(targets.select("center"), width)
        vectors = to_matrix(sample.rows["center"], width)
        self.width = width
        self.tree = sample.fit_tree(vectors)
        self.parts = sample.pieces(self.tree.home(vectors), self.tree.leaves)

    def home(self, points: pa.RecordBatch) -> Routing:
        """Route each point to the first partition of the tile that contains it."""
        leaves = self.tree.home(to_matrix(points["features"], self.width))
        return Routing(np.arange(len(points)), self.parts.first[leaves])

    def within_reach(
        self, points: pa.RecordBatch, reach: float | np.ndarray
    ) -> Routing:
        """Route each point to every partition that may hold a target within distance ``reach``."""
        vectors = to_matrix(points["features"], self.width)
        return self.parts.every(*self.tree.within_reach(vectors, reach))

    def away(self, points: pa.RecordBatch, reach: np.ndarray) -> Routing:
        """Like :meth:`within_reach`, but exclude the partition selected by :meth:`home`."""
        rows, partitions = self.within_reach(points, reach)
        not_home = partitions != self.home(points).destinations[rows]
        return Routing(rows[not_home], partitions[not_home])

    def join(
        self,
        points: DataFrame,
        targets: DataFrame,
        route: Router,
        probe: Callable[[Targets, pa.RecordBatch], pa.RecordBatch],
        schema: StructType,
        *routing_columns: str,
    ) -> DataFrame:
        """Run ``probe`` on each target partition with the points that ``route`` sends to it.

        A partition that receives too many points is replicated to several tasks, and its points are
        split between them. ``route`` may read ``features`` and the ``routing_columns``.
        """
        sample = PartitionSample.draw(
            points.select("features", *routing_columns), self.width
        )
        tasks = sample.pieces(route(sample.rows).destinations, self.parts.total)
        point_columns = points.columns
        target_columns = targets.columns

        def route_points(batch: pa.RecordBatch) -> Routing:
            rows, partitions = route(batch)
            return Routing(rows, tasks.one(partitions, batch["_salt"].to_numpy()[rows]))

        def route_targets(batch: pa.RecordBatch) -> Routing:
            leaves = self.tree.home(to_matrix(batch["features"], self.width))
            partitions = self.parts.one(leaves, batch["_salt"].to_numpy())
            return tasks.every(np.arange(len(batch)), partitions)

        def join_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            target_rows = table.filter(table["_resident"]).rename_columns(
                {"features": "center"}
            )
            local_targets = Targets(target_rows.select(target_columns), self.width)
            point_rows = table.select(point_columns).filter(
                pc.invert(table["_resident"])
            )
            # Probe nearby points together, so that each batch touches only a few leaves.
            leaf_order = np.argsort(
                local_targets.index.tree.home(local_targets.vectors_of(point_rows))
            )
            for batch in (
                point_rows.take(leaf_order)
                .combine_chunks()
                .to_batches(PROBE_BATCH_ROWS)
            ):
                yield cast_to_schema(probe(local_targets, batch), schema)

        def route_side(frame: DataFrame, is_target: bool) -> DataFrame:
            tagged = frame.selectExpr(
                "*", "hash(*) AS _salt", f"{is_target} AS _resident"
            )
            return route_rows(
                tagged, route_targets if is_target else route_points
            ).drop("_salt")

        # Use a union rather than a cogroup, because only a grouped function can stream its output.
        routed_targets = route_side(
            targets.withColumnRenamed("center", "features"), is_target=True
        )
        routed = route_side(points, is_target=False).unionByName(
            routed_targets, allowMissingColumns=True
        )
        return group_by_task(routed, tasks.total).applyInArrow(join_tile, schema)


def route_rows(frame: DataFrame, route: Router) -> DataFrame:
    """Replicate each row once per destination from ``route``, adding it as column ``task``."""

    def replicate_to_tasks(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, tasks = route(batch)
        return batch.take(rows).append_column("task", pa.array(tasks, pa.int32()))

    schema = StructType([*frame.schema.fields, StructField("task", IntegerType())])
    return map_each_batch(frame, replicate_to_tasks, schema)


def group_by_task(routed: DataFrame, tasks: int) -> GroupedData:
    """Group by ``task``, partitioning by id because hashing would distribute groups unevenly."""
    num_partitions = min(tasks, num_shuffle_partitions(routed.sparkSession))
    return routed.repartitionById(num_partitions, "task").groupBy("task")
