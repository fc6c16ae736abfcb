"""Two-level canopy clustering: build canopies per shard, then merge by clustering local leaders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from understory.functions.batches import cast_to_schema
from understory.functions.vectors import append_group_coordinate
from understory.operators.canopies import build_canopy_lists, with_canopies
from understory.operators.leaders import (
    as_leaders,
    select_local_leaders,
    select_leaders,
)
from understory.operators.skew import GroupSizeSplitter
from understory.operators.targets import Targets, matches_field
from understory.settings import Radii
from understory.workspace import checkpoint


class ShardedCanopies:
    """Build canopies for ``points``, grouped by their ``shard`` column.

    Shards that fit in one task are processed in a single grouped pass. Oversized shards get an
    extra coordinate that separates them from each other, so the whole-table operators can process
    them together on all cores without changing distances within a shard.

    ``points`` is read several times, so it should be a table scan or a checkpoint. Provide
    ``passes`` to share a :class:`ShardPasses` over the same points with canopies of other radii.
    """

    def __init__(
        self,
        points: DataFrame,
        radii: Radii,
        width: int,
        passes: ShardPasses | None = None,
    ) -> None:
        self.points = points
        self.radii = radii
        self.width = width
        self._passes = passes or ShardPasses(points, [radii.t2], width)
        self._split = self._passes.split

    @cached_property
    def local_leaders(self) -> DataFrame:
        """The leaders of each shard, as ``canopy_id``, ``center`` and ``shard``."""
        leaders = self._passes.leaders(self.radii.t2)
        if self._split.has_large:
            return checkpoint(leaders.unionByName(self._large_leaders))
        return leaders

    @cached_property
    def global_leaders(self) -> DataFrame:
        """The leaders selected from the local leaders, as ``canopy_id`` and ``center``."""
        return select_leaders(
            self._leaders_as_points().drop("shard"), self.radii.t2, self.width
        )

    def merged_leaders(self) -> DataFrame:
        """Return the local leaders as points, each with its global ``canopies``."""
        return with_canopies(
            self._leaders_as_points(), self.global_leaders, self.radii, self.width
        )

    def with_local_canopies(self) -> DataFrame:
        """Add each point's shard-local ``canopies``, using a single shuffle."""
        radii, width = self.radii, self.width
        canopies_field = matches_field(
            "canopies", as_leaders(self.points.select("id", "features"))
        )
        schema = StructType([*self.points.schema, canopies_field])

        def cluster_shard(shard: pa.Table) -> pa.Table:
            leaders = select_local_leaders(
                shard.select(["id", "features"]), radii.t2, width
            )
            targets = Targets(leaders.rename_columns(["canopy_id", "center"]), width)
            return cast_to_schema(
                shard.append_column(
                    "canopies", build_canopy_lists(shard, targets, radii)
                ),
                schema,
            )

        small_shards = self._split.small(self.points)
        result = small_shards.applyInArrow(cluster_shard, schema)
        if self._split.has_large:
            result = result.unionByName(
                self.in_large_shards(self.points, self._large_leaders)
            )
        return result

    def with_global_canopies(self, name: str = "canopy_ids") -> DataFrame:
        """Add each point's global canopy ids as column ``name``.

        A global canopy is the union of the local canopies whose leaders belong to it. Distances are
        not rechecked, so a member can be up to twice the loose radius from its global leader.
        Deduplicate vectors first, or duplicates in different shards may get different canopies.
        """
        return self._passes.with_global_canopies({name: self})

    def linked_leaders(self) -> DataFrame:
        """Return the local leaders with their global canopy ids in column ``merged``."""
        merged = self.merged_leaders().withColumn("merged", F.col("canopies.canopy_id"))
        return as_leaders(merged.drop("canopies"))

    def in_large_shards(self, points: DataFrame, leaders: DataFrame) -> DataFrame:
        """Return the ``points`` in oversized shards, with their shard-local ``canopies``."""
        points = self._set_apart(points, "features")
        leaders = self._set_apart(leaders, "center").drop("shard")
        joined = with_canopies(points, leaders, self.radii, self.width + 1)
        return joined.withColumn("features", F.slice("features", 1, self.width))

    @cached_property
    def _large_leaders(self) -> DataFrame:
        points = self._set_apart(
            self.points.select("id", "features", "shard"), "features"
        )
        leaders = select_leaders(points, self.radii.t2, self.width + 1)
        return leaders.withColumn("center", F.slice("center", 1, self.width))

    def _set_apart(self, frame: DataFrame, vector_col: str) -> DataFrame:
        augmented = append_group_coordinate(vector_col, "group_number", self.radii.t1)
        return (
            self._split.large(frame)
            .withColumn(vector_col, augmented)
            .select(*frame.columns)
        )

    def _leaders_as_points(self) -> DataFrame:
        return self.local_leaders.withColumnsRenamed(
            {"canopy_id": "id", "center": "features"}
        )


class ShardPasses:
    """Two grouped passes over the shards that fit in one task, shared by any number of radii.

    The first pass selects local leaders for all ``tight_radii``; the second assigns memberships.
    """

    def __init__(
        self, points: DataFrame, tight_radii: Sequence[float], width: int
    ) -> None:
        self.points = points
        self.tight_radii = sorted(set(tight_radii))
        self.width = width
        self.split = GroupSizeSplitter(points, "shard", width)

    def leaders(self, radius: float) -> DataFrame:
        """Return small-shard leaders (``canopy_id``, ``center``, ``shard``) for a tight radius."""
        return self._leaders.where(
            F.col("choice") == self.tight_radii.index(radius)
        ).drop("choice")

    def with_global_canopies(self, wanted: Mapping[str, ShardedCanopies]) -> DataFrame:
        """Return all points with a column of global canopy ids for each name in ``wanted``."""
        radii_by_name = {name: canopies.radii for name, canopies in wanted.items()}
        width = self.width
        leaders_by_name = {
            name: canopies.linked_leaders() for name, canopies in wanted.items()
        }
        ids_type = ArrayType(self.points.schema["id"].dataType)
        schema = StructType(
            [*self.points.schema, *(StructField(name, ids_type) for name in wanted)]
        )

        def join_shard(shard: pa.Table, shard_leaders: pa.Table) -> pa.Table:
            for name, radii in radii_by_name.items():
                leaders = shard_leaders.filter(pc.field("choice") == name).drop_columns(
                    ["shard", "choice"]
                )
                local_canopies = build_canopy_lists(
                    shard, Targets(leaders, width), radii
                )
                shard = shard.append_column(name, _map_to_global_ids(local_canopies))
            return cast_to_schema(shard, schema)

        tagged_leaders = (
            leaders.withColumn("choice", F.lit(name))
            for name, leaders in leaders_by_name.items()
        )
        grouped_leaders = self.split.small(
            reduce(DataFrame.unionByName, tagged_leaders)
        )
        small_df = (
            self.split.small(self.points)
            .cogroup(grouped_leaders)
            .applyInArrow(join_shard, schema)
        )
        if not self.split.has_large:
            return small_df
        large_df = self.points
        global_ids = F.array_distinct(F.flatten("canopies.merged"))
        for i, (name, canopies) in enumerate(wanted.items()):
            # Checkpoint so that previously added canopy columns are not recomputed.
            joined = canopies.in_large_shards(
                checkpoint(large_df) if i else large_df, leaders_by_name[name]
            )
            large_df = joined.withColumn(name, global_ids).drop("canopies")
        return small_df.unionByName(large_df)

    @cached_property
    def _leaders(self) -> DataFrame:
        radii, width = self.tight_radii, self.width
        points = self.points.select("id", "features", "shard")
        schema = points.withColumn("choice", F.lit(None).cast("long")).schema

        def select_shard_leaders(shard: pa.Table) -> pa.Table:
            per_radius = enumerate(
                select_local_leaders(shard, radius, width) for radius in radii
            )
            tagged = [
                rows.append_column("choice", pa.repeat(i, len(rows)))
                for i, rows in per_radius
            ]
            return pa.concat_tables(tagged)

        leaders = as_leaders(
            self.split.small(points).applyInArrow(select_shard_leaders, schema)
        )
        # There are far fewer leaders than points, and the merge reads them repeatedly.
        return checkpoint(leaders.hint("rebalance"))


def _map_to_global_ids(canopies: pa.ListArray) -> pa.ListArray:
    """Return the distinct ``merged`` ids of each point's local canopies, preserving order."""
    merged = canopies.flatten().field("merged")
    rows = np.asarray(
        pc.list_parent_indices(canopies).take(pc.list_parent_indices(merged))
    )
    ids = merged.flatten()
    encoded = ids.dictionary_encode()
    dedup_keys = rows * len(encoded.dictionary) + np.asarray(encoded.indices)
    first_indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
    offsets = np.cumsum(
        np.bincount(rows[first_indices] + 1, minlength=len(canopies) + 1),
        dtype=np.int32,
    )
    return pa.ListArray.from_arrays(offsets, ids.take(first_indices))
