"""An incremental Parquet table with exactly-once commits keyed by batch ID."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from functools import cached_property
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understory.functions.batches import small_frame
from understory.sources.folders import list_dir, find_published_dir, write_table

PART_NAME_PATTERN = re.compile(r"(\d+)_batches_from_(-?\d+)_to_(-?\d+)")


class TablePart(NamedTuple):
    """A directory holding ``batches`` consecutive batches, with IDs from ``first`` to ``last``."""

    batches: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.batches}_batches_from_{self.first}_to_{self.last}"


class IncrementalTable:
    """A table that commits each batch in a single atomic, idempotent write.

    An interrupted write leaves the table unchanged, and replaying a batch is a no-op. ``merge``
    combines rows from different batches that share a key. It must be associative, and a single
    batch must already be in merged form.

    A commit normally writes only its own rows. When it would result in ``fan_in`` parts with the
    same batch count, it compacts them into one part instead. This avoids rewriting the table for
    every small batch, and keeps read and write amplification logarithmic in the number of batches.

    The directory listing is cached, so create a new instance to see commits from other instances.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema_ddl)
        self.merge = merge
        self.fan_in = fan_in
        self._folders: dict[TablePart, str | None] = {}

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        parts = self.parts()
        return parts[0].last if parts else None

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Commit a batch unless it is already committed. Batch IDs must be increasing."""
        parts = self.parts()
        if parts and parts[0].last >= batch_id:
            return
        df = df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )
        # Tiered compaction: fan_in parts of one tier merge into one part of the next, and may cascade.
        num_batches, parts_to_compact = 1, []
        while (
            len(tier_parts := [p for p in parts if p.batches == num_batches])
            >= self.fan_in - 1
        ):
            num_batches, parts_to_compact = (
                num_batches * self.fan_in,
                parts[: parts.index(tier_parts[-1]) + 1],
            )
        if parts_to_compact:
            df = self.merge(self._scan(parts_to_compact).unionByName(df))
        part = TablePart(
            num_batches,
            parts_to_compact[-1].first if parts_to_compact else batch_id,
            batch_id,
        )
        self._folders[part] = write_table(df, f"{self.path}/{part.name}")
        insort(self._listed, part, key=attrgetter("last"))

    def append(self, df: DataFrame) -> None:
        """Commit a batch with the next available batch ID."""
        last_batch_id = self.last_batch()
        self.commit(0 if last_batch_id is None else last_batch_id + 1, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ID ``before``."""
        parts = self.parts(before)
        df = self._scan(parts)
        return self.merge(df).select(*self.schema.names) if len(parts) > 1 else df

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows a committed batch wrote, including those of any parts it compacted."""
        return self._scan(self.parts(batch_id + 1)[:1])

    def parts(self, before: int | None = None) -> list[TablePart]:
        """Return the active parts, newest first, skipping superseded and incomplete ones."""

        def count_parts_before(batch_id: float) -> int:
            return bisect_left(self._listed, batch_id, key=attrgetter("last"))

        active_parts = []
        num_remaining = count_parts_before(math.inf if before is None else before)
        while num_remaining:
            part = self._listed[num_remaining - 1]
            num_remaining = num_remaining - 1
            if self._folder(part):
                active_parts.append(part)
                num_remaining = count_parts_before(part.first)
        return active_parts

    @cached_property
    def _listed(self) -> list[TablePart]:
        matches = filter(
            None, map(PART_NAME_PATTERN.fullmatch, list_dir(self.spark, self.path))
        )
        return sorted(
            (TablePart(*map(int, match.groups())) for match in matches),
            key=attrgetter("last"),
        )

    def _folder(self, part: TablePart) -> str | None:
        if not self._folders.get(part):
            self._folders[part] = find_published_dir(
                self.spark, f"{self.path}/{part.name}"
            )
        return self._folders[part]

    def _scan(self, parts: Sequence[TablePart]) -> DataFrame:
        if not parts:
            return small_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))
