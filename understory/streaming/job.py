"""Shared components for streaming jobs: source readers, base job class and deduplicated store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from understory.sources.incremental import IncrementalTable
from understory.sources.tables import SCHEMAS
from understory.sources.text_points import with_source_file


def reading_stream(spark: SparkSession, inbox: str, **options: object) -> DataFrame:
    """Stream readings from Parquet files under ``inbox``, including subdirectories."""
    reader = spark.readStream.options(recursiveFileLookup=True, **options)
    return reader.schema(SCHEMAS["point_feed"]).parquet(inbox)


def line_stream(spark: SparkSession, inbox: str, **options: object) -> DataFrame:
    """Stream ``source`` and ``line`` from text files under ``inbox``, including subdirectories."""
    return with_source_file(
        spark.readStream.options(recursiveFileLookup=True, **options).text(inbox)
    )


class StreamJob(ABC):
    """Base job that persists its tables and checkpoint under ``folder``, with no in-memory state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent under full or partial retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start from the checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).foreachBatch(self.process).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of readings and its batch ID."""

    rows: DataFrame
    number: int

    @cached_property
    def span(self) -> tuple[int, int]:
        """The minimum and maximum ``received_at`` in the batch, in epoch microseconds."""
        received_micros = F.unix_micros("received_at")
        return tuple(
            self.rows.agg(F.min(received_micros), F.max(received_micros)).first()
        )


class DeduplicatedReadingStore:
    """Stores each reading once, with the ``batch_id`` that ingested it and any ``extra_columns``."""

    def __init__(self, spark: SparkSession, path: str, *extra_columns: str) -> None:
        key_columns = ("reading_id long", "received_micros long", "batch_id long")
        self.table = IncrementalTable(
            spark, path, ", ".join([*key_columns, *extra_columns])
        )

    def admit(self, readings: DataFrame, batch: MicroBatch) -> DataFrame:
        """Deduplicate ``readings`` within and across batches, then store and return the new rows.

        Duplicates of a reading share the same ``received_at``, so only stored readings within
        the batch's time range are scanned; Parquet statistics skip the rest.
        """
        metadata = {
            "received_micros": F.unix_micros("received_at"),
            "batch_id": F.lit(batch.number),
        }
        incoming_df = readings.withColumns(metadata).select(*self.table.schema.names)
        new_df = incoming_df.dropDuplicates(["reading_id"])
        if self.table.last_batch() is not None:
            in_time_range = F.col("received_micros").between(*batch.span)
            existing_df = self.table.read(before=batch.number).where(in_time_range)
            new_df = new_df.join(existing_df, "reading_id", "left_anti")
        self.table.commit(batch.number, new_df)
        return self.table.written_by(batch.number).where(f"batch_id = {batch.number}")

    def read(self) -> DataFrame:
        """Return all stored readings."""
        return self.table.read()
