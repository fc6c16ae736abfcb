"""Streaming ingestion of export files into a table of deduplicated, weighted points."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.operators.features import aggregate_by_vector
from understory.sources.incremental import IncrementalTable
from understory.sources.text_points import TAB, extract_file_id, parse_points
from understory.streaming.job import StreamJob


class PointIngestJob(StreamJob):
    """Stores each distinct vector with its line count (``weight``) and lowest source file ID."""

    def __init__(
        self, spark: SparkSession, state_dir: str, width: int, separator: str = TAB
    ) -> None:
        super().__init__(spark, state_dir)
        self.width = width
        self.separator = separator
        schema_ddl = "features array<double>, weight long, first_file_id long"
        self.points = IncrementalTable(
            spark, f"{state_dir}/points", schema_ddl, _aggregate_point_weights
        )
        self.quarantine = IncrementalTable(
            spark,
            f"{state_dir}/quarantine",
            "source string, line string, problem string",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        quarantine = partial(self.quarantine.commit, batch_id)
        parsed_df = parse_points(batch, self.width, self.separator, quarantine)
        first_file_id = F.min("file_id").alias("first_file_id")
        deduplicated_df = aggregate_by_vector(
            parsed_df.select("features", extract_file_id()), self.width, first_file_id
        )
        self.points.commit(batch_id, deduplicated_df)

    def result(self) -> DataFrame:
        return self.points.read()


def _aggregate_point_weights(points: DataFrame) -> DataFrame:
    return points.groupBy("features").agg(
        F.sum("weight").alias("weight"), F.min("first_file_id").alias("first_file_id")
    )
