"""A self-contained model that labels mixed-type records without metadata or training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.estimator import ClusterModel
from understory.functions.batches import small_frame
from understory.operators.nearest import predict
from understory.operators.records import FeatureLayout, split_fields
from understory.sources.attributes import Attribute
from understory.sources.folders import (
    require_published_dir,
    publish_with,
    read_table,
    write_table,
)
from understory.sources.models import load_centers, save_centers
from understory.sources.text_points import read_lines

ATTRIBUTE_SCHEMA = (
    "name string, position long, categorical boolean, levels array<string>"
)


@dataclass(frozen=True)
class RecordModel:
    """Fitted ``clusters`` and the ``layout`` that maps record attributes to feature dimensions."""

    spark: SparkSession
    layout: FeatureLayout
    clusters: ClusterModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RecordModel:
        """Load a model written by :meth:`save`."""
        model_dir = require_published_dir(spark, path)
        attribute_rows = read_table(
            spark, f"{model_dir}/attributes", ATTRIBUTE_SCHEMA
        ).collect()
        sorted_rows = sorted(attribute_rows, key=lambda row: row.position)
        layout = FeatureLayout(
            {Attribute(*row[:-1]): row.levels for row in sorted_rows}
        )
        return cls(
            spark, layout, ClusterModel(load_centers(spark, f"{model_dir}/centers"))
        )

    def save(self, path: str) -> None:
        """Atomically replace the model at ``path``, keeping centers and layout consistent."""

        def write_model(model_dir: str) -> None:
            rows = [
                (*attribute, levels) for attribute, levels in self.layout.levels.items()
            ]
            attributes_df = small_frame(self.spark, rows, ATTRIBUTE_SCHEMA)
            write_table(attributes_df.coalesce(1), f"{model_dir}/attributes")
            write_table(
                self.layout.dimensions(self.spark).coalesce(1),
                f"{model_dir}/dimensions",
            )
            save_centers(self.spark, self.clusters.centers, f"{model_dir}/centers")

        publish_with(self.spark, write_model, path)

    def label(self, records: DataFrame | str) -> DataFrame:
        """Add ``cluster_id``, ``distance`` and ``n_unseen`` columns to the records.

        ``records`` is a DataFrame with a ``line`` column, or a path to text files. ``n_unseen``
        counts categorical values not seen in training, which are encoded as zeros. All three
        columns are null for a record with a missing numeric value.
        """
        lines_df = (
            read_lines(self.spark, records) if isinstance(records, str) else records
        )
        is_valid = self.layout.fault().isNull()
        features_df = lines_df.select(
            F.struct("*").alias("row"), split_fields(self.layout.levels)
        ).select(
            "row",
            F.when(is_valid, self.layout.features()).alias("features"),
            F.when(is_valid, self.layout.unseen()).alias("n_unseen"),
        )
        labeled_df = predict(features_df, self.clusters.centers, self.layout.width)
        return labeled_df.select("row.*", "cluster_id", "distance", "n_unseen")
