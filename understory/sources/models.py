"""Lossless storage of cluster centers as Parquet or TSV, ordered by cluster ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.operators.centers import (
    Centers,
    Model,
    load_if_small,
    get_model_width,
    required,
)
from understory.sources.folders import (
    require_published_dir,
    publish,
    read_table,
    write_table,
)

FORMATS = ("parquet", "tsv")
CENTER_SCHEMA = "cluster_id long, center array<double>"


def save_centers(
    spark: SparkSession, centers: Model, path: str, **extra_columns: object
) -> None:
    """Save a model as Parquet. In-memory centers go to a single file, with any ``extra_columns``."""
    if isinstance(centers, Centers):
        centers = centers.to_frame(spark, **extra_columns).coalesce(1)
    write_table(centers, path)


def load_centers(spark: SparkSession, path: str) -> Model:
    """Load a model saved by :func:`save_centers`, as a DataFrame if it is large. Fails if empty."""
    centers = read_table(spark, path, CENTER_SCHEMA)
    return required(load_if_small(centers, get_model_width(centers)))


def export_models(centers: DataFrame, path: str, file_format: str) -> None:
    """Export models partitioned by ``model_name``, replacing any previous export.

    Each TSV line contains the cluster ID followed by the center's coordinates.
    """
    _validate_format(file_format)
    sorted_df = centers.orderBy("model_name", "cluster_id")
    if file_format == "tsv":
        line = F.concat_ws("\t", "cluster_id", F.col("center").cast("array<string>"))
        writer = sorted_df.select("model_name", line).write.format("text")
    else:
        writer = sorted_df.select("model_name", "cluster_id", "center").write.format(
            "parquet"
        )
    publish(centers.sparkSession, writer.partitionBy("model_name"), path)


def import_models(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read ``model_name``, ``cluster_id`` and ``center`` back from an export."""
    _validate_format(file_format)
    reader = spark.read.option("recursiveFileLookup", "true")
    export_dir = require_published_dir(spark, path)
    if file_format == "parquet":
        return (
            reader.schema(CENTER_SCHEMA)
            .parquet(export_dir)
            .select(_extract_model_name(), "*")
        )
    fields = F.split("value", "\t")
    return reader.text(export_dir).select(
        _extract_model_name(),
        fields[0].cast("long").alias("cluster_id"),
        F.slice(fields, 2, F.size(fields)).cast("array<double>").alias("center"),
    )


def _extract_model_name() -> Column:
    """Extract the model name from the file path, as partition discovery would turn "007" into 7."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # Decode twice: the name is escaped once as a partition directory and again in the file URI.
    partition_value = F.regexp_extract(
        "_metadata.file_path", "/model_name=([^/]*)/[^/]*$", 1
    )
    encoded_name = F.when(
        partition_value == "__HIVE_DEFAULT_PARTITION__", ""
    ).otherwise(partition_value)
    return percent_decode(percent_decode(encoded_name)).alias("model_name")


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {file_format!r}")
