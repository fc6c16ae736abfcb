"""Jobs that read, audit, score and write files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.vectors import explode_coordinates, is_finite
from understory.operators.centers import load_if_small, required
from understory.operators.centroids import compute_assignment_costs
from understory.operators.nearest import with_nearest_center
from understory.sources import attributes, models
from understory.sources.folders import write_and_read_back, write_table
from understory.sources.tables import CSV_WIDTH, TSV_WIDTH, Tables
from understory.sources.text_points import (
    COMMA,
    TAB,
    audit_lines,
    extract_file_id,
    read_points,
    write_line_files,
)
from understory.workspace import resolve_output_dir


def read_tsv_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse tab-separated warehouse exports into vectors, quarantining malformed lines."""
    lines_df = Tables(spark, data_dir).raw("tsv_lines")
    return _parse_file_points(
        lines_df, TSV_WIDTH, TAB, resolve_output_dir(spark, output)
    )


def read_csv_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse comma-separated point files into vectors, quarantining malformed lines."""
    lines_df = Tables(spark, data_dir).raw("csv_lines")
    return _parse_file_points(
        lines_df, CSV_WIDTH, COMMA, resolve_output_dir(spark, output)
    )


def audit_tsv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate exports before training, reporting strict-read errors and the first bad line."""
    return audit_lines(Tables(spark, data_dir).raw("tsv_lines"), TSV_WIDTH)


def score_tsv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score exports with the ``export`` model, write labels, and aggregate by file and cluster."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    centers = required(load_if_small(tables.model("export", TSV_WIDTH), TSV_WIDTH))
    points_df = _parse_file_points(tables.raw("tsv_lines"), TSV_WIDTH, TAB, output_dir)
    labeled_df = write_and_read_back(
        with_nearest_center(points_df, centers, TSV_WIDTH), f"{output_dir}/labeled"
    )
    costs_df = compute_assignment_costs(labeled_df, ["file_id", "cluster_id"])
    return costs_df.selectExpr("file_id", "cluster_id", "n", "squared_cost AS cost")


def export_model_centers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every stored model as Parquet and as text, and return the re-imported centers."""
    output_dir = resolve_output_dir(spark, output)
    centers_df = Tables(spark, data_dir).raw("centers").where(is_finite("center"))
    imported_dfs = []
    for file_format in models.FORMATS:
        models.export_models(centers_df, f"{output_dir}/{file_format}", file_format)
        imported_df = models.import_models(
            spark, f"{output_dir}/{file_format}", file_format
        )
        imported_dfs.append(imported_df.withColumn("file_format", F.lit(file_format)))
    combined_df = reduce(DataFrame.unionByName, imported_dfs)
    keys = ["file_format", "model_name"]
    sizes_df = combined_df.groupBy(*keys).agg(F.count("*").cast("int").alias("k"))
    return combined_df.join(sizes_df, keys).select(
        *keys, "cluster_id", explode_coordinates("center"), "k"
    )


def read_attribute_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse attribute metadata, flag each name's last occurrence, and report malformed lines."""
    output_dir = resolve_output_dir(spark, output)
    metadata_df = Tables(spark, data_dir).raw("attribute_lines")
    path = attributes.write_metadata_file(metadata_df, f"{output_dir}/metadata")
    lines_df = attributes.read_metadata_lines(spark, path)
    write_table(
        attributes.get_malformed_lines(lines_df), f"{output_dir}/malformed_metadata"
    )
    return attributes.parse_attributes(lines_df)


def _parse_file_points(
    lines_df: DataFrame, width: int, separator: str, output_dir: str
) -> DataFrame:
    files = write_line_files(lines_df, f"{output_dir}/files")
    points_df = read_points(
        lines_df.sparkSession, files, width, separator, f"{output_dir}/quarantine"
    )
    return points_df.select(extract_file_id(), "features")
