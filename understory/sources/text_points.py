"""Headerless delimited text files with one point per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.text import (
    all_decimal,
    line_rejection_reason,
    point_fields,
    point_values,
)
from understory.operators.features import Quarantine, quarantine_invalid_rows
from understory.sources.folders import publish

TAB, COMMA = "\t", ","
LINES_PER_PARTITION = 250_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a file, directory or glob, along with its ``source`` file path."""
    return with_source_file(spark.read.option("recursiveFileLookup", "true").text(path))


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Select ``source`` and ``line`` columns from a batch or streaming text scan."""
    return text_df.selectExpr("_metadata.file_path AS source", "value AS line")


def read_points(
    spark: SparkSession,
    path: str,
    width: int,
    separator: str = TAB,
    quarantine: Quarantine = None,
) -> DataFrame:
    """Read each line of a file, directory or glob as ``source`` and ``features``.

    Lines that do not contain exactly ``width`` finite decimal numbers are sent to ``quarantine``.
    If no quarantine is given, the read is strict and fails on invalid lines.
    """
    return parse_points(read_lines(spark, path), width, separator, quarantine)


def parse_points(
    lines_df: DataFrame, width: int, separator: str, quarantine: Quarantine
) -> DataFrame:
    """Parse ``line`` into ``features`` and drop it. See :func:`read_points` for validation."""
    valid_df = quarantine_invalid_rows(
        lines_df, F.expr(line_rejection_reason("line", separator, width)), quarantine
    )
    return valid_df.withColumn(
        "features", F.expr(point_values("line", separator))
    ).drop("line")


def infer_width(spark: SparkSession, path: str, separator: str = TAB) -> int:
    """Return the most common field count among lines whose fields are all numeric."""
    numeric_df = read_lines(spark, path).where(all_decimal("line", separator))
    width_counts_df = numeric_df.groupBy(
        F.size(F.expr(point_fields("line", separator))).alias("width")
    ).count()
    most_common = width_counts_df.orderBy(F.desc("count"), "width").first()
    if most_common is None:
        raise ValueError(f"no line of {path} is a point")
    return most_common.width


def audit_lines(lines_df: DataFrame, width: int, separator: str = TAB) -> DataFrame:
    """Report valid lines, invalid lines by reason, and the first invalid line per ``file_id``."""
    validated_df = lines_df.withColumn(
        "problem", F.expr(line_rejection_reason("line", separator, width))
    )
    reason_counts_df = validated_df.groupBy("file_id", "problem").agg(
        F.count("*").alias("n"), F.min("line_no").alias("first")
    )

    def count_lines(reason: str | None) -> Column:
        return F.sum(
            F.when(F.col("problem").eqNullSafe(reason), F.col("n")).otherwise(0)
        )

    return reason_counts_df.groupBy("file_id").agg(
        F.sum("n").alias("n_lines"),
        count_lines(None).alias("n_points"),
        *(
            count_lines(reason).alias(f"n_{reason}")
            for reason in ("blank", "wrong_width", "bad_number")
        ),
        F.min(F.when(F.isnotnull("problem"), F.col("first"))).alias("first_bad_line"),
    )


def write_line_files(lines_df: DataFrame, path: str, under: Sequence[str] = ()) -> str:
    """Write ``file_id``, ``line_no`` and ``line`` rows as text and return the output directory.

    The output is partitioned by the columns in ``under`` and then by ``file_id``. Lines are
    repartitioned in bounded chunks so that a very large file is spread across tasks.
    """
    partition_cols = [*under, "file_id"]
    repartitioned_df = lines_df.repartition(
        "file_id", F.expr(f"line_no DIV {LINES_PER_PARTITION}")
    )
    sorted_df = repartitioned_df.sortWithinPartitions(
        *partition_cols, "line_no"
    ).select(*partition_cols, "line")
    return publish(
        lines_df.sparkSession,
        sorted_df.write.format("text").partitionBy(*partition_cols),
        path,
    )


def extract_file_id(source_col: str = "source") -> Column:
    """Extract ``file_id`` from the path of a file written by :func:`write_line_files`."""
    partition_value = F.substring_index(
        F.substring_index(source_col, "file_id=", -1), "/", 1
    )
    return partition_value.try_cast("long").alias("file_id")
