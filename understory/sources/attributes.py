"""Attribute metadata: one ``name,flag,flatten`` line for each field of a record, in field order.

``flag = 1`` marks a field used for clustering, and ``flatten = 1`` marks a categorical field.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from understory.functions.batches import small_frame
from understory.operators.sizing import collect_bounded
from understory.sources.folders import publish

VALID_LINE_PATTERN = r"\A *[^, ][^,]*, *[01] *, *[01] *(,|\z)"
# Metadata has one line per field, so exceeding this limit usually means the wrong file was given.
MAX_FIELDS = 10_000


class Attribute(NamedTuple):
    """A field that is used for clustering."""

    name: str
    position: int
    categorical: bool


def read_metadata_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a metadata file as ``line_no`` and ``line``, using ``wholetext`` to preserve order."""
    text = F.regexp_replace("value", r"\r?\n\z", "")
    exploded_lines = F.posexplode(F.split(text, r"\r?\n")).alias("line_no", "line")
    lines_df = spark.read.text(path, wholetext=True).select(exploded_lines)
    return lines_df.withColumn("line_no", F.col("line_no").cast("long"))


def write_metadata_file(
    lines_df: DataFrame, path: str, max_fields: int = MAX_FIELDS
) -> str:
    """Write ``line_no`` and ``line`` rows as a single text file and return its directory.

    Gaps in ``line_no`` are filled with blank lines so that every line keeps its position.
    Fails if there are more than ``max_fields`` lines.
    """
    table = collect_bounded(
        lines_df.select("line_no", "line"), max_fields, "lines (see max_fields)"
    )
    lines_by_number = dict(zip(*table.to_pydict().values()))
    text = "\n".join(
        lines_by_number.get(line_no, "")
        for line_no in range(max(lines_by_number, default=0) + 1)
    )
    text_df = small_frame(lines_df.sparkSession, [(text,)], "value string")
    return publish(lines_df.sparkSession, text_df.write.format("text"), path)


def parse_attributes(lines_df: DataFrame) -> DataFrame:
    """Parse each well-formed line into ``position``, ``name``, ``flag`` and ``flatten``.

    Fields are trimmed and extra fields are ignored. ``in_lookup`` marks the last occurrence of each
    name, which takes precedence over earlier ones.
    """
    name, flag, flatten = (
        F.trim(F.get(F.split("line", ","), index)) for index in range(3)
    )
    parsed_df = lines_df.where(F.col("line").rlike(VALID_LINE_PATTERN)).select(
        F.col("line_no").alias("position"),
        name.alias("name"),
        flag.try_cast("int").alias("flag"),
        flatten.try_cast("int").alias("flatten"),
    )
    last_position = F.max("position").over(Window.partitionBy("name"))
    return parsed_df.withColumn("in_lookup", F.col("position") == last_position)


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines that :func:`parse_attributes` drops."""
    return lines_df.where(~F.col("line").rlike(VALID_LINE_PATTERN))


def build_attribute_lookup(attributes_df: DataFrame) -> DataFrame:
    """Deduplicate attributes by name, keeping the last occurrence."""
    return attributes_df.where("in_lookup").drop("in_lookup")


def collect_flagged_attributes(
    lines_df: DataFrame, max_fields: int = MAX_FIELDS
) -> list[Attribute]:
    """Collect the clustering attributes in position order. Fails if they exceed ``max_fields``."""
    flagged_df = build_attribute_lookup(parse_attributes(lines_df)).where("flag = 1")
    attributes_df = flagged_df.selectExpr(
        "name", "position", "flatten = 1 AS categorical"
    )
    table = collect_bounded(
        attributes_df, max_fields, "flagged attributes (see max_fields)"
    )
    return [Attribute(**row) for row in table.sort_by("position").to_pylist()]
