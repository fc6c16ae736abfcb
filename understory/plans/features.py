"""Jobs that convert raw records and typed tables into feature vectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.batches import small_frame
from understory.operators import categoricals, features
from understory.operators.records import TsvRecords
from understory.session import create_case_sensitive_session
from understory.sources.attributes import collect_flagged_attributes
from understory.sources.folders import write_and_read_back, write_table
from understory.sources.tables import POINT_WIDTH, Tables
from understory.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def select_flagged_attributes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Name the profile fields using their metadata and select those flagged for clustering."""
    records = _load_profiles(spark, data_dir)
    write_table(
        records.named_columns(), f"{resolve_output_dir(spark, output)}/attributes"
    )
    return records.attribute_rows()


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that one-hot encoding the profiles would create and flag name collisions."""
    levels_df = categoricals.describe_levels(_load_profiles(spark, data_dir).levels())
    return levels_df.select(
        "attribute", "level", "level_index", "column_name", "n", "clash"
    )


def flatten_categoricals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_levels: int = categoricals.MAX_LEVELS,
) -> DataFrame:
    """One-hot encode order priority and status, returning the indicators in long format.

    The wide table is also written unless two of its columns would have identical names
    (case-sensitive); such collisions are listed in the ``clashes`` table. The job fails if there
    are more than ``max_levels`` distinct values.
    """
    output_dir = resolve_output_dir(spark, output)
    orders_df = Tables(spark, data_dir).raw("orders")
    attributes = {name: F.col(name) for name in ("o_orderpriority", "o_orderstatus")}
    levels_df = write_and_read_back(
        categoricals.count_levels(orders_df, attributes), f"{output_dir}/levels"
    )
    collected_levels = categoricals.collect_levels(levels_df, max_levels)
    collisions = {}
    try:
        case_sensitive_df = Tables(create_case_sensitive_session(spark), data_dir).raw(
            "orders"
        )
        wide_df = categoricals.with_indicator_columns(
            case_sensitive_df, attributes, collected_levels
        )
    except categoricals.ColumnNameCollisionError as exc:
        collisions = exc.clashes
        log.warning("%s/flattened was not written: %s", output_dir, exc)
    else:
        write_table(wide_df, f"{output_dir}/flattened")
    collisions_df = small_frame(
        spark, list(collisions.items()), "column_name string, sources array<string>"
    )
    write_table(collisions_df.coalesce(1), f"{output_dir}/clashes")
    return categoricals.build_indicator_rows(
        orders_df, "o_orderkey", attributes, levels_df
    )


def assemble_profile_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Vectorize the profiles, writing dimension metadata and quarantining invalid records."""
    output_dir = resolve_output_dir(spark, output)
    vectors = _load_profiles(spark, data_dir).vectors(f"{output_dir}/quarantine")
    write_table(
        vectors.layout.dimensions(spark).coalesce(1), f"{output_dir}/dimensions"
    )
    return vectors.points


def assemble_table_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble line item quantity, discount and tax into vectors, quarantining invalid rows."""
    vectors_df = features.assemble_vectors(
        Tables(spark, data_dir).raw("lineitem"),
        ["l_quantity", "l_discount", "l_tax"],
        f"{resolve_output_dir(spark, output)}/quarantine",
    )
    return vectors_df.select("l_orderkey", "l_linenumber", "features")


def vector_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a compact fingerprint of each account's vector and count its exact duplicates."""
    fingerprinted_df = features.with_fingerprints(
        Tables(spark, data_dir).points(), POINT_WIDTH
    )
    return fingerprinted_df.selectExpr("id AS point_id", "fingerprint", "copies")


def integer_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each feature to the nearest integer bucket, flagging invalid accounts as rejected."""
    bucketed_df = features.with_integer_buckets(Tables(spark, data_dir).raw("points"))
    return bucketed_df.select("point_id", "buckets", "rejected")


def distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts by vector into weighted points, as canopy clustering does."""
    deduplicated_df = features.deduplicate_points(
        Tables(spark, data_dir).points(), POINT_WIDTH
    )
    return deduplicated_df.selectExpr("id AS point_id", "features", "weight")


def _load_profiles(spark: SparkSession, data_dir: str) -> TsvRecords:
    tables = Tables(spark, data_dir)
    flagged_attributes = collect_flagged_attributes(tables.raw("attribute_lines"))
    return TsvRecords(tables.raw("profile_lines"), "profile_id", flagged_attributes)
