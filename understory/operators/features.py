"""Assemble, validate, bucket and deduplicate feature vectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from understory.functions import vectors
from understory.operators.skew import lookup_join, salted_join
from understory.sources.folders import write_table
from understory.workspace import checkpoint

# Destination for invalid rows: a table path or a callback that receives them. None selects strict
# mode, in which the first invalid row fails whichever job reads it.
Quarantine = str | Callable[[DataFrame], None] | None

# Grouping is faster on separate columns for narrow vectors, and on a single array for wide ones.
MAX_UNPACKED_WIDTH = 16

# The fingerprint comes first because it sorts much faster; the vector guards against hash collisions.
VECTOR_JOIN_KEY = ("fingerprint", "features")


def quarantine_invalid_rows(
    df: DataFrame, rejection_reason: Column, quarantine: Quarantine
) -> DataFrame:
    """Return the rows with a null ``rejection_reason`` and send the rest to ``quarantine``.

    Quarantined rows carry the reason in a ``problem`` column.
    """
    if quarantine is None:
        message = F.concat_ws(
            " ", F.lit("rejected row:"), rejection_reason, F.to_json(F.struct("*"))
        )
        return df.where(
            F.when(rejection_reason.isNull(), True).otherwise(F.raise_error(message))
        )
    rejected = df.where(rejection_reason.isNotNull()).withColumn(
        "problem", rejection_reason
    )
    if callable(quarantine):
        quarantine(rejected)
    else:
        write_table(rejected, quarantine)
    return df.where(rejection_reason.isNull())


def quarantine_invalid_vectors(
    df: DataFrame, width: int, quarantine: Quarantine
) -> DataFrame:
    """Apply :func:`quarantine_invalid_rows`, requiring ``features`` to be ``width`` finite numbers."""
    return quarantine_invalid_rows(
        df, vectors.vector_rejection_reason("features", width), quarantine
    )


def assemble_vectors(
    df: DataFrame, columns: Sequence[str], quarantine: Quarantine = None
) -> DataFrame:
    """Add ``features``, an array of the given columns cast to double, in order.

    The vectors are validated with :func:`quarantine_invalid_vectors`.
    """
    features = F.array(*(F.col(name).try_cast("double") for name in columns))
    return quarantine_invalid_vectors(
        df.withColumn("features", features), len(columns), quarantine
    )


def with_integer_buckets(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``buckets`` and a ``rejected`` flag for feature vectors of any length.

    Nulls, NaN and negative values cannot be bucketed. Such rows are marked ``rejected`` and get null
    ``buckets``, or fail the job in ``strict`` mode.
    """
    is_valid = vectors.can_be_bucketed("features")
    if strict:
        df = quarantine_invalid_rows(
            df, F.when(~is_valid, "no_bucket"), quarantine=None
        )
    buckets = F.when(~F.col("rejected"), vectors.integer_buckets("features"))
    return df.withColumn("rejected", ~is_valid).withColumn("buckets", buckets)


def aggregate_by_vector(
    points: DataFrame, width: int, *aggregates: Column
) -> DataFrame:
    """Group by ``features``, returning the row count as ``weight`` along with any ``aggregates``.

    Duplicates are combined map-side, so a heavily repeated vector shuffles only one row per task.
    """
    weight = F.count("*").alias("weight")
    if width > MAX_UNPACKED_WIDTH:
        return points.groupBy("features").agg(weight, *aggregates)
    names = [f"_x{dim}" for dim in range(width)]
    keys = [F.expr(f"features[{dim}] AS {name}") for dim, name in enumerate(names)]
    groups = points.groupBy(*keys).agg(weight, *aggregates)
    return groups.withColumn("features", vectors.array_of(names)).drop(*names)


def deduplicate_points(points: DataFrame, width: int) -> DataFrame:
    """Keep the row with the lowest ``id`` for each vector and add the row count as ``weight``."""
    other_columns = [name for name in points.columns if name not in ("id", "features")]
    first_values = [F.min_by(name, "id").alias(name) for name in other_columns]
    return aggregate_by_vector(points, width, F.min("id").alias("id"), *first_values)


def quantize_points(points: DataFrame, step: float, width: int) -> DataFrame:
    """Round non-negative vectors to multiples of ``step`` and aggregate the resulting duplicates."""
    quantized = vectors.round_to_multiple("features", step, width)
    return aggregate_by_vector(points.select(quantized.alias("features")), width)


def join_by_vector(points: DataFrame, per_vector: DataFrame) -> DataFrame:
    """Join the columns of ``per_vector`` onto ``points`` by feature vector.

    Both sides grow with the data, and Spark underestimates the size of arrays, so a sort-merge join
    hint is used.
    """
    lookup = _with_vector_key(per_vector).hint("merge")
    return salted_join(_with_vector_key(points), lookup, VECTOR_JOIN_KEY).drop(
        "fingerprint"
    )


def expand_duplicates(
    deduplicated: DataFrame, points: DataFrame, width: int
) -> DataFrame:
    """Reverse :func:`deduplicate_points` for stored rows, giving each point its vector's columns.

    Only vectors that have duplicates are joined.
    """
    repeated = checkpoint(_with_vector_key(deduplicated.where("weight > 1").drop("id")))
    duplicates = lookup_join(
        _with_vector_key(points.select("id", "features")),
        repeated,
        VECTOR_JOIN_KEY,
        width=width,
    )
    return (
        deduplicated.where("weight = 1")
        .unionByName(duplicates.drop("fingerprint"))
        .drop("weight")
    )


def with_fingerprints(points: DataFrame, width: int) -> DataFrame:
    """Add ``fingerprint`` and ``copies``, the number of points with exactly the same vector."""
    repeated = checkpoint(
        _with_vector_key(aggregate_by_vector(points, width).where("weight > 1"))
    )
    with_counts = lookup_join(
        _with_vector_key(points), repeated, VECTOR_JOIN_KEY, "left", width
    )
    return with_counts.withColumn("copies", F.coalesce("weight", F.lit(1))).drop(
        "weight"
    )


def compute_standard_deviations(points: DataFrame, width: int) -> np.ndarray:
    """Return the population standard deviation of each dimension, or zeros for empty input."""
    (deviations,) = points.agg(
        vectors.aggregate_per_dimension("stddev_pop", "features", width)
    ).first()
    return np.array([deviation or 0.0 for deviation in deviations])


def normalize_vectors(
    points: DataFrame, width: int, column: str = "features"
) -> DataFrame:
    """Scale vectors to unit length, dropping zero vectors."""
    points = points.where(vectors.is_nonzero(column))
    for divisor in (vectors.max_abs(column), vectors.norm(column, width)):
        points = points.withColumn("_size", divisor)
        points = points.withColumn(column, vectors.over(column, "_size", width))
    return points.drop("_size")


def _with_vector_key(df: DataFrame) -> DataFrame:
    return df.withColumn("fingerprint", vectors.fingerprint("features"))
