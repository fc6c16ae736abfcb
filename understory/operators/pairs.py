"""Distance and cosine similarity for given pairs of points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from understory.functions import vectors
from understory.operators.skew import hot_keys, salted_join


def with_pair_metrics(pairs: DataFrame, points: DataFrame, width: int) -> DataFrame:
    """Add ``distance`` and ``cosine`` between the points ``left_id`` and ``right_id``.

    Both are null if either id is missing from ``points``. The cosine is also null if either vector
    is all zeros.
    """
    # Using the same hot keys for both joins lets Spark shuffle the points once and reuse the result.
    hot_ids = hot_keys(
        pairs.selectExpr("explode(array(left_id, right_id)) AS id"), ["id"]
    )
    joined = pairs
    for side in ("left", "right"):
        lookup = points.select("id", "features").toDF(f"{side}_id", f"_{side}")
        joined = salted_join(joined, lookup, [f"{side}_id"], "left", hot_ids)
    joined = joined.withColumn("distance", vectors.distance("_left", "_right", width))
    for side in ("_left", "_right"):
        with_magnitude = joined.withColumn("_magnitude", vectors.max_abs(side))
        joined = with_magnitude.withColumn(
            side, vectors.over(side, "_magnitude", width)
        )
    cosine = vectors.cosine("_left", "_right", width).alias("cosine")
    return joined.select(*pairs.columns, "distance", cosine)
