"""Assign points to the nearest centers of a model.

A model is either :class:`Centers` or a DataFrame of any size. Small models are inlined into the
query, so scoring runs inside the scan's generated code. Larger models use the proximity joins. All
strategies produce the same distances, and ties are always broken by the lowest ``cluster_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from understory import limits
from understory.functions.batches import to_matrix, with_batch_columns
from understory.functions.search import to_inclusive_radius, row_distances
from understory.functions.text import string_literal
from understory.functions.vectors import (
    array_of,
    double_literal,
    is_nonzero,
    is_vector,
    max_abs,
    norm,
    over,
)
from understory.operators import proximity
from understory.operators.centers import (
    Centers,
    Model,
    load_if_small,
    model_to_dataframe,
)
from understory.operators.features import normalize_vectors
from understory.workspace import checkpoint

Matcher = Callable[[DataFrame, Model, int], DataFrame]

ALL_PARTITIONS = 2**31 - 1
MAX_COSINES_PER_CHUNK = 1 << 20

# Cosines within this tolerance count as tied, since scaling a vector introduces rounding error.
COSINE_TIE_TOLERANCE = 1e-12


def with_nearest_center(points: DataFrame, model: Model, width: int) -> DataFrame:
    """Add the nearest center's ``cluster_id`` and ``distance``. An empty model yields no rows."""
    model = load_if_small(model, width)
    if not _is_inline(model):
        centers = model_to_dataframe(points.sparkSession, model)
        matched = proximity.with_neighbors(points, centers, 1, width)
        nearest = matched.select(*points.columns, F.inline("neighbors"))
        return nearest.select(*points.columns, "cluster_id", "distance")
    return _with_scores(points, model.vectors, _squared_diff_sql).select(
        *points.columns,
        F.expr(
            f"{_ids(model)}[array_position(_scores, array_min(_scores)) - 1] AS cluster_id"
        ),
        F.expr("sqrt(array_min(_scores)) AS distance"),
    )


def with_label_columns(
    points: DataFrame,
    models: Mapping[str, Model],
    width: int,
    matcher: Matcher = with_nearest_center,
) -> DataFrame:
    """Add one struct column per model, named by its key, with the columns ``matcher`` adds."""
    for name, model in models.items():
        matched = matcher(points, model, width)
        label = F.struct(*matched.columns[len(points.columns) :]).alias(name)
        # This coalesce merges no partitions. It ends the codegen stage before the generated method
        # grows too large.
        points = matched.select(*points.columns, label).coalesce(ALL_PARTITIONS)
    return points


def with_nearest_of_each(
    points: DataFrame,
    models: Mapping[str, Model],
    width: int,
    matcher: Matcher = with_nearest_center,
) -> DataFrame:
    """Return one row per point and non-empty model, with ``model_name``, in a single scan."""
    models_by_column, struct_exprs = {}, []
    for name, model in models.items():
        model = load_if_small(model, width)
        column = f"_label{len(models_by_column)}"
        if isinstance(model, DataFrame) or len(model):
            models_by_column[column] = model
            struct_exprs.append(
                f"struct({string_literal(name)} AS model_name, {column}.*)"
            )
    if not models_by_column:
        unnamed = points.withColumn("model_name", F.lit(""))
        return matcher(unnamed, Centers.numbered(np.empty((0, width))), width)
    labeled = with_label_columns(points, models_by_column, width, matcher)
    return labeled.select(*points.columns, F.inline(array_of(struct_exprs)))


def predict(df: DataFrame, model: Model, width: int) -> DataFrame:
    """Apply :func:`with_nearest_center` to unvalidated rows. Invalid vectors get null results."""
    model = load_if_small(model, width)
    if isinstance(model, Centers):
        model.required()
    safe_features = F.when(F.col("_usable"), F.col("features")).otherwise(
        F.lit([0.0] * width)
    )
    flagged = df.withColumns(
        {"_usable": is_vector("features", width), "_given": df.features}
    )
    labeled = with_nearest_center(
        flagged.withColumn("features", safe_features), model, width
    )
    masked = {
        name: F.when(F.col("_usable"), F.col(name))
        for name in ("cluster_id", "distance")
    }
    return labeled.withColumns(masked | {"features": F.col("_given")}).drop(
        "_usable", "_given"
    )


def with_two_nearest_centers(points: DataFrame, model: Model, width: int) -> DataFrame:
    """Like :func:`with_nearest_center`, but also add ``second_id`` and ``second_distance``."""
    model = load_if_small(model, width)
    if _is_inline(model):
        ranked = _with_scores(points, model.vectors, _squared_diff_sql).selectExpr(
            "*",
            "int(array_position(_scores, array_min(_scores))) AS _first",
            "get(sort_array(_scores), 1) AS _next",
        )
        tie_position = (
            f"_first + array_position(slice(_scores, _first + 1, {len(model)}), _next)"
        )
        second = f"if(_next > _scores[_first - 1], array_position(_scores, _next), {tie_position})"
        return ranked.select(
            *points.columns,
            F.expr(f"{_ids(model)}[_first - 1] AS cluster_id"),
            F.expr("sqrt(_scores[_first - 1]) AS distance"),
            F.expr(f"get({_ids(model)}, int({second}) - 1) AS second_id"),
            F.expr("sqrt(_next) AS second_distance"),
        )
    matched = proximity.with_neighbors(
        points, model_to_dataframe(points.sparkSession, model), 2, width
    )
    first = F.get("neighbors", 0)
    second = F.get("neighbors", 1)
    return matched.where(first.isNotNull()).select(
        *points.columns,
        first["cluster_id"].alias("cluster_id"),
        first["distance"].alias("distance"),
        second["cluster_id"].alias("second_id"),
        second["distance"].alias("second_distance"),
    )


def join_centers_within_radius(
    points: DataFrame, model: Model, radius: float, width: int
) -> DataFrame:
    """Return one row per point and center at most ``radius`` apart, without the vector columns."""
    model = load_if_small(model, width)
    if not _is_inline(model):
        return proximity.radius_join(
            points, model_to_dataframe(points.sparkSession, model), radius, width
        )
    passthrough_columns = points.drop("features").columns
    scored = _with_scores(points, model.vectors, _squared_diff_sql)
    pairs = scored.select(
        *passthrough_columns, F.posexplode("_scores").alias("_place", "_score")
    )
    cluster_id = F.expr(f"{_ids(model)}[_place] AS cluster_id")
    distances = pairs.select(
        *passthrough_columns, F.sqrt("_score").alias("distance"), cluster_id
    )
    return distances.where(F.col("distance") <= radius)


def exclude_points_near_centers(
    points: DataFrame, model: Model, radius: float, width: int
) -> DataFrame:
    """Return the points that are at least ``radius`` from every center."""
    model = load_if_small(model, width)
    if not _is_inline(model):
        return proximity.prune_within_radius(
            points, model_to_dataframe(points.sparkSession, model), radius, width
        )
    labeled = with_nearest_center(points, model, width)
    return labeled.where(F.col("distance") > to_inclusive_radius(radius)).drop(
        "cluster_id", "distance"
    )


def with_tied_nearest_center(
    points: DataFrame, model: Model, width: int, ties_up_to: Callable[[Column], Column]
) -> DataFrame:
    """Like :func:`with_nearest_center`, but treat distances up to ``ties_up_to(least)`` as ties.

    Also adds the minimum distance as ``least``. Two neighbors resolve almost every point. Points
    whose farthest neighbor is still tied are searched again with more neighbors.
    """
    grouped = model_to_dataframe(points.sparkSession, model).groupBy("center")
    min_ids = grouped.agg(F.min("cluster_id").alias("cluster_id"))
    distinct_centers = checkpoint(min_ids.select("cluster_id", "center"))
    min_distance = F.get("neighbors", 0)["distance"]
    tied = F.filter(
        "neighbors", lambda neighbor: neighbor["distance"] <= ties_up_to(min_distance)
    )

    def find_all_ties(df: DataFrame, k: int) -> DataFrame:
        matched = checkpoint(proximity.with_neighbors(df, distinct_centers, k, width))
        resolved = matched.where(F.size(tied) < k)
        unresolved = matched.where(F.size(tied) == k)
        if unresolved.isEmpty():
            return resolved
        return resolved.unionByName(find_all_ties(unresolved.drop("neighbors"), 8 * k))

    keyed_by_id = F.transform(
        tied, lambda x: F.struct(x["cluster_id"], x.alias("match"))
    )
    assigned = find_all_ties(points, 2).withColumn(
        "_match", F.array_min(keyed_by_id)["match"]
    )
    return assigned.where(min_distance.isNotNull()).select(
        *points.columns,
        "_match.cluster_id",
        "_match.distance",
        min_distance.alias("least"),
    )


def with_most_similar_center(points: DataFrame, model: Model, width: int) -> DataFrame:
    """Add the ``cluster_id`` and ``cosine`` of the center with the highest cosine similarity.

    Points must be nonzero vectors. An all-zero center has cosine 0. An empty model yields no rows.
    """
    centers = load_if_small(model, width)
    if isinstance(centers, DataFrame):
        return _most_similar_in_table(points, centers, width)
    if _is_inline(centers):
        max_score = F.array_max("_scores")
        l2_norm = norm("_scaled", width)
        with_magnitude = points.withColumn("_magnitude", max_abs("features"))
        scaled = with_magnitude.withColumn(
            "_scaled", over("features", "_magnitude", width)
        )
        scored = _with_scores(
            scaled, _normalize_rows(centers.vectors), "{} * {}".format, "_scaled"
        )
        scored = scored.withColumns(
            {
                "_tied": max_score - COSINE_TIE_TOLERANCE * l2_norm,
                "cosine": F.try_divide(max_score, l2_norm),
            }
        )
        is_tied = array_of(
            f"_scores[{index}] >= _tied" for index in range(len(centers))
        )
        cluster_id = F.expr(_ids(centers))[F.array_position(is_tied, True) - 1]
        return scored.select(*points.columns, cluster_id.alias("cluster_id"), "cosine")

    def match_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        indices, cosines = find_most_similar_centers(
            to_matrix(batch["features"], centers.width), centers.vectors
        )
        return [centers.ids[indices], cosines]

    fields = [
        StructField("cluster_id", LongType()),
        StructField("cosine", DoubleType()),
    ]
    return with_batch_columns(
        points if len(centers) else points.limit(0), fields, match_batch
    )


def find_most_similar_centers(
    vectors: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cosine of the most similar center for each vector in a batch."""
    unit_centers = _normalize_rows(centers).T
    indices = []
    max_cosines = []
    for chunk in np.array_split(
        vectors, 1 + len(vectors) * len(centers) // MAX_COSINES_PER_CHUNK
    ):
        cosines = _normalize_rows(chunk) @ unit_centers
        max_cosines.append(cosines.max(axis=1))
        indices.append(
            (cosines >= max_cosines[-1][:, None] - COSINE_TIE_TOLERANCE).argmax(axis=1)
        )
    return np.concatenate(indices), np.concatenate(max_cosines)


def _most_similar_in_table(
    points: DataFrame, centers: DataFrame, width: int
) -> DataFrame:
    """Match by cosine similarity, using ``distance**2 = 2 - 2 * cosine`` for unit vectors."""
    zero_centers = centers.where(~is_nonzero("center")).withColumn(
        "center", F.lit([0.0] * width + [1.0])
    )
    # An extra dimension makes all-zero centers orthogonal to every point.
    unit_centers = normalize_vectors(centers, width, "center")
    targets = unit_centers.withColumn(
        "center", F.array_append("center", 0.0)
    ).unionByName(zero_centers)
    unit_points = normalize_vectors(
        points.withColumn("_given", F.col("features")), width
    )
    unit_points = unit_points.withColumn("features", F.array_append("features", 0.0))
    matched = with_tied_nearest_center(
        unit_points,
        targets,
        width + 1,
        lambda dist: F.sqrt(dist * dist + 2 * COSINE_TIE_TOLERANCE),
    )
    restored = matched.withColumn("features", F.col("_given"))
    return restored.select(
        *points.columns, "cluster_id", F.expr("1 - least * least / 2 AS cosine")
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(scales > 0, scales, 1.0)
    norms = row_distances(vectors, np.zeros(vectors.shape[1]))
    return vectors / np.where(norms > 0, norms, 1.0)[:, None]


def _is_inline(model: Model) -> bool:
    return isinstance(model, Centers) and 0 < model.vectors.size <= limits.INLINE_VALUES


def _ids(centers: Centers) -> str:
    return f"array({', '.join(f'{cluster_id}L' for cluster_id in centers.ids)})"


def _squared_diff_sql(coordinate: str, center: str) -> str:
    return f"({coordinate} - {center}) * ({coordinate} - {center})"


def _with_scores(
    points: DataFrame,
    centers: np.ndarray,
    term_sql: Callable[[str, str], str],
    column: str = "features",
) -> DataFrame:
    """Add ``_scores``, an array with the sum of ``term_sql`` over all coordinates for each center.

    Coordinates are first unpacked into non-null columns, which avoids a null check per term. The
    single-element explode stops the optimizer from inlining the sums into every downstream filter.
    """
    names = [f"_x{dim}" for dim in range(centers.shape[1])]
    unpacked = [
        f"coalesce({column}[{dim}], 0D) AS {name}" for dim, name in enumerate(names)
    ]
    sums = [
        " + ".join(map(term_sql, names, map(double_literal, center)))
        for center in centers
    ]
    scored = points.selectExpr("*", *unpacked).withColumn("_sums", array_of(sums))
    return scored.select(*points.columns, F.expr("explode(array(_sums)) AS _scores"))
