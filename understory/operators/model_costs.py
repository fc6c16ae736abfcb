"""Cost evaluation for a table of any number of models, of any size, on the same points."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.functions.batches import small_frame
from understory.operators.centers import Centers
from understory.operators.centroids import compute_assignment_costs
from understory.operators.kmeans import score
from understory.operators.nearest import with_nearest_center
from understory.operators.sizing import max_broadcast_vectors
from understory.workspace import checkpoint, materialize_pages

COST_SCHEMA = (
    "model_name string, k int, n long, distance_cost double, squared_cost double"
)


def model_costs(points: DataFrame, centers: DataFrame, width: int) -> DataFrame:
    """Return ``k``, ``n`` and the sums of distances and squared distances per ``model_name``.

    Models are batched up to the broadcast limit, and each batch is scored in one pass. A model too
    large to broadcast is scored with a join.
    """
    spark = points.sparkSession
    broadcast_limit = max_broadcast_vectors(width)
    sizes_df = checkpoint(
        centers.groupBy("model_name").agg(F.count("*").cast("int").alias("k"))
    )

    def score_batch(models: dict[str, Centers]) -> DataFrame:
        results = zip(models, score(points, list(models.values())))
        rows = [
            (
                name,
                len(result.centers),
                result.totals.n.sum(),
                result.totals.cost.sum(),
                result.cost,
            )
            for name, result in results
        ]
        return small_frame(spark, rows, COST_SCHEMA).coalesce(1)

    def iter_cost_pages() -> Iterator[DataFrame]:
        small_models_df = centers.join(
            sizes_df.where(F.col("k") <= broadcast_limit), "model_name", "left_semi"
        )
        grouped_df = small_models_df.groupBy("model_name").agg(F.collect_list("center"))
        models = {}
        num_vectors = 0
        for name, vectors in grouped_df.toLocalIterator():
            if num_vectors + len(vectors) > broadcast_limit:
                yield score_batch(models)
                models, num_vectors = {}, 0
            models[name], num_vectors = Centers.numbered(vectors), num_vectors + len(
                vectors
            )
        yield score_batch(models)
        for name, k in sizes_df.where(F.col("k") > broadcast_limit).toLocalIterator():
            assigned_df = with_nearest_center(
                points, centers.where(F.col("model_name") == name), width
            )
            yield compute_assignment_costs(assigned_df).withColumns(
                {"model_name": F.lit(name), "k": F.lit(k)}
            )

    return materialize_pages(iter_cost_pages(), small_frame(spark, [], COST_SCHEMA))
