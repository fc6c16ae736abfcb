"""Streaming k-means with one update per arrival day and exponential decay of earlier days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from understory.functions.batches import to_matrix, to_vectors
from understory.functions.dates import utc_day
from understory.functions.vectors import array_of, is_vector, aggregate_per_dimension
from understory.operators.centers import Centers, Model, get_model_width
from understory.operators.centroids import compute_cluster_sums
from understory.operators.kmeans import KMeansRun, compute_cluster_totals
from understory.operators.nearest import with_nearest_center
from understory.operators.sizing import repartition_for_cache
from understory.sources.incremental import IncrementalTable
from understory.streaming.job import MicroBatch, DeduplicatedReadingStore, StreamJob
from understory.workspace import cached, checkpoint

MODEL_SCHEMA = (
    "cluster_id long, center array<double>, day date, weight double, n long, day_n long, "
    "day_total array<double>"
)


@dataclass(frozen=True)
class DailyModel:
    """The model state after a day, plus that day's sums so later batches can resume the day."""

    day: date
    centers: Centers
    weight: np.ndarray
    n: np.ndarray
    day_n: np.ndarray
    day_total: np.ndarray

    @classmethod
    def initial(cls, start: Centers) -> DailyModel:
        zeros = np.zeros(len(start), np.int64)
        return cls(date.min, start, zeros * 0.0, zeros, zeros, start.vectors * 0.0)

    @staticmethod
    def rows_of(spark: SparkSession, models: Sequence[DailyModel]) -> DataFrame:
        """Convert the models to a single-partition DataFrame for storage."""
        table = pa.concat_tables(model.to_table() for model in models)
        return spark.createDataFrame(table).coalesce(1)

    def or_latest(self, stored_df: DataFrame) -> DailyModel:
        """Return the latest model in ``stored_df``, or this model if it is empty."""
        start = self.centers
        table = (
            stored_df.orderBy(F.desc("day"))
            .limit(len(start))
            .toArrow()
            .sort_by("cluster_id")
        )
        if not table.num_rows:
            return self
        centers, day_total = (
            to_matrix(table[name], start.width) for name in ("center", "day_total")
        )
        counts = (table[name].to_numpy() for name in ("weight", "n", "day_n"))
        return DailyModel(
            table["day"][0].as_py(), start.moved_to(centers), *counts, day_total
        )

    def to_table(self) -> pa.Table:
        return self.centers.to_table(
            day=pa.repeat(self.day, len(self.centers)),
            weight=self.weight,
            n=self.n,
            day_n=self.day_n,
            day_total=to_vectors(self.day_total),
        )

    def after(
        self, day: date, readings_df: DataFrame, partial_model: DailyModel, decay: float
    ) -> DailyModel:
        """Return the model updated for ``day``, including any ``partial_model`` sums for that day."""
        (totals,) = compute_cluster_totals(readings_df, [KMeansRun(self.centers)])
        day_n, day_total = totals.n, totals.sums
        if partial_model.day == day:
            day_n = day_n + partial_model.day_n
            day_total = day_total + partial_model.day_total
        decayed_weight = self.weight * decay
        old_centers = self.centers.vectors
        weighted_mean = (
            decayed_weight[:, None] * old_centers + day_total
        ) / np.maximum(decayed_weight + day_n, 1)[:, None]
        centers = self.centers.moved_to(
            np.where(day_n[:, None] > 0, weighted_mean, old_centers)
        )
        return DailyModel(
            day, centers, decayed_weight + day_n, self.n + day_n, day_n, day_total
        )


@dataclass(frozen=True)
class DistributedDailyModel:
    """A DataFrame-backed :class:`DailyModel` for models that are too large to broadcast."""

    day: date
    clusters: DataFrame
    width: int

    @classmethod
    def initial(cls, start: DataFrame) -> DistributedDailyModel:
        clusters_df = start.selectExpr(
            "cluster_id", "center", "0D AS weight", "0L AS n"
        )
        return cls(date.min, clusters_df, get_model_width(start))

    @staticmethod
    def rows_of(
        spark: SparkSession, models: Sequence[DistributedDailyModel]
    ) -> DataFrame:
        return reduce(DataFrame.unionByName, (model.clusters for model in models))

    def or_latest(self, stored_df: DataFrame) -> DistributedDailyModel:
        day = stored_df.agg(F.max("day")).first()[0]
        return (
            DistributedDailyModel(day, stored_df.where(F.col("day") == day), self.width)
            if day
            else self
        )

    def after(
        self,
        day: date,
        readings_df: DataFrame,
        partial_model: DistributedDailyModel,
        decay: float,
    ) -> DistributedDailyModel:
        width = self.width
        previous_df = self.clusters.select("cluster_id", "center", "weight", "n")
        sums_df = compute_cluster_sums(
            with_nearest_center(readings_df.select("features"), previous_df, width),
            width,
        )
        if partial_model.day == day:
            partial_sums_df = partial_model.clusters.selectExpr(
                "cluster_id", "day_total AS total", "day_n AS n"
            )
            sums_df = sums_df.unionByName(partial_sums_df)
        day_totals_df = sums_df.groupBy("cluster_id").agg(
            F.sum("n").alias("day_n"),
            aggregate_per_dimension("sum", "total", width).alias("day_total"),
        )
        decayed_df = previous_df.withColumn("weight", F.col("weight") * decay)
        joined_df = decayed_df.join(day_totals_df, "cluster_id", "left").fillna(
            {"day_n": 0}
        )
        weighted_mean = array_of(
            f"(weight * center[{dim}] + day_total[{dim}]) / (weight + day_n)"
            for dim in range(width)
        )
        updated_columns = {
            "day": F.lit(day),
            "center": F.when(F.col("day_n") > 0, weighted_mean).otherwise(
                F.col("center")
            ),
            "weight": F.expr("weight + day_n"),
            "n": F.expr("n + day_n"),
        }
        return DistributedDailyModel(
            day, checkpoint(joined_df.withColumns(updated_columns)), width
        )


class DailyKMeans(StreamJob):
    """Stores a model snapshot for each UTC day of ``received_at``.

    All of a day's readings are assigned using the previous day's model, so a day can span multiple
    batches. If a late reading belongs to an earlier day, that day and all later days are recomputed.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, start: Model, decay: float = 0.5
    ) -> None:
        super().__init__(spark, state_dir)
        is_in_memory = isinstance(start, Centers)
        self.initial = (
            DailyModel.initial(start)
            if is_in_memory
            else DistributedDailyModel.initial(start)
        )
        self.has_centers = len(start) > 0 if is_in_memory else not start.isEmpty()
        self.width = get_model_width(start)
        self.decay = decay
        self.readings = DeduplicatedReadingStore(
            spark, f"{state_dir}/readings", "day date, features array<double>"
        )
        schema_ddl = f"{MODEL_SCHEMA}, batch_id long"
        self.models = IncrementalTable(
            spark, f"{state_dir}/models", schema_ddl, _get_latest_model_per_day
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = batch.where(is_vector("features", self.width))
        with_day_df = valid_df.withColumn("day", utc_day("received_at"))
        readings_df = self.readings.admit(with_day_df, MicroBatch(batch, batch_id))
        days = _collect_distinct_days(readings_df)
        if not days or not self.has_centers:
            return
        stored_df = self.models.read(before=batch_id)
        model = self.initial.or_latest(stored_df.where(F.col("day") < days[0]))
        partial_model = self.initial.or_latest(stored_df)
        if partial_model.day > days[0]:
            readings_df = self.readings.read().where(F.col("day") >= days[0])
            partial_model = self.initial
            days = _collect_distinct_days(readings_df)

        # Sort by day so that each day's filter can skip cached blocks that hold only other days.
        repartitioned_df = repartition_for_cache(
            readings_df.select("day", "features"), self.width
        )
        with cached(repartitioned_df.sortWithinPartitions("day")) as cached_df:
            daily_models = []
            for day in days:
                model = model.after(
                    day, cached_df.where(F.col("day") == day), partial_model, self.decay
                )
                daily_models.append(model)
        models_df = model.rows_of(self.spark, daily_models)
        self.models.commit(batch_id, models_df.withColumn("batch_id", F.lit(batch_id)))

    def result(self) -> DataFrame:
        model = self.initial.or_latest(self.models.read())
        return model.rows_of(self.spark, [model]).select(
            "cluster_id", "center", "weight", "n"
        )


def _collect_distinct_days(readings_df: DataFrame) -> list[date]:
    return sorted(day for (day,) in readings_df.select("day").distinct().collect())


def _get_latest_model_per_day(models: DataFrame) -> DataFrame:
    latest_batch_id = F.max("batch_id").over(Window.partitionBy("day"))
    return (
        models.withColumn("latest", latest_batch_id)
        .where("batch_id = latest")
        .drop("latest")
    )
