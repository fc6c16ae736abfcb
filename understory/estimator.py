"""Canopy k-means as a ``pyspark.ml`` estimator and model."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.operators.assignment import FirstSharedCanopyRule
from understory.operators.centers import Centers, get_model_width, required
from understory.operators.centroids import compute_assignment_costs
from understory.operators.features import quarantine_invalid_vectors
from understory.operators.kmeans import AnyKMeansRun
from understory.operators.nearest import predict, with_nearest_center
from understory.operators.training import train_vectors
from understory.settings import TrainingSettings
from understory.sources.models import load_centers, save_centers


def _make_param(name: str, doc: str, converter: object) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _ColumnParams(HasFeaturesCol, HasPredictionCol):
    def _vectors(self, dataset: DataFrame) -> Column:
        """Convert the features column, a numeric array or an ML vector, to ``array<double>``."""
        features_col = self.getFeaturesCol()
        if isinstance(dataset.schema[features_col].dataType, VectorUDT):
            return vector_to_array(dataset[features_col]).alias("features")
        return dataset[features_col].cast("array<double>").alias("features")


class CanopyClusterer(
    Estimator,
    _ColumnParams,
    HasMaxIter,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Canopy-accelerated k-means. Equivalent to standard k-means when both radii are 0.

    Fitting fails if any vector is null, is not finite or differs in width from the others.
    """

    k = _make_param("k", "number of clusters", TypeConverters.toInt)
    epsilon = _make_param(
        "epsilon", "stop once the centers together move less", TypeConverters.toFloat
    )
    t1 = _make_param(
        "t1", "loose radius: how far a canopy reaches", TypeConverters.toFloat
    )
    t2 = _make_param(
        "t2", "tight radius: how far apart leaders are", TypeConverters.toFloat
    )
    assignment = _make_param(
        "assignment", "first_shared or nearest_shared", TypeConverters.toString
    )
    numShards = _make_param(
        "numShards", "how many parts get their own canopies", TypeConverters.toInt
    )
    shardCol = _make_param(
        "shardCol", "a column that names the parts instead", TypeConverters.toString
    )

    @keyword_only
    def __init__(self, **params: object) -> None:
        super().__init__()
        defaults = TrainingSettings()
        self._setDefault(
            k=defaults.k, maxIter=defaults.max_iterations, epsilon=defaults.epsilon
        )
        self._setDefault(
            seed=defaults.seed,
            t1=defaults.t1,
            t2=defaults.t2,
            assignment=FirstSharedCanopyRule.name,
        )
        self._setDefault(numShards=defaults.num_shards, shardCol="")
        self._set(**params)

    def setParams(self, **params: object) -> CanopyClusterer:
        return self._set(**params)

    def getK(self) -> int:
        return self.getOrDefault(self.k)

    def setK(self, value: int) -> CanopyClusterer:
        return self._set(k=value)

    def setMaxIter(self, value: int) -> CanopyClusterer:
        return self._set(maxIter=value)

    def getEpsilon(self) -> float:
        return self.getOrDefault(self.epsilon)

    def setEpsilon(self, value: float) -> CanopyClusterer:
        return self._set(epsilon=value)

    def setSeed(self, value: int) -> CanopyClusterer:
        return self._set(seed=value)

    def getT1(self) -> float:
        return self.getOrDefault(self.t1)

    def setT1(self, value: float) -> CanopyClusterer:
        return self._set(t1=value)

    def getT2(self) -> float:
        return self.getOrDefault(self.t2)

    def setT2(self, value: float) -> CanopyClusterer:
        return self._set(t2=value)

    def getNumShards(self) -> int:
        return self.getOrDefault(self.numShards)

    def setNumShards(self, value: int) -> CanopyClusterer:
        return self._set(numShards=value)

    def getShardCol(self) -> str:
        return self.getOrDefault(self.shardCol)

    def setShardCol(self, value: str) -> CanopyClusterer:
        return self._set(shardCol=value)

    def settings(self) -> TrainingSettings:
        """Build validated training settings from the current params."""
        stop_criteria = (self.getMaxIter(), self.getEpsilon())
        radii = (self.getT1(), self.getT2())
        return TrainingSettings(
            self.getK(), *stop_criteria, self.getSeed(), *radii, self.getNumShards()
        )

    def _fit(self, dataset: DataFrame) -> ClusterModel:
        settings = self.settings()
        shard_col = "shard" if self.getShardCol() else None
        extra_cols = [dataset[self.getShardCol()].alias(shard_col)] if shard_col else []
        features_df = dataset.select(self._vectors(dataset), *extra_cols)
        first_row = features_df.where(F.size("features") > 0).first()
        if first_row is None:
            raise ValueError("there are no points to cluster")
        width = len(first_row.features)
        points = quarantine_invalid_vectors(features_df, width, quarantine=None)
        assignment = self.getOrDefault(self.assignment)
        (run,) = train_vectors(points, [settings], width, assignment, shard_col)
        return self._copyValues(ClusterModel.from_run(run))


class ClusterModel(Model, _ColumnParams, MLReadable, MLWritable):
    """Fitted model that assigns each row to its nearest center. Canopies only affect training.

    ``centers`` is held in memory if it is small enough to broadcast, and as a DataFrame otherwise.
    """

    def __init__(
        self, centers: Centers | DataFrame, run: AnyKMeansRun | None = None
    ) -> None:
        super().__init__()
        self.centers = required(centers)
        self.width = get_model_width(centers)
        self.run = run

    @classmethod
    def from_run(cls, run: AnyKMeansRun) -> ClusterModel:
        return cls(run.centers, run)

    @property
    def k(self) -> int:
        return (
            len(self.centers)
            if isinstance(self.centers, Centers)
            else self.centers.count()
        )

    def clusterCenters(self) -> list[list[float]]:
        """Collect the centers to the driver in cluster order. Use ``centers`` for large models."""
        if isinstance(self.centers, Centers):
            return self.centers.vectors.tolist()
        return self.centers.toArrow().sort_by("cluster_id")["center"].to_pylist()

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per iteration and cluster. Not available for a model loaded from disk."""
        if self.run is None:
            raise ValueError("only a freshly fitted model has a history")
        return self.run.history(spark)

    def computeCost(self, dataset: DataFrame) -> float:
        """Return the sum of squared distances from each row to its nearest center."""
        width = self.width
        points = quarantine_invalid_vectors(
            dataset.select(self._vectors(dataset)), width, quarantine=None
        )
        labeled_df = with_nearest_center(points, self.centers, width)
        return compute_assignment_costs(labeled_df).first().squared_cost

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = dataset.select(F.struct("*").alias("row"), self._vectors(dataset))
        labeled_df = predict(features_df, self.centers, self.width)
        return labeled_df.select(
            "row.*", F.col("cluster_id").alias(self.getPredictionCol())
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: ClusterModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        save_centers(self.sparkSession, self.model.centers, f"{path}/centers")


class _ModelReader(MLReader):
    def load(self, path: str) -> ClusterModel:
        model = ClusterModel(load_centers(self.sparkSession, f"{path}/centers"))
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
