"""A quality classifier: a factorization machine over words, text structure and metadata.

Training partitions the labelled rows into shards of bounded size. In each epoch, every shard trains
from the current parameters in its own task, and the results are averaged. Scoring is a single pass
with no shuffle. Only the parameters, whose size is fixed by the settings, are collected and
broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from understory.llm.arrays import counts_to_offsets
from understory.llm.documents import text_or_empty
from understory.llm.factorization import (
    run_adagrad,
    initial_parameters,
    predict_probabilities,
)
from understory.llm.frames import checkpoint_and_cleanup
from understory.llm.text_features import (
    NUM_STATISTIC_FEATURES,
    SparseRows,
    iter_feature_blocks,
)
from understory.operators.sizing import broadcast_if_small

SHARD_VALUES = 2_000_000
EXAMPLE_SCHEMA = "draw long, label double, features array<int>, values array<float>"


@dataclass(frozen=True)
class QualitySettings:
    """Feature and training settings for the classifier.

    ``metadata`` lists SQL expressions over a document's columns, each a categorical feature.
    Training uses at most ``max_labels`` labelled ids, sampled by a seeded hash.
    """

    metadata: Sequence[str] = ()
    max_labels: int = 20_000
    buckets: int = 1 << 15
    rank: int = 8
    epochs: int = 3
    steps_per_epoch: int = 120
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.max_labels,
                self.buckets,
                self.rank,
                self.epochs,
                self.steps_per_epoch,
            )
            < 1
        ):
            raise ValueError(f"every size must be at least 1, got {self}")

    def inputs(self) -> tuple[Column, Column]:
        """Return the text and hashed metadata columns. Null metadata is its own category."""
        hashes = [
            F.xxhash64(F.lit(expr), F.expr(expr).cast("string"))
            for expr in self.metadata
        ]
        return text_or_empty().alias("text"), F.array(*hashes).cast(
            "array<long>"
        ).alias("metadata")


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier."""

    settings: QualitySettings
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full text is of good quality.

        Null text is scored as empty, and rows with the same text and metadata get the same score.
        """
        return docs.withColumn("score", self._score(docs))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.where(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        parameters_bc = docs.sparkSession.sparkContext.broadcast(self.parameters)
        buckets = self.settings.buckets

        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            blocks = iter_feature_blocks(texts, metadata, buckets)
            scores = [
                predict_probabilities(parameters_bc.value, rows) for rows in blocks
            ]
            return pa.array(np.concatenate([[], *scores]))

        return F.arrow_udf(score, "double")(*self.settings.inputs())


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a classifier on ``docs`` using ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Labels with null or other values, or with null or unmatched ids, are ignored. Multiple labels
    for an id are averaged, and every document row with that id is a training example. With no
    training data, the model scores every row 0.5.
    """
    spark = docs.sparkSession
    num_features = NUM_STATISTIC_FEATURES + settings.buckets
    parameters = initial_parameters(num_features, settings.rank, settings.seed)
    examples = checkpoint_and_cleanup(_build_training_examples(docs, labels, settings))
    num_values = examples.agg(F.sum(F.size("features"))).first()[0]
    if not num_values:
        return QualityModel(settings, np.zeros_like(parameters))

    num_shards = math.ceil(num_values / SHARD_VALUES)
    shards = examples.repartitionById(
        num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
    )
    shards = checkpoint_and_cleanup(shards.sortWithinPartitions("draw"))
    for seed in range(settings.seed, settings.seed + settings.epochs):
        parameters_bc = spark.sparkContext.broadcast(parameters)
        parameters = _train_and_average(
            shards, parameters_bc, settings.steps_per_epoch, seed
        )
        parameters_bc.destroy()
    return QualityModel(settings, parameters)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.select(["draw", "label"])
            for rows in iter_feature_blocks(
                batch["text"], batch["metadata"], settings.buckets
            ):
                offsets = pa.array(rows.offsets, pa.int32())
                block = remaining[: len(offsets) - 1]
                remaining = remaining[len(offsets) - 1 :]
                for name, flat_values in {
                    "features": rows.features,
                    "values": rows.values,
                }.items():
                    block = block.append_column(
                        name, pa.ListArray.from_arrays(offsets, flat_values)
                    )
                yield block

    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64(F.lit(settings.seed), "doc_id")
    ).limit(settings.max_labels)
    texts = docs.select("doc_id", *settings.inputs())
    labelled = texts.join(
        broadcast_if_small(sampled_labels, settings.max_labels), "doc_id"
    )
    hashed = labelled.withColumn("draw", F.xxhash64("doc_id", "text", "metadata"))
    return hashed.mapInArrow(featurize, EXAMPLE_SCHEMA)


def _train_and_average(
    shards: DataFrame, start: Broadcast, steps: int, seed: int
) -> np.ndarray:
    """Train each partition from the ``start`` parameters and average, weighted by shard size."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            shard = pa.concat_batches(shard_batches)
            flat_arrays = (
                np.asarray(shard[name].flatten()) for name in ("features", "values")
            )
            rows = SparseRows(
                *flat_arrays,
                counts_to_offsets(np.asarray(shard["features"].value_lengths())),
            )
            parameters = run_adagrad(
                start.value, rows, np.asarray(shard["label"]), steps, seed
            ).ravel()
            indices = np.arange(len(parameters))
            shard_sizes = np.full(len(parameters), len(shard))
            yield pa.record_batch(
                {"cell": indices, "value": parameters, "size": shard_sizes}
            )

    shard_parameters = shards.mapInArrow(train, "cell long, value float, size long")
    weighted_mean = F.expr("float(sum(double(value) * size) / sum(size)) AS value")
    averaged = (
        shard_parameters.groupBy("cell").agg(weighted_mean).toArrow().sort_by("cell")
    )
    return np.asarray(averaged["value"]).reshape(start.value.shape)
