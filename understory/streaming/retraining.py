"""Detect drift in a stream and retrain the model."""

from __future__ import annotations

from dataclasses import asdict
from datetime import timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.batches import to_matrix
from understory.functions.search import VectorIndex
from understory.functions.vectors import is_vector
from understory.operators.assignment import NearestSharedCanopyRule
from understory.operators.centers import Centers
from understory.operators.kmeans import ScoredModel, score
from understory.operators.sampling import sample_initial_centers
from understory.operators.training import prepare_training_points, train_runs
from understory.settings import QUICK_ITERATIONS, Radii, TrainingSettings
from understory.sources.incremental import IncrementalTable
from understory.streaming.job import MicroBatch, DeduplicatedReadingStore, StreamJob

NUM_RESTARTS = 3
LOG_SCHEMA = (
    "batch_id long, model_version long, retrained boolean, cost_before double, cost_after double, "
    "baseline double, cluster_id long, center array<double>, n long"
)


class ActiveModel(NamedTuple):
    """A versioned model and the baseline mean squared distance used to detect drift."""

    version: int
    centers: Centers
    baseline: float | None


class DriftRetrainingJob(StreamJob):
    """Scores each batch and retrains when its mean cost exceeds ``tolerance`` times the baseline.

    Retraining uses the readings within ``lookback``, with both a warm start from the current
    centers and random restarts. The best candidate is mapped to the existing cluster IDs and
    promoted if it has a lower cost on the batch. The log stores the active model after every
    batch, so a single commit both records the metrics and swaps the model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: Centers,
        radii: Radii,
        tolerance: float = 1.25,
        lookback: timedelta = timedelta(days=14),
    ) -> None:
        super().__init__(spark, folder)
        self.first = ActiveModel(0, start.required(), None)
        self.radii = radii
        self.tolerance = tolerance
        self.memory_micros = lookback // timedelta(microseconds=1)
        self.readings = DeduplicatedReadingStore(
            spark, f"{folder}/readings", "features array<double>"
        )
        self.log = IncrementalTable(spark, f"{folder}/models", LOG_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version, centers, baseline = self.model_in_use(before=batch_id)
        valid_df = batch.where(is_vector("features", centers.width))
        new_df = self.readings.admit(valid_df, MicroBatch(batch, batch_id))
        (current,) = score(new_df, [centers])
        num_readings = current.totals.n.sum()
        if not num_readings:
            return
        selected = current
        if baseline is None:
            baseline = _compute_mean_cost(current)
        elif _compute_mean_cost(
            current
        ) > self.tolerance * baseline and num_readings >= len(centers):
            (candidate,) = score(new_df, [self._retrain(new_df, centers, batch_id)])
            selected = min(current, candidate, key=_compute_mean_cost)
            # Reset the baseline even if retraining did not help, so it only reruns on further drift.
            baseline = _compute_mean_cost(selected)
        retrained = selected is not current
        log_entry_df = selected.centers.to_frame(
            self.spark,
            batch_id=batch_id,
            model_version=version + retrained,
            retrained=retrained,
            cost_before=_compute_mean_cost(current),
            cost_after=_compute_mean_cost(selected),
            baseline=baseline,
            n=selected.totals.n,
        )
        self.log.commit(batch_id, log_entry_df.coalesce(1))

    def result(self) -> DataFrame:
        return self.log.read()

    def model_in_use(self, before: int | None = None) -> ActiveModel:
        """Return the current model, or the one that was active before batch ID ``before``."""
        initial_centers = self.first.centers
        sorted_log_df = self.log.read(before).orderBy(F.desc("batch_id"), "cluster_id")
        rows = sorted_log_df.limit(len(initial_centers)).toArrow()
        if not rows.num_rows:
            return self.first
        centers = initial_centers.moved_to(
            to_matrix(rows["center"], initial_centers.width)
        )
        return ActiveModel(
            rows["model_version"][0].as_py(), centers, rows["baseline"][0].as_py()
        )

    def _retrain(self, new_df: DataFrame, current: Centers, batch_id: int) -> Centers:
        (max_received_micros,) = new_df.agg(F.max("received_micros")).first()
        is_recent = F.col("received_micros") >= max_received_micros - self.memory_micros
        recent_df = self.readings.read().where(
            is_recent | (F.col("batch_id") == batch_id)
        )
        points = prepare_training_points(recent_df, batch_id, current.width)
        samples = sample_initial_centers(
            points, len(current), range(NUM_RESTARTS), current.width, "weight"
        )
        initial_centers = [current, *(sample.centers for sample in samples.values())]
        settings = TrainingSettings(
            len(current), QUICK_ITERATIONS, **asdict(self.radii)
        )
        run_configs = [(settings, centers) for centers in initial_centers]
        runs = train_runs(
            points, run_configs, current.width, NearestSharedCanopyRule.name
        )
        best = min(
            score(recent_df, [run.centers for run in runs]), key=_compute_mean_cost
        )
        return match_cluster_ids(current, best.centers.vectors)


def match_cluster_ids(old_centers: Centers, new_vectors: np.ndarray) -> Centers:
    """Greedily match new centers one-to-one to existing cluster IDs, closest pairs first."""
    aligned_vectors = np.empty_like(old_centers.vectors)
    unmatched_old = np.arange(len(old_centers))
    unmatched_new = np.arange(len(old_centers))
    while len(unmatched_new):
        pairs = VectorIndex(old_centers.vectors[unmatched_old]).nearest(
            new_vectors[unmatched_new]
        )
        new_idx = pairs.distances.argmin()
        old_idx = pairs.targets[new_idx]
        aligned_vectors[unmatched_old[old_idx]] = new_vectors[unmatched_new[new_idx]]
        unmatched_old = np.delete(unmatched_old, old_idx)
        unmatched_new = np.delete(unmatched_new, new_idx)
    return old_centers.moved_to(aligned_vectors)


def _compute_mean_cost(scored: ScoredModel) -> float:
    return scored.cost / int(scored.totals.n.sum())
