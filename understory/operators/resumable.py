"""Training that persists its progress, so an interrupted application can resume."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.batches import small_frame
from understory.operators.assignment import FirstSharedCanopyRule
from understory.operators.canopies import with_canopy_ids
from understory.operators.centers import Centers, Model, get_model_width, required
from understory.operators.kmeans import AnyKMeansRun, advance, create_run
from understory.operators.sizing import repartition_for_cache
from understory.settings import DEFAULT_EPSILON, DEFAULT_ITERATIONS, Radii
from understory.sources.folders import find_published_dir, read_table, write_table
from understory.sources.incremental import IncrementalTable
from understory.workspace import cached

HISTORY_SCHEMA = (
    "cluster_id long, center array<double>, iteration int, n long, cost double, moved double, "
    "shift double"
)


class ResumableTraining:
    """Canopy k-means that persists its settings, canopies and iterations under ``folder``.

    Each output is written once and is visible only after it is committed, so an interruption loses
    at most the step in progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: Model,
        radii: Radii,
        max_iterations: int = DEFAULT_ITERATIONS,
        epsilon: float = DEFAULT_EPSILON,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.radii = radii
        self.history = IncrementalTable(spark, f"{folder}/iterations", HISTORY_SCHEMA)
        self.width = get_model_width(start)
        stop_criteria = {"max_iterations": max_iterations, "epsilon": epsilon}
        self.run = create_run(
            required(start), self.width, **stop_criteria, rule=FirstSharedCanopyRule()
        )
        self._claim_folder(
            asdict(radii) | stop_criteria | {"start": _hash_model(self.run.start)}
        )
        self.run.resume(self.history.read())

    def train(self, points: DataFrame, stop_after: int | None = None) -> AnyKMeansRun:
        """Run the remaining iterations, stopping after iteration ``stop_after`` if given.

        ``points`` is read only if the canopies have not been saved yet.
        """
        run, path = self.run, f"{self.folder}/canopies"
        if not find_published_dir(self.spark, path):
            write_table(with_canopy_ids(points, self.radii, self.width), path)
        with cached(
            repartition_for_cache(read_table(self.spark, path), self.width)
        ) as cached_points:
            while not run.finished and (
                stop_after is None or len(run.steps) < stop_after
            ):
                advance(cached_points, [run])
                latest = run.history(self.spark).where(
                    F.col("iteration") == len(run.steps)
                )
                self.history.commit(len(run.steps), latest.hint("rebalance"))
        return run

    def _claim_folder(self, settings: dict[str, object]) -> None:
        path = f"{self.folder}/settings"
        if not find_published_dir(self.spark, path):
            write_table(
                small_frame(self.spark, [(json.dumps(settings),)], "json string"), path
            )
            return
        saved = json.loads(read_table(self.spark, path, "json string").first().json)
        if saved != settings:
            raise ValueError(f"{self.folder} holds a run with other settings: {saved}")


def _hash_model(model: Model) -> str:
    """Return a hash of the model's content that is independent of row order."""
    if isinstance(model, Centers):
        return hashlib.sha256(model.ids.tobytes() + model.vectors.tobytes()).hexdigest()
    return model.agg(F.hex(F.bit_xor(F.xxhash64("cluster_id", "center")))).first()[0]
