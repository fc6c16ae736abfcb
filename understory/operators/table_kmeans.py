"""K-means with the model stored as a table, so the number of centers can scale with the data.

Each iteration runs a spatial join, sums per cluster and joins the sums to the centers. The model is
checkpointed to shared storage, and only scalar totals are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.functions.vectors import array_of
from understory.operators.assignment import NearestCenterRule
from understory.operators.centroids import update_centers
from understory.settings import DEFAULT_EPSILON, DEFAULT_ITERATIONS
from understory.workspace import checkpoint

log = logging.getLogger(__name__)

# Takes the points, centers and vector width, and adds ``cluster_id`` and ``distance``.
TableAssigner = Callable[[DataFrame, DataFrame, int], DataFrame]


@dataclass(frozen=True)
class ScoredTableModel:
    """A table of centers with the metrics from one pass over the points.

    ``clusters`` is checkpointed and holds each cluster's updated ``center``, the distance it
    ``moved``, its row count ``n_rows``, total weight ``n``, ``cost`` and ``squared_cost``.
    The model-level metrics are ``cost`` (total squared cost), ``gain`` (the fraction of that cost
    saved by updating the centers) and ``shift`` (total distance moved).
    """

    centers: DataFrame
    clusters: DataFrame
    cost: float
    gain: float
    shift: float

    @classmethod
    def of(
        cls,
        assigned: DataFrame,
        centers: DataFrame,
        width: int,
        weight: str | None = None,
    ) -> ScoredTableModel:
        """Score ``centers`` by aggregating points that have a ``cluster_id`` and ``distance``."""
        weight = weight or "1L"
        sums = assigned.groupBy("cluster_id").agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"sum({weight}) AS n"),
            F.expr(f"sum({weight} * distance) AS cost"),
            F.expr(f"sum({weight} * distance * distance) AS squared_cost"),
            array_of(f"sum({weight} * features[{dim}])" for dim in range(width)).alias(
                "total"
            ),
        )
        updated = update_centers(centers.select("cluster_id", "center"), sums, width)
        clusters = checkpoint(
            updated.drop("total").fillna(0, ["n_rows", "cost", "squared_cost"])
        )
        totals = clusters.selectExpr(
            "sum(squared_cost)", "sum(n * moved * moved)", "sum(moved)"
        )
        cost, cost_reduction, shift = (total or 0.0 for total in totals.first())
        return cls(
            centers, clusters, cost, cost_reduction / cost if cost else 0.0, shift
        )

    def updated(self) -> DataFrame:
        return self.clusters.select("cluster_id", "center")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the centers as scored (before the update), with ``n`` and ``squared_cost``."""
        metrics = self.clusters.select("cluster_id", "n", "squared_cost")
        return self.centers.select("cluster_id", "center").join(metrics, "cluster_id")


@dataclass(eq=False)
class TableKMeansRun:
    """The state of one k-means run, analogous to :class:`understory.operators.kmeans.KMeansRun`."""

    start: DataFrame
    width: int
    max_iterations: int = DEFAULT_ITERATIONS
    epsilon: float = DEFAULT_EPSILON
    min_gain: float = 0.0
    rule: NearestCenterRule = field(default_factory=NearestCenterRule)
    weight: str | None = None
    only: str | None = None
    steps: list[DataFrame] = field(default_factory=list)
    last_scored: ScoredTableModel | None = field(default=None, init=False)
    last_shift: float = field(default=inf, init=False)

    @property
    def centers(self) -> DataFrame:
        return (self.steps[-1] if self.steps else self.start).select(
            "cluster_id", "center"
        )

    @property
    def finished(self) -> bool:
        below_min_gain = (
            self.last_scored is not None and self.last_scored.gain < self.min_gain
        )
        return (
            below_min_gain
            or self.last_shift < self.epsilon
            or len(self.steps) >= self.max_iterations
        )

    def iterate(self, points: DataFrame, assign: TableAssigner | None = None) -> None:
        """Iterate until finished, assigning points with ``assign`` if given, else with ``rule``."""
        while not self.finished:
            self.advance(points, assign)

    def advance(self, points: DataFrame, assign: TableAssigner | None = None) -> None:
        """Run one iteration."""
        filtered = points.where(self.only) if self.only else points
        assigned = (assign or self.rule.by_table)(filtered, self.centers, self.width)
        scored = ScoredTableModel.of(assigned, self.centers, self.width, self.weight)
        step = scored.clusters.select("cluster_id", "center", "n", "cost", "moved")
        self.steps.append(step.withColumn("shift", F.lit(scored.shift)))
        self.last_scored, self.last_shift = scored, scored.shift
        log.info("iteration %d: shift %g", len(self.steps), scored.shift)

    def resume(self, history: DataFrame) -> None:
        """Restore the completed iterations (1 onward) from an earlier :meth:`history`."""
        last_iteration, shift = history.agg(
            F.max("iteration"), F.max_by("shift", "iteration")
        ).first()
        if last_iteration:
            iterations = range(1, last_iteration + 1)
            self.steps = [
                history.where(F.col("iteration") == n).drop("iteration")
                for n in iterations
            ]
            self.last_shift = shift

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per iteration and cluster.

        Iteration 0 holds the initial centers and has no metrics.
        """
        models = [self.start.select("cluster_id", "center"), *self.steps]
        iteration_dfs = (
            model.withColumn("iteration", F.lit(n)) for n, model in enumerate(models)
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), iteration_dfs
        )

    def outcome(self, spark: SparkSession) -> DataFrame:
        """Return ``cluster_id``, ``center``, ``n`` and ``n_rows`` from the latest iteration."""
        return self.last_scored.clusters.select("cluster_id", "center", "n", "n_rows")
