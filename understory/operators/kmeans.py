"""K-means training loop.

Each iteration is one pass over the data: tasks assign their rows to clusters, aggregate them
locally and emit only the partial sums. Any number of runs (restarts, folds, values of k) share each
pass. Centers are passed as data, so nothing is recompiled between iterations.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understory import limits
from understory.functions.batches import to_matrix
from understory.functions.search import row_distances
from understory.operators.assignment import NearestCenterRule
from understory.operators.centers import Centers, Model, load_if_small
from understory.operators.sizing import num_partitions
from understory.operators.table_kmeans import TableKMeansRun, ScoredTableModel
from understory.settings import DEFAULT_EPSILON, DEFAULT_ITERATIONS
from understory.workspace import cached

log = logging.getLogger(__name__)

PARTIAL_SUMS_SCHEMA = StructType().add("slot", "long").add("value", "double")


class ClusterTotals:
    """Per-cluster aggregates from one pass, unpacked from a matrix with one column per cluster.

    The matrix rows are: row count (``rows``), total weight (``n``), count of rows equal to the
    center (``equalled``), sum of distances (``cost``), sum of squared distances (``squared_cost``),
    and then the per-dimension vector ``sums``.
    """

    SCALARS = 5

    def __init__(self, values: np.ndarray) -> None:
        self.rows, self.n, self.equalled = np.rint(values[:3]).astype(np.int64)
        self.cost, self.squared_cost = values[3 : self.SCALARS]
        self.sums = values[self.SCALARS :].T

    def means(self, centers: Centers) -> Centers:
        """Return ``centers`` updated to the cluster means. Empty clusters keep their center."""
        sizes = self.n[:, None]
        means = self.sums / np.maximum(sizes, 1)
        return centers.moved_to(np.where(sizes > 0, means, centers.vectors))

    def gain(self, centers: Centers) -> float:
        """Return the relative squared cost reduction from moving ``centers`` to their means."""
        reduction = (
            self.n @ row_distances(self.means(centers).vectors, centers.vectors) ** 2
        )
        cost = self.squared_cost.sum()
        return reduction / cost if cost else 0.0


@dataclass(frozen=True)
class ScoredModel:
    """Centers and the cluster totals from assigning every point to its nearest center."""

    centers: Centers
    totals: ClusterTotals

    @property
    def cost(self) -> float:
        return float(self.totals.squared_cost.sum())

    @property
    def gain(self) -> float:
        return self.totals.gain(self.centers)

    def updated(self) -> Centers:
        return self.totals.means(self.centers)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the centers as a DataFrame with ``n`` and ``squared_cost`` columns."""
        return self.centers.to_frame(
            spark, n=self.totals.n, squared_cost=self.totals.squared_cost
        )


@dataclass(frozen=True)
class IterationStats:
    """One iteration's updated centers, with each cluster's size, cost and distance moved."""

    centers: Centers
    n: np.ndarray
    cost: np.ndarray
    moved: np.ndarray

    @property
    def shift(self) -> float:
        """Total distance moved by all centers."""
        return float(self.moved.sum())

    def to_table(self, iteration: int) -> pa.Table:
        return self.centers.to_table(
            iteration=np.int32(iteration),
            n=self.n,
            cost=self.cost,
            moved=self.moved,
            shift=self.shift,
        )


@dataclass(eq=False)
class KMeansRun:
    """Configuration and state of one k-means run.

    The run stops after ``max_iterations``, when the total center shift is below ``epsilon``, or
    when an update's relative cost reduction is below ``min_gain``. ``weight`` names a column with
    the number of points each row represents, and ``only`` names a boolean column to filter on.
    """

    start: Centers
    max_iterations: int = DEFAULT_ITERATIONS
    epsilon: float = DEFAULT_EPSILON
    min_gain: float = 0.0
    rule: NearestCenterRule = field(default_factory=NearestCenterRule)
    weight: str | None = None
    only: str | None = None
    steps: list[IterationStats] = field(default_factory=list)
    last_totals: ClusterTotals | None = field(default=None, init=False)
    last_gain: float = field(default=np.inf, init=False)

    @property
    def centers(self) -> Centers:
        return self.steps[-1].centers if self.steps else self.start

    @property
    def finished(self) -> bool:
        converged = bool(self.steps) and self.steps[-1].shift < self.epsilon
        return (
            converged
            or self.last_gain < self.min_gain
            or len(self.steps) >= self.max_iterations
        )

    def record(self, totals: ClusterTotals) -> None:
        """Record an iteration from the cluster totals computed for the current centers."""
        previous = self.centers
        updated = totals.means(self.centers)
        moved = row_distances(previous.vectors, updated.vectors)
        self.steps.append(IterationStats(updated, totals.n, totals.cost, moved))
        self.last_totals, self.last_gain = totals, totals.gain(previous)

    def resume(self, history_df: DataFrame) -> None:
        """Restore iterations 1 and later from a saved :meth:`history`."""
        saved, self.steps = history_df.toArrow().sort_by("cluster_id"), []
        for iteration in range(1, (pc.max(saved["iteration"]).as_py() or 0) + 1):
            rows = saved.filter(pc.equal(saved["iteration"], iteration))
            centers = self.start.moved_to(to_matrix(rows["center"], self.start.width))
            metrics = (rows[name].to_numpy() for name in ("n", "cost", "moved"))
            self.steps.append(IterationStats(centers, *metrics))

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per iteration and cluster.

        Iteration 0 holds the initial centers, with null metrics.
        """
        nulls = pa.nulls(len(self.start), pa.float64())
        initial_table = self.start.to_table(
            iteration=np.int32(0),
            n=nulls.cast(pa.int64()),
            cost=nulls,
            moved=nulls,
            shift=nulls,
        )
        step_tables = (
            step.to_table(iteration) for iteration, step in enumerate(self.steps, 1)
        )
        return spark.createDataFrame(pa.concat_tables([initial_table, *step_tables]))

    def outcome(self, spark: SparkSession) -> DataFrame:
        """Return ``cluster_id``, ``center``, ``n`` and ``n_rows`` for the latest iteration."""
        return self.centers.to_frame(
            spark, n=self.last_totals.n, n_rows=self.last_totals.rows
        )


AnyKMeansRun = KMeansRun | TableKMeansRun
AnyScoredModel = ScoredModel | ScoredTableModel


def create_run(start: Model, width: int, **run_options: object) -> AnyKMeansRun:
    """Create a :class:`KMeansRun` if the model can be broadcast, else a :class:`TableKMeansRun`."""
    start = load_if_small(start, width)
    if isinstance(start, Centers):
        return KMeansRun(start, **run_options)
    return TableKMeansRun(start, width, **run_options)


def fit(points: DataFrame, runs: Sequence[AnyKMeansRun]) -> None:
    """Train all ``runs`` to completion, caching the points during training."""
    columns = _required_columns(runs, lambda run: run.rule.columns)
    with cached(points.select(*columns)) as cached_df:
        iterate(cached_df, runs)


def iterate(points: DataFrame, runs: Sequence[AnyKMeansRun]) -> None:
    """Train all ``runs`` to completion on points that the caller has already cached."""
    while active_runs := [run for run in runs if not run.finished]:
        advance(points, active_runs)


def advance(points: DataFrame, runs: Sequence[AnyKMeansRun]) -> None:
    """Advance each run by one iteration."""
    for run in runs:
        if isinstance(run, TableKMeansRun):
            run.advance(points)
    runs = [run for run in runs if isinstance(run, KMeansRun)]
    for rule in {run.rule for run in runs if not run.steps}:
        rule.prepare(
            points, np.vstack([run.start.vectors for run in runs if run.rule is rule])
        )
    # A mean rarely equals a data point, so each pass assumes that updated centers are in no canopy.
    # If a point does match a center, the rule looks up that center and the pass is retried.
    while runs:
        run_totals = dict(zip(runs, compute_cluster_totals(points, runs)))
        matched_centers = {
            run: run.centers.vectors[run_totals[run].equalled > 0] for run in runs
        }
        retry_runs = [run for run in runs if not run.rule.knows(matched_centers[run])]
        for run, totals in run_totals.items():
            if run in retry_runs:
                run.rule.prepare(points, matched_centers[run])
            else:
                run.record(totals)
                step = run.steps[-1]
                log.info(
                    "k=%d, iteration %d: shift %g",
                    len(run.start),
                    len(run.steps),
                    step.shift,
                )
        runs = retry_runs


def compute_cluster_totals(
    points: DataFrame, runs: Sequence[KMeansRun]
) -> list[ClusterTotals]:
    """Assign the points to each run's current centers and aggregate by cluster, in one pass."""
    if not runs:
        return []
    width = runs[0].start.width
    aggregators = [make_batch_aggregator(run) for run in runs if len(run.start)]
    end_offsets = np.cumsum(
        [(ClusterTotals.SCALARS + width) * len(run.start) for run in runs]
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(end_offsets[-1])
        for batch in batches:
            vectors = to_matrix(batch["features"], width)
            sums += np.concatenate(
                [aggregate(batch, vectors).ravel() for aggregate in aggregators]
            )
        slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": slots, "value": sums[slots]})

    values = np.zeros(end_offsets[-1])
    if aggregators:
        columns = _required_columns(
            runs, lambda run: run.rule.columns_for(run.centers.vectors)
        )
        sums_df = points.selectExpr(*columns).mapInArrow(
            aggregate_partition, PARTIAL_SUMS_SCHEMA
        )
        # Skip the shuffle when there are few enough partial sums to merge on the driver.
        if num_partitions(points) * end_offsets[-1] > limits.MERGED_ROWS // 10:
            sums_df = sums_df.groupBy("slot").sum("value")
        np.add.at(values, *(column.to_numpy() for column in sums_df.toArrow().columns))
    parts = zip(runs, np.split(values, end_offsets[:-1]))
    return [
        ClusterTotals(part.reshape(ClusterTotals.SCALARS + width, len(run.start)))
        for run, part in parts
    ]


def score(
    points: DataFrame, models: Sequence[Centers], weight: str | None = None
) -> list[ScoredModel]:
    """Score any number of models in one pass. See :class:`KMeansRun` for ``weight``."""
    runs = [KMeansRun(centers, weight=weight) for centers in models]
    return list(map(ScoredModel, models, compute_cluster_totals(points, runs)))


def score_model(points: DataFrame, model: Model, width: int) -> AnyScoredModel:
    """Score a single model of any size."""
    model = load_if_small(model, width)
    if isinstance(model, Centers):
        return score(points, [model])[0]
    return ScoredTableModel.of(
        NearestCenterRule().by_table(points, model, width), model, width
    )


def score_models(
    points: DataFrame, models: Sequence[Model], width: int
) -> list[AnyScoredModel]:
    """Score models of any size, in a single pass if all of them are already in memory."""
    if all(isinstance(model, Centers) for model in models):
        return score(points, models)
    return [score_model(points, model, width) for model in models]


def make_batch_aggregator(
    run: KMeansRun,
) -> Callable[[pa.RecordBatch, np.ndarray], np.ndarray]:
    """Return a function that aggregates one batch against the run's current centers.

    Its output is a matrix in :class:`ClusterTotals` layout.
    """
    assign = run.rule.assigner(run.centers.vectors)
    k = len(run.centers)
    weight_col = run.weight
    filter_col = run.only

    def aggregate_batch(batch: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
        if filter_col:
            mask = batch[filter_col].to_numpy(zero_copy_only=False)
            batch, vectors = batch.filter(mask), vectors[mask]
        assignments, distances, _, exact_matches = assign(batch, vectors)
        metrics = np.empty((3 + vectors.shape[1], len(batch)))
        metrics[0], metrics[1], metrics[2], metrics[3:] = (
            1,
            distances,
            distances**2,
            vectors.T,
        )
        if weight_col:
            metrics *= batch[weight_col].to_numpy()
        n, *sums = (np.bincount(assignments, metric, k) for metric in metrics)
        return np.vstack(
            [
                np.bincount(assignments, None, k),
                n,
                np.bincount(exact_matches, None, k),
                *sums,
            ]
        )

    return aggregate_batch


def fit_batch(batch: pa.RecordBatch, run: KMeansRun) -> KMeansRun:
    """Train a run to completion on one in-memory batch, such as a small group within a task."""
    vectors = to_matrix(batch["features"], run.start.width)
    while not run.finished:
        run.record(ClusterTotals(make_batch_aggregator(run)(batch, vectors)))
    return run


def _required_columns(
    runs: Sequence[AnyKMeansRun],
    get_rule_columns: Callable[[AnyKMeansRun], Sequence[str]],
) -> list[str]:
    columns = {
        name for run in runs for name in (*get_rule_columns(run), run.weight, run.only)
    }
    return ["features", *sorted(columns - {None})]
