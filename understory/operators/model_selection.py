"""Model selection: radii, initial centers and assignment rules."""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.functions.batches import small_frame
from understory.functions.vectors import fingerprint, aggregate_per_dimension
from understory.operators.assignment import (
    FirstSharedCanopyRule,
    NearestCenterRule,
    NearestSharedCanopyRule,
)
from understory.operators.canopies import (
    build_canopies,
    summarize_canopies,
    with_canopies,
    with_canopy_ids,
)
from understory.operators.centers import (
    Centers,
    Model,
    load_if_small,
    get_model_width,
    required,
)
from understory.operators.kmeans import (
    AnyScoredModel,
    KMeansRun,
    ScoredModel,
    fit,
    iterate,
    compute_cluster_totals,
    create_run,
    score,
    score_model,
    score_models,
)
from understory.operators.leaders import iter_leader_rounds, select_leaders
from understory.operators.sampling import sample_initial_centers, sample_rows
from understory.operators.sizing import repartition_for_cache
from understory.settings import DEFAULT_SEED, Radii
from understory.workspace import cached

# Convergence thresholds (relative cost reduction per update) for the sample and the full table.
SAMPLE_GAIN, TABLE_GAIN = 0.002, 0.015

INITIAL_RADIUS_FACTOR = 1.5


class TargetMissedWarning(UserWarning):
    """A search ran out of attempts before reaching its target and returned its best result."""


class RestartResult(NamedTuple):
    """The IDs of a run's initial points and its scored final model."""

    start_ids: list
    result: ScoredModel


class RadiusProbe(NamedTuple):
    """A candidate tight radius, its leaders and the leader count."""

    radius: float
    leaders: DataFrame
    count: int


def compute_canopy_seeds(
    points: DataFrame, radii: Radii, min_percent: int, width: int
) -> Centers:
    """Return centroids of canopies with at least ``min_percent`` of the points, keyed by leader."""
    canopies = summarize_canopies(build_canopies(points, radii, width), width)
    large_canopies = canopies.where(100 * F.col("n") >= min_percent * points.count())
    return Centers.load(
        large_canopies.selectExpr("canopy_id AS cluster_id", "centroid AS center"),
        width,
    )


def train_restarts(
    points: DataFrame, k: int, seeds: Sequence[int], radii: Radii, width: int
) -> dict[int, RestartResult]:
    """Train one randomly initialized run per seed, sharing canopies and passes over the data."""
    starts = sample_initial_centers(points, k, seeds, width)
    rule = FirstSharedCanopyRule()
    runs = [KMeansRun(start.centers, rule=rule) for start in starts.values()]
    with cached(with_canopy_ids(points, radii, width)) as cached_df:
        iterate(cached_df, runs)
        results = score(cached_df, [run.centers for run in runs])
    return {
        seed: RestartResult(starts[seed].ids, result)
        for seed, result in zip(starts, results)
    }


def compare_rules(
    points: DataFrame, start: Model, radii: Radii, width: int
) -> DataFrame:
    """Train from ``start`` with each assignment rule; return metrics per rule and iteration."""
    start = required(load_if_small(start, width))
    rules = [
        FirstSharedCanopyRule(),
        NearestSharedCanopyRule(radii.t1),
        NearestCenterRule(),
    ]
    leaders = select_leaders(points, radii.t2, width).withColumn(
        "leader", F.col("center")
    )
    training_df = with_canopies(
        repartition_for_cache(points, width), leaders, radii, width
    ).selectExpr(
        "features", "canopies.canopy_id AS canopy_ids", "canopies.leader AS leaders"
    )
    runs = [create_run(start, width, rule=rule) for rule in rules]
    fit(training_df, runs)
    spark = points.sparkSession
    histories = (
        run.history(spark).withColumn("rule", F.lit(run.rule.name)) for run in runs
    )
    iterations_df = reduce(DataFrame.unionByName, histories).where("iteration > 0")
    return iterations_df.groupBy("rule", "iteration").agg(
        F.sum("cost").alias("cost"),
        F.max("shift").alias("shift"),
        F.count_if(F.col("n") == 0).cast("int").alias("n_empty"),
    )


def cross_validate(
    points: DataFrame,
    models: Mapping[str, Model],
    num_folds: int,
    max_iterations: int,
    width: int,
) -> DataFrame:
    """Cross-validate each model and return its mean train and test cost per fold.

    Points are assigned to folds by ``id`` modulo ``num_folds``.
    """
    fold_col = F.pmod("id", F.lit(num_folds))
    masks = {f"test_{fold}": fold_col == fold for fold in range(num_folds)}
    masks |= {f"train_{fold}": fold_col != fold for fold in range(num_folds)}
    starts = {name: load_if_small(model, width) for name, model in models.items()}
    runs = {
        (name, fold): create_run(
            start, width, max_iterations=max_iterations, only=f"train_{fold}"
        )
        for name, start in starts.items()
        for fold in range(num_folds)
        if isinstance(start, DataFrame) or len(start)
    }
    with cached(
        repartition_for_cache(points.select("id", "features"), width)
    ) as cached_df:
        masked_df = cached_df.withColumns(masks)
        iterate(masked_df, list(runs.values()))
        evaluations = [
            (run.centers, f"{split}_{fold}")
            for (_, fold), run in runs.items()
            for split in ("train", "test")
        ]
        costs = _compute_mean_costs(masked_df, evaluations, width)
    rows = [
        (*run_key, n_test, train_cost, test_cost)
        for run_key, (_, train_cost), (n_test, test_cost) in zip(
            runs, costs[::2], costs[1::2]
        )
    ]
    schema = (
        "model_name string, fold int, n_test long, train_cost double, test_cost double"
    )
    return small_frame(points.sparkSession, rows, schema)


def _compute_mean_costs(
    points: DataFrame, evaluations: Sequence[tuple[Model, str]], width: int
) -> list[tuple[int, float | None]]:
    """Return the point count and mean squared distance for each (model, filter column) pair."""
    broadcast_runs = [
        KMeansRun(model, only=filter_col)
        for model, filter_col in evaluations
        if isinstance(model, Centers)
    ]
    totals_iter = iter(compute_cluster_totals(points, broadcast_runs))
    costs = []
    for model, filter_col in evaluations:
        if isinstance(model, Centers):
            totals = next(totals_iter)
            n = int(totals.n.sum())
            cost = float(totals.squared_cost.sum())
        else:
            filtered_df = points.where(filter_col).select("id", "features")
            n = filtered_df.count()
            cost = score_model(filtered_df, model, width).cost
        costs.append((n, cost / n if n else None))
    return costs


def fit_on_sample(
    points: DataFrame,
    start: Model,
    fraction: float,
    min_rows: int,
    max_iterations: int = 100,
    seed: int = DEFAULT_SEED,
) -> AnyScoredModel:
    """Fit on a uniform sample and score on all points.

    If the sample is unrepresentative, for example because it misses rare outliers, training
    continues on the full table until the model has converged and is no worse than ``start``. Emits
    a :class:`TargetMissedWarning` with the remaining gain if it has not converged after
    ``max_iterations`` on the full table.
    """
    min_fraction = (min_rows + 6 * math.sqrt(min_rows)) / max(points.count(), 1)
    width = get_model_width(start)
    run = create_run(start, width, max_iterations=max_iterations, min_gain=SAMPLE_GAIN)
    fit(sample_rows(points, max(fraction, min_fraction), seed), [run])
    baseline, result = score_models(points, [run.start, run.centers], width)
    result = min(result, baseline, key=lambda scored: scored.cost)
    for _ in range(max_iterations):
        if result.gain <= TABLE_GAIN:
            break
        result = score_model(points, result.updated(), width)
    if result.gain > TABLE_GAIN:
        message = f"after {max_iterations} iterations, another would still save {result.gain:.1%}"
        warnings.warn(message, TargetMissedWarning, stacklevel=2)
    return result


def tune_tight_radius(
    points: DataFrame, fewest: int, most: int, width: int, max_probes: int = 40
) -> RadiusProbe:
    """Find a positive radius that yields between ``fewest`` and ``most`` leaders.

    The search starts from the data's standard deviation, increases its step size until the target
    is bracketed, and then bisects on a log scale. If none of the ``max_probes`` radii is in range,
    it returns the probe whose count is closest from below and emits a :class:`TargetMissedWarning`.
    Raises ``ValueError`` if every probe yields too many leaders.
    """
    variances, approx_distinct = points.agg(
        aggregate_per_dimension("var_pop", "features", width),
        F.hll_sketch_estimate(F.hll_sketch_agg(fingerprint("features"))),
    ).first()
    stddev = math.sqrt(sum(filter(None, variances)))
    radius = stddev / INITIAL_RADIUS_FACTOR if 0 < stddev < math.inf else 1.0
    lower_bound = None
    upper_bound = None
    step = INITIAL_RADIUS_FACTOR
    feasible_probes = []
    for _ in range(max_probes):
        probe = _probe_radius(points, radius, most, width)
        if min(fewest, approx_distinct) <= probe.count <= most:
            return probe
        if probe.count > most:
            lower_bound = radius
        else:
            upper_bound = radius
            feasible_probes.append(probe)
        if lower_bound and upper_bound:
            radius = math.sqrt(lower_bound) * math.sqrt(upper_bound)
        else:
            radius = radius * step if lower_bound else radius / step
            step = min(step * step, 1e9)
    if not feasible_probes:
        raise ValueError(f"all {max_probes} radii tried give more than {most} leaders")
    closest = max(feasible_probes, key=lambda probe: probe.count)
    message = f"after {max_probes} radii, the closest gives {closest.count} leaders, not {fewest}"
    warnings.warn(message, TargetMissedWarning, stacklevel=2)
    return closest


def _probe_radius(
    points: DataFrame, radius: float, most: int, width: int
) -> RadiusProbe:
    """Select and count the leaders for a radius, stopping early once the count exceeds ``most``."""
    count, leader_dfs = 0, []
    for leaders_df in iter_leader_rounds(points, radius, width):
        leader_dfs.append(leaders_df)
        count += leaders_df.count()
        if count > most:
            break
    return RadiusProbe(radius, reduce(DataFrame.unionByName, leader_dfs), count)
