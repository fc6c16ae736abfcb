"""End-to-end canopy k-means: deduplicate, build canopies, sample initial centers and iterate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understory.operators.assignment import (
    FirstSharedCanopyRule,
    NearestCenterRule,
    NearestSharedCanopyRule,
)
from understory.operators.canopies import with_canopies, with_leader_vectors
from understory.operators.centers import Model, load_if_small, required
from understory.operators.features import aggregate_by_vector, deduplicate_points
from understory.operators.kmeans import AnyKMeansRun, fit, create_run
from understory.operators.leaders import select_leaders
from understory.operators.sampling import sample_initial_centers
from understory.operators.sharded_canopies import ShardedCanopies, ShardPasses
from understory.operators.sizing import repartition_for_cache
from understory.settings import Radii, TrainingSettings
from understory.workspace import checkpoint


def prepare_training_points(
    frame: DataFrame, seed: int, width: int, shard: str | None = None
) -> DataFrame:
    """Deduplicate unkeyed vectors into weighted points with a seeded ``id`` order.

    The id is a hash of the seed and vector, so results do not depend on row order or partitioning.
    A vector that appears under several values of the ``shard`` column is assigned the minimum.
    """
    shard_aggs = [F.min(shard).alias("shard")] if shard else []
    deduplicated = checkpoint(aggregate_by_vector(frame, width, *shard_aggs))
    return deduplicated.withColumn(
        "id", F.xxhash64(F.lit(seed).cast("long"), "features")
    )


def train_runs(
    points: DataFrame,
    jobs: Sequence[tuple[TrainingSettings, Model]],
    width: int,
    assignment: str = FirstSharedCanopyRule.name,
) -> list[AnyKMeansRun]:
    """Train one run per (settings, initial centers) pair, sharing every pass over the points.

    ``points`` must be deduplicated, checkpointed, and have ``id`` and ``weight``. A point's shard
    is its ``shard`` column if present, and otherwise its ``id`` modulo ``num_shards``. Canopies are
    built before iterating, once per combination of radii and shards, and all radii over the same
    shards share their shuffles.
    """
    if assignment not in (FirstSharedCanopyRule.name, NearestSharedCanopyRule.name):
        raise ValueError(
            f"assignment must be {FirstSharedCanopyRule.name!r} or {NearestSharedCanopyRule.name!r}"
        )
    points = _repartition_and_checkpoint(points, width)
    canopy_configs = [
        settings.radii and (settings.radii, settings.num_shards) for settings, _ in jobs
    ]
    distinct_configs = dict.fromkeys(filter(None, canopy_configs))
    column_by_config = {
        config: f"canopies_{i}" for i, config in enumerate(distinct_configs, 1)
    }
    config_groups: dict[int | str, tuple[int, dict[str, Radii]]] = {}
    for (radii, num_shards), column in column_by_config.items():
        is_sharded = assignment == FirstSharedCanopyRule.name and _has_shards(
            points, num_shards
        )
        config_groups.setdefault(
            num_shards if is_sharded else column, (num_shards, {})
        )[1][column] = radii

    rules: dict[str | None, NearestCenterRule] = {None: NearestCenterRule()}
    for num_shards, radii_by_column in config_groups.values():
        if len(rules) > 1:
            # Checkpoint so that previously added canopy columns are not recomputed.
            points = checkpoint(points)
        if assignment == FirstSharedCanopyRule.name and _has_shards(points, num_shards):
            points, sharded_rules = _with_sharded_canopies(
                points, radii_by_column, num_shards, width
            )
            rules |= sharded_rules
        else:
            ((column, radii),) = radii_by_column.items()
            points, rules[column] = _with_unsharded_canopies(
                points, radii, width, column, assignment
            )

    runs = []
    for (settings, initial_centers), config in zip(jobs, canopy_configs):
        stopping_criteria = {
            "max_iterations": settings.max_iterations,
            "epsilon": settings.epsilon,
        }
        rule = rules[column_by_config.get(config)]
        runs.append(
            create_run(
                required(initial_centers),
                width,
                **stopping_criteria,
                rule=rule,
                weight="weight",
            )
        )
    fit(points, runs)
    return runs


def train_vectors(
    frame: DataFrame,
    wanted: Sequence[TrainingSettings],
    width: int,
    assignment: str = FirstSharedCanopyRule.name,
    shard: str | None = None,
) -> list[AnyKMeansRun]:
    """Train on any DataFrame with a ``features`` column, once per entry in ``wanted``.

    The seed determines the canopy order, the initial centers and, unless a ``shard`` column is
    given, the shards. Runs with the same seed share their passes over the data.
    """
    runs = {}
    for seed in {settings.seed for settings in wanted}:
        seed_settings = [settings for settings in wanted if settings.seed == seed]
        points = prepare_training_points(frame, seed, width, shard)
        sample = sample_initial_centers(
            points, max(s.k for s in seed_settings), [seed], width, "weight"
        )[seed]
        jobs = [
            (settings, sample.first(settings.k).centers) for settings in seed_settings
        ]
        runs.update(zip(seed_settings, train_runs(points, jobs, width, assignment)))
    return [runs[settings] for settings in wanted]


def train_keyed(
    points: DataFrame,
    initial_centers: Model,
    wanted: Sequence[TrainingSettings],
    width: int,
    shard: str | None = None,
) -> list[AnyKMeansRun]:
    """Train on ``id`` and ``features`` from the given centers; ``k`` and ``seed`` are ignored.

    The id determines the canopy order. For canopies, duplicate vectors are represented by the row
    with the lowest id, whose shard is its ``shard`` column or else its id modulo ``num_shards``.
    """
    initial_centers = required(load_if_small(initial_centers, width))
    shard_cols = [F.col(shard).alias("shard")] if shard else []
    deduplicated = checkpoint(
        deduplicate_points(points.select("id", "features", *shard_cols), width)
    )
    return train_runs(
        deduplicated, [(settings, initial_centers) for settings in wanted], width
    )


def _repartition_and_checkpoint(points: DataFrame, width: int) -> DataFrame:
    """Repartition and checkpoint if needed, since building canopies reads the points many times."""
    repartitioned = repartition_for_cache(points, width)
    return points if repartitioned is points else checkpoint(repartitioned)


def _has_shards(points: DataFrame, num_shards: int) -> bool:
    return "shard" in points.columns or num_shards > 1


def _with_sharded_canopies(
    points: DataFrame, wanted: Mapping[str, Radii], num_shards: int, width: int
) -> tuple[DataFrame, dict[str, FirstSharedCanopyRule]]:
    """Return the points with global canopy ids in each ``wanted`` column, and a rule per column."""
    sharded_points = points
    if num_shards > 1:
        if "shard" in points.columns:
            raise ValueError(
                "give either a shard column or a number of shards, not both"
            )
        sharded_points = points.withColumn("shard", F.pmod("id", num_shards))
    passes = ShardPasses(sharded_points, [radii.t2 for radii in wanted.values()], width)
    builders = {
        name: ShardedCanopies(sharded_points, radii, width, passes)
        for name, radii in wanted.items()
    }
    result = passes.with_global_canopies(builders).select(*points.columns, *builders)
    return result, {
        name: FirstSharedCanopyRule(name, builder.global_leaders)
        for name, builder in builders.items()
    }


def _with_unsharded_canopies(
    points: DataFrame, radii: Radii, width: int, column: str, assignment: str
) -> tuple[DataFrame, NearestCenterRule]:
    """Return the points with whole-table canopies in ``column``, and the assignment rule."""
    if assignment == NearestSharedCanopyRule.name:
        return with_leader_vectors(
            points, radii, width, column
        ), NearestSharedCanopyRule(radii.t1, column)
    # With a single shard the leaders are already far enough apart, so no merge step is needed.
    leaders = select_leaders(points.select("id", "features"), radii.t2, width)
    joined = with_canopies(points, leaders, radii, width)
    result = joined.withColumn(column, F.col("canopies.canopy_id")).drop("canopies")
    return result, FirstSharedCanopyRule(column, leaders)
