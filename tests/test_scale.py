"""Scalability tests for query plans, skew handling, partition sizes and shared storage."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from understory import limits, plans
from understory.operators import kmeans, skew
from understory.operators.assignment import NearestSharedCanopyRule
from understory.operators.canopies import with_leader_vectors
from understory.operators.centers import Centers
from understory.operators.model_selection import compare_rules
from understory.operators.training import train_keyed
from understory.settings import Radii, TrainingSettings
from understory.workspace import (
    CHECKPOINT_DIR_CONFIG_KEY,
    resolve_output_dir,
    ensure_shared_dir,
)

MAX_JIT_METHOD_BYTES = 8000
TASK_ROWS = 100
RADII = Radii(30.0, 20.0)
INITIAL_CENTERS = Centers.numbered(np.array([[0.0], [90.0]]))


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name, mode="simple"):
        df = plans.get_jobs()[name](spark, data_dir)
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["loose_radius_join", "tight_radius_prune", "most_similar_center"]
)
def test_small_model_needs_no_shuffle_join_or_udf(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Exchange|Join|Arrow|Python", plan)
    assert "ReadSchema: struct<point_id:bigint,features:array<double>>" in plan


@pytest.mark.parametrize("name", ["compare_models", "center_shift", "cluster_profiles"])
def test_codegen_methods_stay_under_jit_limit(plan_of, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize("name", ["place_hub_radius_join", "near_duplicate_points"])
def test_distance_joins_avoid_cartesian_product(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_exemplars_are_limited_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("cluster_exemplars"))


def test_salted_join_preserves_all_hot_key_rows(spark):
    facts_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(10).selectExpr("id AS key", "id + 1 AS value")
    assert len(skew.hot_keys(facts_df, ["key"])) == 1
    joined_df = skew.salted_join(facts_df, lookup_df, ["key"], "left")
    assert joined_df.agg(F.count("*"), F.sum("value")).first() == (90_000, 30_000 + 33)


def test_hot_key_rank_and_lag_are_correct_across_partitions(spark):
    df = spark.range(400).selectExpr("greatest(id - 396, 0) AS key", "id")
    coalesce_config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_config_key, "false")
    try:
        ranked_df = skew.with_rank(df, "key", [F.desc("id")], "rank")
        rows = collect_sorted_tuples(
            skew.with_previous(ranked_df, "key", ["id"], F.col("id"), "previous")
        )
    finally:
        spark.conf.unset(coalesce_config_key)
    assert rows[0] == (0, 0, 397, None)
    assert rows[1:397] == [
        (0, row_id, 397 - row_id, row_id - 1) for row_id in range(1, 397)
    ]
    assert rows[397:] == [(key, 396 + key, 1, None) for key in (1, 2, 3)]


@pytest.fixture
def packed_points(spark, monkeypatch):
    """Distinct points in one partition per core, each with twice the per-task row limit."""
    monkeypatch.setattr(limits, "MAX_TASK_ROWS", TASK_ROWS)
    num_partitions = spark.sparkContext.defaultParallelism
    num_rows = 2 * TASK_ROWS * num_partitions
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id", f"array(100 * id / {num_rows}) AS features"
    )


@pytest.fixture
def cached_parts(monkeypatch):
    """The row count of each partition that the k-means loop reads."""
    partition_sizes = []
    original_iterate = kmeans.iterate

    def iterate_spy(points, runs):
        partition_sizes.extend(
            size for _, size in points.groupBy(F.spark_partition_id()).count().collect()
        )
        original_iterate(points, runs)

    monkeypatch.setattr(kmeans, "iterate", iterate_spy)
    return partition_sizes


def test_compare_rules_limits_partition_size(packed_points, cached_parts):
    compare_rules(
        packed_points, Centers.numbered(INITIAL_CENTERS.vectors[:1]), RADII, 1
    )
    assert max(cached_parts) <= TASK_ROWS and sum(cached_parts) == packed_points.count()


def test_fit_with_leader_vectors_limits_cached_partition_size(
    packed_points, cached_parts
):
    run = kmeans.KMeansRun(
        INITIAL_CENTERS, max_iterations=1, rule=NearestSharedCanopyRule(RADII.t1)
    )
    kmeans.fit(with_leader_vectors(packed_points, RADII, 1), [run])
    assert (
        max(cached_parts) <= TASK_ROWS and run.steps[0].n.sum() == packed_points.count()
    )


@pytest.mark.parametrize("num_shards", [1, 2])
def test_sharded_training_limits_partition_size(
    packed_points, cached_parts, num_shards
):
    settings = TrainingSettings(
        max_iterations=1, t1=RADII.t1, t2=RADII.t2, num_shards=num_shards
    )
    train_keyed(packed_points, INITIAL_CENTERS, [settings], 1)
    assert max(cached_parts) <= TASK_ROWS and sum(cached_parts) == packed_points.count()


def test_multiple_radii_share_shuffles_and_match_separate_runs(
    spark, monkeypatch, any_size
):
    shuffle_calls = []
    original_busy_groups = skew.busy_groups
    monkeypatch.setattr(
        skew,
        "busy_groups",
        lambda *args: shuffle_calls.append(args) or original_busy_groups(*args),
    )
    columns = "array(id * 37 % 400 / 4) AS features", "if(id < 200, 0, id % 7) AS batch"
    points_df = spark.range(400).selectExpr("id", *columns)
    configs = [
        TrainingSettings(max_iterations=1, t1=t1, t2=t2)
        for t1, t2 in [(40, 9), (30, 20)]
    ]

    def compute_cluster_sizes(settings):
        runs = train_keyed(points_df, INITIAL_CENTERS, settings, 1, "batch")
        return [run.steps[0].n.tolist() for run in runs]

    combined_sizes = compute_cluster_sizes(configs)
    num_shared_shuffles = len(shuffle_calls)
    assert combined_sizes == [compute_cluster_sizes([config])[0] for config in configs]
    assert len(shuffle_calls) == num_shared_shuffles * (1 + len(configs))


def test_output_dir_defaults_to_shared_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY)
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONFIG_KEY):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
