"""Tests for models above the broadcast threshold and for tables of many models or requests."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    make_blobs,
    centers_frame,
    points_frame,
    collect_sorted_tuples,
)
from understory import CanopyClusterer, ClusterModel, Radii, limits
from understory.operators import (
    diagnostics,
    model_costs,
    model_selection,
    requests,
    tiles,
)
from understory.operators.assignment import assign_first_shared, assign_nearest_shared
from understory.operators.kmeans import fit, create_run
from understory.operators.nearest import with_nearest_center, with_tied_nearest_center
from understory.operators.resumable import ResumableTraining
from understory.operators.table_kmeans import TableKMeansRun
from understory.plans.statements import get_sql_statements


@pytest.mark.parametrize("name", ["score_tsv_files", "most_similar_center"])
def test_jobs_support_models_above_broadcast_threshold(
    run_job, duck, as_if_huge, monkeypatch, name
):
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 2)
    assert_same_rows(
        run_job(name), duck.sql(get_sql_statements()[name]).to_arrow_table().to_pylist()
    )


@pytest.mark.parametrize("assign", [assign_first_shared, assign_nearest_shared])
def test_join_based_canopy_assignment_matches_brute_force(spark, as_if_huge, assign):
    vectors = make_blobs(1, 200, 2, spread=5)
    centers = np.vstack([vectors[:3], vectors[3:40] + (9.1, 0)])
    memberships = brute.assign_canopies(vectors, 4, 3)
    is_first_shared = assign is assign_first_shared
    rule = (
        brute.first_shared(memberships)
        if is_first_shared
        else brute.nearest_shared(memberships, 4)
    )
    labels = rule(vectors, centers)
    actual = assign(
        points_frame(spark, vectors), centers_frame(spark, centers), Radii(4, 3), 2
    )
    assert collect_sorted_tuples(actual.select("id", "cluster_id")) == list(
        enumerate(labels)
    )
    assert (labels != brute.nearest(vectors, centers)).any()


def test_table_backed_model_matches_in_memory_model_through_save_and_load(
    spark, monkeypatch, tmp_path
):
    points = points_frame(spark, make_blobs(2, 300, 2))
    clusterer = CanopyClusterer(k=35, t1=6, t2=5, maxIter=2)
    in_memory = clusterer.fit(points)
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 30)
    table_backed = clusterer.fit(points)
    assert_same_rows(
        *(
            model.history(spark).toArrow().to_pylist()
            for model in (table_backed, in_memory)
        )
    )

    table_backed.save(f"{tmp_path}/model")
    loaded = ClusterModel.load(f"{tmp_path}/model")
    assert isinstance(loaded.centers, DataFrame) and loaded.k == 35
    assert collect_sorted_tuples(loaded.transform(points)) == collect_sorted_tuples(
        in_memory.transform(points)
    )


def resumed(points, start, folder):
    def create_trainer():
        return ResumableTraining(points.sparkSession, folder, start, Radii(60, 50), 2)

    create_trainer().train(points, stop_after=1)
    resumed_trainer = create_trainer()
    assert len(resumed_trainer.run.steps) == 1
    resumed_trainer.train(points=None)
    return resumed_trainer.history.read()


def weighted(points, start, folder):
    run = create_run(start, 2, max_iterations=1, weight="weight")
    fit(points.selectExpr("*", "id % 3 + 1 AS weight"), [run])
    return run.outcome(points.sparkSession)


def sampled(points, start, folder):
    return model_selection.fit_on_sample(points, start, 0.5, 1).to_frame(
        points.sparkSession
    )


def cross_validated(points, start, folder):
    return model_selection.cross_validate(points, {"only": start}, 2, 1, 2)


@pytest.mark.parametrize("train", [resumed, weighted, sampled, cross_validated])
def test_trainers_return_same_rows_with_table_backed_centers(
    spark, monkeypatch, tmp_path, train
):
    blob_centers = np.array([[0, 0], [10, 0], [0, 10], [10, 10], [99, 99]])
    noise = np.random.default_rng(8).integers(-4, 5, (120, 2)) / 4
    points = points_frame(spark, np.repeat(blob_centers[:4], 30, axis=0) + noise)
    start = centers_frame(spark, blob_centers + 0.3)
    expected = train(points, start, f"{tmp_path}/held").toArrow().to_pylist()

    steps = []
    original_advance = TableKMeansRun.advance
    monkeypatch.setattr(
        TableKMeansRun, "advance", lambda *args: steps.append(original_advance(*args))
    )
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 4)
    assert_same_rows(
        train(points, start, f"{tmp_path}/tabled").toArrow().to_pylist(), expected
    )
    assert steps


def test_tie_breaking_handles_many_equidistant_centers(spark):
    angles = np.arange(20) / 4
    centers = centers_frame(
        spark, np.column_stack([np.cos(angles), np.sin(angles)]) * 3.3
    )
    points = points_frame(spark, [[0, 0], [3.3, 1]])
    actual = with_tied_nearest_center(
        points, centers, 2, lambda min_distance: min_distance + 1e-9
    )
    assert collect_sorted_tuples(actual.select("id", "cluster_id")) == [(0, 0), (1, 1)]


def test_duplicate_points_without_ids_do_not_cause_task_skew(
    spark, as_if_huge, monkeypatch
):
    max_task_sizes = []
    original_group_by_task = tiles.group_by_task

    def spy_group_by_task(routed, tasks):
        max_task_sizes.append(
            routed.groupBy("task").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_group_by_task(routed, tasks)

    monkeypatch.setattr(tiles, "group_by_task", spy_group_by_task)
    duplicates = points_frame(spark, np.zeros((3000, 2))).drop("id")
    assert (
        with_nearest_center(
            duplicates, centers_frame(spark, make_blobs(3, 40, 2)), 2
        ).count()
        == 3000
    )
    assert max(max_task_sizes) < 3 * limits.MAX_TASK_ROWS


def test_cluster_separation_is_independent_of_block_size(spark, monkeypatch):
    vectors = make_blobs(4, 300, 2)
    dfs = points_frame(spark, vectors), centers_frame(spark, vectors[:50])
    expected = diagnostics.cluster_separation(*dfs, 2).toArrow().to_pylist()
    monkeypatch.setattr(limits, "MIN_TILE_ROWS", 8)
    assert_same_rows(
        diagnostics.cluster_separation(*dfs, 2).toArrow().to_pylist(), expected
    )


@pytest.mark.parametrize(("models", "bound", "passes"), [(300, 1000, 1), (5, 6, 3)])
def test_model_scoring_minimizes_passes_within_broadcast_threshold(
    spark, monkeypatch, models, bound, passes
):
    vectors = make_blobs(5, 200, 2)
    centers = make_blobs(6, 3 * models + 7, 2)
    names = np.minimum(np.arange(len(centers)) // 3, models).astype(str)
    models_df = points_frame(spark, centers, name=names).toDF(
        "cluster_id", "center", "model_name"
    )
    score_calls = []
    original_score = model_costs.score
    monkeypatch.setattr(
        model_costs,
        "score",
        lambda *args: score_calls.append(args) or original_score(*args),
    )
    monkeypatch.setattr(limits, "BROADCAST_ROWS", bound)

    actual = model_costs.model_costs(
        points_frame(spark, vectors), models_df, 2
    ).collect()
    expected_costs = {
        name: brute.squared_cost(vectors, centers[names == name]) for name in names
    }
    assert {row.model_name: row.squared_cost for row in actual} == pytest.approx(
        expected_costs
    )
    assert len(score_calls) == passes


def test_large_model_outcome_is_not_collected_to_driver(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 30)
    vectors = make_blobs(7, 90, 2)
    driver_rows = []
    original_small_frame = requests.small_frame
    monkeypatch.setattr(
        requests,
        "small_frame",
        lambda *args: driver_rows.extend(args[1]) or original_small_frame(*args),
    )
    requests_df = spark.createDataFrame(
        [(0, 60, 0)], "run_id long, k int, max_iterations int"
    )
    points = points_frame(spark, vectors, shard=[0] * 90)
    outcomes = requests.train_requests(requests_df, points, 2, str(tmp_path))
    (row,) = outcomes.collect()
    assert (
        not driver_rows
        and outcomes.dtypes
        == original_small_frame(spark, [], requests.OUTCOME_SCHEMA).dtypes
    )
    assert row.centers == vectors[row.start_ids].tolist() and len(row.centers) == 60
    assert (row.accepted, row.refusal, row.sizes, row.iterations) == (
        True,
        None,
        None,
        0,
    )


def test_paginated_requests_handle_large_and_invalid_k(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(requests, "REQUESTS_PER_PAGE", 2)
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 30)
    vectors = make_blobs(7, 90, 2)
    rows = [(run_id, k, 1) for run_id, k in enumerate([2, 0, 60, 2, 91])]
    requests_df = spark.createDataFrame(rows, "run_id long, k int, max_iterations int")
    points = points_frame(spark, vectors, shard=[0] * 90)
    outcomes = (
        requests.train_requests(requests_df, points, 2, str(tmp_path))
        .orderBy("run_id")
        .collect()
    )
    assert [row.accepted for row in outcomes] == [True, False, True, True, False]
    (step,) = brute.kmeans(vectors, vectors[outcomes[2].start_ids], 1)
    assert (
        len(set(outcomes[2].start_ids)) == 60 and outcomes[2].sizes == step.n.tolist()
    )
    assert outcomes[2].cost == pytest.approx(brute.squared_cost(vectors, step.centers))
