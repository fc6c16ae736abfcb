"""Tests for k-means assignment rules, iteration, initialization, resuming and model selection."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force as brute
from tests.support import make_blobs, points_frame, collect_sorted_tuples
from understory.operators import model_selection
from understory.operators.assignment import (
    FirstSharedCanopyRule,
    NearestSharedCanopyRule,
)
from understory.operators.canopies import with_canopy_ids, with_leader_vectors
from understory.operators.centers import Centers
from understory.operators.elbow import compute_elbow_curve
from understory.operators.grouped_kmeans import fit_per_group
from understory.operators.kmeans import KMeansRun, advance, fit
from understory.operators.resumable import ResumableTraining
from understory.operators.sampling import sample_k_points
from understory.settings import Radii

RADII = Radii(6, 5.5)
INITIAL_CENTERS = Centers.numbered([[0], [4]])


def run_with_shortcut(spark, values):
    run = KMeansRun(INITIAL_CENTERS, rule=FirstSharedCanopyRule())
    fit(with_canopy_ids(points_frame(spark, values), RADII, 1), [run])
    return summarize_run(run)


def summarize_run(run):
    return [
        (
            step.n.tolist(),
            step.cost.sum(),
            step.centers.vectors.ravel().tolist(),
            step.moved.sum(),
        )
        for step in run.steps
    ]


def test_first_shared_rule_prefers_first_center_over_exact_match(spark):
    expected = [([4, 1], 26, [2.5, 20], 18.5), ([4, 1], 8, [2.5, 20], 0)]
    assert run_with_shortcut(spark, [0, 4, 1, 5, 20]) == expected


def test_empty_cluster_keeps_canopy_membership(spark):
    assert run_with_shortcut(spark, [0, 4, 1, 5]) == [
        ([4, 0], 10, [2.5, 4], 2.5),
        ([0, 4], 8, [2.5, 2.5], 1.5),
        ([4, 0], 8, [2.5, 2.5], 0),
    ]


def test_center_equal_to_a_point_regains_canopy_membership_in_every_run(spark):
    rule = FirstSharedCanopyRule()
    runs = [
        KMeansRun(Centers.numbered([[first], [4.25]]), 2, rule=rule)
        for first in (0.5, 0.75)
    ]
    fit(with_canopy_ids(points_frame(spark, [0, 1, 2, 4, 5]), RADII, 1), runs)
    for run in runs:
        assert [step.n.tolist() for step in run.steps] == [[3, 2], [5, 0]]


def test_cache_eviction_between_iterations_does_not_change_results(spark):
    values = [0, 4, 1, 5]
    run = KMeansRun(INITIAL_CENTERS, rule=FirstSharedCanopyRule())
    points = with_canopy_ids(points_frame(spark, values), RADII, 1)
    while not run.finished:
        advance(points.persist(), [run])
        points.unpersist(blocking=True)
    assert summarize_run(run) == run_with_shortcut(spark, values)


def test_nearest_shared_rule_keeps_centers_distinct(spark):
    run = KMeansRun(INITIAL_CENTERS, rule=NearestSharedCanopyRule(RADII.t1))
    fit(with_leader_vectors(points_frame(spark, [0, 4, 1, 5]), RADII, 1), [run])
    assert run.centers.vectors.tolist() == [[0.5], [4.5]]


def test_batched_runs_stop_independently(spark, any_size):
    vectors = make_blobs(10, 300, 3)
    runs = [
        KMeansRun(Centers.numbered(vectors[:k] + 0.1), max_iter)
        for k, max_iter in [(1, 9), (5, 3), (4, 0)]
    ]
    fit(points_frame(spark, vectors), runs)
    assert [len(run.steps) for run in runs] == [2, 3, 0]
    for run in runs[:2]:
        expected = brute.kmeans(vectors, run.start.vectors, run.max_iterations)[-1]
        assert run.centers.vectors == pytest.approx(expected.centers)


def test_fit_per_group_matches_brute_force_for_small_and_oversized_groups(
    spark, as_if_huge
):
    vectors = make_blobs(11, 900, 2)
    initial_centers = Centers.numbered([[-5, 0.1], [5, 0.2], [90, 90]])
    groups = np.minimum(np.arange(900) % 30, 10) + 20 * (vectors == vectors[450]).all(
        axis=1
    )
    expected = []
    for group in np.unique(groups):
        steps = brute.kmeans(vectors[groups == group], initial_centers.vectors, 3)
        clusters = enumerate(zip(steps[-1].centers.tolist(), steps[-1].n))
        expected += [
            (group, cluster_id, center, n, len(steps))
            for cluster_id, (center, n) in clusters
        ]
    actual = fit_per_group(
        points_frame(spark, vectors, store=groups), "store", initial_centers, 3, 1e-4
    )
    assert collect_sorted_tuples(actual) == expected


def test_sampling_ignores_partitioning_and_rejects_too_few_points(spark):
    points = points_frame(spark, range(500))
    sample = collect_sorted_tuples(sample_k_points(points, 5, [1, 2]))
    assert (
        collect_sorted_tuples(sample_k_points(points.repartition(7), 5, [2, 1]))
        == sample
    )
    with pytest.raises(ValueError, match="from 500 points"):
        sample_k_points(points, 501, [1])


def test_weighted_sampling_treats_weight_as_row_count(spark):
    points = points_frame(spark, [0, 1, 2], weight=[1, 2, 7])
    counts = Counter(
        collect_sorted_tuples(
            sample_k_points(points, 3, range(1000), "weight").select("id", "seed")
        )
    )
    for point_id, weight in enumerate([1, 2, 7]):
        counts_per_seed = [counts[point_id, seed] for seed in range(1000)]
        assert max(counts_per_seed) == min(weight, 3)
        assert np.mean(counts_per_seed) == pytest.approx(0.3 * weight, abs=0.06)


def test_resume_reuses_completed_iterations_and_ignores_partial_writes(spark, tmp_path):
    interrupted = ResumableTraining(spark, str(tmp_path), INITIAL_CENTERS, RADII)
    interrupted.train(points_frame(spark, [0, 4, 1, 5]), stop_after=2)
    first_iteration_files = sorted(tmp_path.glob("iterations/*_to_1/*/*"))
    next(tmp_path.glob("iterations/*_to_2/*/_SUCCESS")).unlink()

    resumed = ResumableTraining(spark, str(tmp_path), INITIAL_CENTERS, RADII)
    assert len(resumed.run.steps) == 1
    assert summarize_run(resumed.train(points=None)) == run_with_shortcut(
        spark, [0, 4, 1, 5]
    )
    assert resumed.history.read().count() == 6
    assert sorted(tmp_path.glob("iterations/*_to_1/*/*")) == first_iteration_files
    with pytest.raises(ValueError, match="other settings"):
        ResumableTraining(spark, str(tmp_path), INITIAL_CENTERS, RADII, epsilon=0.5)


def test_elbow_curve_finds_rare_vectors_and_stops_at_distinct_count(spark):
    curve = compute_elbow_curve(points_frame(spark, [0.1] * 20_000 + [0.7, 9.3]), 16, 1)
    assert [sorted(model.totals.n) for model in curve] == [
        [20_002],
        [1, 20_001],
        [1, 1, 20_000],
    ]


def test_fit_on_unrepresentative_sample_is_refined_on_full_dataset(spark):
    points = points_frame(spark, [0.0] * 2000 + [1000.0])
    result = model_selection.fit_on_sample(
        points, Centers.numbered([[1], [600]]), 0.01, 1
    )
    assert result.centers.vectors.tolist() == [[0], [1000]]


def test_model_selection_warns_when_target_is_missed(spark):
    points = points_frame(spark, np.arange(300))
    with pytest.warns(model_selection.TargetMissedWarning, match="would still save"):
        model_selection.fit_on_sample(points, INITIAL_CENTERS, 1.0, 1, max_iterations=0)
    with pytest.warns(model_selection.TargetMissedWarning, match="after 1 radii"):
        model_selection.tune_tight_radius(points, 50, 100, 1, max_probes=1)


def test_radius_tuning_uses_all_distinct_vectors_when_below_target(spark):
    result = model_selection.tune_tight_radius(
        points_frame(spark, [0, 0, 1, 5]), 50, 100, 1
    )
    assert result.radius > 0
    assert collect_sorted_tuples(result.leaders.select("canopy_id")) == [
        (0,),
        (2,),
        (3,),
    ]
