"""Check the invariants and error bounds of randomized and approximate jobs."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force as brute
from tests.support import assert_same_rows, center_rows, centers_from_rows, where


def assert_percentile(values, estimate, pct):
    assert 100 * np.mean(values <= estimate + 1e-9) >= pct - 0.5
    assert 100 * np.mean(values < estimate - 1e-9) <= pct + 0.5


def relative_update_gain(points, centers):
    (step,) = brute.kmeans(points, centers, 1)
    return step.n @ step.moved**2 / (brute.squared_cost(points, centers) or 1)


def test_fingerprints_map_one_to_one_to_distinct_vectors(run_job, data):
    vectors = dict(zip(data.points.ids, map(tuple, data.points.matrix)))
    vector_counts = Counter(vectors.values())
    rows = run_job("vector_fingerprints")
    assert sorted(row["point_id"] for row in rows) == data.points.ids
    assert all(row["copies"] == vector_counts[vectors[row["point_id"]]] for row in rows)
    assert len({(row["fingerprint"], vectors[row["point_id"]]) for row in rows}) == len(
        vector_counts
    )
    assert len({row["fingerprint"] for row in rows}) == len(vector_counts)


def test_initial_centers_are_sampled_uniformly(run_job, data):
    vectors = dict(zip(data.points.ids, data.points.matrix.tolist()))
    rows = run_job("sample_start_centers")
    assert len(rows) == 240
    assert all(row["center"] == vectors[row["point_id"]] for row in rows)
    for seed in range(1, 21):
        assert sorted(row["cluster_id"] for row in where(rows, seed=seed)) == list(
            range(12)
        )
        assert len({row["point_id"] for row in where(rows, seed=seed)}) == 12
    assert (
        0.35
        <= np.mean([row["point_id"] <= np.median(data.points.ids) for row in rows])
        <= 0.65
    )


def test_distinct_vector_estimates(run_job, data):
    batches = defaultdict(list)
    for row in data.points.rows:
        batches[row["batch_id"]].append(tuple(row["features"]))
    overall_distinct = len(set().union(*batches.values()))
    rows = run_job("approx_distinct_vectors")
    assert sorted(row["batch_id"] for row in rows) == sorted(batches)
    for row in rows:
        assert row["n"] == len(batches[row["batch_id"]])
        batch_distinct = len(set(batches[row["batch_id"]]))
        assert row["distinct_estimate"] == pytest.approx(
            batch_distinct, rel=0.05, abs=5
        )
        assert row["overall_estimate"] == pytest.approx(
            overall_distinct, rel=0.05, abs=5
        )


def test_cluster_radius_estimates(run_job, data):
    live_model = data.model("live")
    distances = brute.distances(data.points.matrix, live_model.matrix)
    labels = np.array(live_model.ids)[distances.argmin(axis=1)]
    rows = run_job("approx_cluster_radii")
    assert len(rows) == 3 * len(set(labels))
    for row in rows:
        cluster_distances = distances.min(axis=1)[labels == row["cluster_id"]]
        assert row["n"] == len(cluster_distances)
        assert_percentile(cluster_distances, row["radius"], row["pct"])


def test_pair_distance_estimates(run_job, data):
    points = data.points.matrix
    rows = run_job("approx_pair_distance_quantiles")
    distances = np.vstack(
        [brute.distances(points[:i], points[[i]]) for i in range(len(points))]
    )
    assert [row["pct"] for row in rows] == [1, 2, 5, 10, 25, 50, 75, 90]
    for row in rows:
        assert_percentile(distances, row["distance"], row["pct"])


def test_approx_nearest_neighbors_have_high_recall(run_job, data):
    first_ids = {}
    neighbors_by_id = defaultdict(list)
    hits = []
    for point_id, vector in zip(data.points.ids, data.points.matrix):
        first_ids.setdefault(tuple(vector), point_id)
    points = np.array(list(first_ids))
    index_by_id = {point_id: i for i, point_id in enumerate(first_ids.values())}
    for row in run_job("approx_nearest_neighbors"):
        neighbors_by_id[row["point_id"]].append(
            (row["distance"], row["neighbor_id"], row["rank"])
        )
    assert neighbors_by_id.keys() == index_by_id.keys()
    for point_id, neighbor_rows in neighbors_by_id.items():
        exact_distances = brute.distances(points, points[[index_by_id[point_id]]])[:, 0]
        distances, neighbors, ranks = zip(*sorted(neighbor_rows))
        assert ranks == (1, 2, 3, 4, 5)
        assert len({point_id, *neighbors}) == 6
        assert distances == tuple(
            exact_distances[index_by_id[neighbor]] for neighbor in neighbors
        )
        hits += [
            distance <= np.partition(exact_distances, 5)[5] for distance in distances
        ]
    assert np.mean(hits) >= 0.9


def test_sampled_kmeans_reports_exact_costs_and_nearly_converges(run_job, data):
    points = data.points.matrix
    trial_model = data.model("trial")
    rows = run_job("sampled_kmeans")
    centers = centers_from_rows(rows)
    distances = brute.distances(points, centers)
    k = len(centers)
    n, cost = (
        np.bincount(distances.argmin(axis=1), weights, k)
        for weights in (None, distances.min(axis=1) ** 2)
    )
    assert_same_rows(rows, center_rows(trial_model.ids, centers, n=n, cost=cost))
    assert relative_update_gain(points, centers) <= 0.02
    assert cost.sum() <= 1.02 * brute.squared_cost(points, trial_model.matrix)


def test_elbow_curve(run_job, data):
    points = data.points.matrix
    rows = run_job("kmeans_elbow_curve")
    costs = []
    max_k = min(16, len({*map(tuple, points)}))
    assert {row["k"] for row in rows} == set(range(1, max_k + 1))
    for k in range(1, max_k + 1):
        centers = centers_from_rows(where(rows, k=k))
        sizes = np.bincount(brute.nearest(points, centers), minlength=k)
        costs.append(brute.squared_cost(points, centers))
        assert_same_rows(
            where(rows, k=k), center_rows(range(k), centers, n=sizes, cost=costs[-1])
        )
        assert sizes.all()
        assert relative_update_gain(points, centers) <= 0.01
    assert centers_from_rows(where(rows, k=1))[0] == pytest.approx(points.mean(axis=0))
    assert costs == sorted(costs, reverse=True)


def test_tuned_radius_yields_leader_count_in_target_range(run_job, data):
    ids, points, _ = data.points
    rows = run_job("tune_tight_radius")
    (radius,) = {row["t2"] for row in rows}
    assert min(50, len({*map(tuple, points)})) <= len(rows) <= 100
    expected = [ids[i] for i in brute.leaders(points, radius)]
    assert sorted(row["canopy_id"] for row in rows) == expected


def test_place_canopies_are_consistent_with_reported_pick_order(run_job, data):
    ids, points, _ = data.vectors("places", "place_id", "coords", 2)
    rows = run_job("place_canopies_any_order")
    pick_order = {row["canopy_id"]: row["pick_order"] for row in rows}
    leader_indices = [
        ids.index(leader) for leader in sorted(pick_order, key=pick_order.get)
    ]
    assert (
        len(set(pick_order.values()))
        == len(pick_order)
        == len(brute.leaders(points[leader_indices], 3))
    )
    expected = [
        {
            "canopy_id": ids[leader],
            "pick_order": pick_order[ids[leader]],
            "place_id": ids[i],
            "distance": np.linalg.norm(points[i] - points[leader]),
        }
        for i, canopies in enumerate(
            brute.assign_canopies(points, 7, 3, leader_indices)
        )
        for leader in canopies
    ]
    assert_same_rows(rows, expected)


def test_streaming_canopy_centers_are_separated_and_cover_all_readings(run_job, data):
    ids, readings, _ = data.readings()
    rows = run_job("stream_canopy_centers")
    centers = readings[[ids.index(row["canopy_id"]) for row in rows]]
    assert [row["center"] for row in rows] == centers.tolist()
    assert len(brute.leaders(centers, 20)) == len(centers)
    assert (brute.distances(readings, centers).min(axis=1) < 20).all()


def test_retraining_preserves_cluster_ids_and_processes_each_reading_once(
    run_job, data
):
    rows = run_job("stream_retrain_on_drift")
    assert sum(row["n"] for row in rows) == len(data.readings().ids)
    for batch_id in {row["batch_id"] for row in rows}:
        cluster_ids = sorted(
            row["cluster_id"] for row in where(rows, batch_id=batch_id)
        )
        assert cluster_ids == data.model("live").ids
    assert all(
        (row["cost_after"] < row["cost_before"]) == row["retrained"] for row in rows
    )
    assert any(row["retrained"] and row["model_version"] > 0 for row in rows)
