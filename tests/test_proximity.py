"""Check that distance joins agree across the compiled, broadcast, grid and tiled strategies."""

import numpy as np
import pytest

from tests import brute_force as brute
from tests.support import make_blobs, centers_frame, points_frame, collect_sorted_tuples
from understory.operators import components, nearest
from understory.operators.canopies import build_canopies
from understory.operators.centers import Centers
from understory.operators.pairs import with_pair_metrics
from understory.operators.self_joins import find_close_pairs, find_nearest_neighbors
from understory.settings import Radii


@pytest.fixture(params=[2, 4])
def scene(request, spark):
    """Return points, 32 centers (a third identical), the vector width and the distance matrix."""
    width = request.param
    vectors = np.vstack([make_blobs(5, 400, width, spread=3), np.full(width, 500.0)])
    dfs = points_frame(spark, vectors), centers_frame(spark, vectors[:32])
    return *dfs, width, brute.distances(vectors, vectors[:32])


def test_nearest_center(scene, any_size):
    points, centers, width, distances = scene
    actual = nearest.with_nearest_center(points, centers, width).drop("features")
    assert collect_sorted_tuples(actual) == [
        (i, row.argmin(), row.min()) for i, row in enumerate(distances)
    ]


def test_loose_radius_is_inclusive_and_tight_radius_is_exclusive(scene, any_size):
    points, centers, width, distances = scene
    assert (distances == 1.25).any()
    within_radius = nearest.join_centers_within_radius(
        points, centers, 1.25, width
    ).select("id", "cluster_id")
    assert collect_sorted_tuples(within_radius) == list(
        zip(*np.nonzero(distances <= 1.25))
    )
    outside_radius = nearest.exclude_points_near_centers(
        points, centers, 1.25, width
    ).select("id")
    assert collect_sorted_tuples(outside_radius) == list(
        zip(*np.nonzero(distances.min(axis=1) >= 1.25))
    )


@pytest.mark.parametrize(
    ("centers", "expected"),
    [
        ([], []),
        ([4], [(0, 3, None, None)]),
        ([9, 2, 0, 2], [(1, 1, 2, 1)]),
        ([3, 1], [(1, 0, 0, 2)]),
    ],
)
def test_second_nearest_center_with_few_or_tied_centers(spark, centers, expected):
    dfs = points_frame(spark, [1]), centers_frame(spark, centers)
    assert (
        collect_sorted_tuples(
            nearest.with_two_nearest_centers(*dfs, 1).drop("id", "features")
        )
        == expected
    )


def test_two_nearest_centers_with_duplicate_centers_split_across_tasks(
    spark, as_if_huge
):
    vectors = make_blobs(6, 900, 4)
    dfs = points_frame(spark, vectors + 0.25), centers_frame(spark, vectors)
    actual = nearest.with_two_nearest_centers(*dfs, 4).select(
        "id", "cluster_id", "second_id"
    )
    order = brute.distances(vectors + 0.25, vectors).argsort(axis=1, kind="stable")
    assert collect_sorted_tuples(actual) == [
        (i, *ranked_ids[:2]) for i, ranked_ids in enumerate(order)
    ]


def test_preserves_input_columns_and_column_order(spark, any_size):
    features_expr = "array(double(id % 9), double(id % 7), 0D, 0D) AS features"
    points = spark.range(63).selectExpr(
        "timestamp_seconds(id) AS seen", features_expr, "id"
    )
    centers = points.selectExpr("id AS cluster_id", "features AS center")
    for result in (
        nearest.with_nearest_center(points, centers, 4),
        build_canopies(points, Radii(1.5, 0.5), 4),
    ):
        assert result.columns[:3] == points.columns
        assert collect_sorted_tuples(
            result.select(*points.columns)
        ) == collect_sorted_tuples(points)


def test_self_joins_across_tiles(spark, as_if_huge):
    vectors = np.vstack([make_blobs(7, 1000, 4, spread=2), np.full(4, -300.0)])
    ids = np.sort(np.unique(vectors, axis=0, return_index=True)[1])
    distances = brute.distances(vectors[ids], vectors[ids])
    points = points_frame(spark, vectors)
    expected_pairs = [
        (ids[a], ids[b], distances[a, b])
        for a, b in np.argwhere(np.triu(distances < 0.75, 1))
    ]
    assert collect_sorted_tuples(find_close_pairs(points, 0.75, 4)) == expected_pairs
    assert collect_sorted_tuples(find_nearest_neighbors(points, 3, 4)) == [
        (ids[i], rank, ids[j], distances[i, j])
        for i, order in enumerate(distances.argsort(axis=1, kind="stable"))
        for rank, j in enumerate(order[1:4], 1)
    ]


def test_most_similar_center_ignores_magnitude(spark, any_size):
    centers = Centers.numbered([[0, 0], [0.3, 0.4], [3, 4], [1, 0]])
    points = points_frame(spark, [[6, 8], [2, 0], [-1, 0]])
    actual = collect_sorted_tuples(
        nearest.with_most_similar_center(points, centers, 2).drop("features")
    )
    assert actual == [(0, 1, pytest.approx(1)), (1, 3, 1), (2, 0, 0)]


def test_pair_metrics_with_skewed_join_key(spark, any_size):
    points = points_frame(spark, [[1, 0], [4, 4], [0, 0], [3, 4]])
    id_pairs = [(0, 1), (0, 2), (0, None), (0, 9), *[(3, 0)] * 100]
    pairs = spark.createDataFrame(id_pairs, "left_id long, right_id long")
    actual = {row[:2]: row[2:] for row in with_pair_metrics(pairs, points, 2).collect()}
    assert with_pair_metrics(pairs, points, 2).count() == len(id_pairs)
    assert actual == {
        (0, 1): (5, pytest.approx(0.5**0.5)),
        (0, 2): (1, None),
        (0, None): (None, None),
        (0, 9): (None, None),
        (3, 0): (20**0.5, 0.6),
    }


def expected_groups(vectors, radius):
    labels = brute.connected_components(np.array(vectors), radius)
    return [(i, label, (labels == label).sum()) for i, label in enumerate(labels)]


def test_connected_components_across_many_blocks(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(components, "CLIQUES_PER_BLOCK", 9)
    vectors = np.rint(np.random.default_rng(8).uniform(-60, 60, (1100, 2))) / 4
    actual = components.find_linked_groups(points_frame(spark, vectors), 1.0, 2)
    assert collect_sorted_tuples(actual) == expected_groups(vectors, 1.0)


def test_connected_components_find_single_edge_between_dense_regions(spark):
    dense_points = np.random.default_rng(9).uniform(0, 0.01, (40, 2))
    vectors = [
        *dense_points,
        *(dense_points + [4, 0]),
        *(dense_points - [4, 0]),
        [0.9, 0],
        [3.5, 0],
    ]
    actual = components.find_linked_groups(points_frame(spark, vectors), 3.0, 2)
    assert collect_sorted_tuples(actual) == expected_groups(vectors, 3.0)


@pytest.mark.parametrize("scale", [1e160, 1e-170])
def test_cosine_similarity_is_scale_invariant(spark, any_size, scale):
    vector = np.array([3.0, -4.0])
    points = points_frame(spark, [vector, vector * scale])
    pairs = spark.createDataFrame([(0, 1), (1, 1)], "left_id long, right_id long")
    assert (
        collect_sorted_tuples(with_pair_metrics(pairs, points, 2).select("cosine"))
        == [(pytest.approx(1),)] * 2
    )
    centers = Centers.numbered([[1, 0], [0, -scale], [-1, 1]])
    actual = nearest.with_most_similar_center(points, centers, 2).select(
        "cluster_id", "cosine"
    )
    assert collect_sorted_tuples(actual) == [(1, pytest.approx(0.8))] * 2
