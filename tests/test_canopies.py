"""Tests for canopy leader selection and membership under the small-data and large-data plans."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.support import make_blobs, points_frame, collect_sorted_tuples
from understory.functions.search import VectorIndex
from understory.operators import canopies
from understory.operators.canopies import (
    build_canopies,
    canopy_members,
    find_canopy_owners,
)
from understory.operators.canopy_store import CanopyStore
from understory.operators.leaders import as_leaders, iter_leader_rounds, select_leaders
from understory.operators.sharded_canopies import ShardedCanopies
from understory.operators.targets import Targets
from understory.settings import Radii


def point_ids_by_canopy(df, ids_col="canopies.canopy_id"):
    grouped = df.select(F.explode(ids_col).alias("canopy"), "id").groupBy("canopy")
    return {
        canopy_id: sorted(point_ids)
        for canopy_id, point_ids in grouped.agg(F.collect_list("id")).collect()
    }


def canopy_ids_by_point(df, ids_col="canopies.canopy_id"):
    return [
        set(canopy_ids)
        for _, canopy_ids in collect_sorted_tuples(df.select("id", ids_col))
    ]


@pytest.mark.parametrize(
    "radii", [(2, 2), (1, 2), (1, -1), (np.inf, 1), (np.nan, 1), (2, np.nan)]
)
def test_loose_radius_must_exceed_tight_radius(radii):
    with pytest.raises(ValueError, match="t1 > t2"):
        Radii(*radii)


def test_points_exactly_on_radius_boundaries(spark):
    # Point 4 is exactly t1 from leader 0 and joins its canopy; point 2 is exactly t2 away and is still a leader.
    points = points_frame(spark, [0, 1, 2, 6, 5, 20, 0, 2])
    actual = point_ids_by_canopy(build_canopies(points, Radii(5, 2), 1))
    assert actual == {0: [0, 1, 4, 6], 2: [2, 4, 7], 3: [3, 4], 5: [5]}


def test_merged_canopy_can_include_members_beyond_loose_radius(spark):
    points = points_frame(spark, [0, 1.5, 1, 7, 20, 6], shard=[0, 1] * 3)
    sharded = ShardedCanopies(points, Radii(5, 2), 1)
    assert point_ids_by_canopy(sharded.with_local_canopies()) == {
        0: [0, 2],
        4: [4],
        1: [1, 5],
        3: [3, 5],
    }
    assert point_ids_by_canopy(sharded.merged_leaders()) == {0: [0, 1], 3: [3], 4: [4]}
    merged = point_ids_by_canopy(sharded.with_global_canopies(), "canopy_ids")
    assert merged == {0: [0, 1, 2, 5], 3: [3, 5], 4: [4]}


@pytest.mark.parametrize(
    ("width", "radii"), [(2, Radii(1.25, 0.5)), (5, Radii(2.5, 1.25))]
)
def test_matches_sequential_algorithm_with_many_leaders(
    spark, as_if_huge, width, radii
):
    vectors = make_blobs(1, 1200, width, spread=40)
    actual = canopy_ids_by_point(
        build_canopies(points_frame(spark, vectors), radii, width)
    )
    assert actual == brute.assign_canopies(vectors, radii.t1, radii.t2)


def test_resolves_undecided_points_at_tile_boundaries(spark, as_if_huge):
    vectors = np.random.default_rng(2).uniform(0, 40, (4000, 2))
    leaders = select_leaders(points_frame(spark, vectors), 1.0, 2).select("canopy_id")
    assert [
        canopy_id for (canopy_id,) in collect_sorted_tuples(leaders)
    ] == brute.leaders(vectors, 1.0)


def test_resolves_long_dependency_chain_in_id_order(spark, as_if_huge):
    points = points_frame(spark, np.arange(300) * 0.75)
    leaders = select_leaders(points, 1.0, 1)
    expected_owners = [(point_id, point_id - point_id % 2) for point_id in range(300)]
    assert (
        collect_sorted_tuples(find_canopy_owners(points, leaders, 1.0, 1))
        == expected_owners
    )
    assert (
        collect_sorted_tuples(
            canopy_members(points, leaders, Radii(1.5, 1.0), 1).drop("distance")
        )
        == expected_owners
    )


def test_high_dimensional_leaders_resolve_from_neighbor_pairs_in_few_rounds(
    spark, as_if_huge
):
    vectors = np.random.default_rng(5).normal(size=(1500, 24))
    vectors[1000::2] = vectors[999]
    rounds = list(iter_leader_rounds(points_frame(spark, vectors), 4.0, 24))
    leader_ids = sorted(
        row.canopy_id for round_df in rounds for row in round_df.collect()
    )
    assert leader_ids == brute.leaders(vectors, 4.0) and len(rounds) <= 3


def test_loose_radius_search_skips_leaders(spark, as_if_huge, monkeypatch):
    vectors = np.random.default_rng(6).normal(0, 5, (500, 6))
    vectors[490:] = vectors[100:110] + 0.01
    points = points_frame(spark, vectors)
    radii = Radii(100, 0.1)
    search_counts = []
    leaders = as_leaders(points.where("id < 490"))
    original_join = canopies.shuffled_radius_join
    original_within = VectorIndex.within

    def join_spy(df, targets, radius, n_dims):
        search_counts.append(df.count() * (radius == radii.t1))
        return original_join(df, targets, radius, n_dims)

    monkeypatch.setattr(canopies, "shuffled_radius_join", join_spy)
    assert canopy_members(points, leaders, radii, 6).count() == 490 + sum(
        range(101, 111)
    )
    assert sum(search_counts) == 10

    def within_spy(index, queries, radius):
        search_counts.append(len(queries) * len(index.targets) * (radius == radii.t1))
        return original_within(index, queries, radius)

    monkeypatch.setattr(VectorIndex, "within", within_spy)
    canopies.build_canopy_lists(points.toArrow(), Targets(leaders.toArrow(), 6), radii)
    assert sum(search_counts) < 10 * 490


def test_shards_are_independent_regardless_of_size(spark, any_size):
    vectors = make_blobs(3, 600, 2, spread=4)
    shards = [None if i % 3 == 0 else 1 if i % 3 == 1 else i % 40 for i in range(600)]
    sharded = ShardedCanopies(
        points_frame(spark, vectors, shard=shards), Radii(4, 2.5), 2
    )
    assert canopy_ids_by_point(
        sharded.with_local_canopies()
    ) == brute.assign_local_canopies(vectors, shards, 4, 2.5)


def test_merge_handles_oversized_shard(spark, as_if_huge):
    vectors = np.random.default_rng(4).permutation(
        np.unique(make_blobs(4, 700, 3, spread=3), axis=0)
    )
    shards = [min(i % 16, 6) for i in range(len(vectors))]
    sharded = ShardedCanopies(
        points_frame(spark, vectors, shard=shards), Radii(3, 2), 3
    )
    actual = canopy_ids_by_point(sharded.with_global_canopies(), "canopy_ids")
    assert actual == brute.assign_merged_canopies(vectors, shards, 3, 2)


def test_store_extend_appends_generations_and_is_idempotent(spark, tmp_path):
    store = CanopyStore(spark, str(tmp_path), Radii(5, 2), 1)
    store.build(points_frame(spark, [0, 1, 10]))
    for _ in range(2):
        store.extend(points_frame(spark, [4, 5, 10]))
    store.extend(points_frame(spark, [4, 5, 10, 30]))
    expected_leaders = [(0, 0, [0]), (0, 2, [10]), (1, 0, [4]), (2, 3, [30])]
    expected_members = [
        (0, 1, 0, 0),
        (1, 0, 0, 5),
        (1, 0, 2, 5),
        (1, 1, 0, 1),
        (2, 0, 2, 0),
        (3, 2, 3, 0),
    ]
    assert collect_sorted_tuples(store.leaders.read()) == expected_leaders
    assert collect_sorted_tuples(store.members.read()) == expected_members
