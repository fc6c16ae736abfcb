"""Test projection forest nearest-neighbor search against an exhaustive NumPy search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import rows_of, with_conflicting_columns
from understory.functions.batches import small_frame
from understory.llm import neighbors
from understory.llm.neighbors import ForestIndex
from understory.llm.projection_trees import ProjectionForest
from understory.llm.regions import Regions


def embeddings(spark, rows):
    return small_frame(spark, rows, "vec_id long, embedding array<double>").repartition(
        3
    )


def collect_ranked_neighbors(result_df):
    neighbors_by_query = defaultdict(list)
    for row in sorted(rows_of(result_df), key=lambda row: row["rank"]):
        neighbors_by_query[row["query_id"]].append(row["vec_id"])
        assert row["rank"] == len(neighbors_by_query[row["query_id"]])
    return neighbors_by_query


@pytest.mark.parametrize("norm_spread", [0.0, 0.7])
def test_recall_and_scores_across_multiple_shards_and_blocks(
    spark, monkeypatch, norm_spread
):
    monkeypatch.setattr(neighbors, "SHARD_ROWS", 2_500)
    monkeypatch.setattr(neighbors, "BLOCK_QUERIES_PER_SHARD", 54)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 32)) * rng.lognormal(0, norm_spread, (6_000, 1))
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = ForestIndex.build(df)
    queries_df = df.where("vec_id % 20 = 0")

    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6_000, 20)] = -np.inf
    expected = {
        20 * i: np.argsort(-row_scores)[:10].tolist()
        for i, row_scores in enumerate(scores)
    }
    assert (
        collect_ranked_neighbors(index.search(queries_df, 10, recall=1.0)) == expected
    )

    result = rows_of(index.search(queries_df, 10))
    recall = np.mean([row["vec_id"] in expected[row["query_id"]] for row in result])
    assert len(result) == 3_000 and recall >= 0.9
    assert index.measure_recall(queries_df, 10) == pytest.approx(recall)
    exact_scores = [scores[row["query_id"] // 20, row["vec_id"]] for row in result]
    assert [row["score"] for row in result] == pytest.approx(exact_scores, rel=1e-12)


def test_leaf_search_has_high_recall_with_few_candidates():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(8_192, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = ProjectionForest.grow(vectors, trees=8, leaf_size=16, seed=0)
    query_ids, leaf_ids = forest.best_leaves(vectors[:50], wanted=24)
    candidate_sets = [
        set(forest.leaves[leaf_ids[query_ids == i]].ravel()) for i in range(50)
    ]
    expected = np.argsort(-vectors[:50] @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                row in candidates
                for candidates, rows in zip(candidate_sets, expected)
                for row in rows
            ]
        )
        >= 0.9
    )
    assert max(map(len, candidate_sets)) < 0.05 * len(vectors)


def test_queries_on_clustered_data_probe_few_shards(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbors, "SHARD_ROWS", 250)
    rng = np.random.default_rng(4)
    vectors = rng.choice(rng.normal(size=(150, 24)), 8_000)
    vectors += rng.normal(0, 0.1, vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    for name, index_df in vars(ForestIndex.build(df)).items():
        index_df.write.parquet(f"{tmp_path}/{name}")
    index = ForestIndex(
        *(spark.read.parquet(f"{tmp_path}/{x}") for x in ("shards", "router"))
    )

    blocks, original_visits = [], ForestIndex._visits
    monkeypatch.setattr(
        ForestIndex,
        "_visits",
        lambda *args: blocks.append(args[1]) or original_visits(*args),
    )
    result = collect_ranked_neighbors(index.search(df.where("vec_id % 10 = 0"), 10))
    expected = np.argsort(-vectors[::10] @ vectors.T)[:, 1:11]
    assert (
        np.mean(
            [row in result[10 * i] for i, rows in enumerate(expected) for row in rows]
        )
        >= 0.95
    )
    assert index.shards.select("region").distinct().count() == 32
    assert sum(row["items"] for row in rows_of(blocks[0])) <= 6 * len(result)


def test_regions_handle_vectors_with_extreme_magnitudes():
    sample = np.random.default_rng(5).normal(size=(512, 4))
    regions = Regions.fit(sample, 7, seed=0)
    assert np.bincount(regions.homes(sample)[1]).tolist() == [64] * 8
    with np.errstate(over="raise", invalid="raise"):
        extreme = np.vstack([sample * 1e300, sample * 1e-300, np.full((1, 4), 1.7e308)])
        assert set(regions.homes(extreme)[1]) <= set(range(8))
        assert len(set(zip(*regions.visits(extreme, 8)))) == 8 * len(extreme)


def test_returns_k_neighbors_when_k_exceeds_region_size(spark):
    df = embeddings(
        spark, list(enumerate(np.random.default_rng(6).random((70, 3)).tolist()))
    )
    result = collect_ranked_neighbors(ForestIndex.build(df).search(df, 60, recall=0.01))
    assert [len(neighbor_ids) for neighbor_ids in result.values()] == [60] * 70


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "SHARD_ROWS", 300)
    vectors = np.random.default_rng(3).normal(size=(900, 6))
    vectors[::3] = 9.1
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result = collect_ranked_neighbors(
        ForestIndex.build(df).search(df.where("vec_id IN (3, 600)"), 4)
    )
    assert result == {3: [0, 6, 9, 12], 600: [0, 3, 6, 9]}


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [3.0, 1.0]),
        (3, [3.0, 1.0]),
        (3, [-9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    df = with_conflicting_columns(embeddings(spark, rows))
    assert collect_ranked_neighbors(ForestIndex.build(df).search(df, 20)) == {
        1: [3, 2],
        2: [3, 1],
        3: [2, 1],
    }


def test_handles_empty_table(spark):
    df = embeddings(spark, [])
    assert rows_of(ForestIndex.build(df).search(df, 5)) == []
