"""Test that in-task vector search and leader selection are exact, even with ties and extreme values."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force as brute
from tests.support import make_blobs
from understory.functions import search
from understory.functions.batches import to_matrix, to_vectors
from understory.functions.search import VectorIndex
from understory.operators.leaders import select_local_leaders

hypothesis_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)
point_clouds = st.builds(
    lambda seed, size, width, offset: make_blobs(seed, size, width) + offset,
    st.integers(0, 1000),
    st.sampled_from([1, 2, 7, 300, 1500]),
    st.sampled_from([1, 2, 3, 8]),
    st.sampled_from([0.0, 0.1, 1e9]),
)
radii = st.sampled_from([0.0, 0.25, 1.25, 5.0])


@hypothesis_settings
@given(point_clouds, radii)
def test_radius_search_matches_brute_force(targets, radius):
    queries = targets[::3]
    matches = VectorIndex(targets).within(queries, radius)
    distances = brute.distances(queries, targets)
    assert sorted(zip(matches.rows, matches.targets)) == sorted(
        zip(*np.nonzero(distances <= radius))
    )
    assert (matches.distances == distances[matches.rows, matches.targets]).all()


@hypothesis_settings
@given(point_clouds, st.sampled_from([1, 2, 6]))
def test_nearest_search_breaks_ties_by_index(targets, num_neighbors):
    queries = np.vstack([targets[::5], targets[:20] + 40])
    matches = VectorIndex(targets).nearest(queries, num_neighbors)
    expected = brute.distances(queries, targets).argsort(axis=1, kind="stable")[
        :, :num_neighbors
    ]
    assert matches.targets.tolist() == expected.ravel().tolist()


@hypothesis_settings
@given(point_clouds, radii)
def test_leader_selection_matches_sequential_algorithm(vectors, radius):
    table = pa.table({"id": np.arange(len(vectors)), "features": to_vectors(vectors)})
    leaders = select_local_leaders(table[::-1], radius, vectors.shape[1])
    assert leaders["id"].to_pylist() == brute.leaders(vectors, radius)


def test_high_dimensional_vectors_are_searched_in_chunks(monkeypatch):
    monkeypatch.setattr(search, "MAX_VISITS", 100)
    targets = np.random.default_rng(0).normal(size=(700, 32))
    matches = VectorIndex(targets).nearest(targets[:200] + 0.5, 2)
    expected = brute.distances(targets[:200] + 0.5, targets).argsort(axis=1)[:, :2]
    assert matches.targets.tolist() == expected.ravel().tolist()


def test_nearest_search_handles_squared_value_overflow():
    targets = np.vstack([[[1e200, 0.0], [-1e200, 1.0]], make_blobs(0, 400, 2)])
    matches = VectorIndex(targets).nearest(targets[:3] + [0.0, 0.125])
    assert matches.targets.tolist() == [0, 1, 2]
    assert matches.distances.tolist() == [0.125] * 3


def test_empty_index_or_query_returns_no_matches():
    empty = np.empty((0, 2))
    non_empty = np.ones((3, 2))
    assert not len(VectorIndex(empty).nearest(non_empty).rows)
    assert not len(VectorIndex(non_empty).within(empty, 1.0).rows)


def test_to_matrix_rejects_wrong_length_vectors():
    with pytest.raises(ValueError, match="vectors of 2 numbers"):
        to_matrix(pa.array([[1.0, 2.0, 9.0], [4.0]]), 2)
