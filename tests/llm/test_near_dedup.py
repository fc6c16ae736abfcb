"""Test near-duplicate classes against brute-force pairwise alignment."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    rows_of,
    with_conflicting_columns,
)
from understory.llm import mixed_buckets, near_dedup
from understory.llm.alignment import (
    edit_distances,
    unmatched_in_order,
    within_edit_distance,
)
from understory.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from understory.llm.order_minhash import (
    OrderMinHash,
    kmer_difference_lower_bound,
    word_hashes,
)


def edit_distance(left, right):
    offsets = row = np.arange(len(right) + 1)
    for symbol in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{pos}"] * rng.randint(0, 1)
    return " ".join(words)


def shingle_similarity(*texts):
    left, right = (
        Counter(zip(*(text.split()[i:] for i in range(5)))) for text in texts
    )
    return (left & right).total() / (left | right).total()


def count_sketch_matches(*texts):
    left, right = map(OrderMinHash().sketch, word_hashes(pa.array(texts)))
    return np.count_nonzero(left == right)


@given(
    *[st.lists(st.integers(0, 2), max_size=50).map(np.array)] * 2, st.integers(0, 30)
)
def test_banded_alignment_matches_full_edit_distance(left, right, limit):
    assert within_edit_distance(left, right, limit) == (
        edit_distance(left, right) <= limit
    )


def test_unmatched_in_order_matches_brute_force_lcs():
    rng = np.random.default_rng(0)
    bodies = [
        rng.integers(0, 2 + size % 9, size)
        for size in (0, 1, 63, 64, 65, 130, 200, 201)
    ]
    texts = [np.array([7, 8, *body, 9], np.uint16) for body in [*bodies, [1] * 200]]
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    for a, b, bound in zip(left, right, unmatched_in_order(texts, left, right)):
        row = np.zeros(len(texts[b]) + 1, int)
        for symbol in texts[a]:
            row[1:] = np.maximum.accumulate(
                np.maximum(row[1:], row[:-1] + (texts[b] == symbol))
            )
        assert bound == max(len(texts[a]), len(texts[b])) - row[-1]
        assert bound <= edit_distance(texts[a], texts[b])


def test_batched_edit_distances_match_brute_force():
    rng = np.random.default_rng(1)
    bodies = [
        rng.integers(0, 2 + size % 9, size)
        for size in (0, 1, 63, 64, 65, 128, 200, 201)
    ]
    bodies += [bodies[-1][70:], bodies[-1] + (1 << 16), [1] * 200]
    texts = [np.array([7, 8, *body, 9], np.uint32) for body in bodies]
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    expected = [edit_distance(texts[a], texts[b]) for a, b in zip(left, right)]
    assert edit_distances(texts, left, right).tolist() == expected
    assert edit_distances(texts, left[:1], right[:1]).tolist() == [0]


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [random_text(seed, 150) for seed in range(8)]
    assert (
        count_sketch_matches(
            " ".join(parts), apply_random_edits(" ".join(parts), 10, 1)
        )
        > 35
    )
    assert count_sketch_matches(" ".join(parts), " ".join(reversed(parts))) < 15
    assert count_sketch_matches(parts[0], " ".join([parts[0]] * 8)) < 5


def test_parity_bound_never_exceeds_kmer_difference():
    texts = [
        apply_random_edits(random_text(1, size), size % 7, size)
        for size in range(50, 150, 3)
    ]
    words = list(word_hashes(pa.array(texts)))
    left, right = np.triu_indices(len(texts))
    bounds = kmer_difference_lower_bound(
        list(map(OrderMinHash().parities, words)), left, right
    )
    kmers = [set(OrderMinHash().kmers(doc_words)[1]) for doc_words in words]
    exact = np.array([len(kmers[a] ^ kmers[b]) for a, b in zip(left, right)])
    assert (bounds <= exact).all() and bounds.sum() > 0.8 * exact.sum()


@pytest.mark.parametrize("pivots", [True, False])
def test_finds_all_guaranteed_pairs_without_false_positives(spark, monkeypatch, pivots):
    if not pivots:
        empty_pairs_df = spark.range(0).selectExpr("id AS a", "id AS b")
        monkeypatch.setattr(near_dedup, "_pivot_pairs", lambda *args: empty_pairs_df)
    monkeypatch.setattr(mixed_buckets, "MAX_TILE_TEXTS", 3)
    monkeypatch.setattr(mixed_buckets, "CROWDED_TEXTS", 2)
    texts = [random_text(seed, 60) for seed in range(15)]
    texts += [
        apply_random_edits(texts[seed % 3], 1 + seed % 2, seed) for seed in range(40)
    ]
    template = random_text(200, 70)
    texts += [f"{template} {random_text(seed, seed % 25)}" for seed in range(300, 330)]

    words = list(word_hashes(pa.array(texts)))
    pairs = itertools.combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * edit_distance(words[a], words[b]) <= max(len(words[a]), len(words[b]))
    ]
    guaranteed_pairs = [
        (a, b)
        for a, b in similar_pairs
        if shingle_similarity(texts[a], texts[b]) >= 0.8
    ]

    result = collect_by_id(
        near_duplicate_classes(make_documents_df(spark, list(enumerate(texts))))
    )
    components = component_labels(len(texts), similar_pairs)
    assert all(
        result[a]["class_id"] == result[b]["class_id"] for a, b in guaranteed_pairs
    )
    assert all(
        components[doc_id] == components[row["class_id"]]
        for doc_id, row in result.items()
    )


@pytest.mark.parametrize("crowded", [2, mixed_buckets.CROWDED_TEXTS])
def test_finds_pairs_alongside_template_only_document(spark, monkeypatch, crowded):
    monkeypatch.setattr(mixed_buckets, "CROWDED_TEXTS", crowded)
    empty_pairs_df = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(near_dedup, "_pivot_pairs", lambda *args: empty_pairs_df)
    # Each suffix is too long for its document to match the template alone. The edits are synthetic.
    template = random_text(100, 74)
    suffixes = [random_text(200 + seed, 24) for seed in range(12)]
    texts = [template, *(f"{template} {suffix}" for suffix in suffixes)]
    for i, suffix in enumerate(suffixes):
        edited = (
            word if pos % 4 else f"other{i}" for pos, word in enumerate(suffix.split())
        )
        texts.append(f"{template} {' '.join(edited)}")
    result = collect_by_id(
        near_duplicate_classes(make_documents_df(spark, list(enumerate(texts))))
    )
    assert [result[key]["class_id"] for key in range(25)] == [
        0,
        *range(1, 13),
        *range(1, 13),
    ]


def test_matches_evenly_spaced_edits_up_to_threshold(spark):
    texts, expected = [], []
    # The word substitutions are synthetic.
    for size, stride in itertools.product([5, 10, 20, 100, 1_000], [4, 5, 7, 10, 20]):
        words = random_text(len(texts), size).split()
        edited = [
            "other" if pos % stride == 2 else word for pos, word in enumerate(words)
        ]
        expected += [len(texts), len(texts) + (5 * edited.count("other") > size)]
        texts += [" ".join(words), " ".join(edited)]
    result = collect_by_id(
        near_duplicate_classes(make_documents_df(spark, list(enumerate(texts))))
    )
    assert [result[key]["class_id"] for key in range(len(texts))] == expected


def test_near_duplicates_and_shared_template_need_few_alignments(spark, monkeypatch):
    alignment_counts = []
    original_align = near_dedup._aligned

    def align_spy(pairs, *args):
        alignment_counts.append(pairs.count())
        return original_align(pairs, *args)

    monkeypatch.setattr(near_dedup, "_aligned", align_spy)
    base_text = random_text(1, 200)
    rows = [(seed, apply_random_edits(base_text, 3, seed)) for seed in range(1_500)]
    rows += [
        (seed, f"{random_text(2, 150)} {random_text(seed, 50)}")
        for seed in range(2_000, 2_600)
    ]
    result = rows_of(near_duplicate_classes(make_documents_df(spark, rows)))
    expected = {(0, 1_500), *((seed, 1) for seed in range(2_000, 2_600))}
    assert {(row["class_id"], row["class_size"]) for row in result} == expected
    assert sum(alignment_counts) < 15 * len(rows)


def test_replication_is_bounded_for_texts_sharing_many_buckets(spark, monkeypatch):
    tiled_row_counts = []
    original_tile = mixed_buckets._tiled

    def tile_spy(members):
        tiled_row_counts.append(original_tile(members).count())
        return original_tile(members)

    monkeypatch.setattr(mixed_buckets, "_tiled", tile_spy)
    rows = [
        (seed, f"{random_text(0, 150)} {random_text(seed, 60)}")
        for seed in range(1, 301)
    ]
    result = rows_of(near_duplicate_classes(make_documents_df(spark, rows)))
    assert all(row["class_id"] == row["doc_id"] for row in result)
    assert sum(tiled_row_counts) < 10 * len(rows)


@pytest.mark.parametrize("side", [25, mixed_buckets.MAX_TILE_TEXTS])
def test_densely_connected_classes_are_exact_with_few_alignments(
    spark, monkeypatch, side
):
    alignment_counts = []
    original_align = near_dedup._aligned

    def align_spy(pairs, *args):
        alignment_counts.append(pairs.count())
        return original_align(pairs, *args)

    empty_pairs_df = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(near_dedup, "_pivot_pairs", lambda *args: empty_pairs_df)
    monkeypatch.setattr(near_dedup, "_aligned", align_spy)
    monkeypatch.setattr(mixed_buckets, "MAX_TILE_TEXTS", side)
    texts = [
        f"{random_text(seed, 12 + seed % 7)} {random_text(0, 60)}"
        for seed in range(1, 101)
    ]
    words = list(word_hashes(pa.array(texts)))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if 5 * edit_distance(words[a], words[b]) <= max(len(words[a]), len(words[b]))
    ]
    result = collect_by_id(
        near_duplicate_classes(make_documents_df(spark, list(enumerate(texts))))
    )
    assert [result[key]["class_id"] for key in range(len(texts))] == component_labels(
        len(texts), edges
    )
    assert sum(alignment_counts) < len(edges) / 2


def test_keeps_one_row_per_class_for_edge_case_rows(spark):
    long_text = random_text(1, 80_000)
    short_text = random_text(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A  B"),
        (6, "a c"),
        (6, "a c"),
    ]
    rows += [
        (7, long_text),
        (8, apply_random_edits(long_text, 60, 1)),
        (None, short_text),
        (7, short_text),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    expected = [
        (1, None),
        (4, "a b"),
        (6, "a c"),
        (7, long_text),
        (7, short_text),
        (None, "no id"),
    ]
    result = [(row["doc_id"], row["text"]) for row in rows_of(deduped_df)]
    assert deduped_df.columns == docs.columns and sorted(result, key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_table(spark):
    assert rows_of(near_duplicate_classes(make_documents_df(spark, []))) == []
