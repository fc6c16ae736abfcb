"""Tests for closed syncmers against a brute-force implementation of their definition."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    rows_of,
    with_conflicting_columns,
)
from understory.functions.batches import small_frame
from understory.llm.arrays import GOLDEN_GAMMA
from understory.llm.syncmers import Syncmers


def brute_force_anchors(text, k=32, s=6):
    data = (text or "").encode()
    smer_hashes = [
        int.from_bytes(data[offset : offset + s], "little") * int(GOLDEN_GAMMA) % 2**64
        >> 32
        for offset in range(len(data) - s + 1)
    ]
    windows = (
        (offset, smer_hashes[offset : offset + k - s + 1])
        for offset in range(len(data) - k + 1)
    )
    return {
        offset: data[offset : offset + k]
        for offset, hashes in windows
        if min(hashes) in (hashes[0], hashes[-1])
    }


def compare_text_pairs(spark, pairs):
    syncmers = Syncmers()
    fingerprints = syncmers.fingerprint("left"), syncmers.fingerprint("right")
    return rows_of(
        small_frame(spark, pairs, "left string, right string").select(
            syncmers.likeness(*fingerprints).alias("likeness"),
            syncmers.shared_passages(*fingerprints).alias("passages"),
        )
    )


@pytest.mark.parametrize(("k", "s"), [(32, 6), (5, 4), (200, 8)])
def test_anchors_are_exactly_the_closed_syncmers(spark, k, s):
    texts = [
        None,
        "",
        "tiny",
        "a" * 300,
        random_text(1, 200),
        random_text(1, 200),
        random_text(2, 50_000),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, list(enumerate(texts)), 1))
    syncmers = Syncmers(k, s)
    actual = collect_by_id(
        docs.withColumn("anchors", syncmers.anchors(syncmers.fingerprint("text")))
    )
    for doc_id, text in enumerate(texts):
        positions = [anchor["position"] for anchor in actual[doc_id]["anchors"]]
        assert positions == list(brute_force_anchors(text, k, s))
    assert actual[4]["anchors"] == actual[5]["anchors"] != []


def test_likeness_is_the_jaccard_similarity_of_the_anchors(spark):
    text_a, text_b, text_c = (random_text(seed, 150) for seed in range(3))
    pairs = [
        (text_a + text_b, text_a + text_c),
        (text_a * 3, text_a),
        (text_a, text_b),
        (text_a + text_b, text_b + text_a),
    ]
    for row, pair in zip(compare_text_pairs(spark, pairs), pairs):
        left, right = (Counter(brute_force_anchors(text).values()) for text in pair)
        assert row["likeness"] == pytest.approx(
            (left & right).total() / (left | right).total()
        )


def test_texts_without_anchors_match_only_identical_texts(spark):
    pairs = [(None, ""), ("ab", "ab"), ("ab", "ac"), ("", random_text(1, 40))]
    assert [row["likeness"] for row in compare_text_pairs(spark, pairs)] == [1, 1, 0, 0]


def test_locates_shifted_passage_in_both_texts(spark):
    passage = random_text(1, 120)
    left_prefix = random_text(2, 30) + "<"
    right_prefix = random_text(3, 70) + ">"
    (row,) = compare_text_pairs(
        spark, [(f"{left_prefix}{passage}!", f"{right_prefix}{passage}?")]
    )
    (shared_passage,) = row["passages"]
    expected_shift = len(right_prefix.encode()) - len(left_prefix.encode())
    assert shared_passage["other_start"] - shared_passage["start"] == expected_shift
    assert 0 <= len(passage.encode()) - shared_passage["length"] < 2 * (32 - 6)


def test_handles_null_fingerprints_and_empty_input(spark):
    null_col = F.lit(None).cast("string")
    assert spark.range(1).select(Syncmers.likeness(null_col, null_col)).first()[0] == 0
    assert (
        rows_of(make_documents_df(spark, []).select(Syncmers().fingerprint("text")))
        == []
    )
