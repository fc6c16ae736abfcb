"""Tests for substring deduplication against a brute-force index of all byte windows."""

import os
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    make_documents_df,
    random_text,
    rows_of,
    with_conflicting_columns,
)
from understory.llm import substring_dedup, suffix_runs
from understory.llm.substring_dedup import remove_repeated_bytes


def brute_force_removed_bytes(rows, length, keep_first=False):
    window_index = defaultdict(list)
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        for start in range(len(data) - length + 1):
            window_index[data[start : start + length]].append((doc_id, start))
    removed = defaultdict(set)
    for occurrences in window_index.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else ():
            removed[doc_id].update(range(start, start + length))
    return removed


def assert_matches_brute_force(spark, rows, length, keep_first):
    actual = collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, rows), length, keep_first)
    )
    removed = brute_force_removed_bytes(rows, length, keep_first)
    assert any(removed.values()) and len(actual) == len(rows)
    for doc_id, text in rows:
        data, spans = (text or "").encode(), actual[doc_id]["removed_spans"]
        assert {
            offset for span in spans for offset in range(*span.values())
        } == removed[doc_id]
        assert all(
            left["end"] < right["start"] for left, right in zip(spans, spans[1:])
        )
        expected_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed[doc_id]
        )
        assert (actual[doc_id]["n_bytes"], actual[doc_id]["kept_bytes"]) == (
            len(data),
            expected_bytes,
        )


def overlapping_excerpts(count):
    """Return rows of edge-case texts and excerpts of one passage, many just under or over 60 bytes."""
    rng = random.Random(1)
    passage = random_text(0, 40)
    texts = [
        None,
        "",
        "short",
        "a" * 59,
        "b" * 61,
        "ab" * 300,
        "é" * 200,
        passage,
        passage,
    ]
    for i in range(count):
        start = rng.randrange(120)
        excerpt = passage[start : start + rng.randint(45, 110)]
        texts.append(
            random_text(i + 1, rng.randint(0, 9)) + excerpt + random_text(-i - 500, 6)
        )
    return list(enumerate(texts))


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_exactly_the_bytes_in_duplicate_windows(spark, keep_first):
    assert_matches_brute_force(spark, overlapping_excerpts(40), 60, keep_first)


@pytest.mark.parametrize("keep_first", [False, True])
def test_skewed_buckets_and_split_documents_match_brute_force(
    spark, monkeypatch, keep_first
):
    monkeypatch.setattr(substring_dedup, "BUCKET_SUFFIXES", 40)
    monkeypatch.setattr(substring_dedup, "FRAGMENT_WINDOWS", 70)
    assert_matches_brute_force(spark, overlapping_excerpts(150), 60, keep_first)


@pytest.mark.parametrize("length", [1, 13])
def test_two_letter_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(doc_id, "".join(rng.choices("ab", k=doc_id * 3))) for doc_id in range(40)]
    assert_matches_brute_force(spark, rows, length, keep_first=False)


def test_removes_single_duplicate_from_long_text(spark):
    body = random_text(1, 120_000)
    passage = f"<{random_text(2, 90)}>"
    rows = [(1, f"{body[:300_000]}1{passage}2{body[300_000:]}"), (2, f"3{passage}4")]
    actual = collect_by_id(remove_repeated_bytes(make_documents_df(spark, rows)))
    assert actual[1]["kept_text"] == f"{body[:300_000]}12{body[300_000:]}"
    assert actual[2]["kept_text"] == "34"


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    unique_text = random_text(1, 30)
    shared_text = random_text(2, 30)
    rows = [
        (1, unique_text),
        (1, unique_text),
        (1, f"é{shared_text}"),
        (None, f"©{shared_text}"),
        (2, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "0 AS kept_text"
    )
    actual = rows_of(remove_repeated_bytes(docs, 50, keep_first=True))
    # "é" and "©" end in the same byte, leaving an incomplete UTF-8 sequence that is dropped.
    expected = [unique_text, unique_text, f"é{shared_text}", "", None]
    assert sorted((row["kept_text"] for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMN_NAMES)


def test_handles_empty_input(spark):
    assert rows_of(remove_repeated_bytes(make_documents_df(spark, []))) == []


def front_code_runs(runs):
    return [list(zip(*suffix_runs.front_code(run), run)) for run in map(sorted, runs)]


@given(st.lists(st.lists(st.text("ab\0", max_size=6).map(str.encode)), max_size=7))
def test_loser_tree_sorts_and_reports_common_prefix_lengths(runs):
    expected = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert list(suffix_runs.merge_runs(front_code_runs(runs))) == list(
        zip(prefix_lengths, expected, expected)
    )


def test_loser_tree_does_not_recompare_matched_bytes(monkeypatch):
    runs = front_code_runs(
        [[b"x" * 100 + b"%03d" % n for n in range(run, 400, 8)] for run in range(8)]
    )
    original_common_prefix = suffix_runs.common_prefix
    matched_counts = []

    def common_prefix_spy(left, right, known_length):
        matched_counts.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + matched_counts[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    total_prefix_length = sum(entry[0] for entry in suffix_runs.merge_runs(runs))
    assert sum(matched_counts) == total_prefix_length - sum(
        entry[0] for run in runs for entry in run
    )
