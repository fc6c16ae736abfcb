"""Test line deduplication and its suffix array against brute-force implementations."""

import os
import random

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    make_documents_df,
    rows_of,
    with_conflicting_columns,
)
from understory.functions.batches import small_frame
from understory.llm.line_dedup import remove_repeated_lines
from understory.llm.suffix_array import build_suffix_array


def non_blank_lines(text):
    return [
        (i, line) for i, line in enumerate((text or "").split("\n")) if line.strip()
    ]


def brute_force_kept_lines(rows, min_lines):
    seen, kept_texts = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = non_blank_lines(text), set()
        for start in range(len(lines) - min_lines + 1):
            line_numbers, run = zip(*lines[start : start + min_lines])
            if run in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        remaining = [
            line for i, line in enumerate((text or "").split("\n")) if i not in removed
        ]
        kept_texts[doc_id] = text and "\n".join(remaining)
    return kept_texts


def brute_force_maximal_runs(rows, min_lines):
    suffixes = {
        (doc_id, start): [line for _, line in non_blank_lines(text)[start:]]
        for doc_id, text in rows
        for start in range(len(non_blank_lines(text)))
    }
    max_lcp = {
        key: max(
            len(os.path.commonprefix([suffix, suffixes[other]]))
            for other in suffixes
            if other != key
        )
        for key, suffix in suffixes.items()
    }
    runs = {doc_id: [] for doc_id, _ in rows}
    for (doc_id, start), length in max_lcp.items():
        if length >= max(min_lines, max_lcp.get((doc_id, start - 1), 0)):
            lines = non_blank_lines(dict(rows)[doc_id])
            runs[doc_id].append(
                {"start": lines[start][0], "end": lines[start + length - 1][0] + 1}
            )
    return runs


@pytest.mark.parametrize("min_lines", [1, 3])
def test_removes_later_duplicates_and_reports_maximal_runs(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["one", "two", "drei", "é", "one ", "", " \t"]
    texts = [None, "", "\n\n", "same\n" * 13]
    for i in range(25):
        texts.append("\n".join(rng.choices([*lines, f"own {i}"], k=rng.randint(1, 14))))
    rows = list(enumerate(texts + texts[8:11]))
    result = collect_by_id(
        remove_repeated_lines(make_documents_df(spark, rows), min_lines)
    )

    expected = brute_force_kept_lines(rows, min_lines)
    assert (
        {doc_id: row["kept_text"] for doc_id, row in result.items()}
        == expected
        != dict(rows)
    )
    runs = {doc_id: row["repeated_runs"] for doc_id, row in result.items()}
    assert runs == brute_force_maximal_runs(rows, min_lines)
    assert [result[doc_id]["n_lines"] for doc_id in range(4)] == [0, 0, 3, 14]
    assert result[3]["n_removed_lines"] == 12
    assert result[3]["removed_runs"] == [{"start": 1, "end": 13}]


def test_suffix_array_is_sorted_with_exact_lcp(spark):
    rng = random.Random(5)
    sequences = ["".join(rng.choices("ab", k=size)) for size in range(1, 25)]
    sequences += [sequences[-1], "a" * 21, "ab" * 9]
    rows = [
        (i, pos, symbol)
        for i, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    symbols_df = small_frame(spark, rows, "sequence long, position long, symbol string")
    result = rows_of(build_suffix_array(symbols_df).orderBy("rank"))

    suffixes = [sequences[row["sequence"]][row["position"] :] for row in result]
    assert [row["rank"] for row in result] == list(range(len(rows)))
    assert suffixes == sorted(
        suffixes, key=lambda suffix: suffix.replace(suffixes[0], "0")
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(["", *suffixes], suffixes)
    ]
    assert [row["lcp"] for row in result] == expected_lcp


def test_handles_long_texts_null_ids_duplicates_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (1, "c\nd"),
        (None, "c\nd\ne"),
        (2, f"{long_text}\na\nb"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "0 AS kept_text"
    )
    deduped_df = remove_repeated_lines(docs)
    result = rows_of(deduped_df)
    assert sorted(row["kept_text"] for row in result) == [
        "a\nb",
        "a\nb",
        "c\nd",
        "e",
        long_text,
    ]
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMN_NAMES)


def test_handles_empty_table(spark):
    assert rows_of(remove_repeated_lines(make_documents_df(spark, []))) == []
