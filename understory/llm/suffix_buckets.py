"""Merge the sorted suffix runs of one bucket and find repeated windows.

Each anchor has a suffix and a context, which is the preceding bytes in reverse order. The windows
that start ``shift`` bytes before two anchors are equal if and only if the contexts share their
first ``shift`` bytes and the suffixes share the rest of the window.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from understory.llm.arrays import rows_to_batch
from understory.llm.suffix_runs import common_prefix, front_decode, merge_runs

RUN_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "shared": pa.list_(pa.int32()),
        "tails": pa.list_(pa.binary()),
        "context_shared": pa.list_(pa.int32()),
        "context_tails": pa.list_(pa.binary()),
        "ids": pa.list_(pa.int64()),
        "tags": pa.list_(pa.int64()),
        "positions": pa.list_(pa.int64()),
        "crowded": pa.list_(pa.bool_()),
    }
)
MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["id", "tag", "start", "end"], pa.int64()) | {"content": pa.binary()}
)


@dataclass(slots=True)
class _SuffixEntry:
    """A distinct (suffix, context) pair and its locations.

    ``shared`` is the longest common prefix (LCP) length with the previous entry's suffix.
    """

    shared: int
    suffix: bytes
    context: bytes
    crowded: bool
    places: set[tuple[int, int, int]] = field(default_factory=set)


def match_bucket(
    runs: pa.Table, window_size: int, reach: int, keep_first: bool
) -> pa.Table:
    """Return the spans covered by repeated windows, plus one row per entry of a skewed core.

    A skewed (``crowded``) core is split across buckets, so its entries are returned with their
    ``content`` for another pass. Only each entry's first location is returned, because it is the
    only one whose windows are not already known to be duplicates.
    """
    entries = _merge_entries(runs)
    first_locations = [min(entry.places) for entry in entries]
    shifts = _find_repeated_shifts(
        entries, first_locations, window_size, reach, keep_first
    )
    spans, unresolved = [], []
    for index, (entry, first_location) in enumerate(zip(entries, first_locations)):
        before, after = len(entry.context), len(entry.suffix)
        if len(entry.places) > 1:
            duplicates = entry.places - {first_location} if keep_first else entry.places
            spans += [
                (doc_id, tag, pos - before, pos + after)
                for doc_id, tag, pos in duplicates
            ]
        doc_id, tag, pos = first_location
        if index in shifts:
            min_shift, max_shift = shifts[index]
            spans.append((doc_id, tag, pos - max_shift, pos - min_shift + window_size))
        if entry.crowded:
            content = entry.context[::-1] + entry.suffix
            unresolved.append((doc_id, tag, pos - before, pos + after, content))
    rows = [(*span, None) for span in _merge_overlapping_spans(spans)] + unresolved
    return pa.table(rows_to_batch(rows, MATCH_SCHEMA))


def _merge_entries(runs: pa.Table) -> list[_SuffixEntry]:
    """Merge the bucket's runs into distinct entries, sorted by suffix."""

    def iter_records(run: dict) -> Iterator[tuple]:
        contexts = front_decode(run["context_shared"], run["context_tails"])
        locations = zip(run["ids"], run["tags"], run["positions"])
        return zip(
            run["shared"], run["tails"], zip(contexts, run["crowded"], locations)
        )

    entries, by_context = [], {}
    merged = merge_runs([iter_records(run) for run in runs.to_pylist()])
    for lcp, suffix, (context, is_skewed, location) in merged:
        if lcp < len(suffix):
            by_context = {}
        if context not in by_context:
            by_context[context] = _SuffixEntry(lcp, suffix, context, is_skewed)
            entries.append(by_context[context])
        by_context[context].places.add(location)
    return entries


def _find_repeated_shifts(
    entries: list[_SuffixEntry],
    first_locations: list[tuple],
    window_size: int,
    reach: int,
    keep_first: bool,
) -> dict[int, tuple[int, int]]:
    """Map entry indices to the min and max shift of windows that also occur in another entry."""
    suffix_lcp = np.array([entry.shared for entry in entries])
    core_ids = np.cumsum(suffix_lcp <= window_size - reach)
    candidates = np.flatnonzero(np.bincount(core_ids)[core_ids] > 1).tolist()
    if not candidates:
        return {}
    suffix_lcp = suffix_lcp[candidates]
    count = len(candidates)

    by_context = sorted(range(count), key=lambda i: entries[candidates[i]].context)
    contexts = [entries[candidates[i]].context for i in by_context]
    context_lcp = np.array(
        [0, *itertools.starmap(common_prefix, itertools.pairwise(contexts))]
    )
    by_location = np.array(
        sorted(range(count), key=lambda i: first_locations[candidates[i]])
    )
    context_rank = np.argsort(by_context)[by_location]

    # The shifts at which two entries match form a range whose endpoints are among these values.
    breakpoints = np.unique(np.concatenate([context_lcp, window_size - suffix_lcp]))
    min_shift = np.full(count, reach)
    max_shift = np.full(count, -1)
    for shift in breakpoints[breakpoints < reach]:
        suffix_group = np.cumsum(suffix_lcp < window_size - shift)[by_location]
        window_keys = (
            suffix_group * (count + 1) + np.cumsum(context_lcp < shift)[context_rank]
        )
        order = np.argsort(window_keys, kind="stable")
        is_dup = window_keys[order[1:]] == window_keys[order[:-1]]
        hits = (
            order[1:][is_dup]
            if keep_first
            else np.append(order[1:][is_dup], order[:-1][is_dup])
        )
        min_shift[hits], max_shift[hits] = np.minimum(min_shift[hits], shift), shift
    ranges = zip(by_location.tolist(), min_shift.tolist(), max_shift.tolist())
    return {candidates[i]: (low, high) for i, low, high in ranges if high >= 0}


def _merge_overlapping_spans(spans: list[tuple[int, int, int, int]]) -> list[list[int]]:
    """Merge overlapping spans within each document to reduce the task's output size."""
    merged = []
    for doc_id, tag, start, end in sorted(spans):
        if merged and merged[-1][:2] == [doc_id, tag] and start <= merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append([doc_id, tag, start, end])
    return merged
