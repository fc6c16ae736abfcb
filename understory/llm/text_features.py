"""Sparse document-level features: structural statistics, hashed words and hashed metadata."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from understory.llm.arrays import (
    Spans,
    TextBlock,
    counts_to_offsets,
    positions_within_groups,
    iter_text_blocks,
)

BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".",
    b",;:'\"()-",
    b"!?",
    b"|/\\<>[]{}=_",
    b"#$%&*+@^`~",
    bytes(range(128, 256)),
)
# One fraction per byte class, one for all other bytes, and nine word and line statistics.
NUM_STATISTICS = len(BYTE_CLASSES) + 1 + 9
# Each statistic lies in [0, 1] and is linearly interpolated between its two nearest knots, so a
# linear model can fit a nonlinear function of it.
NUM_KNOTS = 12
NUM_STATISTIC_FEATURES = NUM_STATISTICS * NUM_KNOTS
# Counts are log-scaled so that this value maps to 1.
LOG_SCALE_MAX_COUNT = 1 << 17


class SparseRows(NamedTuple):
    """Sparse rows in CSR format: row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        counts = self.offsets[rows + 1] - self.offsets[rows]
        indices = np.repeat(self.offsets[rows], counts) + positions_within_groups(
            counts
        )
        return SparseRows(
            self.features[indices], self.values[indices], counts_to_offsets(counts)
        )


def iter_feature_blocks(
    texts: pa.Array, metadata: pa.Array, num_buckets: int
) -> Iterator[SparseRows]:
    """Yield sparse features for one block of texts at a time.

    ``metadata`` must contain the same number of hashes for every text. Feature indices below
    ``NUM_STATISTIC_FEATURES`` encode statistics, followed by ``num_buckets`` hashed features.
    """
    hashes, start = np.asarray(metadata.flatten()), 0
    hashes = hashes.reshape(len(texts), len(hashes) // max(len(texts), 1))
    for block in iter_text_blocks(texts):
        yield _extract_features(block, hashes[start : start + len(block)], num_buckets)
        start += len(block)


def _extract_features(
    block: TextBlock, metadata: np.ndarray, num_buckets: int
) -> SparseRows:
    words = block.words()
    row_ids = np.arange(len(block))
    text_idx, hashes, counts = _count_distinct_spans(block, words)
    n_words = np.maximum(np.diff(words.bounds), 1)
    frequencies = counts / n_words[text_idx]
    statistics = np.column_stack(
        [
            np.sqrt(_byte_class_fractions(block)),
            _log_scale(n_words),
            np.sqrt(np.diff(block.offsets) / n_words / 32),
            np.bincount(text_idx, minlength=len(block)) / n_words,
            np.sqrt(np.bincount(text_idx, frequencies**2, len(block))),
            _count_repeated_bigrams(block, words) / n_words,
            *_line_statistics(block, n_words),
        ]
    )
    scaled = np.clip(statistics * (NUM_KNOTS - 1), 0, NUM_KNOTS - 1 - 1e-9)
    lower_knot = scaled.astype(np.int64) + NUM_KNOTS * np.arange(NUM_STATISTICS)
    upper_weight = scaled % 1

    fixed_features = np.hstack(
        [lower_knot, lower_knot + 1, NUM_STATISTIC_FEATURES + metadata % num_buckets]
    )
    fixed_values = np.hstack([1 - upper_weight, upper_weight, np.ones(metadata.shape)])
    rows = np.concatenate([np.repeat(row_ids, fixed_features.shape[1]), text_idx])
    order = np.argsort(rows, kind="stable")
    features = np.concatenate(
        [fixed_features.ravel(), NUM_STATISTIC_FEATURES + hashes % num_buckets]
    )
    values = np.concatenate([fixed_values.ravel(), frequencies])
    offsets = counts_to_offsets(np.bincount(rows))
    return SparseRows(
        features[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _count_distinct_spans(
    block: TextBlock, spans: Spans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group spans by text and content, and return each group's text index, 32-bit hash and count."""
    text_idx = np.repeat(np.arange(len(block)), np.diff(spans.bounds))
    hashes = (block.hashes(spans.starts, spans.ends) >> 32).view(np.int64)
    keys, counts = np.unique(text_idx << 32 | hashes, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _byte_class_fractions(block: TextBlock) -> np.ndarray:
    n_classes = len(BYTE_CLASSES) + 1
    lengths = np.diff(block.offsets)
    byte_to_class = np.full(256, n_classes - 1)
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    flat_idx = (
        np.repeat(np.arange(len(block)) * n_classes, lengths)
        + byte_to_class[block.data]
    )
    counts = np.bincount(flat_idx, minlength=len(block) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _count_repeated_bigrams(block: TextBlock, words: Spans) -> np.ndarray:
    is_text_boundary = np.zeros(len(words.starts) + 1, bool)
    is_text_boundary[words.bounds] = True
    starts = words.starts[~is_text_boundary[1:]]
    ends = words.ends[~is_text_boundary[:-1]]
    text_idx, _, counts = _count_distinct_spans(
        block, Spans(starts, ends, np.searchsorted(starts, block.offsets))
    )
    return np.bincount(text_idx, counts - 1, len(block))


def _line_statistics(block: TextBlock, n_words: np.ndarray) -> list[np.ndarray]:
    lines = block.runs_of(block.data != ord("\n"))
    n_lines = np.maximum(np.diff(lines.bounds), 1)
    text_idx, _, counts = _count_distinct_spans(block, lines)
    terminal_punct_cumsum = counts_to_offsets(
        np.isin(block.data[lines.ends - 1], list(b'.!?"'))
    )
    return [
        _log_scale(n_lines),
        _log_scale(n_words / n_lines),
        np.bincount(text_idx, counts - 1, len(block)) / n_lines,
        np.diff(terminal_punct_cumsum[lines.bounds]) / n_lines,
    ]


def _log_scale(counts: np.ndarray) -> np.ndarray:
    return np.log(counts) / np.log(LOG_SCALE_MAX_COUNT)
