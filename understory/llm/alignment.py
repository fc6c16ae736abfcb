"""Banded sequence alignment: check whether the edit distance is within a threshold."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

UNREACHED = -(1 << 40)
# Approximate cap on the number of symbols compared at once while extending diagonals.
MAX_EXTENSION_CELLS = 1 << 20
# Batch limits for pair comparisons: approximate symbol count, and number of distinct left texts.
MATCH_CELLS, MATCH_TEXTS = 1 << 21, 128
LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], dtype=np.uint64)


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two arrays is at most ``max_edits``.

    Uses Ukkonen's diagonal method (1985): for 0, 1, 2, ... edits, track the furthest row reached on
    each diagonal of the band from which the end is still reachable. Memory is linear in the band
    width and time is quadratic in the true distance, so long near-duplicate texts are cheap.
    """
    end_diag = len(right) - len(left)
    if abs(end_diag) > max_edits or _bag_distance(left, right) > max_edits:
        return False
    rows = np.append(left.astype(np.int64), -1)
    columns = np.append(right.astype(np.int64), -2)
    furthest = np.full(2 * max_edits + 3, UNREACHED)
    center = max_edits + 1
    furthest[center] = -1
    for edits in range(max_edits + 1):
        slack = max_edits - edits
        low = max(-edits, end_diag - slack, -len(left))
        high = min(edits, end_diag + slack, len(right))
        diagonals = np.arange(low, high + 1)
        band = furthest[center + low - 1 : center + high + 2]
        frontier = np.maximum(np.maximum(band[1:-1], band[2:]) + 1, band[:-2])
        frontier = np.minimum(frontier, np.minimum(len(left), len(right) - diagonals))
        band[1:-1] = _extend_diagonals(rows, columns, frontier, diagonals)
        if furthest[center + end_diag] == len(left):
            return True
    return False


def unmatched_in_order(
    texts: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the edit distance for each pair of indices into ``texts``.

    The bound is the longer text's length minus the longest common subsequence (LCS) length.
    """
    return _measure_in_batches(_lcs_distances, texts, left, right)


def edit_distances(
    texts: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact edit distance for each pair of indices into ``texts``."""
    return _measure_in_batches(_edit_distances, texts, left, right)


def _measure_in_batches(
    distance_fn: Callable[[list[np.ndarray], np.ndarray, np.ndarray], np.ndarray],
    texts: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute distances in batches of similar length, stripping each batch's common affixes."""
    lengths = np.array(list(map(len, texts)))
    max_lengths = np.maximum(lengths[left], lengths[right])
    distances = np.zeros(len(left), np.int64)
    length_buckets = np.frexp(max_lengths)[1]
    for bucket in np.unique(length_buckets):
        bucket_pairs = np.flatnonzero(length_buckets == bucket)
        groups = np.unique(left[bucket_pairs], return_inverse=True)[1] // MATCH_TEXTS
        batch_size = MATCH_CELLS // (max_lengths[bucket_pairs].max() + 1) + 1
        for pairs in (
            bucket_pairs[groups == group] for group in range(groups.max() + 1)
        ):
            for batch in np.split(pairs, range(batch_size, len(pairs), batch_size)):
                text_ids, local_ids = np.unique(
                    [left[batch], right[batch]], return_inverse=True
                )
                distances[batch] = distance_fn(
                    _strip_common_affixes([texts[i] for i in text_ids]), *local_ids
                )
    return distances


def _strip_common_affixes(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Remove the prefix and suffix shared by all texts."""
    for _ in range(2):
        min_length = min(map(len, texts))
        prefixes = np.array([text[:min_length] for text in texts])
        common_length = np.append((prefixes == prefixes[0]).all(axis=0), False).argmin()
        texts = [text[common_length:][::-1] for text in texts]
    return texts


def _match_bitmasks(
    texts: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> Iterator[Iterator[np.ndarray]]:
    """For each 64-symbol block of the left texts, yield the match bitmasks of each right symbol."""
    lengths = np.array(list(map(len, texts)))
    left_ids, left_index = np.unique(left, return_inverse=True)
    encoded = pa.array(np.concatenate(texts)).dictionary_encode()
    pad_id = len(encoded.dictionary)
    symbols = np.full((lengths.max(), len(texts)), pad_id, np.int32)
    symbols.T[np.arange(len(symbols)) < lengths[:, None]] = np.asarray(encoded.indices)
    for block_start in range(0, lengths[left_ids].max(), 64):
        block = symbols[block_start : block_start + 64, left_ids]
        alphabet, offsets = np.unique(block[block != pad_id]), np.zeros(
            pad_id + 1, np.int64
        )
        offsets[alphabet] = np.arange(1, len(alphabet) + 1) * len(left_ids)
        masks = np.zeros((len(alphabet) + 1) * len(left_ids), np.uint64)
        bits, columns = np.nonzero(block != pad_id)
        np.bitwise_or.at(
            masks, offsets[block[bits, columns]] + columns, 1 << bits.astype("u8")
        )
        yield (masks[offsets[row][right] + left_index] for row in symbols)


def _lcs_distances(
    texts: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's max length minus LCS length with bit vectors (Crochemore et al., 2001)."""
    lengths = np.array(list(map(len, texts)))
    carries = np.zeros((lengths.max(), len(left)), bool)
    distances = np.maximum(lengths[left], lengths[right])
    for block in _match_bitmasks(texts, left, right):
        unmatched = ~np.zeros(len(left), np.uint64)
        for match_mask, carry in zip(block, carries):
            matches = unmatched & match_mask
            total = unmatched + matches + carry
            carry[:] = (total < unmatched) | (carry & (total == unmatched))
            unmatched = total | (unmatched ^ matches)
        distances -= np.bitwise_count(~unmatched)
    return distances


def _edit_distances(
    texts: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute edit distances with the bit-parallel algorithm of Myers (1999).

    Names follow the paper: ``pv``/``mv`` and ``ph``/``mh`` are the +1/-1 vertical and horizontal
    deltas of the dynamic programming table.
    """
    lengths = np.array(list(map(len, texts)))
    in_bounds = np.arange(lengths.max())[:, None] < lengths[right]
    ph_carries = np.ones_like(in_bounds)
    mh_carries = np.zeros_like(in_bounds)
    distances = lengths[right]
    for block_index, block in enumerate(_match_bitmasks(texts, left, right)):
        mv = np.zeros(len(left), np.uint64)
        pv = ~mv
        for eq, ph_carry, mh_carry, active in zip(
            block, ph_carries, mh_carries, in_bounds
        ):
            xv, eq = eq | mv, eq | mh_carry
            xh = (((eq & pv) + pv) ^ pv) | eq
            ph, mh = mv | ~(xh | pv), pv & xh
            ph_shifted = ph << 1 | ph_carry
            mh_shifted = mh << 1 | mh_carry
            ph_carry[:], mh_carry[:] = ph >> 63, mh >> 63
            np.copyto(pv, mh_shifted | ~(xv | ph_shifted), where=active)
            np.copyto(mv, ph_shifted & xv, where=active)
        mask = LOW_BIT_MASKS[np.clip(lengths[left] - 64 * block_index, 0, 64)]
        distances = (
            distances + np.bitwise_count(pv & mask) - np.bitwise_count(mv & mask)
        )
    return distances


def _bag_distance(left: np.ndarray, right: np.ndarray) -> int:
    """Return the multiset difference size (longer minus shorter), an edit distance lower bound."""
    shorter, longer = map(np.sort, sorted((left, right), key=len))
    occurrence = np.arange(len(longer)) - longer.searchsorted(longer)
    match_counts = shorter.searchsorted(longer, "right") - shorter.searchsorted(longer)
    return np.count_nonzero(occurrence >= match_counts)


def _extend_diagonals(
    rows: np.ndarray, columns: np.ndarray, frontier: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Extend each diagonal while symbols match. Each array must end in its own unique sentinel."""
    active = np.flatnonzero(rows[frontier] == columns[frontier + diagonals])
    width = 4
    while len(active):
        width = min(8 * width, MAX_EXTENSION_CELLS // len(active) + 1)
        row_indices = frontier[active, None] + np.arange(width)
        col_indices = row_indices + diagonals[active, None]
        mismatches = rows.take(row_indices, mode="clip") != columns.take(
            col_indices, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        frontier[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
    return frontier
