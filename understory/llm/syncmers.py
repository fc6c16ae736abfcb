"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (here, ``k`` bytes of UTF-8) is a closed syncmer if its smallest ``s``-byte substring is its
first or last one. These k-mers serve as anchors. Selection is independent of the surrounding text,
so a passage has the same anchors wherever it appears, and any ``k - s`` consecutive k-mers include
one. Anchors therefore overlap, and a chain of matching anchors at a constant offset between two
texts identifies a shared passage.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from understory.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    TextBlock,
    counts_to_offsets,
    sliding_min,
    iter_text_blocks,
)
from understory.llm.documents import text_or_empty

# Serialized anchor layout: the distance from the previous anchor, and the hash of its k-mer.
ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
ANCHOR_FIELDS = ("position", "hash")
PASSAGE_FIELDS = ("start", "other_start", "length")


@dataclass(frozen=True)
class Syncmers:
    """Column expressions that compute and compare fingerprints without a shuffle.

    Rows are processed independently, so IDs, duplicate rows and other columns have no effect. A
    null text is treated as empty. A text too short to contain a syncmer is fingerprinted by its
    hash and only matches identical texts. A null fingerprint has no anchors and matches nothing.
    """

    k: int = 32
    s: int = 6

    def __post_init__(self) -> None:
        if not (1 <= self.s <= 8 and 1 <= self.k - self.s <= 255):
            raise ValueError(
                f"needs 1 <= s <= 8 and s < k <= s + 255, got {self.s}, {self.k}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Encode all anchors of the text, in order, as a Base64 string."""

        def fingerprint(texts: pa.Array) -> pa.Array:
            encoded = itertools.chain.from_iterable(
                map(self._encoded, iter_text_blocks(texts))
            )
            return pa.array(list(encoded), pa.string())

        return F.arrow_udf(fingerprint, "string")(text_or_empty(text))

    @staticmethod
    def anchors(fingerprint: Column | str) -> Column:
        """Decode a fingerprint into an array of byte ``position`` and ``hash``.

        The result is suitable for indexing and joins.
        """

        def anchors(fingerprints: pa.Array) -> pa.Array:
            decoded = [
                np.array(_decode_fingerprint(value))
                for value in fingerprints.to_pylist()
            ]
            return _to_struct_lists(decoded, ANCHOR_FIELDS)

        return F.arrow_udf(anchors, _struct_array_ddl(ANCHOR_FIELDS))(fingerprint)

    @staticmethod
    def likeness(fingerprint: Column | str, other: Column | str) -> Column:
        """Return the multiset Jaccard similarity of two fingerprints' anchors, from 0 to 1."""

        def compute_jaccard(left: str | None, right: str | None) -> float:
            if left == right:
                return float(left is not None)
            left_hashes = _decode_fingerprint(left)[1]
            right_hashes = _decode_fingerprint(right)[1]
            num_matches = len(_match_anchors(left_hashes, right_hashes)[0])
            return num_matches / max(
                len(left_hashes) + len(right_hashes) - num_matches, 1
            )

        def likeness(lefts: pa.Array, rights: pa.Array) -> pa.Array:
            return pa.array(
                map(compute_jaccard, lefts.to_pylist(), rights.to_pylist()),
                pa.float64(),
            )

        return F.arrow_udf(likeness, "double")(fingerprint, other)

    def shared_passages(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return shared passages as an array of ``start``, ``other_start`` and ``length`` in bytes.

        The n-th occurrence of an anchor in one text is matched to its n-th occurrence in the other.
        """

        def shared_passages(lefts: pa.Array, rights: pa.Array) -> pa.Array:
            passages = list(map(self._chains, lefts.to_pylist(), rights.to_pylist()))
            return _to_struct_lists(passages, PASSAGE_FIELDS)

        return F.arrow_udf(shared_passages, _struct_array_ddl(PASSAGE_FIELDS))(
            fingerprint, other
        )

    def _encoded(self, block: TextBlock) -> Iterator[bytes]:
        smer_hashes = (
            (block.octets & LOW_BYTE_MASKS[self.s]) * GOLDEN_GAMMA >> 32
        ).astype(np.uint32)
        minima = sliding_min(smer_hashes, self.k - self.s + 1)
        is_syncmer = (minima == smer_hashes[: len(minima)]) | (
            minima == smer_hashes[self.k - self.s :]
        )
        starts = np.flatnonzero(is_syncmer)
        text_idx = np.searchsorted(block.offsets[1:-1], starts, "right")
        in_bounds = starts + self.k <= block.offsets[text_idx + 1]
        starts = starts[in_bounds]
        text_idx = text_idx[in_bounds]

        anchors = np.empty(len(starts), ANCHOR_DTYPE)
        anchors["gap"] = np.minimum(
            np.diff(starts, prepend=0), starts - block.offsets[text_idx]
        )
        anchors["hash"] = block.hashes(starts, starts + self.k)
        bounds = np.searchsorted(starts, block.offsets)
        unanchored = np.flatnonzero(np.diff(bounds) == 0)
        text_hashes = iter(
            block.hashes(block.offsets[unanchored], block.offsets[unanchored + 1])
        )
        for start, end in itertools.pairwise(bounds.tolist()):
            payload = anchors[start:end] if end > start else next(text_hashes)
            yield base64.b64encode(payload.tobytes())

    def _chains(self, left: str | None, right: str | None) -> np.ndarray:
        (left_pos, left_hashes), (right_pos, right_hashes) = _decode_fingerprint(
            left
        ), _decode_fingerprint(right)
        left_idx, right_idx = _match_anchors(left_hashes, right_hashes)
        order = np.argsort(left_idx)
        left_pos = left_pos[left_idx[order]]
        right_pos = right_pos[right_idx[order]]
        is_boundary = np.ones(len(left_pos) + 1, bool)
        is_boundary[1:-1] = (np.diff(left_pos) != np.diff(right_pos)) | (
            np.diff(left_pos) > self.k
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return np.array(
            [
                left_pos[is_first],
                right_pos[is_first],
                left_pos[is_last] - left_pos[is_first] + self.k,
            ]
        )


def _decode_fingerprint(fingerprint: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor positions and hashes. An 8-byte whole-text hash decodes to no anchors."""
    raw = base64.b64decode(fingerprint or "")
    anchors = np.frombuffer(
        b"" if len(raw) % ANCHOR_DTYPE.itemsize else raw, ANCHOR_DTYPE
    )
    return np.cumsum(anchors["gap"], dtype=np.int64), anchors["hash"].astype(np.int64)


def _match_anchors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match anchors on hash and occurrence number, and return their indices in each array."""
    left_order = np.argsort(left, kind="stable")
    right_order = np.argsort(right, kind="stable")
    left, right = left[left_order], right[right_order]
    match_idx = (
        right.searchsorted(left) + np.arange(len(left)) - left.searchsorted(left)
    )
    has_match = match_idx < right.searchsorted(left, "right")
    return left_order[has_match], right_order[match_idx[has_match]]


def _struct_array_ddl(field_names: tuple[str, ...]) -> str:
    return f"array<struct<{', '.join(f'{name}: long' for name in field_names)}>>"


def _to_struct_lists(
    matrices: list[np.ndarray], field_names: tuple[str, ...]
) -> pa.ListArray:
    """Convert each matrix to a list of structs, with one matrix row per struct field."""
    fields = np.concatenate(
        [np.empty((len(field_names), 0), np.int64), *matrices], axis=1
    )
    offsets = pa.array(
        counts_to_offsets([matrix.shape[1] for matrix in matrices]), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields), list(field_names))
    )
