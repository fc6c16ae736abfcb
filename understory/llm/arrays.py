"""NumPy helpers for Arrow columns inside a task: bytes, words, hashes and sorted groups."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are processed in blocks of about this size, so that temporary arrays stay in cache.
BLOCK_BYTES = 1 << 18
HASH_BATCH_RANGES = 1 << 16
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a block; text ``i`` has the ranges at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBlock:
    """A buffer of concatenated whole texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = data
        self.offsets = offsets
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        # Overlapping view of the eight bytes at each offset as a little-endian uint64.
        self.octets = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs_of(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Return the word spans, delimited by spaces and ASCII control characters."""
        return self.runs_of(self.data > ord(" "))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the content of each byte range."""
        if len(starts) > HASH_BATCH_RANGES:
            halves = map(
                self.hashes, np.array_split(starts, 2), np.array_split(ends, 2)
            )
            return np.concatenate(list(halves))
        chunk_counts = np.maximum((ends - starts + 7) >> 3, 1)
        chunk_index = positions_within_groups(chunk_counts)
        pos = np.repeat(starts, chunk_counts) + 8 * chunk_index
        chunks = (
            self.octets[pos]
            & LOW_BYTE_MASKS[np.minimum(np.repeat(ends, chunk_counts) - pos, 8)]
        )
        chunk_hashes = mix64(chunks + chunk_index.astype(np.uint64) * GOLDEN_GAMMA)
        sums = np.add.reduceat(chunk_hashes, counts_to_offsets(chunk_counts)[:-1])
        return mix64(sums + (ends - starts).astype(np.uint64))


def iter_text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Yield a string or binary column as consecutive blocks. The column must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start_row = 0
    while start_row < len(texts):
        end_row = (
            np.searchsorted(offsets, offsets[start_row] + BLOCK_BYTES, "right") - 1
        )
        block_offsets = offsets[start_row : max(end_row, start_row + 1) + 1]
        yield TextBlock(
            data[block_offsets[0] : block_offsets[-1]], block_offsets - block_offsets[0]
        )
        start_row += len(block_offsets) - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(count)`` for each count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    occurrences = np.empty(len(values), np.int64)
    occurrences[order] = np.arange(len(values)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return occurrences


def list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list column from one NumPy array per row."""
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    offsets = counts_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Parsing needs the session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from row tuples; the inverse of :func:`batch_rows`."""
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the groups of a partition sorted by numeric ``keys``, holding one in memory at a time."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    for _, group in itertools.groupby(iter_keyed_slices(), key=lambda item: item[0]):
        parts = [part for _, part in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)
