"""Sequence packing of training examples under three simultaneous limits.

Each example consumes tokens, one segment, and loss tokens. The dot-product heuristic (Panigrahy
et al., "Heuristics for Vector Bin Packing", 2011) fills one sequence at a time, always choosing
the example that fits and whose demand vector best aligns with the remaining capacity.

Each task tokenizes and packs its own rows from a bounded pool, so tokens are never shuffled and a
retried task recomputes only its own sequences. Which examples are packed together depends on the
input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from understory.llm.arrays import rows_to_batch
from understory.llm.byte_bpe import Encoder
from understory.llm.documents import text_or_empty

POOL_PIECES = 1_024
SEQUENCES_PER_BATCH = 1_024
TOKEN_ID_DTYPE = np.dtype("<u4")

PIECE_FIELDS = ("doc_id", "doc_tokens", "start", "length", "offset", "loss_tokens")
SEQUENCE_SCHEMA = pa.schema(
    {
        "ids": pa.binary(),
        "n_tokens": pa.int64(),
        "n_loss_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(PIECE_FIELDS, pa.int64()))),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence.

    An example is split only if it exceeds a limit by itself, unless ``fill_gaps_from`` is set: a
    gap of at least that many tokens that no pooled example fits is then filled by splitting one.
    """

    tokens: int = 1_024
    segments: int = 64
    loss_tokens: int = 1_024
    fill_gaps_from: int | None = None

    def __post_init__(self) -> None:
        if any(limit is not None and limit < 1 for limit in vars(self).values()):
            raise ValueError(f"every limit must be at least 1, got {self}")


class Piece(NamedTuple):
    """A contiguous slice of an example's token ids, beginning at position ``start``.

    The last ``loss`` tokens contribute to the training loss.
    """

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss: int

    def split(
        self, max_tokens: int, max_loss_tokens: int
    ) -> tuple[Piece, Piece | None]:
        """Return the longest prefix within the limits and the remainder, if any."""
        prompt_length = len(self.ids) - self.loss
        length = min(max_tokens, prompt_length + max_loss_tokens)
        if length >= len(self.ids):
            return self, None
        head_loss = max(length - prompt_length, 0)
        head = Piece(
            self.doc_id, self.doc_tokens, self.start, self.ids[:length], head_loss
        )
        tail_fields = self.start + length, self.ids[length:], self.loss - head_loss
        return head, Piece(self.doc_id, self.doc_tokens, *tail_fields)


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
    prompt: Column | str | None = None,
) -> DataFrame:
    """Tokenize each row as ``prompt`` (if any), ``text`` and ``end_id``, and pack into sequences.

    Prompt tokens are excluded from the loss. Returns one row per sequence with a unique
    ``sequence_id``, ``ids`` (unpadded little-endian uint32), ``n_tokens``, ``n_loss_tokens`` and
    ``pieces``. Each piece has its ``doc_id``, the example's token count ``doc_tokens``, its
    ``start`` within the example, its ``length``, its ``offset`` in the sequence, and its number of
    trailing ``loss_tokens``.

    Every token belongs to exactly one piece. A null or empty text encodes to just ``end_id``.
    Duplicate rows are each packed, ``doc_id`` passes through even if null, and other columns are
    ignored.
    """
    encoder_bc = examples.sparkSession.sparkContext.broadcast(
        tuple(Encoder.load(tokenizer_path))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = Encoder(*encoder_bc.value)
        end_token = np.array([end_id], TOKEN_ID_DTYPE)
        for batch in batches:
            encoded_columns = [encoder.encode(column) for column in batch.columns[1:]]
            for doc_id, *row_parts in zip(
                batch["doc_id"].to_pylist(), *encoded_columns
            ):
                ids = np.concatenate([*row_parts, end_token], dtype=TOKEN_ID_DTYPE)
                yield Piece(doc_id, len(ids), 0, ids, len(row_parts[-1]) + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = map(_build_sequence_row, fill_sequences(tokenize(batches), limits))
        while buffered_rows := list(islice(rows, SEQUENCES_PER_BATCH)):
            yield rows_to_batch(buffered_rows, SEQUENCE_SCHEMA)

    text_columns = (
        {"text": "text"} if prompt is None else {"prompt": prompt, "text": "text"}
    )
    columns = [
        text_or_empty(column).alias(name) for name, column in text_columns.items()
    ]
    inputs = examples.select(F.col("doc_id").cast("long"), *columns)
    packed = inputs.mapInArrow(pack, from_arrow_schema(SEQUENCE_SCHEMA))
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def fill_sequences(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Pack a stream of examples, selecting from a pool that is refilled after each sequence."""
    pool = _PiecePool(limits)
    for remainder in examples:
        while remainder is not None:
            piece, remainder = remainder.split(limits.tokens, limits.loss_tokens)
            if len(piece.ids) == limits.tokens:
                yield [piece]
                continue
            while pool.is_full:
                yield pool.next_sequence()
            pool.add(piece)
    while pool.pieces:
        yield pool.next_sequence()


class _PiecePool:
    """A bounded buffer of unpacked pieces, with their demand vectors stored as matrix columns."""

    def __init__(self, limits: SequenceLimits) -> None:
        self.pieces: list[Piece] = []
        self._fill_gaps_from = limits.fill_gaps_from or np.inf
        self._capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], float
        )
        self._demands = np.empty((3, POOL_PIECES))

    @property
    def is_full(self) -> bool:
        return len(self.pieces) == self._demands.shape[1]

    def add(self, piece: Piece) -> None:
        self._demands[:, len(self.pieces)] = len(piece.ids), 1, piece.loss
        # Copy the slice so a pooled piece does not keep a long example's full array in memory.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))

    def next_sequence(self) -> list[Piece]:
        remaining, sequence = self._capacity.copy(), []
        while self.pieces and remaining[0] and remaining[1]:
            demands = self._demands[:, : len(self.pieces)]
            alignment = (remaining / self._capacity**2) @ demands
            fits = (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            best = int(np.argmax(alignment * fits))
            if not fits[best]:
                if min(remaining[0], remaining[2]) >= self._fill_gaps_from:
                    head, tail = self._take(alignment.argmax()).split(
                        int(remaining[0]), int(remaining[2])
                    )
                    sequence.append(head)
                    self.add(tail)
                break
            remaining -= demands[:, best]
            sequence.append(self._take(best))
        return sequence

    def _take(self, index: int) -> Piece:
        self.pieces[index], self.pieces[-1] = self.pieces[-1], self.pieces[index]
        self._demands[:, index] = self._demands[:, len(self.pieces) - 1]
        return self.pieces.pop()


def _build_sequence_row(sequence: list[Piece]) -> tuple:
    pieces, offset = [], 0
    for doc_id, doc_tokens, start, ids, loss_tokens in sequence:
        pieces.append((doc_id, doc_tokens, start, len(ids), offset, loss_tokens))
        offset += len(ids)
    ids = b"".join(piece.ids.tobytes() for piece in sequence)
    return ids, offset, sum(piece.loss for piece in sequence), pieces
