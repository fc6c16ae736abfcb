"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A document that fits in one chunk has a single state at each end and is encoded without a shuffle.
Longer documents are split into chunks at fixed offsets, ignoring word boundaries:

1. Compute each chunk's max-plus transfer matrix between its boundary states.
2. Run an associative scan over a document's matrices to find the best-path state at each boundary.
3. Backtrace each chunk's part of that path between its two resolved states.

The result matches encoding the whole text at once, with two exceptions: a unigram model may break
ties between best paths differently, and a model without byte fallback may emit more than one
unknown id for a run of unknown characters at a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.llm.arrays import (
    arrow_schema,
    batch_rows,
    list_array,
    counts_to_offsets,
    rows_to_batch,
    iter_sorted_groups,
)
from understory.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    text_or_empty,
    with_results,
)
from understory.llm.max_plus import best_path_states
from understory.llm.piece_lattice import PieceLattice
from understory.operators.sizing import num_shuffle_partitions

SPACE_MARK = "▁"
CHUNK_KEY = [*DOC_KEY, "chunk"]
CHUNK_SCHEMA = "id long, tag long, chunk int, text string, start int, end int"
MATRIX_SCHEMA = "id long, tag long, chunk int, weights array<array<double>>"
BOUNDARY_SCHEMA = "id long, tag long, chunk int, entry long, exit long"
MATRIX_CACHE_SIZE = 256
DECODE_BATCH_ROWS = 128


class PieceCodec:
    """Encodes and decodes columns using a SentencePiece model file."""

    def __init__(
        self, spark: SparkSession, model_path: str, chunk_chars: int = 16_384
    ) -> None:
        lattice = PieceLattice.load(model_path)
        if chunk_chars < 2 * lattice.longest:
            raise ValueError(
                f"chunks need {2 * lattice.longest} characters, got {chunk_chars}"
            )
        self.chunk_chars = chunk_chars
        self._shipped = spark.sparkContext.broadcast(tuple(lattice))
        self._spellings = spark.sparkContext.broadcast(_spellings(lattice))
        self._schemas = {
            ddl: arrow_schema(ddl) for ddl in (CHUNK_SCHEMA, MATRIX_SCHEMA)
        }

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, the token ids of each row's full text. Null or empty text has no tokens.

        See :mod:`understory.llm.documents` for how document ids, duplicate rows and other columns
        are handled.
        """

        def encode(texts: pa.Array) -> pa.Array:
            ids = map(self._lattice().model.encode_as_numpy, texts.to_pylist())
            return list_array(list(ids), np.int32)

        is_large = F.octet_length(text_or_empty()) > self.chunk_chars
        # Mark the UDF nondeterministic so it is not inlined into every expression that reads ids.
        ids = F.arrow_udf(encode, "array<int>").asNondeterministic()(text_or_empty())
        small_docs = docs.where(~is_large).withColumn("ids", ids)
        large_docs = docs.where(is_large)
        return small_docs.union(
            with_results(large_docs, self._scanned(large_docs), {"ids": F.col("ids")})
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids back to the original text, as normalized by the model.

        A null array decodes to null. Control and null ids produce no text, invalid UTF-8 becomes
        U+FFFD, and an out-of-vocabulary id raises an error. As in SentencePiece, U+2581 decodes to
        a space.
        """

        def decode(id_lists: pa.Array) -> pa.Array:
            slices = (
                id_lists[i : i + DECODE_BATCH_ROWS]
                for i in range(0, len(id_lists), DECODE_BATCH_ROWS)
            )
            return pa.concat_arrays(
                [_decode_id_lists(part, self._spellings.value) for part in slices]
            )

        return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))

    def _scanned(self, large_docs: DataFrame) -> DataFrame:
        """Encode documents in chunks and return each document's key and ``ids``."""
        num_partitions = num_shuffle_partitions(large_docs.sparkSession)
        chunks = select_keyed_text(large_docs).mapInArrow(self._cut, CHUNK_SCHEMA)
        # Both passes over the chunks reuse this shuffle.
        chunks = chunks.repartition(num_partitions, *CHUNK_KEY).distinct()
        matrices = chunks.mapInArrow(self._matrices, MATRIX_SCHEMA)
        by_document = matrices.repartition(*DOC_KEY).sortWithinPartitions(*CHUNK_KEY)
        boundaries = by_document.mapInArrow(_resolve_boundary_states, BOUNDARY_SCHEMA)
        chunks_with_states = chunks.join(
            boundaries.hint("shuffle_hash"), CHUNK_KEY, "left"
        )
        encoded = chunks_with_states.mapInArrow(
            self._traced, "id long, tag long, chunk int, ids array<int>"
        )
        sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
        return (
            encoded.repartition(*DOC_KEY)
            .groupBy(*DOC_KEY)
            .agg(F.flatten(sorted_chunks["ids"]).alias("ids"))
        )

    def _lattice(self) -> PieceLattice:
        return PieceLattice(*self._shipped.value)

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Normalize documents and split them into chunks.

        Each chunk's ``text`` includes up to one maximum piece length of context on each side;
        ``start`` and ``end`` locate the chunk within it.
        """
        lattice = self._lattice()
        for doc_id, tag, text in batch_rows(batches):
            text, chunks = lattice.model.normalize(text), []
            for chunk_index, start in enumerate(
                range(0, len(text) or 1, self.chunk_chars)
            ):
                context_start = max(start - lattice.longest, 0)
                end = min(start + self.chunk_chars, len(text))
                chunk_text = text[context_start : end + lattice.longest]
                chunks.append(
                    (
                        doc_id,
                        tag,
                        chunk_index,
                        chunk_text,
                        start - context_start,
                        end - context_start,
                    )
                )
            yield rows_to_batch(chunks, self._schemas[CHUNK_SCHEMA])

    def _matrices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, cache = self._lattice(), {}
        for batch in batches:
            matrices = []
            for *key, text, start, end in batch_rows([batch]):
                if len(cache) > MATRIX_CACHE_SIZE:
                    cache.clear()
                matrices.append(
                    (*key, lattice.transfer(text, start, end, cache).tolist())
                )
            yield rows_to_batch(matrices, self._schemas[MATRIX_SCHEMA])

    def _traced(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = self._lattice()
        for batch in batches:
            paths = []
            for text, start, end, entry, exit in batch_rows(
                [batch.drop_columns(CHUNK_KEY)]
            ):
                states = (
                    lattice.states(text, start)[entry],
                    lattice.states(text, end)[exit],
                )
                paths.append(np.array(lattice.backtrace(text, *states), np.int32))
            yield batch.select(CHUNK_KEY).append_column(
                "ids", list_array(paths, np.int32)
            )


def _resolve_boundary_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for document in iter_sorted_groups(batches, DOC_KEY):
        states = pa.array(
            best_path_states(
                [np.array(matrix) for matrix in document["weights"].to_pylist()]
            )
        )
        chunks = document.select(CHUNK_KEY)
        yield chunks.append_column("entry", states[:-1]).append_column(
            "exit", states[1:]
        )


def _spellings(lattice: PieceLattice) -> pa.Array:
    """Build a decode table with two entries per token id: its mid-text and start-of-text bytes."""
    model, decode_table = lattice.model, []
    for token_id in range(len(model)):
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            decode_table += [bytes.fromhex(piece[3:5])] * 2
            continue
        start_form = model.decode([token_id])
        mid_form = (
            piece.replace(SPACE_MARK, " ") if piece in lattice.piece_ids else start_form
        )
        decode_table += [mid_form.encode(), start_form.encode()]
    return pa.array(decode_table, pa.binary())


def _decode_id_lists(id_lists: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    """Decode each id list to bytes, using the start-of-text form for its first non-empty token."""
    table_indices = pc.multiply(id_lists.flatten().cast(pa.int64()), 2)
    offsets = counts_to_offsets(np.asarray(id_lists.value_lengths().fill_null(0)))
    non_empty = np.flatnonzero(
        np.asarray(pc.binary_length(decode_table).take(table_indices).fill_null(0))
    )
    is_first = np.zeros(len(table_indices) + 1, np.int64)
    is_first[
        np.append(non_empty, len(table_indices))[non_empty.searchsorted(offsets)]
    ] = 1
    token_bytes = decode_table.take(pc.add(table_indices, is_first[:-1])).fill_null(b"")
    byte_lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), token_bytes, mask=id_lists.is_null()
    )
    return pc.binary_join(byte_lists, b"")
