"""Exact substring deduplication using a distributed merge sort of sampled suffixes.

A window is a substring of ``min_bytes`` bytes. Each window selects an anchor (a minimizer) among
its first ``reach`` positions based only on its content, so identical windows select the same
anchor. Only suffixes that start at anchors need sorting, about two per ``reach`` positions.

1. Hash and count each anchor's core: the bytes contained in all of its windows. A suffix with a
   unique core cannot match anything, so it is filtered out before the suffixes are shuffled.
2. Sort the remaining suffixes into runs, front-code them, and shuffle each run to its bucket.
3. Merge each bucket's runs with a loser tree to get its part of the suffix array and the longest
   common prefix (LCP) lengths. These and the bytes preceding the anchors identify repeated windows.
4. Salt skewed cores, those with too many suffixes for one bucket, across several buckets. Each
   bucket's distinct entries for those cores are reprocessed with a smaller reach, and therefore
   longer cores, until no core is skewed.

Hashes are only used to sample and partition suffixes. Matching always compares the actual bytes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from understory.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    TextBlock,
    rows_to_batch,
    sliding_min,
    iter_text_blocks,
)
from understory.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    text_or_empty,
    with_results,
    remove_text_spans,
)
from understory.llm.frames import (
    merge_spans,
    filter_duplicate_keys,
    checkpoint_and_cleanup,
)
from understory.llm.suffix_buckets import MATCH_SCHEMA, RUN_SCHEMA, match_bucket
from understory.llm.suffix_runs import front_code
from understory.operators.sizing import num_shuffle_partitions

# Long documents are split into overlapping fragments with this many windows each.
FRAGMENT_WINDOWS = 65_536
FRAGMENT_KEY = [*DOC_KEY, "offset"]
# Approximate number of suffixes sorted at a time by a task, or merged in one bucket.
BUCKET_SUFFIXES = 40_000
REACH_DIVISOR = 16

ANCHOR_FIELDS = ["position", "before", "after", "core"]
ANCHORED_FRAGMENT_SCHEMA = (
    "id long, tag long, offset long, "
    "anchors array<struct<position: int, before: int, after: int, core: long>>"
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, keep_first: bool = False
) -> DataFrame:
    """Remove every UTF-8 byte covered by a repeated substring of ``min_bytes`` bytes.

    Matches may overlap and may occur within one document, but never span document boundaries. With
    ``keep_first``, only later occurrences count as duplicates, so one copy is retained.

    Returns every input row with ``n_bytes``, ``removed_spans`` (maximal ranges from ``start`` to
    ``end``, exclusive), ``kept_bytes``, and ``kept_text``, which omits partially removed
    characters. Empty and short texts are unchanged. A null text has zero bytes and a null
    ``kept_text``. IDs, duplicate rows and other columns are handled as described in
    :mod:`understory.llm.documents`, so a row that appears twice is not matched against itself.
    """
    text, spans = F.col("row.text"), F.col("spans")
    text_bytes = text_or_empty(text).cast("binary")
    udf_input = F.when(spans.isNotNull(), text_bytes)
    columns = {
        "n_bytes": F.octet_length(text_or_empty(text)).cast("long"),
        "removed_spans": F.coalesce(spans, F.array()),
        "kept_bytes": F.coalesce(
            F.arrow_udf(_join_remaining_bytes, "binary")(udf_input, spans), text_bytes
        ),
        "kept_text": _remaining_text(),
    }
    return with_results(
        docs, _find_repeated_spans(docs, min_bytes, keep_first), columns
    )


def without_repeated_bytes(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove later occurrences of repeated substrings from ``text``, keeping the input columns.

    Matching works as in :func:`remove_repeated_bytes`. Documents that become blank are dropped.
    """
    repeated_spans = _find_repeated_spans(docs, min_bytes, keep_first=True)
    return remove_text_spans(docs, repeated_spans, _remaining_text())


@dataclass(frozen=True)
class _SuffixSortPass:
    """One sort pass over the suffixes that ``length``-byte windows select within ``reach``."""

    length: int
    reach: int
    keep_first: bool

    def findings(self, fragments: DataFrame) -> DataFrame:
        """Return repeated spans, plus spans that need another pass (non-null ``content``)."""
        shared_anchors = checkpoint_and_cleanup(self._shared_anchors(fragments))
        num_suffixes = shared_anchors.agg(F.sum(F.size("anchors"))).first()[0] or 0
        min_buckets = math.ceil(num_suffixes / BUCKET_SUFFIXES)
        num_buckets = max(min_buckets, num_shuffle_partitions(fragments.sparkSession))

        def sort_into_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _build_sorted_runs(_iter_anchor_suffixes(batches, num_buckets))

        def merge_bucket(bucket: pa.Table) -> pa.Table:
            return match_bucket(bucket, self.length, self.reach, self.keep_first)

        sampled = fragments.join(shared_anchors.hint("shuffle_hash"), FRAGMENT_KEY)
        runs = sampled.mapInArrow(sort_into_runs, from_arrow_schema(RUN_SCHEMA))
        by_bucket = runs.repartition(num_buckets, "bucket").groupBy("bucket")
        return by_bucket.applyInArrow(merge_bucket, from_arrow_schema(MATCH_SCHEMA))

    def _shared_anchors(self, fragments: DataFrame) -> DataFrame:
        """Return each fragment's anchors with a non-unique core and their salted ``route`` key."""
        anchored = checkpoint_and_cleanup(
            fragments.mapInArrow(self._anchored, ANCHORED_FRAGMENT_SCHEMA)
        )
        duplicates = filter_duplicate_keys(
            anchored.select(*FRAGMENT_KEY, F.inline("anchors")), "core"
        )
        num_salts = F.ceil(F.col("count") / BUCKET_SUFFIXES)
        route = F.xxhash64("core", F.pmod(F.xxhash64(*FRAGMENT_KEY), num_salts)).alias(
            "route"
        )
        anchor = F.struct(
            "position", "before", "after", route, (num_salts > 1).alias("crowded")
        )
        return duplicates.groupBy(*FRAGMENT_KEY).agg(
            F.collect_set(anchor).alias("anchors")
        )

    def _anchored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            anchors = [
                self._anchors(block) for block in iter_text_blocks(batch["content"])
            ]
            yield batch.select(FRAGMENT_KEY).append_column(
                "anchors", pa.concat_arrays(anchors)
            )

    def _anchors(self, block: TextBlock) -> pa.ListArray:
        """Return each fragment's anchors and how far their windows extend before and after them."""
        index_mask = LOW_BYTE_MASKS[4]
        core_size = self.length - self.reach + 1
        priorities = (
            block.octets & LOW_BYTE_MASKS[min(core_size, 8)]
        ) * GOLDEN_GAMMA & ~index_mask
        packed_keys = priorities | np.arange(len(priorities), dtype=np.uint64)
        minimizers = (sliding_min(packed_keys, self.reach) & index_mask).view(np.int64)

        window_ends = block.offsets[1:] - self.length + 1
        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        splits = np.unique(np.concatenate([change_points, block.offsets, window_ends]))
        fragment_idx = np.searchsorted(block.offsets, splits[:-1], "right") - 1
        valid = splits[:-1] < window_ends[fragment_idx]
        first = splits[:-1][valid]
        last = splits[1:][valid] - 1
        fragment_idx = fragment_idx[valid]

        pos = minimizers[first]
        extents = np.array(
            [pos - block.offsets[fragment_idx], pos - first, last + self.length - pos]
        )
        fields = [
            *extents.astype(np.int32),
            block.hashes(pos, pos + core_size).view(np.int64),
        ]
        offsets = np.searchsorted(fragment_idx, np.arange(len(block) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ANCHOR_FIELDS)
        )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, got {min_bytes}")
    sort_pass = _SuffixSortPass(min_bytes, max(2 * min_bytes // 3, 1), keep_first)
    fragments = _split_into_fragments(docs, min_bytes)
    spans = None
    while spans is None or not fragments.isEmpty():
        results = checkpoint_and_cleanup(sort_pass.findings(fragments))
        new_spans = results.where("content IS NULL").drop("content")
        spans = new_spans if spans is None else spans.unionByName(new_spans)
        unresolved = results.where("content IS NOT NULL")
        fragments = unresolved.select(
            *DOC_KEY, F.col("start").alias("offset"), "content"
        )
        sort_pass = replace(sort_pass, reach=max(sort_pass.reach // REACH_DIVISOR, 1))
    return merge_spans(spans, DOC_KEY)


def _split_into_fragments(docs: DataFrame, window_size: int) -> DataFrame:
    """Split texts into bounded-size fragments so that every window lies in exactly one."""
    eligible_docs = select_keyed_text(docs).where(F.octet_length("text") >= window_size)
    binary_docs = eligible_docs.select(
        *DOC_KEY, F.col("text").cast("binary").alias("content")
    )
    offsets = F.sequence(
        F.lit(0), F.length("content") - window_size, F.lit(FRAGMENT_WINDOWS)
    )
    fragment = F.substring(
        "content", F.col("offset") + 1, FRAGMENT_WINDOWS + window_size - 1
    )
    exploded = binary_docs.withColumn("offset", F.explode(offsets))
    return exploded.select(
        *DOC_KEY, F.col("offset").cast("long"), fragment.alias("content")
    )


def _iter_anchor_suffixes(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[tuple]:
    """Yield (bucket, suffix, reversed preceding bytes, id, tag, position, is_skewed) per anchor."""
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in FRAGMENT_KEY))
        fields = batch["anchors"].flatten().flatten()
        anchors = zip(*(field.to_numpy(zero_copy_only=False) for field in fields))
        counts = batch["anchors"].value_lengths().to_pylist()
        for (doc_id, tag, offset), content, count in zip(
            keys, batch["content"], counts
        ):
            content = content.as_py()
            for pos, before, after, route, is_skewed in itertools.islice(
                anchors, count
            ):
                suffix = content[pos : pos + after]
                context = content[pos - before : pos][::-1]
                metadata = doc_id, tag, offset + int(pos), bool(is_skewed)
                yield int(route) % num_buckets, suffix, context, *metadata


def _build_sorted_runs(suffixes: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Sort suffixes in bounded chunks, producing one front-coded run per bucket for each chunk."""
    while chunk := sorted(itertools.islice(suffixes, BUCKET_SUFFIXES)):
        runs = []
        for bucket, records in itertools.groupby(chunk, itemgetter(0)):
            _, strings, contexts, *metadata = zip(*records)
            runs.append(
                (bucket, *front_code(strings), *front_code(contexts), *metadata)
            )
        yield rows_to_batch(runs, RUN_SCHEMA)


def _remaining_text() -> Column:
    """Return the text with its spans removed. Only texts with spans are sent to the Python UDF."""
    udf_input = F.when(F.isnotnull("spans"), F.col("row.text").cast("binary"))
    return F.coalesce(
        F.arrow_udf(_join_remaining_text, "string")(udf_input, "spans"), "row.text"
    )


def _iter_remaining_segments(
    contents: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for content, removed_spans in zip(contents.to_pylist(), spans.to_pylist()):
        if removed_spans is None:
            yield None
            continue
        starts = [0, *(span["end"] for span in removed_spans)]
        ends = [*(span["start"] for span in removed_spans), len(content)]
        yield [content[start:end] for start, end in zip(starts, ends)]


def _join_remaining_bytes(contents: pa.Array, spans: pa.Array) -> pa.Array:
    remaining = [
        parts and b"".join(parts) for parts in _iter_remaining_segments(contents, spans)
    ]
    return pa.array(remaining, pa.binary())


def _join_remaining_text(contents: pa.Array, spans: pa.Array) -> pa.Array:
    remaining = [
        parts and "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_remaining_segments(contents, spans)
    ]
    return pa.array(remaining, pa.string())
