"""Indexed WARC archives that can be read without a full scan.

Writing produces ``.warc.gz`` files and a Parquet index with each record's file, offset, length, URL
and digest. To read, select index rows with any filter or join: their byte ranges are sorted and
nearby ranges are coalesced, so read cost is proportional to the size of the selection.

Tasks access the files through ``pyarrow.fs``, so the folder must be on a filesystem it supports.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from understory.llm.arrays import arrow_schema, batch_rows, rows_to_batch
from understory.llm.documents import text_or_empty
from understory.llm.frames import checkpoint_and_cleanup
from understory.llm.warc_records import (
    Capture,
    decode_record,
    encode_record,
    encode_target_uri,
)
from understory.operators.sizing import num_shuffle_partitions
from understory.operators.skew import lookup_join, salted_join
from understory.sources.folders import (
    get_qualified_uri,
    read_table,
    write_and_read_back,
)

# A task buffers one compressed file, or one byte range and its records, at a time.
FILE_BYTES = 64 << 20
RANGE_BYTES = 2 << 20
# Reading through a gap of this size is cheaper than issuing another request.
GAP_BYTES = 64 << 10

INDEX_SCHEMA = (
    "file string, offset long, length long, url string, payload_digest string, "
    "record_id string, record_type string, page_id long"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to string, payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    date: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    id is written as a response and the others as revisits. Null ids sort first, and ties go to the
    URL that sorts last. Null html is treated as empty, and a null or empty URL as "about:blank".
    Duplicate rows produce duplicate records, and other columns are ignored. ``date`` is the capture
    timestamp and defaults to now.

    Files are written atomically and named by content hash, so a retried task overwrites its own
    output. The index is committed last, and only the records it lists belong to the archive.
    """
    warc_uri = get_qualified_uri(pages.sparkSession, f"{folder}/warc")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = arrow_schema(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, entries = bytearray(), []
        for capture in itertools.starmap(Capture, batch_rows(batches)):
            member = encode_record(capture, timestamp, compression_level)
            metadata = (
                encode_target_uri(capture.url),
                capture.payload_digest,
                capture.record_id,
            )
            record_type = "revisit" if capture.refers_to else "response"
            entries.append(
                (len(content), len(member), *metadata, record_type, capture.page_id)
            )
            content += member
            if len(content) >= FILE_BYTES:
                yield _write_warc_file(warc_uri, content, entries, schema)
                content, entries = bytearray(), []
        if entries:
            yield _write_warc_file(warc_uri, content, entries, schema)

    return write_and_read_back(
        _build_captures(pages, min_revisit_bytes).mapInArrow(
            write_partition, INDEX_SCHEMA
        ),
        f"{folder}/index",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of an archive written by :func:`write_archive`."""
    return read_table(spark, f"{folder}/index", INDEX_SCHEMA)


def read_warc_records(index_df: DataFrame) -> DataFrame:
    """Read the record for each index row, verifying every payload against its digest."""
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, entries in itertools.groupby(
            batch_rows(batches), key=lambda entry: entry[0]
        ):
            fs, path = FileSystem.from_uri(file)
            with fs.open_input_file(path) as archive:
                for ranges in coalesce_ranges(entry[1:] for entry in entries):
                    start, end = ranges[0][0], max(map(sum, ranges))
                    buffer = memoryview(archive.read_at(end - start, start))
                    members = (
                        buffer[offset - start :][:length] for offset, length in ranges
                    )
                    yield rows_to_batch(list(map(decode_record, members)), schema)

    offset_bucket = F.expr(f"offset DIV {RANGE_BYTES}")
    entries = index_df.select("file", "offset", "length")
    partitioned = entries.repartition(
        num_shuffle_partitions(index_df.sparkSession), "file", offset_bucket
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def with_original_response(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to each revisit, with the ``columns`` of the referenced response.

    The struct is null if that response is not in ``records``. ``records`` is read several times, so
    a large selection should be materialized first.
    """
    referenced_ids = records.selectExpr("refers_to AS record_id").distinct()
    originals = records.join(referenced_ids, "record_id").groupBy(
        F.col("record_id").alias("refers_to")
    )
    lookup = checkpoint_and_cleanup(
        originals.agg(F.first(F.struct(*columns)).alias("original"))
    )
    revisits = salted_join(
        records.where("refers_to IS NOT NULL"), lookup, ["refers_to"], "left"
    )
    return records.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) pairs into size-bounded reads with only small gaps."""
    group = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > GAP_BYTES or offset - group[0][0] >= RANGE_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
        F.length(payload).alias("payload_bytes"),
    )
    large_captures = captures.where(F.col("payload_bytes") >= min_revisit_bytes)
    canonical = F.max(F.struct("page_id", "url")).alias("last")
    duplicates = (
        large_captures.groupBy("payload_digest")
        .agg(canonical, F.count("*").alias("n"))
        .where("n > 1")
    )
    joined = lookup_join(
        captures, checkpoint_and_cleanup(duplicates), ["payload_digest"], "left"
    )

    is_revisit = F.col("last") != F.struct("page_id", "url")
    columns = {
        "record_id": _record_id("page_id", "url"),
        "refers_to": F.when(is_revisit, _record_id("last.page_id", "last.url")),
        "refers_to_url": F.col("last.url"),
    }
    return joined.withColumns(columns).select(*Capture._fields)


def _record_id(page_id: str, url_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference a response that is not yet written."""
    hex_digest = F.md5(F.to_json(F.struct(page_id, url_col, "payload_digest")))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write_warc_file(
    warc_uri: str, content: bytes, entries: list[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    filename = f"{hashlib.sha1(content).hexdigest()}.warc.gz"
    fs, folder = FileSystem.from_uri(warc_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as archive:
        archive.write(content)
    fs.move(temp_path, f"{folder}/{filename}")
    return rows_to_batch(
        [(f"{warc_uri}/{filename}", *entry) for entry in entries], schema
    )
