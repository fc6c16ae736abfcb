"""Tests for WARC round trips, file format and coalesced reads, using synthetic pages."""

import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from tests.llm.support import random_text, rows_of, with_conflicting_columns
from understory.functions.batches import small_frame
from understory.llm import warc
from understory.llm.warc_records import (
    GZIP_WBITS,
    Capture,
    decode_record,
    encode_record,
)


def make_pages_df(spark, rows):
    df = small_frame(spark, rows, "page_id long, url string, html string").repartition(
        2
    )
    return with_conflicting_columns(df).selectExpr("*", "0 AS payload", "0 AS last")


def test_selected_records_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 6_000)
    monkeypatch.setattr(warc, "RANGE_BYTES", 2_000)
    htmls = [None, "", "\r\n\r\nWARC/1.1\r\n\r\n", random_text(0, 200_000)]
    htmls += [random_text(seed, 40) for seed in range(50)]
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    archive_dir = tmp_path / "a folder"
    warc.write_archive(make_pages_df(spark, rows), str(archive_dir))

    selected = warc.read_index(spark, str(archive_dir)).where("url NOT LIKE '%7'")
    payloads = {
        row["page_id"]: row["payload"]
        for row in rows_of(warc.read_warc_records(selected))
    }
    assert payloads == {n: (html or "").encode() for n, _, html in rows if n % 10 != 7}
    for entry in rows_of(selected):
        assert (
            entry["payload_digest"]
            == hashlib.sha1(payloads[entry["page_id"]]).hexdigest()
        )

    files = list((archive_dir / "warc").iterdir())
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 2 and decompressed.count(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) == len(rows)


@pytest.mark.usefixtures("any_size")
def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(n, f"http://example.com/{n}", large_html) for n in range(90)]
    rows += [
        rows[89],
        rows[0],
        (None, None, large_html),
        (200, "a b\r\nX: y", small_html),
        (201, "", small_html),
    ]
    records = warc.read_warc_records(
        warc.write_archive(make_pages_df(spark, rows), str(tmp_path))
    )
    actual = rows_of(warc.with_original_response(records, "page_id", "payload"))

    responses = [row for row in actual if row["record_type"] == "response"]
    assert Counter(row["page_id"] for row in responses) == {89: 2, 200: 1, 201: 1}
    assert {row["url"] for row in responses} > {"a%20b%0D%0AX:%20y", "about:blank"}
    revisits = [
        (row["payload"], row["original"]) for row in actual if row not in responses
    ]
    assert revisits == [(None, {"page_id": 89, "payload": large_html.encode()})] * 91


def test_coalesces_nearby_byte_ranges(monkeypatch):
    monkeypatch.setattr(warc, "GAP_BYTES", 10)
    monkeypatch.setattr(warc, "RANGE_BYTES", 100)
    reads = [[(0, 5), (5, 5), (20, 5)], [(36, 90), (126, 10)], [(136, 1), (136, 1)]]
    assert (
        list(warc.coalesce_ranges(byte_range for read in reads for byte_range in read))
        == reads
    )


def test_raises_on_payload_digest_mismatch():
    capture = Capture(
        "<urn:x>", 1, None, hashlib.sha1(b"abc").hexdigest(), 3, b"abc", None, None
    )
    record = gzip.decompress(encode_record(capture, "2020-01-01T00:00:00Z", 1))
    with pytest.raises(ValueError, match="digest"):
        decode_record(zlib.compress(record.replace(b"abc", b"abd"), 1, GZIP_WBITS))


def test_handles_empty_input(spark, tmp_path):
    assert (
        rows_of(
            warc.read_warc_records(
                warc.write_archive(make_pages_df(spark, []), str(tmp_path))
            )
        )
        == []
    )
