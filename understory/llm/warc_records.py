"""Encode and decode WARC 1.1 response and revisit records, one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header field holding the id of the record's source page.
PAGE_ID_FIELD = "WARC-Page-ID"
# Characters allowed unescaped in a URI, besides letters and digits.
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;=-._~"
UNKNOWN_URI = "about:blank"
HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """A page to archive. For a revisit, ``refers_to`` is the id of the record with its payload."""

    record_id: str
    page_id: int | None
    url: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes
    refers_to: str | None
    refers_to_url: str | None


class Record(NamedTuple):
    """A decoded record. A revisit has no payload, only the digest of the referenced payload."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    date: str
    payload_digest: str
    refers_to: str | None
    payload: bytes | None


def encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL so that it is safe to use in a header line."""
    return quote(url, safe=URI_PUNCTUATION) if url else UNKNOWN_URI


def encode_record(capture: Capture, date: str, compression_level: int) -> bytes:
    """Serialize the capture as a WARC record in a single gzip member."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
        % (capture.payload_bytes, b"" if capture.refers_to else capture.payload)
    )
    fields = {
        "WARC-Type": "revisit" if capture.refers_to else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(capture.url),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(capture.payload_digest)),
        PAGE_ID_FIELD: capture.page_id,
    }
    if capture.refers_to:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": capture.refers_to,
            "WARC-Refers-To-Target-URI": encode_target_uri(capture.refers_to_url),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1{''.join(lines)}".encode()
    return zlib.compress(
        HEADER_TERMINATOR.join([header, block, b""]), compression_level, GZIP_WBITS
    )


def decode_record(member: bytes | memoryview) -> Record:
    """Parse one gzip member. Raises on invalid framing or a payload digest mismatch."""
    header, _, body = zlib.decompress(member, GZIP_WBITS).partition(HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    length = int(fields.get("content-length", 0))
    if not version.startswith("WARC/") or body[length:] != HEADER_TERMINATOR:
        raise ValueError("not a complete WARC record")

    expected_digest = fields["warc-payload-digest"]
    payload = None
    if fields["warc-type"] != "revisit":
        payload = body[body.index(HEADER_TERMINATOR) + len(HEADER_TERMINATOR) : length]
        if _format_digest(hashlib.sha1(payload).digest()) != expected_digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    page_id = fields.get(PAGE_ID_FIELD.lower())
    return Record(
        fields["warc-record-id"],
        fields["warc-type"],
        page_id and int(page_id),
        fields.get("warc-target-uri"),
        fields["warc-date"],
        base64.b32decode(expected_digest.removeprefix("sha1:")).hex(),
        fields.get("warc-refers-to"),
        payload,
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"
