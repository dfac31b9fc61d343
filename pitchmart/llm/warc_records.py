"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is its own gzip member, allowing random access."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields for the page id and, in revisit records, the id of the original page.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
DEFAULT_TARGET_URI = "about:blank"
COMPRESSION_LEVEL = 6
END_OF_HEADERS = END_OF_RECORD = b"\r\n\r\n"


class Capture(NamedTuple):
    """Identifies a page record. `copy` is its zero-based index among duplicate rows."""

    page_id: int | None
    url: str | None
    copy: int = 0


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Build a response record, or a revisit record with no payload if `original` is given. Output is deterministic."""
    digest = format_warc_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(*capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture.url),
        PAGE_ID: capture.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(*original, digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original.url),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original.page_id,
        }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _serialize_record(
        fields, http_headers if original else http_headers + payload
    )


def build_warcinfo_record(shard: int, file_index: int, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(shard, file_index, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: pitchmart\r\nformat: WARC File Format 1.1\r\n"
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from a decompressed stream. Raises on truncated or corrupt records."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(len(END_OF_RECORD)) != END_OF_RECORD
            or format_warc_digest(block) != fields["warc-block-digest"]
        ):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_page_record(fields, block)


def format_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_page_record(fields: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(END_OF_HEADERS)
    is_response = fields["warc-type"] == "response"
    if is_response and format_warc_digest(payload) != fields["warc-payload-digest"]:
        raise ValueError(
            f"the payload of record {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        fields.get(name.lower()) for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(
            _parse_fields(http_headers.split(b"\r\n")[1:])["content-length"]
        ),
        "payload_digest": fields["warc-payload-digest"].partition(":")[2],
        "payload": payload if is_response else None,
    }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    headers = _serialize_headers(
        "WARC/1.1",
        {
            **fields,
            "WARC-Block-Digest": format_warc_digest(block),
            "Content-Length": len(block),
        },
    )
    return gzip.compress(headers + block + END_OF_RECORD, COMPRESSION_LEVEL, mtime=0)


def _serialize_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + END_OF_HEADERS


def _parse_fields(lines) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else DEFAULT_TARGET_URI
