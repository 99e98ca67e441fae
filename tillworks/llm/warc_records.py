"""Serialization and parsing of WARC 1.1 (ISO 28500) web page records, gzipped per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
# The standard profile URI for a revisit whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "urn:tillworks:no-url"
COMPRESSION_LEVEL = 6
PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's content does not match its headers or manifests."""


def sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _escape_target_uri(url: str) -> str:
    """Percent-encode the URL characters that would break a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url) or UNKNOWN_URL


def _format_record_id(page_id: int, date: str, digest: str) -> str:
    return f"<urn:tillworks:{date}:{digest}:{page_id}>"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rstrip(">").rpartition(":")[2])


def _serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a record as a gzip member, with no timestamp or file name for determinism."""
    headers = headers | {
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Length": len(block),
    }
    header_lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items()
    ).encode()
    record = b"".join((VERSION, header_lines, BLANK_LINE, block, BLANK_LINE))
    return zlib.compress(record, COMPRESSION_LEVEL, 16 + zlib.MAX_WBITS)


def build_warcinfo_record(label: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:tillworks:{date}:{label}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tillworks\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int, url: str, payload: bytes, date: str, original: dict | None
) -> bytes:
    """Build a response, or a revisit with no payload if ``original`` (page_id, url) is given."""
    digest = sha1(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page_id, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original["page_id"], date, digest),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return _serialize_record(
        headers,
        http_headers % len(payload) + BLANK_LINE + (b"" if original else payload),
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block from an uncompressed stream, verifying its digest."""
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        has_valid_framing = (
            version == VERSION and stream.read(len(BLANK_LINE)) == BLANK_LINE
        )
        if (
            not has_valid_framing
            or headers.get("WARC-Block-Digest") != f"sha1:{sha1(block)}"
        ):
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} is damaged"
            )
        yield headers, block


def read_page(headers: dict[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into a dict matching ``PAGE_SCHEMA``."""
    http_headers, _, payload = block.partition(BLANK_LINE)
    is_revisit = headers["WARC-Type"] == "revisit"
    url = headers["WARC-Target-URI"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not is_revisit and digest != sha1(payload):
        raise CorruptArchiveError(
            f"the payload of {headers['WARC-Record-ID']} is damaged"
        )
    return {
        "page_id": _parse_page_id(headers["WARC-Record-ID"]),
        "url": None if url == UNKNOWN_URL else url,
        "record_type": headers["WARC-Type"],
        "refers_to": _parse_page_id(headers["WARC-Refers-To"]) if is_revisit else None,
        "payload_bytes": int(http_headers.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }
