"""Serialise WARC 1.1 records (ISO 28500) and parse them from a byte stream."""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from deedlake.errors import DeedlakeError

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
BLANK_LINE = b"\r\n\r\n"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 20


class WarcError(DeedlakeError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(page: Mapping, original: Mapping | None, date: str) -> bytes:
    """Build a response record for ``page``, or a revisit record if it duplicates ``original``.

    A revisit record omits the payload but keeps the HTTP header, including its Content-Length.
    """
    payload = page["payload"]
    digest = payload_digest(page["payload"])
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + BLANK_LINE


def _format_header(start_line: str, fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", _URI_SAFE_CHARS)


def _record_id(page: Mapping, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    name = f"{page['page_id']} {_target_uri(page)} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the start line of a WARC or HTTP header, keyed by lower-case name."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], Iterator[bytes]]]:
    """Yield (header, fields, block chunks) per record. Consume each block before advancing."""
    while header := _read_header(stream):
        fields = parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise WarcError("A record has no Content-Length")
        yield header, fields, _read_block(stream, int(fields["content-length"]))


def _read_header(stream: BinaryIO) -> bytes:
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES - len(header)):
        is_blank = line in (b"\r\n", b"\n")
        if header and is_blank:
            return bytes(header + line)
        if not is_blank:
            header += line
            if not header.startswith(b"WARC/"):
                raise WarcError("A record does not start with a WARC version")
    if header:
        raise WarcError("A record's head does not end")
    return b""


def _read_block(stream: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _READ_BYTES))):
            raise WarcError("A record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk
