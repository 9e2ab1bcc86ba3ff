"""Format and parse WARC 1.1 records (ISO 28500) and CDXJ index lines."""

import json
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Standard profile URI for a revisit whose payload is identical to the referenced record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension header holding the ID of the record's source row.
PAGE_ID_FIELD = "WARC-Page-ID"

_ADDRESS = re.compile(r"https?://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?([^#]*)")
_UNSAFE_IN_FIELD = re.compile(r"[\s\x00-\x1f\x7f]")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is ``None``."""
    header_lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    header_text = "".join(
        ["WARC/1.1\r\n", *header_lines, f"Content-Length: {len(block)}\r\n\r\n"]
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and content block until EOF."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a WARC record")
        headers = _parse_fields(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a WARC record is cut off")
        yield headers, block


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a content block into its HTTP header (``None`` if not HTTP) and raw payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    http_header, _, payload = block.partition(b"\r\n\r\n")
    return http_header.decode("latin-1"), payload


def escape_field_value(text: str) -> str:
    """Percent-encode whitespace and control characters so the value is a single token."""
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), text)


def format_index_line(url: str, date: str, metadata: Mapping[str, object]) -> str:
    """Format a CDXJ line that sorts by site: SURT key (reversed host), timestamp and metadata."""
    key = url.lower()
    if match := _ADDRESS.match(key):
        host, port, path = match.groups("")
        key = f"{','.join(reversed(host.split('.')))}{port}){path or '/'}"
    timestamp = "".join(filter(str.isdigit, date))
    return f"{key} {timestamp} {json.dumps({'url': url, **metadata})}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse a CDXJ line's JSON block. Return ``None`` for blank lines and index header lines."""
    if line.isspace() or line.startswith((b"!meta ", b"!OpenWayback-CDXJ ")):
        return None
    return json.loads(line.split(b" ", 2)[-1])


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    return headers
