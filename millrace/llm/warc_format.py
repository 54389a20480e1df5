"""Serialize and parse individual WARC 1.1 records (ISO 28500:2017)."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from millrace.errors import SourceError

VERSION = b"WARC/1.1"
# Standard profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_GZIP = 16 + zlib.MAX_WBITS
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id derived only from ``key_parts``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters for use in a header. A null or empty URL becomes ``about:blank``."""
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def build_http_header(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def build_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block's digest and length. Null fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        VERSION,
        *(
            f"{name}: {value}".encode()
            for name, value in fields.items()
            if value is not None
        ),
    ]
    compressor = zlib.compressobj(wbits=_GZIP)
    return (
        compressor.compress(_LINE_END.join(lines) + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from a decompressed stream. Corruption raises ``SourceError``."""
    while version_line := stream.readline():
        if version_line.rstrip() != VERSION:
            raise SourceError(f"A record starts with {version_line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(_LINE_END):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if (
            digest(block) != fields.get("WARC-Block-Digest")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise SourceError(
                f"Record {fields.get('WARC-Record-ID')} does not match its digest"
            )
        yield fields, block
