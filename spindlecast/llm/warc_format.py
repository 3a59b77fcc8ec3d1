"""The WARC 1.1 record format (ISO 28500), read and written a chunk at a time inside tasks."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

from spindlecast.errors import SpindlecastError

_MAX_HEAD_BYTES = 4 * 1024**2
_GZIP_FRAMING, _GZIP_LEVEL = 31, 1
_LINE_BREAKS = str.maketrans({"\r": "%0D", "\n": "%0A"})


class MalformedArchiveError(SpindlecastError):
    """An archive is cut off or is no WARC, or a chunk table lacks part of a record."""


class Chunk(NamedTuple):
    """A row of the chunk table. Only chunk 0 of a record has `headers` and, for an HTTP message, `http_head`.

    `payload_bytes` is the size of the whole payload. `digest` is the base32 SHA-1 of the payload up to the end of this
    chunk, so on the `last` one it is the payload's digest. Writing needs neither of those two.
    """

    record_id: str
    chunk_number: int
    headers: dict[str, str] | None
    http_head: bytes | None
    payload_bytes: int
    data: bytes
    digest: str | None = None
    last: bool | None = None


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """The chunks of every record of an uncompressed stream. An empty payload is one empty chunk."""
    while version := stream.readline(64):
        if version.isspace():
            continue
        headers = (
            _parse_fields(_read_head(stream, _MAX_HEAD_BYTES))
            if version.startswith(b"WARC/")
            else {}
        )
        fields = {name.lower(): value for name, value in headers.items()}
        if (
            "warc-record-id" not in fields
            or not fields.get("content-length", "").isdecimal()
        ):
            raise MalformedArchiveError(
                f"expected a record with an id and a length at {version!r}"
            )
        record_id = fields["warc-record-id"]
        block_bytes = int(fields["content-length"])
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_head = (
            _read_head(stream, min(block_bytes, _MAX_HEAD_BYTES)) if is_http else None
        )
        left = size = block_bytes - len(http_head or b"")
        digest = hashlib.sha1()
        for number in range(max(-(-size // chunk_bytes), 1)):
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise MalformedArchiveError(f"record {record_id} is cut off")
            left -= len(data)
            digest.update(data)
            yield Chunk(
                record_id,
                number,
                headers,
                http_head,
                size,
                data,
                base64.b32encode(digest.digest()).decode(),
                not left,
            )
            headers = http_head = None


def write_record(first: Chunk, following: Iterator[Chunk], stream: BinaryIO) -> None:
    """Write the record that starts with `first` as one gzip member, taking its other chunks from `following`."""
    head = first.http_head or b""
    chunk = first
    left = first.payload_bytes
    fields = {
        "WARC-Record-ID": first.record_id,
        **dict(first.headers or {}),
        "Content-Length": str(len(head) + left),
    }
    lines = {
        name.lower(): f"{name}: {value.translate(_LINE_BREAKS)}\r\n"
        for name, value in fields.items()
        if value
    }
    packer = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
    stream.write(
        packer.compress(f"WARC/1.1\r\n{''.join(lines.values())}\r\n".encode() + head)
    )
    for number in count():
        if (
            chunk is None
            or chunk[:2] != (first.record_id, number)
            or len(chunk.data) > left
        ):
            raise MalformedArchiveError(
                f"chunk {number} of record {first.record_id} is missing or too long"
            )
        stream.write(packer.compress(chunk.data))
        if not (left := left - len(chunk.data)):
            break
        chunk = next(following, None)
    stream.write(packer.compress(b"\r\n\r\n") + packer.flush())


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """The lines up to and including a blank one, or `limit` bytes if that is less."""
    head = bytearray()
    while len(head) < limit:
        line = stream.readline(limit - len(head))
        if not line:
            raise MalformedArchiveError("a header is cut off")
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_fields(head: bytes) -> dict[str, str]:
    """Folded lines are unfolded, and the values of a repeated field are joined by commas."""
    fields = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields
