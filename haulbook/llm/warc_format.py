"""Streaming reader and writer for WARC 1.1 that avoid buffering whole records in memory."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WBITS = 31


class WarcError(ValueError):
    """Raised when an archive is malformed or truncated."""


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative size and SHA-1 through this chunk.

    Headers are set only on a record's last chunk and are keyed by lowercase name.
    """

    record_id: str | None
    chunk_number: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool
    warc_headers: dict[str, str] | None
    http_headers: dict[str, str] | None


def format_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header block, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def write_record(
    out: BinaryIO,
    fields: Mapping[str, object],
    length: int,
    block: Iterable[bytes],
    level: int,
) -> None:
    """Write a record as its own gzip member. ``block`` must yield ``length`` bytes in total."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    out.write(
        compressor.compress(
            format_header_block("WARC/1.1", {**fields, "Content-Length": length})
        )
    )
    for chunk in block:
        out.write(compressor.compress(chunk))
    out.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def _read_fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or ``limit`` bytes; return the fields and the byte count."""
    fields: dict[str, str] = {}
    name, bytes_read = None, 0
    while line := stream.readline(min(limit, _MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return fields, bytes_read
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        elif ":" in text:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if bytes_read < limit:
        raise WarcError("a header does not end")
    return fields, bytes_read


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record's chunks from an uncompressed stream. An empty payload yields one chunk."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"a record begins with {line[:40]!r}")
        warc_headers, _ = _read_fields(stream, _MAX_HEADER_BYTES + 1)
        if not warc_headers.get("content-length", "").isdecimal():
            raise WarcError("a record has no valid Content-Length")
        size = int(warc_headers["content-length"])
        http_headers = {}
        if warc_headers.get("content-type", "").startswith("application/http"):
            http_headers, header_bytes = _read_fields(stream, size)
            size -= header_bytes
        digest = hashlib.sha1()
        for chunk_number, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(size, start + chunk_bytes)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise WarcError("a record is cut short")
            digest.update(data)
            running_digest = base64.b32encode(digest.digest()).decode()
            headers = (warc_headers, http_headers) if end == size else (None, None)
            yield Chunk(
                warc_headers.get("warc-record-id"),
                chunk_number,
                data,
                end,
                running_digest,
                end == size,
                *headers,
            )
