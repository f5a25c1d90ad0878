"""Header formatting and chunked stream parsing for WARC 1.1 (ISO 28500) records."""

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
RECORD_END = LINE_END * 2
MAX_LINE_BYTES = 2**24


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative payload length and digest up to the end of the chunk."""

    number: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def format_record_header(fields: dict[str, object]) -> bytes:
    """Serialise the version line, the non-null fields and the blank line that precedes the content block."""
    lines = "".join(
        [f"\r\n{name}: {value}" for name, value in fields.items() if value is not None]
    )
    return VERSION + lines.encode() + RECORD_END


def read_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Chunk]]:
    """Yield ``(fields, chunk)`` for each payload chunk of each record, with header fields keyed by lowercase name.

    The payload of an HTTP message is its raw body, as transmitted. An empty payload yields one empty chunk.
    Raises ``ValueError`` if a record is malformed or truncated, or has a header line longer than ``MAX_LINE_BYTES``.
    """
    while line := _read_line(stream):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record has no valid Content-Length")
        remaining_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            while line := _read_line(stream, remaining_bytes):
                remaining_bytes -= len(line)
                if line.isspace():
                    break
        for chunk in _read_chunks(stream, remaining_bytes, chunk_bytes):
            yield fields, chunk


def _read_line(stream: BinaryIO, max_bytes: int = MAX_LINE_BYTES + 1) -> bytes:
    if (
        len(line := stream.readline(min(max_bytes, MAX_LINE_BYTES + 1)))
        > MAX_LINE_BYTES
    ):
        raise ValueError(
            f"a WARC record has a header line of over {MAX_LINE_BYTES} bytes"
        )
    return line


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := _read_line(stream).decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _read_chunks(
    stream: BinaryIO, payload_bytes: int, chunk_bytes: int
) -> Iterator[Chunk]:
    hasher = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, payload_bytes or 1, chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError("a WARC record is cut off")
        hasher.update(data)
        yield Chunk(chunk_no, end == payload_bytes, data, end, base32(hasher.digest()))
