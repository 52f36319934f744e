"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# Maximum size of a single read, so that a corrupt Content-Length cannot exhaust memory.
READ_BYTES = 1 << 24

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None. The caller must append ``RECORD_END``."""
    fields = {**fields, "Content-Length": len(block)}
    header_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *header_lines]).encode() + RECORD_END + block


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(fields, block)`` for each record in an uncompressed or gzipped archive.

    Field names are lowercased. Each corrupt region yields one record whose block is None. Parsing
    resumes at the next record unless the gzip stream itself is corrupt.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    in_corrupt_region = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                block = _read_block(stream, parse_int64(fields.get("content-length")))
                in_corrupt_region = block is None
                yield fields, block
            elif line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield {}, None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def parse_int64(value: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    if value is None or not re.fullmatch(r"-?[0-9]{1,19}", value):
        return None
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the framing is invalid."""
    header_end = _HEADER_END.search(message)
    if header_end is None:
        return None
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while chunk_header := _CHUNK_START.match(message, offset):
        chunk_size = int(chunk_header[1], 16)
        if chunk_size == 0:
            return b"".join(chunks)
        if not (
            chunk_end := _CHUNK_END.match(message, chunk_header.end() + chunk_size)
        ):
            break
        chunks.append(message[chunk_header.end() : chunk_end.start()])
        offset = chunk_end.end()
    return None


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _read_block(stream: io.BufferedIOBase, length: int | None) -> bytes | None:
    if length is None or length < 0:
        return None
    parts = []
    while length and (part := stream.read(min(length, READ_BYTES))):
        parts.append(part)
        length -= len(part)
    return None if length or stream.readline().strip() else b"".join(parts)
