"""Serialization and parsing of WARC records (ISO 28500) and the HTTP messages in their blocks (RFC 9112)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

UNREADABLE = "unreadable"
BAD_DIGEST = "bad_digest"
BAD_FRAMING = "bad_framing"

_RECORD_TERMINATOR = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b"
_MEMBER_START_PATTERN = re.compile(_GZIP_MAGIC + b"\x08")
_READ_BYTES = 2**14
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
# Some writers terminate records with nonstandard whitespace, or omit the terminator.
_LENIENT_END_PATTERN = re.compile(rb"\s*(?:WARC/1\.|\Z)")
_LENIENT_END_BYTES = 16
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\n]*|\r?)\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")
_SHA1_PATTERN = re.compile(r"sha1:[A-Z2-7]{32}")


class Record(NamedTuple):
    """A physical WARC record as stored in a file. Header names are lowercase."""

    headers: dict[str, str]
    block: bytes | None
    fault: str | None


class _CorruptGzipMemberError(Exception):
    """The gzip member at offset ``start`` is corrupt or truncated."""

    def __init__(self, start: int):
        self.start = start


def sha1_label(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def build_gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek to it without decompressing the others."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip_compress(
        b"".join([header_text.encode(), _RECORD_TERMINATOR, block, _RECORD_TERMINATOR])
    )


def gzip_compress(data: bytes) -> bytes:
    return zlib.compress(data, zlib.Z_BEST_SPEED, _GZIP_WBITS)


def read_records(content: memoryview) -> Iterator[Record]:
    """Yield the records of a plain or gzipped WARC file.

    Each unparseable byte range yields an ``unreadable`` record, and parsing resumes at the next record. The same
    applies to a record with an incorrect Content-Length, so the records after it are not lost. After a decompression
    error, parsing resumes at the next gzip member.
    """
    error_reported = False
    while True:
        try:
            for record in _parse_records(_decompress_members(content)):
                error_reported = record.fault == UNREADABLE
                yield record
            return
        except _CorruptGzipMemberError as error:
            if not error_reported:
                yield Record({}, None, UNREADABLE)
            if not (
                next_member := _MEMBER_START_PATTERN.search(content, error.start + 1)
            ):
                return
            content, error_reported = content[next_member.start() :], True


def _parse_records(chunks: Iterator[bytes]) -> Iterator[Record]:
    buffer = bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def find(marker: bytes) -> int:
        start = 0
        while (offset := buffer.find(marker, start)) < 0:
            start = max(len(buffer) - len(marker), 0)
            if not read_more():
                break
        return offset

    def peek(start: int, size: int) -> bytearray:
        while len(buffer) < start + size and read_more():
            pass
        return buffer[start : start + size]

    def record_ends_at(end: int) -> bool:
        if peek(end, len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR:
            return True
        return len(buffer) >= end and bool(
            _LENIENT_END_PATTERN.match(peek(end, _LENIENT_END_BYTES))
        )

    in_corrupt_record = False
    while (start := find(_VERSION_PREFIX)) >= 0:
        if not in_corrupt_record and buffer[:start].strip():
            yield Record({}, None, UNREADABLE)
        del buffer[:start]
        in_corrupt_record = False
        if (header_end := find(_RECORD_TERMINATOR)) < 0:
            break
        headers = _parse_headers(buffer[:header_end])
        if not _CONTENT_LENGTH_PATTERN.fullmatch(headers.get("content-length", "")):
            del buffer[:1]
            continue
        block_start = header_end + len(_RECORD_TERMINATOR)
        end = block_start + int(headers["content-length"])
        if record_ends_at(end):
            yield _verify_record(headers, bytes(buffer[block_start:end]))
            del buffer[:end]
        else:
            yield Record(headers, None, UNREADABLE)
            del buffer[:block_start]
            in_corrupt_record = True
    if not in_corrupt_record and buffer.strip():
        yield Record({}, None, UNREADABLE)


def _decompress_members(content: memoryview) -> Iterator[bytes]:
    chunks = (
        bytes(content[start : start + _READ_BYTES])
        for start in range(0, len(content), _READ_BYTES)
    )
    if bytes(content[:2]) != _GZIP_MAGIC:
        yield from chunks
        return
    decompressor = None
    member_start = 0
    bytes_read = 0
    for data in chunks:
        bytes_read += len(data)
        while data:
            if not decompressor:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                member_start = bytes_read - len(data)
            try:
                yield decompressor.decompress(data)
            except zlib.error as error:
                raise _CorruptGzipMemberError(member_start) from error
            data = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise _CorruptGzipMemberError(member_start)


def _parse_headers(raw_headers: bytearray) -> dict[str, str]:
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


def _verify_record(headers: dict[str, str], block: bytes) -> Record:
    declared_digest = headers.get("warc-block-digest", "")
    if _SHA1_PATTERN.fullmatch(declared_digest) and declared_digest != sha1_label(
        block
    ):
        return Record(headers, None, BAD_DIGEST)
    return Record(headers, block, None)


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
        + _RECORD_TERMINATOR
    )
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            headers,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0" + _RECORD_TERMINATOR,
        ]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body without chunk sizes, extensions or trailers, or None if the framing is malformed."""
    if not (header_end := _HEADER_END_PATTERN.search(message)):
        return None
    offset = header_end.end()
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while size_line := _CHUNK_SIZE_PATTERN.match(message, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = min(size_line.end() + size, len(message))
        if not (line_end := _CHUNK_END_PATTERN.match(message, end)):
            break
        chunks.append(message[size_line.end() : end])
        offset = line_end.end()
    return None
