"""Serialize and parse WARC files (ISO 28500), uncompressed or with one gzip member per record.

A record's headers are parsed before its content block is read, so unneeded blocks can be skipped
by seeking. This also works for gzip members that have the standard's skip-length field, as ours
do. Other gzip members must be decompressed to find their end, but the output is discarded.
"""

import io
import re
import struct
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

READ_BYTES = 16 << 10
HEADER_READ_BYTES = 512
BLOCK_READ_BYTES = 1 << 20
MAX_HEADER_BYTES = 64 << 20

_BLANK_LINE = b"\r\n\r\n"
_CHUNK_SIZE_RE = re.compile(rb"([0-9A-Fa-f]+)(?:;[^\r]*)?\r\n")
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "sl" (skip-length) extra field: the member size and the uncompressed size.
_GZIP_HEADER = struct.Struct("<4s6xH2sHII")
_GZIP_FIELDS = (_GZIP_MAGIC + b"\x08\x04", 12, b"sl", 8)
_GZIP_TRAILER = struct.Struct("<II")

Headers = dict[str, str]


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one record, percent-encoding line breaks that would otherwise end a header."""
    fields = [f"{name}: {value}" for name, value in headers.items()]
    lines = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own size in the skip-length field."""
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    size = _GZIP_HEADER.size + len(deflated) + _GZIP_TRAILER.size
    header = _GZIP_HEADER.pack(*_GZIP_FIELDS, size, len(record))
    return header + deflated + _GZIP_TRAILER.pack(zlib.crc32(record), len(record))


def scan_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, Headers, Callable[[], bytes]]]:
    """Yield each record's file offset, headers (keyed by lowercase name) and block reader.

    The block reader may be called once, before advancing to the next record. A truncated or
    malformed file raises `ValueError`.
    """
    is_gzip = stream.read(2) == _GZIP_MAGIC
    stream.seek(0)
    reader = _GzipReader(stream) if is_gzip else _UncompressedReader(stream)
    while raw_header := reader.next_head():
        offset = reader.record_offset
        headers = _parse_headers(raw_header)
        reader.unread = int(headers["content-length"])
        yield offset, headers, reader.read_block
        reader.skip_block()


def parse_http_message(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (`None` if not a response) and its dechunked body."""
    header, _, body = block.partition(_BLANK_LINE)
    status_match = re.match(rb"HTTP/\S+ (\d{3})", header)
    if re.search(rb"(?im)^transfer-encoding:\s*chunked", header):
        body = _decode_chunked_body(body)
    return (int(status_match[1]) if status_match else None), body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return `body` unchanged if it is not validly chunked.

    Some crawlers keep the Transfer-Encoding header but store the decoded body.
    """
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_RE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + size])
        offset = size_line.end() + size + 2
    return body


def _parse_headers(raw: bytes) -> Headers:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", raw.decode(errors="replace")).split(
        "\r\n"
    )
    headers: Headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"no WARC record begins with {raw[:40]!r}")
    return headers


class _UncompressedReader:
    """Reads record headers and content blocks from an uncompressed WARC file."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.size = stream.seek(0, io.SEEK_END)
        stream.seek(0)
        self.ahead = b""
        self.unread = 0
        self.record_offset = 0

    def next_head(self) -> bytes:
        """Return the next record's raw header, up to the blank line, or empty bytes at EOF."""
        while not (buffer := self.ahead.lstrip(b"\r\n")):
            self.ahead = self._read(HEADER_READ_BYTES)
            if not self.ahead:
                return b""
        self.record_offset = self._offset_of(buffer)
        while _BLANK_LINE not in buffer:
            if len(buffer) > MAX_HEADER_BYTES:
                raise ValueError(f"endless headers at byte {self.record_offset}")
            buffer += self._read_some(max(HEADER_READ_BYTES, len(buffer)))
        header, _, self.ahead = buffer.partition(_BLANK_LINE)
        return header

    def read_block(self) -> bytes:
        return b"".join(self._rest_of_block())

    def skip_block(self) -> None:
        self._from_ahead()
        if self.unread:
            self._jump_to(self.stream.tell() + self.unread)

    def _from_ahead(self) -> bytes:
        chunk, self.ahead = self.ahead[: self.unread], self.ahead[self.unread :]
        self.unread -= len(chunk)
        return chunk

    def _rest_of_block(self) -> Iterator[bytes]:
        yield self._from_ahead()
        while self.unread:
            chunk = self._read_some(min(self.unread, BLOCK_READ_BYTES))
            self.unread -= len(chunk)
            yield chunk

    def _read_some(self, max_bytes: int) -> bytes:
        if not (chunk := self._read(max_bytes)):
            raise ValueError(f"the record at byte {self.record_offset} is cut short")
        return chunk

    def _jump_to(self, offset: int) -> None:
        if offset > self.size:
            raise ValueError(f"the record at byte {self.record_offset} is cut short")
        self.stream.seek(offset)

    def _read(self, max_bytes: int) -> bytes:
        return self.stream.read(max_bytes)

    def _offset_of(self, buffer: bytes) -> int:
        return self.stream.tell() - len(buffer)


class _GzipReader(_UncompressedReader):
    """Reads records from concatenated gzip members, decompressing on demand."""

    def __init__(self, stream: BinaryIO):
        super().__init__(stream)
        self.inflater = None
        self.compressed = b""
        self.member_start = 0
        self.member_end: int | None = None
        self.member_left = 0

    def skip_block(self) -> None:
        self._from_ahead()
        if (
            self.unread
            and self.member_end
            and self.member_left == self.unread + len(_BLANK_LINE)
        ):
            self._jump_to(self.member_end)
            self.inflater, self.compressed = None, b""
        else:
            deque(self._rest_of_block(), maxlen=0)

    def _read(self, max_bytes: int) -> bytes:
        while self.inflater or self._open_member():
            compressed_chunk = self.compressed or self.stream.read(READ_BYTES)
            chunk = self.inflater.decompress(compressed_chunk, max_bytes)
            self.member_left -= len(chunk)
            self.compressed = self.inflater.unconsumed_tail
            if self.inflater.eof:
                self.inflater, self.compressed = None, self.inflater.unused_data
            elif not compressed_chunk and not chunk:
                raise ValueError(
                    f"the gzip member at byte {self.member_start} is cut short"
                )
            if chunk:
                return chunk
        return b""

    def _open_member(self) -> bool:
        if len(self.compressed) < _GZIP_HEADER.size:
            self.compressed += self.stream.read(READ_BYTES)
        if not self.compressed:
            return False
        self.member_start = self.stream.tell() - len(self.compressed)
        header = self.compressed[: _GZIP_HEADER.size].ljust(_GZIP_HEADER.size)
        *fields, size, self.member_left = _GZIP_HEADER.unpack(header)
        self.member_end = (
            self.member_start + size if tuple(fields) == _GZIP_FIELDS else None
        )
        self.inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        return True

    def _offset_of(self, buffer: bytes) -> int:
        return self.member_start
