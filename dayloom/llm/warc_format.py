"""Byte-level serialization and streaming, header-first parsing of WARC records (ISO 28500)."""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip member header whose "sl" extra field holds the compressed and uncompressed sizes, so readers can seek past it.
_SKIPPABLE, _SKIPPABLE_BYTES = "<4s6s6sII", 24
_SKIPPABLE_START = b"\x1f\x8b\x08\x04"
_NO_TIME = b"\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"

_HEADER_CHUNK_BYTES = 1024
_BLOCK_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24


class WarcError(ValueError):
    """Raised when a file is truncated or contains a malformed WARC record."""


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Line breaks in headers are percent-encoded to prevent header injection."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(record: bytes, level: int = 1) -> bytes:
    """Compress a record into a standalone gzip member with its sizes stored in the header."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack("<II", zlib.crc32(record), len(record))
    )
    lengths = _SKIPPABLE_BYTES + len(body), len(record)
    return (
        struct.pack(_SKIPPABLE, _SKIPPABLE_START, _NO_TIME, _SKIP_FIELD, *lengths)
        + body
    )


class _PlainStream:
    """Byte stream over an uncompressed file."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size

    def read(self, max_bytes: int) -> bytes:
        return self._file.read(max_bytes)

    def skip(self, n_bytes: int) -> None:
        self._jump(self._file.tell() + n_bytes)

    def _jump(self, position: int) -> None:
        if position > self._size:
            raise WarcError("the file ends inside a record")
        self._file.seek(position)


class _GzipStream(_PlainStream):
    """Byte stream that lazily decompresses a multi-member gzip file."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        super().__init__(file, size)
        self._inflater, self._input = None, b""
        self._member_end = self._member_left = 0

    def _begin_member(self) -> None:
        self._input += self._file.read(max(_SKIPPABLE_BYTES - len(self._input), 0))
        self._inflater, self._member_left = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if self._input else None
        ), 0
        prefix, _, extra, gzip_size, raw_size = struct.unpack_from(
            _SKIPPABLE, self._input.ljust(_SKIPPABLE_BYTES)
        )
        if (prefix, extra) == (
            _SKIPPABLE_START,
            _SKIP_FIELD,
        ) and gzip_size > _SKIPPABLE_BYTES:
            self._member_end, self._member_left = (
                self._file.tell() - len(self._input) + gzip_size,
                raw_size,
            )

    def read(self, max_bytes: int) -> bytes:
        while True:
            if self._inflater is None:
                self._begin_member()
                if self._inflater is None:
                    return b""
            compressed = self._input or self._file.read(8192)
            chunk = self._inflater.decompress(compressed, max_bytes)
            self._input, self._member_left = (
                self._inflater.unconsumed_tail,
                self._member_left - len(chunk),
            )
            if self._inflater.eof:
                self._inflater, self._input = None, self._inflater.unused_data
            elif not (compressed or chunk):
                raise WarcError("the file ends inside a gzip member")
            if chunk:
                return chunk

    def skip(self, n_bytes: int) -> None:
        if self._inflater is not None and self._member_left == n_bytes + len(
            _BLANK_LINE
        ):
            self._inflater, self._input = None, b""
            return self._jump(self._member_end)
        while n_bytes:
            if not (chunk := self.read(min(n_bytes, _BLOCK_CHUNK_BYTES))):
                raise WarcError("the file ends inside a record")
            n_bytes -= len(chunk)


@dataclass
class Record:
    """A WARC record with parsed ``headers``. Its block is only readable until the iterator advances."""

    headers: dict[str, str]
    _parts: list[bytes]
    _missing: int
    _source: _PlainStream

    def block(self) -> bytes:
        """Read the content block, decompressing it if necessary."""
        while self._missing:
            if not (chunk := self._source.read(min(self._missing, _BLOCK_CHUNK_BYTES))):
                raise WarcError("the file ends inside a record")
            self._parts.append(chunk)
            self._missing -= len(chunk)
        return b"".join(self._parts)


def _parse_headers(raw_headers: bytes) -> tuple[dict[str, str], int]:
    """Return the parsed headers and the content length. Values of repeated headers are joined with commas."""
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    headers, length = {}, ""
    for name, _, value in (line.partition(":") for line in lines):
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
        length = value if name.lower() == "content-length" else length
    if not (version.startswith("WARC/") and length.isdecimal()):
        raise WarcError(
            f"expected a record with a Content-Length, found {raw_headers[:40]!r}"
        )
    return headers, int(length)


def read_records(file: BinaryIO, size: int) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped file of ``size`` bytes.

    Unread blocks are skipped with a seek. In gzip members without size metadata, they are decompressed and discarded
    instead.
    """
    stream = (_GzipStream if file.read(2) == _GZIP_MAGIC else _PlainStream)(file, size)
    file.seek(0)
    buffer = b""
    while True:
        while _BLANK_LINE not in (buffer := buffer.lstrip(b"\r\n")):
            chunk = stream.read(max(_HEADER_CHUNK_BYTES, len(buffer)))
            if not (chunk or buffer):
                return
            if not chunk or len(buffer) > _MAX_HEADER_BYTES:
                raise WarcError("a record's headers have no end")
            buffer += chunk
        raw_headers, _, buffer = buffer.partition(_BLANK_LINE)
        headers, length = _parse_headers(raw_headers)
        record = Record(
            headers, [buffer[:length]], max(length - len(buffer), 0), stream
        )
        buffer = buffer[length:]
        yield record
        if record._missing:
            stream.skip(record._missing)


def split_http(content_type: str | None, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP status line and headers (``None`` if not HTTP) and its undecoded payload."""
    if not (content_type or "").lower().startswith("application/http"):
        return None, block
    separator = re.search(rb"\r?\n\r?\n|\Z", block)
    return block[: separator.start()].decode("latin-1"), block[separator.end() :]


def join_http(http_head: str | None, payload: bytes | None) -> bytes:
    """Rebuild a block from the output of ``split_http``. A null payload is treated as empty."""
    raw_headers = (
        b""
        if http_head is None
        else http_head.encode("latin-1", "replace") + _BLANK_LINE
    )
    return raw_headers + (payload or b"")
