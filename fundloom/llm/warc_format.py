"""Encode WARC records (ISO 28500) as one gzip member each, and read them starting from any byte offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW_BITS = 31
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is required.
MAX_STORED_BLOCK_BYTES = 65535
BUFFER_BYTES = 1 << 20
INFLATE_BYTES = 8 << 10

_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when no valid record is found at an expected record boundary."""


class Record(NamedTuple):
    """A WARC record, with the byte range of its gzip member and its headers keyed by lowercase name."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_gzip_member(
    headers: Mapping[str, str], block: bytes, level: int = 4
) -> bytes:
    """Serialize a WARC record as a single gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        GZIP_WINDOW_BITS,
    )


class ArchiveReader:
    """Buffered reader for byte-range splits of a gzipped WARC archive."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_offset = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in the byte range [start, stop).

        Splits that partition a file yield each record exactly once. Each split also verifies that the next
        one will accept the following record, so corruption is always reported and never silently skipped.
        """
        offset = (
            next(filter(self._starts_record, self._magic_offsets(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < min(stop, self._size) and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if not self._starts_record(offset):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or shortly after byte {offset}"
            )

    def _magic_offsets(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, INFLATE_BYTES):
            content = self._read(
                chunk_start,
                min(INFLATE_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1,
            )
            match_index = -1
            while (match_index := content.find(GZIP_MAGIC, match_index + 1)) >= 0:
                yield chunk_start + match_index

    def _starts_record(self, offset: int) -> bool:
        """Return whether consecutive valid records from `offset` span more than a stored block or reach EOF.

        One valid record is not enough: a payload may itself be an archive, which deflate stores verbatim.
        """
        lookahead_end = min(offset + MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (record := self._record_at(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _record_at(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(GZIP_WINDOW_BITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            compressed = self._read(end, INFLATE_BYTES)
            end += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not content.startswith(
                _VERSION_PREFIX[: len(content)]
            ):
                return None
        raw_headers, _, body = bytes(content).partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not length.isdecimal()
            or body[int(length) :] != _BLANK_LINE
        ):
            return None
        return Record(
            offset, end - len(decompressor.unused_data), headers, body[: int(length)]
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        if (
            not self._buffer_offset
            <= offset
            <= self._buffer_offset + len(self._buffer) - size
        ):
            self._buffer, self._buffer_offset = (
                self._file.read_at(BUFFER_BYTES, offset),
                offset,
            )
        start = offset - self._buffer_offset
        return self._buffer[start : start + size]


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining the values of repeated headers with commas."""
    headers = {}
    for line in (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
