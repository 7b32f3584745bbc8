"""Token file format: independent Zstandard frames, a document index and a trailing seek table.

The layout follows the Zstandard seekable format, so `zstd -d` outputs the raw little-endian token ids.

    data frames     compressed independently; a document never spans frames
    index frame     skippable: tag, bytes per id, checksum, then (doc_id, n_tokens) by ascending doc_id
    seek table      skippable: (compressed size, size, checksum) for each frame, count, flags, magic

Checksums are the low 32 bits of the XXH64 hash of the uncompressed content.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from fundloom.llm import arrays

# Magic numbers and checksum flag of the seekable format; the index uses a separate skippable-frame magic number.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
INDEX_MAGIC = 0x184D2A50
INDEX_TAG = b"TOK1"

_SKIPPABLE_HEADER = struct.Struct("<II")
_INDEX_HEADER = struct.Struct("<4sII")
_FOOTER = struct.Struct("<IBI")
_ENTRY_BYTES = 12


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated, corrupt or in an unexpected format."""


def _checksum(content) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def write_token_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    frame_bytes: int,
) -> np.ndarray:
    """Write batches of (doc ids, token ids, offsets) and return the index. Requires at least one batch."""
    compressor = zstandard.ZstdCompressor(level=1)
    entries, index = [], []
    for doc_ids, token_ids, offsets in batches:
        index.append(np.column_stack((doc_ids, np.diff(offsets))))
        for chunk in arrays.chunk_slices(
            np.diff(offsets) * token_ids.itemsize, frame_bytes
        ):
            content = token_ids[offsets[chunk.start] : offsets[chunk.stop]].tobytes()
            entries.append(
                (
                    stream.write(compressor.compress(content)),
                    len(content),
                    _checksum(content),
                )
            )
    index = np.concatenate(index).astype("<i8")
    header = _INDEX_HEADER.pack(INDEX_TAG, token_ids.itemsize, _checksum(index))
    entries.append(
        (
            stream.write(_skippable_frame(INDEX_MAGIC, header + index.tobytes())),
            0,
            _checksum(b""),
        )
    )
    footer = _FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    stream.write(
        _skippable_frame(SEEK_TABLE_MAGIC, np.array(entries, "<u4").tobytes() + footer)
    )
    return index


class TokenFile:
    """Token file reader. Loads the seek table and index on open; each document lookup then reads one frame."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._entries = self._read_seek_table()
        self._frame_offsets = arrays.lengths_to_offsets(self._entries[:, 0])
        index_frame = self._raw_frame(len(self._entries) - 1)[_SKIPPABLE_HEADER.size :]
        tag, id_bytes, checksum = _INDEX_HEADER.unpack_from(
            index_frame.ljust(_INDEX_HEADER.size)
        )
        if tag != INDEX_TAG or checksum != _checksum(index_frame[_INDEX_HEADER.size :]):
            raise CorruptTokenFile("The document index is damaged")
        self.doc_ids, lengths = (
            np.frombuffer(index_frame, "<i8", offset=_INDEX_HEADER.size)
            .reshape(-1, 2)
            .T
        )
        self.offsets = arrays.lengths_to_offsets(lengths)
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._frame_starts = arrays.lengths_to_offsets(self._entries[:, 1]) // id_bytes

    def documents(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids of the documents at the given index rows, which must be in ascending order."""
        cached_frame = None
        for row, frame in zip(
            rows, np.searchsorted(self._frame_starts, self.offsets[rows], "right") - 1
        ):
            if frame != cached_frame:
                cached_frame = frame
                token_ids = self._frame(frame)
            start, stop = self.offsets[row : row + 2] - self._frame_starts[frame]
            yield token_ids[start:stop]

    def _read_seek_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(self._file.read_at(_FOOTER.size, end))
            if end > 0
            else (0, 0, 0)
        )
        if (flags, magic) != (
            HAS_CHECKSUMS,
            SEEKABLE_MAGIC,
        ) or not 0 < n_frames * _ENTRY_BYTES <= end:
            raise CorruptTokenFile("There is no seek table at the end of the file")
        table = self._file.read_at(
            n_frames * _ENTRY_BYTES, end - n_frames * _ENTRY_BYTES
        )
        return np.frombuffer(table, "<u4").reshape(-1, 3)

    def _raw_frame(self, frame: int) -> bytes:
        return self._file.read_at(self._entries[frame, 0], self._frame_offsets[frame])

    def _frame(self, frame: int) -> np.ndarray:
        try:
            content = zstandard.decompress(self._raw_frame(frame))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(f"Frame {frame} cannot be decompressed") from error
        if [len(content), _checksum(content)] != self._entries[frame, 1:].tolist():
            raise CorruptTokenFile(f"Frame {frame} fails its checksum")
        return np.frombuffer(content, self._id_type)
