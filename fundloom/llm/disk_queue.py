"""A priority queue of fixed-width tuples that keeps a bounded number in memory and spills the rest to disk.

It is built for induced sorting and relies on its invariants: priorities are small integers with
frequencies known in advance, nothing is pushed to a priority that has already been drained, and
tuples of equal priority are popped in FIFO order. Tuples are rows of four 32-bit integers, the
first of which is the priority, and are pushed and popped in batches.
"""

import posixpath
import uuid
from collections import deque
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fundloom.llm.arrays import changes, run_offsets
from fundloom.llm.task_files import resolve_path

WIDTH = 4
BAND_TUPLES = 1 << 13
READ_TUPLES = 1 << 16

_NOTHING = np.empty((0, WIDTH), np.int32)


@dataclass(frozen=True)
class SpillConfig:
    """A queue's spill directory and the number of tuples it buffers before spilling."""

    folder: str
    tuples_in_memory: int = 1 << 20


class _Extent(NamedTuple):
    """The location of a chunk in a spill file; a `step` of -1 means it is read in reverse."""

    path: str
    offset: int
    size: int
    step: int = 1


class DiskQueue:
    """A disk-backed priority queue that groups priorities into bands.

    A band covers either one frequent priority or adjacent rare ones with few tuples in total. It is stored
    as a list of chunks in insertion order, in memory or on disk, and is sorted when popped.
    """

    def __init__(self, frequencies: np.ndarray, spill: SpillConfig):
        is_frequent = frequencies > BAND_TUPLES
        is_band_start = (
            changes((np.cumsum(frequencies) - frequencies) // BAND_TUPLES) | is_frequent
        )
        band_ids = np.cumsum(is_band_start) - 1
        self._band_of = band_ids.astype(np.min_scalar_type(band_ids[-1]))
        self._is_frequent = is_frequent[is_band_start]
        self._bounds = [*np.flatnonzero(is_band_start).tolist(), len(frequencies)]
        self._chunks: list[deque[np.ndarray | _Extent]] = [
            deque() for _ in self._is_frequent
        ]
        self._spill = spill
        self._system, self._folder = resolve_path(spill.folder)
        self._files: dict[str, pa.NativeFile] = {}
        self._arrivals: list[np.ndarray] = []
        self._waiting = 0
        self._band = 0

    def __enter__(self) -> "DiskQueue":
        return self

    def __exit__(self, *_) -> None:
        for path, file in self._files.items():
            file.close()
            self._system.delete_file(path)

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, preserving insertion order within each priority."""
        self._arrivals.append(tuples)
        self._waiting += len(tuples)
        if self._waiting > self._spill.tuples_in_memory:
            self._distribute()
            self._write_out()

    def reverse(self) -> None:
        """Reverse the order of tuples within each priority. Only call this before the first `pop`."""
        self._distribute()
        self._chunks = [
            deque(map(_reverse_chunk, reversed(chunks))) for chunks in self._chunks
        ]

    def pop(self) -> tuple[np.ndarray, int]:
        """Dequeue a sorted batch of tuples with the smallest priorities; the batch is empty only if the queue is.

        Also returns the minimum priority that may still be pushed.
        """
        self._distribute()
        while not self._chunks[self._band] and self._band + 1 < len(self._chunks):
            self._band += 1
        chunks = self._chunks[self._band]
        is_frequent = self._is_frequent[self._band]
        loaded, count = [_NOTHING], 0
        while chunks and not (is_frequent and count >= READ_TUPLES):
            loaded.append(self._load(chunks.popleft()))
            count += len(loaded[-1])
        tuples, (band_start, band_end) = (
            np.concatenate(loaded),
            self._bounds[self._band : self._band + 2],
        )
        if is_frequent:
            return tuples, band_start
        sort_keys = (tuples[:, 0] - band_start).astype(
            np.min_scalar_type(band_end - band_start)
        )
        return tuples.take(np.argsort(sort_keys, kind="stable"), axis=0), band_end

    def _distribute(self) -> None:
        tuples = np.concatenate([_NOTHING, *self._arrivals])
        self._arrivals = []
        bands = self._band_of.take(tuples[:, 0])
        order = np.argsort(bands, kind="stable")
        bands = bands.take(order)
        for start, stop in pairwise(run_offsets(bands).tolist()):
            self._chunks[bands[start]].append(tuples.take(order[start:stop], axis=0))

    def _write_out(self) -> None:
        path = posixpath.join(self._folder, f"queue-{uuid.uuid4().hex}")
        with self._system.open_output_stream(path, compression=None) as stream:
            for band, chunks in enumerate(self._chunks):
                extents = self._chunks[band] = deque()
                for chunk_type, group in groupby(chunks, type):
                    if chunk_type is _Extent:
                        extents.extend(group)
                    else:
                        extents.append(
                            _Extent(
                                path,
                                stream.tell(),
                                stream.write(np.concatenate([*group]).data),
                            )
                        )
        self._files[path] = self._system.open_input_file(path)
        self._waiting = 0

    def _load(self, chunk: np.ndarray | _Extent) -> np.ndarray:
        if isinstance(chunk, _Extent):
            content = self._files[chunk.path].read_at(chunk.size, chunk.offset)
            return np.frombuffer(content, np.int32).reshape(-1, WIDTH)[:: chunk.step]
        self._waiting -= len(chunk)
        return chunk


def _reverse_chunk(chunk: np.ndarray | _Extent) -> np.ndarray | _Extent:
    return (
        chunk._replace(step=-chunk.step) if isinstance(chunk, _Extent) else chunk[::-1]
    )
