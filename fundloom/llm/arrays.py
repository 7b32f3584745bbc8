"""Small numpy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of several items starts when they are laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Mark the first value, and every value that differs from the one before."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def chunk_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence of items into slices that exceed `budget` by one item at most."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // budget).tolist()
    ):
        yield slice(start, stop)


def text_chunk_slices(
    texts: pa.Array, budget: int, bytes_per_row: int = 16
) -> Iterator[slice]:
    """Cut a column of texts into slices of about `budget` bytes."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + bytes_per_row, budget
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and the offsets of its rows in them."""
    texts = texts.cast(pa.large_binary())
    _, bounds, content = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, without copying. Offsets count items of `content`."""
    bounds = pa.array(offsets * content.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(content)]
    )


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column without nulls, and the offsets of its rows in them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def list_column(values, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of `flat_values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch(
    batches: Iterable[pa.RecordBatch], text: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of batches into ones with about `budget` bytes in the column `text`."""
    held, size = [], 0
    for batch in batches:
        for part in text_chunk_slices(batch[text], max(1, budget // 8)):
            held.append(batch[part])
            size += held[-1][text].nbytes
            if size >= budget:
                full, held, size = pa.concat_batches(held), [], 0
                yield full
    if held:
        yield pa.concat_batches(held)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Lists of non-negative 32-bit integers as a binary column, at seven bits a byte with the lowest first."""
    starts = lengths_to_offsets(
        sum((values >> shift > 0 for shift in range(7, 32, 7)), np.uint8(1))
    )
    content = np.empty(starts[-1], np.uint8)
    places = starts[:-1]
    while len(values):
        goes_on = values > 0x7F
        content[places] = values.astype(np.uint8) & 0x7F | goes_on.view(np.uint8) << 7
        values, places = values[goes_on] >> 7, places[goes_on] + 1
    return binary_column(content, starts[offsets])


def decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `varint_column`."""
    content, offsets = flatten_bytes(column)
    ends = np.flatnonzero(content < 0x80)
    values = content[ends].astype(np.int32)
    longer = np.flatnonzero(content[ends - 1] > 0x7F)
    back = 1
    while len(longer):
        values[longer] = values[longer] << 7 | content[ends[longer] - back] & 0x7F
        back += 1
        longer = longer[content[ends[longer] - back] > 0x7F]
    return values, np.searchsorted(ends, offsets)


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Some columns of a batch as numpy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Stream the groups of a partition that is sorted by `key`, each as a series of batches."""

    def parts() -> Iterator[tuple]:
        for batch in batches:
            (keys,) = numbers(batch, key)
            for start, stop in pairwise(run_offsets(keys).tolist()):
                yield keys[start], batch[start:stop]

    for _, group in groupby(parts(), itemgetter(0)):
        yield map(itemgetter(1), group)
