"""Split texts into overlapping pieces keyed by minimizer, so that identical windows share a key.

A *window* is a fixed-length substring. Its *anchor* is its minimizer: the minimum hash over its
substrings of `anchor_bytes` bytes. The anchor depends only on the window's content, and adjacent
windows usually share it. A *piece* is a run of consecutive windows with the same anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fundloom.llm.arrays import changes
from fundloom.llm.hashing import GOLDEN_GAMMA, mix

CHUNK_WINDOWS = 1 << 15
# Split pieces at multiples of this many windows from their start, to bound their size in periodic text.
PIECE_WINDOWS = 256

_PLACE_BITS = np.uint64(0xFFFFFFFF)


class Pieces(NamedTuple):
    """Parallel arrays with one entry per piece.

    A piece is `periodic` if its anchor position changes. Only periodic pieces can contain duplicate windows.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def cut(
    content: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Pieces:
    """Split the concatenated texts in `content` so that each window belongs to exactly one piece."""
    empty = Pieces(
        *(
            np.empty(0, dtype)
            for dtype in (np.int32, np.int32, np.int32, np.int64, bool)
        )
    )
    return Pieces(
        *map(
            np.concatenate,
            zip(empty, *_split_into_pieces(content, offsets, window, anchor_bytes)),
        )
    )


def _split_into_pieces(
    content: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[Pieces]:
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    row_bounds = np.column_stack((offsets[:-1], start_limits)).ravel()
    for base in range(0, len(content) - window + 1, CHUNK_WINDOWS):
        hashes = _substring_hashes(
            content[base : base + CHUNK_WINDOWS + window - 1], anchor_bytes
        )
        anchor_positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
        change_points = np.flatnonzero(changes(anchor_positions))
        is_start = np.zeros(len(anchor_positions), bool)
        is_start[change_points[changes(hashes[anchor_positions[change_points]])]] = True
        is_start[
            row_bounds[
                slice(*np.searchsorted(row_bounds, (base, base + len(is_start))))
            ]
            - base
        ] = True
        piece_bounds = np.append(np.flatnonzero(is_start), len(is_start))
        for oversized in np.flatnonzero(np.diff(piece_bounds) > PIECE_WINDOWS):
            is_start[
                piece_bounds[oversized] : piece_bounds[oversized + 1] : PIECE_WINDOWS
            ] = True

        starts = np.flatnonzero(is_start)
        window_counts = np.diff(starts, append=len(is_start))
        rows, crosses_end = np.divmod(
            np.searchsorted(row_bounds, base + starts, "right") - 1, 2
        )
        starts, window_counts, rows = (
            values[crosses_end == 0] for values in (starts, window_counts, rows)
        )
        yield Pieces(
            row=rows.astype(np.int32),
            start=(base + starts - offsets[rows]).astype(np.int32),
            windows=window_counts.astype(np.int32),
            anchor=hashes[anchor_positions[starts]].view(np.int64),
            periodic=anchor_positions[starts]
            != anchor_positions[starts + window_counts - 1],
        )


def _substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by combining the hashes of two substrings about half as long."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(content) - width + 1, f"<u{width}", content, strides=1)
    hashes = mix(words.astype(np.uint64) + GOLDEN_GAMMA)
    while width < length:
        step = min(width, length - width)
        hashes = mix(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `span` hashes, comparing only the upper 32 bits."""
    minima = hashes & ~_PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _PLACE_BITS).view(np.int64)
