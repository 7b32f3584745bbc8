"""Vectorised pre-tokenisation for byte-level BPE.

The pre-tokens are the matches of `SPLIT_PATTERN`. Whether a match starts at a character depends only on
nearby characters, so all boundaries can be found by comparing shifted arrays.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from fundloom.llm import arrays

# The regex used with the BPE rank files, and the contraction suffixes it splits off after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

OTHER, LETTER, NUMBER, SPACE = range(4)
SURROGATES = range(0xD800, 0xE000)


@cache
def character_classes() -> np.ndarray:
    """Classify every code point using tiktoken's own regex engine, since engines differ in Unicode version."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = "".join(
        chr(code_point)
        for code_point in range(len(classes))
        if code_point not in SURROGATES
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in {
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
        SPACE: r"\s",
    }.items():
        encoding = tiktoken.Encoding(
            "members", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_code_points(bytes(encoding.encode_ordinary(all_chars)))] = char_class
    return classes


def split(texts: pa.Array, class_lookup: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and the pre-token count per text. `texts` must not contain nulls."""
    content, offsets = arrays.flatten_bytes(texts)
    char_offsets = np.append(np.flatnonzero(content & 0xC0 != 0x80), len(content))
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, offsets)] = True
    code_points = _code_points(content.tobytes())
    char_classes = class_lookup[code_points]

    is_token_boundary = is_text_boundary.copy()
    # A run of one class includes a single leading space, and whitespace before it is split at its last character.
    is_token_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_token_boundary[:-2] |= (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    apostrophes = np.flatnonzero(is_token_boundary[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_token_boundary[matches + 1], is_token_boundary[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    token_offsets = char_offsets[is_token_boundary]
    return arrays.binary_column(content, token_offsets), np.diff(
        np.searchsorted(token_offsets, offsets)
    )


def _code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
