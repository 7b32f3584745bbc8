"""Stable 64-bit hashes of words and n-grams."""

from collections.abc import Iterable

import numpy as np
import xxhash

from fundloom.llm.arrays import changes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all `width`-word shingles; a shorter text is a single shingle."""
    hashes = word_hashes(text)
    width = min(width, len(hashes))
    num_shingles = len(hashes) - width + 1
    shingles = hashes[:num_shingles]
    for offset in range(1, width):
        shingles = mix(shingles) + hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles)
    return shingles[changes(shingles)]


def ngram_counts(
    symbols: np.ndarray, orders: Iterable[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of a sequence into `2 ** bits` features; return the observed feature indices and their counts."""
    orders = set(orders)
    symbols = symbols.astype(np.uint64) + 1
    ngram_hashes = np.zeros(len(symbols) + 1, np.uint64)
    features = []
    for order in range(1, max(orders) + 1):
        ngram_hashes = (ngram_hashes[:-1] + symbols[order - 1 :]) * GOLDEN_GAMMA
        if order in orders:
            features.append((ngram_hashes >> (64 - bits)).astype(np.int32))
    return np.unique(np.concatenate(features), return_counts=True)
