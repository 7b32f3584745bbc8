"""SetSketch: a set summary that is both mergeable and locality-sensitive (Ertl, VLDB 2021).

Each element seeds an infinite sequence of points with exponentially distributed spacings, and each
point is assigned to a pseudorandom register. A register stores its minimum point as a truncated
16-bit logarithm. The sketch of a union is therefore the element-wise maximum of the sketches, and two
sets match in a register with a probability of at least their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from fundloom.llm.hashing import GOLDEN_GAMMA, mix

REGISTERS = 256
# Logarithm base and point rate per register, suitable for sets of up to 10 ** 18 elements.
BASE = 1.001
RATE = 20
MAX_REGISTER_VALUE = np.iinfo(np.uint16).max


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set gives all zeros."""
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    minima = np.full((len(sets), REGISTERS), np.inf)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_indices = (
            np.arange(n_draws, n_draws + max(1, n_draws // 3), dtype=np.uint64) + 1
        )
        bits = mix(elements + draw_indices[:, None] * GOLDEN_GAMMA)
        spacings = np.log(((bits >> 11).view(np.int64) + 0.5) * 2.0**-53) / -(
            RATE * REGISTERS
        )
        points = last_points + spacings.cumsum(axis=0)
        register_indices = set_indices * REGISTERS + (bits & (REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        # Points increase monotonically, so drop an element once it can no longer update any register of its set.
        is_active = points[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_points = points[-1][is_active]
        n_draws += len(draw_indices)
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(BASE)), 0, MAX_REGISTER_VALUE
    ).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are candidates if all `rows` registers match in any of the `bands` bands."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, similarity: float, false_negative_rate: float) -> "Banding":
        """Return the most selective banding that stays within `false_negative_rate` at this similarity."""
        for rows in range(REGISTERS, 0, -1):
            for bands in range(1, REGISTERS // rows + 1):
                if (1 - similarity**rows) ** bands <= false_negative_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{REGISTERS} registers are too few for a similarity of {similarity}"
        )

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per sketch and band."""
        banded = sketches[:, : self.bands * self.rows].reshape(
            len(sketches), self.bands, self.rows
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            keys = mix(keys + banded[:, :, row])
        return keys.view(np.int64)


class JointEstimate:
    """Estimates the Jaccard similarity between one set and several others from their sketches.

    A register is higher in one sketch if only that set contains the element with the minimum point,
    and equal if both sets do. Given the set sizes, the similarity determines all three probabilities.
    This uses more information than counting equal registers. The formulas assume a base close to 1.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._higher = np.count_nonzero(registers > other_registers, axis=1)
        self._lower = np.count_nonzero(registers < other_registers, axis=1)
        self._equal = REGISTERS - self._higher - self._lower
        self._own_share = size / (size + other_sizes)
        self._other_share = 1 - self._own_share

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood estimate of the Jaccard similarity."""
        own_term = self._own_share**2 * (self._equal + self._lower)
        other_term = self._other_share**2 * (self._equal + self._higher)
        product = self._own_share * self._other_share
        root = np.sqrt(
            (own_term - other_term) ** 2 + 4 * self._higher * self._lower * product**2
        )
        return (own_term + other_term - root) / (2 * REGISTERS * product)

    def log_likelihood(self, similarity) -> np.ndarray:
        """Return the log-likelihood of the observed registers at the given similarity."""
        outcomes = (
            (self._higher, self._own_share - self._other_share * similarity),
            (self._lower, self._other_share - self._own_share * similarity),
            (self._equal, similarity),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Run a likelihood-ratio test for similarity >= `threshold`, with approximately the given false negative rate."""
        mle = self.similarity()
        is_likely = (mle >= threshold) | (
            self.log_likelihood(threshold) - self.log_likelihood(mle)
            >= math.log(false_negative_rate)
        )
        # Jaccard similarity cannot exceed the size ratio; the tolerance allows for rounding error.
        size_ratio = np.minimum(
            self._own_share / self._other_share, self._other_share / self._own_share
        )
        return is_likely & (size_ratio >= threshold - 1e-9)
