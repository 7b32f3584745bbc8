"""Multiprobe locality-sensitive hashing with Gaussian projections (Datar et al. 2004, Lv et al. 2007).

Each hash function quantises a random projection into fixed-width slots, and a table's bucket key combines
the slots of several functions. For unit vectors, minimising Euclidean distance maximises cosine similarity.
A neighbour outside the query's bucket is most likely just across a slot boundary near the query, so
adjacent buckets are probed in order of the sum of squared distances to the boundaries crossed.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from fundloom.llm.hashing import mix

MAX_HASH_FUNCTIONS = 24
MAX_PROBES = 512
# Slot width, as a multiple of the 90th-percentile distance to the true neighbours.
SLOT_WIDTH = 2.5
MIN_DISTANCE = 0.02
# Generating and looking up one probe costs about as much as ranking this many candidates.
PROBE_COST = 2
# Score for a distance of one slot. Scores are fixed-point integers so that sums do not depend on order.
SCORE_UNIT = 1 << 48
UNPROBED_SCORE = (MAX_HASH_FUNCTIONS + 1) * SCORE_UNIT
PATTERN_FUNCTIONS = 5


class SlotPatterns(NamedTuple):
    """Dictionary encoding for a group of a table's `functions`: distinct `slots` patterns and per-vector `codes`."""

    functions: np.ndarray
    slots: np.ndarray
    codes: np.ndarray

    def scores(
        self, query_slots: np.ndarray, step_scores: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return these functions' contribution to the probe score from `query_slots` to the slots of each of `rows`."""
        slots, codes = self.slots, self.codes.take(rows)
        if slots.shape[1] > len(rows):
            slots = slots.take(codes, axis=1)
            codes = np.arange(len(rows))
        deltas = (slots - query_slots[self.functions]).clip(-2, 2)
        return step_scores[self.functions, deltas + 2].sum(axis=0).take(codes)


class ProbeBounds(NamedTuple):
    """Implicit probe set for one query: a bucket is probed if its score is below its table's limit."""

    slots: np.ndarray
    step_scores: np.ndarray
    limits: np.ndarray

    def missed(
        self, indexed_patterns: list[list[SlotPatterns]], rows: np.ndarray
    ) -> np.ndarray:
        """Return the subset of `rows` whose indexed vectors are not in any probed bucket."""
        for table, query_slots, step_scores, limit in zip(indexed_patterns, *self):
            scores = sum(
                (group.scores(query_slots, step_scores, rows) for group in table),
                np.zeros(len(rows), np.int64),
            )
            rows = rows.compress(scores >= limit)
        return rows


@dataclass(frozen=True)
class HashTables:
    """LSH tables: `directions` (dimensions x tables x functions, in slots), `shifts` and `factors` (tables x functions)."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    probes: int = 1

    @classmethod
    def random(
        cls, dimensions: int, tables: int, functions: int, width: float, seed: int
    ) -> "HashTables":
        """Generate random hash functions with the given slot width."""
        rng = np.random.default_rng(seed)
        shape = (tables, functions)
        factors = rng.integers(0, 1 << 64, shape, np.uint64)
        return cls(
            rng.standard_normal((dimensions, *shape)) / width,
            rng.random(shape),
            factors,
        )

    @property
    def tables(self) -> int:
        """The number of tables."""
        return len(self.shifts)

    def shortened(self, functions: int, probes: int) -> "HashTables":
        """Return the tables truncated to their first `functions` hash functions, with the given probe count."""
        return HashTables(
            *(
                param[..., :functions]
                for param in (self.directions, self.shifts, self.factors)
            ),
            probes
        )

    def chosen(self, indices: range) -> "HashTables":
        """Return the tables in the given index range."""
        params = (
            param[..., indices.start : indices.stop, :]
            for param in (self.directions, self.shifts, self.factors)
        )
        return HashTables(*params, self.probes)

    def slots(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's slot for each hash function, with shape (vectors, tables, functions)."""
        return np.floor(self._places(unit_vectors)).astype(np.int32)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in each table, with shape (vectors, tables, 1)."""
        return mix(
            (self.slots(unit_vectors).astype(np.uint64) * self.factors).sum(
                axis=2, keepdims=True
            )
        )

    def patterns(self, unit_vectors: np.ndarray) -> list[list[SlotPatterns]]:
        """Dictionary-encode the vectors' slots in each table, so that a query scores each distinct pattern once."""
        tables = []
        for slots, factors in zip(
            np.moveaxis(self.slots(unit_vectors), 0, 2), self.factors
        ):
            tables.append([])
            for start in range(0, len(slots), PATTERN_FUNCTIONS):
                functions = np.arange(len(slots))[start : start + PATTERN_FUNCTIONS]
                keys = factors[functions] @ slots[functions].astype(np.uint64)
                _, unique_indices, codes = np.unique(
                    keys, return_index=True, return_inverse=True
                )
                tables[-1].append(
                    SlotPatterns(
                        functions[:, None],
                        slots[functions].take(unique_indices, axis=1),
                        codes,
                    )
                )
        return tables

    def step_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the score added by each perturbation of -2 to 2 slots, with shape (vectors, tables, functions, 5)."""
        fractions = self._places(unit_vectors) % 1
        scores = np.full((*fractions.shape, 5), UNPROBED_SCORE)
        scores[..., 1:4] = (
            np.stack((fractions, np.zeros_like(fractions), 1 - fractions), axis=3) ** 2
            * SCORE_UNIT
        )
        return scores

    def probe_sequences(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe, most likely first, with shape (vectors, tables, probes)."""
        return deque(self._growing_sequences(unit_vectors), maxlen=1).pop()

    def probe_limits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the score of the most likely unprobed bucket, with shape (vectors, tables)."""
        scores = np.zeros((len(unit_vectors), self.tables, 1), np.int64)
        for step_scores in np.moveaxis(self.step_scores(unit_vectors), 2, 0):
            scores = np.sort(_extend_probe_scores(scores, step_scores))[
                ..., : self.probes + 1
            ]
        return scores[..., self.probes :].min(axis=2, initial=UNPROBED_SCORE)

    def _growing_sequences(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the probe sequences for each hash length, starting from zero functions.

        Scores are additive and never decrease, so the best probes of a longer hash extend those of the shorter one.
        """
        slots = self.slots(unit_vectors).astype(np.uint64)
        keys = np.zeros((len(unit_vectors), self.tables, 1), np.uint64)
        scores = np.zeros(keys.shape, np.int64)
        yield mix(keys)
        for function_index, step_scores in enumerate(
            np.moveaxis(self.step_scores(unit_vectors), 2, 0)
        ):
            factor = self.factors[:, function_index, None]
            keys = keys + slots[:, :, function_index, None] * factor
            keys = np.concatenate((keys, keys - factor, keys + factor), axis=2)
            scores = _extend_probe_scores(scores, step_scores)
            top_indices = np.argsort(scores, axis=2, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, top_indices, 2)
            scores = np.take_along_axis(scores, top_indices, 2)
            yield mix(keys)

    def _places(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(unit_vectors, self.directions, 1) + self.shifts


def _extend_probe_scores(scores: np.ndarray, step_scores: np.ndarray) -> np.ndarray:
    """Extend probe scores with one more hash function, perturbed by 0, -1 or +1 slots."""
    return np.concatenate(
        (
            scores,
            scores + step_scores[..., 1, None],
            scores + step_scores[..., 3, None],
        ),
        axis=2,
    )


def tune(
    queries: np.ndarray,
    neighbours: np.ndarray,
    index_sample: np.ndarray,
    rows: int,
    tables: int,
    recall: float,
    seed: int,
) -> HashTables:
    """Return tables with the hash length and probe count that reach the target `recall` at the lowest cost.

    `queries` and `neighbours` are aligned unit vectors, pairing each query with a true neighbour. `index_sample`
    is a sample of the `rows` indexed vectors, used to estimate how many candidates the probes would retrieve.
    """
    distance = max(
        np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.9), MIN_DISTANCE
    )
    full_tables = HashTables.random(
        queries.shape[1], tables, MAX_HASH_FUNCTIONS, SLOT_WIDTH * distance, seed
    )
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    options = []
    for functions, sequences in enumerate(
        replace(full_tables, probes=MAX_PROBES)._growing_sequences(unique_queries)
    ):
        hits = (
            sequences[query_indices]
            == full_tables.shortened(functions, 1).buckets(neighbours)
        ).any(axis=1)
        probes = (
            np.quantile(
                np.where(hits.any(axis=1), hits.argmax(axis=1), MAX_PROBES),
                recall,
                method="higher",
            )
            + 1
        )
        if probes > MAX_PROBES:
            break
        option = full_tables.shortened(functions, int(probes))
        n_candidates = 0
        for table, sample_keys in enumerate(
            np.sort(option.buckets(index_sample)[..., 0].T)
        ):
            probe_keys = sequences[:, table, :probes]
            n_candidates += (
                np.searchsorted(sample_keys, probe_keys, "right")
                - np.searchsorted(sample_keys, probe_keys)
            ).sum()
        cost = (
            n_candidates / len(unique_queries) / len(index_sample) * rows
            + PROBE_COST * tables * probes
        )
        options.append((cost, functions, option))
    return min(options)[2]
