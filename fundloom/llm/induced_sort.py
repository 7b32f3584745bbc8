"""Build suffix and longest common prefix (LCP) arrays by induced sorting with disk-backed priority queues.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(ALENEX 2013). A suffix is *S-type* (`rising`) if it is smaller than the next one and *L-type* otherwise;
*LMS* suffixes (`valleys`) are S-type suffixes preceded by an L-type one. Given the sorted LMS suffixes,
an ascending pass over the alphabet sorts the L-type suffixes, and a descending pass the S-type ones:
each dequeued suffix induces the one that starts a symbol earlier. The LMS suffixes are sorted by
recursing on a reduced text of at most half the length.

The symbols of each recursion level stay in memory. Suffix tuples are held in the queues, and the
sorted suffixes are only ever streamed.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from fundloom.llm.arrays import changes, run_offsets
from fundloom.llm.disk_queue import READ_TUPLES, WIDTH, DiskQueue, SpillConfig

# Fields of a suffix tuple. ONWARD is the bucket of the suffix that it will induce, or NONE. COMMON is
# the LCP length with the previously dequeued suffix, or 0 if not yet known.
BUCKET, POSITION, ONWARD, COMMON = range(WIDTH)
NONE = np.iinfo(np.int32).max

Block = tuple[np.ndarray, np.ndarray]


def descending_suffixes(
    text: np.ndarray, depth: int, spill: SpillConfig
) -> Iterator[Block]:
    """Stream the suffixes of a text of fewer than 2 ** 30 small integers in descending lexicographic order.

    Each block holds the suffix positions and each suffix's LCP length with the previous one,
    capped at `depth`.
    """
    if len(text):
        level = _RecursionLevel(text, spill)
        yield from level.induce(level.ordered_valleys(depth), depth)


class _RecursionLevel:
    """The text and derived arrays for one level of the recursion."""

    def __init__(self, text: np.ndarray, spill: SpillConfig):
        self.size = len(text)
        self.spill = spill
        is_s_type = _s_type_mask(text)
        self.valleys = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
            np.int32
        )
        # Among suffixes with the same first symbol, L-type sorts before S-type.
        self.buckets = (
            text.astype(np.min_scalar_type(2 * int(text.max()) + 1)) * 2 + is_s_type
        )
        self.frequencies = np.bincount(self.buckets)
        # Store the 64-bit word starting at each position, to compare several symbols at once.
        padded = np.pad(text, (0, 8)).astype(
            f"<u{np.min_scalar_type(text.max()).itemsize}"
        )
        self._words = np.ndarray(
            self.size + 1, "<u8", padded, strides=padded.itemsize
        ).copy()
        self._symbol_bits = 8 * padded.itemsize

    def ordered_valleys(self, depth: int) -> Iterator[Block]:
        """Yield the LMS suffixes in ascending order, along with each one's LCP length with its predecessor."""
        count = len(self.valleys)
        order, names = self._name_stretches()
        lcp = np.zeros(count + 1, np.int32)
        if count and names.max() + 1 < count:
            stop = count
            for indices, reduced_lcp in descending_suffixes(names, depth, self.spill):
                start = stop - len(indices)
                order[start:stop] = indices[::-1]
                lcp[start + 1 : stop + 1] = (
                    self.valleys[indices + reduced_lcp] - self.valleys[indices]
                )[::-1]
                stop = start
        positions = self.valleys[order]
        previous_positions = np.append(np.int32(self.size), positions)
        for block in _block_slices(count):
            yield positions[block], self.common_prefix(
                previous_positions[block], positions[block], lcp[block], depth
            )

    def _name_stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort the LMS substrings and assign lexicographic names (dense ranks), so equal substrings share a name."""
        count = len(self.valleys)
        lms_index_by_position = np.full(self.size, -1, np.int32)
        lms_index_by_position[self.valleys] = np.arange(count, dtype=np.int32)
        induced = self.induce(
            ((self.valleys[block], 0) for block in _block_slices(count)), depth=0
        )
        index_blocks = (
            lms_index_by_position.take(positions) for positions, _ in induced
        )
        order = np.concatenate([indices[indices >= 0] for indices in index_blocks])[
            ::-1
        ].copy()
        # The last LMS substring extends past the end of the text, so it is always unique.
        lengths = (np.diff(self.valleys, append=np.int32(self.size)) + 1)[order]
        positions = self.valleys[order]
        is_new = changes(lengths)
        for block in _block_slices(count):
            same_length = np.flatnonzero(~is_new[block]) + block.start
            lcp = self.common_prefix(
                positions[same_length - 1],
                positions[same_length],
                0,
                lengths[same_length],
            )
            is_new[same_length] = lcp < lengths[same_length]
        names = np.empty(count, np.int32)
        names[order] = np.cumsum(is_new, dtype=np.int32) - 1
        return order, names

    def induce(self, lms_blocks: Iterable[Block], depth: int) -> Iterator[Block]:
        """Yield all suffixes in the descending order induced by the LMS suffixes. A depth of 0 skips LCP computation."""
        with DiskQueue(self.frequencies[::-1], self.spill) as s_queue:
            s_pass = _InductionPass(self, s_queue, depth, rising=True)
            with DiskQueue(self.frequencies, self.spill) as l_queue:
                l_pass = _InductionPass(self, l_queue, depth, rising=False)
                l_pass.push(np.array([self.size - 1]), 0)
                for positions, lcp in lms_blocks:
                    l_pass.push(positions, lcp)
                for tuples in l_pass.run():
                    # The S pass runs in reverse order, so each LCP value shifts to the other suffix of its pair.
                    is_l_type = tuples[:, BUCKET] & 1 == 0
                    s_pass.push(
                        tuples[:, POSITION][is_l_type],
                        np.append(tuples[1:, COMMON], 0)[is_l_type],
                    )
            s_queue.reverse()
            for tuples in s_pass.run():
                yield tuples[:, POSITION], tuples[:, COMMON]

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, known_lcp, limit
    ) -> np.ndarray:
        """Compute the LCP length of each suffix pair, starting from `known_lcp` and capped at `limit`."""
        limit = np.minimum(limit, self.size - np.maximum(left, right))
        lcp = np.minimum(known_lcp, limit)
        active = np.flatnonzero(lcp < limit)
        while len(active):
            offsets = lcp[active]
            diff_bits = self._words.take(left[active] + offsets) ^ self._words.take(
                right[active] + offsets
            )
            offsets += (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) // self._symbol_bits
            )
            lcp[active] = offsets
            active = active[(diff_bits == 0) & (offsets < limit[active])]
        return np.minimum(lcp, limit)


class _InductionPass:
    """One pass over the alphabet that induces either the S-type or the L-type suffixes."""

    def __init__(
        self, level: _RecursionLevel, queue: DiskQueue, depth: int, rising: bool
    ):
        self.level = level
        self.queue = queue
        self.depth = depth
        self.rising = rising
        self.priorities = (
            len(level.frequencies) - 1 - level.buckets if rising else level.buckets
        )
        self._induced_parity = len(level.frequencies) % 2 if rising else 0
        self._last = np.array([-1, level.size, NONE, 0], np.int32)

    def push(self, positions: np.ndarray, lcp) -> None:
        """Enqueue the suffixes at the given positions."""
        self.queue.push(self._tuples(positions, lcp))

    def run(self) -> Iterator[np.ndarray]:
        """Drain the queue, yielding blocks of tuples in sorted order."""
        while True:
            tuples, min_priority = self.queue.pop()
            if not len(tuples):
                return
            tuples = self._with_offspring(tuples, min_priority)
            parents = np.flatnonzero(
                (tuples[:, ONWARD] >= min_priority) & (tuples[:, ONWARD] != NONE)
            )
            lcp = 0
            if self.depth:
                self._complete_prefixes(tuples)
                parents, lcp = self._inherited_prefixes(tuples, parents)
            self.push(tuples[:, POSITION][parents] - 1, lcp)
            yield tuples

    def _tuples(self, positions: np.ndarray, lcp) -> np.ndarray:
        tuples = np.empty((len(positions), WIDTH), np.int32)
        target_buckets = self.priorities.take(positions - 1)
        skip_induction = (target_buckets & 1 != self._induced_parity) | (positions == 0)
        tuples[:, BUCKET] = self.priorities.take(positions)
        tuples[:, POSITION] = positions
        tuples[:, ONWARD] = target_buckets | skip_induction * np.uint32(NONE)
        tuples[:, COMMON] = lcp
        return tuples

    def _with_offspring(self, tuples: np.ndarray, min_priority: int) -> np.ndarray:
        """Add the suffixes that `tuples` induce within their own band of buckets, which is already dequeued.

        Induced suffixes follow the existing tuples in their bucket, ordered by their parent (the inducing
        suffix). Each sort orders one more round of induced suffixes, and is repeated until convergence.
        """
        rounds, parents_by_round, offset = [tuples], [], 0
        while len(parents := np.flatnonzero(rounds[-1][:, ONWARD] < min_priority)):
            parents_by_round.append(offset + parents)
            offset += len(rounds[-1])
            rounds.append(self._tuples(rounds[-1][parents, POSITION] - 1, 0))
        if not parents_by_round:
            return tuples
        all_tuples = np.concatenate(rounds)
        parents = np.concatenate(parents_by_round)
        buckets = all_tuples[:, BUCKET].astype(np.int64) << 32
        tiebreakers = np.arange(len(all_tuples))
        order = np.argsort(buckets, kind="stable")
        ranks = np.empty_like(tiebreakers)
        while True:
            ranks[order] = np.arange(len(tuples), len(tuples) + len(all_tuples))
            if np.array_equal(tiebreakers[len(tuples) :], ranks[parents]):
                return all_tuples.take(order, axis=0)
            tiebreakers[len(tuples) :] = ranks[parents]
            order = order.take(
                np.argsort((buckets | tiebreakers).take(order), kind="stable")
            )

    def _inherited_prefixes(
        self, tuples: np.ndarray, parents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group the parents by target bucket and compute the LCP lengths of the suffixes they induce.

        Adjacent suffixes in a bucket share their first symbol, so their LCP is one plus that of their parents:
        the range minimum between the two. The first induced suffix per bucket gets 0, as its predecessor is elsewhere.
        """
        sort_keys = np.sort(tuples[:, ONWARD][parents].astype(np.int64) << 32 | parents)
        target_buckets = sort_keys >> 32
        parents = sort_keys & 0xFFFFFFFF
        lcp = np.zeros(len(parents), np.int32)
        range_minima = np.minimum.reduceat(
            np.append(tuples[1:, COMMON], np.int32(0)), parents
        )[:-1]
        lcp[1:] = np.minimum(range_minima + 1, self.depth)
        return parents, lcp * ~changes(target_buckets)

    def _complete_prefixes(self, tuples: np.ndarray) -> None:
        """Fill in the LCP lengths that were not propagated: those at the start of a bucket or batch."""
        previous = np.concatenate((self._last[None], tuples[:-1]))
        unknown = np.flatnonzero(
            (tuples[:, COMMON] == 0) | (tuples[:, BUCKET] != previous[:, BUCKET])
        )
        pairs = previous[:, POSITION][unknown], tuples[:, POSITION][unknown]
        tuples[:, COMMON][unknown] = self.level.common_prefix(*pairs, 0, self.depth)
        self._last = tuples[-1]


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes (those smaller than the next). The end of the text sorts before any symbol."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    tie_positions = np.flatnonzero(text[:-1] == text[1:])
    run_bounds = run_offsets(tie_positions - np.arange(len(tie_positions)))
    is_s_type[tie_positions] = np.repeat(
        is_s_type[tie_positions[run_bounds[1:] - 1] + 1], np.diff(run_bounds)
    )
    return is_s_type


def _block_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, min(start + READ_TUPLES, count))
        for start in range(0, count, READ_TUPLES)
    )
