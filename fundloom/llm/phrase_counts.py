"""Count all frequent phrases in a corpus using dynamic itemset counting (Brin et al., SIGMOD 1997).

The corpus is split into a few *shards*, which are scanned round-robin, one per *step*. Single words are
counted from the first step. A longer phrase becomes a candidate on the step after both its prefix (all but
the last word) and its suffix (all but the first) reach the threshold, so one scan covers phrases of all
lengths. Each candidate is counted for exactly one cycle over the shards, then retained or pruned.

Counters are hash-partitioned by phrase into *lanes* of bounded size and serialised in batches called *packs*.
Each block splits its new counts into a fixed number of packs by one digit of the lane id. Each shuffle partially
aggregates the counts and repartitions them by the next digit, which keeps packs large and avoids skew on hot phrases.

A scan only needs to know the step at which each phrase reached the threshold, which it looks up in a
fixed-size sketch. A hash collision can only start a cycle early or unnecessarily, so the counts are
exact at any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundloom.functions.expressions import named_columns
from fundloom.llm import arrays
from fundloom.llm.corpus import sanitize_text
from fundloom.llm.hashing import mix, word_hashes
from fundloom.llm.runtime import latest_only, map_batches, stored, workspace

UNDETERMINED = "und"
# Segment delimiters, which phrases never cross, and word separators within a segment.
PIECE_ENDS = b".,;:!?\n\v\f\r"
WORD_GAPS = b" \t"
NEVER = np.iinfo(np.uint8).max

# A block stores its distinct `words`, newline-terminated, and their hash `keys`. Each occurrence is encoded as
# twice the word's dictionary index, plus one if it is in the same segment as the previous word.
BLOCK_SCHEMA = "shard int, lang string, n long, words binary, keys binary, codes binary"
# A pack stores newline-terminated `phrases`, each with its count and the last step of its cycle.
PACK_SCHEMA = "lane long, lang string, is_frequent boolean, phrases binary, last_steps binary, counts binary"

_SEPARATORS = bytes.maketrans(
    PIECE_ENDS + WORD_GAPS, b"\n" * len(PIECE_ENDS) + b" " * len(WORD_GAPS)
)


@dataclass(frozen=True)
class CountingConfig:
    """Settings for finding phrases of up to `longest` words that occur at least `min_count` times.

    The other settings only affect performance. More `shards` start longer phrases sooner, but merge the counters
    more often. The sketch uses `2 ** table_bits` bytes and prunes well up to about a tenth as many frequent phrases.
    A task holds `block_bytes` of text, or the counters produced by `lane_words` words, and partitions its output
    into `fan_out` packs.
    """

    min_count: int = 30
    longest: int = 4
    shards: int = 3
    table_bits: int = 24
    block_bytes: int = 16 << 20
    lane_words: int = 1 << 22
    fan_out: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.longest, self.shards) < 1
            or self.longest * self.shards >= NEVER
        ):
            raise ValueError(
                f"min_count, longest and shards must be positive, and longest * shards below {NEVER}"
            )
        if not 6 <= self.table_bits <= 30 or self.fan_out < 2 or self.lane_words < 1:
            raise ValueError(
                "table_bits must be from 6 to 30, fan_out at least 2 and lane_words at least 1"
            )


def frequent_phrases(
    docs: DataFrame, counting: CountingConfig = CountingConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return frequent words and phrases (`lang`, `phrase`, `count`) and total words per language (`lang`, `n`).

    ASCII letters are lowercased, overlapping occurrences are all counted, and words are joined by a single space.
    A null `lang` defaults to `und`, null or empty text has no words, and texts are never truncated. Duplicate rows
    are counted and other columns are ignored. Empty input returns empty DataFrames.
    """
    texts_df = docs.select(
        expr(f"coalesce(string(lang), '{UNDETERMINED}') AS lang"),
        sanitize_text().alias("text"),
    )
    with workspace(docs.sparkSession, "phrases") as store:
        blocks = store(map_batches(texts_df, _blocks, BLOCK_SCHEMA, counting=counting))
        totals_df = stored(
            blocks.groupBy("lang").agg(*named_columns(n="sum(n)")), "words"
        )
        (n_words,) = totals_df.selectExpr("coalesce(sum(n), 0)").first()
        n_digits = next(
            n for n in count(1) if counting.fan_out**n * counting.lane_words >= n_words
        )
        frequent_df = _count_in_cycles(blocks, n_digits, counting)
        return (
            stored(_unpack_counters(frequent_df).drop("last_step"), "phrases"),
            totals_df,
        )


class _Counters(NamedTuple):
    """Parallel arrays of newline-terminated phrases, the last step of each phrase's cycle, and counts."""

    lines: pa.Array
    last_steps: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpacked(cls, packs: pa.RecordBatch) -> "_Counters":
        """Deserialise a batch of packs and concatenate their counters."""
        phrases, steps, counts = (
            arrays.flatten_bytes(packs[name])[0]
            for name in ("phrases", "last_steps", "counts")
        )
        return cls(_split_lines(phrases), steps, counts.view(np.int64))

    def added(self) -> "_Counters":
        """Sum the counts by phrase."""
        encoded = self.lines.dictionary_encode()
        last_steps, counts = (
            np.zeros(len(encoded.dictionary), dtype) for dtype in (np.uint8, np.int64)
        )
        last_steps[encoded.indices] = self.last_steps
        np.add.at(counts, encoded.indices.to_numpy(), self.counts)
        return _Counters(encoded.dictionary, last_steps, counts)

    def packed(
        self,
        indices: np.ndarray,
        lanes: np.ndarray,
        lang: str,
        is_frequent: bool = False,
    ) -> tuple:
        """Serialise the counters at `indices` as columns, one pack per run of equal ids in the parallel `lanes` array."""
        offsets = arrays.run_offsets(lanes)
        content, line_offsets = arrays.flatten_bytes(self.lines.take(indices))
        buffers = (
            (content, line_offsets[offsets]),
            (self.last_steps[indices], offsets),
            (self.counts[indices], offsets),
        )
        constant_columns = (
            [value] * (len(offsets) - 1) for value in (lang, is_frequent)
        )
        return (
            lanes[offsets[:-1]],
            *constant_columns,
            *(arrays.binary_column(*buffer) for buffer in buffers),
        )

    def dealt(
        self, keys: np.ndarray, lane: int, lang: str, digit: int, base: int
    ) -> tuple:
        """Partition the counters into packs by replacing one digit of `lane` with the same digit of each key."""
        place_value = base**digit
        key_digits = (keys // place_value % base).astype(np.int64)
        order = np.argsort(key_digits)
        return self.packed(
            order,
            lane + (key_digits[order] - lane // place_value % base) * place_value,
            lang,
        )


class _ThresholdStepSketch:
    """Bloom-filter-style sketch (two cells per phrase) giving a lower bound on the step it reached the threshold."""

    def __init__(self, bits: int, compressed: bytes | None = None):
        self._bits = bits
        steps = (
            zstandard.decompress(compressed)
            if compressed
            else bytearray([NEVER]) * (1 << bits)
        )
        self._steps = np.frombuffer(steps, np.uint8)

    def __reduce__(self) -> tuple:
        return _ThresholdStepSketch, (self._bits, zstandard.compress(self._steps, 1))

    def step_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the step for each phrase key. Any value other than `NEVER` is final."""
        return np.maximum(*map(self._steps.take, self._cells(keys)))

    def record(self, packs_df: DataFrame, step: int, longest: int) -> bool:
        """Record that the given phrases reached the threshold by `step`, and return whether the sketch changed."""
        cells_df = map_batches(
            packs_df.select("lang", "phrases"),
            self._new_cells,
            "place int, bits long",
            longest=longest,
        )
        updates = (
            cells_df.groupBy("place").agg(*named_columns(bits="bit_or(bits)")).toArrow()
        )
        bitmap = np.zeros(len(self._steps) // 64, np.int64)
        bitmap[updates["place"].to_numpy()] = updates["bits"].to_numpy()
        self._steps[np.unpackbits(bitmap.view(np.uint8)).view(bool)] = step
        return len(updates) > 0

    def _new_cells(
        self, batches: Iterator[pa.RecordBatch], longest: int
    ) -> Iterator[tuple]:
        """Yield the unset cells of phrases shorter than `longest`, as a sparse bitmap of 64-bit words."""
        is_marked = np.zeros(len(self._steps), bool)
        for pack in chain.from_iterable(batch.to_pylist() for batch in batches):
            is_marked[
                np.concatenate(
                    self._cells(
                        _phrase_keys(pack["phrases"], pack["lang"], longest - 1)
                    )
                )
            ] = True
        bitmap = np.packbits(is_marked & (self._steps == NEVER)).view(np.int64)
        yield np.flatnonzero(bitmap), bitmap[bitmap != 0]

    def _cells(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> (64 - self._bits)).view(np.int64), (
            keys & (len(self._steps) - 1)
        ).view(np.int64)


def _count_in_cycles(
    blocks: DataFrame, n_digits: int, counting: CountingConfig
) -> DataFrame:
    store = latest_only("counters")
    sketch = _ThresholdStepSketch(counting.table_bits)
    packs_df = None
    step, final_step = 0, counting.shards
    while step < final_step:
        shard_df = blocks.filter(f"shard = {step % counting.shards}")
        step += 1
        scan_kwargs = {
            "milestones": sketch,
            "step": step,
            "lanes": counting.fan_out**n_digits,
            "counting": counting,
        }
        new_packs_df = map_batches(shard_df, _scan, PACK_SCHEMA, **scan_kwargs)
        for digit in range(1, n_digits):
            new_packs_df = map_batches(
                _partition_by_lane(new_packs_df),
                _forwarded,
                PACK_SCHEMA,
                digit=digit,
                counting=counting,
            )
        union_df = _partition_by_lane(
            new_packs_df.union(packs_df) if packs_df else new_packs_df
        )
        packs_df = store(
            map_batches(
                union_df, _merged, PACK_SCHEMA, step=step, min_count=counting.min_count
            )
        )
        if sketch.record(packs_df.filter("is_frequent"), step, counting.longest):
            final_step = step + counting.shards
    return packs_df


def _partition_by_lane(packs_df: DataFrame) -> DataFrame:
    return packs_df.repartition("lane").sortWithinPartitions("lane", "lang")


def _unpack_counters(packs_df: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            lines, last_steps, counts = _Counters.unpacked(batch)
            pack_indices = np.repeat(
                np.arange(len(batch)), pc.binary_length(batch["last_steps"])
            )
            yield batch["lang"].take(pack_indices), pc.binary_slice(
                lines, 0, -1
            ), last_steps, counts

    return map_batches(
        packs_df, unpack, "lang string, phrase string, last_step int, count long"
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], counting: CountingConfig
) -> Iterator[tuple]:
    rebatched = arrays.rebatch(batches, "text", counting.block_bytes)
    for batch_index, batch in enumerate(rebatched, TaskContext.get().partitionId()):
        texts_by_lang = {}
        for lang, text in zip(
            batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
        ):
            texts_by_lang.setdefault(lang, []).append(text)
        for lang, texts in texts_by_lang.items():
            words, codes = _dictionary_encode(b"\n".join([*texts, b""]))
            if len(codes):
                keys = _word_keys(words, lang)
                yield [batch_index % counting.shards], [lang], [len(codes)], [words], [
                    keys.tobytes()
                ], [codes.tobytes()]


def _dictionary_encode(text: bytes) -> tuple[bytes, np.ndarray]:
    """Dictionary-encode newline-terminated text into a block's `words` and `codes`."""
    text = text.lower().translate(_SEPARATORS)
    content = np.frombuffer(text, np.uint8)
    separator_offsets = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    lengths = np.diff(separator_offsets, prepend=-1) - 1
    is_segment_end = content[separator_offsets] == ord("\n")
    segment_ids = (np.cumsum(is_segment_end) - is_segment_end)[lengths > 0]
    word_bytes = np.frombuffer(text.translate(None, b" \n"), np.uint8)
    words = arrays.binary_column(
        word_bytes, arrays.lengths_to_offsets(lengths[lengths > 0])
    ).dictionary_encode()
    return b"\n".join(
        [*words.dictionary.to_pylist(), b""]
    ), words.indices.to_numpy() << 1 | ~arrays.changes(segment_ids)


def _scan(
    batches: Iterator[pa.RecordBatch],
    milestones: _ThresholdStepSketch,
    step: int,
    lanes: int,
    counting: CountingConfig,
) -> Iterator[tuple]:
    """Yield per-block counts for the phrases whose counting cycle includes `step`."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        codes = np.frombuffer(block["codes"], np.int32)
        codes, continues_segment = codes >> 1, (codes & 1).astype(bool)
        words = pc.binary_slice(
            _split_lines(np.frombuffer(block["words"], np.uint8)), 0, -1
        )
        word_keys = np.frombuffer(block["keys"], np.uint64).take(codes)
        count_tables = []
        for length, starts, keys, last_steps in _find_active_phrases(
            word_keys, continues_segment, milestones, counting
        ):
            active = np.flatnonzero(last_steps >= step)
            word_columns = {
                f"word {offset}": codes[starts[active] + offset]
                for offset in range(length)
            }
            occurrences = pa.table(
                {"key": keys[active], "last_step": last_steps[active], **word_columns}
            )
            counts = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            phrases = pc.binary_join_element_wise(
                *(words.take(counts[name]) for name in word_columns), b" "
            )
            lines = pc.binary_join_element_wise(phrases, b"", b"\n")
            count_tables.append(
                counts.drop_columns(list(word_columns)).append_column("line", lines)
            )
        for counts in pa.concat_tables(count_tables).combine_chunks().to_batches():
            keys, *counter_fields = arrays.numbers(
                counts, "key", "last_step", "count_all"
            )
            salt_lane = (
                xxhash.xxh3_64_intdigest(
                    block["codes"], TaskContext.get().partitionId()
                )
                % lanes
            )
            yield _Counters(counts["line"], *counter_fields).dealt(
                keys, salt_lane, block["lang"], 0, counting.fan_out
            )


def _find_active_phrases(
    word_keys: np.ndarray,
    goes_on: np.ndarray,
    milestones: _ThresholdStepSketch,
    counting: CountingConfig,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each length with the start offsets, keys and last cycle steps of the phrases whose cycle has started."""
    starts = np.arange(len(word_keys))
    keys = word_keys
    start_steps = np.zeros(len(word_keys), np.uint8)
    for length in range(1, counting.longest + 1):
        if length > 1:
            threshold_steps = np.maximum(start_steps, milestones.step_of(keys))
            pair_steps = np.maximum(threshold_steps[:-1], threshold_steps[1:])
            extendable = np.flatnonzero(
                (pair_steps != NEVER)
                & (np.diff(starts) == 1)
                & goes_on.take(starts[1:])
            )
            starts = starts.take(extendable)
            start_steps = pair_steps.take(extendable)
            keys = mix(keys.take(extendable)) + word_keys[length - 1 :].take(starts)
        yield length, starts, keys, start_steps + counting.shards


def _group_counters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, _Counters]]:
    for lane_batches in arrays.groups(batches, "lane"):
        for lang_batches in arrays.groups(lane_batches, "lang"):
            packs = pa.concat_batches(list(lang_batches))
            yield packs["lane"][0].as_py(), packs["lang"][
                0
            ].as_py(), _Counters.unpacked(packs).added()


def _forwarded(
    batches: Iterator[pa.RecordBatch], digit: int, counting: CountingConfig
) -> Iterator[tuple]:
    for lane, lang, counters in _group_counters(batches):
        keys = _phrase_keys(
            arrays.flatten_bytes(counters.lines)[0].tobytes(), lang, counting.longest
        )
        yield counters.dealt(keys, lane, lang, digit, counting.fan_out)


def _merged(
    batches: Iterator[pa.RecordBatch], step: int, min_count: int
) -> Iterator[tuple]:
    """Merge counters, pack frequent phrases separately, and prune those that ended their cycle below `min_count`."""
    for lane, lang, counters in _group_counters(batches):
        is_frequent = counters.counts >= min_count
        for frequent_flag, mask in {
            True: is_frequent,
            False: ~is_frequent & (counters.last_steps > step),
        }.items():
            if mask.any():
                yield counters.packed(
                    np.flatnonzero(mask), np.full(mask.sum(), lane), lang, frequent_flag
                )


def _split_lines(content: np.ndarray) -> pa.Array:
    """Split bytes into lines, keeping the trailing newlines."""
    return arrays.binary_column(
        content, np.append(0, np.flatnonzero(content == ord("\n")) + 1)
    )


def _word_keys(words: bytes, lang: str) -> np.ndarray:
    return word_hashes(words) ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))


def _phrase_keys(lines: bytes, lang: str, longest: int) -> np.ndarray:
    """Compute the same hash keys as `_scan`, skipping phrases with more than `longest` words."""
    lengths = (
        pc.count_substring(_split_lines(np.frombuffer(lines, np.uint8)), " ").to_numpy()
        + 1
    )
    starts = arrays.lengths_to_offsets(lengths)[:-1][lengths <= longest]
    lengths = lengths[lengths <= longest]
    word_keys = _word_keys(lines, lang)
    keys = word_keys[starts]
    for offset in range(1, longest):
        keys[lengths > offset] = (
            mix(keys[lengths > offset]) + word_keys[starts[lengths > offset] + offset]
        )
    return keys
