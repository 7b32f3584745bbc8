"""Distributed byte-level BPE that encodes each distinct word in a corpus only once.

1. Explode texts into pre-tokens, here called *words*, with their positions. Each task processes one
   *block* of texts at a time and emits one row per word and block, containing all its positions.
2. Shuffle to deduplicate words across the corpus, then apply BPE merges to get each word's token ids.
3. Join the ids back to the positions. The most frequent words are broadcast to avoid skew, so any word
   left for the shuffle join accounts for only a tiny fraction of the positions.
4. Repartition by block and reassemble the ids in position order.

Steps 3 and 4 process the blocks in several waves, so the shuffle files hold only part of the corpus.
Decoding joins the ids to a lookup table of token bytes.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from fundloom.functions.expressions import identifier, named_columns
from fundloom.llm import arrays, pretokens
from fundloom.llm.corpus import sanitize_text
from fundloom.llm.runtime import map_batches, stored, workspace
from fundloom.llm.tokenizing import read_tokenizer_definition
from fundloom.operators.frames import with_columns, union_by_name

BLOCK_BYTES = 16 << 20
SPLITTING_BYTES = 512 << 10
ASSEMBLED_WORDS = 1 << 17
# Limits on the broadcast table: number of words, and bytes per word.
COMMON_WORDS = 1 << 15
COMMON_WORD_BYTES = 64
# Ids decoded per row. Transferring a row to Python costs far more than a lookup, so ids are joined in chunks.
DECODED_RUN = 8

# A row with a null word represents a document: its only position is its start offset, and `uses` is its word count.
OCCURRENCE_SCHEMA = (
    "wave int, block long, word binary, doc_id long, uses int, positions binary"
)


class Vocabulary:
    """A vocabulary loaded from a `.tiktoken` file of base64-encoded tokens and ranks. A token's rank is its id."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._spark = spark
        lines = filter(
            None,
            map(str.split, read_tokenizer_definition(spark, ranks_path).splitlines()),
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                f"{ranks_path} lacks a token for some single byte, so it cannot encode every text"
            )

    @cached_property
    def tokens(self) -> DataFrame:
        """Lookup table from token `id` to `bytes`. Its size depends on the vocabulary file, not the corpus."""
        table = pa.table(
            {"id": pa.array(self.ranks.values(), pa.int32()), "bytes": list(self.ranks)}
        )
        return stored(self._spark.createDataFrame(table), "tokens")

    def encode(
        self,
        docs: DataFrame,
        then: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        waves: int = 6,
        block_bytes: int = BLOCK_BYTES,
        common_words: int = COMMON_WORDS,
    ) -> DataFrame:
        """Return each row's `doc_id` and the token `ids` of its full `text`, matching tiktoken's `encode_ordinary`.

        Each wave's output is transformed by `then` before it is materialized; use this to avoid storing
        all ids. The other settings affect only disk and memory usage.

        Null or empty text yields no ids, texts and words are never truncated, and special tokens are treated
        as ordinary text. Ties between pairs merge leftmost first. Rows are encoded independently, even if
        `doc_id` is null or duplicated. Other columns are ignored, and empty input produces empty output.
        """
        texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        options = {
            "classes": pretokens.character_classes(),
            "waves": waves,
            "block_bytes": block_bytes,
        }
        with workspace(self._spark, "words") as store:
            occurrences = store(
                map_batches(texts, _occurrences, OCCURRENCE_SCHEMA, **options)
            )
            word_counts = (
                occurrences.filter("word IS NOT NULL")
                .groupBy("word")
                .agg(*named_columns(uses="sum(uses)"))
            )
            lexicon = store(
                map_batches(
                    word_counts,
                    _encoded_words,
                    "word binary, ids binary, uses long",
                    ranks=self.ranks,
                )
            )
            short_words = lexicon.filter(f"length(word) <= {COMMON_WORD_BYTES}")
            frequent_words = store(
                short_words.orderBy(desc("uses"), "word")
                .limit(common_words)
                .drop("uses")
            )
            wave_dfs = (occurrences.filter(f"wave = {wave}") for wave in range(waves))
            return union_by_name(
                [
                    stored(
                        then(
                            _reassemble_documents(
                                df, frequent_words, lexicon.drop("uses")
                            )
                        ),
                        "ids",
                    )
                    for df in wave_dfs
                ]
            )

    def decode(
        self, rows: DataFrame, ids: str = "ids", into: str = "decoded"
    ) -> DataFrame:
        """Replace the array column `ids` with its decoded bytes, appended as the last column `into`.

        Null and unknown ids are skipped, null or empty arrays yield empty bytes, and arrays are never
        truncated. Rows are decoded independently, other columns pass through regardless of name, and empty
        input produces empty output. Broadcast joins avoid a shuffle and preserve the order of the ids.
        """
        passthrough_cols = [
            identifier(name)
            for name in rows.columns
            if name.lower() not in (ids.lower(), into.lower())
        ]
        rows = rows.selectExpr(
            f"struct({', '.join(['true', *passthrough_cols])}) AS row",
            f"{identifier(ids)} AS ids",
        )
        chunks = with_columns(
            rows,
            start=f"explode(sequence(0, greatest(size(ids), 1) - 1, {DECODED_RUN}))",
        )
        offsets = range(DECODED_RUN)
        id_exprs = (f"get(ids, start + {i}) AS id_{i}" for i in offsets)
        chunks = chunks.selectExpr("if(start = 0, row, NULL) AS row", *id_exprs)
        for i in offsets:
            chunks = chunks.join(
                broadcast(self.tokens.toDF(f"id_{i}", f"bytes_{i}")), f"id_{i}", "left"
            )
        concat_args = ", ".join(f"coalesce(bytes_{i}, X'')" for i in offsets)
        decoded_chunks = chunks.selectExpr("row", f"concat({concat_args}) AS bytes")
        decoded_df = map_batches(
            decoded_chunks, _concatenated, decoded_chunks.schema.toNullable().toDDL()
        )
        return decoded_df.selectExpr(
            *(f"row.{name}" for name in passthrough_cols),
            f"bytes AS {identifier(into)}",
        )


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids by merging adjacent pairs, lowest rank first, until no pair forms a token."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # `ends[i]` is the end of the segment starting at i (0 if none); `starts[i]` is the start of the one ending at i.
    ends = list(range(1, size + 1))
    starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = ends[start]
        if 0 < middle < end and ends[middle] == end:
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(word[starts[start] : end])) is not None:
                heappush(merge_heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _occurrences(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, waves: int, block_bytes: int
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(arrays.rebatch(batches, "text", block_bytes)):
        for columns in _explode_block(block, classes):
            num_rows = len(columns[0])
            yield np.full(num_rows, (partition_id + block_index) % waves), np.full(
                num_rows, partition_id << 32 | block_index
            ), *columns


def _explode_block(block: pa.RecordBatch, classes: np.ndarray) -> Iterator[tuple]:
    """Yield a block's document rows, then its word rows with delta-encoded positions."""
    chunks = arrays.text_chunk_slices(block["text"], SPLITTING_BYTES)
    words, word_counts = zip(
        *(pretokens.split(block["text"][chunk], classes) for chunk in chunks)
    )
    words = pa.concat_arrays(words).dictionary_encode()
    word_counts = np.concatenate(word_counts)
    doc_starts = arrays.encode_varints(
        arrays.lengths_to_offsets(word_counts)[:-1], np.arange(len(word_counts) + 1)
    )
    yield pa.nulls(len(word_counts)), block["doc_id"], word_counts, doc_starts

    # Sorted words compress better on disk.
    sort_indices = pc.sort_indices(words.dictionary).to_numpy()
    codes = np.argsort(sort_indices).take(words.indices)
    frequencies = np.bincount(codes)
    offsets = arrays.lengths_to_offsets(frequencies)
    positions = np.sort(codes << 32 | np.arange(len(codes))).astype(np.int32)
    deltas = np.diff(positions, prepend=np.int32(0))
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    yield words.dictionary.take(sort_indices), pa.nulls(
        len(frequencies)
    ), frequencies, arrays.encode_varints(deltas, offsets)


def _encoded_words(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[tuple]:
    for batch in batches:
        encoded = [merge_bytes(word, ranks) for word in batch["word"].to_pylist()]
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        yield batch["word"], arrays.encode_varints(
            ids, arrays.lengths_to_offsets(list(map(len, encoded)))
        ), batch["uses"]


def _reassemble_documents(
    occurrences: DataFrame, frequent_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    words = occurrences.filter("word IS NOT NULL").select("block", "word", "positions")
    rare_words = words.join(broadcast(frequent_words), "word", "left_anti")
    encoded = (
        words.join(broadcast(frequent_words), "word")
        .union(rare_words.join(lexicon.hint("merge"), "word"))
        .drop("word")
    )
    docs = occurrences.filter("word IS NULL").select(
        "block", "doc_id", "uses", "positions"
    )
    blocks = (
        union_by_name([encoded, docs])
        .repartition("block")
        .sortWithinPartitions("block")
    )
    return map_batches(blocks, _laid_out, "doc_id long, ids array<int>")


def _laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for block_batches in arrays.groups(batches, "block"):
        block = pa.concat_batches(list(block_batches))
        words = block.filter(block["ids"].is_valid())
        docs = block.filter(block["ids"].is_null())
        ids = arrays.list_column(*arrays.decode_varints(words["ids"]))
        row_by_position = _index_rows_by_position(words["positions"])
        starts = arrays.decode_varints(docs["positions"])[0]
        counts = docs["uses"].to_numpy()
        for chunk in arrays.chunk_slices(counts + 1, ASSEMBLED_WORDS):
            tokens, offsets = arrays.flatten_values(
                ids.take(
                    row_by_position[arrays.concat_ranges(starts[chunk], counts[chunk])]
                )
            )
            yield docs["doc_id"][chunk], arrays.list_column(
                tokens, offsets[arrays.lengths_to_offsets(counts[chunk])]
            )


def _index_rows_by_position(positions: pa.Array) -> np.ndarray:
    """Map each position in a block to the row index of the word at that position."""
    deltas, offsets = arrays.decode_varints(positions)
    # Subtract the previous word's last position so that a single cumulative sum decodes all words.
    deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1], dtype=np.int32)[:-1]
    row_indices = np.empty(len(deltas), np.int32)
    row_indices[np.cumsum(deltas, dtype=np.int32)] = np.repeat(
        np.arange(len(positions), dtype=np.int32), np.diff(offsets)
    )
    return row_indices


def _concatenated(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Concatenate each row's byte chunks, which may span many batches. `row` is set only on the first chunk."""
    pending_rows, pending_chunks = [], []
    for batch in batches:
        content, offsets = arrays.flatten_bytes(batch["bytes"])
        row_starts = np.flatnonzero(batch["row"].is_valid())
        continuation, *texts = (
            chunk.tobytes() for chunk in np.split(content, offsets[row_starts])
        )
        pending_chunks.append(continuation)
        if texts:
            rows = pa.concat_arrays([*pending_rows, batch["row"].take(row_starts)])
            yield rows[:-1], [b"".join(pending_chunks)] * len(pending_rows) + texts[:-1]
            pending_rows = [rows[-1:]]
            pending_chunks = texts[-1:]
    if pending_rows:
        yield pending_rows[0], [b"".join(pending_chunks)]
