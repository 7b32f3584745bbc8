"""Pack documents into training sequences by concatenating their token ids and splitting at a fixed length.

The first pass tokenises range partitions of the corpus and stores the token ids in *runs* of consecutive
documents. Prefix sums over the per-partition token counts give each run its global offset. The second
pass splits the runs at multiples of the sequence length. Sequences contained in a single run need no
shuffle; only the fragments at either end of each run are shuffled and merged.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns
from fundloom.llm import arrays
from fundloom.llm.corpus import get_texts_by_id
from fundloom.llm.runtime import map_batches, stored
from fundloom.llm.tokenizing import Definition, encode_documents

TOKENS_PER_RUN = 1 << 18
ID_BYTES = 4
PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise each text in full, append `end_id`, and pack the token ids into sequences in `doc_id` order.

    Returns a zero-based `sequence_id`, `n_tokens`, `ids` (little-endian uint32) and `pieces`. Each piece
    describes a span of one document: `doc_id`, `start` within the document, `length`, the document's total
    `doc_tokens`, and `offset` within the sequence. Only the last sequence can be short; it is padded with
    `pad_id` unless its length is a power of two.

    Null text is treated as empty and produces only `end_id`; long texts span multiple sequences. Rows with
    a null `doc_id` are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    runs_df = map_batches(
        get_texts_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id"),
        _runs,
        "part int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, ids binary",
        definition=Definition.read(docs.sparkSession, tokenizer_path),
        end_id=end_id,
    )
    runs_df = stored(runs_df, "token-runs")
    # Safe to collect: there is one row per shuffle partition, regardless of corpus size.
    tokens_per_partition = dict(
        sorted(runs_df.groupBy("part").sum("n_tokens").collect())
    )
    part_starts = dict(
        zip(tokens_per_partition, accumulate(tokens_per_partition.values(), initial=0))
    )

    piece_schema = ", ".join(f"{field}: long" for field in PIECE_FIELDS)
    schema = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{piece_schema}>>"
    complete_df, fragments_df = (
        map_batches(
            runs_df, _cut, schema, part_starts=part_starts, length=length, whole=whole
        )
        for whole in (True, False)
    )
    return complete_df.unionByName(_merge_fragments(fragments_df, length, pad_id))


def _runs(
    batches: Iterator[pa.RecordBatch], definition: Definition, end_id: int
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    batch_start = 0
    for doc_ids, token_ids, offsets in encode_documents(batches, definition, end_id):
        run_doc_offsets = arrays.run_offsets(offsets[:-1] // TOKENS_PER_RUN)
        run_token_offsets = offsets[run_doc_offsets]
        yield (
            np.full(len(run_token_offsets) - 1, partition_id),
            batch_start + run_token_offsets[:-1],
            np.diff(run_token_offsets),
            arrays.list_column(doc_ids, run_doc_offsets),
            arrays.list_column(np.diff(offsets), run_doc_offsets),
            arrays.binary_column(token_ids, run_token_offsets),
        )
        batch_start += len(token_ids)


def _cut(
    batches: Iterator[pa.RecordBatch],
    part_starts: dict[int, int],
    length: int,
    whole: bool,
) -> Iterator[list]:
    """Split runs at multiples of `length`, yielding complete sequences if `whole` is true and fragments otherwise."""
    for batch in batches:
        for partition_id, local_start, _, doc_ids, doc_tokens, id_bytes in zip(
            *batch.columns
        ):
            doc_tokens = doc_tokens.values.to_numpy()
            doc_bounds = (
                part_starts[partition_id.as_py()]
                + local_start.as_py()
                + arrays.lengths_to_offsets(doc_tokens)
            )
            run_start, run_end = doc_bounds[0], doc_bounds[-1]
            token_ids = np.frombuffer(
                id_bytes.as_buffer(),
                f"<u{id_bytes.as_buffer().size // (run_end - run_start)}",
            )

            seq_bounds = np.union1d(
                (run_start, run_end),
                np.arange(run_start - run_start % -length, run_end, length),
            )
            piece_bounds = np.union1d(doc_bounds, seq_bounds)
            rows = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
            fields = (
                doc_ids.values.take(rows),
                piece_bounds[:-1] - doc_bounds[rows],
                np.diff(piece_bounds),
                doc_tokens[rows],
            )
            pieces = pa.StructArray.from_arrays(
                [*fields, piece_bounds[:-1] % length], PIECE_FIELDS
            )
            columns = (
                pa.array(seq_bounds[:-1] // length),
                pa.array(np.diff(seq_bounds)),
                arrays.binary_column(token_ids.astype("<u4"), seq_bounds - run_start),
                arrays.list_column(pieces, np.searchsorted(piece_bounds, seq_bounds)),
            )
            yield [
                column.filter((np.diff(seq_bounds) == length) == whole)
                for column in columns
            ]


def _merge_fragments(fragments_df: DataFrame, length: int, pad_id: int) -> DataFrame:
    sorted_fragments = "sort_array(collect_list(struct(pieces[0].offset, ids, pieces)))"
    grouped_df = fragments_df.groupBy("sequence_id").agg(
        *named_columns(n_tokens="sum(n_tokens)", ends=sorted_fragments)
    )
    padded_bytes = (
        f"CAST({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {length}) AS int)"
    )
    padding = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    return grouped_df.selectExpr(
        "sequence_id",
        "n_tokens",
        f"rpad(aggregate(ends.ids, X'', (head, tail) -> concat(head, tail)), {padded_bytes}, {padding}) AS ids",
        "flatten(ends.pieces) AS pieces",
    )
