"""Exact substring deduplication: use suffix sorting to remove passages that occur earlier in the corpus.

A *window* is a substring of `min_bytes` bytes within one document. Suffixes that start with the same
window are adjacent in a suffix array, which identifies each window's first occurrence. A single
corpus-wide array could not be built in parallel, so the corpus is sharded by content:

1. Split texts into pieces such that equal windows have equal anchors (see `anchors`). A piece whose
   anchor occurs only once contains no duplicates and is filtered out without shuffling any text.
2. Shuffle the remaining pieces by anchor. Identical pieces are deduplicated to the earliest copy,
   and an anchor with too many distinct pieces is split using longer anchors. This prevents shard
   skew, however common a passage is.
3. Suffix-sort each shard with external induced sorting, in slices aligned to anchor boundaries, and
   keep only the first occurrence of each window. As in step 1, a piece whose anchor is now unique
   contains only first occurrences and skips the sort.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, octet_length, struct, when

from fundloom.functions.expressions import named_columns
from fundloom.llm import anchors, arrays
from fundloom.llm.corpus import get_texts_by_id, deduplicate_by_id, sanitize_text
from fundloom.llm.disk_queue import SpillConfig
from fundloom.llm.induced_sort import descending_suffixes
from fundloom.llm.runtime import Store, map_batches, map_column, stored, workspace
from fundloom.operators.frames import repartition_for_fanout, union_by_name
from fundloom.operators.joins import lookup
from fundloom.session import temporary_dir

SPANS_TYPE = "array<struct<start: int, stop: int>>"
ANCHORING_BYTES = 16 << 20


@dataclass(frozen=True)
class TaskLimits:
    """Per-task memory limits. These never affect the result."""

    pieces_per_anchor: int = 2048
    slice_bytes: int = 4 << 20
    queue_tuples: int = 1 << 20


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same document; the
    occurrences may overlap. Returns `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges,
    as `[start, stop)`) and `kept` (the remaining bytes, which may end mid-character).

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Long texts are never
    truncated. Rows with a null id are dropped, and rows with the same id are deduplicated to the one
    with the greatest text. Other columns are ignored, and empty input gives empty output.
    """
    texts = get_texts_by_id(docs)
    joined = texts.join(
        _find_repeated_spans(texts, min_bytes, limits), "doc_id", "left"
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return joined.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(docs, col("text"), col("spans"), "binary").alias("kept"),
    )


def strip_repeats(
    docs: DataFrame, min_bytes: int = 100, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Like `remove_repeats`, but return all input columns, with repeated passages removed from `text`.

    Partially removed characters are dropped entirely, as are documents with no text remaining.
    Null and empty input texts are left unchanged.
    """
    docs = deduplicate_by_id(docs)
    spans = _find_repeated_spans(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text")),
        min_bytes,
        limits,
    )
    is_unchanged = spans["spans"].isNull()
    stripped = when(is_unchanged, col("text")).otherwise(
        _remove_spans(docs, sanitize_text(), spans["spans"], "string")
    )
    joined = docs.join(spans, docs["doc_id"] == spans["doc_id"], "left").withColumn(
        "text", stripped
    )
    return joined.filter(is_unchanged | (col("text") != "")).drop(
        spans["doc_id"], spans["spans"]
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, limits: TaskLimits
) -> DataFrame:
    """Return the byte ranges to remove for each document that contains repeats."""
    if window < 1:
        raise ValueError("min_bytes must be at least 1")
    spark = texts.sparkSession
    with workspace(spark, "passages") as store, temporary_dir(
        spark, "queues"
    ) as spill_dir:
        anchor_bytes = min(window, max(8, window // 24 * 8))
        candidates = store(_find_candidate_pieces(texts, window, anchor_bytes))
        pieces = (
            texts.selectExpr("doc_id", "CAST(text AS binary) AS content")
            .join(candidates, "doc_id")
            .selectExpr("doc_id", "content", "inline(pieces)")
            .selectExpr(
                "*", f"substring(content, start + 1, windows + {window - 1}) AS piece"
            )
        )
        shards = repartition_for_fanout(
            _rebalance_pieces(pieces, window, anchor_bytes, limits, store), "anchor"
        ).sortWithinPartitions("anchor")
        first_runs = map_batches(
            shards,
            _first_occurrences,
            "doc_id long, start int, windows int",
            window=window,
            slice_bytes=limits.slice_bytes,
            spill=SpillConfig(spill_dir, limits.queue_tuples),
        )
        first_runs = first_runs.groupBy("doc_id").agg(
            *named_columns(spared="collect_list(struct(start, windows))")
        )
        joined = candidates.join(first_runs, "doc_id", "left")
        spans = stored(
            map_batches(
                joined, _spans, f"doc_id long, spans {SPANS_TYPE}", window=window
            ),
            "spans",
        )
    # Avoid a broadcast join: spans grow with the corpus and are many times larger in memory than on disk.
    return spans.hint("merge")


def _find_candidate_pieces(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """For each document, the places of the pieces whose anchor occurs more than once in the corpus."""
    schema = "anchor long, salt long, doc_id long, start int, windows int, periodic boolean, repeats boolean"
    # Salts depend on which texts share a batch, so sort to keep them deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    positions = map_batches(
        sorted_texts, _anchor_places, schema, window=window, anchor_bytes=anchor_bytes
    )
    with_counts = positions.selectExpr(
        "*", "count(*) OVER (PARTITION BY anchor, salt) AS occurrences"
    )
    candidates = with_counts.filter("periodic OR repeats OR occurrences > 1")
    return candidates.groupBy("doc_id").agg(
        *named_columns(pieces="collect_list(struct(anchor, start, windows, periodic))")
    )


def _anchor_places(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield each piece's anchor and position, flagging anchors that repeat within a batch.

    One row per anchor stays unsalted so that other batches can match it; the rest are salted to avoid skew.
    """
    for batch in batches:
        for chunk in arrays.text_chunk_slices(batch["text"], ANCHORING_BYTES):
            pieces = anchors.cut(
                *arrays.flatten_bytes(batch["text"][chunk]), window, anchor_bytes
            )
            doc_ids = batch["doc_id"][chunk].to_numpy()[pieces.row]
            order = np.argsort(pieces.anchor)
            duplicate_indices = np.flatnonzero(~arrays.changes(pieces.anchor[order]))
            salts = np.zeros(len(order), np.int64)
            is_repeated = np.zeros(len(order), bool)
            salts[order[duplicate_indices]] = doc_ids[order[duplicate_indices]] | 1
            is_repeated[order[duplicate_indices]] = is_repeated[
                order[duplicate_indices - 1]
            ] = True
            yield pieces.anchor, salts, doc_ids, pieces.start, pieces.windows, pieces.periodic, is_repeated


def _rebalance_pieces(
    pieces: DataFrame, window: int, anchor_bytes: int, limits: TaskLimits, store: Store
) -> DataFrame:
    """Deduplicate pieces, keeping the earliest copy, and subdivide those with a skewed anchor.

    The loop ends at the latest when anchors are as long as windows, since each then has a single window.
    """
    balanced_parts = []
    while True:
        earliest = pieces.groupBy("anchor", "piece", "periodic").agg(
            *named_columns(place="min(struct(doc_id, start))")
        )
        pieces = store(earliest.select("anchor", "piece", "periodic", "place.*"))
        if anchor_bytes == window:
            break
        hot_keys = store(
            pieces.groupBy("anchor")
            .count()
            .filter(f"count > {limits.pieces_per_anchor}")
            .select("anchor")
        )
        if hot_keys.isEmpty():
            break
        balanced_parts.append(lookup(pieces, hot_keys, ["anchor"], "left_anti"))
        anchor_bytes = window - (window - anchor_bytes) // 4
        pieces = map_batches(
            lookup(pieces, hot_keys, ["anchor"], "left_semi"),
            _cut_further,
            "anchor long, piece binary, periodic boolean, doc_id long, start int",
            window=window,
            anchor_bytes=anchor_bytes,
        )
    return union_by_name([*balanced_parts, pieces])


def _cut_further(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[tuple]:
    for batch in batches:
        for chunk in arrays.text_chunk_slices(batch["piece"], anchors.CHUNK_WINDOWS):
            content, offsets = arrays.flatten_bytes(batch["piece"][chunk])
            doc_ids, starts = arrays.numbers(batch[chunk], "doc_id", "start")
            splits = anchors.cut(content, offsets, window, anchor_bytes)
            lengths = splits.windows + window - 1
            subpiece_bytes = content[
                arrays.concat_ranges(offsets[splits.row] + splits.start, lengths)
            ]
            subpieces = arrays.binary_column(
                subpiece_bytes, arrays.lengths_to_offsets(lengths)
            )
            yield splits.anchor, subpieces, splits.periodic, doc_ids[
                splits.row
            ], starts[splits.row] + splits.start


def _first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int, slice_bytes: int, spill: SpillConfig
) -> Iterator[Sequence[np.ndarray]]:
    """Yield the runs of consecutive windows in a shard that have no earlier occurrence."""
    for pieces in _slices(batches, slice_bytes):
        keys, is_periodic = arrays.numbers(pieces, "anchor", "periodic")
        group_sizes = np.diff(arrays.run_offsets(keys))
        may_repeat = np.repeat(group_sizes > 1, group_sizes) | is_periodic
        unique = pieces.filter(~may_repeat)
        yield *arrays.numbers(unique, "doc_id", "start"), pc.binary_length(
            unique["piece"]
        ).to_numpy() - window + 1
        if may_repeat.any():
            yield _first_occurrences_by_suffix_order(
                pieces.filter(may_repeat), window, spill
            )


def _first_occurrences_by_suffix_order(
    pieces: pa.RecordBatch, window: int, spill: SpillConfig
) -> Sequence[np.ndarray]:
    # Sort pieces into corpus order so that the minimum position is the first occurrence.
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    content, offsets = arrays.flatten_bytes(pieces["piece"])
    is_window_start = np.ones(len(content), bool)
    for distance in range(1, window):
        is_window_start[offsets[1:] - distance] = False

    sentinel = running_min = len(content)
    is_first = np.zeros(sentinel + 1, bool)
    for positions, lcp_lengths in descending_suffixes(content, window, spill):
        starts = np.append(
            running_min, np.where(is_window_start[positions], positions, sentinel)
        )
        first_positions = np.minimum.reduceat(
            starts, np.flatnonzero(np.append(True, lcp_lengths < window))
        )
        is_first[first_positions[:-1]], running_min = True, first_positions[-1]
    is_first[running_min] = True

    is_run_start = arrays.changes(is_first)
    is_run_start[offsets] = True
    bounds = np.flatnonzero(is_run_start)
    runs = np.flatnonzero(is_first[bounds[:-1]])
    rows = np.searchsorted(offsets, bounds[runs], "right") - 1
    doc_ids, piece_starts = arrays.numbers(pieces, "doc_id", "start")
    return (
        doc_ids[rows],
        piece_starts[rows] + bounds[runs] - offsets[rows],
        np.diff(bounds)[runs],
    )


def _slices(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch an anchor-sorted shard into slices of about `target_bytes`, never splitting an anchor group."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for chunk in arrays.text_chunk_slices(
            batch["piece"], max(target_bytes // 8, 1), bytes_per_row=0
        ):
            rows = batch[chunk]
            last_group_start = int(arrays.run_offsets(rows["anchor"].to_numpy())[-2])
            if buffered_bytes >= target_bytes and last_group_start:
                yield pa.concat_batches([*buffered, rows[:last_group_start]])
                buffered = []
                buffered_bytes = 0
                rows = rows[last_group_start:]
            buffered.append(rows)
            buffered_bytes += rows["piece"].total_values_length
    if buffered:
        yield pa.concat_batches(buffered)


def _spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Subtract first occurrences from the candidate windows and merge the remaining byte ranges."""
    for batch in batches:
        # Positions encode the row index in the upper 32 bits, so one sort orders all documents in the batch.
        candidate_starts, candidate_stops = _window_ranges(batch["pieces"])
        first_run_starts, first_run_stops = _window_ranges(batch["spared"])
        starts = np.sort(np.concatenate((candidate_starts, first_run_stops)))
        stops = np.sort(np.concatenate((candidate_stops, first_run_starts)))
        starts, stops = starts[starts < stops], stops[starts < stops] + window - 1
        if not len(starts):
            continue
        has_gap = starts[1:] > stops[:-1]
        starts = starts[np.append(True, has_gap)]
        stops = stops[np.append(has_gap, True)]
        rows = starts >> 32
        offsets = arrays.run_offsets(rows)
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
        )
        yield batch["doc_id"].take(rows[offsets[:-1]]), arrays.list_column(
            spans, offsets
        )


def _window_ranges(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    flat_runs = runs.flatten()
    starts = (pc.list_parent_indices(runs).to_numpy() << 32) + flat_runs.field(
        "start"
    ).to_numpy()
    return starts, starts + flat_runs.field("windows").to_numpy()


def _remove_spans(
    docs: DataFrame, text: Column, spans: Column, return_type: str
) -> Column:
    rows = struct(text.cast("binary").alias("content"), spans.alias("spans"))
    return map_column(
        docs.sparkSession,
        rows,
        partial(_remove_spans_batch, as_text=return_type == "string"),
        return_type,
    )


def _remove_spans_batch(rows: pa.StructArray, as_text: bool) -> Iterator[list]:
    for chunk in arrays.text_chunk_slices(rows.field("content"), 1 << 20):
        results = []
        for content, spans in zip(
            rows.field("content")[chunk].to_pylist(),
            rows.field("spans")[chunk].to_pylist(),
        ):
            bounds = [
                0,
                *(
                    bound
                    for span in spans or ()
                    for bound in (span["start"], span["stop"])
                ),
                len(content),
            ]
            segments = [
                content[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            ]
            # Decode segments separately: joining two partial UTF-8 sequences could form a spurious character.
            results.append(
                "".join(seg.decode(errors="ignore") for seg in segments)
                if as_text
                else b"".join(segments)
            )
        yield results
