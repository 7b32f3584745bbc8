"""Detect structural faults in chat logs and repair each conversation at minimum edit cost.

The unit of work is a *segment*: a size-bounded run of consecutive turns. Nearly every conversation
fits in one segment and needs one shuffle. Larger ones are split into segments whose boundaries act as
checkpoints for the dynamic programming in `turn_edits`. Each segment is reduced to a small transition
table, costs are propagated backward and states forward through those tables, and then all segments
are repaired in parallel. Python receives only a segment's outline (one symbol per turn), not its texts.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count, groupby
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct

from fundloom.functions.expressions import named_columns
from fundloom.llm.corpus import sanitize_text
from fundloom.llm.runtime import Store, map_batches, map_column, stored, workspace
from fundloom.llm.turn_edits import (
    TERMINAL_COSTS,
    DELETE,
    INSERT,
    START,
    STATES,
    find_min_cost_edits,
    compute_suffix_costs,
)
from fundloom.operators.frames import with_columns, repartition_for_fanout
from fundloom.operators.joins import lookup
from fundloom.operators.ranking import add_global_row_number

SEGMENT_BYTES = 4 << 20
# Fixed overhead added to each turn's text size, which also bounds the number of turns per segment.
TURN_BYTES = 256
INFINITE_COST = 1 << 60

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_FAULT_EXPR = r"""CASE WHEN NOT turn.text RLIKE r'[^\x20\x09-\x0D]' THEN 'blank' WHEN turn.is_copy THEN 'duplicate'
                  WHEN NOT turn.text RLIKE r'[.!?][\x20\x09-\x0D]*+\z' THEN 'truncated' END"""
_SYMBOL_EXPR = "CASE WHEN fault = 'truncated' THEN upper(initial) WHEN fault IS NULL THEN initial ELSE 'x' END"
_EDITS_TYPE = "array<struct<letter: string, cost: int, role: string, place: int>>"


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments: `whole` holds single-segment conversations, and `cut` the segments of split ones."""

    whole: DataFrame
    cut: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns as `conv_id`, `position`, `turn`, `role` and `text`.

        Positions order the turns in a conversation but are not contiguous. Inserted turns have a null `turn` and empty text.
        """
        segments = self.whole.union(self.cut) if self.cut else self.whole
        turns = segments.selectExpr(
            "conv_id", "segment", "posexplode(repaired) AS (place, kept)"
        )
        return turns.selectExpr("conv_id", "2 * segment + place AS position", "kept.*")

    def report(self) -> DataFrame:
        """Return one row per conversation with its fault counts and the edits applied.

        `gaps` counts the missing turn numbers between the minimum and maximum, and is null on 64-bit overflow.
        `blank`, `duplicate` and `truncated` count turns by their first matching fault, and `illegal` counts
        invalid role transitions between adjacent turns. `audit` has one letter per edit and `cost` is the total
        edit cost. `repaired_sha256` is the digest of the repaired turns as `role:text` lines. Partial digests
        cannot be merged, so computing it streams all segments of a conversation through a single task.
        """
        transcript_expr = r"CAST(array_join(transform(repaired, turn -> concat(turn.role, ':', turn.text)), '\n') AS binary)"
        report = self.whole.selectExpr(
            "conv_id",
            *COUNT_COLUMNS,
            "audit",
            f"sha2({transcript_expr}, 256) AS repaired_sha256",
        )
        if self.cut:
            segments = _partition_and_sort_segments(
                self.cut.selectExpr(
                    "conv_id",
                    "segment",
                    *COUNT_COLUMNS,
                    "audit",
                    f"{transcript_expr} AS script",
                )
            )
            report = report.union(
                map_batches(segments, _summed, report.schema.toNullable().toDDL())
            )
        return with_columns(report, gaps="try_cast(gaps AS long)")


def repair_conversations(
    turns: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> RepairResult:
    """Repair the conversations in a DataFrame with columns `conv_id`, `turn`, `role` and `text`.

    A turn is *blank* if its text is all ASCII whitespace, else a *duplicate* if its role and text appear earlier
    in the conversation, else *truncated* if it does not end in `.`, `!` or `?`. Roles are identified by their
    first letter. Blank and duplicate turns are deleted. The rest are kept, relabeled or deleted, and empty turns
    are inserted, so that roles alternate at minimum cost. Cost ties go to the repair whose audit string sorts
    first alphabetically. Results do not depend on `segment_bytes`.

    Turns are ordered by turn number (nulls first), role and text, so a repeated row counts as a duplicate.
    A null role or text is treated as empty. Texts and conversations are processed in full regardless of length.
    Rows with a null `conv_id` are dropped, other columns are ignored, and empty input produces empty output.
    """
    id_columns = (col(name).cast("long") for name in ("conv_id", "turn"))
    turns = turns.select(
        *id_columns, sanitize_text("role").alias("role"), sanitize_text().alias("text")
    ).filter("conv_id IS NOT NULL")
    sizes = turns.groupBy("conv_id").agg(
        *named_columns(
            size="count(*)", weight=f"sum(octet_length(text) + {TURN_BYTES}L)"
        )
    )
    span_expr = f"greatest(1, (size * {segment_bytes}BD) DIV weight) AS span"
    long_conversations = stored(
        sizes.filter(f"weight > {segment_bytes}").selectExpr("conv_id", span_expr),
        "heavy",
    )
    if long_conversations.isEmpty():
        return RepairResult(_repair_segments(_segment_short_conversations(turns)), None)
    with workspace(turns.sparkSession, "segments") as store:
        segments = store(
            _segment_long_conversations(
                store(lookup(turns, long_conversations, ["conv_id"]))
            )
        )
        repaired_long = stored(
            _repair_segments(
                segments.join(
                    _compute_boundary_states(segments, store), ["conv_id", "segment"]
                )
            ),
            "repairs",
        )
    return RepairResult(
        _repair_segments(
            _segment_short_conversations(
                lookup(turns, long_conversations, ["conv_id"], "left_anti")
            )
        ),
        repaired_long,
    )


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    # Partition by a hash of the id to keep this shuffle separate from an upstream join's, which may need skew splitting.
    turns = with_columns(turns, segment="0L", lane="xxhash64(conv_id)").repartition(
        "lane"
    )
    flagged = with_columns(
        turns,
        is_copy="row_number() OVER (PARTITION BY lane, conv_id, role, text ORDER BY turn) > 1",
    )
    boundary_defaults = {
        "state": str(START),
        "ahead": "CAST(NULL AS array<long>)",
        "turn_before": "bigint(NULL)",
    }
    return with_columns(
        _build_segments(flagged, "lane"), **boundary_defaults, initial_before="''"
    )


def _segment_long_conversations(turns: DataFrame) -> DataFrame:
    """Assign global row numbers and group every `span` turns into a segment keyed by its starting row number."""
    sort_columns = ["conv_id", "turn", "role", "text", "source"]
    numbered = add_global_row_number(
        with_columns(turns, source="spark_partition_id()"), sort_columns
    )
    first_occurrences = numbered.groupBy("conv_id", "role", sha2("text", 256)).agg(
        *named_columns(place="min(place)")
    )
    flagged = numbered.join(
        first_occurrences.selectExpr("place", "true AS is_original"), "place", "left"
    )
    return _build_segments(
        with_columns(
            flagged, segment="place - place % span", is_copy="is_original IS NULL"
        )
    )


def _build_segments(turns: DataFrame, *partition_columns: str) -> DataFrame:
    segments = turns.groupBy(*partition_columns, "conv_id", "segment")
    segments = with_columns(
        segments.agg(
            *named_columns(
                turns="sort_array(collect_list(struct(turn, role, text, is_copy)))"
            )
        ),
        faults=f"transform(turns, turn -> {_FAULT_EXPR})",
        initials="transform(turns.role, role -> if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o'))",
    )
    return with_columns(
        segments,
        outline=f"array_join(zip_with(initials, faults, (initial, fault) -> {_SYMBOL_EXPR}), '')",
    )


def _compute_boundary_states(segments: DataFrame, store: Store) -> DataFrame:
    """Compute each segment's boundary context: its entry `state`, the preceding turn and the suffix costs (`ahead`)."""
    keys = ["conv_id", "segment"]
    key_schema = "conv_id long, segment long, "
    last_turn_exprs = (
        "element_at(turns.turn, -1) AS last_turn",
        "element_at(initials, -1) AS last_initial",
    )
    outlines = store(segments.selectExpr(*keys, "outline", *last_turn_exprs))
    transition_costs = map_batches(
        repartition_for_fanout(outlines, *keys),
        _crossings,
        key_schema + "costs array<array<long>>",
    )
    suffix_costs = store(
        map_batches(
            _partition_and_sort_segments(transition_costs, backwards=True),
            _checkpoints,
            key_schema + "ahead array<long>",
        )
    )
    exit_states = map_batches(
        repartition_for_fanout(outlines.join(suffix_costs, keys), *keys),
        _exits,
        key_schema + "exits array<int>",
    )
    entry_states = map_batches(
        _partition_and_sort_segments(exit_states), _entries, key_schema + "state int"
    )
    window = "OVER (PARTITION BY conv_id ORDER BY segment)"
    previous_turn_exprs = (
        f"lag(last_turn) {window} AS turn_before",
        f"lag(last_initial, 1, '') {window} AS initial_before",
    )
    return store(
        outlines.selectExpr(*keys, *previous_turn_exprs)
        .join(suffix_costs, keys)
        .join(entry_states, keys)
    )


def _partition_and_sort_segments(
    segments: DataFrame, backwards: bool = False
) -> DataFrame:
    return segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", ascending=not backwards
    )


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Compute each segment's minimum cost from every entry state to every exit state."""
    terminal_cost_vectors = [
        [0 if state == target else INFINITE_COST for state in STATES]
        for target in STATES
    ]
    for batch in batches:
        costs_by_exit = (
            [
                compute_suffix_costs(outline, terminal_costs)
                for terminal_costs in terminal_cost_vectors
            ]
            for outline in batch["outline"].to_pylist()
        )
        yield batch["conv_id"], batch["segment"], [
            list(zip(*costs)) for costs in costs_by_exit
        ]


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, segments in _group_by_conversation(batches):
        suffix_costs = None
        for segment in segments:
            yield [conv_id], [segment["segment"]], [suffix_costs]
            suffix_costs = [
                min(map(add, costs, suffix_costs or TERMINAL_COSTS))
                for costs in segment["costs"]
            ]


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Map each entry state of a segment to the exit state reached by its minimum-cost edits."""
    for batch in batches:
        segments = zip(batch["outline"].to_pylist(), batch["ahead"].to_pylist())
        edit_paths = (
            [
                list(find_min_cost_edits(outline, state, suffix_costs))
                for state in STATES
            ]
            for outline, suffix_costs in segments
        )
        yield batch["conv_id"], batch["segment"], [
            [edits[-1].state for edits in segment_paths] for segment_paths in edit_paths
        ]


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, segments in _group_by_conversation(batches):
        state = START
        for segment in segments:
            yield [conv_id], [segment["segment"]], [state]
            state = segment["exits"][state]


def _repair_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's `repaired` turns, `audit` string and counts, which are additive across a conversation."""
    edits = map_column(
        segments.sparkSession,
        struct("outline", "state", "ahead"),
        _compute_edits,
        _EDITS_TYPE,
    )
    segments = with_columns(
        segments.withColumn("edits", edits),
        numbers="array_distinct(array_compact(array_append(turns.turn, turn_before)))",
        roles="initial_before || array_join(initials, '')",
    )
    turn_expr = """struct(turns[edit.place].turn AS turn, coalesce(edit.role, turns[edit.place].role) AS role,
                     coalesce(turns[edit.place].text, '') AS text)"""
    return segments.selectExpr(
        "conv_id",
        "segment",
        "coalesce(1BD + array_max(numbers) - array_min(numbers) - size(numbers), 0) AS gaps",
        *(
            f"bigint(size(filter(faults, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULT_TYPES
        ),
        "length(roles) - 1L - regexp_count(roles, '[sa](?=u)|u(?=a)') AS illegal",
        "aggregate(edits, 0L, (cost, edit) -> cost + edit.cost) AS cost",
        "array_join(edits.letter, '') AS audit",
        f"transform(filter(edits, edit -> edit.letter != '{DELETE}'), edit -> {turn_expr}) AS repaired",
    )


def _compute_edits(segments: pa.StructArray) -> Iterator[list]:
    @cache
    def get_indexed_edits(outline: str, state: int, *suffix_costs: int) -> list[tuple]:
        edits = find_min_cost_edits(outline, state, suffix_costs or None)
        turn_indices = count()
        return [
            (edit_code, cost, role, None if edit_code == INSERT else next(turn_indices))
            for edit_code, cost, role, _ in edits
        ]

    yield [
        get_indexed_edits(row["outline"], row["state"], *row["ahead"] or ())
        for row in segments.to_pylist()
    ]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, segments in _group_by_conversation(batches):
        totals, audits, digest, separator = Counter(), [], hashlib.sha256(), b""
        for segment in segments:
            totals.update({name: segment[name] for name in COUNT_COLUMNS})
            audits.append(segment["audit"])
            if segment["script"]:
                digest.update(separator + segment["script"])
                separator = b"\n"
        yield [conv_id], *([totals[name]] for name in COUNT_COLUMNS), [
            "".join(audits)
        ], [digest.hexdigest()]
