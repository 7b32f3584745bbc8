"""Parallel CSV record splitting and validation, rejecting input that would lose, shift or alter data.

A *delivery* is a single file, or a folder of part files sharing a header. One distributed scan reads any
number of deliveries as lines and materializes them, so downstream code reads exactly what was validated.
Outside quotes, LF, CR and CRLF all terminate a record and may be mixed within a file.
Most records are a single line. Files with multiline quoted values are reassembled using a running sum
over their quotes, so even then no task has to read a whole file.
"""

import csv
import io
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from fundloom.functions.expressions import literal, named_columns, is_in
from fundloom.operators.frames import (
    with_columns,
    repartition_by_row_count,
    union_by_name,
)
from fundloom.operators.joins import broadcast_if_small
from fundloom.session import materialize
from fundloom.sources import folders

ACCEPTED = "accepted"
# Lineage columns: a record's delivery and its 1-based position in it. Header columns cannot use these names.
SOURCE_FILE = "source_file"
RECORD_NO = "record_no"

SHOWN_CHARACTERS = 200
LONGEST_HEADER = 1 << 17
# When joining multiline records, file splits are subdivided into chunks of at most 2 ** 17 lines.
PORTION_BITS = 17
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33

_SPLIT = ["file", "split"]
_BY_LINE = "PARTITION BY file, split ORDER BY row"
_BY_SPLIT = "PARTITION BY file ORDER BY split"

# A quote opens a value only at the start of a field. Quotes inside the value are escaped by doubling.
_OPENING = r'(?<![^,])"'
_QUOTED = rf'{_OPENING}[^"]*+(?:""[^"]*+)*+"'


@dataclass(frozen=True)
class ValidationResult:
    """Validation result for one delivery. `outcome` is `accepted` or the first failure below that applies.

    `not_utf8`: it contains invalid UTF-8. `unclosed_quote`: a quoted value is never closed. `no_header`: it
    is empty, or its first record is too long for a header. `other_header`: its part files have mismatched
    headers. `surplus_fields`: a record has more fields than the header.
    """

    outcome: str
    details: str = ""
    columns: tuple[str, ...] = ()
    row_count: int = 0
    files: Sequence[str] = ()


@dataclass(frozen=True)
class Screening:
    """Validation results by delivery name, with the materialized `lines` and per-split metadata in `splits`."""

    verdicts: Mapping[str, ValidationResult]
    lines: DataFrame
    splits: DataFrame

    def by_columns(self, names: Iterable[str]) -> dict[tuple[str, ...], list[str]]:
        """Group the accepted deliveries in `names` by their columns, so each group can be parsed in one pass."""
        groups = {}
        for name in names:
            if self.verdicts[name].outcome == ACCEPTED:
                groups.setdefault(self.verdicts[name].columns, []).append(name)
        return groups

    def records(self, names: Iterable[str]) -> DataFrame:
        """Return `source_file`, `record_no` and `record` for the given accepted deliveries, skipping empty lines."""
        file_filter = is_in(
            "file", (file for name in names for file in self.verdicts[name].files)
        )
        offsets = self.splits.filter(file_filter).select(
            *_SPLIT, "delivery", "first_row", "before", "has_header"
        )
        with_offsets = self.lines.filter(file_filter).join(
            broadcast_if_small(offsets), _SPLIT
        )
        return with_offsets.filter("row > first_row OR NOT has_header").selectExpr(
            f"delivery AS {SOURCE_FILE}",
            f"before + row - first_row + 1 AS {RECORD_NO}",
            "record",
        )

    def opening(self, count: int) -> "Screening":
        """Return a copy without the file splits that lie beyond the first `count` records of every delivery."""
        leading_splits = self.splits.filter(f"before < {count}").selectExpr(
            "collect_set(file)", "coalesce(max(split), 0)"
        )
        files, last_split = leading_splits.first()
        return replace(
            self,
            lines=self.lines.filter(
                f"{is_in('file', files)} AND split <= {last_split}"
            ),
        )


def validate_path(spark: SparkSession, path: str) -> Screening:
    """Validate a file, a folder of part files or a glob pattern as a single delivery named after the path."""
    return _validate_scan(_Scan(spark, [path], literal(path)), [path])


def validate_folder(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> Screening:
    """Validate each named delivery in a folder independently, sharing the same few Spark jobs across all of them."""
    folder = folders.qualify_path(spark, folder).rstrip("/")
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", folders.join(folder, name)) for name in names
    ]
    name_expr = f"split(file, '/+')[{len(re.split('/+', folder))}]"
    return _validate_scan(
        _Scan(spark, paths, f"url_decode(replace({name_expr}, '+', '%2B'))"), names
    )


@dataclass(frozen=True)
class _Scan:
    """Input paths and the SQL expression that derives the `delivery` name from the `file` column."""

    spark: SparkSession
    paths: list[str]
    delivery: str

    def pieces(
        self, separator: str | None = None, files: Iterable[str] | None = None
    ) -> DataFrame:
        """Read text split on `separator` (any line ending by default), optionally restricted to `files`."""
        text_df = self.spark.read.text(self.paths, lineSep=separator).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "value AS record",
        )
        return text_df if files is None else text_df.filter(is_in("file", files))


def _validate_scan(scan: _Scan, names: Sequence[str]) -> Screening:
    lines = materialize(_with_row_ids(scan.pieces().filter("record != ''")), "lines")
    splits, summaries = _summarize_splits(lines, scan.delivery)
    utf8_summaries = [summary for summary in summaries.values() if not summary.garbled]
    multiline_files = {
        file: summary.header.fields
        for summary in utf8_summaries
        for file in summary.run_on
    }
    unclosed_quote_files = set()
    if multiline_files:
        (line_count,) = (
            splits.filter(is_in("file", multiline_files))
            .selectExpr("sum(size)")
            .first()
        )
        joined, unclosed_quote_files = _join_multiline_records(
            _limit_split_size(_read_lines_with_terminators(scan, multiline_files)),
            line_count,
        )
        lines = lines.filter(f"NOT {is_in('file', multiline_files)}").unionByName(
            materialize(joined, "records")
        )
        splits, updated_summaries = _summarize_splits(lines, scan.delivery)
        summaries |= {
            name: summary
            for name, summary in updated_summaries.items()
            if unclosed_quote_files.isdisjoint(summaries[name].files)
        }
    return Screening(
        {
            name: _build_validation_result(
                name, summaries.get(name), unclosed_quote_files
            )
            for name in names
        },
        lines,
        splits,
    )


def _build_validation_result(
    name: str, summary: Row | None, unclosed_quote_files: set[str]
) -> ValidationResult:
    if summary and summary.garbled:
        return ValidationResult(
            "not_utf8",
            f"{name} has bytes that are not UTF-8 in the line: {summary.garbled}",
        )
    if summary and unclosed_quote_files.intersection(summary.files):
        return ValidationResult(
            "unclosed_quote", f"{name} has a quoted value that never ends"
        )
    if not summary or len(summary.header.record) > LONGEST_HEADER:
        return ValidationResult("no_header", f"{name} has no header")
    if summary.headers > 1:
        return ValidationResult(
            "other_header",
            f"{name} has a part whose header does not conform to the others",
        )
    if summary.widest.fields > summary.header.fields:
        details = f"{summary.widest.fields} fields under a header of {summary.header.fields}: {summary.widest.shown}"
        return ValidationResult("surplus_fields", f"{name} has a record with {details}")
    return ValidationResult(
        ACCEPTED,
        "",
        _column_names(summary.header.record),
        summary.row_count,
        summary.files,
    )


def _column_names(header: str) -> tuple[str, ...]:
    """Parse the header, disambiguating blank and duplicate names by position as Spark's CSV reader does."""
    raw_names = next(csv.reader(io.StringIO(header, newline="")))
    name_counts = Counter(map(str.lower, [*raw_names, SOURCE_FILE, RECORD_NO, ""]))
    names = []
    for position, name in enumerate(raw_names):
        while name_counts[name.lower()] > 1:
            name = f"{name or '_c'}{position}"
            name_counts[name.lower()] += 1
        names.append(name)
    return tuple(names)


def _with_row_ids(lines: DataFrame) -> DataFrame:
    """Add row IDs. Spark scans file splits largest first, so the IDs reflect line order only within a split."""
    return with_columns(lines, row="monotonically_increasing_id()")


def _mask_quoted_values(text: str) -> str:
    return f"""if(contains({text}, '"'), regexp_replace({text}, r'{_QUOTED}', 'value'), {text})"""


def _has_unclosed_quote(text: str) -> str:
    return f"""(contains({text}, '"') AND {_mask_quoted_values(text)} RLIKE r'{_OPENING}')"""


def _count_occurrences(text: str, character: str) -> str:
    return f"(octet_length({text}) - octet_length(replace({text}, {literal(character)}, '')))"


def _summarize_splits(
    lines: DataFrame, delivery: str
) -> tuple[DataFrame, dict[str, Row]]:
    """Compute materialized per-split metadata and a summary of each non-empty delivery in a single pass."""
    preview_expr = f"left(make_valid_utf8(record), {SHOWN_CHARACTERS})"
    by_split = with_columns(
        lines, fields=f"{_count_occurrences(_mask_quoted_values('record'), ',')} + 1"
    ).groupBy(*_SPLIT)
    splits = by_split.agg(
        *named_columns(
            first_row="min(row)",
            size="count(*)",
            garbled=f"min({preview_expr}) FILTER (WHERE NOT is_valid_utf8(record))",
            # Using collect_set makes Spark hash-aggregate a task's few splits instead of sorting all their lines.
            runs_on=f"array_contains(collect_set({_has_unclosed_quote('record')}), true)",
            head=f"min_by(struct(fields, left(record, {LONGEST_HEADER + 1}) AS record), row)",
            widest=f"max_by(struct(fields, {preview_expr} AS shown), fields)",
        )
    )
    delivery_window = "OVER (PARTITION BY delivery ORDER BY file, split)"
    splits = with_columns(
        with_columns(splits, delivery=delivery),
        has_header=f"file IS DISTINCT FROM lag(file) {delivery_window}",
    )
    splits = materialize(
        with_columns(
            splits, before=f"sum(size - int(has_header)) {delivery_window} - size"
        ),
        "splits",
    )
    summary_aggs = named_columns(
        files="collect_set(file)",
        run_on="collect_set(file) FILTER (WHERE runs_on)",
        garbled="min(garbled)",
        header="min_by(head, struct(file, split))",
        headers="""size(collect_set(lower(replace(head.record, '"', ''))) FILTER (WHERE has_header))""",
        widest="max(widest)",
        row_count="sum(size - int(has_header))",
    )
    return splits, {
        row.delivery: row
        for row in splits.groupBy("delivery").agg(*summary_aggs).collect()
    }


def _read_lines_with_terminators(
    scan: _Scan, fields_by_file: Mapping[str, int]
) -> DataFrame:
    """Read all lines of the given files, recording the exact terminator that precedes each line in `broke`.

    This requires scanning with a fixed separator. CR and LF yield the same lines, but using a file's more
    frequent one keeps the scanned rows short. They are counted in a comma-separated scan, since commas are frequent.
    """
    multi_column_files = [
        file for file, field_count in fields_by_file.items() if field_count > 1
    ]
    cr_minus_lf = f"sum({_count_occurrences('record', '\r')} - {_count_occurrences('record', '\n')})"
    terminator_counts = (
        scan.pieces(",", multi_column_files)
        .groupBy("file")
        .agg(*named_columns(surplus=cr_minus_lf))
    )
    cr_files = {row.file for row in terminator_counts.filter("surplus > 0").collect()}

    def read_lines(files: set[str], primary_sep: str, secondary_sep: str) -> DataFrame:
        explode_expr = (
            f"posexplode(split(record, {literal(secondary_sep)})) AS (place, record)"
        )
        exploded = scan.pieces(primary_sep, files).selectExpr(*_SPLIT, explode_expr)
        return with_columns(
            exploded,
            broke=f"if(place = 0, {literal(primary_sep)}, {literal(secondary_sep)})",
        ).drop("place")

    return _with_row_ids(
        union_by_name(
            [
                read_lines(fields_by_file.keys() - cr_files, "\n", "\r"),
                read_lines(cr_files, "\r", "\n"),
            ]
        )
    )


def _limit_split_size(lines: DataFrame) -> DataFrame:
    """Subdivide and renumber splits, preserving order, so each is small enough to sort in one task."""
    chunk_index = f"shiftright(row % {1 << _ROW_BITS}, {PORTION_BITS})"
    return with_columns(
        lines, split=f"shiftleft(split, {_ROW_BITS - PORTION_BITS}) + {chunk_index}"
    )


def _join_multiline_records(
    lines: DataFrame, line_count: int
) -> tuple[DataFrame, set[str]]:
    """Reassemble lines into records, and return them with the set of files excluded for an unclosed quote.

    Each line ends inside or outside a quoted value. If that state is independent of the starting state, the
    line resets it (`settles`). Otherwise it propagates the previous state, toggled if `opens` is set. A split
    behaves like one long line, so the same running sum is applied within splits and then across them.
    """
    continuation_expr = """concat('"', record)"""
    line_states = with_columns(
        lines,
        opens=f"int({_has_unclosed_quote('record')})",
        settles=f"{_has_unclosed_quote('record')} = {_has_unclosed_quote(continuation_expr)}",
    )
    line_states = materialize(
        _with_quote_state(
            repartition_by_row_count(line_states, line_count, *_SPLIT), _BY_LINE
        ),
        "lines",
    )
    splits = line_states.groupBy(*_SPLIT).agg(
        *named_columns(opens="max_by(inside, row)", settles="bool_or(settles)")
    )
    splits = materialize(_with_quote_state(splits, _BY_SPLIT), "splits")
    file_end_states = splits.groupBy("file").agg(
        *named_columns(inside="max_by(inside, split)")
    )
    unclosed_quote_files = {
        row.file for row in file_end_states.filter("inside = 1").collect()
    }

    split_start_states = splits.selectExpr(
        *_SPLIT, f"lag(inside, 1, 0) OVER ({_BY_SPLIT}) AS entered"
    )
    line_states = line_states.filter(f"NOT {is_in('file', unclosed_quote_files)}").join(
        broadcast_if_small(split_start_states), _SPLIT
    )
    line_states = repartition_by_row_count(line_states, line_count, *_SPLIT)
    starts_in_quotes = f"coalesce(lag(if(is_settled, inside, inside ^ entered)) OVER ({_BY_LINE}), entered)"
    with_record_start = with_columns(
        line_states, start=f"if({starts_in_quotes} = 0, struct(split, row), NULL)"
    )
    with_record_start = with_columns(
        with_record_start, start=f"max(start) OVER ({_BY_LINE})"
    )
    previous_start_expr = f"max(max(start)) OVER ({_BY_SPLIT} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    previous_starts = materialize(
        with_record_start.groupBy(*_SPLIT).agg(
            *named_columns(carried=previous_start_expr)
        ),
        "splits",
    )
    with_record_start = with_columns(
        with_record_start.join(broadcast_if_small(previous_starts), _SPLIT),
        start="coalesce(start, carried)",
    )
    fragments = with_record_start.selectExpr(
        "file",
        "start.*",
        "broke || record AS part",
        "split AS own_split",
        "row AS own_row",
    )
    records = (
        repartition_by_row_count(fragments, line_count, *_SPLIT)
        .groupBy(*_SPLIT, "row")
        .agg(
            *named_columns(
                record="substr(listagg(part) WITHIN GROUP (ORDER BY own_split, own_row), 2)"
            )
        )
    )
    row_number_expr = f"row_number() OVER ({_BY_LINE})"
    return (
        records.filter("record != ''").selectExpr(
            *_SPLIT, "record", f"{row_number_expr} AS row"
        ),
        unclosed_quote_files,
    )


def _with_quote_state(df: DataFrame, order: str) -> DataFrame:
    """Add `inside` (the row ends in quotes, given an unquoted start) and `is_settled` (the start is irrelevant)."""
    cumulative = with_columns(
        df,
        openings=f"sum(opens) OVER ({order})",
        is_settled=f"bool_or(settles) OVER ({order})",
    )
    openings_before_reset = f"max(if(settles, openings - opens, 0)) OVER ({order})"
    return with_columns(
        cumulative, inside=f"(openings - {openings_before_reset}) % 2"
    ).drop("openings")
