"""Apply cleaning rules to a dataset to produce cleaned rows, rejected rows and audit findings."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from fundloom.functions.expressions import identifier, literal, named_columns
from fundloom.operators.dedupe import keep_first
from fundloom.operators.frames import (
    with_columns,
    create_empty_df,
    combine_summaries,
    union_by_name,
)
from fundloom.operators.joins import adaptive_lookup
from fundloom.quality.rules import (
    Check,
    Finding,
    DeduplicationRule,
    Repair,
    TableCheck,
    summarize_top_values,
    min_line_no_expr,
)
from fundloom.session import materialize, temporary_dir
from fundloom.sources import files, folders
from fundloom.sources.datasets import LINE_NO, Dataset

AUDIT_COLUMNS = ("dataset", "column_name", "action", "rows_affected", "details")
OFFENDER_SCHEMA = "column_name string, action string, offender string, row_count bigint, first_line_no bigint"


@dataclass(frozen=True)
class Tally:
    """Row counts per combination of failed checks, computed in one pass. Checks are keyed by step number."""

    combinations: DataFrame
    checks: Mapping[int, Check]

    @classmethod
    def of(cls, df: DataFrame, rules: Mapping[int, Repair | Check]) -> "Tally":
        """Apply the rules in order and count the check failures."""
        return cls.of_judged(_apply_rules(df, rules), rules)

    @classmethod
    def of_judged(
        cls, flagged_df: DataFrame, rules: Mapping[int, Repair | Check]
    ) -> "Tally":
        """Count already flagged rows. If any check reports failing values, materialize the result for reuse."""
        checks = {step: rule for step, rule in rules.items() if isinstance(rule, Check)}
        grouped = flagged_df.groupBy(
            "_dropped_by", *(f"_hit_{step}" for step in checks)
        )
        combinations_df = grouped.agg(
            *named_columns(_rows="count(*)", _first_line=min_line_no_expr(flagged_df))
        )
        reports_values = any(check.names_values for check in checks.values())
        return cls(
            (
                materialize(combinations_df, "tally")
                if reports_values
                else combinations_df
            ),
            checks,
        )

    @property
    def naming(self) -> dict[int, Finding]:
        """The findings of checks that report their failing values, keyed by step."""
        return {
            step: check.finding
            for step, check in self.checks.items()
            if check.names_values
        }

    def counts(self, **conditions: str) -> DataFrame:
        """Return one row with a row count for each of `conditions`, plus each check's failure count and any note."""
        conditions |= {
            f"hits_{step}": f"_hit_{step} IS NOT NULL" for step in self.checks
        }
        counts_df = self.combinations.selectExpr(
            *(
                f"coalesce(sum(_rows) FILTER (WHERE {condition}), 0) AS {name}"
                for name, condition in conditions.items()
            )
        )
        if not self.naming:
            return counts_df
        values_df = self.offenders().selectExpr(
            "step", "coalesce(offender, 'null') AS value", "row_count AS frequency"
        )
        note_exprs = (
            f"max(note) FILTER (WHERE step = {step}) AS note_{step}"
            for step in self.naming
        )
        return combine_summaries(
            counts_df, summarize_top_values(values_df, "step").selectExpr(*note_exprs)
        )

    def offenders(self) -> DataFrame:
        """Return the distinct failing values of each check that reports them, with the check's `step`."""
        stack_args = ", ".join(
            f"{step}, {literal(finding.column)}, {literal(finding.action)}, _hit_{step}"
            for step, finding in self.naming.items()
        )
        unpivot_expr = f"stack({len(self.naming)}, {stack_args}) AS (step, column_name, action, mark)"
        return (
            self.combinations.selectExpr("_rows", "_first_line", unpivot_expr)
            .filter("mark IS NOT NULL")
            .groupBy(
                "step",
                "column_name",
                "action",
                *named_columns(offender="substr(nullif(mark, ''), 2)"),
            )
            .agg(
                *named_columns(row_count="sum(_rows)", first_line_no="min(_first_line)")
            )
        )


@dataclass(frozen=True)
class CleaningResult:
    """The `clean`, `rejected` and `tally` outputs, all derived from one materialized pass over the raw rows."""

    clean: DataFrame
    rejected: DataFrame
    judged: DataFrame
    rules: Mapping[int, Repair | Check]

    def tally(self) -> Tally:
        """Count check failures from the stored flags without reading the data columns."""
        return Tally.of_judged(self.judged, self.rules)


@dataclass(frozen=True)
class Cleaner:
    """The cleaning pipeline for one dataset.

    `rules` run in order, each on the rows that earlier rules kept. Then `unique` deduplicates on the
    dataset's key, and `final_checks` validate the remaining rows without modifying them.
    """

    dataset: Dataset
    rules: Sequence[Repair | Check]
    unique: DeduplicationRule | None = None
    final_checks: Sequence[Check | TableCheck] = ()

    def __post_init__(self) -> None:
        if self.unique and not self.dataset.key:
            raise ValueError(f"{self.dataset.name} has no key to keep unique")
        if any(isinstance(check, Check) and check.drops for check in self.final_checks):
            raise ValueError("A check that drops rows belongs among the rules")

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the repaired rows that no rule drops."""
        df = raw_df
        for rule in self.rules:
            if isinstance(rule, Repair):
                df = rule.apply(df)
            elif rule.drops:
                df = df.filter(f"NOT ({rule.fails})")
        return keep_first(df, self.dataset.key) if self.unique else df

    def rejected(
        self, raw_df: DataFrame, cleaned_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the dropped rows with their raw values, and the action that dropped each in `dropped_by`.

        Pass the stored result of `clean` as `cleaned_df` to avoid recomputing it, here and in `offenders` and `audit`.
        """
        flagged_df = _apply_rules(
            raw_df.selectExpr("*", "struct(*) AS _raw"), dict(enumerate(self.rules))
        )
        dropped_df = flagged_df.filter("_dropped_by IS NOT NULL").selectExpr(
            "_raw.*", "_dropped_by AS dropped_by"
        )
        if not self.unique:
            return dropped_df
        duplicates_df = flagged_df.filter("_dropped_by IS NULL").join(
            cleaned_df or self.clean(raw_df), LINE_NO, "left_anti"
        )
        action = literal(self.unique.finding.action)
        return dropped_df.unionByName(
            duplicates_df.selectExpr("_raw.*", f"{action} AS dropped_by")
        )

    @contextmanager
    def routed(
        self, raw_df: DataFrame, group_by: Sequence[str] = (), order: str = LINE_NO
    ) -> Iterator[CleaningResult]:
        """Read, repair and validate the rows once, writing a temporary table that is deleted on context exit.

        Each row is stored with its repaired values, drop reason and check flags. Its raw values are stored
        only if they are needed and differ. Rows are deduplicated on the dataset's key within each `group_by`
        group, keeping the row with the lowest value of the SQL expression `order`.
        """
        rules = dict(enumerate(self.rules))
        raw_type = f"struct<{raw_df.schema.toNullable().toDDL()}>"
        cast_to_raw_expr = (
            f"CAST(struct({', '.join(map(identifier, raw_df.columns))}) AS {raw_type})"
        )
        keep_raw_expr = (
            f"NOT _raw <=> {cast_to_raw_expr}"
            if self.unique
            else "_dropped_by IS NOT NULL"
        )
        flagged_df = with_columns(
            _apply_rules(raw_df.selectExpr("*", "struct(*) AS _raw"), rules),
            _raw=f"if({keep_raw_expr}, _raw, NULL)",
        )
        with temporary_dir(raw_df.sparkSession, "routed") as temp_dir:
            df = flagged_df = files.replace_table(
                flagged_df, folders.join(temp_dir, "rows")
            )
            if self.unique:
                key_columns = [*group_by, *self.dataset.key]
                grouped = flagged_df.filter("_dropped_by IS NULL").groupBy(*key_columns)
                duplicate_keys_df = grouped.agg(
                    *named_columns(claims="count(*)", _winner=f"min({order})")
                ).filter("claims > 1")
                # Wrap the key in a struct to make the join null-safe.
                join_key_expr = f"struct({', '.join(key_columns)}) AS _key"
                min_order_df = files.replace_table(
                    duplicate_keys_df.selectExpr(join_key_expr, "_winner"),
                    folders.join(temp_dir, "keys"),
                )
                df = adaptive_lookup(
                    flagged_df.selectExpr("*", join_key_expr),
                    min_order_df,
                    ["_key"],
                    "left",
                    reused=True,
                )
                duplicate_action_expr = f"if({order} != _winner, {literal(self.unique.finding.action)}, NULL)"
                df = with_columns(
                    df, _dropped_by=f"coalesce(_dropped_by, {duplicate_action_expr})"
                )
            dropped_df = with_columns(
                df.filter("_dropped_by IS NOT NULL"),
                _raw=f"coalesce(_raw, {cast_to_raw_expr})",
            )
            cleaned_df = df.filter("_dropped_by IS NULL").selectExpr(
                *map(identifier, raw_df.columns)
            )
            yield CleaningResult(
                cleaned_df,
                dropped_df.selectExpr("_raw.*", "_dropped_by AS dropped_by"),
                flagged_df,
                rules,
            )

    @property
    def names_offenders(self) -> bool:
        """Whether any check reports its failing values."""
        return any(map(_reports_offenders, (*self.rules, *self.final_checks)))

    def tally(self, raw_df: DataFrame) -> Tally:
        """Count failures for all `rules` in one pass. Pass the result to `audit` and `offenders` to reuse it."""
        return Tally.of(raw_df, dict(enumerate(self.rules)))

    def offenders(
        self,
        raw_df: DataFrame,
        cleaned_df: DataFrame | None = None,
        tally: Tally | None = None,
    ) -> DataFrame:
        """Return each distinct failing value reported by the checks, with its row count and first line number."""
        retained_df = cleaned_df or self.clean(raw_df)
        tallies = (
            tally or self.tally(raw_df),
            Tally.of(retained_df, self._final(Check)),
        )
        offender_dfs = [
            create_empty_df(raw_df.sparkSession, OFFENDER_SCHEMA),
            *(t.offenders() for t in tallies if t.naming),
        ]
        for check in filter(_reports_offenders, self._final(TableCheck).values()):
            labels = {
                "column_name": literal(check.finding.column),
                "action": literal(check.finding.action),
            }
            offender_dfs.append(with_columns(check.offenders(retained_df), **labels))
        return union_by_name(offender_dfs).selectExpr(
            f"{literal(self.dataset.name)} AS dataset", *offender_dfs[0].columns
        )

    def audit(
        self,
        raw_df: DataFrame,
        cleaned_df: DataFrame | None = None,
        tally: Tally | None = None,
        offenders_table: str | None = None,
    ) -> DataFrame:
        """Return one row per finding and a final `SUMMARY` row, with `step` giving their order.

        Details include the most frequent failing values and refer to `offenders_table` for the full list.
        """
        counts_df = self._count(
            tally or self.tally(raw_df), cleaned_df or self.clean(raw_df)
        )
        steps = (*self.rules, self.unique, *self.final_checks)
        entries = []
        for step, rule in enumerate(steps):
            if rule and not isinstance(rule, Repair):
                referenced_table = offenders_table if _reports_offenders(rule) else None
                entries += _entries(
                    step, rule, f"note_{step}" in counts_df.columns, referenced_table
                )
        summary = Finding("*", "SUMMARY", "Rows read and kept")
        entries.append(
            _audit_entry_sql(
                len(steps),
                summary,
                "rows_in - rows_out",
                "concat(rows_in, ' and ', rows_out)",
                "true",
            )
        )
        return (
            counts_df.selectExpr(f"inline(array({', '.join(entries)}))")
            .filter("logged")
            .selectExpr(
                f"{literal(self.dataset.name)} AS dataset", *AUDIT_COLUMNS[1:], "step"
            )
        )

    def _final(self, check_type: type) -> dict:
        numbered_checks = enumerate(self.final_checks, len(self.rules) + 1)
        return {
            step: check
            for step, check in numbered_checks
            if isinstance(check, check_type)
        }

    def _count(self, tally: Tally, cleaned_df: DataFrame) -> DataFrame:
        """Return one row with `rows_in`, `rows_out` and the failure counts and notes of all checks by step number."""
        summaries = [tally.counts(rows_in="true", rows_left="_dropped_by IS NULL")]
        if self.unique or self._final(Check):
            summaries.append(
                Tally.of(cleaned_df, self._final(Check)).counts(rows_kept="true")
            )
        for step, check in self._final(TableCheck).items():
            summaries.append(
                check.measure(cleaned_df).toDF(f"hits_{step}", f"note_{step}")
            )
        rows_out_column = "rows_kept" if self.unique else "rows_left"
        duplicate_count_exprs = {
            f"hits_{len(self.rules)}": f"rows_left - {rows_out_column}"
        }
        return with_columns(
            combine_summaries(*summaries),
            rows_out=rows_out_column,
            **duplicate_count_exprs,
        )


def _reports_offenders(rule: Repair | Check | DeduplicationRule | TableCheck) -> bool:
    return (
        rule.names_values
        if isinstance(rule, Check)
        else isinstance(rule, TableCheck) and bool(rule.offenders)
    )


def _apply_rules(df: DataFrame, rules: Mapping[int, Repair | Check]) -> DataFrame:
    """Apply repairs and flag the checks that each row fails, without dropping any rows.

    A flag is null if the row passes. For checks that report failing values, it is `=` followed by the
    value, or an empty string if the value is null.
    """
    df = with_columns(df, _dropped_by="CAST(NULL AS string)")
    for step, rule in rules.items():
        if isinstance(rule, Repair):
            df = rule.apply(df)
            continue
        failure_condition = (
            f"_dropped_by IS NULL AND coalesce({rule.fails}, {rule.drops})"
        )
        flag_expr = (
            f"coalesce('=' || CAST({rule.finding.column} AS string), '')"
            if rule.names_values
            else "true"
        )
        df = with_columns(
            df,
            **{f"_hit_{step}": f"CASE WHEN {failure_condition} THEN {flag_expr} END"},
        )
        if rule.drops:
            df = with_columns(
                df,
                _dropped_by=f"nvl2(_hit_{step}, {literal(rule.finding.action)}, _dropped_by)",
            )
    return df


def _entries(
    step: int,
    rule: Check | DeduplicationRule | TableCheck,
    has_note: bool,
    offenders_table: str | None,
) -> list[str]:
    """Build SQL structs for a step's possible audit rows, each with the condition under which it is logged."""
    count_column = f"hits_{step}"
    finding = rule.finding
    if offenders_table:
        finding = replace(
            finding, details=f"{finding.details} (all listed in {offenders_table})"
        )
    entries = [
        _audit_entry_sql(
            step,
            finding,
            count_column,
            f"note_{step}" if has_note else "NULL",
            f"{count_column} > 0",
        )
    ]
    if rule.if_none:
        entries.append(
            _audit_entry_sql(
                step, rule.if_none, count_column, "NULL", f"{count_column} = 0"
            )
        )
    return entries


def _audit_entry_sql(
    step: int, finding: Finding, count_expr: str, note_expr: str, log_condition: str
) -> str:
    return (
        f"struct({step} AS step, {literal(finding.column)} AS column_name, "
        f"{literal(finding.action)} AS action, {count_expr} AS rows_affected, "
        f"concat_ws(': ', {literal(finding.details)}, {note_expr}) AS details, {log_condition} AS logged)"
    )
