"""Data cleaning rules: repairs that transform values and checks that count or drop invalid rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fundloom.functions import dates, text
from fundloom.functions.expressions import Number, literal, named_columns, is_in
from fundloom.operators import ranking
from fundloom.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    combine_summaries,
)
from fundloom.session import materialize
from fundloom.sources.datasets import LINE_NO

# Maximum number of failing values listed in a log entry; the offenders table has all of them.
MAX_LOGGED_EXAMPLES = 20


@dataclass(frozen=True)
class Finding:
    """The audit log entry written when a check is triggered."""

    column: str
    action: str
    details: str


@dataclass(frozen=True)
class Repair:
    """A transformation that sets column values from SQL expressions.

    A repair is pruned when its columns are unused, but re-evaluated for each filter on them. With `once`
    it is evaluated exactly once per row, which suits expensive expressions that are often filtered on.
    """

    values: Mapping[str, str]
    once: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        """Return `df` with the column expressions applied."""
        return (
            with_columns_no_pushdown(df, **self.values)
            if self.once
            else with_columns(df, **self.values)
        )


@dataclass(frozen=True)
class Check:
    """A row-level check that counts the rows matching the `fails` predicate.

    With `drops`, failing rows are also removed and a null predicate counts as a failure; otherwise null passes.
    `if_none` is logged when no row fails; if it is unset, a passing check logs nothing.
    """

    finding: Finding
    fails: str
    drops: bool = False
    names_values: bool = False
    if_none: Finding | None = None


@dataclass(frozen=True)
class DeduplicationRule:
    """A rule that deduplicates on the dataset's key, keeping the earliest line and counting the dropped rows."""

    finding: Finding
    if_none: Finding | None = None


@dataclass(frozen=True)
class TableCheck:
    """A table-level check. `measure` returns a single row with `hits` and `note` columns.

    The optional `offenders` returns each failing value as `offender`, with its `row_count` and `first_line_no`.
    """

    finding: Finding
    measure: Callable[[DataFrame], DataFrame]
    if_none: Finding | None = None
    offenders: Callable[[DataFrame], DataFrame] | None = None


def summarize_top_values(counts_df: DataFrame, *group_columns: str) -> DataFrame:
    """Build a log `note` for each group, listing the `value` entries with the highest `frequency`."""
    top_values_df = ranking.top_n_per_group(
        counts_df, group_columns, MAX_LOGGED_EXAMPLES + 1, "frequency DESC, value"
    )
    display_expr = f"if(place > {MAX_LOGGED_EXAMPLES}, 'and others', coalesce(CAST(value AS string), 'null'))"
    return top_values_df.groupBy(*group_columns).agg(
        *named_columns(
            note=f"listagg({display_expr}, ', ') WITHIN GROUP (ORDER BY place)"
        )
    )


def trim(*columns: str) -> Repair:
    """Remove leading and trailing whitespace."""
    return Repair({column: text.trim_whitespace(column) for column in columns})


def upper_case(column: str, common_values: Iterable[str] = ()) -> Repair:
    """Trim and convert to upper case. Results for `common_values` are precomputed, purely as an optimization."""
    return _normalize_case(
        column,
        text.to_upper_case(column),
        {value: value.strip().upper() for value in common_values},
    )


def title_case(column: str, common_values: Iterable[str] = ()) -> Repair:
    """Trim and convert to title case. Results for `common_values` are precomputed, purely as an optimization."""
    return _normalize_case(
        column,
        text.to_title_case(column),
        {value: value.strip().title() for value in common_values},
    )


def canonicalize(column: str, canonical_values: Sequence[str]) -> Repair:
    """Trim, map known values to their canonical spelling and convert the rest to upper case."""
    return _normalize_case(
        column,
        text.canonical(column, canonical_values),
        {value: value for value in canonical_values},
    )


def _normalize_case(
    column: str, fallback_expr: str, precomputed: Mapping[str, str]
) -> Repair:
    return Repair({column: text.map_values(column, precomputed, fallback_expr)})


def parse_date(column: str, parser: Callable[[str], str] = dates.iso_date) -> Repair:
    """Parse strings as dates, yielding null on failure. A date-typed column is left unchanged."""
    parsed_expr = parser(f"CAST({column} AS string)")
    return Repair(
        {
            column: f"if(typeof({column}) = 'date', try_cast({column} AS date), {parsed_expr})"
        },
        once=True,
    )


def force_non_positive(column: str) -> tuple[Check, Repair]:
    """Count the positive values in a column that holds losses, then negate them."""
    finding = Finding(column, "SIGN_ERROR", "Negated positive values")
    return Check(finding, f"{column} > 0"), Repair({column: f"-abs({column})"})


def drop_invalid_dates(column: str) -> Check:
    """Drop rows whose date is missing or failed to parse."""
    finding = Finding(column, "DROP_INVALID_DATE", "Dropped rows without a valid date")
    return Check(finding, f"{column} IS NULL", drops=True)


def drop_non_positive(column: str, action: str = "DROP_NON_POSITIVE") -> Check:
    """Drop rows whose value is null, zero or negative."""
    finding = Finding(
        column, action, "Dropped rows whose value is missing, zero or negative"
    )
    return Check(finding, f"{column} <= 0", drops=True)


def drop_duplicate_keys(key_columns: Sequence[str]) -> DeduplicationRule:
    """Deduplicate by key, keeping the earliest line."""
    return DeduplicationRule(
        Finding(
            "+".join(key_columns),
            "DROP_DUPLICATE",
            "Dropped later lines of a repeated key",
        )
    )


def drop_duplicate_primary_keys(column: str) -> DeduplicationRule:
    """Deduplicate by primary key, keeping the earliest line, and log a pass if all keys are unique."""
    return DeduplicationRule(
        Finding(column, "DROP_DUPLICATE_PK", "Dropped later lines of a repeated key"),
        if_none=Finding(column, "UNIQUENESS_CHECK", "No key is repeated"),
    )


def check_padding(column: str) -> Check:
    """Count the values with leading or trailing whitespace."""
    finding = Finding(column, "STRIP_WHITESPACE", "Trimmed white space")
    return Check(finding, f"{column} != {text.trim_whitespace(column)}")


def check_valid_dates(column: str) -> Check:
    """Count missing or unparseable dates without dropping the rows."""
    return Check(
        Finding(column, "DATE_PARSE_ERROR", "Missing or invalid dates"),
        f"{column} IS NULL",
    )


def check_range(
    column: str, low: Number, high: Number, action: str, null_fails: bool
) -> Check:
    """Count and report the values outside the inclusive range `low` to `high`."""
    out_of_range = f"coalesce({column} NOT BETWEEN {literal(low)} AND {literal(high)}, {null_fails})"
    return Check(
        Finding(column, action, f"Values outside {low} to {high}"),
        out_of_range,
        names_values=True,
    )


def check_allowed_values(column: str, allowed_values: Sequence[str]) -> Check:
    """Count and report the values that are null or not in `allowed_values`."""
    finding = Finding(
        column, "ENUM_VIOLATION", f"Values other than {', '.join(allowed_values)}"
    )
    return Check(
        finding, f"({is_in(column, allowed_values)}) IS NOT TRUE", names_values=True
    )


def check_sign(column: str, action: str, zero_fails: bool = False) -> Check:
    """Count negative values, and also zeros if `zero_fails` is set."""
    if zero_fails:
        return Check(
            Finding(column, action, "Zero or negative values"), f"{column} <= 0"
        )
    return Check(Finding(column, action, "Negative values"), f"{column} < 0")


def check_future_dates(column: str, run_date: date | None = None) -> Check:
    """Count the dates after `run_date`, which defaults to the current date."""
    run_date_expr = literal(run_date) if run_date else "current_date()"
    return Check(
        Finding(column, "FUTURE_DATE_WARNING", "Dates after the run date"),
        f"{column} > {run_date_expr}",
    )


def check_unit_consistency(
    column: str, other_column: str, factor: Number, tolerance: Number
) -> Check:
    """Count the rows where two columns differ by more than `tolerance` after unit conversion."""
    return Check(
        Finding(
            f"{column}/{other_column}",
            "CONSISTENCY_WARNING",
            f"The two units differ by over {tolerance}",
        ),
        f"abs({column} - {other_column} * {literal(factor)}) > {literal(tolerance)}",
        if_none=Finding(column, "CONSISTENCY_CHECK", "The two units agree"),
    )


def check_component_sum(
    total_column: str, component_columns: Sequence[str], tolerance: Number
) -> Check:
    """Count the totals that differ from the sum of their components. Rows with a null component pass."""
    return Check(
        Finding(
            total_column,
            "SUM_MISMATCH_WARNING",
            f"Totals over {tolerance} away from the sum of their parts",
        ),
        f"abs({total_column} - ({' + '.join(component_columns)})) > {literal(tolerance)}",
        if_none=Finding(total_column, "INTEGRITY_CHECK", "Totals match their parts"),
    )


def log_expected_nulls(column: str, reason: str) -> Check:
    """Log the null count of a column where nulls are expected, even if the count is zero."""
    finding = Finding(column, "NULL_DOCUMENTED_BUSINESS_LOGIC", reason)
    return Check(finding, f"{column} IS NULL", if_none=finding)


def flag_percentile_outliers(
    column: str, low: Number = 0.01, high: Number = 0.99
) -> TableCheck:
    """Count the values strictly outside the exact, interpolated `low` and `high` quantiles."""

    def summarize_outliers(df: DataFrame) -> DataFrame:
        is_outlier = (
            f"{ranking.is_below_quantile(low)} OR {ranking.is_above_quantile(high)}"
        )
        histogram_df = materialize(
            ranking.histogram(df.filter(f"{column} IS NOT NULL"), column), "histogram"
        )
        return ranking.accumulate_histogram(histogram_df, column).agg(
            *named_columns(
                hits=f"coalesce(sum(frequency) FILTER (WHERE {is_outlier}), 0)",
                note=f"concat({ranking.quantile(column, low)}, ' to ', {ranking.quantile(column, high)})",
            )
        )

    details = f"Kept values outside the quantiles {low} and {high}"
    return TableCheck(Finding(column, "OUTLIER_FLAGGED", details), summarize_outliers)


def find_totals_above(
    df: DataFrame, key: str, column: str, threshold: Number, **extra_aggs: str
) -> DataFrame:
    """Return the non-null keys whose `column` sums to a `total` above `threshold`, along with any `extra_aggs`."""
    totals_df = (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*named_columns(total=f"sum({column})", **extra_aggs))
    )
    return totals_df.filter(f"total > {literal(threshold)}")


def check_group_total(
    key: str, column: str, threshold: Number, action: str
) -> TableCheck:
    """Count and report the keys (not rows) whose total exceeds `threshold`; see `find_totals_above`."""

    def summarize_violations(df: DataFrame) -> DataFrame:
        totals_df = find_totals_above(df, key, column, threshold).toDF(
            "value", "frequency"
        )
        return combine_summaries(
            totals_df.agg(*named_columns(hits="count(*)")),
            summarize_top_values(totals_df),
        )

    def find_violations(df: DataFrame) -> DataFrame:
        totals_df = find_totals_above(
            df,
            key,
            column,
            threshold,
            row_count="count(*)",
            first_line_no=min_line_no_expr(df),
        )
        return totals_df.selectExpr(
            f"CAST({key} AS string) AS offender", "row_count", "first_line_no"
        )

    return TableCheck(
        Finding(column, action, f"Totals above {threshold} for {key}"),
        summarize_violations,
        offenders=find_violations,
    )


def min_line_no_expr(df: DataFrame) -> str:
    """Return an aggregate expression for the minimum line number, or null if `df` has no line number column."""
    return f"min({LINE_NO})" if LINE_NO in df.columns else "CAST(NULL AS bigint)"
