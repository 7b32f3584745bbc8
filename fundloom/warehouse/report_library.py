"""Run a script of SQL reports against the warehouse."""

import re
from collections.abc import Iterator, Mapping
from functools import partial
from importlib.resources import files as package_files
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.frames import create_literal_df
from fundloom.operators.totals import write_with_totals
from fundloom.session import run_concurrently
from fundloom.sources import folders
from fundloom.sources.csv_files import write_csv
from fundloom.warehouse.tables import Warehouse

EXPORT_SUMMARY_COLUMNS = {
    "report_no": "int",
    "report_name": "string",
    "column_count": "int",
    "row_count": "bigint",
}

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_REPORT_NAME = re.compile(r"^\s*--\s*report:\s*(\w+)", re.MULTILINE)
_READ_ONLY = re.compile(
    r"(?!.*\b(?:INSERT|MERGE|UPDATE|DELETE)\b)[\s(]*(?:SELECT|WITH|FROM|TABLE|VALUES)\b",
    re.DOTALL | re.IGNORECASE,
)


def standard_reports() -> str:
    """Return the SQL script for the thirty bundled business reports."""
    return (
        package_files(__package__)
        .joinpath("business_reports.sql")
        .read_text(encoding="utf-8")
    )


def statements(script: str) -> list[str]:
    """Split a SQL script on semicolons outside comments and quotes."""
    fragments = _STATEMENT.findall(script)
    return [
        fragment.strip()
        for fragment in fragments
        if re.sub(_COMMENT, "", fragment, flags=re.DOTALL).strip()
    ]


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def create_sql_session(warehouse: Warehouse) -> SparkSession:
    """Create an isolated session with the caller's config and the warehouse tables registered as views."""
    session = warehouse.spark.newSession()
    for name, value in (
        warehouse.spark.conf.getAll.items() - session.conf.getAll.items()
    ):
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    register_views(Warehouse(session, warehouse.root).read_all())
    return session


def run_reports(
    warehouse: Warehouse, out_dir: str, script: str | None = None
) -> DataFrame:
    """Run a Spark SQL script (the standard reports by default) and export each result as CSV.

    A `-- report: <name>` comment names a statement, and its output is `<number>_<name>.csv`.
    Each report sees the effects of all earlier statements and no later ones. Consecutive queries
    run concurrently. Returns the column and row counts of each exported report.
    """
    session = create_sql_session(warehouse)

    def export_report(report_no: int, text: str, df: DataFrame) -> tuple:
        name = name_match[1] if (name_match := _REPORT_NAME.search(text)) else "report"
        path = folders.join(out_dir, f"{report_no:02}_{name}.csv")
        _, (row_count,) = write_with_totals(
            df, partial(write_csv, path=path), "count(*)"
        )
        return report_no, name, len(df.columns), row_count

    export_summaries = []
    for step in _steps(statements(standard_reports() if script is None else script)):
        reports = [(text, df) for text in step if (df := session.sql(text)).columns]
        tasks = (
            partial(export_report, report_no, *report)
            for report_no, report in enumerate(reports, len(export_summaries) + 1)
        )
        export_summaries += run_concurrently(session, *tasks)
    return create_literal_df(warehouse.spark, export_summaries, EXPORT_SUMMARY_COLUMNS)


def _steps(sql_statements: list[str]) -> Iterator[list[str]]:
    """Group consecutive read-only queries. Any other statement may have side effects and gets its own step."""
    for is_read_only, group in groupby(sql_statements, _is_read_only):
        yield from [list(group)] if is_read_only else ([text] for text in group)


def _is_read_only(text: str) -> bool:
    return bool(
        _READ_ONLY.match(re.sub(f"{_COMMENT}|{_QUOTED}", " ", text, flags=re.DOTALL))
    )
