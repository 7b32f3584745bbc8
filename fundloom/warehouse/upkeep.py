"""Table maintenance that keeps lookups by scheme or investor cheap as batches accumulate.

Each batch is clustered independently, so its files for one year form a *sorted run*, and a key lookup
has to check every run. After a year of daily batches that is a full scan. Reclustering uses size-tiered
compaction: it merges runs of similar size and skips much larger ones. Both the runs per year and the
rewrites per row therefore stay logarithmic, regardless of how often the job runs.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from fundloom.functions.expressions import literal, named_columns
from fundloom.operators.frames import create_literal_df, union_by_name
from fundloom.session import run_concurrently
from fundloom.sources.batches import BATCH_NO
from fundloom.warehouse.intake import MEASURES
from fundloom.warehouse.layout import LAYOUTS, YEAR
from fundloom.warehouse.tables import Table, Warehouse

# Skip a run if its size exceeds this multiple of the combined size of all smaller runs in its year.
RUN_SIZE_RATIO = 2

REPORT_COLUMNS = {
    "table_name": "string",
    "year": "int",
    "runs_before": "int",
    "runs_after": "int",
    "merged_bytes": "bigint",
}


def recluster(warehouse: Warehouse) -> DataFrame:
    """Compact the eligible runs of the price and transaction tables, and return a report per table and year.

    Rows, ids and batch numbers are preserved, so a downstream star schema needs no refresh.
    An interrupted merge leaves its table unchanged. The input files are retained for plain Parquet readers.
    """
    reports = run_concurrently(
        warehouse.spark,
        *(partial(_recluster, warehouse.table(name)) for name in LAYOUTS),
    )
    return create_literal_df(
        warehouse.spark, [row for report in reports for row in report], REPORT_COLUMNS
    )


def select_runs_to_compact(run_sizes: Mapping[str, int]) -> list[str]:
    """Select the runs of one year to merge: none, or at least two such that the largest grows by 50% or more."""
    runs = sorted(run_sizes, key=run_sizes.get)
    while runs and run_sizes[runs[-1]] > RUN_SIZE_RATIO * sum(
        map(run_sizes.get, runs[:-1])
    ):
        runs.pop()
    return runs


def batch_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals of prices and transactions by year and batch. Maintenance must not change them."""
    return union_by_name(
        warehouse.read(name)
        .groupBy(
            *named_columns(table_name=literal(name), year=f"year({layout.day})"),
            BATCH_NO,
        )
        .agg(
            *named_columns(
                row_count="count(*)",
                measure_total=f"CAST(sum({MEASURES[name]}) AS decimal(30, 4))",
            )
        )
        for name, layout in LAYOUTS.items()
    )


def _recluster(table: Table) -> list[tuple]:
    file_sizes, runs_by_year = table.file_sizes(), {}
    for file in file_sizes:
        run, year, _ = file.split("/")
        runs_by_year.setdefault(int(year.removeprefix(f"{YEAR}=")), {}).setdefault(
            run, []
        ).append(file)
    files_to_merge, report = [], []
    for year, runs in sorted(runs_by_year.items()):
        run_sizes = {
            run: sum(map(file_sizes.get, files)) for run, files in runs.items()
        }
        selected_runs = select_runs_to_compact(run_sizes)
        files_to_merge += [file for run in selected_runs for file in runs[run]]
        runs_after = len(runs) - len(selected_runs) + bool(selected_runs)
        report.append(
            (
                table.dataset.name,
                year,
                len(runs),
                runs_after,
                sum(map(run_sizes.get, selected_runs)),
            )
        )
    if files_to_merge:
        table.merge_files(files_to_merge)
    return report
