"""Apply scheme delete and recode requests while preserving referential integrity.

`tables` maps dataset names to DataFrames for the master and its four child tables. Results go to a
separate directory, so the inputs stay intact and an interrupted job is safe to rerun. To update the
warehouse in place, see `stored_changes`.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.expressions import named_columns
from fundloom.operators.dedupe import keep_first
from fundloom.operators.frames import with_columns, union_by_name
from fundloom.operators.graphs import find_terminal_nodes
from fundloom.operators.joins import lookup, adaptive_lookup
from fundloom.quality.integrity import count_rows_per_code
from fundloom.session import materialize, run_concurrently
from fundloom.sources import files, folders
from fundloom.sources.datasets import SCHEME_CHANGES_SCHEMA

MASTER = "fund_master"
CHILD_ROW_COUNT_COLUMNS = {
    "nav_history": "nav_rows",
    "scheme_performance": "performance_rows",
    "investor_transactions": "transaction_rows",
    "portfolio_holdings": "holding_rows",
}
SCHEME_TABLES = (MASTER, *CHILD_ROW_COUNT_COLUMNS)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read change requests from Parquet."""
    return spark.read.schema(SCHEME_CHANGES_SCHEMA).parquet(str(path))


def delete_outcomes(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each code to delete as `unknown` (not in the master), `blocked` (has child rows) or `deleted`."""
    sources = {
        "requests": requests.filter("change_type = 'delete'"),
        "master_rows": tables[MASTER],
        **{
            count_col: tables[name]
            for name, count_col in CHILD_ROW_COUNT_COLUMNS.items()
        },
    }
    references = union_by_name(
        df.selectExpr("amfi_code", f"true AS {count_col}")
        for count_col, df in sources.items()
    )
    reference_counts = references.groupBy("amfi_code").agg(
        *named_columns(**{count_col: f"count({count_col})" for count_col in sources})
    )
    has_child_rows = f"{' + '.join(CHILD_ROW_COUNT_COLUMNS.values())} > 0"
    return reference_counts.filter("requests > 0").selectExpr(
        "amfi_code",
        f"CASE WHEN master_rows = 0 THEN 'unknown' WHEN {has_child_rows} THEN 'blocked' ELSE 'deleted' END AS outcome",
        *CHILD_ROW_COUNT_COLUMNS.values(),
    )


def apply_deletes(
    requests: DataFrame, tables: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Write the `delete_outcomes` and the master without the deleted schemes; return the outcomes."""
    outcomes = files.replace_table(
        delete_outcomes(requests, tables), _output_path(out_dir, "delete_outcomes")
    )
    master = tables[MASTER]
    remaining_df = master.join(
        outcomes.filter("outcome = 'deleted'"), "amfi_code", "left_anti"
    )
    files.replace_table(
        remaining_df.selectExpr(*master.columns), _output_path(out_dir, MASTER)
    )
    return outcomes


def resolve_recodes(requests: DataFrame, master: DataFrame) -> DataFrame:
    """Resolve each fund's chain of recode requests, using the earliest request for each code.

    A fund is `moved` to its `final_code`, unless its chain has a cycle (`loop`) or collides with another
    fund (`conflict`). A fund without a request resolves to its own code, so final codes stay unique.
    """
    recodes = requests.filter("change_type = 'recode' AND new_amfi_code IS NOT NULL")
    edges = keep_first(recodes, ["amfi_code"], "change_id").selectExpr(
        "amfi_code AS source", "new_amfi_code AS target"
    )
    terminal_nodes = find_terminal_nodes(edges).selectExpr(
        "source AS amfi_code", "end", "true AS is_requested"
    )
    funds = master.filter("amfi_code IS NOT NULL").select("amfi_code").distinct()
    resolved_df = with_columns(
        funds.join(terminal_nodes, "amfi_code", "left"),
        end="if(is_requested, end, amfi_code)",
    )
    target_counts = resolved_df.groupBy("end").agg(*named_columns(arrivals="count(*)"))
    return lookup(
        resolved_df.filter("is_requested"), target_counts, ["end"], "left"
    ).selectExpr(
        "amfi_code",
        "if(arrivals = 1, end, amfi_code) AS final_code",
        "CASE WHEN arrivals = 1 THEN 'moved' WHEN arrivals > 1 THEN 'conflict' ELSE 'loop' END AS status",
    )


def remap_codes(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Replace each `amfi_code` listed in `moves` with its `final_code`, leaving all other values unchanged."""
    joined_df = adaptive_lookup(
        rows, moves.selectExpr("amfi_code", "final_code"), ["amfi_code"], "left"
    )
    return with_columns(
        joined_df, amfi_code="coalesce(final_code, amfi_code)"
    ).selectExpr(*rows.columns)


def apply_recodes(
    requests: DataFrame, tables: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Write every table with the final codes; return the `resolve_recodes` outcomes with `rows_changed`."""
    outcomes = materialize(resolve_recodes(requests, tables[MASTER]), "recodes")
    moves = outcomes.filter("status = 'moved'")

    def write_recoded_table(name: str) -> None:
        files.replace_table(
            remap_codes(tables[name], moves), _output_path(out_dir, name)
        )

    run_concurrently(
        requests.sparkSession, *(partial(write_recoded_table, name) for name in tables)
    )
    row_counts = count_rows_per_code(
        union_by_name(df.select("amfi_code") for df in tables.values())
    )
    return outcomes.join(row_counts, "amfi_code").selectExpr(
        *outcomes.columns, "if(status = 'moved', row_count, 0) AS rows_changed"
    )


def _output_path(out_dir: str, name: str) -> str:
    return folders.join(out_dir, f"{name}.parquet")
