"""Apply scheme deletes and recodes to the warehouse tables, exactly once per request.

Only files that contain a deleted or recoded scheme are rewritten. The new files and the change log are
staged and then committed atomically, so readers see either all of a batch of changes or none of it, and an
interrupted run leaves the tables unchanged.
"""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns
from fundloom.operators.frames import with_columns, create_empty_df, union_by_name
from fundloom.operators.joins import fits_broadcast
from fundloom.session import materialize, run_concurrently, unsorted_writes
from fundloom.sources import files, folders
from fundloom.sources.datasets import SCHEME_CHANGES_SCHEMA
from fundloom.warehouse import scheme_changes
from fundloom.warehouse.layout import filter_by_keys
from fundloom.warehouse.scheme_changes import (
    CHILD_ROW_COUNT_COLUMNS,
    MASTER,
    SCHEME_TABLES,
)
from fundloom.warehouse.tables import Warehouse

CHANGE_LOG_TABLE = "applied_changes"
# Maximum number of year partitions a task writes concurrently without sorting.
MAX_OPEN_YEAR_WRITERS = 32


def apply_changes(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply requests with a new `change_id`: deletes first, then recodes of the remaining funds.

    Ids, batch numbers and load times are preserved, except for the `updated_at` of a recoded fund. Returns
    `delete_outcome`, `recode_status` and `final_code` for each fund that existed before the latest
    run with new requests.
    """
    spark = warehouse.spark
    generations = warehouse.generations
    log_path = generations.current(CHANGE_LOG_TABLE)
    staged_log_path = generations.spare(CHANGE_LOG_TABLE)
    log_exists = folders.exists(spark, log_path)
    applied = create_empty_df(spark, SCHEME_CHANGES_SCHEMA)
    if log_exists:
        applied = scheme_changes.read_requests(
            spark, folders.join(log_path, "requests")
        )
    pending = materialize(
        requests.select(applied.columns)
        .distinct()
        .join(applied, "change_id", "left_anti"),
        "requests",
    )
    if log_exists and pending.isEmpty():
        return spark.read.parquet(folders.join(log_path, "outcomes"))

    tables = {name: warehouse.read(name) for name in SCHEME_TABLES}
    outcomes = files.replace_table(
        _compute_change_outcomes(pending, tables),
        folders.join(staged_log_path, "outcomes"),
    )
    files.replace_table(
        applied.unionByName(pending), folders.join(staged_log_path, "requests")
    )
    code_mapping = outcomes.filter("recode_status = 'moved'").select(
        "amfi_code", "final_code"
    )
    is_broadcast = fits_broadcast(code_mapping)

    def stage_table_patch(name: str) -> list[str]:
        if name == MASTER:
            codes = outcomes.filter("NOT final_code <=> amfi_code")
            transform = partial(_apply_master_changes, outcomes=outcomes)
        else:
            codes = code_mapping
            transform = partial(scheme_changes.remap_codes, moves=code_mapping)
        preserves_order = is_broadcast and name != MASTER
        return warehouse.table(name).stage_patch(
            "amfi_code", codes, transform, preserves_order
        )

    with unsorted_writes(spark, MAX_OPEN_YEAR_WRITERS):
        staged = run_concurrently(
            spark, *(partial(stage_table_patch, name) for name in SCHEME_TABLES)
        )
    generations.switch(CHANGE_LOG_TABLE, *chain.from_iterable(staged))
    return outcomes


def change_report(warehouse: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Enrich the outcomes of `apply_changes` with the current scheme name and child row counts of each final code."""
    references = (
        warehouse.read(name).selectExpr("amfi_code", f"1 AS {column}")
        for name, column in CHILD_ROW_COUNT_COLUMNS.items()
    )
    count_exprs = {
        column: f"count({column})" for column in CHILD_ROW_COUNT_COLUMNS.values()
    }
    child_counts = (
        union_by_name(references)
        .groupBy(*named_columns(final_code="amfi_code"))
        .agg(*named_columns(**count_exprs))
    )
    names = warehouse.read(MASTER).selectExpr("amfi_code AS final_code", "scheme_name")
    joined_df = outcomes.join(names, "final_code", "left").join(
        child_counts, "final_code", "left"
    )
    return joined_df.selectExpr(
        *outcomes.columns,
        "scheme_name",
        *(f"coalesce({column}, 0) AS {column}" for column in count_exprs),
    )


def _compute_change_outcomes(
    requests: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    delete_requests = requests.filter("change_type = 'delete'")
    references = {
        name: filter_by_keys(df, "amfi_code", delete_requests)
        for name, df in tables.items()
    }
    deletes = scheme_changes.delete_outcomes(requests, references).selectExpr(
        "amfi_code", "outcome AS delete_outcome"
    )
    funds = materialize(
        tables[MASTER].select("amfi_code").join(deletes, "amfi_code", "left"), "funds"
    )
    not_deleted = "delete_outcome IS DISTINCT FROM 'deleted'"
    return funds.join(
        scheme_changes.resolve_recodes(requests, funds.filter(not_deleted)),
        "amfi_code",
        "left",
    ).selectExpr(
        *funds.columns,
        "status AS recode_status",
        f"CASE WHEN {not_deleted} THEN coalesce(final_code, amfi_code) END AS final_code",
    )


def _apply_master_changes(master: DataFrame, outcomes: DataFrame) -> DataFrame:
    return with_columns(
        master.join(outcomes.filter("final_code IS NOT NULL"), "amfi_code"),
        updated_at="if(recode_status = 'moved', current_timestamp(), updated_at)",
        amfi_code="final_code",
    ).select(master.columns)
