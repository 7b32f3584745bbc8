"""Reclustering restores efficient key lookups with bounded write amplification and leaves rows unchanged."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from fundloom.cli import main
from fundloom.operators import frames
from fundloom.warehouse.generations import GenerationStore
from fundloom.warehouse.layout import filter_by_keys
from fundloom.warehouse.tables import Table, Warehouse
from fundloom.warehouse.upkeep import batch_totals, recluster, select_runs_to_compact
from tests.market_rows import count_scanned_rows, stop, unreadable
from tests.support import Stopped, listed, collect_sorted, settings


def write_batch(table: Table, batch_no: int, nav_date: str, num_schemes: int) -> None:
    df = table.spark.range(num_schemes).selectExpr(
        "id AS amfi_code", f"DATE '{nav_date}' AS nav_date", "1.5 AS nav"
    )
    table.write(df, batch_no)


def test_daily_compaction_bounds_run_count_and_write_amplification():
    run_sizes, total_rewritten = {}, 0
    for day in range(1, 1001):
        run_sizes[f"batch {day}"] = 1
        if merged_size := sum(map(run_sizes.pop, select_runs_to_compact(run_sizes))):
            run_sizes[f"patch {day}"] = merged_size
        total_rewritten += merged_size
        assert select_runs_to_compact(run_sizes) == [] and len(
            run_sizes
        ) <= 1 + math.log(day, 3)
    assert sum(run_sizes.values()) == 1000 and total_rewritten <= 1000 * math.log(
        1000, 1.5
    )


def test_recluster_restores_data_skipping_without_reading_large_runs(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    table = warehouse.table("nav_history")
    write_batch(table, 1, "2024-01-01", 200_000)
    large_run_files = list(tmp_path.rglob("*.parquet"))
    for batch_no in (2, 3, 4):
        write_batch(table, batch_no, f"2024-01-0{batch_no}", 8000)

    def count_rows_scanned_by_lookup() -> int:
        return count_scanned_rows(
            filter_by_keys(
                table.read_period(date(2024, 1, 2), date(2024, 12, 31)),
                "amfi_code",
                [777],
            )
        )

    assert count_rows_scanned_by_lookup() == 24_000
    with unreadable(*large_run_files), settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert listed(recluster(warehouse), "year", "runs_before", "runs_after") == [
            (2024, 4, 2)
        ]
        assert listed(recluster(warehouse), "runs_after", "merged_bytes") == [(2, 0)]
    assert 0 < count_rows_scanned_by_lookup() < 6000
    assert collect_sorted(batch_totals(warehouse), "batch_no", "row_count") == [
        (1, 200_000),
        (2, 8000),
        (3, 8000),
        (4, 8000),
    ]


def test_write_and_recluster_keep_rows_per_task_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 50)
    warehouse = Warehouse(spark, tmp_path)
    table = warehouse.table("nav_history")
    for batch_no in (1, 2):
        write_batch(table, batch_no, f"2024-01-0{batch_no}", 500)
    rows = collect_sorted(table.read())
    assert listed(recluster(warehouse), "runs_before", "runs_after") == [(2, 1)]
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 75
    )
    assert collect_sorted(table.read()) == rows


def test_recluster_preserves_rows_across_failure_replay_and_recode(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "my warehouse")
    table = warehouse.table("nav_history")
    for batch_no in (1, 2):
        write_batch(table, batch_no, f"2024-01-0{batch_no}", 2)
    rows = collect_sorted(table.read())
    version = table.version
    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(GenerationStore, "switch", stop)
        recluster(warehouse)
    assert collect_sorted(table.read()) == rows and len(table.file_sizes()) == 2

    main(["recluster", str(warehouse.root)])
    write_batch(table, 2, "2024-01-02", 2)
    assert (
        collect_sorted(table.read())
        == rows
        == collect_sorted(spark.read.parquet(table.path).drop("year"))
    )
    assert len(table.file_sizes()) == 1 and table.version == version
    with unreadable(*tmp_path.rglob("*.parquet")):
        write_batch(table, 3, "2024-01-03", 1)
        assert table.count(read_back=3) == 5

    warehouse.generations.switch(
        *table.stage_patch("amfi_code", [1], lambda df: df.replace(1, 7, "amfi_code"))
    )
    recluster(warehouse)
    assert collect_sorted(table.read_batches([2, 3]), "batch_no", "amfi_code") == [
        (2, 0),
        (2, 7),
        (3, 0),
    ]
    assert len(table.file_sizes()) == 1 and table.version != version
