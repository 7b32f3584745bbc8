"""End-to-end pipeline from raw files to dashboard KPIs."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import industry, investors
from fundloom.functions.numbers import mean
from fundloom.operators.frames import combine_summaries
from fundloom.quality.cleaning import clean_folder
from fundloom.sources import files, folders
from fundloom.warehouse.loading import load_folder
from fundloom.warehouse.tables import Warehouse


def compute_kpis(warehouse: Warehouse) -> DataFrame:
    """Compute a single row of KPIs from the warehouse tables."""
    transaction_stats = investors.average_transaction_value(
        warehouse.read("investor_transactions")
    )
    return combine_summaries(
        warehouse.read("fund_master").selectExpr("count(*) AS total_schemes"),
        industry.latest_total_aum(warehouse.read("aum_by_fund_house")),
        industry.latest_sip(warehouse.read("monthly_sip_inflows")),
        transaction_stats.withColumnRenamed("transaction_count", "total_transactions"),
        warehouse.read("nav_history").selectExpr(f"{mean('nav', 12, 4)} AS avg_nav"),
    )


def refresh_dashboard(
    spark: SparkSession, raw_dir: str, out_dir: str, run_id: str | None = None
) -> DataFrame:
    """Clean, load and aggregate the files in `raw_dir`, and return the published KPIs.

    Writes `cleaned`, `reports`, `warehouse` and `dashboard` under `out_dir`. Each stage overwrites
    its own output, so an interrupted run is always safe to retry. Reusing that run's `run_id`
    (e.g. a scheduler's run date) skips the completed stages.
    KPIs are written last; until then the dashboard shows the previous run's values. A dataset
    missing from `raw_dir` keeps its last cleaned version.
    """
    cleaned_dir, reports_dir, warehouse_dir, dashboard_dir, progress_path = (
        folders.join(out_dir, name)
        for name in ("cleaned", "reports", "warehouse", "dashboard", "progress")
    )
    stages = (
        lambda: clean_folder(spark, raw_dir, cleaned_dir, reports_dir),
        lambda: load_folder(spark, cleaned_dir, warehouse_dir, mode="replace"),
    )
    run_id = run_id or uuid.uuid4().hex
    progress_markers = [
        f"run {run_id} has finished {count} stages" for count in range(len(stages) + 1)
    ]
    last_marker = (
        folders.read_text(spark, progress_path)
        if folders.exists(spark, progress_path)
        else None
    )
    num_completed = (
        progress_markers.index(last_marker) if last_marker in progress_markers else 0
    )

    folders.write_text(spark, progress_path, progress_markers[num_completed])
    for count, stage in enumerate(stages[num_completed:], num_completed + 1):
        stage()
        folders.write_text(spark, progress_path, progress_markers[count])
    return files.replace_table(
        compute_kpis(Warehouse(spark, warehouse_dir)), dashboard_dir
    )
