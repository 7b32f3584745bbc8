"""Synthetic rows that pass load validation, and helpers to populate a warehouse and inspect its files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame

from fundloom.quality.cleaners import get_standard_cleaners
from fundloom.warehouse.tables import Warehouse
from tests.support import Stopped, make_raw_df

CLEANERS = get_standard_cleaners()


def fund(code, **changes):
    text_fields = dict.fromkeys(
        ("fund_house", "scheme_name", "category", "sub_category", "risk_category"), "x"
    )
    plan_fields = {
        "plan": "Direct",
        "expense_ratio_pct": 1,
        "min_sip_amount": 1,
        "min_lumpsum_amount": 1,
    }
    return {"amfi_code": code} | text_fields | plan_fields | changes


def make_order(**changes):
    defaults = {"investor_id": "I", "transaction_date": "2024-01-02", "amfi_code": 1}
    return defaults | {"transaction_type": "SIP", "amount_inr": 5} | changes


def cleaned(spark, table_name, records):
    return CLEANERS[table_name].clean(make_raw_df(spark, table_name, records))


def make_warehouse(spark, root: Path, **tables) -> Warehouse:
    """Create a warehouse, then clean the given raw rows and write them as its first batch."""
    warehouse = Warehouse(spark, root)
    for table_name, records in tables.items():
        warehouse.table(table_name).write(cleaned(spark, table_name, records))
    return warehouse


def stop(*_) -> None:
    raise Stopped


def data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under a directory."""
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


@contextmanager
def unreadable(*files: Path) -> Iterator[None]:
    """Temporarily corrupt the files so that any read fails, and restore them on exit."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the number of rows its file scans output. The plan must have no shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
