"""Tests that results stay exact when tasks are retried after a failure or lost shuffle output."""

import pytest
from pyspark import TaskContext

from fundloom.operators.ranking import add_global_row_number
from fundloom.operators.totals import write_with_totals
from fundloom.plans import holdings, warehouse
from fundloom.session import materialize
from fundloom.warehouse.tables import Warehouse
from tests.support import (
    assert_matches_sql,
    listed,
    losing_shuffle_outputs,
    collect_sorted,
    settings,
)

ROWS = 4000


def flaky_codes(spark):
    """Return codes 0 to ROWS - 1 from tasks that fail on their first attempt, after emitting all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("Lost on purpose")

    codes = spark.range(ROWS).toDF("amfi_code").repartition(3, "amfi_code")
    return codes.mapInArrow(fail_first_attempt, codes.schema)


def test_totals_count_retried_task_once(spark):
    materialized_df, totals = write_with_totals(
        flaky_codes(spark), lambda df: materialize(df, "test"), "count(*)"
    )
    assert totals == (materialized_df.count(),) == (ROWS,)


def test_surrogate_ids_stay_unique(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("investor_transactions")
    table.write(flaky_codes(spark))
    counts = listed(
        table.read(),
        "count(*)",
        "count(DISTINCT amfi_code)",
        "count(DISTINCT transaction_id)",
    )
    assert counts == [(ROWS, ROWS, ROWS)]


def test_global_row_numbers_stay_consecutive(spark):
    assert collect_sorted(add_global_row_number(flaky_codes(spark), ["amfi_code"])) == [
        (code + 1, code) for code in range(ROWS)
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            warehouse.quarantine_transactions,
            warehouse.QUARANTINE_TRANSACTIONS_SQL,
            id="loading",
        ),
        pytest.param(
            holdings.overlap_fund_clusters,
            holdings.OVERLAP_FUND_CLUSTERS_SQL,
            id="graph passes",
        ),
    ],
)
def test_jobs_match_reference_sql_when_shuffle_outputs_are_lost(
    spark, awkward_dir, query, sql
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), losing_shuffle_outputs(spark):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
