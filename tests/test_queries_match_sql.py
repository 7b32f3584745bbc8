"""Every named query with reference SQL must return the same columns, types and rows as DuckDB."""

import inspect
from functools import partial

import pytest

from fundloom.plans import get_named_queries
from fundloom.session import run_concurrently
from tests.support import assert_matches_sql, settings

QUERIES = get_named_queries()
STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, sql in STATEMENTS.items() if sql]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def compare(data_dir: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, data_dir).drop("details"), STATEMENTS[name], data_dir
        )

    comparisons = (
        partial(compare, data_dir) for data_dir in (sample_dir, awkward_dir, empty_dir)
    )
    sample_row_count, edge_case_row_count, _ = run_concurrently(spark, *comparisons)
    assert sample_row_count > 0 and edge_case_row_count > 0


@pytest.mark.parametrize(
    "name",
    [
        "load_warehouse",
        "build_star_schema",
        "cascade_scheme_codes",
        "peer_ranking",
        "overlap_fund_clusters",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir
        )
