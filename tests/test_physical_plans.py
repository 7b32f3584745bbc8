"""Tests for the physical plan properties that queries need in order to scale to much larger inputs."""

import inspect
import re
from datetime import date

import pytest

from fundloom.analytics import market as market_views
from fundloom.analytics.market import MarketData
from fundloom.operators.joins import as_of_join, lookup
from fundloom.plans import investors, get_named_queries, performance, prices
from fundloom.sources.datasets import INVESTOR_TRANSACTIONS
from tests.support import collect_sorted, settings

READ_ONLY_QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if "out_dir" not in inspect.signature(query).parameters
}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SKEW_LIMITS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}

# The JVM does not JIT-compile larger methods. It interprets them, which is about ten times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir, explain, name):
    with settings(spark, NO_BROADCAST):
        plan = explain(READ_ONLY_QUERIES[name](spark, tiny_dir))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_report_prunes_columns_and_parses_each_date_once(spark, tiny_dir, explain):
    plan = explain(investors.redemption_trend(spark, tiny_dir))
    assert (
        "ReadSchema: struct<transaction_date:string,transaction_type:string,amount_inr:decimal(14,2)>"
        in plan
    )
    assert "GreaterThan(amount_inr,0.00)" in plan
    assert plan.count("RLIKE") == 1


def test_scheme_filter_is_pushed_down_to_price_scan(spark, tiny_dir, explain):
    plan = explain(prices.compare_nav_trends(spark, tiny_dir, [11, 12]))
    assert re.search(
        r"PushedFilters: .*In\(amfi_code, \[11,12\]\).*\nReadSchema: .*nav_date", plan
    )


def test_duplicate_prices_are_partially_aggregated_before_shuffle(
    spark, tiny_dir, explain
):
    assert "partial_min_by(nav" in explain(MarketData(spark, tiny_dir).prices)


def test_lookup_uses_skew_join_against_aggregated_table(spark, explain):
    facts = spark.range(0, 300_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    lookup_df = spark.range(300_000).toDF("k").groupBy("k").count()
    with settings(spark, NO_BROADCAST | SMALL_SKEW_LIMITS):
        joined = lookup(facts, lookup_df, ["k"], "left").selectExpr(
            "sum(count)", "max(v)"
        )
        assert joined.collect()[0][0] == 300_000
        assert "skew=true" in explain(joined)


def test_as_of_join_uses_skew_join_for_hot_scheme_and_day(spark, explain):
    events = spark.range(0, 300_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS k",
        "date_add('2024-01-20', int(k % 30)) AS day",
        "xxhash64(id) AS v",
    )
    series = spark.range(2000).selectExpr(
        "id % 1000 AS k", "date_add('2024-01-01', int(id % 17)) AS since"
    )
    with settings(spark, SMALL_SKEW_LIMITS):
        joined = as_of_join(
            events, series, "k", "day", "since", date(2024, 3, 1)
        ).selectExpr("count(*)", "max(v)")
        assert joined.collect()[0][0] == 300_000
        assert "skew=true" in explain(joined)


def test_published_returns_date_filters_are_pushed_down_to_price_scan(
    spark, tiny_dir, explain
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = explain(prices.verify_published_returns(spark, tiny_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(nav_date,2025-12-24\).*\(nav_date,2020-12-31\)",
        plan,
    )


def test_prices_are_shuffled_once_unless_scheme_exceeds_row_limit(
    spark, tiny_dir, explain, monkeypatch
):
    default_df = prices.nav_crossover_signals(spark, tiny_dir)
    assert explain(default_df, "simple").count("Exchange") == 1
    assert (
        explain(prices.fund_risk_from_nav(spark, tiny_dir), "simple").count("Exchange")
        == 1
    )
    monkeypatch.setattr(market_views, "MOST_LINES_PER_SCHEME", 10)
    skew_safe_df = prices.nav_crossover_signals(spark, tiny_dir)
    assert explain(skew_safe_df, "simple").count("Exchange") == 2
    assert collect_sorted(skew_safe_df) == collect_sorted(default_df)


def test_peer_ranking_reads_one_materialized_join_of_master_and_performance(
    spark, tiny_dir
):
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in performance.peer_ranking(spark, tiny_dir).inputFiles()
            }
        )
        == 1
    )
