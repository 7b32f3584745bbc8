"""Tests for approximate queries and models, using error bounds, brute-force baselines and held-out data."""

import numpy as np
import pytest

from fundloom.analytics import estimates, recommendations
from fundloom.plans import investors
from fundloom.plans.duckdb_sql import build_query
from tests.support import connect_duckdb, make_df, listed, collect_sorted


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(build_query(sql)).fetchall()


def test_approx_unique_investors_is_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    expected = query_duckdb(
        data_dir,
        """SELECT amfi_code, year(transaction_date) AS txn_year, count(*), count(DISTINCT investor_id) FROM trades
           WHERE investor_id IS NOT NULL AND amfi_code IS NOT NULL
           GROUP BY CUBE (amfi_code, txn_year) HAVING count(*) > 0 ORDER BY ALL NULLS FIRST""",
    )
    actual = collect_sorted(investors.approx_unique_investors(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03
    )


def test_approx_unique_investors_is_within_tolerance_at_high_cardinality(spark):
    orders_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS investor_id",
        "id % 2 AS amfi_code",
        "make_date(2020 + id % 3, 1, 1) AS transaction_date",
    )
    for row in estimates.approx_unique_investors(orders_df).collect():
        assert row.approx_investors == pytest.approx(
            200_000 if row.amfi_code is None else 100_000, rel=0.03
        )


def assert_percentiles_fit(percentile_rows: list, incomes: list) -> None:
    assert [row.percentile_no for row in percentile_rows] == (
        [1, 25, 50, 75, 99] if incomes else []
    )
    for percentile, income, count, below, above in percentile_rows:
        assert income in incomes and count == len(incomes)
        assert (below, above) == (
            sum(other < income for other in incomes),
            sum(other > income for other in incomes),
        )
        assert below <= (percentile / 100 + 0.001) * count + 1
        assert count - above >= (percentile / 100 - 0.001) * count - 1


def test_income_percentiles_are_within_rank_error_bound(spark, data_dir):
    incomes = query_duckdb(
        data_dir,
        "SELECT annual_income_lakh FROM trades WHERE annual_income_lakh IS NOT NULL",
    )
    assert_percentiles_fit(
        investors.approx_income_percentiles(spark, data_dir).collect(),
        [row[0] for row in incomes],
    )


def test_income_percentiles_at_high_cardinality(spark):
    orders_df = spark.range(120_000).selectExpr(
        "CAST(hash(id) / 100 AS decimal(10, 2)) AS annual_income_lakh"
    )
    assert_percentiles_fit(
        estimates.approx_income_percentiles(orders_df).collect(),
        [row[0] for row in orders_df.collect()],
    )


def test_pooled_and_individual_accounts_use_same_scoring(spark):
    # Scheme 0 is co-purchased with each of schemes 1 to 1500, and scheme 2000 with 2001 and 2002.
    pairs = [(0, code) for code in range(1, 1501)] + [(2000, 2001), (2000, 2002)] * 3
    purchases = [(f"I{i}", code) for i, pair in enumerate(pairs) for code in pair]
    purchases += [("pooled", code) for code in (*range(1499), 2000)] + [("small", 2001)]
    model = recommendations.Recommender.fit(
        make_df(spark, "investor_id string, amfi_code long", purchases)
    )
    actual = collect_sorted(
        model.recommend(3).filter("investor_id IN ('pooled', 'small')")
    )
    assert [row[2:] for row in actual] == [
        *[(1499, 1499 + 1 / 4499), (1500, 1499 + 1 / 4499), (2001, 1 + 4 / 14)],
        *[(2000, 1 + 7 / 14), (2002, 1 + 3 / 14), (0, 0)],
    ]


def fit_scheme_clusters(spark, purchases: list[tuple]) -> dict[int, int]:
    communities_df = recommendations.detect_communities(
        make_df(spark, "investor_id string, amfi_code long", purchases)
    )
    return dict(listed(communities_df, "amfi_code", "circle"))


def test_co_purchased_schemes_in_large_portfolios_share_community_regardless_of_investor_ids(
    spark,
):
    # Each group has five investors, each holding two shared schemes and eighteen unique ones.
    groups = range(0, 1200, 100)
    purchases = [
        (f"I{group + i}", group + code)
        for group in groups
        for i in range(5)
        for code in (98, 99, *range(18 * i, 18 * i + 18))
    ]
    communities = fit_scheme_clusters(spark, purchases)
    assert [communities[group + 98] for group in groups] == [
        communities[group + 99] for group in groups
    ]
    assert len({communities[group + 98] for group in groups}) == len(groups)
    assert (
        fit_scheme_clusters(
            spark, [(investor_id[::-1], code) for investor_id, code in purchases]
        )
        == communities
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def best_inertia(points: np.ndarray, n_clusters: int, n_init: int = 40) -> float:
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(n_init):
        centroids = rng.choice(points, n_clusters, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)
