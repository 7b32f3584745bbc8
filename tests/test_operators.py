"""Tests for the general-purpose operators, checked against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import desc

from fundloom.functions.expressions import named_columns
from fundloom.operators import overlap, ranking
from fundloom.operators.dedupe import keep_first, keep_last
from fundloom.operators.frames import (
    with_columns_no_pushdown,
    create_literal_df,
    combine_summaries,
)
from fundloom.operators.graphs import find_terminal_nodes, connected_components
from fundloom.operators.joins import as_of_join, lookup, adaptive_lookup
from fundloom.operators.totals import write_with_totals
from fundloom.session import materialize
from tests.support import make_df, listed, collect_sorted, settings

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_keep_first_takes_whole_rows_and_treats_null_keys_as_equal(spark):
    df = make_df(
        spark,
        "line_no int, k string, a int, b string",
        [
            (5, "x", 1, "late"),
            (2, "x", None, "early"),
            (9, None, 2, None),
            (7, None, 3, None),
        ],
    )
    assert collect_sorted(keep_first(df, ["k"])) == [
        (2, "x", None, "early"),
        (7, None, 3, None),
    ]
    assert collect_sorted(keep_last(df, ["k"], "line_no")) == [
        (5, "x", 1, "late"),
        (9, None, 2, None),
    ]


def test_with_columns_no_pushdown_replaces_in_place_and_keeps_null_rows(spark):
    df = with_columns_no_pushdown(
        make_df(spark, "a int, b int", [(1, 2), (None, None)]), a="a + 1", c="a * b"
    )
    assert df.columns == ["a", "b", "c"]
    assert listed(df) == [(2, 2, 2), (None, None, None)]


def test_combine_summaries_keeps_nulls(spark):
    left = make_df(spark, "a int, b string", [(1, None)])
    right = make_df(spark, "c string", [("x",)])
    assert listed(combine_summaries(left, right)) == [(1, None, "x")]


def test_create_literal_df_accepts_any_number_of_rows(spark):
    columns = {"name": "string", "rows": "bigint"}
    assert listed(
        create_literal_df(spark, [("it's", 1), ("{b}", 2**40)], columns)
    ) == [("it's", 1), ("{b}", 2**40)]
    empty_df = create_literal_df(spark, [], columns)
    assert (empty_df.dtypes, empty_df.count()) == (list(columns.items()), 0)


def test_totals_are_zero_for_empty_input(spark):
    empty_df = spark.range(10).groupBy("id").count().filter("count > 1").distinct()
    _, totals = write_with_totals(
        empty_df, lambda df: materialize(df, "test"), "count(*)", "sum(id)"
    )
    assert totals == (0, 0)


def test_lookup_supports_null_safe_join(spark):
    facts = make_df(spark, "k int, v int", [(None, 1), (1, 2), (2, 3)])
    lookup_df = make_df(spark, "k int, d string", [(None, "none"), (1, "one")])
    assert collect_sorted(lookup(facts, lookup_df, ["k"])) == [(1, 2, "one")]
    assert collect_sorted(lookup(facts, lookup_df, ["k"], nulls_match=True)) == [
        (None, 1, "none"),
        (1, 2, "one"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_adaptive_lookup_salts_hot_keys_when_too_large_to_broadcast(spark, how):
    facts = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 900 END AS k", "id"
    )
    lookup_df = spark.range(600).selectExpr("id AS k", "-id AS detail")
    with settings(spark, NO_COALESCE | {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        result = collect_sorted(
            adaptive_lookup(facts, lookup_df, ["k"], how), "*", "spark_partition_id()"
        )
    assert [row[:-1] for row in result] == collect_sorted(
        facts.join(lookup_df, "k", how)
    )
    hot_key_partitions = {row[-1] for row in result if row[0] == 7}
    assert len(hot_key_partitions) > 3


def test_adaptive_lookup_spreads_identical_rows_across_partitions(spark):
    facts = spark.range(30_000, numPartitions=24).selectExpr("id % 1 + 7 AS k")
    with settings(spark, NO_COALESCE | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_ids = listed(
            adaptive_lookup(facts, spark.range(600).toDF("k"), ["k"]),
            "spark_partition_id()",
        )
    assert len(partition_ids) == 30_000 and len(set(partition_ids)) > 3


def test_as_of_join_matches_latest_row_on_or_before_event(spark):
    rng = random.Random(1)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(90)]
    cutoff = days[70]
    series = [
        (key, day, rng.random()) for key in (1, 2) for day in rng.sample(days[5:], 6)
    ]
    series.append((3, date(1900, 1, 1), 0.5))
    events = [
        (event_id, rng.choice((1, 2, 3, 4, None)), rng.choice(days))
        for event_id in range(300)
    ]
    expected = [
        (event_id, max(matches)[1])
        for event_id, key, day in events
        if day <= cutoff
        and (
            matches := [
                (since, value)
                for k, since, value in series
                if k == key and since <= day
            ]
        )
    ]
    joined = as_of_join(
        make_df(spark, "id int, k int, happened date", events),
        make_df(spark, "k int, since date, value double", series),
        "k",
        "happened",
        "since",
        cutoff,
    )
    assert collect_sorted(joined, "id", "value") == expected


def test_global_row_number_spans_partitions_with_skewed_sort_key(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 7, id * 37 % 101) AS score")
    with settings(spark, NO_COALESCE):
        numbered = ranking.add_global_row_number(df, [desc("score"), "id"])
    assert len(numbered.inputFiles()) > 4
    expected = sorted(listed(df), key=lambda row: (-row[1], row[0]))
    assert collect_sorted(numbered) == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]


def test_cumulative_histogram_counts_across_buckets_with_nulls_first(spark):
    values = [None, None, -250, -0.01, 0, 0, 99.99, 100, 5000]
    df = make_df(
        spark,
        "g string, v decimal(8,2)",
        [(None, value) for value in values] + [("other", 1)],
    )
    result = ranking.compute_cumulative_histogram(df, "v", by=["g"]).filter("g IS NULL")
    assert collect_sorted(result, "below", "frequency", "total") == [
        (below, frequency, 9)
        for below, frequency in ((0, 2), (2, 1), (3, 1), (4, 2), (6, 1), (7, 1), (8, 1))
    ]


@pytest.mark.parametrize("share", [0, 0.01, 0.25, 0.5, 0.99, 1])
def test_quantiles_match_numpy(spark, share):
    rng = random.Random(2)
    groups = {
        size: [rng.choice((3, rng.randrange(-500, 500))) for _ in range(size)]
        for size in (1, 2, 5, 333)
    }
    df = make_df(
        spark,
        "g int, v decimal(8,2)",
        [(size, value) for size in groups for value in groups[size]],
    )
    result = (
        ranking.compute_cumulative_histogram(df, "v", by=["g"])
        .groupBy("g")
        .agg(
            *named_columns(
                quantile=f"double({ranking.quantile('v', share)})",
                lower=f"sum(if({ranking.is_below_quantile(share)}, frequency, 0))",
                higher=f"sum(if({ranking.is_above_quantile(share)}, frequency, 0))",
            )
        )
    )
    for size, quantile, lower, higher in result.collect():
        values = np.array(groups[size])
        assert quantile == pytest.approx(np.quantile(values, share))
        assert (lower, higher) == ((values < quantile).sum(), (values > quantile).sum())


def test_find_terminal_nodes_handles_long_chain_and_cycles(spark):
    rng = random.Random(3)
    edges = {node: node + 1 for node in range(1000, 1100)} | {5: 5}
    edges |= {node: rng.randrange(10, 130) for node in range(10, 110)}

    def resolve_terminal_node(node):
        for _ in edges:
            node = edges.get(node, node)
        return None if node in edges else node

    result = find_terminal_nodes(
        make_df(spark, "source bigint, target bigint", edges.items())
    )
    assert dict(result.collect()) == {
        node: resolve_terminal_node(node) for node in edges
    }


def reference_connected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: label for node, label in labels.items() if node != label}


def test_connected_components_handles_long_path_star_and_random_edges(spark):
    rng = random.Random(4)
    path = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(path, path[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ] * 2
    result = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted(result) == sorted(
        reference_connected_components(edges).items()
    )


def random_sets(seed: int) -> dict[int, dict[str, int]]:
    rng = random.Random(seed)
    items = ["hot"] * 30 + ["warm"] * 10 + [f"item {i}" for i in range(25)]
    sets = {
        owner: {
            item: rng.choice((0, 5, 10, 10, 25, 40))
            for item in rng.choices(items, k=rng.randint(1, 14))
        }
        for owner in range(90)
    }
    sets |= {owner: sets[owner % 3] for owner in range(90, 130)}
    sets |= {
        owner: {"hot": 45, "warm": 5 + owner % 7, f"own {owner}": 30}
        for owner in range(130, 160)
    }
    return sets | {
        200: dict.fromkeys(items, 100),
        201: {"hot": 49},
        202: {"hot": 49},
        203: {"hot": 50},
    }


def make_sets_df(spark, sets):
    rows = [
        (owner, item, weight)
        for owner, items in sets.items()
        for item, weight in items.items()
    ]
    return make_df(spark, "owner bigint, item string, weight decimal(6,2)", rows)


def overlaps_by_brute_force(sets, threshold):
    for a, b in combinations(sorted(sets), 2):
        weight = sum((Counter(sets[a]) & Counter(sets[b])).values())
        if weight >= threshold:
            yield a, b, f"{weight:.2f}", len(sets[a].keys() & sets[b].keys())


@pytest.mark.parametrize(("seed", "threshold"), [(1, 50), (2, 50), (3, 25)])
def test_overlap_search_matches_brute_force(spark, monkeypatch, seed, threshold):
    monkeypatch.setattr(overlap, "TILE_ROWS", 16)
    sets = random_sets(seed)
    search = overlap.OverlapSearch(make_sets_df(spark, sets), threshold)
    expected = list(overlaps_by_brute_force(sets, threshold))
    assert collect_sorted(search.pairs()) == expected
    edges = listed(search.links())
    all_edges = {pair[:2] for pair in expected}
    assert set(edges) <= all_edges
    assert reference_connected_components(edges) == reference_connected_components(
        all_edges
    )


def test_near_duplicate_cluster_yields_one_edge_per_member(spark):
    cluster = spark.range(3000).selectExpr(
        "id AS owner", "explode(sequence(1, 20)) AS number"
    )
    sets = cluster.selectExpr(
        "owner",
        "string(number) AS item",
        "4 + pmod(hash(owner, number), 100) * 0.01 AS weight",
    )
    edges = overlap.OverlapSearch(materialize(sets, "test"), 50).links()
    assert collect_sorted(edges) == [(0, member) for member in range(1, 3000)]


def test_overlapping_clusters_connect_through_their_hubs(spark):
    # The clusters share twelve items, but each also has eighteen exclusive items and therefore its own hub.
    clusters = spark.range(2000).selectExpr(
        "id AS owner", "explode(sequence(1, 30)) AS number"
    )
    item = "if(number <= 12, string(number), concat(owner % 2, '/', number)) AS item"
    sets = clusters.selectExpr(
        "owner", item, "5 + pmod(hash(owner, number), 10) * 0.01 AS weight"
    )
    edges = overlap.OverlapSearch(materialize(sets, "test"), 50).links()
    assert collect_sorted(edges) == sorted(
        [(0, 1), *((member % 2, member) for member in range(2, 2000))]
    )


def test_clusters_just_below_threshold_connect_only_through_bridging_members(
    spark, monkeypatch
):
    # The twelve shared items have a total weight of 60 for owners 1000 and 1001, and 48 for all other owners.
    clusters = spark.range(2000).selectExpr(
        "id AS owner", "explode(sequence(1, 30)) AS number"
    )
    item = "if(number <= 12, string(number), concat(owner % 2, '/', number)) AS item"
    weight = "if(number > 12, 5 + pmod(hash(owner, number), 10) * 0.01, if(owner IN (1000, 1001), 5, 4)) AS weight"
    candidate_counts = []
    original_qualifying = overlap.OverlapSearch._qualifying

    def qualifying_spy(search, candidates):
        candidate_counts.append(candidates.count())
        return original_qualifying(search, candidates)

    monkeypatch.setattr(overlap.OverlapSearch, "_qualifying", qualifying_spy)
    edges = overlap.OverlapSearch(
        materialize(clusters.selectExpr("owner", item, weight), "test"), 50
    ).links()
    assert collect_sorted(connected_components(edges)) == [
        (owner, 0) for owner in range(1, 2000)
    ]
    assert sum(candidate_counts) < 3000


def test_high_weight_common_item_does_not_cause_all_pairs_comparison(spark):
    owners = spark.range(30_000).selectExpr(
        "id AS owner", "explode(sequence(0, 5)) AS number"
    )
    sets = owners.selectExpr(
        "owner",
        "if(number = 0, 'hot', concat(owner, '/', number)) AS item",
        "if(number = 0, 49.0, 10.0) AS weight",
    )
    search = overlap.OverlapSearch(materialize(sets, "test"), 50)
    assert search.rare.filter("item = 'hot'").isEmpty()
    assert search.pairs().isEmpty()
