"""Tests for LSH probe order, and for nearest-neighbour search against a brute-force reference."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from fundloom.llm import neighbours, queries
from fundloom.llm.hashing import mix
from fundloom.llm.neighbours import (
    SearchSettings,
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from fundloom.llm.pstable import HashTables, tune
from fundloom.operators.frames import union_by_name
from tests.llm.samples import with_clashing_columns
from tests.support import make_df, collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(num_vectors: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(num_clusters, 32))[
        np.arange(num_vectors) % num_clusters
    ] + rng.normal(0, 0.2, (num_vectors, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def top_k_by_brute_force(
    vectors: dict, query_ids, k: int = 5
) -> dict[tuple[int, int], float]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    top_k = {}
    for query_id in query_ids:
        scores = (
            (matrix * vectors[query_id]).sum(axis=1)
            / np.linalg.norm(matrix, axis=1)
            / np.linalg.norm(vectors[query_id])
        )
        top_k |= {
            (query_id, ids[row]): scores[row]
            for row in np.lexsort((ids, -scores, ids == query_id))[:k]
        }
    return top_k


def test_probes_are_ordered_by_distance_to_crossed_boundaries():
    tables = HashTables.random(32, 1, 4, 1.0, seed=0).shortened(4, probes=30)
    vectors = make_clustered_vectors(1, 1)
    slots, offsets = np.divmod(
        vectors[0] @ tables.directions[:, 0] + tables.shifts[0], 1
    )
    perturbations = np.array(list(product((-1, 0, 1), repeat=4)))
    scores = (
        np.select([perturbations < 0, perturbations > 0], [offsets, 1 - offsets]) ** 2
    ).sum(axis=1)
    buckets = mix(
        (
            (slots + perturbations).astype(np.int64).view(np.uint64) * tables.factors[0]
        ).sum(axis=1)
    )
    assert (
        tables.probe_sequences(vectors)[0, 0].tolist()
        == buckets[np.argsort(scores)[:30]].tolist()
    )


def test_splitting_tables_into_groups_preserves_probe_sequences():
    tables = HashTables.random(32, 5, 6, 1.0, seed=0).shortened(4, probes=10)
    vectors = make_clustered_vectors(50, 5)
    groups = [
        tables.chosen(table_ids).probe_sequences(vectors)
        for table_ids in (range(2), range(2, 4), range(4, 5))
    ]
    assert len(groups) == 3 and np.array_equal(
        np.concatenate(groups, axis=1), tables.probe_sequences(vectors)
    )


def test_tuned_tables_scan_small_fraction_of_clustered_vectors():
    vectors = make_clustered_vectors(4000, 400)
    tables = tune(
        vectors[:200],
        vectors[400:600],
        vectors,
        rows=10**6,
        tables=8,
        recall=0.98,
        seed=0,
    )
    buckets = tables.buckets(vectors)
    sequences = tables.probe_sequences(vectors[200:300])
    visited = np.array(
        [(buckets == sequence).any(axis=(1, 2)) for sequence in sequences]
    )
    assert (
        visited.mean() < 0.03
        and visited[np.arange(100), np.arange(600, 700)].mean() >= 0.9
    )


def test_search_handles_small_cells_when_a_third_of_vectors_are_identical(spark):
    unit_vectors = make_clustered_vectors(600, 40)
    unit_vectors[::3] = unit_vectors[0]
    vectors = {
        vec_id: (vector * 2.0 ** (vec_id % 2)).tolist()
        for vec_id, vector in enumerate(unit_vectors)
    }
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    exact = exact_neighbours(vectors_df, queries_df, cell_rows=100)
    expected = top_k_by_brute_force(vectors, range(0, 600, 10))
    assert [
        (query_id, vec_id) for query_id, _, vec_id, _ in collect_sorted(exact)
    ] == list(expected)
    result = nearest_neighbours(
        vectors_df, queries_df, settings=SearchSettings(cell_rows=30, tuning_queries=20)
    )
    assert measure_recall(result, exact) >= 0.9 and result.count() == len(expected)
    assert collect_sorted(result.filter("query_id = 30"), "rank", "vec_id") == list(
        enumerate([0, 3, 6, 9, 12], 1)
    )


@pytest.mark.parametrize(("functions", "probes"), [(5, 12), (2, 20), (0, 1)])
def test_every_probed_pair_is_scored_exactly_once(spark, functions, probes):
    tables = HashTables.random(32, 4, 5, 2.0, seed=0).shortened(functions, probes)
    vectors = make_clustered_vectors(300, 10)
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())).coalesce(2)
    layout = neighbours._Layout.measured(vectors_df, tables, rows=300, cell_rows=40)
    candidate_dfs = (
        neighbours._candidates(vectors_df, vectors_df, layout, table_ids, k=300)
        for table_ids in (range(1), range(1, 4))
    )
    collisions = (
        tables.probe_sequences(vectors)[:, None] == tables.buckets(vectors)
    ).sum(axis=(2, 3))
    np.fill_diagonal(collisions, 0)
    assert collisions.max() == 4
    assert collect_sorted(union_by_name(candidate_dfs), "query_id", "vec_id") == list(
        map(tuple, np.argwhere(collisions).tolist())
    )


def test_query_is_routed_only_to_cells_containing_its_bucket():
    tables = HashTables.random(32, 1, 4, 2.0, seed=0)
    vectors = make_clustered_vectors(900, 30)
    ids = np.arange(900)
    vectors[::3] = vectors[0]
    layout = neighbours._Layout(
        tables, cells=20, slices={tables.buckets(vectors).view(np.int64)[0].item(): 6}
    )

    def count_assignments(probing: bool) -> Counter:
        _, cells, buckets = layout.visits(ids, vectors, range(1), probing)
        return Counter(zip(cells.tolist(), buckets.flatten().to_pylist(), strict=True))

    assert (
        count_assignments(probing=True).keys()
        == count_assignments(probing=False).keys()
    )
    assert max(count_assignments(probing=False).values()) < 150


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    expected = [
        (1, 1, 3, 0.0),
        (1, 2, 2, -1.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -1.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert collect_sorted(nearest_neighbours(vectors_df, vectors_df)) == expected


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(1, [1.0]), (2, [3.0]), (3, [-1.0]), (4, [1.0, 0.0]), (5, [0.0, 1.0])],
    )
    result = nearest_neighbours(vectors_df, vectors_df.filter("vec_id IN (1, 4)"))
    assert collect_sorted(result) == [(1, 1, 2, 1.0), (1, 2, 3, -1.0), (4, 1, 5, 0.0)]


def test_queries_outside_tuning_sample_reach_90_percent_recall(spark):
    vectors = dict(enumerate(make_clustered_vectors(3000, 60).tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    queries_df = vectors_df.filter("vec_id < 400")
    tuning_ids = {row.vec_id for row in neighbours._sample(queries_df, 64).collect()}
    expected = top_k_by_brute_force(vectors, set(range(400)) - tuning_ids)
    result = collect_sorted(
        nearest_neighbours(
            vectors_df, queries_df, settings=SearchSettings(tuning_queries=64)
        ),
        "query_id",
        "vec_id",
    )
    assert len(expected.keys() & set(result)) >= 0.9 * len(expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []


def test_query_reaches_90_percent_recall_with_exact_scores(spark, sample_dir):
    vectors = dict(
        queries.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = top_k_by_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    result = queries.approximate_neighbours(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    scores = {(row.query_id, row.vec_id): row.score for row in result.collect()}
    hits = scores.keys() & expected.keys()
    assert len(scores) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        scores[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )
