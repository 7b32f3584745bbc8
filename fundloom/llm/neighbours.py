"""Approximate nearest neighbour search: multi-probe LSH generates candidates, ranked by exact cosine similarity.

The buckets of each hash table are partitioned into *cells* of bounded size, and skewed buckets are salted
across several cells. Each vector is routed to one cell per table, and each query only to the cells holding
the buckets it probes. A pair is scored only in the first table in which it collides. Each cell returns its
local top k for merging, so the full set of candidate pairs is never shuffled. Tables are searched a few
at a time to limit the number of copies of the vectors in the shuffle files.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from fundloom.functions.expressions import named_columns
from fundloom.llm import arrays
from fundloom.llm.corpus import deduplicate_by_id
from fundloom.llm.hashing import mix
from fundloom.llm.pstable import HashTables, ProbeBounds, tune
from fundloom.llm.runtime import map_batches, stored, workspace
from fundloom.operators.frames import (
    create_empty_df,
    repartition_for_fanout,
    union_by_name,
)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
ROUTING_ROWS = 256
SLICES_PER_CELL = 4
# A bucket is skewed if it exceeds both one slice and this fraction of all vectors, which bounds the number of skewed buckets.
SKEWED_BUCKET_FRACTION = 2**-16


@dataclass(frozen=True)
class SearchSettings:
    """LSH search settings. The hash length and probes are tuned to reach the target `recall` on a sample.

    Tuning uses at most `tuning_queries` queries, searched exactly against all rows, and a sample of
    `tuning_rows` rows to estimate cost. A task holds about `cell_rows` vectors in memory at a time.
    Increasing `tables_per_pass` runs fewer jobs but uses more disk, and does not change the result.
    """

    recall: float = 0.98
    tables: int = 8
    tables_per_pass: int = 2
    tuning_queries: int = 128
    tuning_rows: int = 4096
    cell_rows: int = 32768
    seed: int = 0


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision cosine similarity of the
    original vectors. Ties are broken by the smaller id, and the vector with the query's own id is excluded.
    Each query gets `k` results, or all candidates if there are fewer.

    Null, empty and zero vectors are dropped, as are vectors with null or non-finite elements. Cosine similarity
    is undefined across dimensions, so each dimension is searched separately. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the maximum embedding. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    results = (
        _multi_probe_search(*group, k, settings)
        for group in _split_by_dimension(vectors_df, queries_df, k)
    )
    return union_by_name(
        [create_empty_df(vectors_df.sparkSession, RESULT_SCHEMA), *results]
    )


class _Shape(NamedTuple):
    """An upper bound on the number of vectors, and their dimension."""

    rows: int
    dimensions: int


def _multi_probe_search(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    shape: _Shape,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    with workspace(vectors_df.sparkSession, "neighbours") as materialize:
        vectors_df, queries_df = materialize(
            _limit_duplicate_vectors(vectors_df, k + 1)
        ), materialize(queries_df)
        sample_df = materialize(_sample(queries_df, settings.tuning_queries))
        truth_df = materialize(
            _brute_force_search(vectors_df, sample_df, shape, k, settings.cell_rows)
        )
        if truth_df.isEmpty():
            return stored(
                _brute_force_search(
                    vectors_df, queries_df, shape, k, settings.cell_rows
                ),
                "neighbours",
            )
        tables = _tune_hash_tables(
            vectors_df, sample_df, truth_df, shape.rows, settings
        )
        layout = _Layout.measured(vectors_df, tables, shape.rows, settings.cell_rows)
        table_ids = range(settings.tables)
        step = settings.tables_per_pass
        passes = (
            _candidates(
                vectors_df, queries_df, layout, table_ids[start : start + step], k
            )
            for start in table_ids[::step]
        )
        results_df = materialize(
            _rank_top_k(
                union_by_name(
                    materialize(_rank_top_k(pass_df, k)) for pass_df in passes
                ),
                k,
            )
        )

        # An outlier query may get fewer than k candidates. Fall back to brute-force search for those queries.
        complete_ids_df = results_df.filter(f"rank = {k}").select("query_id")
        fallback_queries_df = materialize(
            queries_df.join(complete_ids_df.toDF("vec_id"), "vec_id", "left_anti")
        )
        if not fallback_queries_df.isEmpty():
            exact_df = _brute_force_search(
                vectors_df, fallback_queries_df, shape, k, settings.cell_rows
            )
            results_df = results_df.join(
                complete_ids_df, "query_id", "left_semi"
            ).union(exact_df)
        return stored(results_df, "neighbours")


def exact_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, k: int = 5, cell_rows: int = 32768
) -> DataFrame:
    """Run an exact version of `nearest_neighbours`, comparing each query with all vectors block by block."""
    results = (
        _brute_force_search(*group, k, cell_rows)
        for group in _split_by_dimension(vectors_df, queries_df, k)
    )
    return union_by_name(
        [create_empty_df(vectors_df.sparkSession, RESULT_SCHEMA), *results]
    )


def measure_recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `results_df`, or 1 if `exact_df` is empty."""
    hits_df = results_df.selectExpr("query_id", "vec_id", "1 AS hit")
    return (
        exact_df.join(hits_df, ["query_id", "vec_id"], "left")
        .selectExpr("coalesce(avg(coalesce(hit, 0)), 1)")
        .first()[0]
    )


def _split_by_dimension(
    vectors_df: DataFrame, queries_df: DataFrame, k: int
) -> Iterator[tuple[DataFrame, DataFrame, _Shape]]:
    """Yield the valid vectors, the valid queries and the vectors' shape for each dimension present in both inputs."""
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors_df, queries_df = _filter_valid_vectors(vectors_df), _filter_valid_vectors(
        queries_df
    )
    vector_counts, query_counts = (
        dict(df.groupBy(F.size("embedding")).count().collect())
        for df in (vectors_df, queries_df)
    )
    for dimension in sorted(vector_counts.keys() & query_counts.keys()):
        has_dimension = F.size("embedding") == dimension
        yield vectors_df.filter(has_dimension), queries_df.filter(
            has_dimension
        ), _Shape(vector_counts[dimension], dimension)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    element_type = (
        "float" if dict(rows.dtypes)["embedding"] == "array<float>" else "double"
    )
    rows = rows.selectExpr(
        "CAST(vec_id AS long)", f"CAST(embedding AS array<{element_type}>)"
    )
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    is_valid = f"{max_abs} > 0 AND {max_abs} < double('inf') AND NOT exists(embedding, value -> value IS NULL)"
    return deduplicate_by_id(rows, "vec_id", "embedding").filter(is_valid)


def _limit_duplicate_vectors(vectors_df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per embedding. Identical vectors always tie, so the rest cannot be in the top k."""
    ranked_df = vectors_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY embedding ORDER BY vec_id) AS copy"
    )
    return ranked_df.filter(f"copy <= {max_copies}").drop("copy")


def _sample(rows: DataFrame, max_rows: int) -> DataFrame:
    return rows.orderBy(xxhash64("vec_id"), "vec_id").limit(max_rows)


def _tune_hash_tables(
    vectors_df: DataFrame,
    sample_df: DataFrame,
    truth_df: DataFrame,
    rows: int,
    settings: SearchSettings,
) -> HashTables:
    query_neighbours_df = truth_df.join(
        broadcast(sample_df.toDF("query_id", "query")), "query_id"
    )
    pairs = (
        vectors_df.join(broadcast(query_neighbours_df), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )
    sampled_embeddings = _sample(vectors_df, settings.tuning_rows).toArrow()[
        "embedding"
    ]
    unit_vectors = (
        _normalize_embeddings(column.combine_chunks())
        for column in (*pairs.columns, sampled_embeddings)
    )
    return tune(*unit_vectors, rows, settings.tables, settings.recall, settings.seed)


def _matrix(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding matrix and row norms, with each row losslessly scaled by a power of two to avoid overflow."""
    matrix = (
        arrays.flatten_values(embeddings)[0]
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    matrix, norms = _matrix(embeddings)
    return matrix / norms[:, None]


class _Layout:
    """Maps buckets to cells. Each table has `cells` cells, and a skewed bucket's `slices` occupy consecutive cells."""

    def __init__(self, tables: HashTables, cells: int, slices: Mapping[int, int]):
        self.tables, self.cells = tables, cells
        self._crowded, self._slices = np.array(
            [*sorted(slices.items()), (np.iinfo(np.int64).max, 1)]
        ).T.copy()

    @classmethod
    def measured(
        cls, vectors_df: DataFrame, tables: HashTables, rows: int, cell_rows: int
    ) -> "_Layout":
        """Build a layout, counting the vectors in each bucket to detect skew."""
        cells = math.ceil(rows / cell_rows)
        slice_rows = math.ceil(cell_rows / SLICES_PER_CELL)
        partial_counts_df = map_batches(
            vectors_df, _bucket_sizes, "bucket long, size long", tables=tables
        )
        sizes_df = partial_counts_df.groupBy("bucket").agg(
            *named_columns(size="sum(size)")
        )
        skewed_buckets = sizes_df.filter(
            f"size > {max(slice_rows, int(rows * SKEWED_BUCKET_FRACTION))}"
        ).collect()
        return cls(
            tables,
            cells,
            {
                bucket: min(cells, math.ceil(size / slice_rows))
                for bucket, size in skewed_buckets
            },
        )

    def visits(
        self, ids: np.ndarray, unit_vectors: np.ndarray, searched: range, probing: bool
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return the row index, cell id and bucket list of each row-to-cell assignment in the `searched` tables.

        In a skewed bucket, each vector is salted to one slice and each query is replicated to all slices.
        """
        tables = self.tables.chosen(searched)
        buckets = (tables.probe_sequences if probing else tables.buckets)(
            unit_vectors
        ).view(np.int64)
        rows, table_indices, _ = np.indices(buckets.shape).reshape(3, -1)
        buckets = buckets.ravel()
        skew_indices = np.searchsorted(self._crowded, buckets)
        slices = np.where(
            self._crowded[skew_indices] == buckets, self._slices[skew_indices], 1
        )
        if probing:
            rows, table_indices, buckets = (
                np.repeat(values, slices) for values in (rows, table_indices, buckets)
            )
            salts = arrays.concat_ranges(np.zeros_like(slices), slices)
        else:
            salts = mix(ids.view(np.uint64)).view(np.int64)[rows] % slices
        cells = (searched.start + table_indices) * self.cells + (
            buckets % self.cells + salts
        ) % self.cells
        pair_keys = cells * len(ids) + rows
        order = np.argsort(pair_keys, kind="stable")
        offsets = arrays.run_offsets(pair_keys[order])
        return (
            rows[order[offsets[:-1]]],
            cells[order[offsets[:-1]]],
            arrays.list_column(buckets[order], offsets),
        )


def _brute_force_search(
    vectors_df: DataFrame, queries_df: DataFrame, shape: _Shape, k: int, cell_rows: int
) -> DataFrame:
    """Run an exact search using one table with no hash functions, which puts all vectors in bucket 0."""
    table = HashTables.random(shape.dimensions, tables=1, functions=0, width=1, seed=0)
    cells = math.ceil(shape.rows / cell_rows)
    return _rank_top_k(
        _candidates(
            vectors_df, queries_df, _Layout(table, cells, {0: cells}), range(1), k
        ),
        k,
    )


def _candidates(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    layout: _Layout,
    searched: range,
    k: int,
) -> DataFrame:
    """Return the top `k` vectors per query from each cell of the `searched` tables."""

    def route_rows(rows: DataFrame, probing: bool) -> DataFrame:
        dtype = dict(rows.dtypes)["embedding"]
        schema = f"cell long, probing boolean, buckets array<long>, limits array<long>, vec_id long, embedding {dtype}"
        return map_batches(
            rows, _route, schema, layout=layout, searched=searched, probing=probing
        )

    routed_df = repartition_for_fanout(
        route_rows(vectors_df, False).union(route_rows(queries_df, True)), "cell"
    ).sortWithinPartitions("cell", "probing")
    return map_batches(
        routed_df,
        _search_cells,
        "query_id long, vec_id long, score double",
        layout=layout,
        k=k,
    )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Rank the top `k` candidates per query, deduplicating any that multiple tables return because of tied probes."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        candidates_df.selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


def _bucket_sizes(
    batches: Iterator[pa.RecordBatch], tables: HashTables
) -> Iterator[tuple]:
    for batch in batches:
        yield np.unique(
            tables.buckets(_normalize_embeddings(batch["embedding"])).view(np.int64),
            return_counts=True,
        )


def _route(
    batches: Iterator[pa.RecordBatch], layout: _Layout, searched: range, probing: bool
) -> Iterator[tuple]:
    """Route rows to cells. Queries include their probe limits so that cells can skip pairs scored in earlier tables."""
    previous_tables = layout.tables.chosen(range(searched[-1] if probing else 0))
    for batch in batches:
        for start in range(0, len(batch), ROUTING_ROWS):
            chunk = batch[start : start + ROUTING_ROWS].select(["vec_id", "embedding"])
            unit_vectors = _normalize_embeddings(chunk["embedding"])
            rows, cells, buckets = layout.visits(
                chunk["vec_id"].to_numpy(), unit_vectors, searched, probing
            )
            offsets = np.arange(len(rows) + 1) * previous_tables.tables
            limits = arrays.list_column(
                previous_tables.probe_limits(unit_vectors)[rows].ravel(), offsets
            )
            yield cells, np.full(len(rows), probing), buckets, limits, *chunk.take(
                rows
            ).columns


def _search_cells(
    batches: Iterator[pa.RecordBatch], layout: _Layout, k: int
) -> Iterator[Iterator]:
    """Load each cell's vectors into memory and stream its queries against them. Vectors must sort before queries."""
    for cell_batches in arrays.groups(batches, "cell"):
        sides = arrays.groups(cell_batches, "probing")
        first_side = next(sides)
        first_batch = next(first_side)
        if not first_batch["probing"][0].as_py():
            previous_tables = layout.tables.chosen(
                range(first_batch["cell"][0].as_py() // layout.cells)
            )
            cell = _Cell(pa.concat_batches([first_batch, *first_side]), previous_tables)
            for queries in chain.from_iterable(sides):
                yield map(np.concatenate, zip(*cell.best(queries, k)))


class _Cell:
    """In-memory index of one cell's vectors, sorted by bucket, with their hash slots in `previous_tables`."""

    def __init__(self, rows: pa.RecordBatch, previous_tables: HashTables):
        buckets = arrays.flatten_values(rows["buckets"])[0]
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._ids = rows["vec_id"].to_numpy()[order]
        self._matrix, self._norms = _matrix(rows["embedding"].take(order))
        self._earlier = previous_tables
        self._patterns = previous_tables.patterns(self._matrix / self._norms[:, None])

    def best(
        self, queries: pa.RecordBatch, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each query's id with the ids and scores of its top `k` vectors, skipping pairs scored in earlier tables."""
        matrix, norms = _matrix(queries["embedding"])
        unit_vectors = matrix / norms[:, None]
        limits = _to_numpy_arrays(queries["limits"])
        probe_bounds = map(
            ProbeBounds,
            self._earlier.slots(unit_vectors),
            self._earlier.step_scores(unit_vectors),
            limits,
        )
        query_rows = zip(
            queries["vec_id"].to_numpy(),
            matrix,
            norms,
            _to_numpy_arrays(queries["buckets"]),
            probe_bounds,
        )
        for query_id, vector, norm, probed_buckets, bounds in query_rows:
            starts = np.searchsorted(self._buckets, probed_buckets)
            candidates = arrays.concat_ranges(
                starts, np.searchsorted(self._buckets, probed_buckets, "right") - starts
            )
            candidates = bounds.missed(
                self._patterns, candidates[self._ids[candidates] != query_id]
            )
            # Row-wise sums give identical vectors identical scores in any position, which a matrix product does not guarantee.
            scores = np.einsum(
                "ij,j->i", self._matrix.take(candidates, axis=0), vector
            ) / (self._norms[candidates] * norm)
            if len(candidates) > k:
                top_k_mask = scores >= np.partition(scores, -k)[-k]
                candidates = candidates[top_k_mask]
                scores = scores[top_k_mask]
            top_k = np.lexsort((self._ids[candidates], -scores))[:k]
            yield np.full(len(top_k), query_id), self._ids[candidates[top_k]], scores[
                top_k
            ]


def _to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    values, offsets = arrays.flatten_values(column)
    return np.split(values, offsets[1:-1])
