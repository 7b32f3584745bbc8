"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is checkpointed to shared scratch storage until the next one is written, so losing an
executor costs at most one iteration.
"""

from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns
from fundloom.operators.joins import lookup
from fundloom.operators.totals import write_with_totals
from fundloom.session import make_rolling_materializer

# Three pointer jumps quadruple the distance an edge spans, at the cost of one materialized table.
JUMPS_PER_PASS = 3


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow `source` to `target` edges, one per source, to the terminal node with no outgoing edge.

    Returns each `source` with its `end`, which is null if the path enters a cycle. Pointer jumping multiplies
    the distance an edge spans in each iteration. Once an iteration resolves no new paths, only cycles remain.
    """
    checkpoint = make_rolling_materializer("chains")
    paths = checkpoint(edges.selectExpr("source", "target", "false AS ended"))
    unresolved_count = None
    while True:
        next_hops = paths.selectExpr(
            "source AS target", "target AS further", "ended AS ends_there"
        )
        for _ in range(JUMPS_PER_PASS):
            paths = paths.join(next_hops, "target", "left").selectExpr(
                "source",
                "coalesce(further, target) AS target",
                "coalesce(ends_there, true) AS ended",
            )
        previous_count = unresolved_count
        paths, (unresolved_count,) = write_with_totals(
            paths, checkpoint, "count_if(NOT ended)"
        )
        if unresolved_count in (0, previous_count):
            return paths.selectExpr("source", "CASE WHEN ended THEN target END AS end")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges `a`, `b` with the minimum node in its connected component.

    Returns `node` and `component`, omitting the minimum nodes, which are their own labels. Uses the
    alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).
    The edge count never grows, and adjacency lists are never collected.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    checkpoint = make_rolling_materializer("stars")
    graph = checkpoint(directed_edges)
    while True:
        graph = checkpoint(_small_star(_large_star(graph)))
        if _is_star_forest(graph):
            return graph.withColumnRenamed("neighbour", "component")


def _is_star_forest(graph: DataFrame) -> bool:
    """Check that each node has either one lower neighbour or only higher ones. Cheaper than another iteration."""
    endpoints = graph.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_higher)"
    )
    role_counts = endpoints.groupBy("node").agg(
        *named_columns(roles="count_if(is_higher) + int(NOT bool_and(is_higher))")
    )
    return not role_counts.filter("roles > 1").count()


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        graph.groupBy("node")
        .agg(*named_columns(lowest="min(neighbour)"))
        .toDF("neighbour", "lowest")
    )
    return lookup(graph, min_neighbours, ["neighbour"], "left").selectExpr(
        "node", "coalesce(lowest, neighbour) AS neighbour"
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    min_neighbours = graph.groupBy("node").agg(*named_columns(lowest="min(neighbour)"))
    rewired_edges = lookup(graph, min_neighbours, ["node"]).selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )
    return rewired_edges.distinct()
