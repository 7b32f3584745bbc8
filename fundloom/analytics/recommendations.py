"""Recommend the most popular schemes from the communities in which an investor already buys.

A community (the `circle` column) is a set of schemes that the same investors tend to buy. Communities
are detected on the full bipartite investor-scheme graph, with one edge per holding. Every step is linear
in the number of edges, so pooled accounts with thousands of schemes need no special handling.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fundloom.analytics.investors import IS_PURCHASE
from fundloom.functions.expressions import literal, named_columns
from fundloom.operators.dedupe import keep_first
from fundloom.operators.frames import with_columns, union_by_name
from fundloom.operators.graphs import connected_components
from fundloom.operators.joins import lookup
from fundloom.operators.ranking import add_global_row_number, top_n_per_group
from fundloom.operators.totals import write_with_totals
from fundloom.session import materialize, make_rolling_materializer
from fundloom.sources import files, folders

# One side of the bipartite graph: (node key column, node degree column).
GraphSide = tuple[str, str]

INVESTOR = ("investor_id", "held")
SCHEME = ("amfi_code", "buyers")
HOLDING_KEYS = ["investor_id", "amfi_code"]
RANKING_ORDER = "score DESC, popularity"

log = logging.getLogger(__name__)


def first_purchases(transactions: DataFrame) -> DataFrame:
    """Return the first purchase date per investor and scheme, excluding null keys."""
    purchases = transactions.filter(
        f"investor_id IS NOT NULL AND amfi_code IS NOT NULL AND {IS_PURCHASE}"
    )
    return purchases.groupBy(*HOLDING_KEYS).agg(
        *named_columns(first_day="min(transaction_date)")
    )


def detect_communities(history: DataFrame) -> DataFrame:
    """Return each scheme's buyer count (`buyers`) and community (`circle`) from materialized holdings.

    Uses label propagation (Barber and Clark, 2009) with one vote per holding. Investor and scheme labels
    are updated alternately from their neighbours until no scheme label changes. This converges because
    no update decreases modularity and ties go to the lower community ID.
    """
    schemes = history.groupBy("amfi_code").agg(*named_columns(buyers="count(*)"))
    investors = history.groupBy("investor_id").agg(*named_columns(held="count(*)"))
    edges_with_degrees = lookup(
        lookup(history.select(*HOLDING_KEYS), schemes, ["amfi_code"]),
        investors,
        ["investor_id"],
    )
    edges, (edge_count,) = write_with_totals(
        edges_with_degrees, partial(materialize, label="holdings"), "count(*)"
    )
    schemes = _initialize_communities(edges, edge_count)
    materialize_investors = make_rolling_materializer("tastes")
    materialize_schemes = make_rolling_materializer("circles")
    while True:
        investors = materialize_investors(
            _propagate_labels(edges, edge_count, schemes, SCHEME, INVESTOR)
        )
        previous_labels = schemes.selectExpr("amfi_code", "circle AS before")
        updated_labels = _propagate_labels(
            edges, edge_count, investors, INVESTOR, SCHEME
        ).join(previous_labels, "amfi_code")
        schemes, (changed_count,) = write_with_totals(
            updated_labels, materialize_schemes, "count_if(circle != before)"
        )
        if not changed_count:
            return schemes.drop("before")


def _initialize_communities(edges: DataFrame, edge_count: int) -> DataFrame:
    """Assign the initial scheme communities for label propagation.

    Investors are labelled with their most popular scheme, and those labels are propagated to schemes.
    This leaves fragments that no single-node update would merge. Each fragment is therefore linked to
    the one, if any, whose shared edge count most exceeds the count expected by chance. The connected
    components of these links are the initial communities.
    """
    top_scheme_per_investor = keep_first(edges, INVESTOR, "struct(-buyers, amfi_code)")
    investors = materialize(
        top_scheme_per_investor.selectExpr(*INVESTOR, "amfi_code AS circle"), "tastes"
    )
    schemes = materialize(
        _propagate_labels(edges, edge_count, investors, INVESTOR, SCHEME), "circles"
    )
    community_edges = lookup(
        edges, schemes.selectExpr("amfi_code", "circle AS a"), ["amfi_code"]
    )
    community_edges = lookup(
        community_edges,
        investors.selectExpr("investor_id", "circle AS b"),
        ["investor_id"],
    ).filter("a != b")
    pair_counts = (
        community_edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .groupBy("a", "b")
        .agg(*named_columns(shared="count(*)"))
    )
    nodes = union_by_name(
        [with_columns(schemes, held="0L"), with_columns(investors, buyers="0L")]
    )
    community_degrees = nodes.groupBy("circle").agg(
        *named_columns(buyers="sum(buyers)", held="sum(held)")
    )
    for side in "ab":
        pair_counts = lookup(
            pair_counts,
            community_degrees.toDF(side, f"buyers_{side}", f"held_{side}"),
            [side],
        )
    expected_expr = f"{_exact_product('buyers_a', 'held_b')} + {_exact_product('buyers_b', 'held_a')}"
    merge_candidates = with_columns(
        pair_counts,
        excess=f"{_exact_product('shared', edge_count)} - ({expected_expr})",
    ).filter("excess > 0")
    merge_edges = keep_first(merge_candidates, ["a"], "struct(-excess, b)").select(
        "a", "b"
    )
    scheme_components = lookup(
        schemes,
        connected_components(merge_edges).toDF("circle", "chain"),
        ["circle"],
        "left",
    )
    return materialize(
        scheme_components.selectExpr(*SCHEME, "coalesce(chain, circle) AS circle"),
        "circles",
    )


def _propagate_labels(
    edges: DataFrame,
    edge_count: int,
    source_labels: DataFrame,
    source: GraphSide,
    target: GraphSide,
) -> DataFrame:
    """Assign each target node the community whose neighbour votes most exceed the count expected by chance."""
    (source_key, source_degree), (_, target_degree) = source, target
    labelled_edges = lookup(
        edges, source_labels.select(source_key, "circle"), [source_key]
    )
    votes = labelled_edges.groupBy(*target, "circle").agg(
        *named_columns(votes="count(*)")
    )
    community_degrees = source_labels.groupBy("circle").agg(
        *named_columns(all_votes=f"sum({source_degree})")
    )
    vote_deficit_expr = f"{_exact_product(target_degree, 'all_votes')} - {_exact_product('votes', edge_count)}"
    return keep_first(
        lookup(votes, community_degrees, ["circle"]),
        target,
        f"struct({vote_deficit_expr}, circle)",
    ).select(*target, "circle")


def _exact_product(left: str, right: str | int) -> str:
    """Build a SQL expression that multiplies two counts without overflow or rounding."""
    return f"CAST({left} AS decimal(19, 0)) * {right}"


@dataclass(frozen=True)
class Recommender:
    """A fitted model containing investor holdings and each scheme's community and rank.

    `schemes` has two global row numbers: `popularity` orders by descending buyer count, and `seat`
    orders by community, then popularity. `circles` has each community's starting row number
    (`first_seat`) and holding count (`holdings`).
    """

    history: DataFrame
    schemes: DataFrame
    circles: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> "Recommender":
        """Fit the model on the materialized output of `first_purchases`."""
        ranked_schemes = add_global_row_number(
            detect_communities(history), [desc("buyers"), "amfi_code"], "popularity"
        )
        schemes = materialize(
            add_global_row_number(ranked_schemes, ["circle", "popularity"], "seat"),
            "schemes",
        )
        communities = schemes.groupBy("circle").agg(
            *named_columns(first_seat="min(seat)", holdings="sum(buyers)")
        )
        return cls(history, schemes, communities)

    def recommend(self, count: int = 5) -> DataFrame:
        """Return up to `count` top-scoring schemes per investor, excluding those already held.

        A scheme's score is the number of schemes the investor holds in its community, plus its share of
        that community's holdings. Schemes outside the investor's communities score 0, and ties go to the
        more popular scheme. Each community's candidates are limited to the number needed to leave
        `count` even if the investor already holds the top-ranked ones.
        """
        grouped_holdings = lookup(self.history, self.schemes, ["amfi_code"]).groupBy(
            "investor_id", "circle"
        )
        affinities = lookup(
            grouped_holdings.agg(*named_columns(held="count(*)")),
            self.circles,
            ["circle"],
        )
        candidate_ranks = with_columns(
            affinities,
            seat=f"explode(sequence(first_seat, first_seat + held + {count - 1}))",
        )
        candidates = with_columns(
            lookup(candidate_ranks, self.schemes, ["circle", "seat"]),
            score="held + buyers / holdings",
        )
        return self._choose(
            union_by_name([candidates, self._popular(self.history, count)]),
            self.history,
            count,
        )

    def most_bought(self, investors: DataFrame, count: int = 5) -> DataFrame:
        """Return the popularity baseline: the most widely bought schemes each given investor does not hold."""
        history = self.history.join(
            investors.select("investor_id"), "investor_id", "left_semi"
        )
        return self._choose(self._popular(history, count), history, count)

    def _popular(self, history: DataFrame, count: int) -> DataFrame:
        """Generate enough candidates by popularity to leave `count` per investor after excluding held schemes."""
        investors = history.groupBy("investor_id").agg(*named_columns(held="count(*)"))
        candidate_ranks = investors.selectExpr(
            "investor_id", f"explode(sequence(1L, held + {count})) AS popularity"
        )
        return with_columns(
            lookup(candidate_ranks, self.schemes, ["popularity"]), score="0D"
        )

    @staticmethod
    def _choose(candidates: DataFrame, history: DataFrame, count: int) -> DataFrame:
        candidates_and_holdings = union_by_name(
            [candidates, history.selectExpr(*HOLDING_KEYS, "true AS is_held")]
        )
        scores = candidates_and_holdings.groupBy(*HOLDING_KEYS).agg(
            *named_columns(
                popularity="min(popularity)",
                score="max(score)",
                is_held="bool_or(is_held)",
            )
        )
        top_candidates = top_n_per_group(
            scores.filter("is_held IS NULL"), ["investor_id"], count, RANKING_ORDER
        )
        return top_candidates.selectExpr("investor_id", "place", "amfi_code", "score")

    def hit_rates(
        self, recommendations: DataFrame, test_purchases: DataFrame, count: int = 5
    ) -> DataFrame:
        """Return one row comparing model and baseline hit rates on later, held-out first purchases.

        A test investor appears in the training data and later bought a known scheme for the first time.
        A hit is a test investor who bought at least one recommended scheme.
        """
        ground_truth = test_purchases.join(
            self.history, "investor_id", "left_semi"
        ).join(self.schemes, "amfi_code", "left_semi")
        dfs_by_flag = {
            "bought": ground_truth,
            "model": recommendations,
            "baseline": self.most_bought(ground_truth, count),
        }
        flagged_pairs = (
            union_by_name(
                df.selectExpr(*HOLDING_KEYS, f"true AS {flag}")
                for flag, df in dfs_by_flag.items()
            )
            .groupBy(*HOLDING_KEYS)
            .agg(*named_columns(**{flag: f"bool_or({flag})" for flag in dfs_by_flag}))
        )
        by_investor = flagged_pairs.filter("bought").groupBy("investor_id")
        return by_investor.agg(
            *named_columns(model="bool_or(model)", baseline="bool_or(baseline)")
        ).agg(
            *named_columns(
                test_investors="count(*)",
                model_hits="count_if(model)",
                baseline_hits="count_if(baseline)",
                model_hit_rate="try_divide(count_if(model), count(*))",
                baseline_hit_rate="try_divide(count_if(baseline), count(*))",
            )
        )


def recommend_and_evaluate(
    transactions: DataFrame, cutoff: date, out_dir: str, count: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Train on first purchases before `cutoff` and evaluate on the rest.

    Overwrites and returns the tables `recommendations` and `hit_rates` in `out_dir`.
    """
    purchases = materialize(first_purchases(transactions), "purchases")
    model = Recommender.fit(purchases.filter(f"first_day < {literal(cutoff)}"))
    recommendations = files.replace_table(
        model.recommend(count), folders.join(out_dir, "recommendations")
    )
    test_purchases = purchases.filter(f"first_day >= {literal(cutoff)}")
    hit_rates = files.replace_table(
        model.hit_rates(recommendations, test_purchases, count),
        folders.join(out_dir, "hit_rates"),
    )
    log.info(
        "Recommendations against purchases from %s on: %s",
        cutoff,
        hit_rates.first().asDict(),
    )
    return recommendations, hit_rates
