"""An exact similarity join for weighted sets that avoids comparing every pair with a common item.

`sets` has one row per `owner` and `item`, with a non-negative decimal `weight`. The overlap of two
owners is the sum of the smaller weight over their common items. The input is scanned several times,
so pass a materialized table.

The algorithm is prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each owner's most frequent
items form a suffix whose total weight is below the threshold. Candidate pairs are generated by joining
only on the remaining, rarer items (the prefix), and the few that could still qualify are verified
against the full sets. Duplicate sets are compared once, through a canonical owner.
"""

from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame

from fundloom.functions.expressions import Number, literal, named_columns
from fundloom.operators.dedupe import keep_first
from fundloom.operators.frames import (
    with_columns,
    repartition_for_fanout,
    union_by_name,
)
from fundloom.operators.graphs import connected_components
from fundloom.operators.joins import lookup
from fundloom.session import materialize

# Limiting the suffix to this fraction of the threshold prunes nearly all pairs that share one rare item
# by chance. The prefix is extended this way only if the extra items are not many times more frequent.
PREFERRED_ASIDE = Decimal("0.8")
MAX_EXTRA_POPULARITY = 4

# A join key with more rows than this is split into tiles that can run in separate tasks.
TILE_ROWS = 256
MAX_TILES = 1024


@dataclass(frozen=True)
class OverlapSearch:
    """Finds pairs of owners whose weighted overlap is at least `threshold`."""

    sets: DataFrame
    threshold: Number

    def __post_init__(self) -> None:
        if self.threshold <= 0:
            raise ValueError("threshold must be positive")

    @cached_property
    def owners(self) -> DataFrame:
        """Each owner's set `size`, `total` weight, canonical owner (`original`) and duplicate group size (`copies`).

        Owners are duplicates if their items and weights have the same 128-bit digest; the lowest owner is canonical.
        """
        digest_exprs = {
            f"digest_{seed}": f"bit_xor(xxhash64({seed}, item, weight))"
            for seed in (1, 2)
        }
        owners = self.sets.groupBy("owner").agg(
            *named_columns(size="count(*)", total="sum(weight)", **digest_exprs)
        )
        dedupe_keys = ["size", "total", *digest_exprs]
        groups = owners.groupBy(*dedupe_keys).agg(
            *named_columns(original="min(owner)", copies="count(*)")
        )
        return materialize(
            lookup(owners, groups, dedupe_keys).drop(*digest_exprs), "copies"
        )

    def pairs(self) -> DataFrame:
        """Return all qualifying pairs `a < b`, with their `overlap` and number of `shared` items."""
        duplicate_groups = self.owners.filter(
            f"owner = original AND copies > 1 AND total >= {literal(self.threshold)}"
        )
        canonical_pairs = self._qualifying(self._candidates(self.rare)).union(
            duplicate_groups.selectExpr("owner", "owner", "total", "size")
        )
        group_members = self.owners.selectExpr(
            "original AS family", "copies AS members", "owner"
        )
        return (
            _expand_to_owner_pairs(canonical_pairs, group_members)
            .filter("family_a != family_b OR a < b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "overlap", "shared")
        )

    def links(self) -> DataFrame:
        """Return a subset of the qualifying pairs `a`, `b` that yields the same connected components.

        A cluster of near-duplicates has quadratically many pairs, but one edge per member is enough to connect it.
        """
        duplicates = self.owners.filter(
            f"owner != original AND total >= {literal(self.threshold)}"
        )
        item_stats = self.rare.groupBy("item").agg(
            *named_columns(crowd="count(*)", hub="min(owner)")
        )
        hot_items = item_stats.filter(f"crowd > {TILE_ROWS}")
        edges = (
            self._qualifying(self._candidates(self.rare))
            if hot_items.isEmpty()
            else self._links_via_hubs(hot_items)
        )
        return edges.selectExpr("a", "b").union(
            duplicates.selectExpr("original", "owner")
        )

    @cached_property
    def rare(self) -> DataFrame:
        """The prefix rows of each canonical owner, with the weight of the excluded suffix in `aside`.

        Items with the same frequency are kept or excluded together. The running sum therefore has one
        row per distinct frequency, which keeps the window small even for an owner that holds every item.
        """
        canonical_sets = self.sets.join(
            self.owners.filter("owner = original"), "owner", "left_semi"
        )
        items_with_counts = lookup(
            canonical_sets,
            canonical_sets.groupBy("item").agg(*named_columns(holders="count(*)")),
            ["item"],
        )
        tiers = items_with_counts.groupBy("owner", "holders").agg(
            *named_columns(weight="sum(weight)")
        )
        threshold = literal(self.threshold)
        running_totals = with_columns(
            tiers,
            from_here="sum(weight) OVER (PARTITION BY owner ORDER BY holders DESC)",
        )
        min_cutoff = f"max(CASE WHEN from_here >= {threshold} THEN holders END) OVER (PARTITION BY owner)"
        in_prefix = f"from_here >= {threshold} * {PREFERRED_ASIDE} AND holders <= {MAX_EXTRA_POPULARITY} * {min_cutoff}"
        cutoffs = (
            with_columns(running_totals, stays=in_prefix)
            .groupBy("owner")
            .agg(
                *named_columns(
                    cutoff="max(holders) FILTER (WHERE stays)",
                    aside="max(if(stays, 0, from_here))",
                )
            )
        )
        prefixes = lookup(items_with_counts, cutoffs, ["owner"]).filter(
            "holders <= cutoff AND weight > 0"
        )
        return materialize(prefixes.drop("cutoff"), "rare")

    def _candidates(
        self, prefixes: DataFrame, other_prefixes: DataFrame | None = None
    ) -> DataFrame:
        """Return pairs whose upper bound, prefix overlap plus the larger suffix weight, meets the threshold.

        Joins `prefixes` to `other_prefixes` if given, and otherwise to itself.
        """
        num_tiles = _tile_count("holders")
        left = prefixes.selectExpr(
            "item",
            "owner AS a",
            "weight",
            "aside",
            f"pmod(xxhash64(owner), {num_tiles}) AS tile",
        )
        right = (other_prefixes or prefixes).selectExpr(
            "item", "owner", "weight", "aside", f"explode(sequence(0, {num_tiles} - 1))"
        )
        return (
            repartition_for_fanout(left, "item", "tile")
            .join(
                right.toDF("item", "b", "other", "other_aside", "tile"),
                ["item", "tile"],
            )
            .filter("true" if other_prefixes else "a < b")
            .groupBy("a", "b")
            .agg(
                *named_columns(
                    at_most="sum(least(weight, other)) + max(greatest(aside, other_aside))"
                )
            )
            .filter(f"at_most >= {literal(self.threshold)}")
            .drop("at_most")
        )

    def _qualifying(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact overlap meets the threshold.

        Items of the smaller set are looked up in the larger one, so the smaller set bounds the cost of a pair.
        """
        for side in "ab":
            candidates = candidates.join(
                self.owners.selectExpr(f"owner AS {side}", f"size AS size_{side}"), side
            )
        return (
            candidates.selectExpr(
                "if(size_a <= size_b, a, b) AS small",
                "if(size_a <= size_b, b, a) AS large",
            )
            .join(self.sets.selectExpr("owner AS small", "item", "weight"), "small")
            .join(
                self.sets.selectExpr("owner AS large", "item", "weight AS other"),
                ["large", "item"],
            )
            .groupBy(
                *named_columns(a="least(small, large)", b="greatest(small, large)")
            )
            .agg(*named_columns(overlap="sum(least(weight, other))", shared="count(*)"))
            .filter(f"overlap >= {literal(self.threshold)}")
        )

    def _tie_to_hubs(self, hot_items: DataFrame) -> DataFrame:
        """Pair each owner `b` with the hub `a` covering the most of its hot-item weight, and keep qualifying pairs."""
        hub_weights = (
            lookup(self.rare, hot_items, ["item"])
            .groupBy("owner", "hub")
            .agg(*named_columns(weight="sum(weight)"))
        )
        best_hubs = keep_first(hub_weights, ["owner"], "struct(-weight, hub)").filter(
            "hub != owner"
        )
        return materialize(
            self._qualifying(best_hubs.selectExpr("hub AS a", "owner AS b")), "ties"
        )

    def _links_via_hubs(self, hot_items: DataFrame) -> DataFrame:
        """Cluster the owners of hot items around hubs, then compare clusters (`family`) by maximum weight per item.

        Members of two clusters are compared only if the clusters could overlap and are not already connected via hubs.
        """
        hub_edges = self._tie_to_hubs(hot_items)
        hubs = hub_edges.selectExpr("b AS owner", "a AS hub")

        def assign_cluster(rows: DataFrame) -> DataFrame:
            return with_columns(
                rows.join(hubs, "owner", "left"), family="coalesce(hub, owner)"
            )

        members = assign_cluster(self.rare)
        max_aggs = named_columns(
            weight="max(weight)", aside="max(aside)", holders="max(holders)"
        )
        cluster_bounds = materialize(
            with_columns(
                members.groupBy("family", "item").agg(*max_aggs), owner="family"
            ),
            "outlines",
        )
        cluster_pairs = materialize(self._candidates(cluster_bounds), "families")
        verified_edges = union_by_name(
            [hub_edges, materialize(self._qualifying(cluster_pairs), "hubs")]
        )

        components = connected_components(verified_edges)
        for side in "ab":
            cluster_pairs = lookup(
                cluster_pairs,
                components.toDF(side, f"component_{side}"),
                [side],
                "left",
            )
        disconnected_pairs = materialize(
            cluster_pairs.filter(
                "coalesce(component_a, a) != coalesce(component_b, b)"
            ),
            "apart",
        )
        if disconnected_pairs.isEmpty():
            return verified_edges
        return union_by_name(
            [
                verified_edges,
                self._qualifying(
                    self._candidates_across(disconnected_pairs, members, cluster_bounds)
                ),
            ]
        )

    def _candidates_across(
        self, cluster_pairs: DataFrame, members: DataFrame, cluster_bounds: DataFrame
    ) -> DataFrame:
        """Return candidate pairs with one member from each of two clusters `a` and `b`.

        Members are first filtered against the other cluster's upper bounds, at a cost linear in the number
        of members. The remaining members are then joined on their prefix items only.
        """

        def key_by_cluster_pair(rows: DataFrame, side: str) -> DataFrame:
            pairs = cluster_pairs.selectExpr(
                f"{side} AS family", "struct(a, b) AS pair"
            )
            return with_columns(
                lookup(rows, pairs, ["family"]), item="struct(pair, item)"
            )

        def prefilter_members(side: str, other_side: str) -> DataFrame:
            rows = with_columns(
                key_by_cluster_pair(members, side), rival=f"pair.{other_side}"
            )
            candidates = self._candidates(
                rows, key_by_cluster_pair(cluster_bounds, other_side)
            ).toDF("owner", "rival")
            return materialize(
                rows.join(candidates, ["owner", "rival"], "left_semi"), "contenders"
            )

        return self._candidates(
            prefilter_members("a", "b"), prefilter_members("b", "a")
        )


def _expand_to_owner_pairs(pairs: DataFrame, group_members: DataFrame) -> DataFrame:
    """Expand pairs of groups into pairs of their owners, partitioned by pair of tiles.

    `group_members` has each `owner` with its group (`family`) and the group's size (`members`).
    """
    tiled = with_columns(
        group_members, tile=f"pmod(xxhash64(owner), {_tile_count('members')})"
    )
    join_keys = {side: [f"family_{side}", f"tile_{side}"] for side in "ab"}
    members = {
        side: tiled.selectExpr("family", "tile", "owner").toDF(*key, side)
        for side, key in join_keys.items()
    }
    pairs = pairs.withColumnsRenamed({side: f"family_{side}" for side in join_keys})
    for side in join_keys:
        pairs = lookup(pairs, members[side].drop(side).distinct(), [f"family_{side}"])
    pairs = repartition_for_fanout(pairs, *join_keys["a"], *join_keys["b"])
    for side, key in join_keys.items():
        pairs = pairs.join(members[side], key)
    return pairs


def _tile_count(rows: str) -> str:
    return f"least(ceil({rows} / {TILE_ROWS}), {MAX_TILES})"
