"""Split skewed buckets of near-duplicate candidates losslessly, using each member's differences from a template.

Buckets become skewed when many texts are variants of one: form letters, generated pages, licenses.
A bucket's *template* is the set of shingles present in most members, and each member is represented by
its few *differences*: added shingles, followed by missing ones. Two sets reach Jaccard similarity t
if their symmetric difference is at most (1 - t) / (1 + t) of their summed sizes. A member's *excess*
is its number of differences minus its own share of that budget. Two members are then similar if and
only if

    excess(a) + excess(b) <= 2 * number of shared differences.

Pairs that need no shared differences are all connected through the *hub*, the member with minimum excess.
Every other similar pair lands in a sub-bucket for its first shared difference. The resulting edges do
not depend on the template; a well-fitting one just yields fewer and smaller buckets.

The more variants a text has, the more of their buckets are skewed. These buckets are split together, so
a document's differences are computed once rather than once per bucket.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns
from fundloom.llm import arrays
from fundloom.llm.runtime import Store, map_batches
from fundloom.operators.frames import (
    with_columns,
    create_empty_df,
    repartition_for_fanout,
    union_by_name,
)
from fundloom.operators.joins import lookup
from fundloom.operators.ranking import top_n_per_group

TEMPLATE_VOTERS = 31
MEMBER = ("bucket", "doc_id", "weight", "component")
# Aggregate expression: true if some members are not yet known to be in the same connected component.
IS_OPEN = "min(component) != max(component)"


def split_skewed_buckets(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    max_weight: int,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Replace buckets whose weight exceeds `max_weight` with sub-buckets and edges (`a`, `b`) between components.

    `members` has the `MEMBER` columns, and `sets` has each document's `shingles`. Similar documents that
    shared a bucket end up either connected by the edges or sharing a bucket again. Skewed buckets are left
    unsplit if splitting would not reduce the number of candidate pairs.
    """
    aggregates = named_columns(weight="sum(weight)", size="count(*)", is_open=IS_OPEN)
    skewed_buckets = (
        members.groupBy("bucket")
        .agg(*aggregates)
        .filter(f"is_open AND weight > {max_weight}")
    )
    skewed_buckets = store(
        skewed_buckets.selectExpr(
            "bucket", f"ceil(weight / {max_weight}) AS blocks", "size"
        )
    )
    if skewed_buckets.isEmpty():
        return members, create_empty_df(members.sparkSession, "a long, b long")

    skewed_buckets = store(_with_host_buckets(skewed_buckets, members))
    skewed_members = store(
        with_columns(members.join(skewed_buckets, "bucket"), bucket="host")
        .select(*MEMBER, "blocks")
        .distinct()
    )
    member_diffs = store(
        _described(skewed_members, sets.select("doc_id", "shingles"), threshold)
    )
    hubs = member_diffs.groupBy("bucket").agg(
        *named_columns(hub="min(struct(excess, component))")
    )
    component_expr = "if(excess + hub.excess <= 0, hub.component, component)"
    member_diffs = store(
        with_columns(
            lookup(member_diffs, hubs, ["bucket"]),
            before="component",
            component=component_expr,
        )
    )

    sub_buckets = store(
        _assign_sub_buckets(store(_explode_prefix_differences(member_diffs, threshold)))
    ).withColumnRenamed("bucket", "host")
    pair_counts = (
        sub_buckets.groupBy("host", "part")
        .count()
        .groupBy("host")
        .agg(*named_columns(remaining="sum(pow(count, 2))"))
    )
    unsplit = store(
        skewed_buckets.join(pair_counts, "host")
        .filter("remaining >= pairs")
        .select("bucket", "host")
    )
    labels = member_diffs.selectExpr("bucket AS host", "doc_id", "component")
    regrouped = (
        members.join(skewed_buckets, "bucket", "left_anti"),
        members.drop("component")
        .join(unsplit, "bucket")
        .join(labels, ["host", "doc_id"]),
        with_columns(sub_buckets.join(unsplit, "host", "left_anti"), bucket="part"),
    )
    merged = union_by_name(df.select(*MEMBER) for df in regrouped).groupBy(
        "bucket", "doc_id", "weight"
    )
    edges = member_diffs.filter("before != component").selectExpr(
        "before AS a", "component AS b"
    )
    return store(merged.agg(*named_columns(component="min(component)"))), edges


def _with_host_buckets(skewed_buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Add the `host` bucket that each skewed bucket is split with, and the total `blocks` and `pairs` per host.

    Each member votes for its largest skewed bucket. The host is the majority choice, or else the bucket itself.
    """
    largest_bucket_expr = "max(struct(size, bucket)) OVER (PARTITION BY doc_id)"
    votes = (
        with_columns(
            members.join(skewed_buckets, "bucket"), largest=largest_bucket_expr
        )
        .groupBy("bucket", "size", "largest")
        .count()
    )
    hosts = votes.filter("2 * count > size").selectExpr(
        "bucket", "largest.bucket AS host"
    )
    with_hosts = with_columns(
        skewed_buckets.join(hosts, "bucket", "left"), host="coalesce(host, bucket)"
    )
    host_window = "OVER (PARTITION BY host)"
    return with_columns(
        with_hosts,
        blocks=f"sum(blocks) {host_window}",
        pairs=f"sum(pow(size, 2)) {host_window}",
    )


def _described(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each member's number of `differences`, their prefix (`leading`), and its `excess` scaled to an integer."""
    sample = top_n_per_group(
        members, ["bucket"], TEMPLATE_VOTERS, "xxhash64(doc_id), doc_id"
    ).join(sets, "doc_id")
    sample = sample.repartition("bucket").sortWithinPartitions("bucket")
    templates = map_batches(
        sample, _templates, "bucket long, blocks long, shingles array<long>"
    )
    block_inputs = (
        with_columns(templates, block="explode(sequence(0, blocks - 1))"),
        with_columns(
            members.join(sets, "doc_id"), block="pmod(xxhash64(doc_id), blocks)"
        ),
    )
    # A template has a null doc_id, so it sorts before the members of its block.
    blocks = repartition_for_fanout(
        union_by_name(block_inputs), "bucket", "block"
    ).sortWithinPartitions("bucket", "doc_id")
    schema = ", ".join(
        [
            *(f"{name} long" for name in MEMBER),
            "size int, differences int, leading array<long>",
        ]
    )
    return with_columns(
        map_batches(blocks, _differences, schema, threshold=threshold),
        excess=f"differences * {_difference_weight(threshold)} - size * {threshold.denominator - threshold.numerator}BD",
    )


def _difference_weight(threshold: Fraction) -> str:
    """Return the weight of one difference in the scaled excess, as a SQL decimal literal."""
    return f"{threshold.denominator + threshold.numerator}BD"


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for bucket_batches in arrays.groups(batches, "bucket"):
        sample = pa.concat_batches(list(bucket_batches))
        shingles, counts = np.unique(
            arrays.flatten_values(sample["shingles"])[0], return_counts=True
        )
        yield sample["bucket"][:1], sample["blocks"][:1], [
            shingles[2 * counts > len(sample)]
        ]


def _differences(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple]:
    """Diff each member against its template, keeping the leading differences for prefix filtering.

    If a set shares any difference with a similar set, at least one shared difference is in its prefix.
    """
    template = None
    for batch in batches:
        is_member = batch["doc_id"].is_valid()
        shingles, offsets = arrays.flatten_values(batch["shingles"])
        member_diffs = []
        for row_shingles, has_id in zip(
            np.split(shingles, offsets[1:-1]), is_member.to_pylist()
        ):
            if not has_id:
                template = row_shingles
                continue
            added, missing = (
                np.setdiff1d(*pair, assume_unique=True)
                for pair in ((row_shingles, template), (template, row_shingles))
            )
            max_unshared = int(len(row_shingles) * (1 - threshold) / threshold)
            prefix = np.concatenate((added, missing))[: max_unshared + 1]
            member_diffs.append((len(row_shingles), len(added) + len(missing), prefix))
        if member_diffs:
            yield *batch.select(MEMBER).filter(is_member).columns, *zip(*member_diffs)


def _explode_prefix_differences(
    member_diffs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Emit a row for each `difference` that could be the first one a member shares with a similar member.

    The later its position, the fewer differences can be shared, which lowers the maximum excess that a
    matching member may have (`tolerates`).
    """
    double_weight = f"(2 * {_difference_weight(threshold)})"
    min_overlap = f"greatest(1, (excess + hub.excess) DIV {double_weight})"
    explode_expr = f"posexplode(slice(leading, 1, int(differences + 1 - {min_overlap}))) AS (place, difference)"
    prefix_diffs = member_diffs.selectExpr(
        *MEMBER, "excess", "differences", explode_expr
    )
    return with_columns(
        prefix_diffs, tolerates=f"(differences - place) * {double_weight} - excess"
    ).drop("differences", "place")


def _assign_sub_buckets(claims: DataFrame) -> DataFrame:
    """Assign a member to a sub-bucket (`part`) for each prefix difference shared with a member within its excess limit.

    In a similar pair, the member with the lower excess also satisfies its own limit (`tolerates`). Sub-buckets
    are keyed by the lowest-excess such member, which merges those arising from the same edited passage.
    """
    representative_expr = (
        "min(struct(excess, doc_id)) FILTER (WHERE excess <= tolerates)"
    )
    diff_groups = claims.groupBy("bucket", "difference").agg(
        *named_columns(best=representative_expr, is_open=IS_OPEN)
    )
    matched = lookup(
        claims, diff_groups.filter("is_open"), ["bucket", "difference"]
    ).filter("best.excess <= tolerates")
    return matched.selectExpr(*MEMBER, "best.doc_id AS part").distinct()
