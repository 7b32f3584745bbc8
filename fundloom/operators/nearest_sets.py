"""Exact nearest-neighbour search over sets by Jaccard similarity.

Identical sets are matched with an equi-join. The rest use prefix filtering, with elements in a global order,
rarest first. Two sets whose first common element comes late can share only the remaining elements, so highly
similar sets must overlap within a short prefix. The search therefore starts with a high threshold and lowers
it only for unmatched queries. Candidate pairs are scored in the join stage and never shuffled.
"""

from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns
from fundloom.operators.frames import (
    with_columns,
    repartition_for_fanout,
    union_by_name,
)
from fundloom.operators.joins import lookup
from fundloom.session import materialize

SIMILARITY_THRESHOLDS = (0.8, 0.6, 0.45)
# A frequent element's posting list is split into slices of about this size.
POSTINGS_PER_SLICE = 2000


def jaccard(left: str, right: str) -> str:
    """Return SQL for the Jaccard similarity of two duplicate-free arrays, which is null if both are empty."""
    intersection_size = f"size(array_intersect({left}, {right}))"
    return f"try_divide({intersection_size}, array_size({left}) + array_size({right}) - {intersection_size})"


def set_key(elements: str) -> str:
    """Return SQL for an order-independent hash of a set."""
    return f"sha2(to_json(sort_array({elements})), 256)"


def find_nearest_sets(
    queries: DataFrame,
    references: DataFrame,
    min_similarity: float,
    slice_holders: int = POSTINGS_PER_SLICE,
) -> DataFrame:
    """Find the most similar reference set for each distinct query set, if it meets `min_similarity`.

    Both inputs have `elements`, a duplicate-free array. References have an `id`, and the lowest breaks ties.
    Queries have `reached`, a similarity that some reference is known to achieve, or null; it is only used for pruning.
    Returns the query's `set_key`, the matched `id` and the `similarity`. Empty and null sets match nothing.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1")
    references = _deduplicate_sets(references, id="min(id)")
    queries = _deduplicate_sets(queries, reached="max(reached)")
    matches = [
        queries.join(references, "set_key").selectExpr(
            "set_key", "id", "1D AS similarity"
        )
    ]
    queries = materialize(queries.join(references, "set_key", "left_anti"), "asked")
    if queries.isEmpty():
        return matches[0]

    frequencies = (
        references.selectExpr("explode(elements) AS element")
        .groupBy("element")
        .agg(*named_columns(holders="count(*)"))
    )
    frequencies = materialize(
        with_columns(frequencies, slices=f"ceil(holders / {slice_holders})"), "holders"
    )
    postings = _rank_elements(references, frequencies)
    probes = _rank_elements(queries, frequencies)
    for threshold in [
        *(
            threshold
            for threshold in SIMILARITY_THRESHOLDS
            if threshold > min_similarity
        ),
        min_similarity,
    ]:
        matches.append(
            materialize(
                _find_best_matches(threshold, probes, queries, postings, references),
                "nearest",
            )
        )
        queries = materialize(
            queries.join(matches[-1], "set_key", "left_anti"), "asked"
        )
        if queries.isEmpty():
            break
    return union_by_name(matches)


def _deduplicate_sets(sets: DataFrame, **aggregates: str) -> DataFrame:
    groups = sets.filter("array_size(elements) > 0").groupBy(
        *named_columns(set_key=set_key("elements"))
    )
    return materialize(
        groups.agg(*named_columns(elements="first(elements)", **aggregates)), "sets"
    )


def _rank_elements(sets: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Explode each set into its elements that occur in a reference set.

    `size` is the full set size, and `left` is the length of the suffix starting at the element, in rarest-first order.
    """
    elements = sets.selectExpr(
        "set_key", "size(elements) AS size", "explode(elements) AS element"
    )
    suffix_length = (
        "row_number() OVER (PARTITION BY set_key ORDER BY holders DESC, element)"
    )
    return materialize(
        with_columns(
            lookup(elements, frequencies, ["element"]), left=suffix_length
        ).drop("holders"),
        "ranked",
    )


def _find_best_matches(
    threshold: float,
    probes: DataFrame,
    queries: DataFrame,
    postings: DataFrame,
    references: DataFrame,
) -> DataFrame:
    probes = with_columns(
        probes.join(queries, "set_key"), bar=f"greatest(reached, {threshold}D)"
    ).filter("left / size >= bar")
    probes = with_columns(probes, slice="explode(sequence(0, slices - 1))")
    postings = postings.filter(f"left / size >= {threshold}D").join(
        references, "set_key"
    )
    reference_cols = (
        "id",
        "elements AS others",
        "size AS other_size",
        "left AS other_left",
    )
    postings = postings.selectExpr(
        "element", "pmod(xxhash64(set_key), slices) AS slice", *reference_cols
    )
    pairs = repartition_for_fanout(probes, "element", "slice").join(
        postings.hint("merge"), ["element", "slice"]
    )
    candidates = pairs.filter(
        "least(left, other_left) / (size + other_size - least(left, other_left)) >= bar"
    )
    closest_expr = f"min(struct(-{jaccard('elements', 'others')} AS distance, id))"
    best_matches = candidates.groupBy("set_key", "bar").agg(
        *named_columns(closest=closest_expr)
    )
    return best_matches.filter("-closest.distance >= bar").selectExpr(
        "set_key", "closest.id", "-closest.distance AS similarity"
    )
