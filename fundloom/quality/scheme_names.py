"""Validate scheme codes from other sources by fuzzy matching their scheme names against the fund master."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fundloom.functions.expressions import literal
from fundloom.functions.text import trigrams
from fundloom.operators.frames import with_columns, union_by_name
from fundloom.operators.joins import lookup
from fundloom.operators.nearest_sets import jaccard, find_nearest_sets, set_key
from fundloom.session import materialize


def match_scheme_names(
    funds_df: DataFrame,
    source_dfs: Mapping[str, DataFrame],
    min_similarity: float = 0.3,
) -> DataFrame:
    """Match each (`amfi_code`, `scheme_name`) pair in each source to the fund with the most similar name.

    Names are compared by the Jaccard similarity of their `trigrams`, which tolerates typos and differences in case,
    punctuation and word order. Ties prefer the pair's own code, then the lowest code. The `status` is `confirmed`
    if `matched_code` equals the pair's code, `proposed` if it differs, and `unmatched` if no fund reaches
    `min_similarity`. `funds_df` must have one row per code. Pairs with a null name are excluded.
    """
    funds_df = materialize(
        funds_df.selectExpr("amfi_code", f"{trigrams('scheme_name')} AS own"), "funds"
    )
    pair_columns = ("dataset", "amfi_code", "scheme_name")
    pairs_df = union_by_name(
        with_columns(df, dataset=literal(name)).select(*pair_columns)
        for name, df in source_dfs.items()
    )
    pairs_df = with_columns(
        pairs_df.filter("scheme_name IS NOT NULL").distinct(),
        elements=trigrams("scheme_name"),
    )
    pairs_df = lookup(pairs_df, funds_df, ["amfi_code"], "left")
    pairs_df = with_columns(
        pairs_df, reached=jaccard("elements", "own"), set_key=set_key("elements")
    ).drop("own")
    pairs_df = materialize(pairs_df, "names")

    matched_df = lookup(
        pairs_df,
        find_nearest_sets(pairs_df, funds_df.toDF("id", "elements"), min_similarity),
        ["set_key"],
        "left",
    )
    matched_df = with_columns(
        matched_df, matched_code="if(reached = similarity, amfi_code, id)"
    )
    status_expr = "CASE WHEN id IS NULL THEN 'unmatched' WHEN matched_code = amfi_code THEN 'confirmed' ELSE 'proposed' END"
    return matched_df.selectExpr(
        *pair_columns, "matched_code", "similarity", f"{status_expr} AS status"
    )
