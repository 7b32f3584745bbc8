"""Collocation extraction: find strongly associated phrases such as names, terms and fixed expressions."""

from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns
from fundloom.llm.phrase_counts import CountingConfig, frequent_phrases
from fundloom.operators.frames import with_columns, get_shuffle_partitions
from fundloom.operators.joins import lookup
from fundloom.operators.ranking import top_n_per_group

# Score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000
RANKING_ORDER = "score DESC, a DESC, phrase"
MERGED_LANES = 32


def collocations(
    docs: DataFrame,
    top: int = 2000,
    coverage_threshold_pct: int = 80,
    counting: CountingConfig = CountingConfig(),
) -> DataFrame:
    """Return the `top` multi-word phrases per `lang` from `frequent_phrases`; see `rank_phrases`.

    A null `lang` is treated as `und`. Null and empty texts contribute no counts, texts are never truncated,
    and duplicate rows are all counted. Only `lang` and `text` are read. Empty input produces empty output.
    """
    return rank_phrases(*frequent_phrases(docs, counting), top, coverage_threshold_pct)


def rank_phrases(
    counts: DataFrame,
    totals: DataFrame,
    top: int = 2000,
    coverage_threshold_pct: int = 80,
) -> DataFrame:
    """Rank phrases by their minimum Dice coefficient over all two-way splits, using exact integer arithmetic.

    For a phrase with count `a`, split into parts with counts `l` and `r`, `score` is 2a / (l + r) in
    millionths, rounded down. Ties between splits go to the earliest one. A phrase is dropped if a longer
    phrase containing it has at least `coverage_threshold_pct` percent of its count.

    Returns `lang`, `rank` (1-based), `phrase`, `a`, `l`, `r`, `n` (the language's word count) and `score`.
    Score ties are broken by descending count, then by phrase in byte order.
    """
    candidates = counts.filter("contains(phrase, ' ')")
    candidates = candidates.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    scored = _score_weakest_splits(candidates, counts).join(
        _max_superphrase_counts(candidates), ["lang", "phrase"], "left"
    )
    top_phrases = _first(
        scored.filter(
            f"cover IS NULL OR 100BD * cover < {coverage_threshold_pct}BD * a"
        ),
        top,
    )
    columns = ("lang", "bigint(place) AS rank", "phrase", "a", "l", "r", "n", "score")
    return lookup(top_phrases, totals, ["lang"]).selectExpr(*columns)


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split. Parts of a frequent phrase are frequent too, so all are in `counts`."""
    splits = with_columns(candidates, k="explode(sequence(1, size(words) - 1))")
    for side, words_expr in {
        "l": "slice(words, 1, k)",
        "r": "slice(words, k + 1, size(words))",
    }.items():
        part_counts = counts.selectExpr("lang", "phrase AS part", f"count AS {side}")
        splits = lookup(
            with_columns(splits, part=f"array_join({words_expr}, ' ')"),
            part_counts,
            ["lang", "part"],
        )
    splits = with_columns(
        splits, score=f"({2 * MAX_SCORE}BD * a) DIV (CAST(l AS decimal(20)) + r)"
    )
    weakest_splits = splits.groupBy("lang", "phrase", "a").agg(
        *named_columns(cut="min(struct(score, k, l, r))")
    )
    return weakest_splits.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each subphrase, return the maximum count among the longer candidates that contain it."""
    subphrases = with_columns(
        candidates.filter("size(words) > 2"),
        length="explode(sequence(2, size(words) - 1))",
    )
    subphrases = with_columns(
        subphrases, start="explode(sequence(1, size(words) - length + 1))"
    )
    grouped = subphrases.groupBy(
        "lang", *named_columns(phrase="array_join(slice(words, start, length), ' ')")
    )
    return grouped.agg(*named_columns(cover="max(a)"))


def _first(scored: DataFrame, top: int) -> DataFrame:
    """Select the `top` phrases per language with a salted, multi-stage top-N, so no task sorts a whole language."""
    num_buckets = get_shuffle_partitions(scored)
    while num_buckets > 1:
        scored = top_n_per_group(
            scored,
            ["lang", f"pmod(xxhash64(phrase), {num_buckets})"],
            top,
            RANKING_ORDER,
        ).drop("place")
        num_buckets //= MERGED_LANES
    return top_n_per_group(scored, ["lang"], top, RANKING_ORDER)
