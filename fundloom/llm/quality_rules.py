"""Filter documents by a weighted vote of quality rules, rather than requiring every rule to pass.

A document that fails one unreliable rule is kept, while one that fails several reliable rules is dropped.
Each rule's accuracy is estimated from the corpus itself (see `label_model`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from fundloom.llm.label_model import LabellingFunction, LabelModel, fit_label_model
from fundloom.llm.runtime import stored
from fundloom.llm.text_signals import HEURISTICS, compute_signals

# Documents that are too short or mostly repetition are rejected regardless of the rule votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def score_by_rules(
    docs: DataFrame,
    rules: Sequence[LabellingFunction] = HEURISTICS,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, the `Signals` columns, `base_failed`, `quality_probability` and `kept` for each row.

    `kept` is true if the row passes the base check and its posterior probability of being high quality is
    at least `min_probability`. Null text is treated as empty and therefore fails. Texts are never truncated.
    All rows are scored and used for fitting, including duplicates and rows with a null id. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    signals_df = stored(
        docs.select("doc_id", compute_signals(docs).alias("signals")).select(
            "doc_id", "signals.*"
        ),
        "signals",
    )
    return _apply_quality_model(
        signals_df, fit_label_model(signals_df, rules), min_probability
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[LabellingFunction] = HEURISTICS,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_by_rules` marks as `kept`, with all their original columns.

    Signals are computed twice, once to fit and once to filter, to avoid shuffling the texts in a join with their scores.
    """
    signals_df = docs.select(
        struct("*").alias("row"), compute_signals(docs).alias("signals")
    ).select("row", "signals.*")
    model = fit_rules(docs, rules)
    return (
        _apply_quality_model(signals_df, model, min_probability)
        .filter("kept")
        .select("row.*")
    )


def fit_rules(
    docs: DataFrame, rules: Sequence[LabellingFunction] = HEURISTICS
) -> LabelModel:
    """Estimate the accuracy of each rule from its votes on all documents."""
    return fit_label_model(
        docs.select(compute_signals(docs).alias("signals")).select("signals.*"), rules
    )


def _apply_quality_model(
    signals_df: DataFrame, model: LabelModel, min_probability: float
) -> DataFrame:
    scored_df = signals_df.withColumns(
        {"base_failed": expr(BASE_FAILURE), "quality_probability": model.posterior()}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )
