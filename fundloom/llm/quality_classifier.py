"""Weakly supervised quality classifier: a linear model on hashed features, trained on heuristic labels.

The overlapping heuristics are weighted by expectation-maximisation over the whole corpus (see `label_model`).
The resulting posteriors are the soft targets of a logistic regression on text features alone, so
scoring runs no heuristics and generalises to low-quality text similar to what they flagged.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count_distinct, xxhash64

from fundloom.llm import linear
from fundloom.llm.corpus import sanitize_text
from fundloom.llm.hashing import ngram_counts, word_hashes
from fundloom.llm.label_model import LabellingFunction, LabelModel, fit_label_model
from fundloom.llm.runtime import map_column, workspace
from fundloom.llm.text_signals import HEURISTICS, compute_signals

_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class TextFeatures:
    """Extract three groups of hashed features, each L2-normalised and in its own range of `2 ** bits` indices.

    The groups are word unigrams, character-shape trigrams (letters and digits mapped to `a`, `A` or `0`),
    and a log2-bucketed histogram of word frequencies.
    """

    bits: int = 16

    @property
    def size(self) -> int:
        """The number of features."""
        return 3 << self.bits

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        content = text.encode()
        words = ngram_counts(word_hashes(content), (1,), self.bits)
        shapes = ngram_counts(
            np.frombuffer(content.translate(_CHAR_SHAPE_TABLE), np.uint8),
            (3,),
            self.bits,
        )
        frequency_bins = ngram_counts(
            np.log2(words[1]).astype(np.int64), (1,), self.bits
        )
        feature_groups = (words, shapes, frequency_bins)
        features = [
            indices + (group_index << self.bits)
            for group_index, (indices, _) in enumerate(feature_groups)
        ]
        values = [
            linear.l2_normalize(np.sqrt(counts, dtype=np.float32))
            for _, counts in feature_groups
        ]
        return np.concatenate(features), np.concatenate(values)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier and the label model used to train it. Can be pickled and applied to other corpora."""

    label_model: LabelModel
    featurise: TextFeatures
    weights: np.ndarray

    def probability(self, text: str) -> float:
        """Return the probability that a text is high quality, or 0 if it is blank."""
        if not text.strip(string.whitespace):
            return 0.0
        features, values = self.featurise(text)
        return float(
            linear.softmax(
                values.astype(np.float64) @ self.weights.take(features, axis=0)
            )[0]
        )

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add or overwrite the `quality_score` and `kept` columns, where `kept` means a score of at least `min_score`.

        Only `text` is used, and it is never truncated. Null or blank text scores 0, and duplicate rows get
        the same score. Empty input returns an empty DataFrame.
        """

        def score_batch(texts: pa.Array) -> Iterator[list]:
            yield [self.probability(text.as_py()) for text in texts]

        scored_df = docs.withColumn(
            "quality_score",
            map_column(docs.sparkSession, sanitize_text(), score_batch, "double"),
        )
        return scored_df.withColumn("kept", col("quality_score") >= min_score)


def fit_quality_classifier(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = HEURISTICS,
    examples_per_class: int = 4000,
    featurise: TextFeatures = TextFeatures(),
    ftrl_config: linear.FtrlConfig = linear.FtrlConfig(),
) -> QualityClassifier:
    """Fit a quality classifier using only the `text` column.

    Labelling function accuracies are estimated on all rows. The classifier is trained on at most
    `examples_per_class` distinct texts from each predicted class (high and low quality).
    If the input is empty, the resulting classifier scores every non-blank text 0.5.
    """
    texts_df = docs.select(sanitize_text().alias("text")).withColumn(
        "text_key", xxhash64("text")
    )
    shape = (featurise.size, 2)
    with workspace(docs.sparkSession, "quality") as store:
        signals_df = store(
            texts_df.select(
                "text_key", compute_signals(texts_df).alias("signals")
            ).select("text_key", "signals.*")
        )
        label_model = fit_label_model(signals_df, labelling_functions)
        p_good = label_model.posterior()
        labelled_df = signals_df.select(
            "text_key",
            array(p_good, 1 - p_good).alias("target"),
            (p_good >= 0.5).alias("label"),
        )
        class_counts = dict(
            labelled_df.groupBy("label").agg(count_distinct("text_key")).collect()
        )
        if not class_counts:
            return QualityClassifier(
                label_model, featurise, np.zeros(shape, np.float32)
            )
        # Sample the keys first, then join to fetch only their texts. The sample is bounded, so it is safe to broadcast.
        sample_df = linear.stratified_sample(
            labelled_df, "text_key", "label", class_counts, examples_per_class
        )
        examples_df = texts_df.join(broadcast(sample_df), "text_key").select(
            "text", "draw", "target"
        )
        weights = linear.fit_softmax(
            store(examples_df.distinct()), featurise, shape, ftrl_config
        )
    return QualityClassifier(label_model, featurise, weights)
