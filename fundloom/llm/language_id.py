"""Language identification by logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from fundloom.functions.expressions import named_columns
from fundloom.llm import linear
from fundloom.llm.corpus import sanitize_text
from fundloom.llm.hashing import ngram_counts
from fundloom.llm.runtime import map_batches, map_column, workspace

UNDETERMINED = "und"
# Every nth example of each language is held out from training and used for calibration.
CALIBRATION_STEP = 5


@dataclass(frozen=True)
class CharacterNgrams:
    """Featuriser for hashed n-grams of lower-cased text, weighted by sublinear TF-IDF once `idf` is fitted.

    `rows` maps each feature to its row in the weight matrix. Features unseen in training map to row 0, which stays zero.
    """

    orders: tuple[int, ...] = (1, 2, 3)
    bits: int = 18
    idf: np.ndarray | None = None
    rows: np.ndarray | None = None

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and term frequencies of a text."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        return ngram_counts(np.maximum(code_points, ord(" ")), self.orders, self.bits)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        features, counts = self.counts(text)
        tfidf = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return self.rows.take(features), linear.l2_normalize(tfidf)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. It is small and can be pickled for reuse on other corpora."""

    languages: tuple[str, ...]
    featurise: CharacterNgrams
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the temperature-scaled logit for each language."""
        features, values = self.featurise(text)
        return (
            values.astype(np.float64)
            @ self.weights.take(features, axis=0)
            / self.temperature
        )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = linear.softmax(self.logits(text))
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Add the predicted language `lang_pred` and its probability `score`, overwriting those columns if present.

        Only `text` is used, and it is never truncated. The result is `und` with a score of 0 if the text
        is null or has no letters, or if the model has no languages. Ties are broken alphabetically,
        duplicate rows get the same prediction, and empty input returns an empty DataFrame.
        """
        predictions_df = docs_df.withColumn("score", self._guess(docs_df))
        return predictions_df.withColumns(
            {"lang_pred": col("score.language"), "score": col("score.probability")}
        )

    def accepted(self, docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose predicted language has a probability of at least `min_score`, leaving columns unchanged.

        A model with no languages cannot score texts, so it drops only those with no letters.
        """
        if not self.languages:
            return docs_df.filter(sanitize_text().rlike(r"\p{L}"))
        return docs_df.filter(
            self._guess(docs_df)["probability"] >= max(min_score, np.finfo(float).tiny)
        )

    def _guess(self, docs_df: DataFrame) -> Column:
        def identify_batch(texts: pa.Array) -> Iterator[list]:
            yield [self.identify(text.as_py()) for text in texts]

        return map_column(
            docs_df.sparkSession,
            sanitize_text(),
            identify_batch,
            "struct<language: string, probability: double>",
        )


def fit_language_model(
    docs_df: DataFrame,
    examples_per_language: int = 2000,
    ngrams: CharacterNgrams = CharacterNgrams(),
    ftrl_config: linear.FtrlConfig = linear.FtrlConfig(),
) -> LanguageModel:
    """Train a language classifier on rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies are computed over all such rows. The weights and the temperature are fitted
    on disjoint splits of a sample of at most `examples_per_language` distinct texts per language.
    Every language is included, and each adds one weight per feature seen in the training texts.
    Other columns are ignored. If there are no valid rows, the returned model has no languages.
    """
    labelled_df = docs_df.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    stats = (
        labelled_df.groupBy("lang")
        .agg(*named_columns(rows="count(*)", texts="count(DISTINCT xxhash64(text))"))
        .collect()
    )
    distinct_counts = {row.lang: row.texts for row in stats}
    languages = tuple(sorted(distinct_counts))
    if not languages:
        return LanguageModel(languages, ngrams)
    idf = _compute_idf(labelled_df, ngrams, sum(row.rows for row in stats))

    with workspace(docs_df.sparkSession, "languages") as materialize:
        target = array(
            *((col("lang") == language).cast("float") for language in languages)
        )
        sample_df = materialize(
            linear.stratified_sample(
                labelled_df, "text", "lang", distinct_counts, examples_per_language
            )
        )
        is_holdout = col("place") % CALIBRATION_STEP == 0
        train_df = sample_df.filter(~is_holdout).withColumn("target", target)
        seen_mask = _document_frequencies(train_df, ngrams) > 0
        featurise = replace(
            ngrams, idf=idf, rows=np.cumsum(seen_mask, dtype=np.int32) * seen_mask
        )
        weights = linear.fit_softmax(
            train_df, featurise, (1 + seen_mask.sum(), len(languages)), ftrl_config
        )
        model = LanguageModel(languages, featurise, weights)
        return replace(
            model,
            temperature=_calibrate_temperature(model, sample_df.filter(is_holdout)),
        )


def _compute_idf(
    labelled_df: DataFrame, ngrams: CharacterNgrams, num_docs: int
) -> np.ndarray:
    return (
        np.log((1 + num_docs) / (1 + _document_frequencies(labelled_df, ngrams))) + 1
    ).astype(np.float32)


def _document_frequencies(
    labelled_df: DataFrame, ngrams: CharacterNgrams
) -> np.ndarray:
    partial_counts_df = map_batches(
        labelled_df.select("text"),
        _document_counts,
        "feature int, documents long",
        ngrams=ngrams,
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(1 << ngrams.bits)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return doc_freqs


def _document_counts(
    batches: Iterator[pa.RecordBatch], ngrams: CharacterNgrams
) -> Iterator[tuple]:
    doc_freqs = np.zeros(1 << ngrams.bits, np.int64)
    for batch in batches:
        for text in batch["text"]:
            doc_freqs[ngrams.counts(text.as_py())[0]] += 1
    features = np.flatnonzero(doc_freqs)
    yield features, doc_freqs[features]


def _calibrate_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    def compute_batch_logits(texts: pa.Array) -> Iterator[list]:
        yield [model.logits(text.as_py()) for text in texts]

    logits = map_column(
        holdout_df.sparkSession, col("text"), compute_batch_logits, "array<double>"
    )
    rows = sorted(holdout_df.select("lang", logits).collect())
    labels = np.array([model.languages.index(language) for language, _ in rows], int)
    return linear.fit_temperature(
        np.reshape([row[1] for row in rows], (-1, len(model.languages))), labels
    )
