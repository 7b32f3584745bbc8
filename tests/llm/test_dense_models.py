"""Tests for the language and quality classifiers against dense, unhashed reference models on tiny corpora."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fundloom.llm.language_id import CharacterNgrams, LanguageModel, fit_language_model
from fundloom.llm.linear import FtrlConfig
from fundloom.llm.quality_classifier import TextFeatures, fit_quality_classifier
from fundloom.llm.quality_rules import score_by_rules
from tests.llm.samples import SYLLABLES, documents, generate_text
from tests.support import make_df, collect_sorted


def l2_normalize(vector: dict) -> dict:
    return {
        feature: value / math.hypot(*vector.values())
        for feature, value in vector.items()
    }


def dense_probabilities(
    docs, shuffle_key: str, vectors: list[dict], targets: np.ndarray
) -> np.ndarray:
    """Train FTRL on the leading vectors (those of `docs`) in `shuffle_key` hash order, then predict all vectors."""
    features = list(set().union(*vectors))
    ftrl = FtrlConfig()
    matrix = np.array(
        [[vector.get(feature, 0) for feature in features] for vector in vectors]
    )
    z, grad_sq_sum, weights = np.zeros((3, len(features), targets.shape[1]))

    def predict_proba(rows: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(rows @ weights)
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    for epoch in range(ftrl.epochs):
        for _, doc_id in collect_sorted(
            docs, f"xxhash64(xxhash64({shuffle_key}) >>> 1, {epoch})", "doc_id"
        ):
            gradient = np.outer(
                matrix[doc_id], predict_proba(matrix[doc_id]) - targets[doc_id]
            )
            z += (
                gradient
                - (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum))
                / ftrl.alpha
                * weights
            )
            grad_sq_sum += gradient**2
            denominator = (ftrl.beta + np.sqrt(grad_sq_sum)) / ftrl.alpha + ftrl.l2
            weights = np.where(
                abs(z) > ftrl.l1, (np.sign(z) * ftrl.l1 - z) / denominator, 0
            )
    return predict_proba(matrix)


def test_language_scores_match_dense_tf_idf_and_ftrl(spark):
    languages = sorted(SYLLABLES)
    texts = [generate_text(seed, 9, languages[seed % 3]) for seed in range(18)]
    padded = [f" {text} " for text in texts]
    ngram_counts = [
        Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
        for text in padded
    ]
    doc_freq = Counter(ngram for counts in ngram_counts[:12] for ngram in counts)
    vectors = [
        l2_normalize(
            {
                ngram: (1 + math.log(count))
                * (1 + math.log(13 / (1 + doc_freq[ngram])))
                for ngram, count in counts.items()
            }
        )
        for counts in ngram_counts
    ]
    train_rows = [
        (doc_id, texts[doc_id], languages[doc_id % 3]) for doc_id in range(12)
    ]
    train_df = make_df(spark, "doc_id long, text string, lang string", train_rows)
    expected = dense_probabilities(
        train_df, "text", vectors, np.eye(3)[np.arange(12) % 3]
    )

    model = fit_language_model(train_df, ngrams=CharacterNgrams(bits=22))
    result = collect_sorted(
        model.predict(documents(spark, dict(enumerate(texts)))),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1] for row in result] == [
        languages[label] for label in expected.argmax(axis=1)
    ]
    assert [row[2] for row in result] == pytest.approx(expected.max(axis=1), abs=1e-4)
    assert model.predict(documents(spark, {})).collect() == []
    zero_weight_model = LanguageModel(
        model.languages, model.featurise, 0 * model.weights
    )
    assert zero_weight_model.identify(texts[1]) == (languages[0], pytest.approx(1 / 3))


def test_quality_scores_match_dense_ftrl_trained_on_rule_posteriors(spark):
    def extract_features(text: str) -> dict:
        word_counts = Counter(text.lower().split())
        shape = re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text))
        shape_counts = Counter((shape[i : i + 3],) for i in range(len(shape) - 2))
        repetition_counts = Counter(
            int(math.log2(count)) for count in word_counts.values()
        )
        feature_groups = (
            l2_normalize({key: math.sqrt(count) for key, count in group.items()})
            for group in (word_counts, shape_counts, repetition_counts)
        )
        return {
            feature: value
            for group in feature_groups
            for feature, value in group.items()
        }

    # Every third text is deliberately corrupted for the test.
    texts = [
        (
            generate_text(seed, 60)
            if seed % 3
            else "!! ### ".join(generate_text(seed, 30).upper().split())
        )
        for seed in range(6)
    ]
    docs = documents(spark, dict(enumerate(texts)))
    posteriors = np.array(
        [
            row[1]
            for row in collect_sorted(
                score_by_rules(docs), "doc_id", "quality_probability"
            )
        ]
    )
    expected = dense_probabilities(
        docs,
        "xxhash64(text)",
        list(map(extract_features, texts)),
        np.column_stack((posteriors, 1 - posteriors)),
    )

    classifier = fit_quality_classifier(docs, featurise=TextFeatures(bits=19))
    threshold = classifier.probability(texts[1])
    result = collect_sorted(
        classifier.score(docs, min_score=threshold), "doc_id", "quality_score", "kept"
    )
    assert [row[1] for row in result] == pytest.approx(expected[:, 0], abs=1e-4)
    assert result[1][1:] == (threshold, True)
