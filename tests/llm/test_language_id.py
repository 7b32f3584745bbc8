"""Tests for the linear learner, its calibration, and language identification on held-out texts."""

import zlib

import numpy as np
import pytest

from fundloom.llm import linear, queries
from fundloom.llm.language_id import fit_language_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    make_dirty_documents,
    capture_training_texts,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

LABELLED_SCHEMA = "text string, lang string"


def test_l1_penalty_zeroes_weight_of_uninformative_feature():
    ftrl = linear.FtrlConfig(alpha=0.1, beta=1, l1=2)
    state = np.zeros((2, 3, 2), np.float32)
    for step in range(200):
        ftrl.learn(state, np.array([step % 2, 2]), np.ones(2), np.eye(2)[step % 2])
    weights = ftrl.weights(state)
    assert weights[0, 0] > 0 > weights[1, 0] and not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 1.5, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert linear.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.08)
    assert linear.fit_temperature(np.empty((0, 3)), labels[:0]) == 1


def test_identifies_unseen_texts_and_marks_edge_cases_undetermined(spark, monkeypatch):
    monkeypatch.setattr(linear, "SHARD_EXAMPLES", 25)
    examples = [
        (generate_text(seed, 3 + seed, language), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    examples += [
        *examples[:5],
        (None, "xx"),
        ("123", "xx"),
        (generate_text(0, 50), None),
    ]
    model = fit_language_model(
        with_clashing_columns(make_df(spark, LABELLED_SCHEMA, examples)),
        examples_per_language=30,
    )
    assert model.languages == ("de", "en", "fr")

    texts = [
        *EDGE_CASE_TEXTS[:3],
        "12 345 !?",
        generate_text(90, 8, "de"),
        generate_text(91, 30_000, "fr"),
        generate_text(92, 15),
    ]
    docs = make_dirty_documents(spark, dict(enumerate(texts)))
    predictions = collect_sorted(
        model.predict(docs).filter("doc_id IS NOT NULL").distinct(),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [language for _, language, _ in predictions] == ["und"] * 4 + [
        "de",
        "fr",
        "en",
        "und",
    ]
    assert all(
        score == 0 if language == "und" else 0.5 < score <= 1
        for _, language, score in predictions
    )
    assert collect_sorted(model.accepted(docs)) == collect_sorted(
        docs.filter("length(text) > 9")
    )


def test_duplicates_count_toward_idf_but_do_not_shrink_training_sample(
    spark, monkeypatch
):
    training_texts = capture_training_texts(monkeypatch)
    examples = [(generate_text(seed, 8), "en") for seed in range(100)] + [
        (generate_text(0, 8), "en")
    ] * 3000
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, examples), examples_per_language=30
    )
    # The other 6 of the 30 sampled examples are held out for calibration.
    assert len(training_texts) == len(set(training_texts)) == 24
    assert (model.featurise.idf.min(), model.featurise.idf.max()) == pytest.approx(
        (1, 1 + np.log(3101))
    )


def test_learns_hundreds_of_languages_without_reducing_feature_bits(spark):
    def make_text(lang_id: int, seed: int) -> str:
        """Generate text in a synthetic language that has its own eight-character alphabet."""
        return "".join(
            map(
                chr,
                0x4E00 + 8 * lang_id + np.random.default_rng(seed).integers(8, size=20),
            )
        )

    examples = [
        (make_text(lang_id, seed), f"x{lang_id}")
        for lang_id in range(200)
        for seed in range(2)
    ]
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, examples))
    assert [model.identify(make_text(lang_id, 9))[0] for lang_id in range(200)] == [
        f"x{lang_id}" for lang_id in range(200)
    ]
    seen_features = {
        feature for text, _ in examples for feature in model.featurise.counts(text)[0]
    }
    assert model.featurise.bits == 18 and model.weights.shape == (
        1 + len(seen_features),
        200,
    )
    assert not model.weights[0].any()


def test_model_without_labels_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, {1: "word", 2: "42"})
    assert (
        collect_sorted(model.predict(docs), "lang_pred", "score") == [("und", 0.0)] * 2
    )
    assert collect_sorted(model.accepted(docs)) == [(1, "word")]


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    labels = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    correct, scores = np.array(
        [
            (row.lang_pred == labels[row.doc_id], row.score)
            for row in rows
            if row.held_out
        ]
    ).T
    assert correct.mean() >= 0.98 and abs(scores.mean() - correct.mean()) < 0.04
