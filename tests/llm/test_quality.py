"""Tests for the label model, the quality rules and the classifier trained on their labels."""

import math

import numpy as np
import pytest

from fundloom.llm import label_model, queries
from fundloom.llm.label_model import LabellingFunction, fit_label_model
from fundloom.llm.quality_classifier import fit_quality_classifier
from fundloom.llm.quality_rules import score_by_rules, filter_by_rules
from fundloom.llm.text_signals import measure
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
    capture_training_texts,
    with_clashing_columns,
)
from tests.llm.sql import assert_matches_corpus_sql
from tests.support import make_df, collect_sorted


def junk(seed: int) -> str:
    """Generate deliberately corrupted text, using the seed to pick one of three patterns."""
    words = generate_text(seed, 120).split()
    menu = " | ".join(word for word in words if len(word) > 3)
    return [menu, "### ".join(words), "!! ".join(words).upper()][seed % 3]


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("", (0, 0, 0, 0, 0)),
        ("é😀\u00a0x\x0b<b>", (2, 7, 2, 0, 0)),
        ("a b\n \na b\n \na b \n", (6, 6, 0, 1, 6)),
        ("a a a a z", (5, 5, 0, 0, 4)),
        ("a b c x A b c y a b c", (11, 11, 0, 0, 6)),
    ],
)
def test_base_counts_match_hand_computed_values(text, counts):
    assert measure(text.encode())[:5] == counts


def test_expectation_maximisation_recovers_accuracies_from_simulated_votes(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.97, 0.95, 0.9, 0.98, 0.6])
    accuracy_on_bad = np.array([0.65, 0.6, 0.5, 0.65, 0.55, 0.4])
    is_good = rng.random((30_000, 1)) < 0.75
    voted_good = rng.random((30_000, 6)) < np.where(
        is_good, accuracy_on_good, 1 - accuracy_on_bad
    )
    votes = np.where(voted_good, 1, -1) * (rng.random((30_000, 6)) < 0.8)
    votes_df = make_df(
        spark, ", ".join(f"v{i} long" for i in range(6)), map(tuple, votes.tolist())
    )
    model = fit_label_model(
        votes_df,
        [
            LabellingFunction(name, f"{name} > 0", f"{name} < 0")
            for name in votes_df.columns
        ],
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.04)


def posteriors_by_brute_force(votes: list[list[int]], iterations: int) -> list[float]:
    """Compute posteriors with row-wise expectation-maximisation. Votes are 1 (good), -1 (bad) or 0 (abstain)."""

    def estimate_accuracy(
        weights: list[float], labeller_votes: tuple, label: int, prior: float
    ) -> float:
        correct, incorrect = (
            sum(w for w, vote in zip(weights, labeller_votes) if vote == target)
            for target in (label, -label)
        )
        return (correct + 2 * prior) / (correct + incorrect + 2)

    def compute_likelihood(
        row: list[int], accuracies: list[float], label: int
    ) -> float:
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(row, accuracies)
            if vote
        )

    p_good = [float(row.count(-1) < 2) for row in votes]
    for _ in range(iterations):
        class_prior, p_bad = (sum(p_good) + 2 * 0.8) / (len(p_good) + 2), [
            1 - weight for weight in p_good
        ]
        accuracy_on_bad = [
            min(max(estimate_accuracy(p_bad, column, -1, 0.4), 0.1), 0.7)
            for column in zip(*votes)
        ]
        accuracy_on_good = [
            max(estimate_accuracy(p_good, column, 1, 0.95), 1 - specificity)
            for column, specificity in zip(zip(*votes), accuracy_on_bad)
        ]
        odds = [
            class_prior
            * compute_likelihood(row, accuracy_on_good, 1)
            / (1 - class_prior)
            / compute_likelihood(row, accuracy_on_bad, -1)
            for row in votes
        ]
        p_good = [value / (1 + value) for value in odds]
    return p_good


@pytest.mark.parametrize("gathered_votes", [label_model.GATHERED_VOTES, 0])
def test_posteriors_match_brute_force_with_fifty_labellers(
    spark, monkeypatch, gathered_votes
):
    monkeypatch.setattr(label_model, "GATHERED_VOTES", gathered_votes)
    rng = np.random.default_rng(0)
    voted_good = rng.random((200, 50)) < np.where(rng.random((200, 1)) < 0.7, 0.9, 0.5)
    votes = (np.where(voted_good, 1, -1) * (rng.random((200, 50)) < 0.2)).tolist() * 2
    votes_df = make_df(
        spark, "id long, votes array<long>", enumerate(votes)
    ).repartition(3)
    labellers = [
        LabellingFunction(str(i), f"votes[{i}] > 0", f"votes[{i}] < 0")
        for i in range(50)
    ]
    actual = collect_sorted(
        votes_df.select(
            "id", fit_label_model(votes_df, labellers, iterations=4).posterior()
        )
    )
    assert [posterior for _, posterior in actual] == pytest.approx(
        posteriors_by_brute_force(votes, 4)
    )


def test_min_probability_threshold_is_inclusive(spark):
    docs = documents(spark, {1: generate_text(0, 100).replace(".", "")})
    probability = score_by_rules(docs).first().quality_probability
    kept_flags = [
        score_by_rules(docs, min_probability=threshold).first().kept
        for threshold in (probability, math.nextafter(probability, 2))
    ]
    assert kept_flags == [True, False]


def test_rules_tolerate_one_negative_vote_and_drop_junk_and_edge_cases(spark):
    unpunctuated = generate_text(0, 100).replace(".", "")
    good_texts = dict(
        enumerate(
            [
                unpunctuated,
                generate_text(1, 20_000),
                *(generate_text(seed, 120) for seed in range(2, 60)),
            ]
        )
    )
    bad_texts = dict(
        enumerate([generate_text(1, 49), *EDGE_CASE_TEXTS, *map(junk, range(9))], 100)
    )
    docs = make_dirty_documents(spark, bad_texts | good_texts)
    kept_flags = collect_sorted(score_by_rules(docs), "doc_id", "kept")
    assert kept_flags == [
        (doc_id, text in good_texts.values())
        for doc_id, text in collect_sorted(docs, "doc_id", "text")
    ]
    filtered_df = filter_by_rules(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df, "doc_id", "kept") == [
        (doc_id, "other") for doc_id, is_kept in kept_flags if is_kept
    ]


def test_classifier_generalises_to_unseen_texts(spark):
    corpus = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(15)),
        *(generate_text(seed, 60 + 5 * seed) for seed in range(80)),
    ]
    classifier = fit_quality_classifier(
        make_dirty_documents(spark, dict(enumerate(corpus)))
    )
    unseen_texts = dict(
        enumerate(
            [
                None,
                " \n",
                *map(junk, range(200, 206)),
                generate_text(300, 90),
                generate_text(301, 2000),
            ]
        )
    )
    scored_df = classifier.score(with_clashing_columns(documents(spark, unseen_texts)))
    assert collect_sorted(scored_df, "doc_id", "kept") == [
        (doc_id, doc_id >= 8) for doc_id in unseen_texts
    ]
    assert 0 < np.count_nonzero(classifier.weights) < 0.05 * classifier.weights.size


def test_duplicates_do_not_shrink_training_sample(spark, monkeypatch):
    training_texts = capture_training_texts(monkeypatch)
    good_texts = [generate_text(seed, 120) for seed in range(100)]
    bad_texts = [junk(seed) for seed in range(15)]
    docs = documents(
        spark, dict(enumerate(good_texts + bad_texts + good_texts[:1] * 3000))
    )
    fit_quality_classifier(docs, examples_per_class=30)
    assert len(set(training_texts) & set(good_texts)) == 30


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, {})
    assert (
        score_by_rules(empty_df).collect()
        == fit_quality_classifier(empty_df).score(empty_df).collect()
        == []
    )


def test_rules_query_matches_sql_and_manual_labels(spark, sample_dir):
    scored_df = queries.quality_rules(spark, sample_dir)
    assert_matches_corpus_sql(scored_df, queries.QUALITY_RULES_SQL, sample_dir)
    labelled_df = scored_df.filter("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.99


def test_classifier_query_agrees_with_held_out_manual_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labelled_df = queries.quality_classifier(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    retention_rate = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rate[1] >= 0.97 and retention_rate[0] <= 0.1
