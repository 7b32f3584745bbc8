"""Tests for SetSketch statistics, and for near-duplicate grouping against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fundloom.llm import crowds, near_duplicates, queries, setsketch
from fundloom.llm.near_duplicates import (
    DOCUMENT_WEIGHT,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.llm.sql import assert_matches_corpus_sql
from tests.support import collect_sorted


def groups_by_brute_force(texts: dict, threshold: str) -> list[tuple]:
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    starts = {
        doc_id: range(max(len(words) - 4, 1) if words else 0)
        for doc_id, words in words_by_doc.items()
    }
    shingles = {
        doc_id: {b" ".join(words[i : i + 5]) for i in starts[doc_id]}
        for doc_id, words in words_by_doc.items()
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    root = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if root[left] == root[right] or not shingles[left]:
            continue
        overlap = len(shingles[left] & shingles[right])
        if denominator * overlap >= numerator * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((root[left], root[right]))
            root = {
                doc_id: low if label == high else label
                for doc_id, label in root.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root[doc_id], doc_id == root[doc_id])
        for doc_id in sorted(texts)
    ]


def random_sets(*sizes: int) -> list[np.ndarray]:
    rng = np.random.default_rng(sum(sizes))
    return [rng.integers(0, 1 << 64, size, np.uint64) for size in sizes]


def test_sketch_of_union_equals_merged_sketches():
    singleton, small, large, empty = random_sets(1, 7, 5000, 0)
    sketches = setsketch.sketch(
        [
            singleton,
            small,
            large,
            empty,
            np.concatenate((large, singleton, small, singleton)),
        ]
    )
    assert np.array_equal(
        setsketch.merge(setsketch.merge(sketches[0], sketches[1]), sketches[2]),
        sketches[4],
    )
    assert sketches[0].all() and not sketches[3].any()


def test_joint_estimate_has_lower_variance_than_register_matching_and_keeps_true_pairs():
    (base_set,) = random_sets(400)
    rng = np.random.default_rng(1)
    estimates, match_rates = [], []
    for trial in range(300):
        sketches = setsketch.sketch(
            [
                base_set + np.uint64(trial),
                rng.choice(base_set, 320, replace=False) + np.uint64(trial),
            ]
        )
        joint = setsketch.JointEstimate(sketches[0], 400, sketches[1:], np.array([320]))
        assert (
            joint.may_reach(0.8, 1e-6).all() and not joint.may_reach(0.99, 1e-6).all()
        )
        estimates.append(joint.similarity()[0])
        match_rates.append((sketches[0] == sketches[1]).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01) and np.mean(
        estimates
    ) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < np.std(match_rates)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1])
def test_banding_meets_target_false_negative_rate(similarity):
    banding = setsketch.Banding.for_threshold(similarity, 1e-6)
    assert (1 - similarity**banding.rows) ** banding.bands <= 1e-6
    assert banding.bands * banding.rows <= setsketch.REGISTERS


def test_groups_match_brute_force_when_hot_buckets_near_threshold_need_multiple_passes(
    spark,
):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  TWO\nthree",
        "one two three",
        "É",
        "é",
        generate_text(1, 9000),
        generate_text(1, 8900),
    ]
    # Include a pair exactly at the threshold (17 of 20 shingles) and a transitive chain with dissimilar endpoints.
    texts += [
        " ".join(words[:24]),
        " ".join(words[:21]),
        " ".join(words[30:54]),
        " ".join(words[30:50]),
    ]
    texts += [" ".join(words[60 + 5 * step : 160 + 5 * step]) for step in range(8)]
    for i in range(40):
        edited = generate_text(2, 90).split()
        edited[rng.randrange(4, 86)] = f"edit{i}"
        texts += [
            " ".join(edited),
            f"{generate_text(3, 60)} {generate_text(100 + i, 14)}",
        ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = near_duplicate_groups(
        make_dirty_documents(spark, texts),
        threshold=0.85,
        block_weight=3 * DOCUMENT_WEIGHT,
    )
    assert collect_sorted(result) == groups_by_brute_force(texts, "0.85")


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_tile_rows_scale_roughly_linearly_with_template_variants(
    spark, monkeypatch, threshold
):
    tile_row_counts = []
    original_tile_places = near_duplicates._tile_places

    def tile_places_spy(blocks):
        tile_row_counts[-1] += original_tile_places(blocks).count()
        return original_tile_places(blocks)

    monkeypatch.setattr(near_duplicates, "_tile_places", tile_places_spy)
    for size in (600, 2400):
        texts = {
            doc_id: " ".join(
                f"own{doc_id}" if i == doc_id % 60 else f"w{i}" for i in range(60)
            )
            for doc_id in range(size)
        }
        tile_row_counts.append(0)
        result = near_duplicate_groups(documents(spark, texts), float(threshold))
        assert collect_sorted(result) == groups_by_brute_force(texts, threshold)
    assert tile_row_counts[1] <= 5 * tile_row_counts[0], tile_row_counts


@pytest.mark.parametrize("threshold", ["0.7", "0.9"])
def test_hot_buckets_with_shared_edits_deletions_and_insertions_match_brute_force(
    spark, threshold
):
    rng = random.Random(threshold)

    def make_variant() -> str:
        words = [
            f"w{i}"
            for i in range(rng.choice([0, 0, 3, 9]), rng.choice([100, 100, 95, 108]))
        ]
        for i in rng.sample(range(0, 84, 6), rng.randint(2, 6)):
            words[i] = f"edit{rng.randrange(2)}"
        return " ".join(words)

    texts = {doc_id: make_variant() for doc_id in range(400)}
    expected = groups_by_brute_force(texts, threshold)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 395
    result = near_duplicate_groups(
        documents(spark, texts), float(threshold), block_weight=12 * DOCUMENT_WEIGHT
    )
    assert collect_sorted(result) == expected


def test_variant_in_many_hot_buckets_is_described_once(spark, monkeypatch):
    rng = random.Random(5)
    doc_ids_per_call = []
    original_described = crowds._described

    def described_spy(members, *args):
        doc_ids_per_call.append(collect_sorted(members, "doc_id"))
        return original_described(members, *args)

    def make_variant(doc_id: int) -> str:
        edit_positions = rng.sample(range(150), rng.randint(1, 5))
        return " ".join(
            f"own{doc_id}" if i in edit_positions else f"w{i}" for i in range(150)
        )

    monkeypatch.setattr(crowds, "_described", described_spy)
    texts = {doc_id: make_variant(doc_id) for doc_id in range(400)}
    result = near_duplicate_groups(
        documents(spark, texts), 0.8, block_weight=40 * DOCUMENT_WEIGHT
    )
    assert collect_sorted(result) == groups_by_brute_force(texts, "0.8")
    assert 300 < len(doc_ids_per_call[0]) == len(set(doc_ids_per_call[0]))


def test_deduplication_keeps_one_full_row_per_group_and_all_blank_texts(spark):
    long_text = generate_text(1, 30_000)
    texts = dict(
        enumerate(
            [
                None,
                None,
                "",
                "",
                " \n",
                " \n",
                long_text,
                long_text + " more",
                "Two words",
                "two  WORDS",
            ]
        )
    )
    docs = make_dirty_documents(spark, texts)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text", "kept") == [
        (doc_id, texts[doc_id], "other") for doc_id in (*range(7), 8)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, {})).collect() == []
    assert drop_near_duplicates(documents(spark, {})).collect() == []


def test_query_matches_reference_sql(spark, tiny_dir):
    assert_matches_corpus_sql(
        queries.minhash_near_dedup(spark, tiny_dir),
        queries.MINHASH_NEAR_DEDUP_SQL,
        tiny_dir,
    )
