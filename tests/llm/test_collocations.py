"""Tests for dynamic itemset counting and phrase ranking against a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from fundloom.llm import phrase_counts, queries
from fundloom.llm.collocations import rank_phrases, collocations
from fundloom.llm.phrase_counts import CountingConfig, frequent_phrases
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.sql import assert_matches_corpus_sql
from tests.support import make_df, collect_sorted

DOCUMENTS_SCHEMA = "lang string, text string"


def counts_by_brute_force(rows: list[tuple]) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (i, i + length)
                for length in range(1, 5)
                for i in range(len(words) - length + 1)
            )
            counts.update(
                ("und" if lang is None else lang, " ".join(words[start:stop]))
                for start, stop in spans
            )
    return counts


def ranking_by_brute_force(counts: Counter, min_count: int, top: int) -> list[tuple]:
    ranking = []
    for lang in sorted({lang for lang, _ in counts}):
        lang_counts = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        total_words = sum(
            count for phrase, count in lang_counts.items() if " " not in phrase
        )
        candidates, scored = {
            phrase: freq
            for phrase, freq in lang_counts.items()
            if " " in phrase and freq >= min_count
        }, []
        for phrase, freq in candidates.items():
            superphrase_counts = (
                count
                for other, count in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if 100 * max(superphrase_counts, default=0) < 80 * freq:
                words = phrase.split(" ")
                splits = [
                    (lang_counts[" ".join(words[:k])], lang_counts[" ".join(words[k:])])
                    for k in range(1, len(words))
                ]
                weakest_split = min(
                    splits, key=lambda split: 2_000_000 * freq // sum(split)
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        *weakest_split,
                        total_words,
                        2_000_000 * freq // sum(weakest_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranking += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return ranking


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    words = [
        *"aaabbcdefg",
        "A",
        "É",
        "é",
        "\uffee",
        "😀",
        "x\u00a0y",
        "\x1c",
        "new york",
        "one of the best",
    ]
    separators = [*" " * 12, "\t", "  ", ". ", ",", "\x0b", "\r\n", " ? "]

    def make_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )

    rows = [
        (rng.choice(["en", "en", "", "und", None]), make_text()) for _ in range(200)
    ]
    return [
        *rows,
        *rows[:9],
        *(("en", text) for text in EDGE_CASE_TEXTS),
        ("fr", None),
        ("de", "la " * 50_000),
    ]


@pytest.mark.parametrize(
    "counting",
    [
        pytest.param(
            CountingConfig(5, block_bytes=1500, table_bits=20), id="three shards"
        ),
        pytest.param(
            CountingConfig(
                5, shards=2, block_bytes=1500, table_bits=9, lane_words=3000, fan_out=3
            ),
            id="a table full of collisions and lanes of three digits",
        ),
    ],
)
def test_counts_and_ranks_match_brute_force(spark, counting):
    rows = make_edge_case_corpus()
    expected = counts_by_brute_force(rows)
    counts, totals = frequent_phrases(
        with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)),
        counting,
    )
    assert collect_sorted(counts) == sorted(
        (*key, count) for key, count in expected.items() if count >= 5
    )
    assert collect_sorted(
        rank_phrases(counts, totals, top=60)
    ) == ranking_by_brute_force(expected, 5, top=60)


def test_interleaves_phrase_lengths_and_starts_counting_once_both_subphrases_are_frequent(
    spark, monkeypatch
):
    last_steps = {}
    original_latest_only = phrase_counts.latest_only

    def latest_only_spy(label: str):
        def store(counters, store_latest=original_latest_only(label)):
            counters = store_latest(counters)
            last_steps.update(
                phrase_counts._unpack_counters(counters)
                .select("phrase", "last_step")
                .collect()
            )
            return counters

        return store

    monkeypatch.setattr(phrase_counts, "latest_only", latest_only_spy)
    texts = ["a b c. a b c. a late. a rare", "a b c. a late", "a b c"]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [("en", text) for text in texts]).coalesce(
        1
    )
    counts, _ = frequent_phrases(
        docs, CountingConfig(2, longest=3, shards=3, block_bytes=1)
    )
    unigram_steps = dict.fromkeys(["a", "b", "c", "late", "rare"], 3)
    assert last_steps == unigram_steps | {"a b": 4, "b c": 4, "a late": 5, "a b c": 6}
    assert collect_sorted(counts.filter("phrase IN ('a b c', 'a late')"), "count") == [
        (2,),
        (4,),
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    max_long = 2**63 - 1
    rows = [
        ("a", max_long),
        ("b", max_long),
        ("c", max_long),
        ("a b", max_long - 1),
        ("b c", 5 * 2**60),
        ("a b c", 2**62),
    ]
    counts = make_df(
        spark, "lang string, phrase string, count long", [("en", *row) for row in rows]
    )
    result = rank_phrases(
        counts, make_df(spark, "lang string, n long", [("en", max_long)])
    )
    assert collect_sorted(result, "rank", "phrase", "l", "score") == [
        (1, "a b", max_long, 999_999),
        (2, "a b c", max_long - 1, 500_000),
    ]


def test_empty_input_returns_no_phrases(spark):
    assert (
        collocations(
            make_df(spark, DOCUMENTS_SCHEMA, []), counting=CountingConfig(shards=1)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, tiny_dir):
    result = queries.phrase_collocations(spark, tiny_dir)
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"} and result.first()
    assert_matches_corpus_sql(result, queries.PHRASE_COLLOCATIONS_SQL, tiny_dir)
