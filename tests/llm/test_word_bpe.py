"""Tests for shuffle-based BPE encoding of distinct words, using tiktoken as the reference."""

import base64
import hashlib
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm import arrays, pretokens, queries, word_bpe
from fundloom.llm.tokenizing import get_tokenizer_path
from fundloom.llm.word_bpe import Vocabulary, merge_bytes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, listed, collect_sorted

EDGE_CASE_CHARACTER_STRATEGY = st.sampled_from(
    "   \n\t\u00a0\u2003\x1c''stremvldS09²!?é語😀\u0301"
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    EDGE_CASE_CHARACTER_STRATEGY | st.characters(codec="utf-8")
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        Path(get_tokenizer_path(queries.MULTILINGUAL_RANKS)).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark, get_tokenizer_path(queries.MULTILINGUAL_RANKS))


def encode_with_ranks(texts: list[str], ranks: dict[bytes, int]) -> list[list[int]]:
    words, counts = pretokens.split(
        pa.array(texts, pa.string()), pretokens.character_classes()
    )
    words_by_text = arrays.list_column(
        words, arrays.lengths_to_offsets(counts)
    ).to_pylist()
    return [
        [token for word in text_words for token in merge_bytes(word, ranks)]
        for text_words in words_by_text
    ]


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(" '\nsrel!"), max_size=5))
def test_split_and_merge_match_tiktoken(ranks, library_ids, texts):
    assert encode_with_ranks(texts, ranks) == list(map(library_ids, texts))


def test_split_matches_tiktoken_across_unicode_planes(ranks, library_ids):
    code_points = (
        code_point
        for code_point in range(0, sys.maxunicode // 5, 7)
        if code_point not in pretokens.SURROGATES
    )
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert encode_with_ranks([text], ranks) == [library_ids(text)]


@given(
    st.lists(
        st.lists(
            st.integers(0, 2**31 - 1) | st.sampled_from([0, 127, 128, 16383, 16384])
        )
    )
)
def test_varints_round_trip(lists):
    values, offsets = arrays.flatten_values(pa.array(lists, pa.list_(pa.int32())))
    assert (
        arrays.list_column(
            *arrays.decode_varints(arrays.encode_varints(values, offsets))
        ).to_pylist()
        == lists
    )


def test_encodes_edge_case_rows_in_small_blocks_and_merges_each_distinct_word_once(
    spark, vocabulary, library_ids, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 9, 80) for seed in range(30)),
        "the " * 20_000,
        "xy" * 40_000,
        "",
        None,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "another text"), (None, "no id")]
    merged_word_count = spark.sparkContext.accumulator(0)
    original_encode = word_bpe._encoded_words

    def encode_and_count(batches, ranks):
        for columns in original_encode(batches, ranks):
            merged_word_count.add(len(columns[0]))
            yield columns

    monkeypatch.setattr(word_bpe, "_encoded_words", encode_and_count)
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )
    encoded_df = vocabulary.encode(docs, waves=2, block_bytes=2000, common_words=5)
    assert sorted(listed(encoded_df), key=repr) == sorted(
        ((doc_id, library_ids(text)) for doc_id, text in rows), key=repr
    )
    words, _ = pretokens.split(
        pa.array([text or "" for _, text in rows]), pretokens.character_classes()
    )
    assert merged_word_count.value == len(words.unique())
    expected = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert sorted(listed(vocabulary.decode(encoded_df)), key=repr) == sorted(
        expected, key=repr
    )


def test_decode_skips_null_and_unknown_ids_and_preserves_other_columns(
    spark, vocabulary, library_ids
):
    first, *rest = library_ids("語😀\U00011de0")
    id_lists = [
        None,
        [],
        [None],
        [-1, first, None, 10**7, *rest],
        [vocabulary.ranks[b"\xff"]],
        [],
    ]
    df = with_clashing_columns(
        make_df(spark, "id long, tokens array<long>", [*enumerate(id_lists), (5, [])])
    )
    decoded_df = vocabulary.decode(df, ids="tokens", into="kept")
    assert decoded_df.columns == [
        *(name for name in df.columns if name not in ("tokens", "kept")),
        "kept",
    ]
    expected = [b"", b"", b"", "語😀\U00011de0".encode(), b"\xff", b"", b""]
    assert [
        row[1:] for row in collect_sorted(decoded_df, "id", "kept", "row", "`a.b`")
    ] == [(text, "other", "other") for text in expected]


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_corpus_without_words_returns_no_token_ids(spark, vocabulary, texts):
    encoded_df = vocabulary.encode(documents(spark, texts), waves=1)
    assert listed(encoded_df) == [(doc_id, []) for doc_id in texts]
    assert listed(vocabulary.decode(encoded_df)) == [(doc_id, b"") for doc_id in texts]


def test_rejects_vocabulary_missing_single_byte_tokens(spark, tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary(spark, str(tmp_path / "few.tiktoken"))


def test_query_hashes_match_reference_ids_and_texts(spark, tiny_dir, library_ids):
    def build_expected_row(doc: dict) -> tuple:
        ids = library_ids(doc["text"])
        contents = (",".join(map(str, ids)), doc["text"] or "")
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(content.encode()).hexdigest() for content in contents),
        )

    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    assert collect_sorted(queries.distinct_word_bpe(spark, tiny_dir)) == sorted(
        map(build_expected_row, docs)
    )
