"""Tests for BPE, token files and sequence packing against full-text encoding by the tokenizers library."""

import hashlib
import io
import json
import uuid
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from fundloom.llm import bpe, queries, tokenizing
from fundloom.llm.packing import pack
from fundloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fundloom.llm.seekable import CorruptTokenFile, TokenFile, write_token_file
from fundloom.llm.token_files import read_token_files, write_token_files
from fundloom.llm.tokenizing import Definition, LibraryEncoder, get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    make_dirty_documents,
)
from tests.support import make_df, collect_sorted
from tests.support import settings as session_settings

TEXTS = {
    7 * i - 20: text
    for i, text in enumerate(
        [*EDGE_CASE_TEXTS, generate_text(0, 30_000, "de"), generate_text(1, 70, "fr")]
    )
}
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
FRAGMENTS = st.sampled_from(
    [*" \n\t\r'saA1.,?é\u00a0\u0301\u3000", "  ", "ll", "the", "aaa", "<|endoftext|>"]
)


def unpacked(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def encoders() -> list[tuple]:
    byte_json, word_json = (
        Path(get_tokenizer_path(name)).read_text()
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    )
    cached_encoder = bpe._get_word_cache(
        Definition(byte_json, uuid.uuid4()), bpe._split()
    )
    cases = [
        (cached_encoder, byte_json),
        (LibraryEncoder(byte_json), byte_json),
        (LibraryEncoder(word_json), word_json),
    ]
    return [(encoder, Tokenizer.from_str(definition)) for encoder, definition in cases]


@pytest.fixture(scope="module")
def sample_texts(spark, tiny_dir) -> dict[int, str]:
    return dict(
        queries.read_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference(encoders, texts):
    for encoder, tokenizer in encoders:
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert LibraryEncoder(tokenizer.to_str()).encode(pa.array(["e e"]))[0].tolist() == [
        2,
        0,
    ]


def test_added_tokens_and_normalizers_apply_to_plain_words():
    with_added_token, with_normalizer = (
        Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER)) for _ in range(2)
    )
    with_added_token.add_tokens(["zzq"])
    with_normalizer.normalizer = normalizers.Sequence(
        [with_normalizer.normalizer, normalizers.Replace("zzq", "")]
    )
    for tokenizer in (with_added_token, with_normalizer):
        actual, _ = LibraryEncoder(tokenizer.to_str()).encode(pa.array(["The azzqb"]))
        assert actual.tolist() == tokenizer.encode("The azzqb").ids


def test_punctuation_is_not_split_from_word_when_tokenizer_can_merge_them():
    tokenizer = Tokenizer(models.BPE({"q": 0, ".": 1, "q.": 2}, [("q", ".")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert LibraryEncoder(tokenizer.to_str()).encode(pa.array(["q. q"]))[
        0
    ].tolist() == [2, 0]


@pytest.mark.parametrize("limit", ["MEMO_WORDS", "MEMO_BYTES", "MEMO_IDS"])
def test_full_cache_handles_hash_collisions_and_retains_early_entries(
    monkeypatch, limit
):
    monkeypatch.setattr(tokenizing, limit, 16)
    cache_misses = []

    def encode_words(words: list[str]) -> pa.ListArray:
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words])

    cached_encoder = tokenizing.CachedWordEncoder(encode_words, np.uint16, b".")
    for text in [" the", "", *(f"w{i} the w{i // 2}. the." for i in range(200))]:
        assert cached_encoder.encode(pa.array([text]))[0].tolist() == list(
            text.encode()
        )
    assert cache_misses.count(" the") == 1 and " the." not in cache_misses


def test_merge_ranked_before_its_components_matches_reference():
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "ab", "aba"]
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [("ab", "a"), ("a", "b")],
        )
    )
    table = bpe.MergeTable(json.loads(tokenizer.to_str())["model"])
    ids, _ = table.apply(np.frombuffer(b"ababab", np.uint8), np.array([0, 6]))
    assert ids.tolist() == tokenizer.encode("ababab").ids


def test_bpe_round_trips_edge_case_rows(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    docs = make_dirty_documents(spark, TEXTS)
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == docs.count() and all(
        row.decoded == (row.text or "") for row in rows
    )
    expected = reference_token_ids(
        BYTE_TOKENIZER, dict(enumerate(row.text for row in rows))
    )
    assert [row.ids for row in rows] == list(expected.values())
    assert sorted(map(repr, bpe.round_trip(docs, path).collect())) == sorted(
        map(repr, rows)
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    partial_char_ids = reference_token_ids(BYTE_TOKENIZER, {0: "😀"})[0][:1]
    df = make_df(
        spark,
        "place int, ids array<int>",
        [(0, None), (1, [64, None, -1, 999_999, 65]), (2, partial_char_ids)],
    )
    assert collect_sorted(bpe.decode(df, path), "place", "decoded") == [
        (0, ""),
        (1, "ab"),
        (2, "�"),
    ]
    with pytest.raises(ValueError, match="byte-level"):
        bpe.decode(df, get_tokenizer_path(WORD_TOKENIZER))


def test_token_file_is_valid_zstandard_and_isolates_frame_corruption():
    ids = np.random.default_rng(0).integers(0, 100_000, 3000).astype(np.uint32)
    stream = pa.BufferOutputStream()
    write_token_file(
        stream,
        [(np.array([5, 6, 9]), ids, np.array([0, 1000, 2000, 3000]))],
        frame_bytes=4000,
    )
    content = bytearray(stream.getvalue())
    assert zstandard.open(io.BytesIO(content)).read() == ids.tobytes()
    # Deliberately corrupt the first frame.
    content[500] ^= 1
    corrupt_file = TokenFile(pa.BufferReader(content))
    assert next(corrupt_file.documents(np.array([2]))).tolist() == ids[2000:].tolist()
    with pytest.raises(CorruptTokenFile):
        next(corrupt_file.documents(np.array([0])))
    with pytest.raises(CorruptTokenFile):
        TokenFile(pa.BufferReader(content[:-3]))


def test_read_token_files_returns_all_or_requested_documents(spark, tmp_path):
    output_dir = str(tmp_path / "my tokens")
    path = get_tokenizer_path(WORD_TOKENIZER)
    with session_settings(spark, NO_COALESCE):
        assert (
            len(
                write_token_files(
                    make_dirty_documents(spark, TEXTS),
                    output_dir,
                    path,
                    end_id=70_000,
                    frame_bytes=64,
                )
            )
            > 2
        )
    ids = reference_token_ids(WORD_TOKENIZER, TEXTS, end_id=70_000)
    expected = list(
        zip(ids, accumulate(map(len, ids.values()), initial=0), ids.values())
    )

    def read_documents(doc_ids_df=None) -> list[tuple]:
        rows = read_token_files(spark, output_dir, doc_ids_df).collect()
        return sorted((row.doc_id, row.start, unpacked(row.ids)) for row in rows)

    assert read_documents() == expected
    doc_ids_df = make_df(
        spark, "doc_id long", [(-20,), (57,), (57,), (58,), (-99,), (None,)]
    )
    assert read_documents(doc_ids_df) == [expected[0], expected[-1]]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, {}), output_dir, path, end_id=2)


@pytest.mark.parametrize("length", [7, 2048])
def test_pack_concatenates_documents_and_records_boundaries(spark, length):
    with session_settings(spark, NO_COALESCE):
        sequences = sorted(
            pack(
                make_dirty_documents(spark, TEXTS),
                get_tokenizer_path(BYTE_TOKENIZER),
                1,
                length,
            ).collect()
        )
    ids = reference_token_ids(BYTE_TOKENIZER, TEXTS, end_id=1)
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {length}
    reconstructed = {}
    for sequence in sequences:
        offsets = [*(piece.offset for piece in sequence.pieces), sequence.n_tokens]
        assert offsets == list(
            accumulate((piece.length for piece in sequence.pieces), initial=0)
        )
        for piece in sequence.pieces:
            doc_token_ids = reconstructed.setdefault(piece.doc_id, [])
            assert (piece.start, piece.doc_tokens) == (
                len(doc_token_ids),
                len(ids[piece.doc_id]),
            )
            doc_token_ids += unpacked(sequence.ids)[
                piece.offset : piece.offset + piece.length
            ]
    assert list(reconstructed.items()) == list(ids.items())


@pytest.mark.parametrize(
    ("count", "ids"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, count, ids):
    null_text_docs = documents(spark, dict.fromkeys(range(count)))
    (sequence,) = pack(
        null_text_docs, get_tokenizer_path(BYTE_TOKENIZER), end_id=1, length=8, pad_id=9
    ).collect()
    assert unpacked(sequence.ids) == ids


def test_empty_input_returns_no_tokens(spark, tmp_path):
    empty_df = documents(spark, {})
    path = get_tokenizer_path(BYTE_TOKENIZER)
    assert (
        write_token_files(empty_df, str(tmp_path), path, 2)
        == read_token_files(spark, str(tmp_path)).collect()
        == []
    )
    assert (
        pack(empty_df, path, 1).collect() == bpe.encode(empty_df, path).collect() == []
    )
    assert (
        bpe.round_trip(empty_df, path).collect()
        == bpe.decode(bpe.encode(empty_df, path), path).collect()
        == []
    )


def test_encoder_is_cached_within_a_call_but_not_across_calls(spark):
    first, second = (
        Definition.read(spark, get_tokenizer_path(BYTE_TOKENIZER)) for _ in range(2)
    )
    assert (
        tokenizing._get_encoder(first)
        is tokenizing._get_encoder(first)
        is not tokenizing._get_encoder(second)
    )


def test_bpe_query_hashes_match_reference(spark, tiny_dir, sample_texts):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_sorted(queries.bpe_round_trip(spark, tiny_dir)) == [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(sample_texts[doc_id]),
        )
        for doc_id, ids in reference_token_ids(BYTE_TOKENIZER, sample_texts).items()
    ]


def test_token_file_query_checksums_match_reference(spark, tiny_dir, sample_texts):
    ids = reference_token_ids(WORD_TOKENIZER, sample_texts, end_id=2)
    lengths = list(map(len, ids.values()))
    expected = zip(ids, accumulate(lengths, initial=0), lengths, map(crc, ids.values()))
    assert collect_sorted(queries.token_id_files(spark, tiny_dir)) == list(expected)


def test_packing_query_includes_each_reference_token_once(
    spark, tiny_dir, sample_texts
):
    ids = reference_token_ids(BYTE_TOKENIZER, sample_texts, end_id=1)
    token_stream = list(chain(*ids.values()))
    global_offset = 0
    for piece in (
        queries.sequence_packing(spark, tiny_dir).orderBy("doc_id", "start").collect()
    ):
        assert divmod(global_offset, 2048) == (piece.sequence_id, piece.offset)
        assert piece.ids_crc32 == crc(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        global_offset += piece.length
    assert global_offset == len(token_stream)
