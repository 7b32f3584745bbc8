"""Batch tokenization with a word-level cache that avoids re-encoding repeated words."""

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundloom.llm import arrays
from fundloom.llm.worker_memory import kept_for_step
from fundloom.sources import folders

ENCODING_BYTES = 4 << 20
NEW_WORD_BYTES = 64 << 10
# Capacity limits for the word cache, which uses under 90 MB when full.
MEMO_WORDS = 2 << 20
MEMO_BYTES = 24 << 20
MEMO_IDS = 8 << 20
CLOSING_MARKS = b".,;:!?"

# Sample text for detecting tokenizers that use context across whitespace and cannot encode word by word.
_PROBE = "It's one of  the\n\nbest, \n in the\tU.S.!\n12 345 .\r\né \u0301a \u00a0 Σ ΑΣ 語 <s> x  "

# The pipeline of the standard lowercasing tokenizer with end-of-word suffixes.
# It maps a word of ASCII letters to a single lowercase pre-token.
_PLAIN_WORD = r"\A[ \n]*[A-Za-z]+\z"
_FOLDING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_FOLDING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _FOLDING_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return folders.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file from a local path or URI on the driver, so executors do not need access to it."""
    return (
        folders.read_text(spark, path)
        if ":/" in path
        else Path(path).read_text(encoding="utf-8")
    )


class Definition(NamedTuple):
    """A serialized tokenizer (`text`) and an id (`call`) that scopes worker caches to one operator call."""

    text: str
    call: uuid.UUID

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Definition":
        """Read a tokenizer definition and assign it a new call id."""
        return cls(read_tokenizer_definition(spark, path), uuid.uuid4())


class _ListBuffer:
    """Numeric lists stored contiguously in a preallocated buffer, so appending never copies existing data."""

    def __init__(self, kind: type, capacity: int):
        self._values = np.empty(capacity, kind)
        self._offsets = np.zeros(MEMO_WORDS + 1, np.int32)
        # Entry 0 is an empty list, reserved as the sentinel for an uncached word.
        self.count = 1

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values and the offsets of each list."""
        return (
            self._values[: self._offsets[self.count]],
            self._offsets[: self.count + 1],
        )

    def has_room(self, values: np.ndarray, offsets: np.ndarray) -> bool:
        """Return whether the given lists fit in the remaining capacity."""
        remaining = len(self._values) - self._offsets[self.count]
        return len(values) <= remaining and self.count + len(offsets) <= len(
            self._offsets
        )

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        """Append lists to the buffer. The caller must check `has_room` first."""
        start = self._offsets[self.count]
        self._values[start : start + len(values)] = values
        self._offsets[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(offsets) - 1


class CachedWordEncoder:
    """Encodes texts with a function that maps words to token ids, and caches the results.

    A *word* starts at a space or line feed that follows a visible character, so it includes its leading
    whitespace. Byte-level and whitespace-dropping tokenizers never emit a token that spans such a boundary.
    Any of the `punctuation` characters that follows a letter at the end of a word becomes a separate word.

    The cache is direct-mapped: each hash has one candidate entry, so lookup cost is independent of load.
    Frequent words tend to appear early, so new words are not cached if their slot is taken or the cache is full.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        id_type: type,
        punctuation: bytes = b"",
    ):
        self._encode_words = encode_words
        self._marks = punctuation
        self._words = _ListBuffer(np.uint8, MEMO_BYTES)
        self._ids = _ListBuffer(id_type, MEMO_IDS)
        self._entries = np.zeros(2 * MEMO_WORDS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. `texts` must not contain nulls."""
        content, offsets = arrays.flatten_bytes(texts)
        word_offsets = _find_word_offsets(content, offsets, self._marks)
        words = arrays.binary_column(content, word_offsets).dictionary_encode()
        ids, id_offsets = arrays.flatten_values(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
        slots = np.fromiter(hashes, np.uint64, len(words)).view(np.int64) % len(
            self._entries
        )
        entries = self._entries[slots]
        is_cached = np.asarray(
            pc.equal(arrays.binary_column(*self._words.flat()).take(entries), words)
        )
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        cached_ids = arrays.list_column(*self._ids.flat()).take(entries[hits])
        new_words = words.take(misses)
        new_ids = (
            self._encode_words(_to_string_list(new_words[chunk])).cast(cached_ids.type)
            for chunk in arrays.text_chunk_slices(
                new_words, NEW_WORD_BYTES, bytes_per_row=4
            )
        )
        inverse_indices = np.empty(len(words), np.int32)
        inverse_indices[np.concatenate((hits, misses))] = np.arange(len(words))
        ids = pa.concat_arrays([cached_ids, *new_ids]).take(inverse_indices)
        cacheable_indices = np.flatnonzero(entries == 0)
        self._remember(
            slots[cacheable_indices],
            words.take(cacheable_indices),
            ids.take(cacheable_indices),
        )
        return ids

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.ListArray) -> None:
        flat_words = arrays.flatten_bytes(words)
        flat_ids = arrays.flatten_values(ids)
        if self._words.has_room(*flat_words) and self._ids.has_room(*flat_ids):
            self._entries[slots] = self._words.count + np.arange(len(slots))
            self._words.extend(*flat_words)
            self._ids.extend(*flat_ids)


def _find_word_offsets(
    content: np.ndarray, offsets: np.ndarray, punctuation: bytes
) -> np.ndarray:
    # Visible characters are printable ASCII and U+00C0 to U+07FF, detected by their UTF-8 lead byte.
    ends_visible_char = (content > 0x20) & (content < 0x7F)
    ends_visible_char[1:] |= (content[:-1] >= 0xC3) & (content[:-1] < 0xE0)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        (content[1:] == ord(" ")) | (content[1:] == ord("\n"))
    ) & ends_visible_char[:-1]
    is_boundary[offsets] = True
    ends_word_after_letter = (
        is_boundary[2:] & (content[:-1] >= ord("a")) & (content[:-1] <= ord("z"))
    )
    for mark in punctuation:
        is_boundary[1:-1] |= ends_word_after_letter & (content[1:] == mark)
    return np.flatnonzero(is_boundary)


class LibraryEncoder:
    """Encodes with the `tokenizers` library, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = (
            np.uint16
            if max(self._tokenizer.get_vocab().values()) < 1 << 16
            else np.uint32
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        punctuation = bytes(
            mark
            for mark in CLOSING_MARKS
            if pre_tokenizer and len(pre_tokenizer.pre_tokenize_str(f"a{mark:c}")) == 2
        )
        self._bare_model = Tokenizer(self._tokenizer.model)
        encode_words = (
            self._encode_folded
            if _has_simple_normalization(json.loads(definition))
            else self._encode_each
        )
        self._memo = CachedWordEncoder(encode_words, self.id_type, punctuation)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " a ".join((_PROBE, *added_tokens, _PROBE))
        self._cuts_are_safe = (
            self._memo.encode(pa.array([probe]))[0].tolist()
            == self._encode_each([probe])[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. `texts` must not contain nulls."""
        if self._cuts_are_safe:
            return self._memo.encode(texts)
        chunks = arrays.text_chunk_slices(texts, NEW_WORD_BYTES)
        return arrays.flatten_values(
            pa.concat_arrays(
                [self._encode_each(texts[chunk].to_pylist()) for chunk in chunks]
            )
        )

    def _encode_each(
        self, texts: list[str], by: Tokenizer | None = None
    ) -> pa.ListArray:
        encoding = (by or self._tokenizer).encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(texts) + 1)
        )
        return arrays.list_column(np.array(encoding.ids, self.id_type), offsets)

    def _encode_folded(self, words: list[str]) -> pa.ListArray:
        """Encode words, with a fast path that lowercases ASCII-letter words and passes them directly to the model.

        This skips normalization and pre-tokenization, which cost more than the BPE merges.
        """
        word_array = pa.array(words, pa.string())
        is_alpha = np.asarray(pc.match_substring_regex(word_array, _PLAIN_WORD))
        lowercased = pc.ascii_lower(
            pc.ascii_ltrim_whitespace(word_array.filter(is_alpha))
        )
        fallback_ids = self._encode_each(_to_string_list(word_array.filter(~is_alpha)))
        ids = pa.concat_arrays(
            [
                fallback_ids,
                self._encode_each(_to_string_list(lowercased), by=self._bare_model),
            ]
        )
        return ids.take(
            np.where(
                is_alpha, len(fallback_ids) + np.cumsum(is_alpha), np.cumsum(~is_alpha)
            )
            - 1
        )


def _has_simple_normalization(spec: dict) -> bool:
    steps = (spec["normalizer"] or {}).get("normalizers", []) + (
        spec["pre_tokenizer"] or {}
    ).get("pretokenizers", [])
    return steps == _FOLDING_STEPS and all(
        re.search(r"[^\w\s]", token["content"]) for token in spec["added_tokens"]
    )


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


@kept_for_step
def _get_encoder(definition: Definition) -> LibraryEncoder:
    """Return this Python worker's encoder, reusing it and its word cache across tasks of the same call."""
    return LibraryEncoder(definition.text)


def encode_documents(
    batches: Iterator[pa.RecordBatch], definition: Definition, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokenize `doc_id` and `text` batches into (doc ids, token ids, offsets), appending `end_id` to each document."""
    for batch in batches:
        encoder = _get_encoder(definition)
        id_type = np.promote_types(encoder.id_type, np.min_scalar_type(end_id))
        for chunk in arrays.text_chunk_slices(batch["text"], ENCODING_BYTES):
            ids, offsets = encoder.encode(batch["text"][chunk])
            ids_with_eos = np.insert(
                ids.astype(id_type, copy=False), offsets[1:], end_id
            )
            yield batch["doc_id"][chunk].to_numpy(), ids_with_eos, offsets + np.arange(
                len(offsets)
            )
