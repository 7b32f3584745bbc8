"""Byte-level BPE encoding and decoding, with merges vectorised in numpy.

The symbols of many words are stored in one flat array. Each round merges the lowest-ranked pair in
every word; ranks are found by binary search over the sorted keys of all mergeable pairs. Finished
words are removed from the array, so the word with the most merges determines the number of rounds.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from fundloom.llm import arrays
from fundloom.llm.corpus import sanitize_text
from fundloom.llm.runtime import map_column
from fundloom.llm.tokenizing import (
    ENCODING_BYTES,
    Definition,
    CachedWordEncoder,
    read_tokenizer_definition,
)

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
UNMERGEABLE = np.iinfo(np.int32).max
DECODE_BATCH_TOKENS = 1 << 20


def encode(
    df: DataFrame, tokenizer_path: str, text: str = "text", into: str = "ids"
) -> DataFrame:
    """Encode each text in full, regardless of length, adding or replacing the token id column `into`.

    The ids match the `tokenizers` library without added special tokens, truncation or padding; special
    tokens that appear literally in the text map to their ids. Null or empty text gives an empty array.
    Rows are encoded independently, other columns are preserved, and empty input gives empty output.
    """
    spark = df.sparkSession
    return df.withColumn(
        into,
        map_column(
            spark,
            sanitize_text(text),
            _build_encoder(spark, tokenizer_path),
            "array<int>",
        ),
    )


def decode(
    df: DataFrame, tokenizer_path: str, ids: str = "ids", into: str = "decoded"
) -> DataFrame:
    """Decode each array of token ids, adding or replacing the text column `into`.

    Special tokens are included in the output. Null and unknown ids are skipped, a null array gives an
    empty string, and invalid UTF-8 becomes U+FFFD. Rows are decoded in full and independently, other
    columns are preserved, and empty input gives empty output.
    """
    spark = df.sparkSession
    return df.withColumn(
        into,
        map_column(spark, col(ids), _build_decoder(spark, tokenizer_path), "string"),
    )


def round_trip(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute `decode(encode(df))` using one Python worker per task instead of two."""
    spark = df.sparkSession
    encode_batch = _build_encoder(spark, tokenizer_path)
    decode_batch = _build_decoder(spark, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> Iterator[pa.StructArray]:
        for ids in encode_batch(texts):
            decoded = pa.array(chain.from_iterable(decode_batch(ids)), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return_type = "struct<ids: array<int>, decoded: string>"
    result_df = df.withColumn(
        "ids", map_column(spark, sanitize_text(), encode_and_decode, return_type)
    )
    return result_df.withColumns({"ids": col("ids.ids"), "decoded": col("ids.decoded")})


def _build_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    definition = Definition.read(spark, tokenizer_path)
    _validate_tokenizer(definition.text)
    return partial(_encode_batch, definition=definition, split=_split())


def _build_decoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.ListArray], Iterator[list[str]]]:
    return partial(
        _decode_batch,
        spellings=_build_decode_table(
            json.loads(
                _validate_tokenizer(read_tokenizer_definition(spark, tokenizer_path))
            )
        ),
    )


class MergeTable:
    """Stores a vocabulary's BPE merge rules and applies them to batches of words."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        left_ids, right_ids, self._results = (
            np.array(merge_rules, np.int32).reshape(-1, 3).T
        )
        self._byte_ids = np.array(
            [vocabulary[character] for character in _byte_characters()], np.int32
        )
        self._size = max(vocabulary.values()) + 1
        keys = left_ids.astype(np.int64) * self._size + right_ids
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(-1, keys[order])
        self._ranks = np.append(UNMERGEABLE, order).astype(np.int32)
        # All occurrences of a pair in a word can merge at once, unless a merge can create a higher-priority pair.
        token_ranks = np.full(self._size, -1)
        np.maximum.at(token_ranks, self._results, np.arange(len(pairs)))
        self._is_ordered = bool(
            (
                np.maximum(token_ranks[left_ids], token_ranks[right_ids])
                < np.arange(len(pairs))
            ).all()
        )

    def apply(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the concatenated words in `content`, returning token ids and each word's offset into them."""
        symbols = self._byte_ids.take(content)
        positions = np.arange(len(content), dtype=np.int32)
        is_last = np.zeros(len(content), bool)
        is_last[offsets[offsets > 0] - 1] = True
        ranks = np.full(len(content), UNMERGEABLE, np.int32)
        stale = np.flatnonzero(~is_last)
        output_ids = np.full(len(content), -1, np.int32)
        while len(symbols):
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])
            word_bounds = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_bounds[:-1]), np.diff(word_bounds)
            )
            is_active = min_ranks != UNMERGEABLE
            output_ids[positions[~is_active]] = symbols[~is_active]

            to_merge = self._without_conflicts(
                np.flatnonzero(is_active & (ranks == min_ranks)), word_bounds
            )
            symbols[to_merge] = self._results[ranks[to_merge]]
            ranks[to_merge], is_last[to_merge], is_active[to_merge + 1] = (
                UNMERGEABLE,
                is_last[to_merge + 1],
                False,
            )
            is_stale = np.zeros(len(symbols), bool)
            is_stale[to_merge] = is_stale[to_merge - 1] = True
            active = np.flatnonzero(is_active)
            symbols, positions, is_last, ranks = (
                arr.take(active) for arr in (symbols, positions, is_last, ranks)
            )
            stale = np.flatnonzero(is_stale.take(active) & ~is_last)
        token_positions = np.flatnonzero(output_ids >= 0)
        return output_ids[token_positions], np.searchsorted(token_positions, offsets)

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids.astype(np.int64) * self._size + right_ids
        indices = np.searchsorted(self._keys, keys, "right") - 1
        return np.where(self._keys[indices] == keys, self._ranks[indices], UNMERGEABLE)

    def _without_conflicts(
        self, pairs: np.ndarray, word_bounds: np.ndarray
    ) -> np.ndarray:
        """Select pairs that can merge in one round. For overlaps, as in "aaaa", keep alternate pairs from the left."""
        if not self._is_ordered:
            return pairs[arrays.changes(np.searchsorted(word_bounds, pairs, "right"))]
        indices = np.arange(len(pairs))
        run_starts = np.maximum.accumulate(
            np.where(arrays.changes(pairs - indices), indices, 0)
        )
        return pairs[(indices - run_starts) % 2 == 0]


class _WordEncoder:
    """Extracts special tokens from words, pre-tokenizes the remaining text and applies BPE merges."""

    def __init__(self, definition: str, split: str):
        spec = json.loads(definition)
        self._merges = MergeTable(spec["model"])
        self._split = re.compile(split).findall
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, words: list[str]) -> pa.ListArray:
        pre_tokens = []
        word_offsets = [0]
        special_ids_by_index = {}
        for word in words:
            prefix, *rest = self._special.split(word)
            pre_tokens += self._split(prefix)
            for token, suffix in zip(rest[::2], rest[1::2]) if rest else ():
                # Use a single-byte placeholder, which always encodes to exactly one token.
                special_ids_by_index[len(pre_tokens)] = self._special_ids[token]
                pre_tokens += ["?", *self._split(suffix)]
            word_offsets.append(len(pre_tokens))
        ids, offsets = self._merges.apply(
            *arrays.flatten_bytes(pa.array(pre_tokens, pa.string()))
        )
        ids[offsets[list(special_ids_by_index)]] = list(special_ids_by_index.values())
        return arrays.list_column(ids, offsets[word_offsets])


@lru_cache(maxsize=1)
def _get_word_cache(definition: Definition, split: str) -> CachedWordEncoder:
    return CachedWordEncoder(_WordEncoder(definition.text, split), np.int32)


def _encode_batch(
    texts: pa.Array, definition: Definition, split: str
) -> Iterator[pa.ListArray]:
    for chunk in arrays.text_chunk_slices(texts, ENCODING_BYTES):
        yield arrays.list_column(
            *_get_word_cache(definition, split).encode(texts[chunk])
        )


def _decode_batch(lists: pa.ListArray, spellings: pa.Array) -> Iterator[list[str]]:
    unk_id = len(spellings) - 1
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    for chunk in arrays.chunk_slices(lengths + 1, DECODE_BATCH_TOKENS):
        ids = lists[chunk].flatten().fill_null(-1).to_numpy()
        content, offsets = arrays.flatten_bytes(
            spellings.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        texts = arrays.binary_column(
            content, offsets[arrays.lengths_to_offsets(lengths[chunk])]
        )
        yield [text.decode(errors="replace") for text in texts.to_pylist()]


def _build_decode_table(spec: dict) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    char_to_byte = {
        character: byte for byte, character in enumerate(_byte_characters())
    }
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    tokens = (id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 2))
    return pa.array(
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    )


def _byte_characters() -> list[str]:
    """Return each byte's vocabulary character: printable Latin-1 maps to itself, other bytes to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


@cache
def _split() -> str:
    """Build the pre-tokenization regex with its character classes expanded to explicit ranges.

    Regex engines differ in their Unicode version, so the classes are derived from the engine used by
    the `tokenizers` library.
    """
    blocks = [
        range(start, start + 0x800)
        for start in range(0, sys.maxunicode, 0x800)
        if start != 0xD800
    ]
    texts = ["".join(map(chr, block)) for block in blocks]

    def expand_class(pattern: str) -> str:
        matcher = pre_tokenizers.Split(Regex(f"{pattern}+"), "removed", invert=True)
        runs = (run for text in texts for run, _ in matcher.pre_tokenize_str(text))
        return "".join(rf"\U{ord(run[0]):08x}-\U{ord(run[-1]):08x}" for run in runs)

    return SPLIT_PATTERN.format(
        L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
    )


def _validate_tokenizer(definition: str) -> str:
    """Reject tokenizers with features beyond plain byte-level BPE, to avoid producing incorrect ids."""
    spec = json.loads(definition)
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    unsupported_features = [
        spec["normalizer"],
        model.get("type", "BPE") != "BPE",
        splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\s", token["content"]) for token in spec["added_tokens"]),
    ]
    if any(unsupported_features):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, word marks or dropout"
        )
    return definition
