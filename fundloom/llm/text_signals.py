"""Text quality signals that distinguish prose from noise, and the labelling functions built on them."""

import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fundloom.llm.corpus import sanitize_text
from fundloom.llm.label_model import LabellingFunction
from fundloom.llm.runtime import map_column

# The most common function words (stop words) in English, French, German and Spanish.
FUNCTION_WORDS = b"""
    the of and to a in is that it was for with as on be by this have
    le la les de des du et un une que est dans pour sur par pas
    der die das und den von zu mit ist nicht ein eine auf sich
    el los las y en del se por con una su al es
""".split()

_LINE_ENDS = tuple(mark.encode() for mark in ".!?\"'”’»。！？")
_BYTE_CLASSES = np.array(
    [
        [byte in members for byte in range(256)]
        for members in (
            string.whitespace.encode() + bytes(range(0x80, 0xC0)),
            b"#*$%&|<>",
            string.punctuation.encode(),
            string.ascii_uppercase.encode(),
            string.digits.encode(),
        )
    ],
    np.int64,
)
_NON_ASCII_AS_LETTER = bytes(range(128)) + b"a" * 128


class Signals(NamedTuple):
    """Document-level counts. Words are split on ASCII whitespace, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_marks: int
    n_capitals: int
    n_digits: int
    n_lines: int
    n_ended_lines: int
    n_plain_words: int
    n_function_words: int
    n_distinct_words: int
    n_top_word: int


def measure(text: bytes) -> Signals:
    """Compute the quality signals for a single UTF-8 text."""
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_ignored_bytes, n_symbols, n_punctuation, n_uppercase, n_digits = (
        _BYTE_CLASSES @ histogram
    ).tolist()
    return Signals(
        n_words=len(words),
        word_chars=len(text) - n_ignored_bytes,
        n_symbols=n_symbols,
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_trigrams(words),
        n_marks=n_punctuation,
        n_capitals=n_uppercase,
        n_digits=n_digits,
        n_lines=len(lines),
        n_ended_lines=sum(line.rstrip().endswith(_LINE_ENDS) for line in lines),
        n_plain_words=sum(
            map(bytes.isalpha, text.translate(_NON_ASCII_AS_LETTER).split())
        ),
        n_function_words=sum(word_counts.get(word, 0) for word in FUNCTION_WORDS),
        n_distinct_words=len(word_counts),
        n_top_word=max(word_counts.values(), default=0),
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, (1, 1, 1))))


def compute_signals(docs: DataFrame) -> Column:
    """Return a struct column with the `Signals` for each row's `text`. All counts are 0 for null text."""
    return_type = f"struct<{', '.join(f'{name}: long' for name in Signals._fields)}>"
    return map_column(
        docs.sparkSession,
        sanitize_text().cast("binary"),
        _compute_batch_signals,
        return_type,
    )


def _compute_batch_signals(texts: pa.Array) -> Iterator[list[Signals]]:
    yield [measure(text.as_py()) for text in texts]


def _make_ratio_labeller(
    name: str, numerator: str, denominator: str, good: str, bad: str
) -> LabellingFunction:
    """Build a labelling function for a ratio, which replaces `{0}` in the `good` and `bad` conditions.

    The function abstains on texts that are too short for the ratio to be meaningful.
    """
    ratio = f"try_divide({numerator}, {denominator})"
    return LabellingFunction(
        name,
        f"n_words >= 20 AND ({good.format(ratio)})",
        f"n_words >= 20 AND ({bad.format(ratio)})",
    )


HEURISTICS = (
    LabellingFunction("length", good="n_words >= 50", bad="n_words < 20"),
    _make_ratio_labeller(
        "word_length",
        "word_chars",
        "n_words",
        good="{0} BETWEEN 3 AND 7",
        bad="{0} NOT BETWEEN 2.5 AND 10",
    ),
    _make_ratio_labeller(
        "symbols", "n_symbols", "n_words", good="{0} <= 0.02", bad="{0} > 0.1"
    ),
    _make_ratio_labeller(
        "punctuation", "n_marks", "word_chars", good="{0} <= 0.08", bad="{0} > 0.2"
    ),
    _make_ratio_labeller(
        "capitals", "n_capitals", "word_chars", good="{0} <= 0.1", bad="{0} > 0.4"
    ),
    _make_ratio_labeller(
        "digits", "n_digits", "word_chars", good="{0} <= 0.05", bad="{0} > 0.3"
    ),
    _make_ratio_labeller(
        "plain_words", "n_plain_words", "n_words", good="{0} >= 0.7", bad="{0} < 0.5"
    ),
    _make_ratio_labeller(
        "function_words",
        "n_function_words",
        "n_words",
        good="{0} >= 0.12",
        bad="{0} < 0.04",
    ),
    _make_ratio_labeller(
        "top_word", "n_top_word", "n_words", good="{0} <= 0.12", bad="{0} > 0.25"
    ),
    _make_ratio_labeller(
        "vocabulary",
        "ln(n_distinct_words)",
        "ln(n_words)",
        good="{0} >= 0.8",
        bad="{0} < 0.7",
    ),
    _make_ratio_labeller(
        "repeated_lines", "n_dup_lines", "n_lines", good="{0} <= 0.1", bad="{0} > 0.4"
    ),
    _make_ratio_labeller(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good="{0} <= 0.2",
        bad="{0} > 0.5",
    ),
    _make_ratio_labeller(
        "ended_lines", "n_ended_lines", "n_lines", good="{0} >= 0.7", bad="{0} < 0.2"
    ),
)
