"""Whitespace trimming, case normalisation and missing-value handling."""

from collections.abc import Iterable, Mapping

from fundloom.functions.expressions import literal, is_in

# The code points with the Unicode White_Space property.
_WHITE_SPACE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_POINTS))

# Strings that represent a missing value in a CSV field.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. The built-in `trim` only strips ASCII spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def to_upper_case(text: str) -> str:
    """Trim and convert to upper case."""
    return f"upper({trim_whitespace(text)})"


def to_title_case(text: str) -> str:
    """Trim and capitalise every run of letters: `net-banking` becomes `Net-Banking`.

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted before each run.
    """
    padded = rf"regexp_replace({trim_whitespace(text)}, r'\pL+', ' $0')"
    return rf"regexp_replace(initcap({padded}), r' (?=\pL)', '')"


def map_values(text: str, spellings: Mapping[str, str], default_expr: str) -> str:
    """Look up a string in `spellings`, falling back to `default_expr` if there is no match."""
    entries = ", ".join(
        f"{literal(old)}, {literal(new)}" for old, new in spellings.items()
    )
    return (
        f"coalesce(map({entries})[{text}], {default_expr})"
        if spellings
        else default_expr
    )


def canonical(text: str, known_values: Iterable[str]) -> str:
    """Normalise a string to its form in `known_values`, ignoring case and padding. Unknown values are upper-cased."""
    upper_text = to_upper_case(text)
    return map_values(
        upper_text,
        {word.upper(): word for word in known_values if word != word.upper()},
        upper_text,
    )


def trigrams(text: str) -> str:
    """Return the distinct character trigrams of a string's words (lower-cased runs of letters and digits).

    Each word is padded with two leading spaces and one trailing space to give its prefix the most weight.
    """
    words = rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{Nd}}]+', 0)"
    word_trigrams = "transform(sequence(1, length(word) + 1), start -> substr(concat('  ', word, ' '), start, 3))"
    return f"array_distinct(flatten(transform({words}, word -> {word_trigrams})))"


def null_if_missing(text: str, markers: Iterable[str] = MISSING_MARKERS) -> str:
    """Replace missing-value markers with null. Markers with surrounding whitespace are left unchanged."""
    return f"CASE WHEN NOT {is_in(text, markers)} THEN {text} END"
