"""Dictionary encoding that reduces shuffle size by replacing frequent strings with one-byte codes."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundloom.functions.expressions import identifier, literal
from fundloom.operators.frames import with_columns

# Number of leading rows sampled to find frequent strings. Smaller tables are not worth encoding.
SAMPLE_ROWS = 20_000
LONGEST_WORD = 64
CODE_BITS = 8
MOST_WORDS = (1 << CODE_BITS) - 1


@dataclass(frozen=True)
class Codebook:
    """Per-column dictionaries of frequent strings (`words`). Other values pass through, so encoding is lossless."""

    words: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Build a dictionary for each given string column whose frequent values cover most of the sample."""
        quoted_cols = map(identifier, columns)
        sample_exprs = [
            f"if(octet_length({col}) <= {LONGEST_WORD}, try_validate_utf8({col}), NULL)"
            for col in quoted_cols
        ]
        sample = (
            rows.selectExpr(*sample_exprs).take(SAMPLE_ROWS) if sample_exprs else []
        )
        dictionaries = {}
        for name, values in zip(columns, zip(*sample)):
            top_counts = dict(Counter(filter(None, values)).most_common(MOST_WORDS))
            if 2 * sum(top_counts.values()) > SAMPLE_ROWS:
                dictionaries[name] = list(top_counts)
        return cls(dictionaries if len(sample) == SAMPLE_ROWS else {})

    def encode(self, rows: DataFrame) -> DataFrame:
        """Bit-pack dictionary codes into long columns and null out the encoded strings.

        Encoded rows are equal if and only if the original rows were equal.
        """
        fallback_exprs, packed_codes = {}, {}
        for name, dictionary, packed_col, shift in self._places():
            code = f"coalesce(array_position({dictionary}, {identifier(name)}), 0L)"
            fallback_exprs[name] = f"if({code} = 0, {identifier(name)}, NULL)"
            packed_codes.setdefault(packed_col, []).append(
                f"shiftleft({code}, {shift})"
            )
        return with_columns(
            rows,
            **fallback_exprs,
            **{
                packed_col: " | ".join(codes)
                for packed_col, codes in packed_codes.items()
            },
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Restore the strings replaced by `encode` and drop the packed code columns."""
        decode_exprs = {
            name: f"coalesce({identifier(name)}, get({dictionary}, int(shiftright({packed_col}, {shift}) & {MOST_WORDS}) - 1))"
            for name, dictionary, packed_col, shift in self._places()
        }
        return with_columns(rows, **decode_exprs).drop(
            *(packed_col for _, _, packed_col, _ in self._places())
        )

    def _places(self) -> Iterator[tuple[str, str, str, int]]:
        """Yield each column's name, dictionary as a SQL array, packed column name, and bit offset."""
        for position, (name, values) in enumerate(self.words.items()):
            packed_index, shift = divmod(position * CODE_BITS, 64)
            yield name, f"array({', '.join(map(literal, values))})", f"_word_codes_{packed_index}", shift
