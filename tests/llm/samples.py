"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fundloom.llm import linear
from fundloom.llm.tokenizing import get_tokenizer_path
from tests.support import make_df

SYLLABLES = {
    "en": "th he in er an re on at ing ble sh wh".split(),
    "de": "sch ein ung ch ge ver keit ä ü ß pf tz".split(),
    "fr": "eau que ment é è ou ai oi eux ç aux ier".split(),
}
STOP_WORDS = {
    "en": "the of and to in is".split(),
    "de": "der die und mit ist".split(),
    "fr": "le la et les un".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "It's  OK\n\n they'll   go , 'd\u00a0no\u2003break\u0085 end \n",
    "Ünï ΑΣ İ e\u0301 \u0301a 語文 😀😀 \U00011de0a \u058b1 \x00\x1c z",
    "a <|endoftext|>  <|endoftext|>b<|startoftext|> <|endoftext",
    "a" * 3001,
    "ab " * 500,
]
CLASHING_COLUMNS = "kept score spans ids start count component_id signals row n_words digest rank place a.b".split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 3)))
        word = (
            rng.choice(STOP_WORDS[language]) if rng.random() < 0.3 else synthetic_word
        )
        return word + (".\n" if index % 36 == 35 else ". " if index % 12 == 11 else " ")

    return "".join(map(generate_word, range(num_words))).rstrip(". \n") + "."


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a DataFrame with `doc_id` and `text` columns."""
    return make_df(spark, "doc_id long, text string", list(texts.items()))


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build shuffled documents with duplicate rows, a duplicate id, a null id and clashing column names."""
    rows = list(texts.items())
    rows += [*rows[::4], (rows[-1][0], None), (None, rows[-1][1])]
    random.Random(0).shuffle(rows)
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use internally."""
    return df.withColumns({name: lit("other") for name in CLASHING_COLUMNS})


def capture_training_texts(monkeypatch) -> list[str]:
    """Spy on `linear.fit_softmax` and return a list that collects the training texts of subsequent calls."""
    texts, original_fit = [], linear.fit_softmax

    def fit_spy(examples: DataFrame, *args):
        texts.extend(row.text for row in examples.collect())
        return original_fit(examples, *args)

    monkeypatch.setattr(linear, "fit_softmax", fit_spy)
    return texts


def reference_token_ids(
    tokenizer_name: str, texts: dict[int, str | None], end_id: int | None = None
) -> dict[int, list[int]]:
    """Encode each full text with the tokenizers library and return its token ids, ordered by document id."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    suffix = [] if end_id is None else [end_id]
    return {
        doc_id: tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        + suffix
        for doc_id in sorted(texts)
    }
