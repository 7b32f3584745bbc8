"""Tests that dictionary encoding of frequent strings is lossless. All strings, even malformed ones, are synthetic."""

from fundloom.operators import coding
from fundloom.operators.coding import Codebook
from tests.support import listed, collect_sorted


def test_dictionary_encoding_round_trips_arbitrary_strings(spark, monkeypatch):
    monkeypatch.setattr(coding, "SAMPLE_ROWS", 300)
    edge_cases_expr = r"array('it\'s', 'a\\b', '\u0024{x}', 'é😀', ' ', '\n', 'A', 'a', '', NULL, string(X'FF'), repeat('x', 99))"
    high_cardinality_exprs = (
        f"string((id + {offset}) % 280) AS `varied.{offset}`" for offset in range(9)
    )
    df = spark.range(600).selectExpr(
        "id", f"{edge_cases_expr}[int(id % 12)] AS odd", *high_cardinality_exprs
    )
    codebook = Codebook.of(df, df.columns[1:])
    assert list(codebook.words) == df.columns[1:]
    assert listed(codebook.encode(df), "count(odd)") == [(150,)]
    decoded_df = codebook.decode(codebook.encode(df).repartition(2))
    assert decoded_df.dtypes == df.dtypes
    assert collect_sorted(decoded_df, "*", "hex(odd)") == collect_sorted(
        df, "*", "hex(odd)"
    )
