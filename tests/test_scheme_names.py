"""Tests for the set similarity search, checked against brute force, and the scheme name matching that uses it."""

import random

from fundloom.operators.frames import with_columns
from fundloom.operators.nearest_sets import find_nearest_sets, set_key
from fundloom.quality.scheme_names import match_scheme_names
from tests.support import make_df, collect_sorted

NAMES_SCHEMA = "amfi_code long, scheme_name string"


def test_nearest_sets_match_brute_force_when_frequent_elements_are_split(spark):
    rng = random.Random(0)

    def make_random_set(universe_size: int) -> list[int]:
        return list(
            {
                0,
                *(
                    int(universe_size * rng.random() ** 2)
                    for _ in range(rng.randrange(14))
                ),
            }
        )

    corpus = dict(enumerate([[], None, *(make_random_set(60) for _ in range(150))]))
    query_sets = dict(
        enumerate(
            [
                [],
                None,
                *(make_random_set(90) for _ in range(250)),
                *(corpus[key][1:] for key in range(2, 60)),
            ]
        )
    )
    expected = []
    for key, query in query_sets.items():
        scores = [
            (-len({*query} & {*candidate}) / len({*query, *candidate}), id)
            for id, candidate in corpus.items()
            if query and candidate
        ]
        if scores and -min(scores)[0] >= 0.3:
            expected.append((key, min(scores)[1], -min(scores)[0]))
    queries = make_df(spark, "key long, elements array<long>", query_sets.items())
    queries = with_columns(queries, reached="double(NULL)", set_key=set_key("elements"))
    result = find_nearest_sets(
        queries,
        make_df(spark, "id long, elements array<long>", corpus.items()),
        0.3,
        slice_holders=7,
    )
    assert (
        collect_sorted(queries.join(result, "set_key"), "key", "id", "similarity")
        == expected
    )
    assert (
        0.3 in (similarity for *_, similarity in expected)
        and len(expected) < len(query_sets) - 10
    )


def test_name_matching_breaks_ties_by_existing_code_then_lowest_code(spark):
    funds = make_df(
        spark,
        NAMES_SCHEMA,
        [(1, "Oak Fund"), (2, "fund (OAK)"), (3, "Ölbaum 50"), (4, None), (5, "--")],
    )
    vendor_rows = [
        (2, "Oak Fund"),
        (2, "Oak Fund"),
        (3, "Oak Fund"),
        (2, "Oak"),
        (None, "ölbaum"),
        (5, "--"),
        (1, "Elm"),
    ]
    result = match_scheme_names(
        funds, {"vendor": make_df(spark, NAMES_SCHEMA, [*vendor_rows, (4, None)])}
    )
    assert collect_sorted(result.drop("dataset")) == [
        (None, "ölbaum", 3, 7 / 10, "proposed"),
        (1, "Elm", None, None, "unmatched"),
        (2, "Oak", 2, 4 / 9, "confirmed"),
        (2, "Oak Fund", 2, 1, "confirmed"),
        (3, "Oak Fund", 1, 1, "proposed"),
        (5, "--", None, None, "unmatched"),
    ]
