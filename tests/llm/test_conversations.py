"""Tests for conversation repair against a brute-force reference. All chat turns are synthetic test data."""

import random
import tracemalloc
from itertools import product

import pytest

from fundloom.llm.conversations import SEGMENT_BYTES, TURN_BYTES, repair_conversations
from fundloom.llm.turn_edits import find_min_cost_edits
from tests.llm.chat_repairs import find_min_cost_repair, repair_by_brute_force
from tests.llm.samples import with_clashing_columns
from tests.support import make_df, listed, collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_short_outlines_get_min_cost_edits_with_lexicographic_tie_break():
    for symbols in (
        symbols for length in range(5) for symbols in product("suaoUAx", repeat=length)
    ):
        faults = (
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in symbols
        )
        expected = find_min_cost_repair(
            [(symbol.lower(), "", fault) for symbol, fault in zip(symbols, faults)]
        )
        edits = list(find_min_cost_edits("".join(symbols)))
        assert (
            sum(edit.cost for edit in edits),
            "".join(edit.letter for edit in edits),
        ) == expected[:2]


def test_long_outline_uses_far_less_memory_than_one_cost_vector_per_turn():
    outline = "".join(random.Random(0).choices("uauaUAxso", k=20_000))
    tracemalloc.start()
    try:
        assert sum(edit.letter != "I" for edit in find_min_cost_edits(outline)) == len(
            outline
        )
        assert tracemalloc.get_traced_memory()[1] < 10 * len(outline)
    finally:
        tracemalloc.stop()


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (4, "user", "Well"),
        (5, "user", " "),
    ]
    repairs = repair_conversations(
        make_df(spark, TURNS_SCHEMA, [(7, *turn) for turn in turns])
    )
    assert [row[:-1] for row in listed(repairs.report())] == [
        (7, 2, 1, 1, 1, 3, 9, "KKDRD")
    ]
    assert [row[2:] for row in collect_sorted(repairs.turns())] == [
        *turns[:2],
        (4, "assistant", "Well"),
    ]


@pytest.mark.parametrize("segment_bytes", [SEGMENT_BYTES, 4 * TURN_BYTES])
def test_edge_case_conversations_match_brute_force_regardless_of_segment_size(
    spark, segment_bytes
):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]

    def make_turn(size: int) -> tuple:
        word = f"w{rng.randrange(size)}"
        endings = [".", "!", "? \t\n", "?", "", ".\u00a0", ".\n语", "é"]
        text = rng.choice([word + ending for ending in endings] + ["", " \x0b", None])
        return rng.choice([None, *range(-2, size)]), rng.choice(roles), text

    sizes = [300, *(rng.randint(1, 12) for _ in range(100))]
    conversations = {
        conv_id: [make_turn(size) for _ in range(size)]
        for conv_id, size in enumerate(sizes)
    }
    conversations |= {
        -1: [(3, "user", "Again.")] * 20,
        -2: [(None, None, None)] * 9,
        -3: [(0, "user", "a" * 10**6)],
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ] + [(None, 0, "user", "Whose?")]
    rng.shuffle(rows)
    repairs = repair_conversations(
        with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows)), segment_bytes
    )

    expected = {
        conv_id: repair_by_brute_force(conversations[conv_id])
        for conv_id in sorted(conversations)
    }
    assert collect_sorted(repairs.report()) == [
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    ]
    turns = collect_sorted(repairs.turns(), "conv_id", "position", "role", "text")
    assert len({turn[:2] for turn in turns}) == len(turns)
    assert [(conv_id, *message) for conv_id, _, *message in turns] == [
        (conv_id, *message) for conv_id in expected for message in expected[conv_id][1]
    ]
    if segment_bytes < SEGMENT_BYTES:
        assert listed(repairs.cut, "max(length(replace(audit, 'I')))")[0][0] <= 4


def test_gap_count_is_null_on_64_bit_overflow(spark):
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")],
    )
    assert listed(repair_conversations(turns).report(), "gaps", "audit") == [
        (None, "KK")
    ]


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(make_df(spark, TURNS_SCHEMA, []))
    assert repairs.report().collect() == repairs.turns().collect() == []
