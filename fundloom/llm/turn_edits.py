"""Find the minimum-cost edits that make a conversation's roles alternate, using checkpointed dynamic programming.

A valid conversation is either empty or has an optional system turn followed by user/assistant pairs.
The input has one symbol per turn: `s` (system), `u` (user), `a` (assistant) or `o` (any other role),
in uppercase if the text is truncated, or `x` for a turn that must be deleted.

The backward pass computes the minimum suffix cost for each position and state. For n turns, it checkpoints
that cost vector every sqrt(n) turns. The forward pass recomputes each block's vectors from its checkpoint
and, at each position, picks the alphabetically first edit that stays on an optimal path.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from math import isqrt
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the next expected role, and the state after a turn with that role.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1
# Indexed by state: the cost of inserting the missing turns if the conversation ends in that state.
TERMINAL_COSTS = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

Costs = Sequence[int]


class Edit(NamedTuple):
    """An edit operation, with the `role` it assigns (if any) and the resulting `state`."""

    letter: str
    cost: int
    role: str | None
    state: int


def find_min_cost_edits(
    symbols: str, state: int = START, suffix_costs: Costs | None = None
) -> Iterator[Edit]:
    """Yield the minimum-cost edit sequence, breaking ties lexicographically by edit letter.

    To process a segment of a conversation, pass its initial `state` and the `suffix_costs` at its end.
    """
    block_size = max(1, isqrt(len(symbols)))
    block_starts = range(0, len(symbols), block_size)
    checkpoints = [suffix_costs or TERMINAL_COSTS]
    for start in reversed(block_starts[1:]):
        checkpoints.append(
            compute_suffix_costs(symbols[start : start + block_size], checkpoints[-1])
        )
    for start in block_starts:
        block = symbols[start : start + block_size]
        cost_stack = list(
            accumulate(
                reversed(block), _compute_previous_costs, initial=checkpoints.pop()
            )
        )
        for symbol in block:
            costs, edit = cost_stack.pop(), None
            while edit is None or edit.letter == INSERT:
                edit = next(
                    edit
                    for edit in _CANDIDATE_EDITS[symbol][state]
                    if _compute_total_cost(edit, costs, cost_stack[-1]) == costs[state]
                )
                state = edit.state
                yield edit
    while suffix_costs is None and TERMINAL_COSTS[state]:
        yield _make_insert_edit(state)
        state = STATE_AFTER_EXPECTED_ROLE[state]


def compute_suffix_costs(symbols: str, suffix_costs: Costs) -> Costs:
    """Return the minimum suffix cost per state at the start of a segment, given the `suffix_costs` at its end."""
    return reduce(_compute_previous_costs, reversed(symbols), suffix_costs)


def _compute_previous_costs(after: Costs, symbol: str) -> Costs:
    costs = [
        min(edit.cost + after[edit.state] for edit in edits if edit.letter != INSERT)
        for edits in _CANDIDATE_EDITS[symbol]
    ]
    # Insertions change state without consuming a turn. Relaxing the states in this order needs only one pass.
    for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
        costs[state] = min(
            costs[state], COSTS[INSERT] + costs[STATE_AFTER_EXPECTED_ROLE[state]]
        )
    return costs


def _compute_total_cost(edit: Edit, costs: Costs, after: Costs) -> int:
    return edit.cost + (costs if edit.letter == INSERT else after)[edit.state]


def _make_insert_edit(state: int) -> Edit:
    return Edit(
        INSERT, COSTS[INSERT], EXPECTED_ROLE[state], STATE_AFTER_EXPECTED_ROLE[state]
    )


def _get_candidate_edits(symbol: str, state: int) -> list[Edit]:
    edits = [Edit(DELETE, COSTS[DELETE], None, state), _make_insert_edit(state)]
    if symbol != "x":
        penalty = TRUNCATION_COST * symbol.isupper()
        if symbol.lower() == EXPECTED_ROLE[state][0]:
            edits.append(
                Edit(
                    KEEP, COSTS[KEEP] + penalty, None, STATE_AFTER_EXPECTED_ROLE[state]
                )
            )
        elif symbol.lower() == "s" and state == START:
            edits.append(Edit(KEEP, COSTS[KEEP] + penalty, None, AFTER_SYSTEM))
        edits.append(
            Edit(
                REROLE,
                COSTS[REROLE] + penalty,
                EXPECTED_ROLE[state],
                STATE_AFTER_EXPECTED_ROLE[state],
            )
        )
    return edits


# Candidate edits for each symbol and state, sorted by edit letter.
_CANDIDATE_EDITS = {
    symbol: [_get_candidate_edits(symbol, state) for state in STATES]
    for symbol in "suaoSUAOx"
}
