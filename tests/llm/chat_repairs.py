"""Brute-force reference implementations of conversation repair, used as test oracles."""

import hashlib
import re
from functools import cache
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX_PATTERN = re.compile("s?(ua)*u?")
WHITE_SPACE = " \t\n\v\f\r"


def find_min_cost_repair(
    turns: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Try every edit of `(role, text, fault)` turns; return the minimum cost, audit and repaired `(role, text)`."""

    @cache
    def search(index: int, role_prefix: str, insertions: int) -> tuple:
        if not VALID_ROLE_PREFIX_PATTERN.fullmatch(role_prefix):
            return (float("inf"), "", ())
        edits = [
            ("I", 2, ((role, ""),)) for role in ("user", "assistant") if insertions < 3
        ]
        if index < len(turns):
            role, text, fault = turns[index]
            edits.append(("D", 3, ()))
            if fault in (None, "truncated"):
                edits.append(("K", bool(fault), ((role, text),)))
                edits += [
                    ("R", 2 + bool(fault), ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
        candidates = [
            (
                (
                    0
                    if index == len(turns) and VALID_ROLE_PATTERN.fullmatch(role_prefix)
                    else float("inf")
                ),
                "",
                (),
            )
        ]
        for opcode, cost, emitted in edits:
            next_prefix = (
                role_prefix + "".join(role[:1] or "?" for role, _ in emitted)
            ).replace("uaua", "ua")
            rest = (
                search(index, next_prefix, insertions + 1)
                if opcode == "I"
                else search(index + 1, next_prefix, 0)
            )
            candidates.append((cost + rest[0], opcode + rest[1], emitted + rest[2]))
        return min(candidates)

    # Warm the cache from the last turn backwards to limit recursion depth.
    for index in reversed(range(len(turns))):
        search(index, "", 0), search(index, "s", 0)
    return search(0, "", 0)


def repair_by_brute_force(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Return the report (without the id) and the repaired turns for one conversation of `(turn, role, text)` rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    messages, turns = [row[2:] for row in rows], []
    for index, (role, text) in enumerate(messages):
        stripped = text.strip(WHITE_SPACE)
        faults = {
            "blank": not stripped,
            "duplicate": (role, text) in messages[:index],
            "truncated": stripped[-1:] not in ".!?",
        }
        turns.append((role, text, next(filter(faults.get, faults), None)))
    turn_numbers = {turn for has_turn, turn, *_ in rows if has_turn}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = (
        sum(turn[2] == fault for turn in turns)
        for fault in ("blank", "duplicate", "truncated")
    )
    illegal_transitions = sum(
        prev[:1] + curr[:1] not in ("su", "ua", "au")
        for (prev, _), (curr, _) in pairwise(messages)
    )
    cost, audit, repaired = find_min_cost_repair(turns)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (gaps, *fault_counts, illegal_transitions, cost, audit, digest), repaired
