"""Reference implementation of conversation repair, using uniform-cost search over audit strings (edit scripts)."""

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from factorloom.llm.repair_automaton import DEFAULT_COSTS, EditCosts

WHITESPACE = " \t\n\v\f\r"


def min_cost_repair(
    turns: list[tuple], costs: EditCosts = DEFAULT_COSTS
) -> tuple[int, str, tuple]:
    """Return the minimum cost, audit string and repaired (role, text) pairs for (role, text, fault) turns.

    Ties are broken by the lexicographically smallest audit string.
    """
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, role_initials, repaired_turns = heapq.heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials) in visited
        ):
            continue
        visited.add((position, role_initials))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired_turns
        edits = [("I", costs.insert, 0, (role, "")) for role in ("user", "assistant")]
        if position < len(turns):
            role, text, fault = turns[position]
            heapq.heappush(
                heap,
                (
                    cost + costs.delete,
                    audit + "D",
                    position + 1,
                    role_initials,
                    repaired_turns,
                ),
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits += [
                    ("R", penalty + costs.rerole, 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
                edits.append(("K", penalty, 1, (role, text)))
        for op_code, edit_cost, step, turn in edits:
            next_initials = role_initials + (turn[0][:1] or "?")
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op_code,
                    position + step,
                    next_initials,
                    (*repaired_turns, turn),
                ),
            )


def reference_summary(
    rows: Iterable[tuple], conv_ids: Iterable = ()
) -> tuple[list[tuple], list[tuple]]:
    """Return one summary per conversation (fault counts, cost, audit string and digest) and all repaired turns."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    summaries = []
    repaired_rows = []
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    for conv_id, conv_rows in sorted(conversations.items()):
        turns, seen = [], set()
        for *_, role, text in sorted(conv_rows):
            last_char = text.rstrip(WHITESPACE)[-1:]
            duplicate_fault = "duplicate" if (role, text) in seen else None
            turns.append(
                (
                    role,
                    text,
                    (
                        "blank"
                        if not last_char
                        else duplicate_fault
                        or (None if last_char in ".!?" else "truncated")
                    ),
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for has_number, turn, *_ in conv_rows if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(turn[2] == fault for turn in turns)
            for fault in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            first[0][:1] + second[0][:1] not in ("su", "ua", "au")
            for first, second in pairwise(turns)
        )
        cost, audit, repaired_turns = min_cost_repair(turns)
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        summaries.append(
            (conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, digest)
        )
        repaired_rows += [
            (conv_id, turn_number, *turn)
            for turn_number, turn in enumerate(repaired_turns)
        ]
    return summaries, repaired_rows
