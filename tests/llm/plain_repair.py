"""Pure-Python reference implementation of the conversation repair operator, applying one edit at a time."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first fault found in each ``role, text`` turn, or None for a turn without faults."""
    turn_faults, seen = [], set()
    for role, text in turns:
        checks = {
            "blank": not text.strip(WHITESPACE),
            "duplicate": (role, text) in seen,
            "truncated": not text.rstrip(WHITESPACE).endswith((".", "!", "?")),
        }
        turn_faults.append(
            next((fault for fault, present in checks.items() if present), None)
        )
        seen.add((role, text))
    return turn_faults


def find_min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return ``cost, audit, repaired turns`` using uniform-cost search over edits, breaking ties lexicographically."""
    queue = [(0, "", 0, ())]
    visited = set()
    turn_faults = faults(turns)
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not VALID_ROLE_PREFIX.fullmatch(initials)
            or (index, initials[-1:]) in visited
        ):
            continue
        visited.add((index, initials[-1:]))
        if index == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(initials):
            return cost, audit, repaired
        edits = [(2, "I", index, ((role, ""),)) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((3, "D", index + 1, ()))
            if turn_faults[index] in (None, "truncated"):
                penalty = turn_faults[index] == "truncated"
                edits.append((penalty, "K", index + 1, (turns[index],)))
                edits += [
                    (2 + penalty, "R", index + 1, ((role, turns[index][1]),))
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, next_index, added_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    next_index,
                    repaired + added_turns,
                ),
            )


def group_by_conversation(rows) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted lists of ``turn, role, text``."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
        for key, turns in grouped.items()
    }


def build_repair_report(rows, expected_ids=()) -> list[tuple]:
    """Build one repair report row per conversation."""
    report_rows = []
    for conv_id, conv_rows in (
        dict.fromkeys(expected_ids, ()) | group_by_conversation(rows)
    ).items():
        turns, turn_numbers = [turn[1:] for turn in conv_rows], {
            turn[0] for turn in conv_rows
        } - {None}
        n_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            faults(turns).count(fault) for fault in ("blank", "duplicate", "truncated")
        ]
        n_invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report_rows.append(
            (
                conv_id,
                n_missing_turns,
                *fault_counts,
                n_invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
    return report_rows
