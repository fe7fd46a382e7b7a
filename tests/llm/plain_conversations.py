"""Reference implementation that repairs each conversation by exhaustive edit script search."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"


def sort_turns(turns):
    """Sort (turn, role, text) tuples by turn with nulls first, then by role and text."""
    normalized = [(turn, role or "", text or "") for turn, role, text in turns]
    return sorted(
        normalized, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def find_faults(turns):
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in seen}
        checks["truncated"] = last_char not in ".!?"
        faults.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns, faults):
    """Search edit scripts in (cost, audit) order until one produces a valid conversation."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, turn_index, messages = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in messages)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (turn_index, initials[-1:]) in visited
        ):
            continue
        visited.add((turn_index, initials[-1:]))
        if turn_index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, messages
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if turn_index < len(turns):
            _, original_role, text = turns[turn_index]
            edits.append((4, "D", 1, []))
            if faults[turn_index] in (None, "truncated"):
                penalty = 3 * bool(faults[turn_index])
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, consumed, added in edits:
            next_state = (
                cost + edit_cost,
                audit + opcode,
                turn_index + consumed,
                (*messages, *added),
            )
            heapq.heappush(heap, next_state)


def reference_report(turns):
    turns = sort_turns(turns)
    faults = find_faults(turns)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    cost, audit, messages = find_min_cost_repair(turns, faults)
    transcript = "\n".join(f"{role}:{text}" for role, text in messages)
    transitions = [first[1][:1] + second[1][:1] for first, second in pairwise(turns)]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    return {
        "gaps": gaps if gaps < 2**63 else None,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in ("su", "ua", "au") for pair in transitions),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
        "messages": list(messages),
    }
