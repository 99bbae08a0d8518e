"""Pure Python reference implementation of conversation repair, using dynamic programming over valid role sequences."""

import hashlib
import re
from itertools import pairwise

ROLE_NAMES = {"u": "user", "a": "assistant"}


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        content = text.rstrip(" \t\n\x0b\x0c\r")
        if not content:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if content[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_best_repair(rows, faults):
    """Return the minimum-cost repair as (cost, audit, lines).

    Candidates that end in the same role allow the same continuations, so only the best one is kept.
    """

    def prune(repairs):
        valid_repairs = sorted(
            repair for repair in repairs if re.fullmatch("s?(ua)*u?", repair[2])
        )
        return list(
            {repair[2][-1:]: repair for repair in reversed(valid_repairs)}.values()
        )

    def with_insertions(repairs):
        for inserted_roles in ("", "u", "a", "ua", "au"):
            for cost, audit, roles, lines in repairs:
                empty_turns = [
                    f"{ROLE_NAMES[role_code]}:" for role_code in inserted_roles
                ]
                yield cost + 3 * len(inserted_roles), audit + "I" * len(
                    inserted_roles
                ), roles + inserted_roles, lines + empty_turns

    repairs = [(0, "", "", [])]
    for (_, role, text), fault in zip(rows, faults, strict=True):
        truncation_cost = 3 * (fault == "truncated")
        edits = [(4, "D", "", [])]
        if fault in (None, "truncated"):
            edits.append((truncation_cost, "K", role[:1] or "?", [f"{role}:{text}"]))
            edits += [
                (3 + truncation_cost, "R", role_code, [f"{name}:{text}"])
                for role_code, name in ROLE_NAMES.items()
            ]
        candidates = list(with_insertions(repairs))
        repairs = prune(
            tuple(a + b for a, b in zip(repair, edit, strict=True))
            for repair in candidates
            for edit in edits
        )
    cost, audit, _, lines = min(
        repair
        for repair in with_insertions(repairs)
        if re.fullmatch("(s?(ua)+)?", repair[2])
    )
    return cost, audit, lines


def reference_report(rows):
    """Compute the expected repair metrics for one conversation from its (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {row[0] for row in rows} - {None}
    faults = list(detect_faults(rows))
    n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    cost, audit, lines = find_best_repair(rows, faults)
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        min(n_missing_turns, 2**63 - 1),
        *fault_counts,
        n_invalid_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
