"""Brute-force reference implementation of conversation repair."""

import re
from functools import cache
from hashlib import sha256
from itertools import pairwise

from itemlake.llm.turn_lattice import EditCosts


def brute_force_report(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return the repair report for (turn, role, text) rows by trying every edit at every position."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    violations = [_find_violation(row, rows[:i]) for i, row in enumerate(rows)]

    @cache
    def find_best_repair(index: int, role_prefix: str, n_inserted: int) -> tuple:
        role_prefix = re.sub("^s?uau", "u", role_prefix)
        if not re.fullmatch("s?(ua?)?", role_prefix):
            return float("inf"), "", ()
        is_done = index == len(rows) and re.fullmatch("(s?(ua)+)?", role_prefix)
        steps = [
            (costs.insert, "I", role, "", index)
            for role in ("user", "assistant")
            if n_inserted < 3
        ]
        if index < len(rows):
            _, role, text = rows[index]
            steps.append((costs.delete, "D", None, None, index + 1))
            if violations[index] in (None, "truncated"):
                penalty = costs.truncated * bool(violations[index])
                steps += [
                    (penalty + costs.rerole, "R", new_role, text, index + 1)
                    for new_role in ("user", "assistant")
                ]
                steps += [(penalty, "K", role, text, index + 1)] if role else []
        candidates = [(0 if is_done else float("inf"), "", ())]
        for cost, edit, role, text, next_index in steps:
            suffix = find_best_repair(
                next_index,
                role_prefix + (role or "")[:1],
                (n_inserted + 1) * (edit == "I"),
            )
            candidates.append(
                (
                    cost + suffix[0],
                    edit + suffix[1],
                    (*([f"{role}:{text}"] if role else []), *suffix[2]),
                )
            )
        return min(candidates)

    cost, audit, lines = find_best_repair(0, "", 0)
    turns = {turn for turn, _, _ in rows if turn is not None}
    role_initials = [(role or " ")[0] for _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            first + second not in ("su", "ua", "au")
            for first, second in pairwise(role_initials)
        ),
        *(cost, audit, sha256("\n".join(lines).encode()).hexdigest()),
    )


def _find_violation(row: tuple, previous_rows: list[tuple]) -> str | None:
    non_whitespace = re.findall(r"[^\x20\x09-\x0D]", row[2] or "")
    if not non_whitespace:
        return "blank"
    if any(previous[1:] == row[1:] for previous in previous_rows):
        return "duplicate"
    return None if non_whitespace[-1] in ".!?" else "truncated"
