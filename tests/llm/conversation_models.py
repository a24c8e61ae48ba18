"""Plain versions of the conversation operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
from functools import cache

SPACES = "\t\n\x0b\x0c\r "


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, found by listing every beginning of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in below if m)]
        children = [n for n in below if len(n) == len(node) + 1]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(childless), saved, sha(ends)))
    return rows


def repair(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Report and mended lines of one conversation, given as ordered (turn, role, text)."""
    faults, seen = [], set()
    for _, role, text in rows:
        solid = text.rstrip(SPACES)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        faults.append(fault)
        seen.add((role, text))

    def after(state: str, initial: str) -> str | None:
        """The state is the initial of the last turn, empty at the start."""
        return initial if state + initial in ("s", "u", "su", "ua", "au") else None

    @cache
    def best(at: int, state: str, inserts: int = 0) -> tuple:
        options = [(0, "", ())] if at == len(rows) and state in ("", "a") else []

        def add(cost, letter, line, rest):
            options.append((cost + rest[0], letter + rest[1], ((line,) if line else ()) + rest[2]))

        for role in ("user", "assistant"):
            if after(state, role[0]) and inserts < 3:
                add(5, "I", f"{role}:", best(at, role[0], inserts + 1))
        if at < len(rows):
            _, role, text = rows[at]
            add(2, "D", None, best(at + 1, state))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 if faults[at] == "truncated" else 0
                if after(state, role[:1] or "-"):
                    add(extra, "K", f"{role}:{text}", best(at + 1, role[0]))
                for new in ("user", "assistant"):
                    if after(state, new[0]):
                        add(1 + extra, "R", f"{new}:{text}", best(at + 1, new[0]))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, "")
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha("\n".join(lines)))
