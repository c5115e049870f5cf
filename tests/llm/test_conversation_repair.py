"""Conversation repair against trying all edits; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from riskloom.llm import conversation_repair as repair

WHITE = " \t\n\x0b\f\r"


def expected(rows):
    """Plain dynamic programming over whole strings of edits."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        visible = text.rstrip(WHITE)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)

    @cache
    def best(i, roles, inserts):
        """Cheapest (cost, edits, repaired) from row i on; ``roles`` are the last two initials so far, or all if fewer."""
        options = []
        if i == len(rows) and re.fullmatch("|s|.*a", roles) and roles != "s":
            options.append((0, "", ()))
        due = "assistant" if roles[-1:] == "u" else "user"
        if inserts < 2:
            cost, edits, out = best(i, (roles + due[0])[-1:], inserts + 1)
            options.append((cost + 3, "I" + edits, (f"{due}:", *out)))
        if i < len(rows):
            cost, edits, out = best(i + 1, roles, 0)
            options.append((cost + 4, "D" + edits, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                cost, edits, out = best(i + 1, due[0], 0)
                options.append((cost + 3 + extra, "R" + edits, (f"{due}:{rows[i][2]}", *out)))
                role = rows[i][1]
                if role[:1] == due[0] or (role[:1] == "s" and not roles):
                    cost, edits, out = best(i + 1, role[:1], 0)
                    options.append((cost + extra, "K" + edits, (f"{role}:{rows[i][2]}", *out)))
        return min(options, default=(10**9, "", ()))

    cost, audit, out = best(0, "", 0)
    turns = {t for t, *_ in rows if t is not None}
    initials = [r[:1] or " " for _, r, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


@pytest.mark.parametrize("stretch", [1024, 3])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "And then", "Why?", "", " \n", None, "Done. ", "日本.", "So\x0b"]
    conversations = {
        i: [(rng.choice([None, *range(-4, 14)]), rng.choice(roles[: rng.choice([2, 5, 8])]), f"{rng.choice(texts) or ''}" if rng.random() < 0.9 else None) for _ in range(rng.randrange(1, 16))]
        for i in range(300)
    }
    conversations |= {400 + n: [(t, "user", f"{t}.") for t in range(n)] for n in range(1, 14)}
    rows = [(i, *turn, "x", 1) for i, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rows string, stretch int")
    found = {r.conv_id: tuple(r)[1:] for r in repair.summarise_repairs(table).collect()}
    assert found == {i: expected(tuple(turns)) for i, turns in conversations.items()}


def test_strings_compare_whatever_their_hashes(monkeypatch):
    for prime in (repair.PRIME, 5):  # a small modulus makes hashes collide
        monkeypatch.setattr(repair, "PRIME", prime)
        rng = random.Random(3)
        trails = repair.Trails()
        nodes, known = [0], {}
        for _ in range(600):
            node, letter = rng.choice(nodes[-40:]), rng.choice("DIKR")
            if (node, letter) not in known:
                known[node, letter] = trails.add(node, letter)
                nodes.append(known[node, letter])
        for _ in range(3000):
            a, b = rng.sample(nodes, 2)
            assert trails.precedes(a, b) == (trails.spell(a) < trails.spell(b))


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair.summarise_repairs(none).count() == 0
