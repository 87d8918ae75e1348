"""Repaired conversations against a search over all edits."""

import hashlib
import random
from functools import lru_cache

import pytest

from podium.llm import turn_repair
from podium.llm.queries import repaired_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """(cost, initials, repaired turns) of (role, text, fault) rows, by trying every edit at every row."""

    @lru_cache(None)
    def best(at, last, inserts):
        options = []
        if at == len(rows) and last in ("", "a"):
            options.append((0, "", ()))

        def add(cost, initial, then, state, turn=()):
            options.append((cost + then[0], initial + then[1], turn + then[2]))

        whom = {"u": "user", "a": "assistant"}[NEXT[last]]
        if inserts:
            add(5, "I", best(at, whom[0], inserts - 1), whom[0], ((whom, ""),))
        if at < len(rows):
            role, text, fault = rows[at]
            add(2, "D", best(at + 1, last, 2), last)
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                add(1 + more, "R", best(at + 1, whom[0], 2), whom[0], ((whom, text),))
                if role[:1] == NEXT[last] or (role[:1] == "s" and last == ""):
                    add(more, "K", best(at + 1, role[:1], 2), role[:1], ((role, text),))
        return min(options, default=(10**6, "", ()))

    return best(0, "", 2)


def expected(turns):
    """The audit of one conversation's (turn, role, text) rows, worked out row by row."""
    rows, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    faults = [f for _, _, f in rows]
    cost, audit, repaired = cheapest(tuple(rows))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost, "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
    }


def made_up_turns():
    """Made-up chat turns with every fault, one row per turn number, and some null numbers."""
    r = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", "so\n", "Well. ", "¿Qué?", "a.b"]
    roles = ["user", "assistant", "system", "tool", "User", "", " "]
    out = {}
    for conv in range(150):
        numbers = sorted(r.sample(range(20), r.randrange(1, 9)))
        out[conv] = [(None if k == 0 and conv % 5 == 0 else n, r.choice(roles[:3] if r.random() < 0.8 else roles), r.choice(texts)) for k, n in enumerate(numbers)]
    out[None] = [(0, "user", "Hi."), (1, "assistant", "Hi."), (2, "user", "Hi.")]
    out[999] = [(k, r.choice(roles[:3]), r.choice(texts) + (f" {r.randrange(40)}." if r.random() < 0.9 else "")) for k in range(300)]
    return out


@pytest.mark.parametrize("first_block", [64, 1])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, first_block):
    """Also with blocks so small that every conversation is cut many times."""
    monkeypatch.setattr(turn_repair, "FIRST_BLOCK", first_block)
    turns = made_up_turns()
    rows = [(c, t, role, text, "clash") for c, own in turns.items() for t, role, text in own]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    found = {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in repaired_conversations(table).collect()}
    assert found == {c: expected(own) for c, own in turns.items()}


def test_nulls_repeated_rows_and_empty_tables(spark):
    kind = "conv_id long, turn int, role string, text string"
    same = [(1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 1, None, "Hello."), (2, None, "user", None)]
    turns, audits = turn_repair.repair(spark.createDataFrame(same, kind))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.cost, r.audit) for r in audits.collect()}
    assert found == {1: (0, 0, 1, 0, 3, "KDR"), 2: (0, 1, 0, 0, 2, "D")}
    assert sorted((r.conv_id, r.role, r.text) for r in turns.collect()) == [(1, "assistant", "Hello."), (1, "user", "Hello.")]
    assert repaired_conversations(spark.createDataFrame([], kind)).count() == 0
