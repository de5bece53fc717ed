"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from quarry.llm import conversations

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest_by_all_paths(turns):
    """Cost, edits and repaired lines of (role, text, fault) turns, from every possible next edit."""
    @lru_cache(None)
    def best(i, last, inserted=0):
        role = {"u": "user:", "a": "assistant:"}[DUE[last]]
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        after = lambda way, cost, edit, *line: found.append((way[0] + cost, edit + way[1], line + way[2])) if way else None
        if inserted < 2:
            after(best(i, DUE[last], inserted + 1), 5, "I", role)
        if i < len(turns):
            old, text, fault = turns[i]
            after(best(i + 1, last), 2, "D")
            if fault in (None, "truncated"):
                cut = 5 if fault else 0
                if old[:1] == DUE[last] or (last == "" and old[:1] == "s"):
                    after(best(i + 1, old[:1]), cut, "K", f"{old}:{text}")
                after(best(i + 1, DUE[last]), cut + 1, "R", role + text)
        return min(found, default=None)
    return best(0, "")


def with_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return tuple(out)


@pytest.fixture(scope="module")
def chats():
    rnd = random.Random(4)
    lengths = [*range(10), *(rnd.randint(1, 9) for _ in range(60)), 15, 16, 17, 33, 150]
    pick = lambda: (rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rnd.choice(["Yes.", "Go on!", "and then", " ", f"No {rnd.random()}.", f"Why {rnd.random()}? "]))
    return [[pick() for _ in range(n)] for n in lengths]


def test_repairs_are_the_cheapest_and_first_in_order(spark, chats):
    rows = [(c, t, *turn) for c, chat in enumerate(chats) for t, turn in enumerate(chat)]
    # Columns named like results must not disturb the operator.
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, edit string").repartition(5)
    found = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    assert set(found) == {c for c, chat in enumerate(chats) if chat}
    for c, chat in enumerate(chats):
        if not chat:
            continue
        judged = with_faults(chat)
        cost, audit, lines = cheapest_by_all_paths(judged)
        r = found[c]
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [[j[2] for j in judged].count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))


def test_edits_hold_the_repaired_conversation(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "assistant", "How?"), (1, 5, "assistant", "So.")],
                                  "conv_id long, turn long, role string, text string")
    rows = conversations.repair(turns).collect()
    assert [(r["edit"], r["fault"], r["role"], r["text"]) for r in rows] == [
        ("K", None, "user", "Hello?"), ("K", None, "assistant", "Hi."), ("D", "duplicate", None, None), ("R", None, "user", "How?"), ("K", None, "assistant", "So.")]
    assert conversations.repair_report(turns).first()["gaps"] == 2


def test_nulls_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(None, None, None, None), (2, None, "assistant", "B."), (2, 3, "user", "A.")], schema)
    found = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    assert (found[None]["blank"], found[None]["audit"], found[None]["gaps"]) == (1, "D", 0)
    assert (found[2]["audit"], found[2]["illegal"], found[2]["gaps"]) == ("RR", 0, 0)
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_a_long_conversation_is_given_out_as_it_is_read():
    read = []
    def turns():
        for i in range(5000):
            read.append(i)
            yield conversations.Turn(i, ("user", "assistant")[i % 2], f"Turn {i}.", None)
    assert next(conversations.repaired(turns()))[0] == "K" and len(read) < 100
