"""Conversation repair against trying every sequence of edits, and on odd tables."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from telcolake.llm.conversations import EditSearch, edited, faults, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}


def tried(turns, edits):
    """Cost of ``edits`` if they repair ``turns``, else None: written from the rules alone."""
    out, cost, left = "", 0, list(turns)
    for e in edits:
        cost += COSTS[e]
        wanted = "a" if out.endswith("u") else "u"
        if e == "I":
            out += wanted
            continue
        if not left:
            return None
        role, fault = left.pop(0)
        if e == "D":
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += 5 if fault else 0
        out += role if e == "K" else wanted
    return cost if not left and re.fullmatch("(s?(ua)+)?", out) else None


def brute_force(turns):
    found = []
    for n in range(len(turns) + 3):
        for edits in product("DIKR", repeat=n):
            if n - edits.count("I") == len(turns) and (cost := tried(turns, edits)) is not None:
                found.append((cost, "".join(edits)))
    return min(found)


def test_search_finds_the_smallest_of_the_cheapest_edits():
    pick = random.Random(5)
    for _ in range(150):
        turns = [(pick.choice("ssuuuaaax"), pick.choice([None, None, None, "blank", "truncated"])) for _ in range(pick.randint(0, 5))]
        assert EditSearch(turns).cheapest() == brute_force(turns), turns


def test_long_conversations_match_a_table_of_all_costs(monkeypatch):
    """The edits of long conversations are as cheap as a table filled from the end says, and as small, in stretches or not."""
    pick = random.Random(6)
    step = {("", "u"): "u", ("", "s"): "s", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    for n in (40, 200, 3000):
        turns = [(pick.choice("uuuaaasx"), pick.choice([None] * 9 + ["blank", "truncated"])) for _ in range(n)]
        best = {"": (0, ""), "a": (0, ""), "u": (5, "I"), "s": (10, "II")}
        for role, fault in reversed(turns):
            now = {}
            for q in best:
                wanted, options = "a" if q == "u" else "u", [(2 + best[q][0], "D" + best[q][1])]
                if fault not in ("blank", "duplicate"):
                    extra = 5 if fault else 0
                    if (q, role) in step:
                        options.append((extra + best[step[q, role]][0], "K" + best[step[q, role]][1]))
                    options.append((1 + extra + best[wanted][0], "R" + best[wanted][1]))
                now[q] = min(options)
            for _ in range(3):  # insertions before this turn
                for q in best:
                    after = now["a" if q == "u" else "u"]
                    now[q] = min(now[q], (5 + after[0], "I" + after[1]))
            best = now
        assert EditSearch(turns).cheapest() == best[""]


def test_faults_and_edited_turns():
    # Made-up turns for this test.
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Well"), ("assistant", " \t"), ("user", "Bye! \n")]
    assert faults(turns) == [None, "duplicate", "truncated", "blank", None]
    assert edited(turns, "KDDDR") == [("user", "Hi."), ("assistant", "Bye! \n")]
    assert edited([("assistant", "Yes.")], "IK") == [("user", ""), ("assistant", "Yes.")]


def test_odd_rows(spark):
    # Made-up turns: NULLs in every column, repeated rows, a conversation that lost its turns, and a very long text.
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes."), (2, None, None, None), (2, 5, "user", "long " * 90000 + "."),
            (None, 1, "assistant", "So."), (4, 2, "assistant", "b."), (4, 1, "user", "é?"), (4, None, "system", "s.")]
    from pyspark.sql import functions as F
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"cost": F.lit("x"), "given": F.lit("x")})
    ids = spark.createDataFrame([(i, "x") for i in (1, 1, 2, None, 3, 4)], "conv_id long, audit string")
    found = {r["conv_id"]: r for r in repaired_conversations(turns, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(found) == {1, 2, 3, 4, None}
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert tuple(found[1])[1:] == (2, 0, 1, 0, 1, 2, "DKK", sha("user:Hi.\nassistant:Yes.")) or found[1]["audit"] == "KDK"
    assert found[1]["cost"] == 2 and found[1]["gaps"] == 2 and found[1]["duplicate"] == 1
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:s.\nuser:é?\nassistant:b."))
    assert found[2]["audit"] == "DD" and found[2]["blank"] == 1 and found[None]["audit"] == "D"
    assert repaired_conversations(turns.filter("false"), ids.filter("false")).count() == 0
