"""Repairs of conversations against trying out every edit sequence. All turns here are made up for the test."""

import hashlib
import itertools
import random
import re

from logtally.llm import conversations as cv

COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def best_repair(rows):
    """Of all edit sequences that end in a sound conversation, the cheapest and of those the first."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n")[-1:]
        faults.append("x" if not end or (role, text) in seen else "t" if end not in ".!?" else "")
        seen.add((role, text))
    found = []
    for inserts in range(len(rows) + 2):
        for letters in set(itertools.permutations("I" * inserts + "." * len(rows))) if len(rows) < 4 else ():
            for kept in itertools.product("KRD", repeat=len(rows)):
                todo, audit = iter(kept), "".join(letters)
                audit = "".join(next(todo) if x == "." else x for x in audit)
                cost, turns, at = 0, [], 0
                for x in audit:
                    cost += COST[x]
                    if x == "I":
                        turns.append([None, ""])
                        continue
                    _, role, text = rows[at]
                    if x != "D":
                        cost += 100 if faults[at] == "x" else faults[at] == "t"
                        turns.append([role if x == "K" else None, text])
                    at += 1
                before = ""
                for turn in turns:
                    turn[0] = turn[0] if turn[0] is not None else "assistant" if before == "u" else "user"
                    before = turn[0][:1]
                if re.fullmatch("(s?(ua)+)?", "".join(t[0][:1] or "?" for t in turns)):
                    found.append((cost, audit, [tuple(t) for t in turns]))
    return min(found)


def test_repairs_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(150):
        rows = [(i, rng.choice(["user", "assistant", "system", "user", "", "tool"]), rng.choice(["Yes.", "No!", "well", " ", f"a{i}."])) for i in range(rng.randint(0, 3))]
        cost, audit, turns = best_repair(rows)
        edits = list(cv.repair(1, rows))
        assert (sum(e.cost for e in edits), "".join(e.edit for e in edits)) == (cost, audit)
        assert [(e.role, e.text) for e in edits if e.edit != "D"] == turns


def test_blocks_do_not_change_a_repair(monkeypatch):
    rng = random.Random(4)
    for length in (5, 33, 90):
        for _ in range(40):
            rows = [(i, rng.choice(["user", "assistant", "user", "system"]), rng.choice([f"a{i}.", f"b{i}", "same.", ""])) for i in range(length)]
            whole = []
            for block in (1000, 3, 8):
                monkeypatch.setattr(cv, "BLOCK_ROWS", block)
                whole.append(list(cv.repair(1, rows)))
            assert whole[0] == whole[1] == whole[2]


def test_summaries_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind.", 9), (1, 1, "user", "Hi?", 9), (1, 4, "assistant", "Hello", 9), (1, 4, "assistant", "Hello", 9),
        (2, None, None, None, 9), (2, None, "user", "Only a question?", 9), (None, 1, "user", "Q?", 9), (None, 2, "assistant", "A.", 9),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    found = {r["conv_id"]: r.asDict() for r in cv.repair_summaries(table).collect()}
    digest = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    assert found[1] == {"conv_id": 1, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 4, "audit": "KKKD",
                        "repaired_sha256": digest("system:Be kind.", "user:Hi?", "assistant:Hello")}
    assert found[2] == {"conv_id": 2, "gaps": 0, "blank": 1, "duplicate": 0, "truncated": 0, "illegal": 1, "cost": 5, "audit": "DKI",
                        "repaired_sha256": digest("user:Only a question?", "assistant:")}
    assert found[None]["audit"] == "KK" and found[None]["cost"] == 0
    assert cv.repair_summaries(table.limit(0)).collect() == []
    edits = cv.conversation_repairs(table).where("conv_id = 2").orderBy("place").collect()
    assert [(e["edit"], e["role"], e["text"], e["turn"]) for e in edits] == [("D", "", "", None), ("K", "user", "Only a question?", None), ("I", "assistant", "", None)]


def test_long_conversation_of_one_role_ends_soon():
    edits = list(cv.repair(1, ((i, "user", f"Question {i}?") for i in range(5000))))
    assert "".join(e.edit for e in edits) == "KR" * 2500
