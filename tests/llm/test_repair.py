"""Repaired conversations against a search of all repairs.  The turns are made up."""

import random
import re
from itertools import product

from pyspark.sql import functions as F

from price_trends.llm import repair


def slow_repair(turns):
    """All ways to edit each turn, with up to two insertions anywhere, cheapest and then first in ASCII order."""
    best = None
    for edits in product("KRD", repeat=len(turns)):
        cost, kept = 0, []
        for edit, (role, fault) in zip(edits, turns):
            if edit != "D" and fault in ("blank", "duplicate"):
                break
            cost += {"K": 0, "R": 1, "D": 2}[edit] + (5 if edit != "D" and fault == "truncated" else 0)
            kept.append((edit, {"K": role, "R": "?", "D": ""}[edit]))
        else:
            slots = len(kept) + 1
            for places in [(), *((i,) for i in range(slots)), *((i, j) for i in range(slots) for j in range(i, slots))]:
                full = [x for i in range(slots) for x in [("I", "?")] * places.count(i) + kept[i:i + 1]]
                pattern = [r for _, r in full if r]
                for roles in product("ua", repeat=pattern.count("?")):
                    names = iter(roles)
                    if re.fullmatch("(s?(ua)+)?", "".join(next(names) if r == "?" else r for r in pattern)):
                        found = cost + 5 * len(places), "".join(e for e, _ in full)
                        best = min(best or found, found)
    return best


def test_repairs_equal_the_best_of_all(monkeypatch):
    chance = random.Random(6)
    for block in (64, 2):
        monkeypatch.setattr(repair, "BLOCK_TURNS", block)
        for _ in range(150):
            turns = [(chance.choice(["s", "u", "u", "a", "a", "x", " "]), chance.choice([None, None, None, "truncated", "blank", "duplicate"]))
                     for _ in range(chance.randint(0, 4))]
            assert repair.cheapest_repair(turns) == slow_repair(turns), turns


def test_blocks_change_nothing_in_long_conversations(monkeypatch):
    chance = random.Random(7)
    turns = [(chance.choice("sua"), chance.choice([None, None, "truncated", "blank"])) for _ in range(400)]
    found = repair.cheapest_repair(turns)
    monkeypatch.setattr(repair, "BLOCK_TURNS", 1000)
    assert repair.cheapest_repair(turns) == found
    assert len(repair.cheapest_repair(turns * 50)[1]) >= 20_000


def test_conversations_are_repaired_and_told_apart(spark):
    rows = [(1, 2, "assistant", "Yes."), (1, 1, "user", "Ok?"), (1, 1, "user", "Ok?"), (1, 5, "user", " \n"), (1, 6, "user", "Go on"),
            (2, None, None, None), (3, 1, "system", "Be kind."), (3, 2, "assistant", "Hi!")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"cost": F.lit("x"), "turns": F.lit(1)}).repartition(3)
    known = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_conversations(turns, known).collect()}
    assert len(found) == 4
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 2, 6, "KDKDD")
    assert [tuple(t) for t in found[1].repaired] == [("user", "Ok?"), ("assistant", "Yes.")]
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 2, "D", []) and tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    # Another role for the system turn is cheaper than inserting the missing user turn.
    assert (found[3].cost, found[3].audit, found[3].illegal) == (1, "RK", 1) and found[3].repaired[0].role == "user"
    assert repair.repair_conversations(turns.limit(0)).count() == 0
