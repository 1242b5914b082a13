"""Repair the structure of conversations at the least cost.

A sound conversation begins with at most one system turn and then alternates between
user and assistant, or is empty.  Turns can be kept, given another role, deleted, or
inserted.  The cheapest way is a lightest derivation: an item says that the first turns
are repaired and which role came last; an item and an edit of the next turn derive the
next item.  An agenda holds what is derived, lightest first, by cost and then by
audit, the letters of the edits so far.  Edits only ever make both larger, so an item is
final when it is taken from the agenda, and the repair is done when the goal is.

A long conversation is derived in blocks: for every role that may come before a block, one
agenda finds the lightest way to every role after it, and these segments are in turn
the edges by which another agenda joins the blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, RECAST, DELETE, INSERT = "K", "R", "D", "I"
KEEP_COST, RECAST_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\v\f\r"
# The initial of the role that user and assistant turns may follow; empty at the start.
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
ROLES = {"u": "user", "a": "assistant"}
BLOCK_TURNS = 64

Weight = tuple[int, str]
Item = Hashable


def lightest(axiom: Item, derive: Callable[[Item], Iterable[tuple[int, str, Item]]], goals: set[Item]) -> dict[Item, Weight]:
    """Cost and audit of the lightest derivation of each goal that can be reached."""
    agenda, final, open_ = [(0, "", axiom)], {}, set(goals)
    while agenda:
        cost, audit, item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = cost, audit
        open_.discard(item)
        if not open_:
            break
        for more, letters, result in derive(item):
            if result not in final:
                heapq.heappush(agenda, (cost + more, audit + letters, result))
    return {g: final[g] for g in goals if g in final}


def _edits(turns: list[tuple[str, str | None]]) -> Callable[[tuple[int, str]], Iterator[tuple[int, str, tuple[int, str]]]]:
    """How items (turns done, last role) follow from each other; ``turns`` are initials and faults."""
    def derive(item: tuple[int, str]) -> Iterator[tuple[int, str, tuple[int, str]]]:
        done, last = item
        yield INSERT_COST, INSERT, (done, NEXT[last])
        if done == len(turns):
            return
        role, fault = turns[done]
        yield DELETE_COST, DELETE, (done + 1, last)
        if fault not in (BLANK, DUPLICATE):
            more = TRUNCATED_COST if fault == TRUNCATED else 0
            yield RECAST_COST + more, RECAST, (done + 1, NEXT[last])
            if role == NEXT[last] or (role == "s" and last == ""):
                yield KEEP_COST + more, KEEP, (done + 1, role)
    return derive


def cheapest_repair(turns: list[tuple[str, str | None]]) -> Weight:
    """Cost and audit of the cheapest repair of turns, given by role initial and fault."""
    blocks = [turns[i:i + BLOCK_TURNS] for i in range(0, len(turns), BLOCK_TURNS)]
    segments: dict[tuple[int, str], dict] = {}

    def join(item: tuple[int, str]) -> Iterator[tuple[int, str, Item]]:
        block, last = item
        if block == len(blocks):
            if last in ("", "a"):
                yield 0, "", "goal"
            return
        if item not in segments:
            size = len(blocks[block])
            segments[item] = lightest((0, last), _edits(blocks[block]), {(size, role) for role in NEXT})
        for (_, role), (cost, audit) in segments[item].items():
            yield cost, audit, (block + 1, role)

    return lightest((0, ""), join, {"goal"})["goal"]


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate of an earlier one, or truncated."""
    seen, found = set(), []
    for role, text in turns:
        written = text.rstrip(WHITE_SPACE)
        found.append(BLANK if not written else DUPLICATE if (role, text) in seen else None if written[-1] in ".!?" else TRUNCATED)
        seen.add((role, text))
    return found


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns that the letters of an audit stand for."""
    left, done, last = iter(turns), [], ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        done.append((role if edit == KEEP else ROLES[NEXT[last]], text))
        last = done[-1][0][:1]
    return done


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Returns per conversation: ``gaps`` (turn numbers missing between the first and the last),
    the turns that are ``blank``, ``duplicate`` or ``truncated``, each counted by its
    first fault, ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` of the cheapest repair (equally cheap: the first audit in ASCII order)
    and ``repaired``, its turns.

    Turns are taken by number, nulls first, those with one number by role and text.  Null
    roles and texts count as a space.  ``conversations`` (conv_id) adds those that have no
    turns left: zeros and no repaired turns.  Other columns are not read; an empty table
    gives an empty result.  A conversation is one training example and handled whole.
    """
    told = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).alias("t"))
    held = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    if conversations is not None:
        held = (conversations.select("conv_id").distinct().join(held, "conv_id", "left")
                .select("conv_id", F.coalesce("turns", F.array().cast(held.schema["turns"].dataType)).alias("turns")))
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def scan(batches):
        for batch in batches:
            rows = [_repair(value.as_py()) for value in batch.column(1)]
            columns = list(zip(*rows)) or [[]] * 8
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.string()), pa.array(columns[7], pa.list_(turn))],
                ["conv_id", *numbers, "audit", "repaired"])

    schema = ", ".join([f"conv_id {dict(turns.dtypes)['conv_id']}", *(f"{n} long" for n in numbers), "audit string, repaired array<struct<role: string, text: string>>"])
    return held.mapInArrow(scan, schema)


def _repair(rows: list[dict]) -> tuple:
    turns, numbers = [(r["role"], r["text"]) for r in rows], {r["turn"] for r in rows if r["turn"] is not None}
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_repair(list(zip(initials, found)))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, found.count(BLANK), found.count(DUPLICATE), found.count(TRUNCATED),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            [{"role": role, "text": text} for role, text in apply_edits(turns, audit)])
