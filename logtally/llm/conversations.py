"""Repairing the structure of conversations at the least cost, by depth-first branch and bound.

A sound conversation is empty, or an optional system turn and then turns of user and
assistant in alternation, ending with the assistant. Each row of a conversation
is kept (K, free), given the role that fits its place (R, 2) or deleted (D, 3), and turns
without text can be inserted (I, 2). Blank rows and repeats of an earlier row must be
deleted. A row that breaks off in mid-sentence costs 1 more unless it is deleted.

The search walks an explicit stack of partial repairs. A partial repair is given up if its
cost and the least cost of the remaining rows exceed the best whole repair, or
if a table of the best way to every row and role shows a better one. What is left at the end is
proved to be the best. Of equal costs, the first sequence of letters in ASCII order wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
SEPARATORS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: First letters of the roles that may follow a role; the empty one stands for the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
BLOCK_ROWS = 32
#: Inserting and deleting turns leads from any role to what any other allows for at most this much.
DETOUR = 7
BATCH_ROWS, BATCH_CHARS = 5000, 4_000_000


class Edit(NamedTuple):
    """One step of a repair. Inserted turns have no turn number; deleted ones keep their role and text."""

    conv_id: Any
    turn: int | None
    edit: str
    role: str
    text: str
    fault: str | None
    illegal: bool
    cost: int


class Row(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None
    illegal: bool

    @property
    def code(self) -> str:
        """What the search must know of a row: x for one to delete, else its role's first letter, as a capital if truncated."""
        if self.fault in ("blank", "duplicate"):
            return "x"
        letter = self.role[:1] if self.role[:1] in ("s", "u", "a") else "o"
        return letter.upper() if self.fault == "truncated" else letter


Prefix = tuple[str, int, str]  # role reached, cost, letters


def _fitting(role: str) -> str:
    return "a" if role == "u" else "u"


def _steps(code: str, role: str) -> Iterator[tuple[str, str, int]]:
    """The letter, the role reached and the cost of every way to treat one row."""
    yield "D", role, COSTS["D"]
    if code != "x":
        more = TRUNCATED_COST * code.isupper()
        yield "R", _fitting(role), COSTS["R"] + more
        if code.lower() in FOLLOWERS[role]:
            yield "K", code.lower(), COSTS["K"] + more


@lru_cache(maxsize=1 << 14)
def search(codes: str, prefixes: tuple[Prefix, ...], last: bool) -> tuple[Prefix, ...]:
    """The best way through a block of rows: one repair if the conversation ends with it, else the best for each role that can still win."""
    least = [0] * (len(codes) + 1)
    for i in range(len(codes) - 1, -1, -1):
        least[i] = least[i + 1] + min(cost for role in FOLLOWERS for _, _, cost in _steps(codes[i], role))
    best: dict[tuple[int, str], tuple[int, str]] = {}
    incumbent = (float("inf"), "")
    stack = [(cost, letters, 0, role) for role, cost, letters in sorted(prefixes, key=lambda x: x[1:], reverse=True)]
    while stack:
        cost, letters, at, role = stack.pop()
        if (cost + least[at], letters) > incumbent or best.get((at, role), incumbent) <= (cost, letters):
            continue
        best[at, role] = (cost, letters)
        ahead = []
        if at < len(codes):
            ahead = [(cost + more, letters + letter, at + 1, after) for letter, after, more in _steps(codes[at], role)]
        elif not last:
            # letters do not matter here: a dearer way can still win later, but only within the cost of a detour
            incumbent = min(incumbent, (cost + DETOUR, "~"))
            continue
        elif role in ("", "a"):
            incumbent = min(incumbent, (cost, letters))
        ahead.append((cost + COSTS["I"], letters + "I", at, _fitting(role)))
        stack += sorted(ahead, key=lambda x: (x[0] + least[x[2]], x[1]), reverse=True)
    if last:
        return (("", *incumbent),)
    ends = [(role, *best[len(codes), role]) for role in FOLLOWERS if (len(codes), role) in best]
    cheapest = min(cost for _, cost, _ in ends)
    return tuple((role, cost - cheapest, letters) for role, cost, letters in ends if cost <= cheapest + DETOUR)


def checked(rows: Iterable[tuple[int | None, str | None, str | None]]) -> Iterator[Row]:
    """Add to each row its first fault, and whether its role may not follow that of the row before."""
    seen: set[bytes] = set()
    before = None
    for turn, role, text in rows:
        role, text = role or "", text or ""
        words = text.rstrip(SEPARATORS)
        mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not words else "duplicate" if mark in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add(mark)
        yield Row(turn, role, text, fault, before is not None and before + role[:1] not in ("su", "ua", "au"))
        before = role[:1]


def repair(conv_id: Any, rows: Iterable[tuple[int | None, str | None, str | None]]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order.

    Rows are searched in blocks. As soon as all repairs that can still win begin alike,
    that beginning is given out, so a long conversation is never held as a whole.
    """
    held: list[Row] = []
    prefixes: tuple[Prefix, ...] = (("", 0, ""),)
    role, fresh = "", 0

    def settle(letters: str) -> Iterator[Edit]:
        nonlocal role
        used = 0
        for letter in letters:
            if letter == "I":
                role = _fitting(role)
                yield Edit(conv_id, None, "I", ROLES[role], "", None, False, COSTS["I"])
                continue
            row = held[used]
            used += 1
            named = row.role
            if letter != "D":
                role = row.role[:1] if letter == "K" else _fitting(role)
                named = row.role if letter == "K" else ROLES[role]
            cost = COSTS[letter] + TRUNCATED_COST * (row.fault == "truncated" and letter != "D")
            yield Edit(conv_id, row.turn, letter, named, row.text, row.fault, row.illegal, cost)
        del held[:used]

    for row in checked(rows):
        if fresh == BLOCK_ROWS:
            prefixes = search("".join(x.code for x in held[-fresh:]), prefixes, False)
            shared = commonprefix([letters for _, _, letters in prefixes])
            yield from settle(shared)
            prefixes = tuple((a, b, letters[len(shared) :]) for a, b, letters in prefixes)
            fresh = 0
        held.append(row)
        fresh += 1
    yield from settle(search("".join(x.code for x in held[len(held) - fresh :]), prefixes, True)[0][2])


def summary(conv_id: Any, edits: Iterable[Edit]) -> dict[str, Any]:
    """What was found and done in one conversation, with a hash of its repaired turns."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = cost = turns = 0
    first = newest = None
    letters: list[str] = []
    digest = hashlib.sha256()
    begun = False
    for e in edits:
        letters.append(e.edit)
        cost += e.cost
        illegal += e.illegal
        if e.fault:
            counts[e.fault] += 1
        if e.turn is not None and e.turn != newest:
            first = e.turn if first is None else first
            newest = e.turn
            turns += 1
        if e.edit != "D":
            digest.update(f"{chr(10) * begun}{e.role}:{e.text}".encode())
            begun = True
    gaps = 0 if first is None else newest - first + 1 - turns
    return {"conv_id": conv_id, "gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[Edit]]]:
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for conv_id, group in groupby(rows, key=lambda x: x[0]):
        yield conv_id, repair(conv_id, (x[1:] for x in group))


def _batches(rows: Iterable[dict[str, Any]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    made, chars = [], 0
    for row in rows:
        made.append(row)
        chars += len(row.get("text") or row.get("audit") or "")
        if len(made) == BATCH_ROWS or chars > BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(made, schema)
            made, chars = [], 0
    if made:
        yield pa.RecordBatch.from_pylist(made, schema)


def _in_order(rows: DataFrame) -> DataFrame:
    """Whole conversations in a task, one after another, their rows by turn (nulls first), role and text."""
    typed = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return typed.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def conversation_repairs(rows: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit: conv_id, place, turn, edit, role, text, fault, illegal, cost.

    rows: conv_id, turn, role, text; other columns are ignored. The repaired conversation is made of all rows
    whose edit is not D, by place. Null roles and texts count as empty, and rows without a
    conv_id form one conversation. Memory in a task is bounded by a block of rows and
    16 bytes for each row of the longest conversation.
    """
    schema = "conv_id long, place long, turn long, edit string, role string, text string, fault string, illegal boolean, cost long"
    arrow = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), *((x, pa.string()) for x in ("edit", "role", "text", "fault")), ("illegal", pa.bool_()), ("cost", pa.int64())])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((e._asdict() | {"place": i} for _, steps in _conversations(batches) for i, e in enumerate(steps)), arrow)

    return _in_order(rows).mapInArrow(edits, schema)


def repair_summaries(rows: DataFrame) -> DataFrame:
    """One row per conversation: the faults found, the repair's cost and letters, and the SHA-256 of the repaired turns.

    rows as in conversation_repairs. gaps: numbers missing between the first and
    the last turn; illegal: neighbouring rows whose roles may not follow each other.
    The hash covers `role:text` of the repaired turns, joined by line feeds.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    arrow = pa.schema([("conv_id", pa.int64()), *((x, pa.int64()) for x in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((summary(conv_id, steps) for conv_id, steps in _conversations(batches)), arrow)

    return _in_order(rows).mapInArrow(summaries, f"conv_id long, {', '.join(f'{x} long' for x in counts)}, audit string, repaired_sha256 string")
