"""Cheapest repair of conversations by Knuth's lightest derivation.

A repaired conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing.  Each row can be kept (0), get another role (2) or be
deleted (3), and an empty turn can be inserted anywhere (2); a row whose text breaks
off costs 1 more unless it is deleted.

An item (row, state) stands for all repairs of the rows from there on, where the state
says which roles may come next.  Edits deduce items from others, beginning after the
last row.  An agenda pops the lightest item first.  Each deduction adds cost, or a row at
the same cost, so it never makes an item lighter, and a popped item is final.  Of
equally cheap repairs the one whose edits come first in ASCII order counts: in a given
state each edit leads to one item, so comparing the first edit decides.

Roles and faults of the rows are worked out first, without texts.  Texts are shuffled
once, to be hashed in order under the edits found for them.  So a task holds a few bytes
for each row of a conversation, and one text at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1
# Per state, the state after each role's initial: at the start, after a system, user and assistant turn.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
# The one turn that may be written in a state, by a new role or as an insertion, and where a conversation may end.
WRITTEN = ["user", "user", "assistant", "user"]
FINAL = [0, 3]
# Row faults, as stored in a row's code above its role's place in ROLES.
FINE, BLANK, DUPLICATE, CUT_OFF = range(4)
ROLES = ["", "s", "u", "a"]
# White space, and the marks that a finished text ends with.
WHITE = " \t\n\x0b\x0c\r"
STOPS = [".", "!", "?"]
# Rows of a conversation whose items are on the agenda together.
BLOCK_ROWS = 10_000

MARKER = 255  # a row that only names a conversation
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def edits(rows: bytes, block_rows: int = BLOCK_ROWS) -> tuple[int, str]:
    """Cost and edits of the lightest repair of a conversation; a row is its fault times 4 plus its role.

    Long conversations are taken in blocks from the end.  A block begins with the final
    costs of the items after it, which is all that its own items depend on.
    """
    first = bytearray(4 * (len(rows) + 1))  # the first edit of each final item, 0 where none is needed
    after = dict.fromkeys(FINAL, 0)
    end = len(rows)
    while True:
        begin = max(0, end - block_rows)
        # (cost, rows repaired, first edit, item), and the items that have been popped.
        agenda = [(cost, 0, "", 4 * end + state) for state, cost in after.items()]
        final: dict[int, int] = {}
        goals = {4 * begin + state for state in range(4)} if begin else {0}
        while goals:
            cost, repaired, edit, item = heappop(agenda)
            if item in final:
                continue
            final[item] = cost
            goals.discard(item)
            if edit:
                first[item] = ord(edit)
            for step in _deductions(rows, item, begin):
                heappush(agenda, (cost + step[0], repaired + step[1], *step[2:]))
        after = {state: final[4 * begin + state] for state in range(4) if 4 * begin + state in final}
        end = begin
        if not begin:
            return after[0], _audit(rows, first)


def _deductions(rows: bytes, item: int, begin: int) -> Iterator[tuple[int, int, str, int]]:
    """(added cost, added rows, edit, new item) for each edit that may come just before `item`."""
    at, state = divmod(item, 4)
    writers = [before for before in range(4) if NEXT[before].get(WRITTEN[before][0]) == state]
    for before in writers:
        yield COSTS[INSERT], 0, INSERT, 4 * at + before
    if at <= begin:
        return
    fault, role = divmod(rows[at - 1], 4)
    yield COSTS[DELETE], 1, DELETE, item - 4
    if fault in (BLANK, DUPLICATE):
        return
    extra = CUT_OFF_COST if fault == CUT_OFF else 0
    for before in writers:
        yield COSTS[REROLE] + extra, 1, REROLE, 4 * (at - 1) + before
    for before in range(4):
        if NEXT[before].get(ROLES[role]) == state:
            yield COSTS[KEEP] + extra, 1, KEEP, 4 * (at - 1) + before


def _audit(rows: bytes, first: bytearray) -> str:
    """The edits from the conversation's start on, given the first edit of every item."""
    found, at, state = [], 0, 0
    while edit := first[4 * at + state]:
        edit = chr(edit)
        found.append(edit)
        if edit == KEEP:
            state = NEXT[state][ROLES[rows[at] % 4]]
        elif edit != DELETE:
            state = NEXT[state][WRITTEN[state][0]]
        at += edit != INSERT
    return "".join(found)


class _Turns:
    """What is known of one conversation while its rows go by in order."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.rows = bytearray()
        self.low = self.high = None
        self.distinct = 0

    def add(self, turn: int | None, code: int) -> None:
        if code == MARKER:
            return
        self.rows.append(code)
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.distinct += 1

    def plan(self) -> tuple:
        codes = np.frombuffer(bytes(self.rows), np.uint8)
        faults = np.bincount(codes // 4, minlength=4).tolist()
        pairs = [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")]
        illegal = int(np.sum(~np.isin(codes[:-1] % 4 * 4 + codes[1:] % 4, pairs)))
        gaps = self.high - self.low + 1 - self.distinct if self.distinct else 0
        return self.conversation, gaps, *faults[1:], illegal, *edits(bytes(self.rows))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and edits of each conversation, from rows `(conv_id, turn, code)` sorted by conversation and order."""
    names = ["conv_id", *(part.split()[0] for part in PLAN.split(", "))]
    types = [pa.int64()] * 7 + [pa.string()]
    done, now = [], None

    def finished() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        done.clear()
        return batch

    for batch in batches:
        for conversation, turn, code in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conversation != conversation:
                if now:
                    done.append(now.plan())
                now = _Turns(conversation)
            now.add(turn, code)
        if done:
            yield finished()
    if now:
        done.append(now.plan())
        yield finished()


class _Repaired:
    """The hash of one repaired conversation while its texts go by in order."""

    def __init__(self, plan: tuple):
        self.plan = plan
        self.edits = iter(plan[-1])
        self.hash = hashlib.sha256()
        self.state = self.lines = 0

    def _write(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.lines else "") + f"{role}:{text}").encode("utf-8", "replace"))
        self.lines += 1

    def _insertions(self) -> str | None:
        """Write the insertions that come next; returns the edit after them."""
        for edit in self.edits:
            if edit != INSERT:
                return edit
            self._write(WRITTEN[self.state], "")
            self.state = NEXT[self.state][WRITTEN[self.state][0]]
        return None

    def add(self, role: str, text: str) -> None:
        edit = self._insertions()
        if edit == DELETE:
            return
        role = WRITTEN[self.state] if edit == REROLE else role
        self._write(role, text)
        self.state = NEXT[self.state][role[0]]

    def row(self) -> tuple:
        self._insertions()
        return *self.plan, self.hash.hexdigest()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's plan with the hash of its repaired form; its plan comes before its texts."""
    names = ["conv_id", *(part.split()[0] for part in PLAN.split(", ")), "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    done, now = [], None

    def finished() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        done.clear()
        return batch

    for batch in batches:
        for *plan, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if plan[-1] is None:
                now.add(role, text)
                continue
            if now:
                done.append(now.row())
            now = _Repaired(tuple(plan))
        if done:
            yield finished()
    if now:
        done.append(now.row())
        yield finished()


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and the lightest repair of every conversation in `turns(conv_id, turn, role, text)`.

    Rows go by turn, null first; those of one turn go by role and text.  A row's first
    fault counts: `blank` (only white space), `duplicate` (role and text came before),
    `truncated` (no full stop, exclamation or question mark at the end).  `gaps` are the
    turn numbers missing between the first and the last, `illegal` the neighbours whose
    roles don't follow each other, `cost` and `audit` the edits and their cost, and
    `repaired_sha256` the hash of the repaired `role:text` lines.  A null role or text is
    an empty one, and a role counts by its first letter.  `conversations(conv_id)` may
    name more conversations; without any row they have nothing to repair.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Texts of one turn are told apart by their beginning, and then by a digest, to sort them the same way with and without texts.
    rows = rows.withColumns({"opening": F.substring("text", 1, 32), "digest": F.sha2("text", 256)})
    order = ["turn", "role", "opening", "digest"]
    trimmed = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == name, F.lit(ROLES.index(name))) for name in ROLES[1:]], F.lit(0))
    facts = rows.select("conv_id", *order, role.alias("place"), (trimmed == "").alias("blank"),
                        (~F.right(trimmed, F.lit(1)).isin(STOPS)).alias("cut_off")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), BLANK).when(seen, DUPLICATE).when(F.col("cut_off"), CUT_OFF).otherwise(FINE)
    codes = facts.select("conv_id", "turn", (fault * 4 + F.col("place")).cast("int").alias("code"), *order[1:])
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(MARKER).alias("code")).distinct()
        codes = codes.unionByName(named, allowMissingColumns=True).repartition("conv_id")
    plans = codes.sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "code").mapInArrow(_plans, f"conv_id long, {PLAN}")
    texts = plans.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    # Only plans have an audit.
    texts = texts.sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
    return texts.select(*plans.columns, "role", "text").mapInArrow(_hashed, f"conv_id long, {PLAN}, repaired_sha256 string")
