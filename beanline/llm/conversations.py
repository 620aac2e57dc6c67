"""Conversation structure repair: the cheapest edits that give every conversation a proper order.

A proper conversation is empty, or an optional system turn followed by user and assistant turns in
alternation that end with the assistant. Turns may be kept, given another role, deleted or inserted.

The best edits are found by divide and conquer (Hirschberg): a conversation is in one of four states
after any turn, so a vector of four costs from the front and one from the back tell in which state the
best way crosses the middle. Both halves are then solved alike, and no table of all turns and states is
kept. Of equally cheap ways the one whose audit comes first is taken; for that, the forward vector also
holds the order of its four audits.

The same halving works between machines. Turns are sorted over all tasks, so a long conversation lies in
several pieces, one in each task at most. Each piece is summed up in a four by four table of costs, the
states at the borders of pieces are chosen from these tables, and then every piece is solved by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beanline.sources import write_intermediate

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a truncated turn that stays
SPACES = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = STATES = range(4)  # nothing yet, or the last turn's role
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_NEVER = 1 << 60
_PIECE = 33  # bits of a place within one task


class Step(NamedTuple):
    """Ways from each state to each state through one turn or piece: cost, place of the way's audit
    among those from the same state, and, for single turns, the audit."""

    cost: tuple
    order: tuple
    audit: tuple = ()


@cache
def turn_step(kind: str) -> Step:
    """Ways through one turn. ``kind`` is its role's initial (``x``: none of the three), in upper case
    if it is truncated, ``d`` if it must go, and empty for the end of a conversation."""
    best = [[(_NEVER, "")] * 4 for _ in STATES]
    for state in STATES:
        at = state
        for inserted in range(3):
            ways = []
            if not kind:
                ways += [(START, "", 0)] if at in (START, ASSISTANT) else []
            else:
                ways.append((at, DELETE, COST[DELETE]))
                stay = TRUNCATED_COST if kind.isupper() else 0
                if kind != "d":
                    ways.append((_NEXT[at], REROLE, COST[REROLE] + stay))
                if kind.lower() == _ROLE[_NEXT[at]][0]:
                    ways.append((_NEXT[at], KEEP, stay))
                if kind.lower() == "s" and at == START:
                    ways.append((SYSTEM, KEEP, stay))
            for to, edit, cost in ways:
                best[state][to] = min(best[state][to], (cost + inserted * COST[INSERT], INSERT * inserted + edit))
            at = _NEXT[at]
    return Step(*_costs_and_order(best), tuple(tuple(audit for _, audit in row) for row in best))


def _costs_and_order(best: list) -> tuple[tuple, tuple]:
    """Costs, and for each row the places of its ways by what stands behind the cost."""
    order = []
    for row in best:
        ranked = sorted(STATES, key=lambda to: row[to][1:])
        order.append(tuple(ranked.index(to) for to in STATES))
    return tuple(tuple(way[0] for way in row) for row in best), tuple(order)


def _forward(costs: tuple, order: tuple, step: Step) -> tuple[tuple, tuple]:
    """Costs and order of the best ways to each state, one step further. Audits over equally many
    turns never begin with each other, so the order of their first parts decides."""
    best = [min((min(costs[at] + step.cost[at][to], _NEVER), order[at], step.order[at][to]) for at in STATES) for to in STATES]
    costs, order = _costs_and_order([best])
    return costs[0], order[0]


def _from(state: int) -> tuple[tuple, tuple]:
    return tuple(0 if at == state else _NEVER for at in STATES), tuple(STATES)


def crossings(steps: list[Step], first: int, last: int) -> list[int]:
    """States before, between and after ``steps`` on the best way from ``first`` to ``last``."""
    states, open_ = [first] + [last] * len(steps), [(0, len(steps))]
    while open_:
        low, high = open_.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        costs, order = _from(states[low])
        for k in range(low, middle):
            costs, order = _forward(costs, order, steps[k])
        rest = _from(states[high])[0]
        for k in range(high - 1, middle - 1, -1):
            rest = tuple(min(c + r for c, r in zip(row, rest)) for row in steps[k].cost)
        states[middle] = min(STATES, key=lambda at: (costs[at] + rest[at], order[at]))
        open_ += [(low, middle), (middle, high)]
    return states


def piece_step(kinds: str) -> list[list[int]]:
    """A whole piece as one step: costs, then order, by state before it."""
    rows = []
    for state in STATES:
        costs, order = _from(state)
        for kind in kinds:
            costs, order = _forward(costs, order, turn_step(kind))
        rows.append((costs, order))
    return [list(row[part]) for part in (0, 1) for row in rows]


def piece_borders(pieces: list[list[list[int]]]) -> list[int]:
    """States at the borders of a conversation's pieces, from its start to its end."""
    return crossings([*(Step(p[:4], p[4:]) for p in pieces), turn_step("")], START, START)[:-1]


def piece_edits(kinds: str, first: int, last: int, closing: bool) -> list[tuple[str, list[tuple[str | None, bool]]]]:
    """For each turn of a piece: its part of the audit, and the turns that take its place, each with its
    new role (None: as before) and whether it has the turn's text."""
    states, out = crossings([turn_step(kind) for kind in kinds], first, last), []
    for k, kind in enumerate(kinds):
        audit = turn_step(kind).audit[states[k]][states[k + 1]]
        if closing and k == len(kinds) - 1:
            audit += turn_step("").audit[last][START]
        at, turns = states[k], []
        for edit in audit:
            if edit == DELETE:
                continue
            if edit == KEEP and kind.lower() == "s":
                at = SYSTEM
            else:
                at = _NEXT[at]
            turns.append((None if edit == KEEP else _ROLE[at], edit != INSERT))
        out.append((audit, turns))
    return out


def _placed(turns: DataFrame) -> DataFrame:
    """Distinct rows with how often each comes (``times``), first fault, kind and place in the order
    of all turns. Rows of one turn number are ordered by role, then text."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.groupBy("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text")).agg(F.count("*").alias("times"))
    turn = F.struct(F.col("turn").isNotNull(), "turn")
    said = rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("text").alias("t")).agg(F.min(turn).alias("first"))
    ending = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = (F.when(ending == "", "blank").when(turn != F.col("first"), "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32), F.xxhash64("text")]
    return (rows.join(said, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("text") == F.col("t")))
            .select("conv_id", "turn", "role", "text", "times", fault.alias("fault"))
            .withColumn("kind", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind))
            .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per distinct row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns
    are ignored), in the order of ``place``: how often it comes, its first ``fault``, its part of the
    ``audit`` and the turns that take its place (``repaired``: role and text).

    Null roles and texts count as one space, null turns come first, and an empty table stays empty.
    Every further copy of a row is a fault of its own and always goes."""
    placed = write_intermediate(_placed(turns), "turns")
    listed = F.array_sort(F.collect_list(F.struct("place", "kind")))
    pieces = (placed.groupBy("conv_id", F.shiftright("place", _PIECE).alias("piece")).agg(listed.alias("rows"))
              .withColumn("kinds", F.array_join("rows.kind", "")))
    # A conversation has no more pieces than the sort had tasks.
    step = F.udf(piece_step, "array<array<bigint>>")
    sums = F.array_sort(F.collect_list(F.struct("piece", step("kinds").alias("step"))))
    borders = F.udf(piece_borders, "array<int>")
    chosen = (pieces.groupBy("conv_id").agg(sums.alias("sums")).withColumn("borders", borders("sums.step"))
              .select(F.posexplode("sums.piece").alias("number", "in_piece"), "borders",
                      (F.col("number") == F.size("sums") - 1).alias("closing"), F.col("conv_id").alias("c")))
    edits = F.udf(piece_edits, "array<struct<audit: string, turns: array<struct<role: string, own: boolean>>>>")
    solved = (pieces.join(chosen, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("piece") == F.col("in_piece")))
              .withColumn("edits", edits("kinds", F.get("borders", "number"), F.get("borders", F.col("number") + 1), "closing"))
              .select(F.explode(F.arrays_zip(F.col("rows.place").alias("place"), "edits")).alias("one"))
              .select("one.place", "one.edits.*"))
    repaired = F.transform("turns", lambda t: F.struct(F.coalesce(t["role"], F.col("role")).alias("role"),
                                                       F.when(t["own"], F.col("text")).otherwise("").alias("text")))
    return placed.join(solved, "place").select("conv_id", "place", "turn", "role", "text", "times", "fault", "audit", repaired.alias("repaired"))


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The conversations after repair: ``conv_id``, ``place``, ``role`` and ``text``; turns of one
    place follow each other by ``number``."""
    return repaired.select("conv_id", "place", F.posexplode("repaired").alias("number", "t")).select("conv_id", "place", "number", "t.role", "t.text")


class _Summary:
    """What a report says about one conversation, added up turn by turn in order."""

    SCHEMA = ("conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
              "audit STRING, repaired_sha256 STRING")

    def __init__(self, conv_id: int | None):
        self.conv_id, self.first, self.last, self.numbers = conv_id, None, None, 0
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.audit, self.digest, self.initial, self.between = [], hashlib.sha256(), None, b""

    def add(self, turn: int | None, role: str, times: int, fault: str | None, audit: str, said: list[str]) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.numbers += turn != self.last
            self.last = turn
        copies = times - 1
        self.blank += times if fault == "blank" else 0
        self.duplicate += (fault == "duplicate") + (copies if fault != "blank" else 0)
        self.truncated += fault == "truncated"
        self.illegal += copies + (self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"))
        self.initial = role[:1]
        self.cost += sum(COST[edit] for edit in audit) + copies * COST[DELETE]
        self.cost += TRUNCATED_COST if fault == "truncated" and DELETE not in audit else 0
        own = audit.rstrip(INSERT)  # what is inserted at the end comes after the copies
        self.audit.append(own + DELETE * copies + audit[len(own):])
        for line in said:
            self.digest.update(self.between + line.encode())
            self.between = b"\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its turns in order. A digest has to be read from front to
    end, so one task reads a conversation, but it holds one batch of turns at a time."""
    now, done = None, []

    def reported() -> pa.RecordBatch:
        kinds = [pa.int64() if column.endswith("BIGINT") else pa.string() for column in _Summary.SCHEMA.split(", ")]
        columns = zip(*(summary.row() for summary in done)) if done else [()] * len(kinds)
        names = [column.split()[0] for column in _Summary.SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)], names=names)

    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                done += [now] if now else []
                now = _Summary(conv_id)
            now.add(*turn)
        yield reported()
        done.clear()
    if now:
        done.append(now)
        yield reported()


def conversation_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: missing turn numbers (``gaps``), turns by
    first fault, neighbours whose roles may not follow each other (``illegal``), the ``cost`` of the repair,
    its ``audit`` and the SHA-256 of the repaired turns (``role:text``, one a line). A conversation
    without any turn in ``repaired`` has zeros, no audit and the digest of an empty text."""
    said = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    rows = (repaired.select(F.col("conv_id").cast("bigint"), "turn", "role", "times", "fault", "audit", said.alias("said"), "place")
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place"))
    found = rows.mapInArrow(_summaries, _Summary.SCHEMA)
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    asked = conversations.select(F.col("conv_id").cast("bigint").alias("asked")).distinct()
    return asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"), *(F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns[1:]))
