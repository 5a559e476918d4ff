"""Repair the turn structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or one optional system turn followed by user and
assistant turns in pairs.  A generalised LR parser reads each conversation once.
Where the grammar doesn't allow a turn as it is, the parser follows every edit that
makes it fit: delete it, change its role, or insert an empty turn before it.  All
parses share one stack graph.  Parses whose stacks end in the same state can only
continue alike, so of those the cheapest stays, and of equally cheap ones the first
by its edits' letters.

Conversations are read as sorted rows, never gathered: one of any length needs a
few bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from disputelens.llm.tables import ROWS_AT_ONCE, ship_few_rows

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # for a truncated turn that stays
FAULTS = ("blank", "duplicate", "truncated")
ROLES = {"u": "user", "a": "assistant"}

# States of the LR parser for  conversation = [s] pairs | nothing,  pairs = u a | pairs u a.
START, SYSTEM, FIRST_USER, FIRST_PAIR, PAIRS, PAIRS_AFTER_SYSTEM, USER, PAIR = range(8)
SHIFTS = {(START, "s"): SYSTEM, (START, "u"): FIRST_USER, (SYSTEM, "u"): FIRST_USER, (FIRST_USER, "a"): FIRST_PAIR,
          (PAIRS, "u"): USER, (PAIRS_AFTER_SYSTEM, "u"): USER, (USER, "a"): PAIR}
REDUCTIONS = {FIRST_PAIR: 2, PAIR: 3}  # how many states the finished pairs take off the stack
AFTER_PAIRS = {START: PAIRS, SYSTEM: PAIRS_AFTER_SYSTEM}
COMPLETE = (START, PAIRS, PAIRS_AFTER_SYSTEM)

Stack = tuple[int, ...]
EDITS = [INSERT * n + edit for n in range(4) for edit in (KEEP, REROLE, DELETE, "")]


def shift(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn with this role initial, or None where the grammar has no such turn."""
    state = SHIFTS.get((stack[-1], role))
    if state is None:
        return None
    stack = (*stack, state)
    if state in REDUCTIONS:
        stack = stack[:-REDUCTIONS[state]]
        stack = (*stack, AFTER_PAIRS[stack[-1]])
    return stack


@cache
def with_inserts(stack: Stack) -> list[tuple[Stack, str]]:
    """The stack itself and those that inserted turns lead to, each with the fewest insertions."""
    found, tops = [(stack, "")], {stack[-1]}
    for before, edits in found:  # grows while it is read
        for after in (shift(before, role) for role in ROLES):
            if after and after[-1] not in tops:
                tops.add(after[-1])
                found.append((after, edits + INSERT))
    return found


@cache
def moves(stack: Stack, role: str, fault: str | None) -> list[tuple[Stack, int, str]]:
    """Every way past one turn: the new stack, the cost and the letters of the edits."""
    out = []
    for before, inserts in with_inserts(stack):
        ways = [(before, DELETE)]
        if fault not in ("blank", "duplicate"):
            ways += [(shift(before, role), KEEP), *[(shift(before, r), REROLE) for r in ROLES]]
        for after, edit in ways:
            if after:
                stays = TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
                out.append((after, len(inserts) * COSTS[INSERT] + COSTS[edit] + stays, inserts + edit))
    return out


class Parser:
    """Reads one conversation turn by turn; ``result`` gives the cost and letters of its cheapest repair."""

    def __init__(self):
        # By stack top: cost, place of the edits so far in their order, stack.
        self.tops: dict[int, tuple[int, int, Stack]] = {START: (0, 0, (START,))}
        self.steps = bytearray()  # per turn and top: the top before and the edits

    def read(self, role: str, fault: str | None) -> None:
        best: dict[int, tuple[int, int, str, int, Stack]] = {}
        for top, (cost, order, stack) in self.tops.items():
            for after, more, edits in moves(stack, role, fault):
                way = (cost + more, order, edits, top, after)
                if after[-1] not in best or way < best[after[-1]]:
                    best[after[-1]] = way
        # All edits so far end in a turn of their own, so none is the beginning of another.
        ranks = {key: n for n, key in enumerate(sorted({way[1:3] for way in best.values()}))}
        step = bytearray(8)
        for top, (_, _, edits, before, _) in best.items():
            step[top] = before << 4 | EDITS.index(edits)
        self.steps += step
        self.tops = {top: (way[0], ranks[way[1:3]], way[4]) for top, way in best.items()}

    def result(self) -> tuple[int, str]:
        cost, _, edits, top = min(
            (cost + len(inserts) * COSTS[INSERT], order, inserts, top) for top, (cost, order, stack) in self.tops.items()
            for after, inserts in with_inserts(stack) if after[-1] in COMPLETE)
        letters = [edits]
        for at in range(len(self.steps) - 8, -1, -8):
            step = self.steps[at + top]
            letters.append(EDITS[step & 15])
            top = step >> 4
        return cost, "".join(reversed(letters))


def first_fault(seen_before: Column) -> Column:
    """The first of ``FAULTS`` that a turn has, or null."""
    text = F.col("text")
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen_before, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *[
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Successive rows with the same first value; read each group before the next."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, itemgetter(0))


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows with string and bigint columns as Arrow batches."""
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    types = [pa.string() if kind == "string" else pa.int64() for kind in kinds]
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=names)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; turns are read in the order of
    their number (null first), then role and text.  ``conversations`` may list
    ids in ``conv_id`` that are reported even without turns.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` (same role and text earlier) and ``truncated`` (no
    full stop, question or exclamation mark at the end) count turns by their first
    fault; ``illegal`` counts neighbours whose roles can't follow each other.
    ``cost`` and ``audit`` are those of the cheapest edits, one letter each: K keep
    (0), R change the role (2), D delete (3; required for blank and duplicate
    turns), I insert an empty turn (2); a truncated turn that stays costs 1 more.
    A null role or text counts as one space, a null id as an id; repeated rows are
    repeated turns; other columns are ignored; no turns need no repair.
    """
    ship_few_rows(turns.sparkSession)
    rows = _turns(turns).withColumn("is_turn", F.lit(True))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("nth", F.row_number().over(earlier))
    fault = F.when(F.col("is_turn"), F.coalesce(first_fault(F.col("nth") > 1), F.lit("")))
    rows = (rows.sortWithinPartitions("conv_id", "turn", "role", "text", "nth")
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))

    def repair(conv_id: int | None, group: Iterator[tuple]) -> tuple:
        parser, counts = Parser(), dict.fromkeys((*FAULTS, "illegal"), 0)
        before = first = last = None
        numbers = 0
        for _, turn, initial, fault in group:
            if fault is None:  # an id without a turn
                continue
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            if fault:
                counts[fault] += 1
            if before is not None and before + initial not in ("su", "ua", "au"):
                counts["illegal"] += 1
            before = initial
            parser.read(initial, fault)
        return conv_id, last - first + 1 - numbers if numbers else 0, *counts.values(), *parser.result()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((repair(conv_id, group) for conv_id, group in _conversations(batches)), schema)

    schema = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
              "cost bigint, audit string")
    return rows.mapInArrow(parse, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits in ``repairs``: ``conv_id, place, role, text, edit``.

    ``turns`` are those that ``repair_conversations`` read and ``repairs`` is its
    result.  ``place`` counts from 0, and ``edit`` is K, R or I.  The turns of a
    conversation come together and in order.
    """
    ship_few_rows(turns.sparkSession)
    rows = _turns(turns).unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    # The edits of a conversation come first, as they alone have no text.
    rows = (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("text").isNotNull(), "turn", "role", "text")
            .select("conv_id", "audit", "role", "text"))

    def edited(group: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, audit, _, _ = next(group)
        kept, place = len(audit) - audit.count(DELETE), 0
        for edit in audit:
            role, text = (None, "") if edit == INSERT else next(group)[2:]
            if edit == DELETE:
                continue
            if edit != KEEP:  # pairs end the conversation, so the turns left tell the role
                role = ROLES["ua"[(kept - place) % 2]]
            yield conv_id, place, role, text, edit
            place += 1

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(chain.from_iterable(edited(group) for _, group in _conversations(batches)), schema)

    schema = "conv_id bigint, place bigint, role string, text string, edit string"
    return rows.mapInArrow(edit, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's lines ``role:text``, joined by line breaks.

    ``turns`` come together and in order, as ``repaired_turns`` returns them.
    """
    def digest(conv_id: int | None, group: Iterator[tuple]) -> tuple[int | None, str]:
        whole, between = hashlib.sha256(), ""
        for _, role, text in group:
            whole.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
            between = "\n"
        return conv_id, whole.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((digest(conv_id, group) for conv_id, group in _conversations(batches)), schema)

    schema = "conv_id bigint, sha256 string"
    return turns.select("conv_id", "role", "text").mapInArrow(digests, schema)
