"""Repair the turns of conversations at the least cost, with an audit of every edit.

Training needs conversations that may open with a system turn and then alternate user
and assistant.  Collected ones have lost, emptied, cut and repeated turns.  Each turn is
kept (K), given the role that is due (R), or deleted (D), and empty turns are inserted
(I), so that the cost is least and the audit, the initials of the edits in order, comes
first by ASCII among equally cheap ones.

A turn matters to the choice only by its role and fault.  Equal neighbours are collapsed
into runs, and a run of any length is passed by the binary powers of its transition, a
4 x 4 table of costs under minimum and plus.  The powers are cached, and so are whole
conversations, as most repeat a pattern seen before.

Turns are sorted by Spark and streamed through the tasks: a long conversation isn't held
in memory, apart from its runs and its audit, though one task reads it from end to end.
NULL roles and texts count as one space.  Turns without a number come first; turns that
share one are ordered by role and digest of the text.  Repeated rows are duplicates.  A
NULL ``conv_id`` is a conversation of its own.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courierlens.llm.common import BLOCK_BYTES, text_blocks

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # on top, for a truncated turn that stays

# What stands before: nothing, a system turn, a user turn, an assistant turn.
STATES = (START, SYSTEM, USER, ASSISTANT) = range(4)
# The turn that is due after each of them.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Cost of what must still be inserted after the last turn.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
NEVER = float("inf")

FAULTS = ("blank", "duplicate", "truncated")


def _kept(symbol: tuple[str, str | None], state: int) -> int | None:
    """The state after keeping a turn, or None where it can't be kept."""
    role = INITIALS.get(symbol[0])
    return role if role == DUE[state] or (role == SYSTEM and state == START) else None


def _rest(symbol: tuple[str, str | None], state: int, after: tuple) -> dict[str, float]:
    """Cost of each edit of a turn and of all that follows, given the costs after it."""
    found = {DELETE: COSTS[DELETE] + after[state]}
    if symbol[1] in (None, "truncated"):
        extra = TRUNCATED_COST if symbol[1] else 0
        found[REROLE] = COSTS[REROLE] + extra + after[DUE[state]]
        kept = _kept(symbol, state)
        if kept is not None:
            found[KEEP] = extra + after[kept]
    return found


def _before(symbol: tuple[str, str | None], after: tuple) -> tuple:
    """Least cost from each state before a turn, insertions in front of it included."""
    direct = [min(_rest(symbol, state, after).values()) for state in STATES]
    found = []
    for state in STATES:
        costs, at = [], state
        for inserted in range(3):  # a third insertion would only repeat the first
            costs.append(inserted * COSTS[INSERT] + direct[at])
            at = DUE[at]
        found.append(min(costs))
    return tuple(found)


@cache
def _power(symbol: tuple[str, str | None], exponent: int) -> tuple[tuple, ...]:
    """Least costs from state to state over ``2 ** exponent`` equal turns."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*half)) for row in half)
    ends = [tuple(0 if state == end else NEVER for state in STATES) for end in STATES]
    return tuple(zip(*(_before(symbol, end) for end in ends)))


def _pass(symbol: tuple[str, str | None], length: int, after: tuple) -> tuple:
    """Costs before a run from the costs after it, one step for each binary digit of its length."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, exponent))
    return after


def _unroll(symbol: tuple[str, str | None], length: int, state: int, after: tuple, audit: list[str]) -> int:
    """Append the edits of a run to the audit and return the state behind it."""
    if length > 1:
        last = length // 2
        state = _unroll(symbol, length - last, state, _pass(symbol, last, after), audit)
        return _unroll(symbol, last, state, after, audit)
    before = _before(symbol, after)
    while True:
        rest = _rest(symbol, state, after) | {INSERT: COSTS[INSERT] + before[DUE[state]]}
        edit = min(letter for letter, cost in rest.items() if cost == before[state])
        audit.append(edit)
        if edit == KEEP:
            return _kept(symbol, state)
        if edit == DELETE:
            return state
        state = DUE[state]
        if edit == REROLE:
            return state


@lru_cache(maxsize=4096)
def cheapest_edits(runs: tuple[tuple[tuple[str, str | None], int], ...]) -> tuple[int, str]:
    """Cost and audit for runs of (role initial, fault) and their lengths."""
    behind = [END]
    for symbol, length in reversed(runs):
        behind.append(_pass(symbol, length, behind[-1]))
    cost = behind.pop()[START]
    audit, state = [], START
    for symbol, length in runs:
        state = _unroll(symbol, length, state, behind.pop(), audit)
    return int(cost), "".join(audit) + INSERT * (END[state] // COSTS[INSERT])


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _turns(turns: DataFrame) -> DataFrame:
    text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), *text)


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, digest of the text, and the turn's first fault; conversations stay together."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    truncated = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    marked = _turns(turns).select("conv_id", "turn", "role", _digest(), blank.alias("blank"), truncated.alias("truncated"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = (
        F.when(F.col("blank"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(F.col("truncated"), "truncated")
    )
    return marked.repartition("conv_id").select("conv_id", "turn", "role", "digest", fault.alias("fault"))


_COUNTS = ("conv_id", "gaps", *FAULTS, "illegal", "cost")
REPORT = pa.schema([*((name, pa.int64()) for name in _COUNTS), ("audit", pa.string())])
REPAIRED = pa.schema({"conv_id": pa.int64(), "position": pa.int64(), "role": pa.string(), "text": pa.string()})
DIGESTS = pa.schema({"conv_id": pa.int64(), "repaired_sha256": pa.string()})


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found, size = [], 0
    for conv_id, turns in groupby(rows, itemgetter(0)):
        numbers, first, last, illegal, previous = 0, None, None, 0, None
        faults = dict.fromkeys(FAULTS, 0)
        runs = []
        for _, turn, initial, fault in turns:
            if turn is not None and turn != last:
                numbers, first, last = numbers + 1, turn if first is None else first, turn
            illegal += previous is not None and previous + initial not in ("su", "ua", "au")
            previous = initial
            if fault:
                faults[fault] += 1
            symbol = (initial, fault)
            if runs and runs[-1][0] == symbol:
                runs[-1][1] += 1
            else:
                runs.append([symbol, 1])
        gaps = last - first + 1 - numbers if numbers else 0
        cost, audit = cheapest_edits(tuple((symbol, length) for symbol, length in runs))
        found.append((conv_id, gaps, *faults.values(), illegal, cost, audit))
        size += len(audit) + 64
        if size > BLOCK_BYTES:
            yield _batch(found, REPORT)
            found, size = [], 0
    if found:
        yield _batch(found, REPORT)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cost and audit of every conversation that has turns.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles may not follow each other, and each fault its turns.
    """
    ordered = with_faults(turns).sortWithinPartitions("conv_id", "turn", "role", "digest")
    return ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(_report, from_arrow_schema(REPORT))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each audit, which comes before the turns of its conversation."""
    rows = (row for block in text_blocks(batches) for row in zip(*(column.to_pylist() for column in block.columns)))
    found, size = [], 0
    for conv_id, turns in groupby(rows, itemgetter(0)):
        audit, state, position = next(turns)[3], START, 0
        for edit in audit:
            role, text = (None, "") if edit == INSERT else next(turns)[1:3]
            if edit == DELETE:
                continue
            state = INITIALS[role[0]] if edit == KEEP else DUE[state]
            found.append((conv_id, position, role if edit == KEEP else ROLES[state], text))
            position += 1
            size += len(text) + 32
            if size > BLOCK_BYTES:
                yield _batch(found, REPAIRED)
                found, size = [], 0
    if found:
        yield _batch(found, REPAIRED)


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns after the edits of ``report``: conv_id, position, role and text.

    The turns of a conversation follow each other in one partition, in order.
    """
    none = F.lit(None)
    audits = report.select(
        "conv_id", none.cast("bigint").alias("turn"), none.cast("string").alias("role"), none.cast("binary").alias("digest"),
        none.cast("string").alias("text"), "audit",
    )
    both = _turns(turns).select("conv_id", "turn", "role", _digest(), "text", none.cast("string").alias("audit")).union(audits)
    ordered = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "digest"
    )
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(_edited, from_arrow_schema(REPAIRED))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for block in text_blocks(batches) for row in zip(*(column.to_pylist() for column in block.columns)))
    found = []
    for conv_id, turns in groupby(rows, itemgetter(0)):
        state = sha256()
        for _, position, role, text in turns:
            state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        found.append((conv_id, state.hexdigest()))
        if len(found) == 10_000:
            yield _batch(found, DIGESTS)
            found = []
    if found:
        yield _batch(found, DIGESTS)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines.

    Takes the rows as ``repaired_turns`` returns them, without another shuffle.
    """
    return repaired.mapInArrow(_hashed, from_arrow_schema(DIGESTS))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report and digest of every conversation in ``conversations`` (conv_id), also if it has no turns left."""
    report = repair_report(turns)
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    digests = conversation_digests(repaired_turns(turns, report)).withColumnRenamed("conv_id", "digest_id")
    found = ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    found = found.join(digests, F.col("id").eqNullSafe(F.col("digest_id")), "left")
    return found.select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _COUNTS[1:]),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
