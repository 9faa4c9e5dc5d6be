"""Repair the order of speakers in conversations at the least cost.

A whole conversation is empty, or an optional system message and then pairs of a user
and an assistant message. Rows are kept, given another role or deleted, and empty
messages are inserted, until that holds. What came before matters only as one of four
states, so costs reach any row as four numbers. Hirschberg's method finds the edits in
linear space: costs from the front and from the back meet in the middle, the best state
there splits the conversation in two, and each half is solved alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BLANKS = " \t\n\x0b\x0c\r"
# States: nothing yet, after the system message, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
# The role that may follow each state, besides a system message at the start.
_NEXT = ["user", "user", "assistant", "user"]
_FINE, _TRUNCATED, _DUPLICATE, _BLANK = range(4)
_REROLE, _DELETE, _INSERT, _CUT_SHORT = 3, 4, 3, 3
# Inserted messages that end a conversation in each state.
_ENDING = ["", "II", "I", ""]
_INITIALS = "sua?"


def _steps(code: int) -> list[list[tuple[float, str]]]:
    """The cheapest edits, and of those the least text, that lead from each state to
    each other one over a row: insertions before it, then the row's own edit."""
    initial, fault = _INITIALS[code // 4], code % 4
    best = [[(inf, "")] * 4 for _ in range(4)]
    for start in range(4):
        at = start
        for inserted in range(3):
            edits = [(at, _DELETE, "D")]
            if fault in (_FINE, _TRUNCATED):
                more = _CUT_SHORT if fault == _TRUNCATED else 0
                edits.append((_AFTER[_NEXT[at][0]], _REROLE + more, "R"))
                if initial == _NEXT[at][0] or (initial == "s" and at == _START):
                    edits.append((_AFTER[initial], more, "K"))
            for end, cost, edit in edits:
                best[start][end] = min(best[start][end], (cost + _INSERT * inserted, "I" * inserted + edit))
            at = _AFTER[_NEXT[at][0]]
    return best


_STEPS = [_steps(code) for code in range(16)]


def _forward(codes: bytes, start: int) -> tuple[list[float], list[int]]:
    """The least cost of reaching each state over all rows, and the alphabetical place
    of the edits that do so. Edits up to the same row are never each other's beginning,
    so that what follows cannot change their order."""
    costs, places = [inf] * 4, [0] * 4
    costs[start] = 0
    for code in codes:
        steps = _STEPS[code]
        reached = [min((costs[p] + steps[p][s][0], places[p], steps[p][s][1]) for p in range(4)) for s in range(4)]
        costs = [r[0] for r in reached]
        ordered = sorted(r[1:] for r in reached)
        places = [ordered.index(r[1:]) for r in reached]
    return costs, places


def _backward(codes: bytes, end: int) -> list[float]:
    """The least cost of getting from each state to ``end`` over all rows."""
    costs = [inf] * 4
    costs[end] = 0
    for code in reversed(codes):
        steps = _STEPS[code]
        costs = [min(steps[p][s][0] + costs[s] for s in range(4)) for p in range(4)]
    return costs


def _edits(codes: bytes, start: int, end: int) -> Iterator[str]:
    if len(codes) == 1:
        yield _STEPS[codes[0]][start][end][1]
    elif codes:
        middle = len(codes) // 2
        costs, places = _forward(codes[:middle], start)
        rest = _backward(codes[middle:], end)
        crossing = min(range(4), key=lambda s: (costs[s] + rest[s], places[s]))
        yield from _edits(codes[:middle], start, crossing)
        yield from _edits(codes[middle:], crossing, end)


def _solved(codes: bytes) -> tuple[int, str]:
    costs, places = _forward(codes, _START)
    end = min(range(4), key=lambda s: (costs[s] + _INSERT * len(_ENDING[s]), places[s]))
    return int(costs[end]) + _INSERT * len(_ENDING[end]), "".join(_edits(codes, _START, end)) + _ENDING[end]


_remembered = lru_cache(1 << 14)(_solved)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits that
    repair a conversation; of equally cheap ones, the alphabetically first.

    ``codes`` has a byte for each row: four times the place of its role's initial in
    "sua?", plus 0, or 1 for a truncated, 2 for a repeated and 3 for a blank row.
    """
    return _remembered(codes) if len(codes) <= 64 else _solved(codes)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _ordered(df: DataFrame, *first: Column) -> DataFrame:
    """The rows of each conversation in order: by turn (nulls first), then by role and
    text. Partitions too large for memory are sorted on disk."""
    return df.sortWithinPartitions("conv_id", *first, "turn", "role", "text_key")


def _plain(df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    return df.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"), role.alias("role"),
                     F.xxhash64(role, text).alias("text_key"), text.alias("text"))


def audited(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
            text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` rows
    by their first fault, where a duplicate has role and text of an earlier row and a
    truncated text doesn't end with a full stop, exclamation or question mark;
    ``illegal`` the neighbours whose roles may not follow each other. ``cost`` and
    ``audit`` are those of ``cheapest_edits``.

    Null roles and texts count as empty, null turns come first and open no gap, and
    rows without an id are one conversation. Rows of one turn are ordered by role and
    a hash of role and text. An empty table gives an empty result. A task holds one
    byte for each row of the conversation that it reads.
    """
    plain = _plain(df, id_col, turn_col, role_col, text_col)
    ends = F.rtrim("text", F.lit(BLANKS))
    narrow = plain.select("conv_id", "turn", "role", "text_key", F.when(ends == "", _BLANK).when(
        ~F.right(ends, F.lit(1)).isin(".", "!", "?"), _TRUNCATED).otherwise(_FINE).alias("fault")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "text_key").orderBy("turn", "role")) > 1
    narrow = narrow.withColumn("fault", F.when(seen & (F.col("fault") != _BLANK), _DUPLICATE).otherwise(F.col("fault")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            found.append((conv_id, *_summary(rows)))
            if len(found) == 1000:
                yield _batch(found, schema)
                found = []
        yield _batch(found, schema)

    columns = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    schema = pa.schema([("conv_id", _arrow_kind(df, id_col)), *((c.split()[0], pa.int64()) for c in columns.split(", ")[:-1]), ("audit", pa.string())])
    return _ordered(narrow).select("conv_id", "turn", "role", "fault").mapInArrow(
        run, f"conv_id {df.schema[id_col].dataType.simpleString()}, {columns}")


def _arrow_kind(df: DataFrame, column: str) -> pa.DataType:
    return to_arrow_type(df.schema[column].dataType)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _summary(rows: Iterable[tuple]) -> tuple[int, int, int, int, int, int, str]:
    codes = bytearray()
    first = last = None
    turns = 0
    for _, turn, role, fault in rows:
        codes.append(4 * _INITIALS.find(role[:1] if role[:1] in _AFTER else "?") + fault)
        if turn is not None and turn != last:
            first = turn if first is None else first
            last = turn
            turns += 1
    faults = [sum(codes.count(4 * initial + fault) for initial in range(4)) for fault in range(4)]
    illegal = sum((a // 4, b // 4) not in ((0, 1), (1, 2), (2, 1)) for a, b in pairwise(codes))
    gaps = last - first + 1 - turns if turns else 0
    return gaps, faults[_BLANK], faults[_DUPLICATE], faults[_TRUNCATED], illegal, *cheapest_edits(bytes(codes))


def repaired(df: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
             text_col: str = "text") -> DataFrame:
    """The messages of all repaired conversations: ``conv_id``, ``place`` from 0, ``edit``
    (K, R or I), ``role`` and ``text``; a conversation's messages lie together, in order.

    ``audits`` is what ``audited`` gives for the same table. Each conversation's edits
    come before its rows, which then pass by one at a time.
    """
    plain = _plain(df, id_col, turn_col, role_col, text_col)
    edits = audits.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit(0).cast("bigint").alias("text_key"),
                          F.lit("").alias("text"), "audit")
    both = plain.withColumn("audit", F.lit(None).cast("string")).unionByName(edits)
    kind = df.schema[id_col].dataType.simpleString()
    schema = pa.schema([("conv_id", _arrow_kind(df, id_col)), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            audit = next(rows)[3]
            for place, message in enumerate(_messages(audit, rows)):
                found.append((conv_id, place, *message))
                size += len(message[2])
                if len(found) == 1000 or size > 1 << 22:
                    yield _batch(found, schema)
                    found, size = [], 0
        yield _batch(found, schema)

    return (_ordered(both.repartition("conv_id"), F.col("audit").isNull()).select("conv_id", "role", "text", "audit")
            .mapInArrow(run, f"conv_id {kind}, place bigint, edit string, role string, text string"))


def _messages(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    state = _START
    for edit in audit:
        role, text = _NEXT[state], ""
        if edit != "I":
            _, own_role, text, _ = next(rows)
            if edit == "D":
                continue
            role = own_role if edit == "K" else role
        state = _AFTER[role[0]]
        yield edit, role, text


def digests(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of its messages as lines
    ``role:text``, for what ``repaired`` returns; its order is relied on."""
    schema = pa.schema([("conv_id", _arrow_kind(messages, "conv_id")), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for _, place, role, text in rows:
                digest.update((("\n" if place else "") + f"{role}:{text}").encode("utf-8", "replace"))
            found.append((conv_id, digest.hexdigest()))
        yield _batch(found, schema)

    kind = messages.schema["conv_id"].dataType.simpleString()
    return messages.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")
