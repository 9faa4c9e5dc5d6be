"""Pack token sequences of a fixed length from documents, with little padding.

How many pieces there are of each length is all that the plan needs. A linear
program over packing patterns finds how often to use each; its patterns are made
as needed, by a knapsack over the current worth of each length. Documents then
take their places in the patterns by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import small_batches, stored
from reelrank.llm.encoding import text_encoder
from reelrank.operators.ordinal import rank_within_groups

# Lengths are planned in units of so many tokens, which bounds the program's rows.
UNIT = 8
_GAP = 5e-4


@dataclass
class Pattern:
    """``uses`` sequences that each hold ``copies[i]`` pieces of size ``sizes[i]``."""

    sizes: list[int]
    copies: list[int]
    uses: int


def cut_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[Pattern]:
    """Whole uses of the patterns in a solution of the cutting-stock program that
    is within 0.05 % of the best. All sizes are at most ``capacity``. The pieces
    that rounding down leaves over fit in fewer sequences than there are sizes."""
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    uses = inverse @ demand
    while True:
        worth = inverse.sum(axis=0)
        column = _best_pattern(sizes, worth, capacity)
        if column @ worth <= 1 + _GAP:
            break
        change = inverse @ column
        ratio = np.full(len(uses), np.inf)
        np.divide(uses, change, out=ratio, where=change > 1e-9)
        out = int(np.argmin(ratio))
        step = ratio[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out] = step
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        columns[:, out] = column
    whole = np.floor(uses + 1e-6).astype(np.int64)
    over = columns.astype(np.int64) @ whole > demand
    while over.any():  # a use that exists only by rounding
        whole[np.flatnonzero((columns[over].sum(axis=0) > 0) & (whole > 0))[0]] -= 1
        over = columns.astype(np.int64) @ whole > demand
    return [Pattern(sizes[c > 0].tolist(), c[c > 0].astype(int).tolist(), int(n)) for c, n in zip(columns.T, whole, strict=True) if n]


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of ``sizes`` that fits, by dynamic programming."""
    value = np.full(capacity + 1, -np.inf)
    value[sizes] = worth
    # best[capacity - room] is the most that fits in room; so kept, all choices of
    # a last piece are one sum of two slices.
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        choices = best[capacity - room + 1:] + value[1:room + 1]
        top = int(choices.argmax())
        if choices[top] > best[capacity - room + 1]:
            best[capacity - room], last[room] = choices[top], top + 1
        else:
            best[capacity - room] = best[capacity - room + 1]
    taken, room = np.zeros(capacity + 1), capacity
    while room > 0:
        taken[last[room]] += last[room] > 0
        room -= max(int(last[room]), 1)
    return taken[sizes]


def _pieces(df: DataFrame, tokenizer_path: str, end_id: int, length: int) -> DataFrame:
    """A row for each piece of each document: cut at ``length`` if ``cuts`` is
    null, else at the places that it lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, offsets = text_encoder(tokenizer_path).encode(batch.column(2))
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for i, cuts in enumerate(batch.column(3).to_pylist()):
                own = np.append(ids[offsets[i]:offsets[i + 1]], end_id).astype("<u4")
                for start, stop in cuts or [(s, min(s + length, len(own))) for s in range(0, len(own), length)]:
                    rows.append(i)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(own[start:stop].tobytes()))
                    totals.append(len(own))
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(taken), batch.column(1).take(taken),
                                              *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))], names)

    names = ["doc_id", "text_key", "start", "length", "ids_crc32", "doc_tokens"]
    kind = df.schema["doc_id"].dataType.simpleString()
    return df.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:]))


def packed(df: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
           length: int = 2048) -> DataFrame:
    """Where every token of every document goes: one row for each piece, with
    ``doc_id``, ``start`` and ``length`` in the document's ids (``end_id`` follows
    its text's ids), their ``ids_crc32``, ``doc_tokens``, ``sequence_id``, and the
    piece's ``offset`` in that sequence.

    Documents longer than a sequence are cut at multiples of ``length``, which must
    be a power of two. Of the rest only the few documents that the patterns leave
    over are cut, to fill their sequences; the last tokens of all form sequences
    whose lengths are powers of two. A null text has its end id only. Rows that
    repeat an id are packed each for itself.
    """
    texts = df.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    no_cuts = F.lit(None).cast("array<array<bigint>>").alias("cuts")
    pieces = stored(_pieces(texts.select("*", no_cuts), tokenizer_path, end_id, length)
                    .withColumn("size", F.ceil(F.col("length") / UNIT).cast("int")), "pieces")
    demand = sorted(pieces.groupBy("size").count().collect())  # at most length / UNIT rows
    patterns = cut_patterns(np.array([r[0] for r in demand]), np.array([r[1] for r in demand], float), length // UNIT) if demand else []
    slots, used, sequences = [], dict.fromkeys((r[0] for r in demand), 0), 0
    for pattern in patterns:
        for size, copies in zip(pattern.sizes, pattern.copies, strict=True):
            slots.append((size, used[size], used[size] + copies * pattern.uses, copies, sequences))
            used[size] += copies * pattern.uses
        sequences += pattern.uses
    spark = df.sparkSession
    places = spark.createDataFrame(slots, "slot_size int, low bigint, high bigint, copies bigint, base bigint")
    ranked = stored(rank_within_groups(pieces, ["size"], ["doc_id", "text_key", "start"]).withColumn("rank", F.col("rank") - 1), "ranked")
    fits = (F.col("size") == F.col("slot_size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    # One slot for each size in each pattern; there are at most as many patterns as sizes.
    seated = (ranked.join(F.broadcast(places), fits, "inner")
              .withColumn("sequence_id", F.col("base") + F.floor((F.col("rank") - F.col("low")) / F.col("copies"))))
    along = Window.partitionBy("sequence_id").orderBy("size", "rank").rowsBetween(Window.unboundedPreceding, -1)
    regular = seated.select(*columns, F.coalesce(F.sum("length").over(along), F.lit(0)).alias("offset"))
    limits = spark.createDataFrame(list(used.items()), "slot_size int, taken bigint")
    rest = (ranked.join(F.broadcast(limits), (F.col("size") == F.col("slot_size")) & (F.col("rank") >= F.col("taken")))
            .select("doc_id", "text_key", "start", "length", "doc_tokens"))
    return regular.union(_filled(texts, rest, columns, tokenizer_path, end_id, length, sequences))


def _filled(texts: DataFrame, rest: DataFrame, columns: list[str], tokenizer_path: str, end_id: int, length: int,
            sequences: int) -> DataFrame:
    """Pack the pieces in ``rest`` one after another, cutting them where a sequence
    is full. They fill fewer sequences than there are sizes, so the driver can
    plan them, and only their documents are encoded again."""
    left = rest.orderBy("doc_id", "text_key", "start").collect()
    ends, total = [], sum(r["length"] for r in left)
    while sum(ends) < total:
        room = total - sum(ends)
        ends.append(length if room >= length else 1 << (room.bit_length() - 1))
    plan, number, offset = [], 0, 0
    for row in left:
        start, stop = row["start"], row["start"] + row["length"]
        while start < stop:
            taken = min(stop - start, ends[number] - offset)
            plan.append((row["doc_id"], row["text_key"], start, start + taken, sequences + number, offset))
            start, offset = start + taken, offset + taken
            if offset == ends[number]:
                number, offset = number + 1, 0
    spark, kind = texts.sparkSession, texts.schema["doc_id"].dataType.simpleString()
    cuts = spark.createDataFrame(plan, f"id {kind}, key bigint, start bigint, stop bigint, sequence_id bigint, offset bigint")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    wanted = cuts.groupBy("id", "key").agg(F.array_sort(F.collect_set(F.array("start", "stop"))).alias("cuts"))
    again = _pieces(texts.join(F.broadcast(wanted), same).select("doc_id", "text_key", "text", "cuts").dropDuplicates(["doc_id", "text_key"]),
                    tokenizer_path, end_id, length)
    return (again.withColumnRenamed("start", "from").join(F.broadcast(cuts), same & (F.col("from") == F.col("start")) & (
        F.col("from") + F.col("length") == F.col("stop"))).select(*columns, "offset"))
