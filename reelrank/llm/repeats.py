"""Remove lines and sentences that other documents hold already."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.common import UNSPACED, free_names, small_batches, stored

_SENTENCE_END = re.compile(r"[.!?…]+\s+|[。！？｡．]+[」』”’）]*\s*")
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def units(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of every line of ``text`` and of the sentences of
    lines that hold several. Letter case and white space don't count; units of
    fewer than ``min_words`` words are left out; where no spaces stand between words, two
    characters count as one. A line's span takes in its line end."""

    def long_enough(part: str, words: list[str]) -> bool:
        return len(words) >= min_words or (not part.isascii() and len(UNSPACED.findall(part)) >= 2 * min_words)

    at = 0
    for line in text.split("\n"):
        words = line.lower().split()
        if long_enough(line, words):
            yield at, min(at + len(line) + 1, len(text)), xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))
            cuts = [m.end() for m in _SENTENCE_END.finditer(line)]
            if cuts and len(words) != min_words:
                for s, e in zip([0, *cuts], [*cuts, len(line)], strict=True):
                    words = line[s:e].lower().split()
                    if long_enough(line[s:e], words):
                        yield at + s, at + e, xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))
        at += len(line) + 1


def _unit_rows(df: DataFrame, min_words: int) -> DataFrame:
    """One row for each unit: its document, span, digest in two halves, and
    whether the same document holds it before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, starts, ends, digests, again = [], [], [], [], []
            for i, text in enumerate(batch.column(2)):
                seen: dict[bytes, int] = {}
                for start, end, digest in units(text.as_py() or "", min_words):
                    # A line of one sentence is one unit, not its own repetition.
                    first = seen.setdefault(digest, start)
                    rows.append(i)
                    starts.append(start)
                    ends.append(end)
                    digests.append(digest)
                    again.append(first != start)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                 pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(again, pa.bool_())],
                ["rank", "row_key", "start", "end", "d1", "d2", "again"])

    kind = df.schema[0].dataType.simpleString()
    return df.mapInArrow(run, f"rank {kind}, row_key bigint, start bigint, end bigint, d1 bigint, d2 bigint, again boolean")


def repeated_spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6) -> DataFrame:
    """``rank``, ``row_key`` (the id and a hash of the text) and ``spans`` to
    remove, for each document with a unit that a lower id (then a lower hash of the text),
    or an earlier place in the same text, holds already."""
    narrow = df.select(F.col(id_col), F.xxhash64(text_col), F.col(text_col))
    found = _unit_rows(narrow, min_words)
    place = F.struct(F.col("rank").isNull().alias("no_rank"), "rank", "row_key")
    shared = (found.groupBy("d1", "d2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first != last or not (first <=> last)").select("d1", "d2", "first"))
    marked = found.join(shared, ["d1", "d2"], "left").where(F.col("again") | (F.col("first").isNotNull() & ~place.eqNullSafe(F.col("first"))))
    return marked.groupBy("rank", "row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6,
                    kept_col: str = "kept_spans") -> DataFrame:
    """``df`` with repeated lines and sentences cut out of its texts.

    Of equal units of at least ``min_words`` words in the whole table, the one
    with the lowest id stays (within a text, the first); all others go. ``kept_col``
    is added: start and end, in the original text's code points, of what stays.
    Every row stays, even with an empty text. Rows without an id rank last, and rows
    that share an id by a hash of their texts; of rows equal in both, all but one lose
    every unit. A null text stays null.
    """
    names = same_id, same_text, place = free_names(df, "id", "key", "copy")
    same = F.col(id_col).eqNullSafe(F.col(same_id)) & (F.xxhash64(text_col) == F.col(same_text))
    copies = stored(df.groupBy(F.col(id_col).alias(same_id), F.xxhash64(text_col).alias(same_text)).agg(F.count("*").alias(place)).where(F.col(place) > 1), "copies")
    if copies.isEmpty():
        return _cut(df, repeated_spans(df, id_col, text_col, min_words), id_col, text_col, min_words, kept_col)
    order = Window.partitionBy(same_id, same_text).orderBy(F.xxhash64(*df.columns))
    copied = df.join(copies.drop(place), same).withColumn(place, F.row_number().over(order))
    first = df.join(copies, same, "left_anti").unionByName(copied.where(F.col(place) == 1).drop(*names))
    later = copied.where(F.col(place) > 1).drop(*names)
    return _cut(first, repeated_spans(first, id_col, text_col, min_words), id_col, text_col, min_words, kept_col).unionByName(
        _cut(later, None, id_col, text_col, min_words, kept_col))


def _cut(df: DataFrame, spans: DataFrame | None, id_col: str, text_col: str, min_words: int, kept_col: str) -> DataFrame:
    """``df`` without ``spans`` (what ``repeated_spans`` gives), or without any unit."""
    every = spans is None
    if every:
        joined = df
    else:
        same_id, same_text, cuts = free_names(df, "id", "key", "spans")
        same = F.col(id_col).eqNullSafe(F.col(same_id)) & (F.xxhash64(text_col) == F.col(same_text))
        joined = df.join(spans.toDF(same_id, same_text, cuts), same, "left").select(*(df[c] for c in df.columns), cuts)
    fields = [*df.schema.fields, T.StructField(kept_col, _SPANS)]
    place, width = df.columns.index(text_col), len(df.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in small_batches(batches):
            texts, kept = [], []
            for i, text in enumerate(batch.column(place)):
                text = text.as_py()
                cuts = units(text or "", min_words) if every else (c.values() for c in batch.column(width)[i].as_py() or ())
                stays = _rest(len(text or ""), [tuple(c)[:2] for c in cuts])
                texts.append(text if text is None else "".join([text[s:e] for s, e in stays]))
                kept.append([{"start": s, "end": e} for s, e in stays])
            columns = list(batch.columns[:width])
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, kind)], [f.name for f in fields])

    return joined.mapInArrow(run, T.StructType(fields))


def _rest(length: int, cuts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the spans ``cuts`` leave of 0 to ``length``."""
    rest, at = [], 0
    for start, end in sorted(cuts):
        if start > at:
            rest.append((at, start))
        at = max(at, end)
    return [*rest, (at, length)] if at < length else rest
