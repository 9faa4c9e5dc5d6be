"""Byte-level BPE encoding of texts of any length, and decoding.

Long texts are cut into overlapping chunks, which are split into pre-tokens in
parallel. A split that starts in the middle of a text may be wrong at first, but
once it shares a boundary with the split that comes from the left, the two agree
from there on. Chunks are joined at such boundaries, and the pieces are encoded.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.common import small_batches

# How the published rank files split text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a ``.tiktoken`` rank file, without special tokens."""
    with open(ranks_path, "rb") as handle:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, handle)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, start: int, end: int, pattern: str = SPLIT_PATTERN) -> list[int]:
    """Where pre-tokens begin if ``text`` is split from ``start`` on, as far as
    the first one at or after ``end``."""
    found = []
    for match in regex.compile(pattern).finditer(text, start):
        found.append(match.start())
        if match.start() >= end:
            return found
    return [*found, len(text)]


def encode(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 1 << 15,
           overlap_chars: int = 1 << 10, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers) of every row of ``df``.

    Texts of at most ``chunk_chars`` are one chunk and are encoded where they lie.
    A null text has no ids. Rows that repeat an id and its text appear once if
    the text is longer than a chunk, with equal ids, joined to each copy.
    """
    rows = df.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    short = rows.where(F.length("text") <= chunk_chars)
    long = rows.where(F.length("text") > chunk_chars)
    copies = long.groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"))
    pieces = _encoded(_stitched(long.dropDuplicates(["doc_id", "text_key"]), kind, chunk_chars, overlap_chars, pattern),
                      kind, ranks_path, pattern)
    whole = (pieces.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "ids"))).alias("parts"))
             .select("_id", "_key", F.expr("array_join(transform(parts, p -> hex(p.ids)), '')").alias("hexed")))
    joined = (copies.join(whole, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
              .select("doc_id", "text_key", F.unhex("hexed").alias("ids"), F.explode(F.sequence(F.lit(1), F.col("copies"))))
              .drop("col"))
    one_chunk = _encoded(short.select("doc_id", "text_key", F.lit(0).cast("bigint").alias("place"), "text"), kind, ranks_path, pattern)
    every = one_chunk.select("doc_id", "text_key", "ids").union(joined)
    return every.select("doc_id", "text_key", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


def _stitched(rows: DataFrame, kind: str, size: int, overlap: int, pattern: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``place`` and ``text`` of pieces that begin and
    end at boundaries of the whole text's split."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for i in range(batch.num_rows):
                text = batch.column(2)[i].as_py()
                for at in range(0, len(text), size):
                    # One character more shows whether white space ends here.
                    part = text[at:at + size + overlap + 1]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[i:i + 1], batch.column(1)[i:i + 1], pa.array([at], pa.int64()), pa.array([part], pa.string())],
                        ["doc_id", "text_key", "place", "text"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            heads, tails = [], []
            for part, place in zip(batch.column(3).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found = np.array(boundaries(part, 0, len(part), pattern))
                # The end of the part may cut a pre-token or white space short.
                found = found[found < len(part) - 1] + place
                heads.append(found[found < place + overlap])
                tails.append(found[found >= place + size])
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, lists), pa.array(tails, lists)],
                                             [*batch.schema.names, "head", "tail"])

    columns = f"doc_id {kind}, text_key bigint, place bigint, text string"
    chunks = (rows.mapInArrow(cut, columns).repartition("doc_id", "text_key", "place")
              .mapInArrow(split, f"{columns}, head array<bigint>, tail array<bigint>"))
    # A text's chunks are as many as its length asks for: one document bounds them.
    along = Window.partitionBy("doc_id", "text_key").orderBy("place")
    sync = F.array_min(F.array_intersect("head", F.lag("tail").over(along)))
    begun = chunks.withColumn("start", F.when(F.col("place") == 0, 0).otherwise(sync))
    whole = Window.partitionBy("doc_id", "text_key")
    met = (begun.withColumn("stop", F.lead("start").over(along))
           .withColumn("parted", F.max(F.col("start").isNull()).over(whole)))
    pieces = met.where("not parted").select(
        "doc_id", "text_key", F.col("start").cast("bigint").alias("place"),
        F.expr("substring(text, int(start - place) + 1, int(coalesce(stop, place + length(text)) - start))").alias("text"))
    # Two splits that never meet, as inside a word longer than the overlap: such
    # a text is put together again and split as a whole.
    parts = F.array_sort(F.collect_list(F.struct("place", "text")))
    entire = met.where("parted").groupBy("doc_id", "text_key").agg(parts.alias("parts")).select(
        "doc_id", "text_key", F.lit(0).cast("bigint").alias("place"),
        F.expr(f"array_join(transform(parts, p -> substring(p.text, 1, {size})), '')").alias("text"))
    return pieces.union(entire).repartition("doc_id", "text_key", "place")


def _encoded(pieces: DataFrame, kind: str, ranks_path: str, pattern: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoding(ranks_path, pattern).encode_ordinary
        for batch in small_batches(batches):
            ids = [np.array(encode_text(t.as_py()), "<u4").tobytes() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], ["doc_id", "text_key", "place", "ids"])

    return pieces.mapInArrow(run, f"doc_id {kind}, text_key bigint, place bigint, ids binary")


def decode(df: DataFrame, ranks_path: str, ids_col: str = "ids", name: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with ``name``: the bytes that the ids in ``ids_col`` stand for, one
    token's after another's. Null ids give null."""
    place = df.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = encoding(ranks_path, pattern).decode_bytes
        for batch in small_batches(batches):
            out = [None if b is None else decode_ids(np.frombuffer(b, "<u4").tolist()) for b in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, T.BinaryType())]))
