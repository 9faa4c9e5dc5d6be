"""Document fingerprints that stay close when a text is edited.

Every triplet of bytes (each with the second and fourth after it, which tells
texts of one language apart better than neighbours do) is hashed into one of 512
buckets. The digest holds two
bits for each bucket, telling in which quartile of all buckets its count lies,
and the text's length on a logarithmic scale. Copies have equal digests, and the
more text two documents share, the fewer buckets change quartile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelrank.llm.common import small_batches

BUCKETS = 512
# Cost of a bucket moving by 0 to 3 quartiles, and its mean for unrelated texts.
_STEP_COST = np.array([0, 1, 2, 6])
_UNRELATED = BUCKETS * (6 * 1 + 4 * 2 + 2 * 6) / 16
_LENGTH_COST = 4
_PIECE = 1 << 20


def digest(text: str | None) -> str:
    """The fingerprint of one text, as hexadecimal digits; null counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(len(data) - 4, 0), _PIECE):
        piece = data[at:at + _PIECE + 4].astype(np.uint32)
        mixed = piece[:-4] * np.uint32(0x9E3779B1) + piece[2:-2] * np.uint32(0x85EBCA77) + piece[4:] * np.uint32(0xC2B2AE3D)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
        counts += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(8 * math.log2(len(data) + 1)))
    return f"{length:02x}" + packed.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """How alike two digests are: 1 for equal ones, about 0 for unrelated texts."""
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    steps = [np.abs((x[1:] >> s & 3).astype(np.int8) - (y[1:] >> s & 3).astype(np.int8)) for s in (0, 2, 4, 6)]
    cost = _STEP_COST[np.concatenate(steps)].sum() + _LENGTH_COST * abs(int(x[0]) - int(y[0])) / 8
    return max(0.0, 1.0 - float(cost) / _UNRELATED)


def with_digests(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text
    column to the name of its digest. Other columns and all rows stay; a null
    text has the fingerprint of an empty one."""
    fields = [T.StructField(columns[f.name], T.StringType()) if f.name in columns else f for f in df.schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            arrays = [pa.array([digest(t.as_py()) for t in batch.column(i)], pa.string()) if name in columns
                      else batch.column(i) for i, name in enumerate(batch.schema.names)]
            yield pa.RecordBatch.from_arrays(arrays, [columns.get(n, n) for n in batch.schema.names])

    return df.mapInArrow(run, T.StructType(fields))


def with_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add columns that compare two digest columns each: ``pairs`` maps a new
    column to the two it compares. It is null where a digest is missing."""
    schema = T.StructType([*df.schema.fields, *(T.StructField(n, T.DoubleType()) for n in pairs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            more = [pa.array([None if x is None or y is None else likeness(x, y)
                              for x, y in zip(batch.column(a).to_pylist(), batch.column(b).to_pylist(), strict=True)],
                             pa.float64()) for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, *pairs])

    return df.mapInArrow(run, schema)
