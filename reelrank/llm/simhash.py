"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set where more than half of a document's word shingles have
it set in their hash, so similar texts differ in few bits. Fingerprints are split
into more blocks than bits may differ; close pairs then share several whole
blocks, are brought together by them, and are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import free_names, small_batches, stored
from reelrank.llm.components import connected_components

_SEED = 42
_PIECE = 1 << 16
_FEW = 2048


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; a text without words has 0.

    Words are runs of anything but ASCII whitespace, with A-Z in lower case. A
    text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[min(shingle_words, len(words)) - 1:]
    votes, count, hashed = np.zeros(64, np.int64), len(last), xxhash.xxh64_digest
    for at in range(0, count, _PIECE):
        digests = b"".join([hashed(joined[s:e - 1], _SEED) for s, e in zip(starts[at:at + _PIECE], last[at:at + _PIECE])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def with_simhash(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed bigint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. Rows that repeat an
    id, and rows without an id, are compared like all others; null ids never
    become a ``component_id`` unless a component has no other. An empty table
    gives an empty result.
    """
    prints = stored(with_simhash(df, id_col, text_col, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labelled = _with_component(classes, max_bits)
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = labelled.join(firsts, "component").select("fingerprint", "component_id")
    return (prints.join(members, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def _with_component(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes``, a row for each ``fingerprint``, with a ``component`` that linked ones share."""
    roots = connected_components(close_pairs(classes.select("fingerprint"), max_bits))
    return (classes.join(roots, classes.fingerprint == roots.node, "left")
            .select(*classes.columns, F.coalesce("component", "fingerprint").alias("component")))


def one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates, unchanged: the one with the lowest
    id (null ids last), then the lowest hash of its text; of equal ones, any."""
    keyed = df.select(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key")).alias("row"),
                      F.col(text_col))
    prints = stored(with_simhash(keyed, "row", text_col, shingle_words).withColumnRenamed("doc_id", "row"), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("row").alias("first"))
    firsts = _with_component(classes, max_bits).groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    same_id, same_text, times = names = free_names(df, "id", "key", "times")
    rows = prints.groupBy("row.id", "row.key").agg(F.count("*")).toDF(*names)
    chosen = stored(rows.join(firsts, F.col(same_id).eqNullSafe(F.col("id")) & (F.col(same_text) == F.col("key")), "left_semi"), "firsts")
    kept = df.join(chosen, F.col(id_col).eqNullSafe(F.col(same_id)) & (F.xxhash64(text_col) == F.col(same_text)))
    # Only rows that repeat are brought together.
    return (kept.where(F.col(times) == 1).unionByName(kept.where(F.col(times) > 1).dropDuplicates([same_id, same_text])).select(*df.columns))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (the one column
    of ``prints``, bigint) that are at most ``max_bits`` apart.

    Bits are cut into ``max_bits + 4`` blocks. Two close fingerprints agree in at
    least four of them, so they meet under the key made of those four. Only as
    many links are returned as it takes to connect what a key brings together,
    not all pairs.
    """
    blocks = [sum(1 << int(b) for b in bits) for bits in np.array_split(np.arange(64), max_bits + 4)]
    masks = [sum(chosen) for chosen in combinations(blocks, 4)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col(prints.columns[0])
    keys = F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            held_keys = np.concatenate((held_keys, batch.column(0).to_numpy()))
            held = np.concatenate((held, batch.column(1).to_numpy().view(np.uint64)))
            if not len(held_keys) or held_keys[0] == held_keys[-1]:
                continue
            open_from = int(np.searchsorted(held_keys, held_keys[-1]))
            yield _links(held_keys[:open_from], held[:open_from], max_bits)
            held_keys, held = held_keys[open_from:], held[open_from:]
        yield _links(held_keys, held, max_bits)

    return (prints.select(F.explode(keys).alias("key"), value.alias("fingerprint"))
            .repartition("key").sortWithinPartitions("key").mapInArrow(run, "a bigint, b bigint").distinct())


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
    found = [np.empty((0, 2), np.uint64)]
    pairs = starts[ends - starts == 2]
    near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits if len(pairs) else np.empty(0, bool)
    found.append(np.stack((prints[pairs][near], prints[pairs + 1][near]), axis=1) if len(pairs) else found[0])
    for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
        found.extend(_connect(prints[s:e], (1 << 64) - 1, max_bits))
    links = np.concatenate(found).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _connect(prints: np.ndarray, free: int, max_bits: int) -> list[np.ndarray]:
    """Links that connect the close ones among ``prints``, which may differ in
    the ``free`` bits. Many are first split by blocks of those bits once more."""
    bits = [b for b in range(64) if free >> b & 1]
    if len(prints) > _FEW and len(bits) > 4 * (max_bits + 1):
        found = []
        for part in np.array_split(bits, max_bits + 1):
            mask = sum(1 << int(b) for b in part)
            order = np.argsort(prints & np.uint64(mask), kind="stable")
            ranked = prints[order]
            cuts = np.flatnonzero(np.diff(ranked & np.uint64(mask))) + 1
            for group in np.split(ranked, cuts):
                if len(group) > 1:
                    found.extend(_connect(group, free & ~mask, max_bits))
        return found
    found, rest, waiting = [], prints, []
    while len(rest):
        if waiting:
            seed = waiting.pop()
        else:
            seed, rest = rest[-1], rest[:-1]
        near = np.bitwise_count(rest ^ seed) <= max_bits
        if near.any():
            met, rest = rest[near], rest[~near]
            found.append(np.stack((np.full(len(met), seed, np.uint64), met), axis=1))
            waiting.extend(met)
    return found
