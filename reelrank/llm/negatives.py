"""Hard negatives: rows of another label that are nearly as close to an anchor as its
positives are.

Each positive accepts negatives in a window of scores below its own, and the windows
overlap. Their upper limits cut the scores into slots that don't, so every row belongs
to one slot, and each task keeps only the best few rows of each. The best rows of a
window are then the first ones below its limit, going down from slot to slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import stored
from reelrank.llm.vectors import NO_ID, Shortlists, best, by_length, finite_vector, first_of_equal, ids_of, query_blocks, scan

_ROWS_AT_ONCE = 1024
_LOWEST, _HIGHEST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of the rows of two integer matrices. Those beyond the range of a
    64-bit integer count as its end."""
    most = a.shape[1] * int(np.abs(a.astype(np.float64)).max(initial=0)) * int(np.abs(b.astype(np.float64)).max(initial=0))
    if most < 1 << 53:
        kind = np.float32 if most < 1 << 24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, _LOWEST, _HIGHEST).astype(np.int64)


def hard_negatives(df: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", scale: int = 256) -> DataFrame:
    """For each row that is an anchor and each of its ``positives`` closest rows of the
    same label: the first ``negatives`` rows of other labels that score at least half
    as much as the positive, and at most 95 % of it.

    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down. Higher scores come first, then smaller ids; rows without
    an id come last. Rows with a null label or vector, or with a null or non-finite
    component, take no part, and vectors of different lengths never meet. An anchor is
    never its own positive, but rows that repeat its id are. An empty table gives an
    empty result.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.
    """
    usable = finite_vector(vector_col) & F.col(label_col).isNotNull()
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = df.where(usable).select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
                                   whole.alias("vector"), anchors.alias("wanted"))
    results = [_mined(rows.drop("wanted"), block, positives, negatives)
               for block in query_blocks(rows.where("wanted").drop("wanted"))]
    return reduce(DataFrame.union, results)


def _mined(rows: DataFrame, block: pa.Table, positives: int, negatives: int) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(block)
    score = F.col("score")
    # 95 % rounded down and half rounded up, in whole numbers. Nothing fits below a negative score.
    upper = score - F.expr("score div 20 + int(score % 20 > 0)")
    close = best(scan(rows, lambda batches: _same_label(batches, sent.value, positives + 1), "bigint", _ROWS_AT_ONCE), positives)
    close = stored(close.where("score >= 0").withColumn("upper", upper).withColumn("lower", F.expr("score div 2 + score % 2")), "positives")
    # At most ``positives`` rows for each anchor of the block.
    limits = rows.sparkSession.sparkContext.broadcast(close.select("query", "rank", "upper", "lower").toArrow())
    found = best(scan(rows, lambda batches: _other_labels(batches, sent.value, limits.value, positives, negatives), "bigint", _ROWS_AT_ONCE), negatives)
    row = F.struct((-score).alias("down"), F.coalesce("id", F.lit(NO_ID)).alias("id"))
    slots = found.groupBy("query").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    inside = F.filter("rows", lambda r: (-r["down"] <= F.col("upper")) & (-r["down"] >= F.col("lower")))
    mined = close.join(slots, "query").select("query_id", "id", "score", F.posexplode(F.slice(inside, 1, negatives)).alias("place", "row"))
    return stored(mined.select(
        F.col("query_id").alias("anchor_id"), F.col("id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
        F.when(F.col("row.id") != NO_ID, F.col("row.id")).alias("negative_id"), F.col("score").alias("positive_score"),
        (-F.col("row.down")).alias("negative_score")), "negatives")


class _Anchors:
    """Anchors of one vector length, with numbers for their labels."""

    def __init__(self, block: pa.Table, places: np.ndarray, matrix: np.ndarray):
        self.numbers, self.ids = (ids_of(block[c])[places] for c in ("query", "id"))
        self.matrix = matrix
        labels = block["label"].to_numpy()[places]
        self.codes = {label: i for i, label in enumerate(np.unique(labels))}
        self.labels = self.coded(labels)

    def coded(self, labels: np.ndarray) -> np.ndarray:
        """The numbers of ``labels``, the same for all that no anchor has."""
        return np.fromiter((self.codes.get(label, -1) for label in labels), np.int64, len(labels))


def _meetings(batches: Iterator[pa.RecordBatch], asked: dict[int, _Anchors], most: int) -> Iterator[tuple[_Anchors, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors with ids, vectors and label numbers of rows to compare them with."""
    for batch in batches:
        for places, matrix in by_length(batch.column(2)):
            anchors = asked.get(matrix.shape[1])
            if anchors:
                ids, labels = ids_of(batch.column(0))[places], anchors.coded(batch.column(1).to_numpy(zero_copy_only=False)[places])
                kept = first_of_equal(ids, np.column_stack((matrix, labels)), most)
                yield anchors, ids[kept], matrix[kept], labels[kept]


def _same_label(batches: Iterator[pa.RecordBatch], block: pa.Table, most: int) -> Iterator[tuple]:
    """The ``most`` closest rows of each anchor's own label, the anchor among them."""
    asked = {matrix.shape[1]: _Anchors(block, places, matrix) for places, matrix in by_length(block["vector"])}
    found = {length: Shortlists(len(anchors.ids), most, np.int64) for length, anchors in asked.items()}
    for anchors, ids, matrix, labels in _meetings(batches, asked, most):
        lists = found[matrix.shape[1]]
        for label in np.unique(labels[labels >= 0]):
            mine, theirs = np.flatnonzero(anchors.labels == label), np.flatnonzero(labels == label)
            scores = inner_products(anchors.matrix[mine], matrix[theirs])
            needed = lists.needed[mine]
            if len(theirs) > most:
                needed = np.maximum(needed, np.partition(scores, -most, axis=1)[:, -most])
            a, r = np.nonzero(scores >= needed[:, None])
            own = (anchors.ids[mine[a]] == ids[theirs[r]]) & (anchors.matrix[mine[a]] == matrix[theirs[r]]).all(axis=1)
            lists.add(mine[a], scores[a, r], ids[theirs[r]], own)
    for length, anchors in asked.items():
        anchor, score, ids, own = found[length].entries
        yield anchors.numbers[anchor], anchors.ids[anchor], np.zeros(len(anchor), np.int64), score, ids, own


def _other_labels(batches: Iterator[pa.RecordBatch], block: pa.Table, limits: pa.Table, positives: int, most: int) -> Iterator[tuple]:
    """The ``most`` best rows of other labels in each slot of each anchor."""
    asked, slots = {}, {}
    numbers = block["query"].to_numpy()
    order = np.argsort(numbers)
    place = order[np.searchsorted(numbers, limits["query"].to_numpy(), sorter=order)], limits["rank"].to_numpy() - 1
    # Slots go down to the next limit, or to what their own positive still accepts.
    top, least = np.full((len(numbers), positives + 1), -1), np.zeros((len(numbers), positives), np.int64)
    top[place], least[place] = limits["upper"].to_numpy(), limits["lower"].to_numpy()
    least = np.maximum(least, top[:, 1:] + 1)
    for places, matrix in by_length(block["vector"]):
        asked[matrix.shape[1]] = _Anchors(block, places, matrix)
        slots[matrix.shape[1]] = top[places], least[places], Shortlists(len(places) * positives, most, np.int64)
    for anchors, ids, matrix, labels in _meetings(batches, asked, most):
        top, least, lists = slots[matrix.shape[1]]
        for start in range(0, len(top), _ROWS_AT_ONCE):
            part = slice(start, start + _ROWS_AT_ONCE)
            scores = inner_products(anchors.matrix[part], matrix)
            scores[anchors.labels[part, None] == labels] = _LOWEST
            for slot in range(positives):
                needed = np.maximum(least[part, slot], lists.needed[slot::positives][part])
                a, r = np.nonzero((scores >= needed[:, None]) & (scores <= top[part, slot, None]))
                lists.add((a + start) * positives + slot, scores[a, r], ids[r], np.zeros(len(a), bool))
    for length, anchors in asked.items():
        slot, score, ids, own = slots[length][2].entries
        yield anchors.numbers[slot // positives], anchors.ids[slot // positives], slot % positives, score, ids, own
