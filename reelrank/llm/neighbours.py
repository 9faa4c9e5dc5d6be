"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard transforms with random signs rotate a unit vector; the axis that it then
lies nearest to, with its direction, is its cell. Near vectors often share a cell, or
lie in cells next to each other, so a query looks into its nearest cells in each of
several tables and compares itself exactly with all vectors there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import stored
from reelrank.llm.vectors import Shortlists, best, by_length, finite_vector, first_of_equal, ids_of, query_blocks, scan

_ROTATIONS, _SEED = 3, 11
_ROWS_AT_ONCE = 2048
# Rounding of a matrix product: scores this close are compared exactly.
_NEARLY = 1e-9


def unit_vectors(matrix: np.ndarray) -> np.ndarray:
    """Rows of length one. Huge and tiny components neither overflow nor vanish."""
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def rotated(units: np.ndarray, table: int) -> np.ndarray:
    """How far each vector reaches towards every signed axis after the table's
    rotation: first the positive directions, then the negative ones."""
    width = 1 << (units.shape[1] - 1).bit_length()
    rng = np.random.default_rng((_SEED, table, width))
    x = np.zeros((width, len(units)), np.float32)
    x[:units.shape[1]] = units.T
    for _ in range(_ROTATIONS):
        x *= rng.choice(np.array([-1, 1], np.float32), (width, 1))
        step = 1
        while step < width:
            first, second = x.reshape(-1, 2, step, len(units)).swapaxes(0, 1)
            x = np.stack((first + second, first - second), axis=1).reshape(x.shape)
            step *= 2
        x /= np.float32(width**0.5)
    return np.concatenate((x, -x)).T


@dataclass
class _Queries:
    """Queries of one length: which cells of each table they look into."""

    numbers: np.ndarray
    ids: np.ndarray
    units: np.ndarray
    probed: list[np.ndarray]
    found: Shortlists

    @classmethod
    def of(cls, numbers: np.ndarray, ids: np.ndarray, units: np.ndarray, tables: int, probes: int | None, k: int) -> _Queries:
        probed = []
        for table in range(tables):
            reach = rotated(units, table)
            looks = np.zeros(reach.shape, bool)
            np.put_along_axis(looks, np.argsort(-reach, axis=1, kind="stable")[:, :probes], True, axis=1)
            probed.append(looks)
        return cls(numbers, ids, units, probed, Shortlists(len(ids), k + 1))

    def meet(self, ids: np.ndarray, units: np.ndarray) -> None:
        """Compare the queries with the rows in their cells, each pair once."""
        seen = np.empty(0, np.int64)
        for table, probed in enumerate(self.probed):
            met, cells = [np.empty((2, 0), np.int64)], rotated(units, table).argmax(axis=1)
            for cell in np.unique(cells):
                rows, queries = np.flatnonzero(cells == cell), np.flatnonzero(probed[:, cell])
                if not len(queries):
                    continue
                near = self.units[queries] @ units[rows].T
                needed = self.found.needed[queries]
                if len(rows) > self.found.most:
                    needed = np.maximum(needed, np.partition(near, -self.found.most, axis=1)[:, -self.found.most])
                q, r = np.nonzero(near >= needed[:, None] - _NEARLY)
                met.append(np.stack((queries[q], rows[r])))
            q, r = np.concatenate(met, axis=1)
            # Pairs that met in an earlier table are known already.
            pairs = q * len(ids) + r
            new = ~np.isin(pairs, seen)
            q, r, seen = q[new], r[new], np.concatenate((seen, pairs[new]))
            scores = (self.units[q] * units[r]).sum(axis=1)
            own = (self.ids[q] == ids[r]) & (self.units[q] == units[r]).all(axis=1)
            self.found.add(q, scores, ids[r], own)


def nearest(df: DataFrame, wanted: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = 8, probes: int = 12) -> DataFrame:
    """The ``k`` rows found nearest to each row that is ``wanted``: ``query_id``,
    ``rank``, ``id`` and ``score`` (the cosine).

    Each query looks into its ``probes`` nearest cells in each of ``tables`` tables;
    more of either find more of the true neighbours and cost more. A query that finds
    fewer than ``k`` this way is compared with all rows. Of equally near rows, those
    with smaller ids come first and those without an id last. Vectors that are null,
    zero, or hold a null or non-finite component take no part, and vectors of different
    lengths never meet. A query is never its own neighbour, but rows that repeat its id
    are. An empty table gives an empty result.
    """
    usable = finite_vector(vector_col) & F.exists(vector_col, lambda x: x != 0)
    rows = df.where(usable).select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), wanted.alias("wanted"))
    queries = rows.where("wanted").select("id", "vector")
    results = []
    for block in query_blocks(queries):
        found = stored(_found(rows, block, k, tables, probes), "neighbours")
        full = found.where(F.col("rank") == k).select("query").toArrow()["query"]
        short = block.filter(pc.invert(pc.is_in(block["query"], full.combine_chunks())))
        if len(short):
            exact = stored(_found(rows, short, k, 1, None), "neighbours")
            found = found.join(exact, "query", "left_anti").unionByName(exact)
        results.append(found)
    return reduce(DataFrame.union, results).select("query_id", "rank", "id", "score")


def _found(rows: DataFrame, block: pa.Table, k: int, tables: int, probes: int | None) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        asked = {}
        for places, matrix in by_length(sent.value["vector"]):
            numbers, ids = (ids_of(sent.value[c])[places] for c in ("query", "id"))
            asked[matrix.shape[1]] = _Queries.of(numbers, ids, unit_vectors(matrix), tables, probes, k)
        for batch in batches:
            for places, matrix in by_length(batch.column(1)):
                if matrix.shape[1] in asked:
                    ids, units = ids_of(batch.column(0))[places], unit_vectors(matrix)
                    kept = first_of_equal(ids, units, k + 1)
                    asked[matrix.shape[1]].meet(ids[kept], units[kept])
        for queries in asked.values():
            query, score, ids, own = queries.found.entries
            yield queries.numbers[query], queries.ids[query], np.zeros(len(query), np.int64), score, ids, own

    return best(scan(rows.select("id", "vector"), search, "double", _ROWS_AT_ONCE), k)
