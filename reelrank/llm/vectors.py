"""Compare a set of query vectors with all rows of a table.

Queries travel to the rows, never the other way: blocks of a bounded number of queries
are sent to every task, which reads its rows where they lie and keeps only the best few
for each query. No row is shuffled, so no common vector or label can fill a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import small_batches, stored

# Queries that one pass over the table answers: 1 MB for vectors of 64 doubles.
QUERIES_AT_ONCE = 2048
# Stands for a missing id, which comes last among equals.
NO_ID = (1 << 63) - 1


def finite_vector(column: str) -> Column:
    """True for an array of numbers with neither nulls nor infinite or undefined ones."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def query_blocks(queries: DataFrame, at_once: int = QUERIES_AT_ONCE) -> Iterator[pa.Table]:
    """The rows of ``queries`` with a number for each, ``query``, in blocks of about ``at_once``."""
    numbered = stored(queries.withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks = 1 + numbered.count() // at_once
    for i in range(blocks):
        yield numbered.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == i).toArrow()


def by_length(vectors: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length that ``vectors`` have: the places of those vectors, and a matrix of them."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)


def ids_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of ids, with ``NO_ID`` for nulls."""
    return column.fill_null(NO_ID).to_numpy()


def first_of_equal(ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Places of ``rows`` in order of their ids, without those that equal ``most`` rows
    with smaller ids: equal rows are equally near to everything."""
    order = np.argsort(ids, kind="stable")
    whole = np.ascontiguousarray(rows[order]).view(np.dtype((np.void, rows.dtype.itemsize * rows.shape[1]))).ravel()
    number = np.unique(whole, return_inverse=True)[1]
    by_number = np.argsort(number, kind="stable")
    return order[np.sort(by_number[_place_in_group(number[by_number]) < most])]


def _place_in_group(sorted_groups: np.ndarray) -> np.ndarray:
    """How many equal entries stand before each entry."""
    starts = np.flatnonzero(np.concatenate(([True], sorted_groups[1:] != sorted_groups[:-1])))
    return np.arange(len(sorted_groups)) - np.repeat(starts, np.diff(np.append(starts, len(sorted_groups))))


class Shortlists:
    """The ``most`` best entries of each of ``lists`` lists: highest score first, then smallest id."""

    def __init__(self, lists: int, most: int, kind: type = np.float64):
        self.most = most
        lowest = -np.inf if kind is np.float64 else np.iinfo(kind).min
        # The score that an entry needs to enter a list; lower ones never do.
        self.needed = np.full(lists, lowest, kind)
        self.entries = (np.empty(0, np.int64), np.empty(0, kind), np.empty(0, np.int64), np.empty(0, bool))

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray, own: np.ndarray) -> None:
        """Offer entries; ``own`` marks those that equal the query itself."""
        both = [np.concatenate(pair) for pair in zip(self.entries, (lists, scores, ids, own), strict=True)]
        order = np.lexsort((both[2], -both[1], both[0]))
        place = _place_in_group(both[0][order])
        self.entries = tuple(column[order[place < self.most]] for column in both)
        last = order[place == self.most - 1]
        self.needed[both[0][last]] = both[1][last]


def scan(rows: DataFrame, search: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], score: str, batch_rows: int) -> DataFrame:
    """What ``search`` finds in each partition of ``rows``: the query's number and id,
    a list of that query, and an entry's score, id and whether it equals the query."""
    names = ["query", "query_id", "list", "score", "id", "own"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in search(small_batches(batches, batch_rows)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return rows.mapInArrow(run, f"query bigint, query_id bigint, list bigint, score {score}, id bigint, own boolean")


def best(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best entries of each list without the query itself, with their ``rank``.

    A query meets itself once, as an entry with its id and content. Rows that are
    wholly equal can stand for each other, so the first such entry is left out.
    """
    order = Window.partitionBy("query", "list").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most + 1)
    met = F.sum(F.col("own").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ranked = ranked.withColumn("met", met).where(~(F.col("own") & (F.col("met") == 1)))
    rank = F.col("place") - F.least("met", F.lit(1))
    return ranked.where(rank <= most).select("query", "query_id", "list", rank.cast("int").alias("rank"), "score",
                                             F.when(F.col("id") != NO_ID, F.col("id")).alias("id"))
