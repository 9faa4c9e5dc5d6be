"""Neighbour search and hard negatives against comparisons of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm.negatives import hard_negatives, inner_products
from reelrank.llm.neighbours import nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def made_up_rows(n=1500, dims=32):
    """Random vectors with one very common vector, a hot label, and odd rows."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=dims).astype(np.float32) / 8], int(rng.integers(4))) for i in range(n)]
    common = rows[1][1]
    rows = [(i, common if i % 3 == 0 else v, 1 if i % 3 == 0 else label) for i, v, label in rows]
    odd = [(5000, None, 1), (5050, [0.0] * dims, 1), (5051, [math.nan] * dims, 2), (5052, [None] * dims, 2), (5100, common[:7], 3),
           (50, rows[50][1], 2), (None, rows[7][1], 3), (5053, rows[11][1], None), (5054, [], 1)]
    return rows + odd


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


def test_neighbours_are_nearly_all_found_and_exactly_scored(spark):
    rows = made_up_rows()
    found = nearest(spark.createDataFrame(rows, SCHEMA).repartition(7), F.col("vec_id") % 50 == 0).collect()
    good = [r for r in usable(rows) if any(r[1]) and len(r[1]) == 32]
    units = np.array([r[1] for r in good], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    met = total = 0
    for i, query in enumerate(good):
        if query[0] is None or query[0] % 50:
            continue
        scores = (units * units[i]).sum(axis=1)
        order = sorted((j for j in range(len(good)) if j != i), key=lambda j: (-round(scores[j], 12), good[j][0] is None, good[j][0] or 0))[:5]
        wanted = {(good[j][0], round(scores[j], 9)) for j in order}
        mine = {(r["id"], round(r["score"], 9)) for r in found if r["query_id"] == query[0]}
        met += len(wanted & mine)
        total += len(wanted)
    assert met >= 0.9 * total
    assert sorted(r["rank"] for r in found if r["query_id"] == 100) == [1, 2, 3, 4, 5]
    assert not [r for r in found if r["query_id"] in (5050, 5100)]
    # A third of the rows equal query 150: the smallest ids stand for them.
    assert [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 150] == [0, 1, 3, 6, 9]


def test_few_rows_are_all_found(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)], 0) for i in range(4)], SCHEMA)
    assert [r["id"] for r in nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2, 3]
    assert nearest(df.where("false"), F.col("vec_id") == 0).count() == 0


def all_pairs(rows, positives=5, negatives=3):
    plain = [(r[0], np.floor(256 * np.array(r[1], np.float64)).astype(np.int64), r[2]) for r in usable(rows) if r[2] is not None]
    order = lambda pair: (-pair[1], pair[0] is None, pair[0] or 0)
    found = set()
    for i, (anchor, vector, label) in enumerate(plain):
        if anchor is None or anchor % 50:
            continue
        others = [(r[0], int(vector @ r[1]), r[2]) for j, r in enumerate(plain) if j != i and len(r[1]) == len(vector)]
        for positive in sorted((o for o in others if o[2] == label), key=order)[:positives]:
            window = [o for o in others if o[2] != label and 50 * positive[1] <= 100 * o[1] <= 95 * positive[1]]
            for rank, negative in enumerate(sorted(window, key=order)[:negatives], 1):
                found.add((anchor, positive[0], rank, negative[0], positive[1], negative[1]))
    return found


def test_negatives_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    df = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(7), F.col("vec_id") % 50 == 0)
    got = [tuple(r) for r in df.collect()]
    wanted = all_pairs(rows)
    assert len(wanted) > 300
    assert set(got) == wanted


@pytest.mark.parametrize("size", [3, 10**6, 10**9])
def test_products_of_large_numbers_are_exact(size):
    a, b = np.random.default_rng(1).integers(-size, size, (2, 4, 9))
    exact = [[sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for q in b] for p in a]
    assert inner_products(a, b).tolist() == [[max(-2**63 + 2, min(2**63 - 1, v)) for v in row] for row in exact]


def test_no_rows_have_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
