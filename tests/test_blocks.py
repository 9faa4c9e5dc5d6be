"""Work in blocks: the same results as plain loops, and little data on the way."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelrank.operators import model as M
from reelrank.operators.ratings import first_spans


@pytest.mark.parametrize("copies", [1, 30])
def test_best_of_blocks_equals_brute_force(monkeypatch, copies):
    """Features made up for the test; with copies, many movies get the same score."""
    monkeypatch.setattr(M, "SCORED_AT_ONCE", 16)
    monkeypatch.setattr(M, "OFFERED_AT_ONCE", 64)
    rng = np.random.default_rng(copies)
    users, movies = rng.random((50, 6)).astype(np.float32), np.repeat(rng.gamma(1, size=(600 // copies, 6)), copies, axis=0).astype(np.float32)
    user_ids, movie_ids = np.arange(50) * 3, np.arange(600) * 2
    by, barred = rng.integers(0, 150, 20_000), rng.integers(0, 1200, 20_000)
    side = lambda ids, features, **more: pd.DataFrame({"ids": [ids], "features": [features.ravel()], **more})
    got = M._best_of_blocks(side(user_ids, users, by=[by], barred=[barred]), side(movie_ids, movies), 7)
    out, scores = set(zip(by.tolist(), barred.tolist())), np.zeros((50, 600))
    for mine, theirs in zip(users.T.astype(np.float64), movies.T.astype(np.float64)):
        scores += mine[:, None] * theirs
    expected = []
    for user, row in zip(user_ids.tolist(), scores.astype(np.float32)):
        free = [(-s, m) for s, m in zip(row.tolist(), movie_ids.tolist()) if (user, m) not in out]
        expected += [(user, m, -s) for s, m in sorted(free)[:7]]
    assert list(got.itertuples(index=False, name=None)) == expected


def test_features_travel_few_times():
    """With 600,000 users and 1,200,000 movies of 80 bytes: less than 10 GB."""
    users, movies = 600_000, 1_200_000
    assert 80 * (users * (1 + movies // M.MOVIES_AT_ONCE) + movies * (1 + users // M.USERS_AT_ONCE)) < 10e9


def test_scored_pairs_carry_no_features(spark):
    data = spark.createDataFrame([(u, m, float(1 + (u + m) % 5)) for u in range(1, 21) for m in range(1, 16)], "user_id int, movie_id bigint, rating float")
    scored = M.predict(M.train_als(data, M.AlsPreset(3, 2, 0.1)), data)
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString()
    assert scored.columns == [*data.columns, "prediction"] and scored.count() == 300


def test_spans_of_first_ratings(spark):
    rows = [(1, 1, 4.0, 5), (1, 1, 4.0, 25), (1, 1, 2.0, 20), (2, 1, 3.0, 10), (2, 2, 3.0, 30)]
    typed = spark.createDataFrame(rows, "user_id int, movie_id bigint, rating float, ts bigint")
    spans = {tuple(r) for r in first_spans(typed, [10, 20, 30]).collect()}
    assert spans == {(1, 1, 4.0, 0, 0), (1, 1, 2.0, 2, 0), (2, 1, 3.0, 1, 1), (2, 2, 3.0, 3, 3)}
