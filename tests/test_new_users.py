"""Features for new users, and tests on later years."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from reelrank.operators import model as M


def test_new_features_are_the_best_non_negative_ones(spark):
    rng = np.random.default_rng(2)
    rows = [(int(u), int(m), float(rng.integers(1, 11)) / 2) for u in range(40) for m in rng.choice(30, 12, replace=False)]
    model = M.train_als(spark.createDataFrame(rows, "user_id int, movie_id bigint, rating float"), M.AlsPreset(rank=5, max_iter=5, reg_param=0.1))
    movies = {r.id: np.array(r.features, np.float64) for r in model.itemFactors.collect()}
    own = [(900, 1, 5.0), (900, 1, 5.0), (900, 2, 1.0), (900, 777, 3.0), (901, 3, 4.0), (902, 777, 2.0)]
    found = {r.user_id: r for r in M.new_user_features(model, spark.createDataFrame(own, "user_id bigint, movie_id bigint, rating float"), 0.1).collect()}
    assert {u: r.n_ratings for u, r in found.items()} == {900: 2, 901: 1}
    for user, row in found.items():
        u = np.array(row.features)
        rated = {(m, r) for who, m, r in own if who == user and m in movies}
        slope = 0.1 * len(rated) * u - sum((r - u @ movies[m]) * movies[m] for m, r in rated)
        assert (u >= 0).all() and (slope > -1e-8).all() and abs(slope[u > 0]).max(initial=0) < 1e-8
