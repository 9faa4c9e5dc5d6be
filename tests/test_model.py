"""Model jobs: SQL checks where exact, brute force and invariants elsewhere."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.functions.values import hash_bucket
from reelrank.operators import model as M
from reelrank.plans import serving as S
from tests.conftest import assert_matches_sql


def test_onboarding_candidates_match_sql(spark, sf001):
    assert_matches_sql(S.onboarding_candidates(spark, sf001), S.ONBOARDING_CANDIDATES_SQL, sf001)


def planted(spark):
    """Low-rank ratings built for the test: 5 when user and movie share a class."""
    rows = [(u, i, 5.0 if u % 4 == i % 4 else 1.0 + (i % 3) * 0.5)
            for u in range(1, 201) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "user_id INT, movie_id BIGINT, rating FLOAT")
    return df.where(hash_bucket(7, "user_id", "movie_id") < 4000)


def test_planted_model_beats_mean(spark):
    data = planted(spark)
    parts = data.withColumn("b", hash_bucket(123, "user_id", "movie_id"))
    train, test = parts.where("b < 8000").drop("b"), parts.where("b >= 8000").drop("b")
    model = M.train_als(train, M.FINAL)
    got = M.rmse(M.predict(model, test)).collect()[0]
    mean = train.agg(F.avg("rating")).collect()[0][0]
    base = test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).collect()[0][0]
    assert got.rmse < 0.6 * base


@pytest.fixture(scope="module")
def small_model(spark):
    data = planted(spark).where("user_id <= 40 AND movie_id <= 30")
    return data, M.train_als(data, M.AlsPreset(rank=4, max_iter=5, reg_param=0.1, seed=1))


def _factors(model):
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    return users, items


def test_factors_nonnegative_and_predictions_are_dot_products(spark, small_model):
    data, model = small_model
    users, items = _factors(model)
    assert all(len(v) == 4 and (v >= 0).all() for v in list(users.values()) + list(items.values()))
    for r in M.predict(model, data).collect():
        assert r.prediction == pytest.approx(users[r.user_id] @ items[r.movie_id], rel=1e-4, abs=1e-5)


def test_recommend_all_equals_brute_force(spark, small_model):
    _, model = small_model
    users, items = _factors(model)
    flat = M.flatten_lists(M.recommend_all(model, 5)).collect()
    got = {}
    for r in flat:
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id))
    for u, vec in users.items():
        scores = sorted(((-(vec @ f), i) for i, f in items.items()))[:5]
        assert [m for _, m in sorted(got[u])] == [i for _, i in scores]


def test_unknown_user_gets_no_list(spark, small_model):
    _, model = small_model
    users = spark.createDataFrame([(1,), (1,), (99999,)], "user_id BIGINT")
    lists = M.recommend_for(model, users, 3).collect()
    assert [r.user_id for r in lists] == [1]
    assert len(lists[0].recommendations) == 3


def test_save_and_reload_scores_the_same(spark, small_model, tmp_path):
    data, model = small_model
    path = str(tmp_path / "m")
    M.save_model(model, path)
    M.save_model(model, path)
    loaded = M.load_model(path)
    a = M.rmse(M.predict(model, data)).collect()[0].rmse
    b = M.rmse(M.predict(loaded, data)).collect()[0].rmse
    assert abs(a - b) < 1e-6


def test_unseen_recommendations_equal_brute_force(spark, small_model):
    data, model = small_model
    users, items = _factors(model)
    movies = spark.createDataFrame([(i, f"M{i}") for i in range(1, 31) if i % 7], "movie_id BIGINT, title STRING")
    catalogued = {i for i in range(1, 31) if i % 7}
    rated_rows = [(r.user_id, r.movie_id) for r in data.select("user_id", "movie_id").collect()]
    rated = spark.createDataFrame(rated_rows, "user_id INT, movie_id BIGINT")
    seen = set(rated_rows)
    got = M.recommend_unseen(model, data.select("user_id").distinct(), data.select("movie_id").distinct(),
                             rated, movies, 3).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append((r.rank, r.movie_id))
    for u, vec in users.items():
        cands = sorted((-(vec @ f), i) for i, f in items.items() if i in catalogued and (u, i) not in seen)
        assert [m for _, m in sorted(by_user.get(u, []))] == [i for _, i in cands[:3]]


@pytest.fixture(scope="module")
def tied_model(spark):
    """Planted ratings plus clone movies 101-112, rated identically by the same
    users, so their factors and scores tie exactly."""
    base = planted(spark).where("user_id <= 40 AND movie_id <= 30")
    clones = spark.createDataFrame([(u, m, 5.0) for u in range(1, 41) for m in range(101, 113)],
                                   "user_id INT, movie_id BIGINT, rating FLOAT")
    data = base.unionByName(clones)
    return data, M.train_als(data, M.AlsPreset(rank=4, max_iter=5, reg_param=0.1, seed=3))


def test_top_k_breaks_exact_score_ties_by_movie_id(spark, tied_model):
    _, model = tied_model
    users, items = _factors(model)
    lists = {r.user_id: r.recommendations for r in M.recommend_all(model, 6).collect()}
    saw_boundary_tie = False
    for u, vec in users.items():
        got = [(x.movie_id, x.score) for x in lists[u]]
        assert got == sorted(got, key=lambda t: (-t[1], t[0]))
        kth = got[-1][1]
        inside = {m for m, _ in got}
        scores = {i: float(np.float32(vec) @ np.float32(f)) for i, f in items.items()}
        for i, s in scores.items():
            if i in inside:
                continue
            assert s <= kth + 1e-4 * max(1.0, abs(kth))
            if abs(s - kth) <= 1e-6 * max(1.0, abs(kth)):
                tied_inside = [m for m, sc in got if abs(sc - kth) <= 1e-6 * max(1.0, abs(kth))]
                saw_boundary_tie = True
                assert i > max(tied_inside)
    assert saw_boundary_tie


def test_unseen_user_or_movie_gets_no_prediction(spark, small_model):
    _, model = small_model
    pairs = spark.createDataFrame([(1, 1, 3.0), (99999, 1, 3.0), (1, 99999, 3.0)],
                                  "user_id INT, movie_id BIGINT, rating FLOAT")
    got = M.predict(model, pairs).collect()
    assert [(r.user_id, r.movie_id) for r in got] == [(1, 1)]
    assert M.rmse(M.predict(model, pairs.where("user_id = 99999"))).collect()[0].rmse is None
