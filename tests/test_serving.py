"""Serving jobs at the smallest scale: shapes, invariants and versioning."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from reelrank.operators import feedback as FB
from reelrank.operators import ratings as R
from reelrank.plans import serving as S
from reelrank.sources.tables import read_table
from reelrank.sources.writers import list_versions

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _training(spark):
    return S.serving_data(spark, SF)


def test_serving_factors_cover_exactly_the_training_ids(spark, tmp_path):
    factors = S.train_serving_model(spark, SF, str(tmp_path / "model")).collect()
    training = _training(spark)
    users = {r.user_id for r in training.select("user_id").distinct().collect()}
    movies = {r.movie_id for r in training.select("movie_id").distinct().collect()}
    assert {r.id for r in factors if r.kind == "user"} == users
    assert {r.id for r in factors if r.kind == "movie"} == movies
    for r in factors:
        assert len(r.features) == 20 and all(math.isfinite(x) and x >= 0 for x in r.features)


def test_refresh_publishes_new_versions_for_served_users(spark, tmp_path):
    root = str(tmp_path / "recs")
    first = S.refresh_recommendations(spark, SF, root).collect()
    second = S.refresh_recommendations(spark, SF, root).collect()
    assert list_versions(spark, root) == [1, 2]
    registered = {r.user_id for r in FB.registered_ids(read_table(spark, SF, "app_users")).collect()}
    trained = {r.user_id for r in _training(spark).select("user_id").distinct().collect()}
    n_movies = _training(spark).select("movie_id").distinct().count()
    for rows in (first, second):
        assert {r.user_id for r in rows} == registered & trained
        for r in rows:
            scores = [x.score for x in r.recommendations]
            assert len(r.recommendations) == min(8, n_movies)
            assert scores == sorted(scores, reverse=True)
    assert os.path.exists(os.path.join(root, "version-0000000002_profile"))


def test_user_report_sections(spark):
    report = S.user_report(spark, SF)
    rated = report.where("section = 'rated'").drop("section").withColumnRenamed("value", "rating")
    history = S.user_history(spark, SF)
    assert sorted(map(tuple, rated.select(*history.columns).collect())) == sorted(map(tuple, history.collect()))
    recs = report.where("section = 'recommended'")
    assert recs.where((F.col("rank") < 1) | (F.col("rank") > 8)).count() == 0
    movies = {r.movie_id for r in read_table(spark, SF, "movies").collect()}
    assert {r.movie_id for r in recs.collect()} <= movies


def test_onboard_users_lists_new_users_only(spark):
    got = S.onboard_users(spark, SF).collect()
    new_users = {r.user_id for r in FB.elicit_ratings(read_table(spark, SF, "onboarding_answers")).collect()}
    movies = {r.movie_id: r.title for r in read_table(spark, SF, "movies").collect()}
    assert {r.user_id for r in got} <= new_users
    for r in got:
        assert 1 <= r.rank <= 10 and movies[r.movie_id] == r.title


def test_union_keeps_both_values_of_a_pair(spark):
    typed = spark.createDataFrame([(1, 10, 3.0)], "user_id INT, movie_id BIGINT, rating FLOAT")
    app = spark.createDataFrame([(1, 10, 5.0), (1, 10, 5.0), (2 ** 40, 1, 4.0)],
                                "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    got = sorted(tuple(r) for r in R.union_ratings_distinct(typed, app).collect())
    assert got == [(1, 10, 3.0), (1, 10, 5.0)]
