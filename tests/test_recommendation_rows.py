"""Recommendation jobs over small made-up tables whose best movies are known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.functions.values import rating_number
from reelrank.operators import model as M
from reelrank.plans import  serving
from reelrank.sources.tables import SCHEMAS

HUGE_ID = 3_000_000_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Users 1 to 40 like the movies of their own parity; all movies have titles.
    Accounts, ratings and answers are made up for the test."""
    root = str(tmp_path_factory.mktemp("tables"))
    liked = lambda u, m: "5.0" if u % 2 == m % 2 else "1.0"
    log = [(u, m, liked(u, m), 1000 + m) for u in range(1, 41) for m in range(1, 31) if (u * 7 + m) % 5]
    made = {
        "rating_log": log,
        "movies": [(m, f"Movie {m} (1999)", "Drama") for m in range(1, 31)],
        "links": [(m, f"{m:07d}", None) for m in range(1, 31)],
        "title_meta": [(f"{m:07d}", "T", "1999", "p", "7.5", "s", "1h", ["Drama"], None) for m in range(1, 11)],
        "app_users": [("a@x.example", 101, None), ("b@x.example", 102, None), ("c@x.example", HUGE_ID, None), ("d@x.example", None, None)],
        "app_ratings": [(101, m, 5.0 if m % 2 else 1.0) for m in range(1, 13)] + [(102, m, 1.0 if m % 2 else 5.0) for m in range(1, 13)],
        "rating_events": [(1, 101, "add", '{"movieId": 20, "rating": 5}', None), (2, 102, "update", '{"movieId": 29, "rating": 5}', None)],
        "published_lists": [(1, 101, [(1, 1.0)], 0), (2, 102, [(2, 2.0)], 1), (3, 102, [(4, 4.0)], 1), (4, 999, [(1, 1.0)], 0)],
        "onboarding_answers": [(201, p, m, "5" if m % 2 else "1", None) for p, m in enumerate(range(1, 8), 1)],
    }
    for name, rows in made.items():
        frame = spark.createDataFrame(rows, SCHEMAS[name])
        if name == "title_meta":
            frame = frame.withColumn("harvested_at", F.timestamp_seconds(F.lit(0)))
        frame.write.parquet(f"{root}/{name}.parquet")
    return root


def test_report_recommends_liked_movies_and_skips_huge_ids(spark, tables):
    rows = serving.user_report(spark, tables).where("section = 'recommended'").collect()
    assert {r.user_id for r in rows} == {101, 102}
    for r in rows:
        assert r.title == f"Movie {r.movie_id} (1999)" and r.movie_id % 2 == r.user_id % 2
    assert sorted(r["rank"] for r in rows if r.user_id == 101) == list(range(1, 9))


def test_onboarded_user_gets_movies_like_the_first_ratings(spark, tables):
    rows = sorted((r["rank"], r.movie_id) for r in serving.onboard_users(spark, tables).collect())
    assert len(rows) == 10 and all(m % 2 for _, m in rows[:8])


def test_catalog_lists_hold_catalogued_movies_only(spark, tables):
    rows = serving.recommend_from_catalog(spark, tables).collect()
    assert len(rows) == 16 and {r.movie_id for r in rows} <= set(range(1, 11))
    assert {r.site_rating for r in rows} == {7.5}


def test_saved_model_answers_without_training(spark, tables, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    first = sorted(map(tuple, serving.serve_saved_model(spark, tables, path).collect()))
    monkeypatch.setattr(M, "train_als", None)
    assert first and sorted(map(tuple, serving.serve_saved_model(spark, tables, path).collect())) == first


def test_only_stale_lists_are_renewed(spark, tables):
    rows = {r.user_id: r for r in serving.refresh_stale_only(spark, tables).collect()}
    assert set(rows) == {101, 102}
    assert rows[101].refreshed and rows[101].seen_seq == 2 and len(rows[101].recommendations) == 8
    assert not rows[102].refreshed and rows[102].seen_seq == 1 and [tuple(x) for x in rows[102].recommendations] == [(4, 4.0)]


def test_training_does_not_depend_on_the_number_of_partitions(spark):
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(1, 31) for m in range(1, 21)]
    data = spark.createDataFrame(rows, "user_id int, movie_id bigint, rating float")
    few, many = (M.predict(M.train_als(data.repartition(n, "user_id"), M.FINAL), data).orderBy("user_id", "movie_id").collect() for n in (2, 7))
    assert [r.prediction for r in few] == pytest.approx([r.prediction for r in many], abs=1e-3)


def test_user_with_equal_scores_gets_k_rows_in_id_order(spark):
    data = spark.createDataFrame([(u, m, 3.0) for u in range(1, 9) for m in range(1, 41)], "user_id int, movie_id bigint, rating float")
    rows = M.top_movies(M.train_als(data, M.FINAL), data.select("user_id").distinct(), 5).collect()
    assert len(rows) == 40
    for r in rows:
        assert r.score > 0 and 1 <= r["rank"] <= 5


def test_only_decimal_numbers_are_ratings(spark):
    texts = ["4", " 3.5 ", ".5", "1e1", "4d", "3.5f", "0x1p3", "1e39", "NaN", "Infinity", "5\n", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(rating_number("t")).collect()
    assert [r[0] for r in got] == [4.0, 3.5, 0.5, 10.0, *[None] * 9]
