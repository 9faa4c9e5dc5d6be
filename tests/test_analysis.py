"""Analysis jobs against DuckDB statements, and against plain loops on made-up rows."""

from __future__ import annotations

import math
import os
import random
from itertools import combinations

import pytest

from reelrank.operators.history import list_uptake, rating_totals, site_score_at_rating
from reelrank.operators.ratings import clean_ratings
from reelrank.operators.tags import tags_together


def test_scores_are_carried_over_spans_and_never_come_early(spark):
    at = lambda day: day * 86400
    typed = spark.createDataFrame([(1, 7, 4.0, at(d)) for d in (1, 2, 40, 100)] + [(1, 7, 4.0, None), (1, 8, 4.0, at(5))],
                                  "user_id int, movie_id bigint, rating float, ts bigint")
    links = spark.createDataFrame([(7, "007")], "movie_id bigint, imdb_id string")
    meta = spark.createDataFrame([("007", "6.5", at(2)), ("007", "N/A", at(3)), ("007", "7.0", at(100)), ("7", "9.9", at(0))],
                                 "imdb_id string, rating string, at bigint").selectExpr("imdb_id", "rating", "timestamp_seconds(at) harvested_at")
    got = site_score_at_rating(typed, links, meta).selectExpr("movie_id", "unix_seconds(rated_at) div 86400", "site_score").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(7, 1, None), (7, 2, 6.5), (7, 40, 6.5), (7, 100, 7.0), (7, None, None), (8, 5, None)], key=str)


def test_rating_text_is_matched_few_times(spark):
    """The pattern stands in the filter and the projection only, and odd numbers stay out."""
    texts = ["4.0", " 3.5", "4d", "1e39", "NaN", "-1e38", "5,0", None]
    raw = spark.createDataFrame([(1, 1, t, 0) for t in texts], "user_id bigint, movie_id bigint, rating string, ts bigint")
    cleaned = clean_ratings(raw)
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 3
    assert sorted(r.rating for r in cleaned.collect()) == pytest.approx([-1e38, 3.5, 4.0])


def test_tag_sets_equal_counting_by_hand(spark):
    """Made-up tags: case, blanks and repeats don't matter, and a share met exactly is enough."""
    rng = random.Random(4)
    tags = {movie: {t for t in ("dark", "slow", "Été", "war", "épée") if rng.random() < 0.5} for movie in range(40)}
    rows = [(1, movie, rng.choice([t, f" {t.upper()}\t", f"{t}\u00a0"])) for movie, held in tags.items() for t in held for _ in range(2)]
    tagged = [{t.lower() for t in held} for held in tags.values() if held]
    for share in (0.25, 4 / len(tagged)):
        expected = {}
        for size in range(2, 6):
            for some in combinations(sorted({t for held in tagged for t in held}, key=str.encode), size):
                n = sum(held.issuperset(some) for held in tagged)
                if n >= share * len(tagged) - 1e-9:
                    expected[some] = n
        df = spark.createDataFrame([*rows, (2, 99, " ")], "user_id bigint, movie_id bigint, tag string")
        assert {tuple(r.tags): r.n_movies for r in tags_together(df, share).collect()} == expected


def test_totals_count_a_rating_once_and_tell_unknown_from_total(spark):
    valid = spark.sql("SELECT 1 user_id, 1L movie_id, 4f rating, timestamp'2020-05-05' rated_at UNION ALL SELECT 2, 9L, 4f, null")
    movies = spark.createDataFrame([(1, "Drama|War")], "movie_id bigint, genres string")
    rows = {tuple(r)[:6]: r.n_ratings for r in rating_totals(valid, movies).collect()}
    assert rows[None, None, None, True, True, True] == 2
    assert rows["Drama", None, None, False, True, True] == rows["War", 2020, 4.0, False, False, False] == 1
    assert rows[None, None, None, False, False, True] == rows[None, None, None, True, False, True] == 1


def test_uptake_counts_only_later_events(spark):
    entries = "array(named_struct('movie_id', 5L, 'score', 4.5f), named_struct('movie_id', 5L, 'score', 1f), named_struct('movie_id', 6L, 'score', 3f))"
    published = spark.sql(f"SELECT 1L user_id, 10L seen_seq, {entries} recommendations")
    events = spark.createDataFrame([(9, 1, 6, 2.0, "insert"), (11, 1, 5, 3.0, "insert"), (12, 1, 5, 5.0, "same"), (13, 1, 5, 1.0, "miss")],
                                   "seq bigint, user_id bigint, movie_id bigint, rating float, kind string")
    assert sorted(map(tuple, list_uptake(published, events).collect())) == [(1, 1, 1, 5.0, 4.5), (3, 1, 0, None, None)]
