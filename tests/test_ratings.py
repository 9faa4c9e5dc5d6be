"""Rating jobs against their DuckDB statements, and edge cases on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.operators import ratings as R
from reelrank.plans import ratings as P
from tests.conftest import assert_matches_sql

ORACLE_CASES = [
    (P.clean_ratings, P.CLEAN_RATINGS_SQL),
    (P.dedupe_ratings, P.DEDUPE_RATINGS_SQL),
    (P.latest_rating_per_pair, P.LATEST_RATING_PER_PAIR_SQL),
    (P.rating_matrix_profile, P.RATING_MATRIX_PROFILE_SQL),
    (P.ratings_per_user, P.RATINGS_PER_USER_SQL),
    (P.ratings_per_movie, P.RATINGS_PER_MOVIE_SQL),
    (P.top_rated_per_user, P.TOP_RATED_PER_USER_SQL),
    (P.sample_ratings, P.SAMPLE_RATINGS_SQL),
    (P.split_ratings, P.SPLIT_RATINGS_SQL),
    (P.movie_rating_stats, P.MOVIE_RATING_STATS_SQL),
    (P.genre_rating_stats, P.GENRE_RATING_STATS_SQL),
    (P.rating_quality_report, P.RATING_QUALITY_REPORT_SQL),
    (P.union_ratings_distinct, P.UNION_RATINGS_DISTINCT_SQL),
    (P.ingest_rating_log, P.INGEST_RATING_LOG_SQL),
    (P.ingest_tags, P.INGEST_TAGS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_split_counts_at_sf001(spark, sf001):
    parts = {r["part"]: r["count"] for r in P.split_ratings(spark, sf001).groupBy("part").count().collect()}
    assert set(parts) == {"train", "test"}
    assert 0.75 < parts["train"] / (parts["train"] + parts["test"]) < 0.85


def _raw(spark, rows):
    return spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating STRING, ts BIGINT")


def test_clean_keeps_out_of_range_and_drops_unreadable(spark):
    raw = _raw(spark, [(1, 1, "4", 1), (1, 2, " 3.5", 1), (1, 3, "6.0", 1), (1, 4, "-1.0", 1),
                       (1, 5, "5,0", 1), (1, 6, "abc", 1), (1, 7, "", 1), (1, 8, None, 1),
                       (1, 9, "NaN", 1), (2 ** 40, 1, "4.0", 1), (1, None, "4.0", 1)])
    got = sorted((r.movie_id, r.rating) for r in R.clean_ratings(raw).collect())
    assert got == [(1, 4.0), (2, 3.5), (3, 6.0), (4, -1.0)]


def test_dedupe_keeps_both_values_of_a_pair(spark):
    raw = _raw(spark, [(1, 10, "3.0", 1), (1, 10, "5.0", 2), (1, 10, "3.0", 3)])
    got = sorted(r.rating for r in R.dedupe_ratings(R.clean_ratings(raw)).collect())
    assert got == [3.0, 5.0]


def test_latest_prefers_later_ts_then_greater_rating(spark):
    raw = _raw(spark, [(1, 10, "3.0", 5), (1, 10, "2.0", 9), (1, 10, "4.0", None),
                       (2, 10, "1.0", 7), (2, 10, "4.5", 7), (3, 10, "2.0", None), (3, 10, "1.0", None)])
    got = {r.user_id: (r.rating, r.rated_at is None) for r in R.latest_rating_per_pair(raw).collect()}
    assert got == {1: (2.0, False), 2: (4.5, False), 3: (2.0, True)}


def test_empty_profile_has_null_sparsity(spark):
    empty = R.clean_ratings(_raw(spark, []))
    row = R.rating_matrix_profile(empty).collect()[0]
    assert (row.n_ratings, row.n_users, row.n_movies, row.sparsity_pct) == (0, 0, 0, None)
    row = R.approx_rating_profile(empty).collect()[0]
    assert row.n_ratings == 0 and row.approx_users is None and row.approx_sparsity_pct is None


def test_approx_profile_within_five_percent(spark, sf001):
    exact = P.rating_matrix_profile(spark, sf001)
    typed = P.clean_ratings(spark, sf001)
    users = typed.select("user_id").distinct().count()
    movies = typed.select("movie_id").distinct().count()
    row = P.approx_rating_profile(spark, sf001).collect()[0]
    assert abs(row.approx_users - users) <= 0.05 * users
    assert abs(row.approx_movies - movies) <= 0.05 * movies
    assert row.n_ratings == typed.count()
    assert exact.count() == 1


def test_quality_report_counts_sum_to_input(spark, odd):
    from reelrank.sources.tables import read_table
    total = read_table(spark, odd, "rating_log").count()
    rep = P.rating_quality_report(spark, odd).agg(F.sum("n_rows")).collect()[0][0]
    assert rep == total


def test_ingest_quarantine_plus_valid_is_input_and_rerun_replaces(spark, odd, tmp_path):
    from reelrank.sources.tables import read_table
    from reelrank.sources.writers import read_latest
    out = str(tmp_path / "ingest")
    first = P.ingest_rating_log(spark, odd, out).count()
    again = P.ingest_rating_log(spark, odd, out).count()
    rejected = read_latest(spark, f"{out}/rating_quarantine")
    assert first == again
    assert first + rejected.count() == read_table(spark, odd, "rating_log").count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
