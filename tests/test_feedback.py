"""Feedback-loop jobs against sequential DuckDB statements, plus edge cases."""

from __future__ import annotations

import pytest

from reelrank.operators import feedback as FB


def _events(spark, rows):
    raw = spark.createDataFrame(rows, "seq BIGINT, user_id BIGINT, op STRING, payload STRING, event_ts TIMESTAMP")
    return FB.parse_rating_events(raw)


def _store(spark, rows):
    return spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")


def test_payload_variants(spark):
    # Payloads invented for the test, one per shape the app sends.
    rows = [(1, 7, "add", '{"movieId": 12, "rating": 4}', None),
            (2, 7, "add", '{"movieId": "12-4", "rating": "5"}', None),
            (3, 7, "add", '{"movieId": "abc", "rating": 2}', None),
            (4, 7, "add", '{"movieId": 12, "rating": 9}', None),
            (5, 7, "add", '{"movieId": 12, "rating": ', None),
            (6, None, "add", '{"movieId": 12, "rating": 3}', None),
            (7, 7, "delete", '{"movieId": 12, "rating": 3}', None),
            (8, 7, "add", "null", None),
            (8, 7, "add", "null", None)]
    got = {r.seq: (r.movie_id, r.rating, r.valid) for r in _events(spark, rows).collect()}
    assert got == {1: (12, 4.0, True), 2: (12, 5.0, True), 3: (None, 2.0, False),
                   4: (12, None, False), 5: (None, None, False), 6: (12, 3.0, False),
                   7: (12, 3.0, False), 8: (None, None, False)}


def test_update_of_absent_pair_is_a_miss_and_changes_nothing(spark):
    ev = _events(spark, [(1, 7, "update", '{"movieId": 5, "rating": 4}', None),
                         (2, 7, "add", '{"movieId": 5, "rating": 2}', None),
                         (3, 7, "update", '{"movieId": 5, "rating": 2}', None),
                         (4, 7, "update", '{"movieId": 9, "rating": 1}', None)])
    base = _store(spark, [(8, 1, 3.0)])
    kinds = {r.seq: r.kind for r in FB.classify_rating_changes(base, ev).collect()}
    assert kinds == {1: "miss", 2: "insert", 3: "same", 4: "miss"}
    store = {(r.user_id, r.movie_id): r.rating for r in FB.apply_events(base, ev).collect()}
    assert store == {(8, 1): 3.0, (7, 5): 2.0}
    assert FB.update_ratings(base, ev).count() == 1
    users = spark.createDataFrame([("a@x.test", 7, None)], "email STRING, user_id BIGINT, created_at TIMESTAMP")
    stale = FB.stale_users(users, FB.classify_rating_changes(base, ev)).collect()
    assert [(r.user_id, r.n_changes, r.last_seq) for r in stale] == [(7, 1, 2)]


def test_upsert_is_idempotent(spark):
    base = _store(spark, [(1, 10, 3.0)])
    ev = _events(spark, [(1, 1, "add", '{"movieId": 10, "rating": 5}', None)])
    once = FB.upsert_ratings(base, ev)
    twice = FB.upsert_ratings(once, ev)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [(1, 10, 5.0)]


def test_elicit_skips_unseen_and_junk(spark):
    answers = spark.createDataFrame(
        [(1, 1, 10, "n", None), (1, 2, 11, "4", None), (1, 3, 12, "9", None), (1, 4, 11, "2", None),
         (1, 5, 13, " 5", None), (1, 6, 14, "3.5", None), (1, 7, 15, None, None)],
        "user_id BIGINT, position INT, movie_id BIGINT, answer STRING, answered_at TIMESTAMP")
    got = [(r.ordinal, r.movie_id, r.rating) for r in FB.elicit_ratings(answers).orderBy("ordinal").collect()]
    assert got == [(1, 11, 4.0), (2, 13, 5.0)]


def test_onboarding_status_for_user_without_ratings(spark):
    users = spark.createDataFrame([("a", 1, None), ("b", 2, None), ("c", None, None)],
                                  "email STRING, user_id BIGINT, created_at TIMESTAMP")
    ratings = _store(spark, [(1, m, 4.0) for m in range(4)] + [(1, 0, 5.0)])
    got = {r.user_id: (r.n_rated, r.missing, r.ready) for r in FB.onboarding_status(users, ratings).collect()}
    assert got == {1: (4, 1, False), 2: (0, 5, False)}


def test_register_numbers_new_emails_after_existing_ids(spark):
    users = spark.createDataFrame([("a@x.test", 1234567, None), ("B@x.test", None, None)],
                                  "email STRING, user_id BIGINT, created_at TIMESTAMP")
    signups = spark.createDataFrame(
        [(1, "b@x.test", None), (2, "a@x.test", None), (3, "c@x.test", None), (4, "b@x.test", None),
         (5, " c@x.test", None)],
        "signup_id BIGINT, email STRING, signed_at TIMESTAMP")
    got = {r.email: (r.user_id, r.is_new) for r in FB.register_users(users, signups).collect()}
    assert got == {"a@x.test": (1234567, False), "B@x.test": (None, False),
                   " c@x.test": (1234568, True), "b@x.test": (1234569, True), "c@x.test": (1234570, True)}


def test_empty_batch_leaves_store_unchanged(spark):
    base = _store(spark, [(1, 10, 3.0), (1, 10, 4.0), (2, 11, 5.0)])
    empty = _events(spark, [])
    want = [(1, 10, 4.0), (2, 11, 5.0)]
    assert sorted(map(tuple, FB.upsert_ratings(base, empty).collect())) == want
    assert sorted(map(tuple, FB.update_ratings(base, empty).collect())) == want
    assert sorted(map(tuple, FB.apply_events(base, empty).collect())) == want


def test_register_with_no_signups_and_no_ids(spark):
    users = spark.createDataFrame([("a@x.test", None, None)], "email STRING, user_id BIGINT, created_at TIMESTAMP")
    none = spark.createDataFrame([], "signup_id BIGINT, email STRING, signed_at TIMESTAMP")
    assert [(r.email, r.is_new) for r in FB.register_users(users, none).collect()] == [("a@x.test", False)]
    one = spark.createDataFrame([(1, "b@x.test", None)], "signup_id BIGINT, email STRING, signed_at TIMESTAMP")
    got = {r.email: r.user_id for r in FB.register_users(users, one).collect()}
    assert got == {"a@x.test": None, "b@x.test": 1000000}


def test_gate_opens_at_the_insert_that_reaches_five(spark):
    base = _store(spark, [(1, m, 4.0) for m in range(1, 4)] + [(2, m, 4.0) for m in range(1, 6)])
    ev = _events(spark, [(10, 1, "add", '{"movieId": 7, "rating": 3}', None),
                         (11, 1, "add", '{"movieId": 1, "rating": 3}', None),
                         (12, 1, "update", '{"movieId": 8, "rating": 3}', None),
                         (13, 1, "add", '{"movieId": 9, "rating": 3}', None),
                         (14, 3, "update", '{"movieId": 9, "rating": 3}', None)])
    got = {r.user_id: (r.n_rated, r.passed, r.gate_seq) for r in
           FB.onboarding_gate(FB.state_after(base, ev)).collect()}
    assert got == {1: (5, True, 13), 2: (5, True, None), 3: (0, False, None)}


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 20])
def test_classify_is_the_same_for_any_chunk_width(spark, odd, chunk):
    from reelrank.sources.tables import read_table
    parsed = FB.parse_rating_events(read_table(spark, odd, "rating_events"))
    base = read_table(spark, odd, "app_ratings")
    want = sorted(map(tuple, FB.classify_rating_changes(base, parsed, 1 << 40).collect()))
    assert sorted(map(tuple, FB.classify_rating_changes(base, parsed, chunk).collect())) == want


def test_rank_within_groups_equals_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from reelrank.operators.ordinal import rank_within_groups
    # One hot group holding most rows, plus small ones and repeated values.
    rows = [(1, i, float(i % 7)) for i in range(500)] + [(g, i, float(i % 3)) for g in range(2, 30) for i in range(5)]
    df = spark.createDataFrame(rows, "g BIGINT, k BIGINT, v FLOAT")
    got = rank_within_groups(df, ["g"], [F.desc("v"), F.asc("k")])
    w = Window.partitionBy("g").orderBy(F.desc("v"), F.asc("k"))
    want = df.withColumn("rank", F.row_number().over(w))
    assert sorted(map(tuple, got.select("g", "k", "v", "rank").collect())) == \
        sorted(map(tuple, want.select("g", "k", "v", "rank").collect()))


def test_batch_merge_equals_full_merge(spark, odd):
    from reelrank.sources.tables import read_table
    parsed = FB.parse_rating_events(read_table(spark, odd, "rating_events"))
    state = FB.initial_state(FB.base_store(read_table(spark, odd, "app_ratings")))
    summary = FB.pair_event_summary(FB.valid_events(parsed))
    want = sorted(map(tuple, FB.merge_state(state, summary).collect()), key=str)
    assert sorted(map(tuple, FB.merge_batch_into_state(state, summary).collect()), key=str) == want
