"""Serving jobs: the model behind the app, its published lists and reports.

The serving model trains on the distinct triples of the typed rating log and
the app's stored ratings together, as the app retrains after feedback.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import feedback as FB
from reelrank.operators import model as M
from reelrank.operators import ratings as R
from reelrank.operators.ordinal import with_ordinal
from reelrank.plans.catalog import catalog
from reelrank.session import dataset_path, ensure_checkpoint_dir
from reelrank.sources.tables import read_table
from reelrank.sources.writers import latest_version_path, publish_version

log = logging.getLogger(__name__)

SERVED_K = 8
ONBOARD_K = 10
LIST_SCHEMA = "user_id BIGINT, recommendations ARRAY<STRUCT<movie_id: INT, score: FLOAT>>"


def serving_data(spark: SparkSession, data_dir: str, app_ratings: DataFrame | None = None) -> DataFrame:
    """Distinct triples of the typed log plus the app's stored ratings."""
    app = app_ratings if app_ratings is not None else read_table(spark, data_dir, "app_ratings")
    return R.union_ratings_distinct(R.clean_ratings(read_table(spark, data_dir, "rating_log")), app)


def train_serving_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the serving model, save it, and return its factor tables."""
    model = M.train_als(serving_data(spark, data_dir), M.SERVING)
    path = M.save_model(model, model_path or dataset_path(spark, data_dir, "models", "serving"))
    return M.factor_table(M.load_model(path))


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> ALSModel:
    """The saved serving model; it is trained and saved first if there is none."""
    path = model_path or dataset_path(spark, data_dir, "models", "serving")
    if latest_version_path(spark, path) is None:
        M.save_model(M.train_als(serving_data(spark, data_dir), M.SERVING), path)
    return M.load_model(path)


def serve_new_users(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Top 8 for users who just answered the onboarding questions, without training.

    Each gets features from the own ratings alone; the saved model stays as it is.
    """
    model = saved_model(spark, data_dir, model_path)
    first = R.app_triples(FB.elicit_ratings(read_table(spark, data_dir, "onboarding_answers")))
    ratings = serving_data(spark, data_dir).join(first.select("user_id"), "user_id", "left_semi").unionByName(first)
    ensure_checkpoint_dir(spark)
    users = M.new_user_features(model, ratings, M.SERVING.reg_param).checkpoint()
    ranked = M.top_by_factors(model, users.select("user_id", "features"), 1 + users.count() // M.USERS_AT_ONCE, SERVED_K)
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return ranked.join(movies, "movie_id").join(users, "user_id").select("user_id", "rank", "movie_id", "title", "score", "n_ratings")


def serve_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each app user's top 8 from the saved serving model, with titles and genres.

    The model is trained and saved only when none is there, so later runs answer
    from the same factors, whatever ratings have arrived since.
    """
    users = FB.registered_ids(read_table(spark, data_dir, "app_users"))
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title", "genres")
    return M.top_movies(saved_model(spark, data_dir, model_path), users, SERVED_K).join(movies, "movie_id").select(
        "user_id", "rank", "movie_id", "title", "genres", "score")


def recommend_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app user's eight best movies that have a catalog entry to show."""
    model = M.train_als(serving_data(spark, data_dir), M.SERVING)
    entries = catalog(spark, data_dir).select("movie_id", "title", "year", "poster", "site_rating")
    users = FB.registered_ids(read_table(spark, data_dir, "app_users"))
    return M.top_movies(model, users, SERVED_K, entries).join(entries, "movie_id").select(
        "user_id", "rank", "movie_id", "title", "year", "poster", "site_rating", "score")


def published_recommendations(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """The newest published list of each user, or of one, with titles; no model is used.

    Ranks are the places in the stored list; entries of unknown movies are left out.
    """
    published = read_table(spark, data_dir, "published_lists")
    if user_id is not None:
        published = published.where(F.col("user_id") == user_id)
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title", "genres")
    return M.flatten_lists(M.newest_lists(published)).join(movies, "movie_id").select(
        "user_id", "rank", "movie_id", "title", "genres", "score")


def publish_lists(model, users: DataFrame, root: str, k: int = SERVED_K,
                  version: int | None = None) -> str:
    """Compute k-item lists for the users and publish them as a new version."""
    lists = M.recommend_for(model, users, k).select(
        F.col("user_id").cast("bigint").alias("user_id"), "recommendations")
    return publish_version(lists, root, version)


def refresh_recommendations(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Retrain on log + app ratings and republish every registered user's list.

    Reports the training matrix's size and sparsity beside the new version.
    Readers switch to the new version once it is committed; a failed run
    leaves the previous version in place.
    """
    root = out_root or dataset_path(spark, data_dir, "recommendations")
    data = serving_data(spark, data_dir).persist()
    try:
        profile = R.rating_matrix_profile(data).collect()[0].asDict()
        log.info("training matrix: %s", json.dumps(profile))
        model = M.train_als(data, M.SERVING)
    finally:
        data.unpersist()
    users = FB.registered_ids(read_table(spark, data_dir, "app_users"))
    path = publish_lists(model, users, root)
    spark.createDataFrame([profile]).coalesce(1).write.mode("overwrite").json(path + "_profile")
    return spark.read.schema(LIST_SCHEMA).parquet(path)


def refresh_stale_only(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Retrain, renew the lists of stale users only and keep all other lists.

    A registered user is stale without a published list, or when a rating was
    inserted or changed after the last event that the list had seen. Stale users
    whom the model doesn't know keep what they had. Lists without an account go.
    The merged lists are published as a new complete version.
    """
    app, accounts = read_table(spark, data_dir, "app_ratings"), read_table(spark, data_dir, "app_users")
    raw_events = read_table(spark, data_dir, "rating_events")
    events = FB.parse_rating_events(raw_events)
    newest = F.max_by(F.struct("recommendations", "seen_seq"), "list_id")
    published = read_table(spark, data_dir, "published_lists").groupBy("user_id").agg(newest.alias("old"))
    changes = FB.stale_users(accounts, FB.classify_rating_changes(app, events)).select("user_id", "last_seq")
    users = FB.registered_ids(accounts).join(published, "user_id", "left")
    stale = users.join(changes, "user_id", "left").where(
        "old is null or last_seq > old.seen_seq or (last_seq is not null and old.seen_seq is null)")
    model = M.train_als(serving_data(spark, data_dir, FB.apply_events(app, events)), M.SERVING)
    renewed = M.recommend_for(model, stale.select("user_id"), SERVED_K).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("recommendations").cast("array<struct<movie_id:bigint,score:float>>").alias("new"))
    is_new = F.col("new").isNotNull()
    last_event = raw_events.select(F.max("seq")).scalar()
    merged = users.join(renewed, "user_id", "left").where("old is not null or new is not null").select(
        "user_id", F.coalesce("new", "old.recommendations").alias("recommendations"),
        F.when(is_new, last_event).otherwise(F.col("old.seen_seq")).alias("seen_seq"), is_new.alias("refreshed"))
    return spark.read.parquet(publish_version(merged, out_root or dataset_path(spark, data_dir, "merged_lists")))


def user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app user's titled recommendations beside their own app ratings."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    app = read_table(spark, data_dir, "app_ratings")
    users = FB.registered_ids(read_table(spark, data_dir, "app_users"))
    model = M.train_als(serving_data(spark, data_dir, app), M.SERVING)
    recs = M.titled(M.flatten_lists(M.recommend_for(model, users, SERVED_K)), movies).select(
        F.col("user_id").cast("bigint").alias("user_id"), F.lit("recommended").alias("section"),
        "rank", "movie_id", "title", F.col("score").alias("value"))
    rated = FB.user_history(app, movies, users).select(
        "user_id", F.lit("rated").alias("section"), "rank", "movie_id", "title",
        F.col("rating").alias("value"))
    return recs.unionByName(rated)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app user's rated movies with titles, best first."""
    return FB.user_history(read_table(spark, data_dir, "app_ratings"),
                           read_table(spark, data_dir, "movies"),
                           FB.registered_ids(read_table(spark, data_dir, "app_users")))


def onboard_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users' first ratings -> retrain -> their top 10 titled movies."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    new = FB.elicit_ratings(read_table(spark, data_dir, "onboarding_answers"))
    new_triples = R.app_triples(new.select("user_id", "movie_id", "rating"))
    base = R.dedupe_ratings(R.clean_ratings(read_table(spark, data_dir, "rating_log")))
    model = M.train_als(base.unionByName(new_triples).distinct(), M.ONBOARDING)
    lists = M.recommend_for(model, new_triples.select("user_id"), ONBOARD_K)
    return M.titled(M.flatten_lists(lists), movies).withColumn(
        "user_id", F.col("user_id").cast("bigint"))


def onboarding_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies to show a new user, from the reproducible 0.1% rating sample.

    Popular movies are sampled more often. first_seen is the position of
    the movie's first sample row in (user_id, movie_id, rating) order,
    numbered without gathering the sample into one task.
    """
    triples = R.dedupe_ratings(R.clean_ratings(read_table(spark, data_dir, "rating_log")))
    sample = with_ordinal(R.sample_ratings(triples, 0.001, 100), ["user_id", "movie_id", "rating"], "pos")
    per_movie = sample.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_sampled"),
                                               F.min("pos").alias("first_seen"))
    return (per_movie.join(read_table(spark, data_dir, "movies").select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", "n_sampled", F.col("first_seen").cast("bigint").alias("first_seen")))



ONBOARDING_CANDIDATES_SQL = """
WITH clean AS (
  SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id, movie_id,
         CAST(TRY_CAST(trim(rating) AS DOUBLE) AS FLOAT) AS rating
  FROM rating_log
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND TRY_CAST(trim(rating) AS DOUBLE) IS NOT NULL AND isfinite(TRY_CAST(trim(rating) AS DOUBLE))
), s AS (
  SELECT *, row_number() OVER (ORDER BY user_id, movie_id, rating) AS pos FROM clean
  WHERE CAST(concat('0x', substr(md5(concat_ws(':', '100', CAST(user_id AS VARCHAR),
        CAST(movie_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 10
)
SELECT s.movie_id, m.title, count(*) AS n_sampled, min(pos) AS first_seen
FROM s JOIN movies m ON m.movie_id = s.movie_id GROUP BY s.movie_id, m.title
"""

PUBLISHED_RECOMMENDATIONS_SQL = """
SELECT l.user_id, l.rank, m.movie_id, m.title, m.genres, l.r.score AS score FROM (
  SELECT user_id, unnest(recommendations) AS r, CAST(generate_subscripts(recommendations, 1) AS INTEGER) AS rank
  FROM published_lists WHERE list_id IN (SELECT max(list_id) FROM published_lists GROUP BY user_id)
) l JOIN movies m ON m.movie_id = l.r.movie_id
"""

USER_HISTORY_SQL = """
SELECT a.user_id, CAST(row_number() OVER (PARTITION BY a.user_id ORDER BY a.rating DESC, a.movie_id) AS INTEGER) AS rank,
       a.movie_id, m.title, CAST(a.rating AS FLOAT) AS rating
FROM app_ratings a JOIN movies m ON m.movie_id = a.movie_id
WHERE a.user_id IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
"""
