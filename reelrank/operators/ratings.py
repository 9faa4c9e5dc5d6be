"""Typing, cleaning, profiling, sampling and splitting of rating triples.

Input is the raw rating log (user_id, movie_id, rating as text, ts in epoch
seconds). Every operator is a declarative DataFrame plan: aggregations combine
map-side before they shuffle, so a hot user or movie (one movie can hold a
tenth of all rows) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import genre_set
from reelrank.functions.values import (decimal_number,
                                       epoch_seconds_to_timestamp, fits_float,
                                       hash_bucket, is_half_star,
                                       is_plain_decimal, positive_int32)
from reelrank.operators.ordinal import with_ordinal

TRIPLE = ["user_id", "movie_id", "rating"]


def typed_ratings(raw: DataFrame) -> DataFrame:
    """Typed (user_id int, movie_id, rating float, ts) rows of the raw log.

    Keeps rows whose ids fit a positive 32-bit int (MLlib ALS needs int ids)
    and whose trimmed rating text reads as a finite number. There is no range
    check, and repeats are kept.
    """
    value = decimal_number("rating")
    return (raw.where(positive_int32("user_id") & positive_int32("movie_id") & fits_float(value))
            .select(F.col("user_id").cast("int").alias("user_id"),
                    F.col("movie_id"),
                    value.cast("float").alias("rating"), "ts"))


def clean_ratings(raw: DataFrame) -> DataFrame:
    """The rows the model jobs consume: ``typed_ratings`` without the time."""
    return typed_ratings(raw).drop("ts")


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per distinct (user_id, movie_id, rating) triple.

    A pair rated with two values keeps both triples, as the offline
    experiment trains on them.
    """
    return ratings.select(*TRIPLE).distinct()


def first_spans(typed: DataFrame, turns: list[int]) -> DataFrame:
    """The distinct triples of timed ratings with the span of time that each first
    occurs in (``span``), and its pair with any rating (``pair_span``).

    Span i lies between the i-th of the ascending ``turns`` (epoch seconds) and the next;
    0 is before all. Rows are dealt out by pair once, which serves both steps.
    """
    span = sum((F.col("ts") >= turn).cast("int") for turn in turns)
    dealt = typed.select(*TRIPLE, span.alias("span")).repartition("user_id", "movie_id")
    triples = dealt.groupBy(*TRIPLE).agg(F.min("span").alias("span"))
    return triples.withColumn("pair_span", F.min("span").over(Window.partitionBy("user_id", "movie_id")))


def latest_rating_per_pair(raw: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the latest typed log entry.

    Latest = greatest ts (a NULL ts is older than any value), then the greater
    rating. Both steps aggregate plain numbers, so they hash rows and reduce
    them before the shuffle.
    """
    oldest = -(1 << 63)
    typed = typed_ratings(raw).withColumn("ts", F.coalesce("ts", F.lit(oldest)))
    per_time = typed.groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating"))
    latest = per_time.groupBy("user_id", "movie_id").agg(F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts"))
    return latest.select("user_id", "movie_id", "rating",
                         epoch_seconds_to_timestamp(F.when(F.col("ts") > oldest, F.col("ts"))).alias("rated_at"))


def rating_matrix_profile(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users, distinct rated movies and sparsity in percent.

    One fused aggregate instead of three actions. Sparsity is
    ``(1 - rows / (users * movies)) * 100`` and NULL for empty input.
    """
    counts = ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                         F.count_distinct("user_id").alias("n_users"),
                         F.count_distinct("movie_id").alias("n_movies"))
    cells = F.col("n_users").cast("double") * F.col("n_movies").cast("double")
    return counts.select(
        "n_ratings", "n_users", "n_movies",
        F.when(cells > 0, (F.lit(1.0) - F.col("n_ratings") / cells) * 100.0)
        .cast("double").alias("sparsity_pct"))


def approx_rating_profile(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Matrix size and sparsity from HyperLogLog++ distinct counts.

    ``rsd`` 0.01 keeps each estimate well inside 5% of the exact count while
    the sketch stays a few kilobytes per task, whatever the data size.
    """
    counts = ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("approx_movies"))
    empty = F.col("n_ratings") == 0
    cells = F.col("approx_users") * F.col("approx_movies")
    return counts.select(
        "n_ratings",
        F.when(~empty, F.col("approx_users")).alias("approx_users"),
        F.when(~empty, F.col("approx_movies")).alias("approx_movies"),
        F.when(~empty & (cells > 0), (F.lit(1.0) - F.col("n_ratings") / cells) * 100.0)
        .alias("approx_sparsity_pct"))


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Number of rating rows per user."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Number of rating rows per movie, catalogued or not."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def top_rated_per_user(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Each user's k highest-rated catalogued movies with titles.

    Order: rating descending, then movie_id. ``row_number() <= k`` lets Spark
    apply a per-group limit before the shuffle, so a very active user sends
    at most k rows per map task.
    """
    titles = movies.select("movie_id", "title")
    known = ratings.join(titles.select("movie_id"), "movie_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("movie_id"))
    top = known.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(titles, "movie_id")
            .select("user_id", F.col("rank").cast("int").alias("rank"),
                    "movie_id", "title", "rating"))


def sample_ratings(ratings: DataFrame, fraction: float = 0.001, seed: int = 100) -> DataFrame:
    """Reproducible Bernoulli-like sample by md5 bucket of (seed, user, movie)."""
    cutoff = int(round(10000 * fraction))
    return ratings.where(hash_bucket(seed, "user_id", "movie_id") < cutoff)


def most_rated_unseen(ratings: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """For each user the k movies with the most ratings that the user has not
    rated: user_id and movie_id. Ties go to the smaller movie_id.

    A user who has rated n movies finds k others among the first n + k, so each
    user is only compared with that many of the ranked movies.
    """
    counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n"))
    ranked = with_ordinal(counts, [F.desc("n"), F.asc("movie_id")], "place").select("movie_id", "place")
    rated = ratings.select("user_id", "movie_id").distinct().join(users, "user_id", "left_semi").join(ranked, "movie_id")
    seen = rated.groupBy("user_id").agg(F.array_sort(F.collect_list("place")).alias("seen"))
    # The place of the i-th movie not seen is i plus the seen places up to it.
    step = lambda s, p: F.when(p <= s, s + 1).otherwise(s)
    every = users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("i")).join(seen, "user_id", "left")
    place = F.aggregate(F.coalesce("seen", F.array().cast("array<bigint>")), F.col("i").cast("bigint"), step)
    return every.select("user_id", place.alias("place")).join(ranked, "place").select("user_id", "movie_id")


def split_ratings(ratings: DataFrame, train_fraction: float = 0.8, seed: int = 123) -> DataFrame:
    """Label each row train or test by md5 bucket; a pair never straddles parts."""
    cutoff = int(round(10000 * train_fraction))
    part = F.when(hash_bucket(seed, "user_id", "movie_id") < cutoff, F.lit("train")) \
        .otherwise(F.lit("test"))
    return ratings.withColumn("part", part)


def movie_rating_stats(movies: DataFrame, latest: DataFrame) -> DataFrame:
    """Raters and mean current rating of every catalogued movie.

    Ratings are reduced per movie before the join, so the join sees one row
    per movie however popular it is.
    """
    per_movie = latest.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_raters"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    return (movies.select("movie_id", "title")
            .join(per_movie, "movie_id", "left")
            .select("movie_id", "title",
                    F.coalesce("n_raters", F.lit(0)).cast("bigint").alias("n_raters"),
                    F.col("mean_rating").cast("double").alias("mean_rating")))


def genre_rating_stats(movies: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalog size, rating volume and mean rating per genre.

    Ratings are summed per movie first; the small per-movie table is then
    spread over the movie's genres and summed again per genre.
    """
    per_movie = latest.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating").cast("double")).alias("s"))
    genres = movies.select("movie_id", F.explode(genre_set("genres")).alias("genre"))
    joined = genres.join(per_movie, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).cast("double").alias("mean_rating"))


def first_failed_check(raw: DataFrame) -> DataFrame:
    """Add ``check``: the first validation a raw rating row fails, or ``ok``.

    Checks in order: null_user, bad_user, null_movie, bad_movie, null_rating,
    not_a_number (not a plain decimal), out_of_range (not a half star in
    0.5..5.0).
    """
    value = F.trim("rating").try_cast("double")
    check = (F.when(F.col("user_id").isNull(), "null_user")
             .when(~positive_int32("user_id"), "bad_user")
             .when(F.col("movie_id").isNull(), "null_movie")
             .when(~positive_int32("movie_id"), "bad_movie")
             .when(F.col("rating").isNull(), "null_rating")
             .when(~is_plain_decimal("rating"), "not_a_number")
             .when(~is_half_star(value), "out_of_range")
             .otherwise("ok"))
    return raw.withColumn("check", check)


def rating_quality_report(raw: DataFrame) -> DataFrame:
    """Raw rows counted by the first check they fail; counts sum to the input."""
    return (first_failed_check(raw).groupBy("check")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def validate_rating_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into typed valid rows and quarantined rows.

    Valid rows hold ids within 1..2^31-1 and a plain-decimal half-star rating;
    a NULL ts is allowed. Quarantined rows keep their original columns plus
    the ``reason`` (first failed check). Together they hold every input row.
    """
    checked = first_failed_check(raw)
    valid = (checked.where(F.col("check") == "ok")
             .select(F.col("user_id").cast("int").alias("user_id"), "movie_id",
                     F.trim("rating").try_cast("double").cast("float").alias("rating"),
                     epoch_seconds_to_timestamp("ts").alias("rated_at")))
    rejected = (checked.where(F.col("check") != "ok")
                .select("user_id", "movie_id", "rating", "ts",
                        F.col("check").alias("reason")))
    return valid, rejected


def app_triples(app_ratings: DataFrame) -> DataFrame:
    """App ratings with int-range ids, typed like ``clean_ratings``."""
    return (app_ratings.where(positive_int32("user_id") & positive_int32("movie_id"))
            .select(F.col("user_id").cast("int").alias("user_id"), "movie_id",
                    F.col("rating").cast("float").alias("rating")))


def union_ratings_distinct(typed: DataFrame, app_ratings: DataFrame) -> DataFrame:
    """Distinct triples over typed log ratings and app ratings.

    The serving model trains on this set, so a pair with two ratings keeps
    both triples.
    """
    return typed.select(*TRIPLE).unionByName(app_triples(app_ratings)).distinct()
