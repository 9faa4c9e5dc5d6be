"""Rating jobs: each reads the raw tables below ``data_dir`` and returns a plan.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import ratings as R
from reelrank.session import dataset_path
from reelrank.sources.tables import read_table
from reelrank.sources.writers import replace_table


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clean_ratings(read_table(spark, data_dir, "rating_log"))


def _triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dedupe_ratings(_typed(spark, data_dir))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating triples, repeats kept."""
    return _typed(spark, data_dir)


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed triples: the offline experiment's data."""
    return _triples(spark, data_dir)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each movie: the latest log entry."""
    return R.latest_rating_per_pair(read_table(spark, data_dir, "rating_log"))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and sparsity of the user-by-movie matrix of distinct triples."""
    return R.rating_matrix_profile(_triples(spark, data_dir))


def approx_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix size and sparsity from HyperLogLog distinct counts."""
    return R.approx_rating_profile(_typed(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rating triples per user, to profile activity."""
    return R.ratings_per_user(_triples(spark, data_dir))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rating triples per movie, to profile popularity."""
    return R.ratings_per_movie(_triples(spark, data_dir))


def top_rated_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten highest-rated catalogued movies with titles."""
    return R.top_rated_per_user(_triples(spark, data_dir), read_table(spark, data_dir, "movies"))


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible 0.1% sample used to pick movies for new users."""
    return R.sample_ratings(_triples(spark, data_dir), fraction=0.001, seed=100)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples labelled train or test, 80/20, reproducibly."""
    return R.split_ratings(_triples(spark, data_dir), train_fraction=0.8, seed=123)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters and mean current rating of every catalogued movie."""
    latest = R.latest_rating_per_pair(read_table(spark, data_dir, "rating_log"))
    return R.movie_rating_stats(read_table(spark, data_dir, "movies"), latest)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog size, rating volume and mean rating per genre."""
    latest = R.latest_rating_per_pair(read_table(spark, data_dir, "rating_log"))
    return R.genre_rating_stats(read_table(spark, data_dir, "movies"), latest)


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows counted by the first validation check they fail."""
    return R.rating_quality_report(read_table(spark, data_dir, "rating_log"))


def union_ratings_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples of typed log ratings and app ratings together."""
    return R.union_ratings_distinct(_typed(spark, data_dir),
                                    read_table(spark, data_dir, "app_ratings"))


def ingest_rating_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw log, write typed ratings and a quarantine table.

    Both outputs are replaced on a rerun. Returns the typed table as written.
    """
    out = out_dir or dataset_path(spark, data_dir, "ingest")
    valid, rejected = R.validate_rating_log(read_table(spark, data_dir, "rating_log"))
    replace_table(rejected, f"{out}/rating_quarantine")
    return spark.read.parquet(replace_table(valid, f"{out}/ratings"))


def ingest_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the tag log (text untouched) and write it; a rerun replaces it."""
    out = out_dir or dataset_path(spark, data_dir, "ingest")
    tags = read_table(spark, data_dir, "tag_log").select(
        "user_id", "movie_id", "tag", F.timestamp_seconds("ts").alias("tagged_at"))
    return spark.read.parquet(replace_table(tags, f"{out}/tags"))


# DuckDB statements of the same results, over views named like the tables.

CLEAN_RATINGS_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, movie_id,
       CAST(TRY_CAST(trim(rating) AS DOUBLE) AS FLOAT) AS rating
FROM rating_log
WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
  AND TRY_CAST(trim(rating) AS DOUBLE) IS NOT NULL
  AND isfinite(TRY_CAST(trim(rating) AS DOUBLE))
"""

DEDUPE_RATINGS_SQL = f"SELECT DISTINCT * FROM ({CLEAN_RATINGS_SQL})"

LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, rating, to_timestamp(ts) AS rated_at FROM (
  SELECT CAST(user_id AS INTEGER) AS user_id, movie_id,
         CAST(TRY_CAST(trim(rating) AS DOUBLE) AS FLOAT) AS rating, ts,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY ts DESC NULLS LAST,
                                     TRY_CAST(trim(rating) AS DOUBLE) DESC) AS rn
  FROM rating_log
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND TRY_CAST(trim(rating) AS DOUBLE) IS NOT NULL
    AND isfinite(TRY_CAST(trim(rating) AS DOUBLE))
) WHERE rn = 1
"""

RATING_MATRIX_PROFILE_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       CASE WHEN count(DISTINCT user_id) * count(DISTINCT movie_id) > 0
            THEN (1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id))::DOUBLE) * 100
       END AS sparsity_pct
FROM ({DEDUPE_RATINGS_SQL})
"""

RATINGS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS n_ratings FROM ({DEDUPE_RATINGS_SQL}) GROUP BY user_id
"""

RATINGS_PER_MOVIE_SQL = f"""
SELECT movie_id, count(*) AS n_ratings FROM ({DEDUPE_RATINGS_SQL}) GROUP BY movie_id
"""

TOP_RATED_PER_USER_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, rating FROM (
  SELECT d.user_id, d.movie_id, m.title, d.rating,
         row_number() OVER (PARTITION BY d.user_id ORDER BY d.rating DESC, d.movie_id) AS rank
  FROM ({DEDUPE_RATINGS_SQL}) d JOIN movies m ON m.movie_id = d.movie_id
) WHERE rank <= 10
"""


def _bucket_sql(seed: int) -> str:
    return (f"(CAST(concat('0x', substr(md5(concat_ws(':', '{seed}', CAST(user_id AS VARCHAR), "
            f"CAST(movie_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10000)")


SAMPLE_RATINGS_SQL = f"""
SELECT * FROM ({DEDUPE_RATINGS_SQL}) WHERE {_bucket_sql(100)} < 10
"""

SPLIT_RATINGS_SQL = f"""
SELECT *, CASE WHEN {_bucket_sql(123)} < 8000 THEN 'train' ELSE 'test' END AS part
FROM ({DEDUPE_RATINGS_SQL})
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT m.movie_id, m.title, count(l.movie_id) AS n_raters, avg(CAST(l.rating AS DOUBLE)) AS mean_rating
FROM movies m LEFT JOIN ({LATEST_RATING_PER_PAIR_SQL}) l ON l.movie_id = m.movie_id
GROUP BY m.movie_id, m.title
"""

GENRE_RATING_STATS_SQL = f"""
WITH g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
), g2 AS (
  SELECT * FROM g WHERE genre <> '' AND genre <> '(no genres listed)'
), pm AS (
  SELECT movie_id, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS s
  FROM ({LATEST_RATING_PER_PAIR_SQL}) GROUP BY movie_id
)
SELECT genre, count(*) AS n_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings,
       sum(s) / sum(n) AS mean_rating
FROM g2 LEFT JOIN pm USING (movie_id) GROUP BY genre
"""

RATING_QUALITY_REPORT_SQL = """
SELECT "check", count(*) AS n_rows FROM (
  SELECT CASE
    WHEN user_id IS NULL THEN 'null_user'
    WHEN user_id NOT BETWEEN 1 AND 2147483647 THEN 'bad_user'
    WHEN movie_id IS NULL THEN 'null_movie'
    WHEN movie_id NOT BETWEEN 1 AND 2147483647 THEN 'bad_movie'
    WHEN rating IS NULL THEN 'null_rating'
    WHEN NOT regexp_full_match(trim(rating), '[0-9]+(\\.[0-9]+)?') THEN 'not_a_number'
    WHEN TRY_CAST(trim(rating) AS DOUBLE) NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
      THEN 'out_of_range'
    ELSE 'ok' END AS "check"
  FROM rating_log
) GROUP BY "check"
"""

INGEST_RATING_LOG_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, movie_id, CAST(TRY_CAST(trim(rating) AS DOUBLE) AS FLOAT) AS rating,
       to_timestamp(ts) AS rated_at
FROM rating_log
WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
  AND regexp_full_match(trim(rating), '[0-9]+(\\.[0-9]+)?')
  AND TRY_CAST(trim(rating) AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

INGEST_TAGS_SQL = """
SELECT user_id, movie_id, tag, to_timestamp(ts) AS tagged_at FROM tag_log
"""

UNION_RATINGS_DISTINCT_SQL = f"""
SELECT DISTINCT * FROM (
  {CLEAN_RATINGS_SQL}
  UNION ALL
  SELECT CAST(user_id AS INTEGER), movie_id, CAST(rating AS FLOAT) FROM app_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
)
"""
