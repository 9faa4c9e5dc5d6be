"""Catalog jobs over movies, links, title_meta and the app's ratings.

Each job of ``(spark, data_dir)`` reads the raw tables and returns a plan; the
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as C
from reelrank.session import dataset_path
from reelrank.sources.tables import read_table
from reelrank.sources.writers import (export_csv, publish_version,
                                      read_csv, replace_table)

CSV_CATALOG_SCHEMA = ("imdb_id INT, movie_id BIGINT, title STRING, year STRING, poster STRING, "
                      "site_rating FLOAT, summary STRING, time STRING, genres STRING")

# Parameters of the registered browse and search views.
SEARCH_TEXT = "The"
BROWSE_GENRE = "drama"
BROWSE_TEXT = "a"
BROWSE_PAGE = 2
CHANGES_SINCE = "2026-06-01 00:00:00"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog plan (see operators.catalog.build_catalog), unwritten."""
    return C.build_catalog(read_table(spark, data_dir, "movies"),
                           read_table(spark, data_dir, "links"),
                           read_table(spark, data_dir, "title_meta"))


def build_catalog(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the catalog and publish it as a new complete version."""
    root = out_root or dataset_path(spark, data_dir, "catalog")
    path = publish_version(catalog(spark, data_dir), root)
    return spark.read.parquet(path)


def load_movies_with_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join movies to their links and write the typed movie table."""
    out = out_dir or dataset_path(spark, data_dir, "ingest")
    joined = C.load_movies_with_links(read_table(spark, data_dir, "movies"),
                                      read_table(spark, data_dir, "links"))
    return spark.read.parquet(replace_table(joined, f"{out}/movies_with_links"))


def align_items_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies and links side by side, ids from either side kept."""
    return C.align_items_links(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "links"))


def latest_title_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest harvested record per title id, with how many records it had."""
    return C.latest_title_meta(read_table(spark, data_dir, "title_meta"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: linked, harvested, in the catalog; shows where titles drop out."""
    return C.catalog_coverage(read_table(spark, data_dir, "movies"),
                              read_table(spark, data_dir, "links"),
                              read_table(spark, data_dir, "title_meta"),
                              catalog(spark, data_dir))


def home_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight catalog movies by id, for the home page shelf."""
    return C.home_shelf(catalog(spark, data_dir), 8)


def item_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display fields of every catalog card: label, score text, blurb, genre line."""
    return C.item_cards(catalog(spark, data_dir))


def overlay_user_ratings(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Overlay one user's ratings; by default the smallest user id that rated."""
    app = read_table(spark, data_dir, "app_ratings")
    uid = F.lit(user_id) if user_id is not None else app.select(F.min("user_id")).scalar()
    return C.overlay_user_ratings(catalog(spark, data_dir), app, uid)


def search_titles_normalized(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Catalog titles matching a query, ignoring case, spaces and punctuation."""
    return C.search_titles(catalog(spark, data_dir), text, normalized=True)


def search_titles_literal(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Catalog titles matching a query the way the app searches: the query is
    stripped of non-word characters (spaces too) and lower-cased, the title
    only lower-cased, so ``toy story`` does not find ``Toy Story``."""
    return C.search_titles(catalog(spark, data_dir), text, normalized=False)


def browse_catalog(spark: SparkSession, data_dir: str, genre: str | None = BROWSE_GENRE,
                   text: str | None = BROWSE_TEXT, page: int = BROWSE_PAGE) -> DataFrame:
    """One page of catalog matches for a genre and title text, with totals."""
    return C.browse_catalog(catalog(spark, data_dir), genre, text, page, 8)


def rate_movies_page(spark: SparkSession, data_dir: str, user_id: int | None = None, genre: str | None = None,
                     text: str | None = None, page: int = 1) -> DataFrame:
    """One catalog page to rate, with the user's own stars; by default for the smallest
    user id that rated the first catalog movie."""
    app, entries = read_table(spark, data_dir, "app_ratings"), catalog(spark, data_dir)
    first = app.where(F.col("movie_id") == entries.select(F.min("movie_id")).scalar()).select(F.min("user_id")).scalar()
    return C.rate_movies_page(C.browse_catalog(entries, genre, text, page), app, first if user_id is None else user_id)


def catalog_changes(spark: SparkSession, data_dir: str, as_of: str = CHANGES_SINCE) -> DataFrame:
    """What the harvests after ``as_of`` (UTC) changed in the catalog."""
    movies, links, meta = (read_table(spark, data_dir, name) for name in ("movies", "links", "title_meta"))
    old = C.build_catalog(movies, links, meta.where(F.col("harvested_at") <= F.lit(as_of).cast("timestamp")))
    return C.catalog_changes(old, C.build_catalog(movies, links, meta))


def export_catalog_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog as CSV and read the export back with its schema."""
    path = out_dir or dataset_path(spark, data_dir, "export", "catalog_csv")
    written = export_csv(C.catalog_for_csv(catalog(spark, data_dir)), path)
    return read_csv(spark, written, CSV_CATALOG_SCHEMA)


def shared_imdb_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """External ids linked by several movies, which would duplicate catalog rows."""
    return C.shared_imdb_links(read_table(spark, data_dir, "links"))


# DuckDB statements of the same results.

LATEST_TITLE_META_SQL = """
SELECT imdb_id, title, year, poster, rating, summary, time, genres, harvested_at, runs FROM (
  SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY harvested_at DESC) AS rn,
         count(*) OVER (PARTITION BY imdb_id) AS runs
  FROM title_meta
) WHERE rn = 1
"""

CATALOG_SQL = f"""
SELECT TRY_CAST(r.imdb_id AS INTEGER) AS imdb_id, m.movie_id, r.title, r.year, r.poster,
       TRY_CAST(r.rating AS FLOAT) AS site_rating, r.summary, r.time,
       list_transform(r.genres, lambda g: lower(g)) AS genres
FROM movies m
JOIN links l ON l.movie_id = m.movie_id
JOIN ({LATEST_TITLE_META_SQL}) r ON r.imdb_id = l.imdb_id
WHERE m.title IS NOT NULL AND m.genres IS NOT NULL AND l.imdb_id IS NOT NULL
  AND r.title IS NOT NULL AND r.year IS NOT NULL AND r.poster IS NOT NULL
  AND r.rating IS NOT NULL AND r.summary IS NOT NULL AND r.time IS NOT NULL
  AND r.genres IS NOT NULL
"""

BUILD_CATALOG_SQL = CATALOG_SQL

ALIGN_ITEMS_LINKS_SQL = """
SELECT coalesce(m.movie_id, l.movie_id) AS movie_id, m.title, m.genres, l.imdb_id, l.tmdb_id
FROM movies m FULL JOIN links l ON l.movie_id = m.movie_id
"""

LOAD_MOVIES_WITH_LINKS_SQL = """
SELECT m.movie_id, m.title, m.genres, l.imdb_id, l.tmdb_id
FROM movies m LEFT JOIN links l ON l.movie_id = m.movie_id
"""

CATALOG_COVERAGE_SQL = f"""
SELECT m.movie_id,
       l.movie_id IS NOT NULL AS has_link,
       l.movie_id IS NOT NULL AND EXISTS (SELECT 1 FROM title_meta t WHERE t.imdb_id = l.imdb_id) AS has_metadata,
       m.movie_id IN (SELECT movie_id FROM ({CATALOG_SQL})) AS in_catalog
FROM movies m LEFT JOIN links l ON l.movie_id = m.movie_id
"""

HOME_SHELF_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS position, movie_id, title, poster, site_rating
FROM ({CATALOG_SQL}) ORDER BY movie_id LIMIT 8
"""

ITEM_CARDS_SQL = f"""
SELECT movie_id, title || ' - (' || year || ')' AS label,
       CASE WHEN site_rating IS NOT NULL THEN printf('%.2f', CAST(site_rating AS DOUBLE)) END AS score_text,
       substring(summary, 1, 100) || '...' AS blurb,
       array_to_string(genres, ' | ') AS genre_line
FROM ({CATALOG_SQL})
"""

OVERLAY_USER_RATINGS_SQL = f"""
SELECT c.movie_id, c.title, CAST(a.r AS FLOAT) AS my_rating
FROM ({CATALOG_SQL}) c LEFT JOIN (
  SELECT movie_id, max(rating) AS r FROM app_ratings
  WHERE user_id = (SELECT min(user_id) FROM app_ratings) GROUP BY movie_id
) a ON a.movie_id = c.movie_id
"""

SEARCH_TITLES_NORMALIZED_SQL = f"""
SELECT movie_id, title FROM ({CATALOG_SQL})
WHERE contains(lower(regexp_replace(title, '[^\\p{{L}}\\p{{N}}_]+', '', 'g')),
               lower(regexp_replace('{SEARCH_TEXT}', '[^\\p{{L}}\\p{{N}}_]+', '', 'g')))
"""

SEARCH_TITLES_LITERAL_SQL = f"""
SELECT movie_id, title FROM ({CATALOG_SQL})
WHERE contains(lower(title), lower(regexp_replace('{SEARCH_TEXT}', '[^\\p{{L}}\\p{{N}}_]+', '', 'g')))
"""

BROWSE_CATALOG_SQL = f"""
WITH m AS (
  SELECT * FROM ({CATALOG_SQL})
  WHERE list_contains(genres, '{BROWSE_GENRE}')
    AND contains(lower(title), lower(regexp_replace('{BROWSE_TEXT}', '[^\\p{{L}}\\p{{N}}_]+', '', 'g')))
), n AS (SELECT count(*) AS total FROM m)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS ordinal, movie_id, title, year,
         site_rating, genres, (SELECT total FROM n) AS total_matches,
         CAST(ceil((SELECT total FROM n) / 8.0) AS INTEGER) AS total_pages
  FROM m
) WHERE ordinal BETWEEN {(BROWSE_PAGE - 1) * 8 + 1} AND {BROWSE_PAGE * 8}
"""

EXPORT_CATALOG_CSV_SQL = f"""
SELECT imdb_id, movie_id, title, year, poster, site_rating, summary, time,
       CAST(to_json(genres) AS VARCHAR) AS genres
FROM ({CATALOG_SQL})
"""

SHARED_IMDB_LINKS_SQL = """
SELECT imdb_id, list_sort(list(movie_id)) AS movie_ids FROM links
GROUP BY imdb_id HAVING count(*) >= 2
"""

RATE_MOVIES_PAGE_SQL = f"""
WITH c AS ({CATALOG_SQL}), own AS (
  SELECT movie_id, max(rating) AS rating FROM app_ratings WHERE user_id = (
    SELECT min(user_id) FROM app_ratings WHERE movie_id = (SELECT min(movie_id) FROM c)) GROUP BY movie_id
)
SELECT CAST(row_number() OVER (ORDER BY c.movie_id) AS INTEGER) AS ordinal, c.movie_id, title, year, site_rating, genres,
       (SELECT count(*) FROM c) AS total_matches, CAST(ceil((SELECT count(*) FROM c) / 8.0) AS INTEGER) AS total_pages,
       CAST(own.rating AS FLOAT) AS my_rating, CAST(greatest(5 - (SELECT count(*) FROM own), 0) AS INTEGER) AS missing
FROM c LEFT JOIN own ON own.movie_id = c.movie_id ORDER BY c.movie_id LIMIT 8
"""

_OLD_CATALOG_SQL = CATALOG_SQL.replace("FROM title_meta", f"FROM title_meta WHERE harvested_at <= TIMESTAMP '{CHANGES_SINCE}'")
_CHANGED_SQL = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(C.CATALOG_COLUMNS) if c != "movie_id")

CATALOG_CHANGES_SQL = f"""
SELECT movie_id, change, CASE WHEN change = 'changed' THEN columns END AS changed_columns FROM (
  SELECT coalesce(o.movie_id, n.movie_id) AS movie_id, list_filter([{_CHANGED_SQL}], lambda c: c IS NOT NULL) AS columns,
         CASE WHEN o.movie_id IS NULL THEN 'added' WHEN n.movie_id IS NULL THEN 'removed' ELSE 'changed' END AS change
  FROM ({_OLD_CATALOG_SQL}) o FULL JOIN ({CATALOG_SQL}) n ON n.movie_id = o.movie_id
) WHERE len(columns) > 0
"""
