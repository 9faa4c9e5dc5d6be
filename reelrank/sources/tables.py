"""Declared schemas of the raw input tables, and a reader that applies them.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reading with a
declared schema (never inference) keeps types stable across files and lets
Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL of each raw table, in the column order of the files.
SCHEMAS: dict[str, str] = {
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "links": "movie_id BIGINT, imdb_id STRING, tmdb_id STRING",
    "rating_log": "user_id BIGINT, movie_id BIGINT, rating STRING, ts BIGINT",
    "tag_log": "user_id BIGINT, movie_id BIGINT, tag STRING, ts BIGINT",
    "title_meta": ("imdb_id STRING, title STRING, year STRING, poster STRING, "
                   "rating STRING, summary STRING, time STRING, "
                   "genres ARRAY<STRING>, harvested_at TIMESTAMP"),
    "crawl_pages": ("page_id BIGINT, url STRING, fetched_at TIMESTAMP, "
                    "http_status INT, html STRING"),
    "app_users": "email STRING, user_id BIGINT, created_at TIMESTAMP",
    "app_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE",
    "rating_events": ("seq BIGINT, user_id BIGINT, op STRING, payload STRING, "
                      "event_ts TIMESTAMP"),
    "onboarding_answers": ("user_id BIGINT, position INT, movie_id BIGINT, "
                           "answer STRING, answered_at TIMESTAMP"),
    "signups": "signup_id BIGINT, email STRING, signed_at TIMESTAMP",
    "published_lists": ("list_id BIGINT, user_id BIGINT, "
                        "recommendations ARRAY<STRUCT<movie_id: BIGINT, score: FLOAT>>, seen_seq BIGINT"),
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    ``columns`` projects at the scan (only those columns are read);
    ``fmt`` reads another file format stored under the same name.
    """
    path = f"{root.rstrip('/')}/{name}.{fmt}" if fmt != "parquet" else table_path(root, name)
    df = spark.read.schema(SCHEMAS[name]).format(fmt).load(path)
    return df.select(*columns) if columns else df
