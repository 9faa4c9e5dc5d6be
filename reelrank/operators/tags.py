"""Tags that are often put on the same movies."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tags_together(tag_log: DataFrame, share: float = 0.05) -> DataFrame:
    """Sets of two or more tags that at least ``share`` of all tagged movies have
    together: tags (in order of their bytes) and n_movies.

    Tags compare in lower case without surrounding white space; empty ones don't count.
    """
    tag = F.lower(F.regexp_replace("tag", r"(?U)^\s+|\s+$", "")).alias("tag")
    movies = tag_log.select("movie_id", tag).where("tag != ''").groupBy("movie_id").agg(F.collect_set("tag").alias("items"))
    # A hair less, so that rounding never asks for one movie more than the share is.
    model = FPGrowth(itemsCol="items", minSupport=share * (1 - 1e-12)).fit(movies)
    return model.freqItemsets.where(F.size("items") > 1).select(F.array_sort("items").alias("tags"), F.col("freq").alias("n_movies"))
