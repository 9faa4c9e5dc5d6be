"""Ratings beside what was known, or had been rated, at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import genre_set
from reelrank.functions.values import epoch_seconds_to_timestamp, rating_number

# Ratings meet a movie's scores within spans of so many seconds (30 days), so that
# neither a popular movie nor one that is harvested every minute makes one large group.
SPAN = 30 * 86400


def score_periods(links: DataFrame, meta: DataFrame) -> DataFrame:
    """From when until when each linked movie had which site score: movie_id,
    site_score, scored_at, until (null for the newest). Records without a number
    end no period; of several at one time, the highest counts."""
    numbers = (meta.select("imdb_id", F.col("harvested_at").alias("scored_at"), rating_number("rating").cast("float").alias("site_score"))
               .where("site_score IS NOT NULL").groupBy("imdb_id", "scored_at").agg(F.max("site_score").alias("site_score")))
    until = F.lead("scored_at").over(Window.partitionBy("imdb_id").orderBy("scored_at"))
    return numbers.withColumn("until", until).join(links.select("movie_id", "imdb_id"), "imdb_id").drop("imdb_id")


def site_score_at_rating(typed: DataFrame, links: DataFrame, meta: DataFrame, span: int = SPAN) -> DataFrame:
    """Every typed rating with the site score that was the newest one at its time.

    An as-of join: each score is carried through the spans of time in which it was
    valid, so a rating only meets the few scores of its own movie and span. Both
    score columns are null without an earlier score, a link or a time.
    """
    rated = typed.select("user_id", "movie_id", "rating", epoch_seconds_to_timestamp("ts").alias("rated_at"),
                         F.floor(F.col("ts") / span).alias("span"))
    number = lambda c: F.floor(F.unix_timestamp(c) / span)
    last = rated.select(F.max("span")).scalar()
    end = F.coalesce(number("until"), F.greatest(last, number("scored_at")))
    scores = score_periods(links, meta).withColumn("span", F.explode(F.sequence(number("scored_at"), end)))
    valid = ((F.col("r.movie_id") == F.col("s.movie_id")) & (F.col("r.span") == F.col("s.span")) & (F.col("scored_at") <= F.col("rated_at"))
             & (F.col("until").isNull() | (F.col("rated_at") < F.col("until"))))
    return rated.alias("r").join(scores.alias("s"), valid, "left").select(
        "user_id", "r.movie_id", "rating", "rated_at", "site_score", "scored_at")


def movie_rating_trend(typed: DataFrame, days: int = 30) -> DataFrame:
    """Each movie's number of ratings and mean rating over the last ``days`` days, for
    each day on which it was rated. Rows equal in all columns count once.

    Ratings are summed by movie and day first, so a popular movie is a few thousand
    rows when its days are put in order.
    """
    day = F.to_date(epoch_seconds_to_timestamp("ts"))
    daily = (typed.where("ts IS NOT NULL").distinct().groupBy("movie_id", day.alias("day"))
             .agg(F.count("*").alias("n"), F.sum(F.col("rating").cast("double")).alias("total")))
    last = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    n = F.sum("n").over(last)
    return daily.select("movie_id", "day", n.alias("n_ratings"), (F.sum("total").over(last) / n).alias("mean_rating"))


def summarised_days(typed: DataFrame) -> DataFrame:
    """For each UTC day its ratings and a sketch of its users, from which the number of
    different users in any set of days can be told within about 1 %."""
    day = F.to_date(epoch_seconds_to_timestamp("ts")).alias("day")
    return typed.where("ts IS NOT NULL").groupBy(day).agg(F.count("*").alias("n_ratings"), F.hll_sketch_agg("user_id", F.lit(14)).alias("users"))


def raters_by_period(days: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Ratings and about how many different users each period had, from ``summarised_days``.

    ``periods`` has first and last days (period_start, period_end); by default every
    calendar month and year with ratings is a period. A day may be summarised in parts.
    """
    if periods is None:
        month, year = F.trunc("day", "month"), F.trunc("day", "year")
        spans = F.inline(F.array(F.struct(month.alias("period_start"), F.last_day("day").alias("period_end")),
                                 F.struct(year.alias("period_start"), F.date_sub(F.add_months(year, 12), 1).alias("period_end"))))
        dated = days.select("n_ratings", "users", spans)
    else:
        dated = days.join(F.broadcast(periods), F.col("day").between(F.col("period_start"), F.col("period_end")))
    return dated.groupBy("period_start", "period_end").agg(
        F.sum("n_ratings").alias("n_ratings"), F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("approx_users"))


def rating_totals(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings by genre, year and stars with every subtotal; all_genres, all_years and
    all_stars tell totals from unknown values. Rows equal in all columns count once.

    Ratings are counted by movie first, so that genres multiply only those counts. A
    rating counts in each genre of its movie, and once where genres are totalled.
    """
    counts = (valid.distinct().groupBy("movie_id", F.year("rated_at").alias("rating_year"), F.col("rating").alias("stars"))
              .agg(F.count("*").alias("n")))
    genres = movies.select("movie_id", genre_set("genres").alias("genres"))
    by_genre = counts.join(genres, "movie_id", "left").select(F.explode_outer("genres").alias("genre"), "rating_year", "stars", "n")
    sets = [[], ["stars"], ["rating_year"], ["rating_year", "stars"]]
    totalled = lambda c: (F.grouping(c) == 1).alias({"rating_year": "all_years", "stars": "all_stars"}[c])
    sums = F.sum("n").alias("n_ratings")
    parts = by_genre.groupingSets([["genre", *s] for s in sets], "genre", "rating_year", "stars").agg(totalled("rating_year"), totalled("stars"), sums)
    whole = counts.groupingSets(sets, "rating_year", "stars").agg(totalled("rating_year"), totalled("stars"), sums)
    return (parts.withColumn("all_genres", F.lit(False))
            .unionByName(whole.withColumn("genre", F.lit(None).cast("string")).withColumn("all_genres", F.lit(True)))
            .where("n_ratings IS NOT NULL")
            .select("genre", "rating_year", "stars", "all_genres", "all_years", "all_stars", "n_ratings"))


def list_uptake(published: DataFrame, classified: DataFrame) -> DataFrame:
    """How many movies at each rank of the published lists users went on to rate, their
    mean rating, and the mean score that had been predicted for them.

    ``published`` has each user's newest list; ``classified`` the rating events with
    their effect. A movie counts as rated if an event after the list took effect.
    """
    entries = (published.select("user_id", "seen_seq", F.posexplode("recommendations").alias("place", "entry"))
               .where("entry.movie_id IS NOT NULL").groupBy("user_id", "seen_seq", F.col("entry.movie_id").alias("movie_id"))
               .agg(F.min("place").alias("place"), F.min_by("entry.score", "place").alias("score")))
    later = (classified.where("kind != 'miss'").join(entries, ["user_id", "movie_id"]).where("seq > seen_seq")
             .groupBy("user_id", "movie_id").agg(F.max_by("rating", "seq").alias("rating")))
    score = F.when(F.col("rating").isNotNull(), F.col("score").cast("double"))
    return entries.join(later, ["user_id", "movie_id"], "left").groupBy((F.col("place") + 1).alias("rank")).agg(
        F.count("*").alias("n_listed"), F.count("rating").alias("n_rated"), F.avg(F.col("rating").cast("double")).alias("mean_rating"), F.avg(score).alias("mean_score"))
