"""Catalog building and browsing: movies + links + harvested title records.

The catalog holds the movies whose harvested metadata is complete. The browse
operators (search, genre filter, pages, cards, shelves) are filters and small
top-k plans over it; totals are scalar subqueries, never a driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import lower_all, sanitize
from reelrank.functions.values import rating_number
from reelrank.session import ensure_checkpoint_dir

META_FIELDS = ["title", "year", "poster", "rating", "summary", "time", "genres"]

CATALOG_COLUMNS = ["imdb_id", "movie_id", "title", "year", "poster", "site_rating",
                   "summary", "time", "genres"]


def load_movies_with_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Every movie with its external ids (NULL when unlinked), text untouched."""
    return (movies.select("movie_id", "title", "genres")
            .join(links.select("movie_id", "imdb_id", "tmdb_id"), "movie_id", "left"))


def latest_title_meta(meta: DataFrame) -> DataFrame:
    """Newest harvested record per imdb_id, with the number of records seen.

    Crawl reruns append records, and records equal in (imdb_id, harvested_at) are
    copies. The newest time of each title is found on two narrow columns; only the
    records of that time are read whole.
    """
    fields = ["title", "year", "poster", "rating", "summary", "time", "genres", "harvested_at"]
    newest = meta.groupBy("imdb_id").agg(F.max("harvested_at").alias("harvested_at"), F.count(F.lit(1)).alias("runs"))
    return meta.join(newest, ["imdb_id", "harvested_at"]).select("imdb_id", *fields, "runs").distinct()


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove rows with a NULL (or NaN) in any listed column.

    Empty strings and empty arrays are values, so they stay.
    """
    return df.dropna(how="any", subset=columns)


def attach_metadata(linked: DataFrame, records: DataFrame) -> DataFrame:
    """Add harvested fields by imdb_id, compared as exact (zero-padded) text."""
    return linked.join(records, "imdb_id")


def conform_catalog(df: DataFrame) -> DataFrame:
    """The catalog's typed columns from joined movie, link and record rows.

    imdb_id becomes an integer (zeros lost), the site score a float (NULL
    when not numeric, such as N/A), genres lower-cased in order.
    """
    return df.select(
        F.col("imdb_id").try_cast("int").alias("imdb_id"),
        "movie_id", "title", "year", "poster",
        rating_number("rating").cast("float").alias("site_rating"),
        "summary", "time",
        lower_all("genres").alias("genres"))


def build_catalog(movies: DataFrame, links: DataFrame, meta: DataFrame) -> DataFrame:
    """Typed catalog of movies with complete metadata, genres lower-cased.

    Inner joins express "left join then drop incomplete rows" directly, so the
    optimizer can filter before joining. A NULL tmdb_id plays no part; empty
    strings and empty lists count as present; a non-numeric site score (N/A)
    becomes a NULL site_rating and the row stays.
    """
    records = drop_incomplete(latest_title_meta(meta), ["imdb_id", *META_FIELDS])
    items = drop_incomplete(movies, ["title", "genres"]).select("movie_id")
    linked = drop_incomplete(links, ["imdb_id"]).select("movie_id", "imdb_id")
    joined = attach_metadata(items.join(linked, "movie_id"), records.drop("runs", "harvested_at"))
    return conform_catalog(joined)


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Movies that differ between two catalogs: added, removed or changed, and the
    names of the columns that changed. Null equals null, and texts compare exactly."""
    before, after = (df.select("movie_id", F.struct(*[c for c in CATALOG_COLUMNS if c != "movie_id"]).alias(name))
                     for df, name in ((old, "before"), (new, "after")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c))
                                          for c in sorted(CATALOG_COLUMNS) if c != "movie_id"]))
    kind = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    return (before.join(after, "movie_id", "full").withColumn("changed_columns", differing).withColumn("change", kind).where("change IS NOT NULL")
            .select("movie_id", "change", F.when(F.col("change") == "changed", F.col("changed_columns")).alias("changed_columns")))


def align_items_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Movies and links side by side, keeping ids found on either side."""
    return movies.select("movie_id", "title", "genres").join(
        links.select("movie_id", "imdb_id", "tmdb_id"), "movie_id", "full")


def lookup(df: DataFrame, **keys) -> DataFrame:
    """Rows whose columns equal the given values, e.g. ``lookup(r, user_id=7)``."""
    cond = F.lit(True)
    for name, value in keys.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def catalog_coverage(movies: DataFrame, links: DataFrame, meta: DataFrame,
                     catalog: DataFrame) -> DataFrame:
    """How far each movie got: linked, harvested, in the catalog."""
    linked = links.select("movie_id", "imdb_id", F.lit(True).alias("has_link"))
    harvested = meta.select("imdb_id").distinct().withColumn("harvested", F.lit(True))
    listed = catalog.select("movie_id").distinct().withColumn("in_catalog", F.lit(True))
    joined = (movies.select("movie_id")
              .join(linked, "movie_id", "left")
              .join(harvested, "imdb_id", "left")
              .join(listed, "movie_id", "left"))
    return joined.select(
        "movie_id",
        F.coalesce("has_link", F.lit(False)).alias("has_link"),
        F.coalesce(F.col("has_link") & F.col("harvested"), F.lit(False)).alias("has_metadata"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))


def _positions(df: DataFrame, order: list[Column], name: str, start: int | Column = 0) -> DataFrame:
    """Number a few rows (a shelf or one page) 1..n in order, plus ``start``."""
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + start).cast("int"))


def home_shelf(catalog: DataFrame, n: int = 8) -> DataFrame:
    """First n catalog movies by movie_id, positions 1..n."""
    shelf = first_items(catalog.select("movie_id", "title", "poster", "site_rating"), ["movie_id"], n)
    return shelf.select("position", "movie_id", "title", "poster", "site_rating")


def item_cards(catalog: DataFrame) -> DataFrame:
    """Display fields of each card: label, score text, blurb, genre line.

    score_text has two decimals rounded half to even and no grouping; the
    blurb is the first 100 code points of the summary plus '...', always.
    """
    return catalog.select(
        "movie_id",
        F.concat(F.col("title"), F.lit(" - ("), F.col("year"), F.lit(")")).alias("label"),
        F.call_function("format_number", F.col("site_rating").cast("double"), F.lit("0.00")).alias("score_text"),
        F.concat(F.substring("summary", 1, 100), F.lit("...")).alias("blurb"),
        F.array_join("genres", " | ").alias("genre_line"))


def overlay_user_ratings(catalog: DataFrame, app_ratings: DataFrame, user_id: int | Column) -> DataFrame:
    """Every catalog movie with one user's own rating (largest if repeated)."""
    uid = user_id if isinstance(user_id, Column) else F.lit(user_id)
    mine = (app_ratings.where(F.col("user_id") == uid)
            .groupBy("movie_id").agg(F.max("rating").cast("float").alias("my_rating")))
    return catalog.select("movie_id", "title").join(mine, "movie_id", "left")


def rate_movies_page(page: DataFrame, app_ratings: DataFrame, user_id: int | Column, minimum: int = 5) -> DataFrame:
    """A page of ``browse_catalog`` with one user's own ratings (the largest if
    repeated), and how many more movies the user has to rate to get recommendations."""
    uid = user_id if isinstance(user_id, Column) else F.lit(user_id)
    own = app_ratings.where(F.col("user_id") == uid).groupBy("movie_id").agg(F.max("rating").cast("float").alias("my_rating"))
    missing = own.select(F.greatest(F.lit(minimum) - F.count("movie_id"), F.lit(0)).cast("int")).scalar()
    return page.join(own, "movie_id", "left").select(
        "ordinal", "movie_id", *[c for c in page.columns if c not in ("ordinal", "movie_id")], "my_rating", missing.alias("missing"))


def title_matches(title: str | Column, text: str, normalized: bool) -> Column:
    """Search predicate: the sanitised, lower-cased query inside the title.

    In normalized mode the title is sanitised too, so ``toy story`` finds
    ``Toy Story``; otherwise only the query is sanitised. An empty sanitised
    query matches every title.
    """
    t = F.col(title) if isinstance(title, str) else title
    needle = F.lower(sanitize(F.lit(text)))
    hay = F.lower(sanitize(t)) if normalized else F.lower(t)
    return hay.contains(needle)


def search_titles(catalog: DataFrame, text: str, normalized: bool = True) -> DataFrame:
    """Catalog movies whose title matches the query; see ``title_matches``."""
    return catalog.where(title_matches("title", text, normalized)).select("movie_id", "title")


def filter_by_genre(catalog: DataFrame, genre: str) -> DataFrame:
    """Movies whose lower-cased genre list holds exactly ``genre``."""
    return catalog.where(F.array_contains("genres", F.lit(genre)))


def search_in_genre(catalog: DataFrame, genre: str | None, text: str | None,
                    normalized: bool = False) -> DataFrame:
    """Both filters; either may be omitted (None)."""
    matches = catalog
    if genre is not None:
        matches = filter_by_genre(matches, genre)
    if text is not None:
        matches = matches.where(title_matches("title", text, normalized))
    return matches


def count_matches(matches: DataFrame, per_page: int = 8) -> tuple[Column, Column]:
    """Scalar subqueries: total matches and the page count for a page size."""
    total = matches.select(F.count(F.lit(1))).scalar()
    return total, F.ceil(total / F.lit(per_page)).cast("int")


def first_items(df: DataFrame, order_by: list[str], n: int = 8, name: str = "position") -> DataFrame:
    """The first n rows in a total order, numbered 1..n.

    ``orderBy().limit()`` plans a distributed top-k; only n rows reach the
    final single-partition numbering. End ``order_by`` with a key.
    """
    top = df.orderBy(*order_by).limit(n)
    return _positions(top, [F.col(c) for c in order_by], name)


def paginate(df: DataFrame, order_by: list[str], page: int, per_page: int = 8,
             name: str = "ordinal") -> DataFrame:
    """One 1-based page; row ordinals are (page - 1) * per_page + 1 onwards.

    A distributed top-(offset + n) then ``offset``; a page past the end is
    empty. Deep pages cost their offset.
    """
    if page < 1:
        raise ValueError("page starts at 1")
    offset = (page - 1) * per_page
    rows = df.orderBy(*order_by).offset(offset).limit(per_page)
    return _positions(rows, [F.col(c) for c in order_by], name, offset)


def browse_catalog(catalog: DataFrame, genre: str | None = None, text: str | None = None,
                   page: int = 1, per_page: int = 8) -> DataFrame:
    """One page of matches by movie_id, with the total and page count.

    The genre must equal an element of the lower-cased genres; the text is
    matched in literal mode. Both apply when both are given. The matches are
    checkpointed, so that counting and paging them build the catalog once.
    """
    ensure_checkpoint_dir(catalog.sparkSession)
    matches = search_in_genre(catalog, genre, text, normalized=False).select(
        "movie_id", "title", "year", "site_rating", "genres").checkpoint()
    total, pages = count_matches(matches, per_page)
    rows = paginate(matches, ["movie_id"], page, per_page)
    return rows.select("ordinal", "movie_id", "title", "year", "site_rating", "genres",
                       total.alias("total_matches"), pages.alias("total_pages"))


def catalog_for_csv(catalog: DataFrame) -> DataFrame:
    """Catalog with genres as compact JSON array text, ready for CSV."""
    return catalog.select(*[c for c in CATALOG_COLUMNS if c != "genres"],
                          F.to_json("genres").alias("genres"))


def shared_imdb_links(links: DataFrame) -> DataFrame:
    """External ids that two or more movies link to, with the movie ids.

    Counts are reduced first; only ids held twice or more are collected.
    """
    shared = (links.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= 2).select("imdb_id"))
    return (links.join(shared, "imdb_id", "left_semi")
            .groupBy("imdb_id")
            .agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids")))
