"""Column expressions over titles, genres, ids and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that is not a Unicode letter, digit or underscore.
NON_WORD = r"[^\p{L}\p{N}_]+"

# Genre text of a movie that has none.
NO_GENRES = "(no genres listed)"

# Site the title pages were harvested from.
DEFAULT_BASE_URL = "https://www.films.example"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize(c: str | Column) -> Column:
    """Delete every non-word character, spaces included; accents stay."""
    return F.regexp_replace(_col(c), NON_WORD, "")


def primary_genre(c: str | Column) -> Column:
    """Text before the first pipe of a pipe-separated genre list."""
    return F.split_part(_col(c), F.lit("|"), F.lit(1))


def genre_set(c: str | Column) -> Column:
    """Distinct non-empty genres of a pipe-separated list, sentinel removed."""
    pieces = F.split(_col(c), r"\|")
    return F.array_distinct(
        F.filter(pieces, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRES))))


def lower_all(c: str | Column) -> Column:
    """Lower-case every element of a string array, order kept."""
    return F.transform(_col(c), lambda g: F.lower(g))


def main_url(imdb_id: str | Column, base: str = DEFAULT_BASE_URL) -> Column:
    """``<base>/title/tt<id>/``, the main page of a title."""
    return F.concat(F.lit(base.rstrip("/") + "/title/tt"), _col(imdb_id), F.lit("/"))


def plot_url(imdb_id: str | Column, base: str = DEFAULT_BASE_URL) -> Column:
    """The plot summary page of a title."""
    return F.concat(main_url(imdb_id, base), F.lit("plotsummary"))


def id_from_main_url(c: str | Column) -> Column:
    """Title id of a main-page URL that ends in ``/tt<id>/``."""
    part = F.try_element_at(F.split(_col(c), "/"), F.lit(-2))
    return F.substring(part, 3, 1 << 30)


def title_id_in_url(c: str | Column) -> Column:
    """Digits X of ``/title/ttX/`` anywhere in a URL; NULL when absent."""
    found = F.regexp_extract(_col(c), r"/title/tt([0-9]+)/", 1)
    return F.when(found != "", found)


def last_candidate_url(srcset: str | Column) -> Column:
    """Second-last space-separated token of a srcset: the largest image URL."""
    return F.try_element_at(F.split(_col(srcset), " "), F.lit(-2))


def json_record(*cols: str) -> Column:
    """The named columns as one self-describing JSON object per row."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def from_json_record(c: str | Column, schema: str) -> Column:
    """Inverse of ``json_record``: JSON object text back to a struct."""
    return F.from_json(_col(c), schema)
