"""Harvest selection, crawl status and page extraction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


MAIN_PAGE = (
    '<html><head><script>var x = {"a": "</p>"};</script></head><body>'
    '<div class="sc-80d4314-0 hero"><h1>Caf&eacute; &amp; Co</h1>'
    '<div><ul><li><a class="ipc-link x" href="#">1999</a></li><li>PG</li><li>1h 5m</li></ul></div>'
    '<div class="sc-db8c1937-0 sc-80d4314-3"><div><div><a href="#"><div><div>'
    '<div class="sc-7ab21ed2-0"><div class="sc-7ab21ed2-2"><span class="sc-7ab21ed2-1">7.1</span>'
    '</div></div></div></div></a></div><div>pop</div></div></div></div>'
    '<div class="ipc-chip-list__scroller"><span class="ipc-chip__text">Drama</span>'
    '<span class="ipc-chip__text">War</span></div>'
    '<div class="ipc-media"><img srcset="a.jpg 190w, b.jpg 380w"></div>'
    '<p>Unclosed <b>bold</body></html>')


def test_url_round_trip_and_srcset_token(spark):
    from reelrank.functions.text import id_from_main_url, last_candidate_url, main_url
    df = spark.createDataFrame([("0114709",), ("12345678",)], "imdb_id STRING")
    back = df.select("imdb_id", id_from_main_url(main_url("imdb_id")).alias("back")).collect()
    assert all(r.imdb_id == r.back for r in back)
    src = spark.createDataFrame([("a.jpg 190w, b.jpg 380w",)], "s STRING")
    assert src.select(last_candidate_url(F.col("s"))).collect()[0][0] == "b.jpg"
