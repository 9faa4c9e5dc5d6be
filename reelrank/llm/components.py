"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in
    ``links``, whose two columns are node ids.

    Rounds of star contraction: each node's neighbours are linked to the
    smallest of them, first the larger ones and then the smaller ones, until
    every component is a star around its smallest node. Minima are aggregated
    before they are shuffled, so a node with very many links costs no more than
    its links. Each round is written to the shared folder. Nulls, repeated links
    and links of a node to itself change nothing.
    """
    a, b = (F.col(c) for c in links.columns)
    star = stored(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    before = None
    while (now := _state(star)) != before and now[0]:
        before = now
        both = star.union(star.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo"))
        large = large.distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(least, "hi").where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        star = stored(least.toDF("hi", "lo").union(small).distinct(), "links")
    return star.toDF("node", "component").union(star.select("lo", "lo").distinct())


def _state(star: DataFrame) -> tuple:
    return tuple(star.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
