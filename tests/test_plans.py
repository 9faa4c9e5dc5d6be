"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re
from reelrank.plans import ratings as PR


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rating_scan_prunes_columns_and_pushes_id_filters(spark, sf001):
    text = plan_text(PR.clean_ratings(spark, sf001))
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "ts:" not in read_schema and "rating:string" in read_schema
    assert "PushedFilters: [IsNotNull(user_id), GreaterThanOrEqual(user_id,1)" in text


def test_aggregations_combine_map_side(spark, sf001):
    text = plan_text(PR.ratings_per_movie(spark, sf001))
    assert "partial_count" in text
