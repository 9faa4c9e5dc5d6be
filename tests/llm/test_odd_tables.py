"""Repeated rows, missing ids and columns with clashing names go through every operator.

All texts are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.llm import personal_data, quality, repeats, simhash

LONG = "Every document of this small table holds this one sentence of more than six words."
SCHEMA = "doc_id bigint, text string, lang string, _id int, _spans string, _found string, __key int, _times int"


@pytest.fixture(scope="module")
def odd_rows(spark):
    own = (1, "a", "b", 2, 3)
    rows = [(1, f"First here.\n{LONG}"), (1, f"First here.\n{LONG}"), (2, LONG), (None, LONG), (None, LONG), (3, None), (3, None), (4, ""), (1, f"Other text.\n{LONG}")]
    return spark.createDataFrame([(i, t, "en", *own) for i, t in rows], SCHEMA).repartition(3)


def test_one_copy_of_a_repeated_line_stays(odd_rows):
    cut = repeats.without_repeats(odd_rows)
    assert cut.columns == [*odd_rows.columns, "kept_spans"] and cut.count() == odd_rows.count()
    texts = [r.text for r in cut.collect()]
    assert sum(LONG in (t or "") for t in texts) == 1
    assert texts.count(None) == 2


def test_one_row_of_each_group_stays(odd_rows):
    kept = simhash.one_of_each(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text == LONG) == [(2, LONG)]


def test_masking_keeps_other_columns(odd_rows):
    masked = personal_data.masked(odd_rows.withColumn("text", F.lit("Mail someone@example.com now.")))
    assert masked.columns == odd_rows.columns
    assert {(r.text, r["_found"]) for r in masked.collect()} == {("Mail <email> now.", "b")}


def test_quality_keeps_the_columns(odd_rows):
    assert quality.accepted(odd_rows).columns == odd_rows.columns
    assert quality.accepted(odd_rows).count() == 0  # all are too short


def test_keys_count_beside_a_word_that_names_them(spark):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = {f'token = "{key}"': True, f"Commit {key} mends it.": False, "The password is incomprehensibilities": False,
             f"Use {key} as the API key": True}
    found = personal_data.with_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.text: bool(r.found) for r in found.collect()} == texts
