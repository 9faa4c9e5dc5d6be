"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that stay,
with the columns of ``documents``; the last returns where their tokens go. ``run``
writes every stage's result to the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import packing, personal_data, quality, repeats, simhash
from reelrank.llm.common import documents, stored, tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the text rules and their language's perplexity band accept."""
    return quality.accepted(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the lowest id of each group of near duplicates."""
    return simhash.one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less the lines and sentences that earlier ones hold."""
    cut = repeats.without_repeats(docs, kept_col="_kept").drop("_kept")
    return _measured(cut)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return _measured(personal_data.masked(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every token in sequences of 2048."""
    return packing.packed(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeated_text", without_repeats),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
