"""Jobs of (spark, data_dir) that apply the corpus operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, lengths, neighbours, packing, personal_data, quality, repeats, simhash, token_files, warc
from reelrank.llm.common import documents, new_folder, stored, tokenizer_file


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that earlier ones hold."""
    return repeats.without_repeats(documents(spark, data_dir).select("doc_id", "text"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in ORC files, and index what the files hold."""
    path = token_files.write_token_files(documents(spark, data_dir), new_folder(spark, "tokens"),
                                         tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.token_index(token_files.read_token_files(spark, path))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and give digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(documents(spark, data_dir), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    found = personal_data.with_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")
    return found.select("doc_id", *(personal_data.count_of(F.col("found"), k).alias(f"n_{k}") for k in basic),
                        F.sha2(personal_data.span_list(F.col("found"), basic), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("found")).alias("spans"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, perplexity and verdict of every document."""
    return quality.judged(documents(spark, data_dir))


def token_length_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents and tokens reach each length, for any context limit."""
    histogram = stored(lengths.length_histogram(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken")), "lengths")
    return lengths.length_table(histogram)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records they hold."""
    folder = new_folder(spark, "archives")
    paths = warc.write_archives(documents(spark, data_dir, "pages"), folder)
    return warc.read_archives(paths, folder).drop("payload", "url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of every document lies in training sequences of 2048."""
    return packing.packed(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=1)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    found = neighbours.nearest(documents(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")
