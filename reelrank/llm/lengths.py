"""Exact statistics of document lengths in tokens, for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.bpe import SPLIT_PATTERN, encoding
from reelrank.llm.common import small_batches, with_running_total


def length_histogram(df: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many texts have each encoded length. A
    null text has length 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoding(ranks_path, pattern).encode_ordinary
        for batch in small_batches(batches):
            lengths = np.fromiter((len(encode_text(t.as_py() or "")) for t in batch.column(0)), np.int64, batch.num_rows)
            found, counts = np.unique(lengths, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["n_tokens", "n_docs"])

    return (df.select(text_col).mapInArrow(run, "n_tokens bigint, n_docs bigint")
            .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))


def length_table(histogram: DataFrame) -> DataFrame:
    """Suffix sums over the histogram, one row for each length that occurs.

    For a context limit L, the row with the smallest ``n_tokens`` >= L answers:
    ``docs_from`` documents reach L, ``tokens_from`` are their tokens, and what is
    left when all texts are cut at L is (all tokens - ``tokens_from``) + L *
    ``docs_from``. ``kept_tokens`` is that number at L = ``n_tokens``, and
    ``quantile`` is the share of documents that are no longer than this.
    """
    sized = histogram.withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    longer = with_running_total(sized, "n_tokens", "n_docs", "docs_over", descending=True)
    longer = with_running_total(longer, "n_tokens", "tokens", "tokens_over", descending=True)
    totals = sized.agg(F.sum("n_docs").alias("all_docs"), F.sum("tokens").alias("all_tokens"))
    return longer.join(F.broadcast(totals)).select(  # totals are one row
        "n_tokens", "n_docs", (F.col("docs_over") + F.col("n_docs")).alias("docs_from"),
        (F.col("tokens_over") + F.col("tokens")).alias("tokens_from"),
        (F.col("all_tokens") - F.col("tokens_over") + F.col("n_tokens") * F.col("docs_over")).alias("kept_tokens"),
        (1 - F.col("docs_over") / F.col("all_docs")).alias("quantile"))


def kept_tokens(table: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limit`` and ``kept_tokens``: tokens left when every text is cut at
    each limit, from the rows of ``length_table``."""
    wanted = F.explode(F.array(*map(F.lit, limits))).alias("context_limit")
    return (table.select(wanted, "n_tokens", "n_docs").groupBy("context_limit")
            .agg(F.sum(F.least(F.col("n_tokens"), F.col("context_limit")) * F.col("n_docs")).alias("kept_tokens")))
