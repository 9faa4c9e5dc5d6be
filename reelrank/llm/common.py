"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources.writers import new_folder, stored

__all__ = ["UNSPACED", "documents", "free_names", "new_folder", "small_batches", "stored", "tokenizer_file", "with_running_total"]

# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no space between words, so
# each character counts as a word.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder the TOKENIZER_DIR variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with as many underscores in front as it takes for ``df`` to have none of them."""
    taken, prefix = {c.lower() for c in df.columns}, "_"
    while any(prefix + n in taken for n in names):
        prefix += "_"
    return [prefix + n for n in names]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of at most ``rows`` rows, so that what a task builds
    from them stays small beside them. Slices copy nothing."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_running_total(df: DataFrame, order_col: str, value_col: str, name: str,
                       descending: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over all rows before this one.

    Rows are range-partitioned by ``order_col``, summed within partitions, and
    shifted by the totals of earlier partitions, so no task sees all rows.
    ``df`` should be narrow: it is written to the shared folder first, as finding
    the ranges would otherwise repeat the work behind it.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(stored(df, "totals").repartitionByRange(parts, order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy("_part").agg(F.sum(value_col).alias("_sum"))
              .select("_part", F.coalesce(F.sum("_sum").over(before.orderBy("_part")), F.lit(0)).alias("_base")))
    within = F.coalesce(F.sum(value_col).over(before.partitionBy("_part").orderBy(order)), F.lit(0))
    # One row for each partition, so this side's size is bounded.
    return (ranged.withColumn("_within", within).join(F.broadcast(totals), "_part")
            .withColumn(name, F.col("_base") + F.col("_within")).drop("_part", "_within", "_base"))
