"""Exact global row numbers without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def with_ordinal(df: DataFrame, order_cols: list[str | Column], name: str = "ordinal") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_cols`` order.

    ``row_number()`` over an unpartitioned window would sort every row in one
    task. Instead the rows are range-partitioned and sorted within partitions;
    ``monotonically_increasing_id`` then holds (partition, index in partition).
    The data is checkpointed to the shared folder so that the per-partition
    counts and the rows come from the very same partitioning; the prefix sum
    runs over one row per partition, a table whose size is bounded by the
    partition count and is broadcast. ``order_cols`` (names or sort
    expressions such as ``F.desc("x")``) should order rows totally.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (ranged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_offset"))


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                       name: str = "rank") -> DataFrame:
    """1-based position of each row inside its group, in ``order_cols`` order.

    Same result as ``row_number()`` over a window partitioned by the group,
    but no group has to fit in one task: rows get a global ordinal in
    (group, order) order from range partitions, which split a huge group
    across tasks, and the rank is the ordinal minus the group's first
    ordinal (a partial aggregate, joined back by group).
    """
    numbered = with_ordinal(df, [*group_cols, *order_cols], "_ord")
    firsts = numbered.groupBy(*group_cols).agg(F.min("_ord").alias("_first"))
    return (numbered.join(firsts, group_cols)
            .withColumn(name, (F.col("_ord") - F.col("_first") + 1).cast("int"))
            .drop("_ord", "_first"))
