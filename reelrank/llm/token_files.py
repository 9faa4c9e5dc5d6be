"""Token ids in ORC files: run-length encoded integers, row indexes and Bloom
filters on document ids, so that readers split files by stripe and skip what
cannot hold the documents they look for."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import small_batches, with_running_total
from reelrank.llm.encoding import text_encoder

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "compression": "snappy",
}


def with_token_ids(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row, with ``end_id`` after
    each text's own ids if given. A null text has no ids of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, offsets = text_encoder(tokenizer_path).encode(batch.column(1))
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def write_token_files(df: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int | None = None) -> str:
    """Encode every text and write ``doc_id`` and ``ids`` as ORC below ``path``.

    Files hold consecutive ranges of ids, in ascending order within and across
    files; rows without an id come first. Nothing may exist at ``path``.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    with_token_ids(ordered, tokenizer_path, end_id=end_id).write.options(**ORC_OPTIONS).orc(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_token_files``; filters on ``doc_id`` skip stripes."""
    return spark.read.orc(path)


def token_index(files: DataFrame) -> DataFrame:
    """Where each document's ids lie in the stream of all ids: ``doc_id``,
    ``start``, ``n_tokens`` and ``ids_crc32``, the checksum of its ids as
    little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lists = batch.column(1)
            offsets = lists.offsets.to_numpy()
            own = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
            offsets = offsets - offsets[0]
            data = memoryview(own.to_numpy().astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                                             ["doc_id", "n_tokens", "ids_crc32"])

    kind = files.schema["doc_id"].dataType.simpleString()
    rows = files.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids_crc32 bigint")
    return with_running_total(rows, "doc_id", "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")
