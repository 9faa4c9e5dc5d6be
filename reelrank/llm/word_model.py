"""How likely texts are by which words stand together, for corpora of any size.

A modified Kneser-Ney model of word pairs grows nearly as fast as the texts. It gets
too large to send to every task, and costly to join row by row. So texts are kept in
blocks of numbered words, and blocks ask for what they need: each sends its different
pairs, as packed arrays sorted by hash, to the buckets that add them up, and gets the
sums back in the order it asked. Words are asked for in the same way. A pair takes
about four bytes on the way there and less than one back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import UNSPACED, new_folder, small_batches, stored

# Words in a block, but for a longer text, which is a block of its own.
BLOCK_WORDS = 1 << 22
# Entries that a bucket adds up in one task.
BUCKET_ENTRIES = 1 << 20
# Words and pairs go by hashes of 48 bits: a million million pairs would mix up one in 300.
_DROPPED_BITS = np.uint64(16)
_NO_MARKS = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_ANSWERS = "block bigint, kind int, bucket bigint, sums array<binary>, met array<bigint>"


def word_hashes(text: str | None) -> np.ndarray:
    """A hash above 0 of each word in ``text``, in order; case and punctuation don't count."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    words = text.encode("utf-8", "replace").translate(_NO_MARKS).split()
    return np.maximum(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> _DROPPED_BITS, np.uint64(1))


def discounts(times: list[int]) -> tuple[float, float]:
    """What entries met twice, and more often, give up, by how many entries are met
    once to four times."""
    n1, n2, n3, n4 = (max(1, n) for n in times[:4])
    y = n1 / (n1 + 2 * n2)
    return min(max(2 - 3 * y * n3 / n2, 0.1), 1.9), min(max(3 - 4 * y * n4 / n3, 0.1), 2.9)


def word_scores(df: DataFrame, id_col: str, text_col: str, block_words: int = BLOCK_WORDS,
                bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``score_id``, ``score_key`` (the text's hash) and ``score``, the mean log
    probability of a text's words, each after the one before it; once for equal rows.

    Both ends of a text count as a word. A pair counts the texts that hold it. It
    gives up a discount, all of it if only one text holds the pair, which goes to
    words by how many different words they follow.
    """
    spark = df.sparkSession
    id_type = df.schema[id_col].dataType.simpleString()
    table = f"word_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # In buckets, so that answers come to the blocks and the blocks stay where they are.
    (df.select(F.col(id_col), F.xxhash64(text_col), F.col(text_col))
     .mapInArrow(_blocks(block_words), f"block bigint, ids array<{id_type}>, keys array<bigint>, size bigint, words binary, times binary, places binary")
     .write.bucketBy(buckets, "block").option("path", new_folder(spark, "blocks")).saveAsTable(table))
    try:
        blocks = spark.table(table)
        size = blocks.agg(F.sum("size")).first()[0] or 0
        parts = size // bucket_entries + 1
        pairs = _answers(blocks.select("block", "words", "times", "places").mapInArrow(_ask_for_pairs(parts), _asked(1)), 0)
        pairs_met = _met(pairs)
        answered = pairs.groupBy("block")
        words = _answers(blocks.select("block", "words", "times", "places").groupBy("block").cogroup(answered)
                         .applyInArrow(_ask_for_words(parts), _asked(5)), 1)
        scored = (blocks.groupBy("block").cogroup(pairs.union(words).groupBy("block"))
                  .applyInArrow(_score(pairs_met, _met(words)), f"score_id {id_type}, score_key bigint, score double"))
        return stored(scored.dropDuplicates(["score_id", "score_key"]), "word_scores")
    finally:
        spark.sql(f"DROP TABLE {table}")


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different ``numbers`` in ascending order; for many, far faster than ``np.unique``."""
    ascending = np.sort(numbers)
    return ascending[np.diff(ascending, prepend=ascending[:1] - 1) != 0]


def _numbered(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ``numbers`` in ascending order, where one of each stands, and every
    number's place among them. Takes half the memory of ``np.unique``."""
    order = np.argsort(numbers)
    ascending = numbers[order]
    new = np.append(True, ascending[1:] != ascending[:-1])
    different = ascending[new]
    del ascending
    first = order[new]
    place = np.empty(len(order), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return different, first, place


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed: first the lowest bytes of all, then the next ones."""
    rows = numbers.astype(np.uint64, copy=False).view(np.uint8).reshape(-1, 8)
    packer = zstandard.ZstdCompressor(level=1).compressobj(size=rows.size)
    return b"".join([*(packer.compress(np.ascontiguousarray(plane)) for plane in rows.T), packer.flush()])


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, len(planes) // 8).T).view(np.uint64).ravel()


def _gaps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def _blocks(most_words: int):
    """Put rows of id, key and text into blocks. A block's words stand in one row,
    with a 0 before, between and after texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, words, size = [], [], [], 0
        for batch in batches:
            for id_, key, text in zip(*batch.columns, strict=True):
                found = word_hashes(text.as_py())
                if ids and size + len(found) > most_words:
                    yield _block(batch.schema.field(0).type, ids, keys, words)
                    ids, keys, words, size = [], [], [], 0
                ids.append(id_.as_py())
                keys.append(key.as_py())
                words.append(found)
                size += len(found) + 1
        if ids:
            yield _block(batch.schema.field(0).type, ids, keys, words)

    return run


def _block(id_type: pa.DataType, ids: list, keys: list, texts: list[np.ndarray]) -> pa.RecordBatch:
    end = np.zeros(1, np.uint64)
    row = np.concatenate([end, *(part for text in texts for part in (text, end))])
    texts.clear()  # a block is large, so that it shouldn't be held twice
    size = len(row)
    words, _, place = _numbered(row)
    del row
    times = np.bincount(place)
    rank = np.empty(len(words), np.int32)  # common words get small numbers, which pack well
    rank[np.argsort(-times, kind="stable")] = np.arange(len(words))
    return pa.RecordBatch.from_pydict({
        "block": pa.array([uuid.uuid4().int >> 65], pa.int64()), "ids": pa.array([ids], pa.list_(id_type)),
        "keys": pa.array([keys], pa.list_(pa.int64())), "size": pa.array([size], pa.int64()),
        "words": [_packed(_gaps(words))], "times": [_packed(times)], "places": [_packed(rank[place])]})


class _Pairs:
    """The pairs in a block. ``before`` and ``word`` are places in ``words``, and
    ``place`` is each pair's place in ``hashes``, the different pairs."""

    def __init__(self, block: dict):
        self.words = np.cumsum(_unpacked(block["words"]), dtype=np.uint64)
        by_rank = np.argsort(-_unpacked(block["times"]).astype(np.int64), kind="stable").astype(np.int32)
        row = by_rank[_unpacked(block["places"]).view(np.int64)]
        self.before, self.word = row[:-1], row[1:]
        mixed = self.words[self.before]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += self.words[self.word]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed >>= _DROPPED_BITS
        self.hashes, self.first, self.place = _numbered(mixed)
        self.text = np.cumsum(self.before == 0, dtype=np.int32) - 1


def _asked(n_values: int) -> str:
    return "block bigint, bucket bigint, hashes binary, " + ", ".join(f"v{i} binary" for i in range(n_values))


def _questions(block: int, parts: int, hashes: np.ndarray, *values: np.ndarray) -> pa.Table:
    """``hashes``, which ascend, and their values, cut by bucket."""
    bucket = ((hashes >> np.uint64(16)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    used, starts = np.unique(bucket, return_index=True)
    cuts = list(zip(starts, [*starts[1:], len(hashes)], strict=True))
    return pa.table({"block": pa.array([block] * len(used), pa.int64()), "bucket": used, "hashes": [_packed(_gaps(hashes[a:b])) for a, b in cuts]}
                    | {f"v{i}": [_packed(v[a:b]) for a, b in cuts] for i, v in enumerate(values)})


def _ask_for_pairs(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            block = batch.to_pylist()[0]
            pairs = _Pairs(block)
            different = distinct(pairs.text * np.int64(len(pairs.hashes)) + pairs.place) % len(pairs.hashes)
            yield from _questions(block["block"], parts, pairs.hashes, np.bincount(different)).to_batches()

    return run


def _answers(asked: DataFrame, kind: int) -> DataFrame:
    """For each question, the values added up over all blocks. Exactly one block is
    told that an entry is its own, so that what blocks derive can be added up too.
    ``met`` tells how many entries have a last value of one to four, then the number
    of entries and the sum of these values."""
    n_values = len(asked.columns) - 3

    def run(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_unpacked(h), dtype=np.uint64) for h in table["hashes"].to_pylist()]
        _, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        ends = np.cumsum([len(h) for h in hashes])[:-1]
        own = np.zeros(len(place), np.int64)
        own[first] = 1
        sums = [own]
        for i in range(n_values):
            values = np.concatenate([_unpacked(v) for v in table[f"v{i}"].to_pylist()])
            total = np.bincount(place, values).astype(np.int64)
            sums.append(total[place])
        met = [*(int((total == n).sum()) for n in (1, 2, 3, 4)), len(total), int(total.sum())]
        packed = zip(*([_packed(part) for part in np.split(s, ends)] for s in sums), strict=True)
        rows = table.num_rows
        return pa.table({"block": table["block"], "kind": pa.array([kind] * rows, pa.int32()), "bucket": table["bucket"],
                         "sums": pa.array([list(p) for p in packed], pa.list_(pa.binary())),
                         "met": pa.array([met] + [[0] * 6] * (rows - 1), pa.list_(pa.int64()))})

    return stored(asked.groupBy("bucket").applyInArrow(run, _ANSWERS), "answers")


def _met(answers: DataFrame) -> list[int]:
    return [n or 0 for n in answers.agg(*(F.sum(F.col("met")[i]) for i in range(6))).first()]


def _sums(answers: pa.Table, kind: int) -> list[np.ndarray]:
    """What a block was told, in the order in which it asked."""
    rows = sorted((r for r in answers.select(["kind", "bucket", "sums"]).to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
    return [np.concatenate([_unpacked(part) for part in parts]).view(np.int64) for parts in zip(*(r["sums"] for r in rows), strict=True)]


def _ask_for_words(parts: int):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        pairs = _Pairs(block)
        own, n = _sums(answers, 0)
        before, word = pairs.before[pairs.first], pairs.word[pairs.first]
        sums = [np.bincount(at, weights, len(pairs.words)) for at, weights in (
            (before, own * n), (before, own * (n == 1)), (before, own * (n == 2)), (before, own * (n > 2)), (word, own))]
        return _questions(block["block"], parts, pairs.words, *sums)

    return run


def _score(pairs_met: list[int], words_met: list[int]):
    twice, more = discounts(pairs_met)
    word_twice, word_more = discounts(words_met)
    once_met, twice_met, _, _, n_words, n_pairs = words_met
    # Some word follows another in every pair, so no word is met less than once.
    given_up = once_met + word_twice * twice_met + word_more * (n_words - once_met - twice_met)

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        pairs = _Pairs(block)
        _, n = _sums(answers, 0)
        _, total, ones, twos, others, follows = _sums(answers, 1)
        word_off = np.select([follows == 1, follows == 2], [1.0, word_twice], word_more)
        likely = (follows - word_off + given_up / n_words) / n_pairs
        left = ones + twice * twos + more * others
        before, word = pairs.before[pairs.first], pairs.word[pairs.first]
        off = np.select([n == 1, n == 2], [1.0, twice], more)
        log_p = np.log((n - off + left[before] * likely[word]) / total[before])
        scores = np.bincount(pairs.text, log_p[pairs.place]) / np.bincount(pairs.text)
        return pa.table({"score_id": blocks["ids"].combine_chunks().flatten(), "score_key": blocks["keys"].combine_chunks().flatten(),
                         "score": scores})

    return run
