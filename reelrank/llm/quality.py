"""Reject documents by simple text rules and by n-gram perplexity.

The model is a modified Kneser-Ney model of runs of four bytes; letters count in
lower case, and symbols such as # and | are all alike. Spark counts the runs of all texts and smooths the counts;
the model holds every run that the corpus does, so it grows with the corpus. Tasks
look runs up in arrays sorted by hash. A model too large to send to every task is
joined with the texts' runs instead.

Runs of bytes tell how words are spelled, not which words stand together. A second
model, ``word_model``, holds every pair of neighbouring words, and a text has to be
likely by both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import free_names, small_batches, stored
from reelrank.llm.word_model import discounts, distinct, word_scores

ORDER = 4
# A model of up to so many n-grams is sent to every task: 160 MB there.
MOST_SENT = 8_000_000
# How far the limits lie at least from the middle half of perplexities, on a log scale:
# texts that are nearly alike must not shut out all others.
LEAST_REACH, LEAST_WORD_REACH = 0.05, 1.0
_PIECE = 1 << 20
_MOST_HELD = 1 << 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL_CHARS = b"#*$%&|<>"
_SYMBOLS_EACH = [bytes([b]) for b in _SYMBOL_CHARS]
_ALIKE = bytes.maketrans(_SYMBOL_CHARS, b"#" * len(_SYMBOL_CHARS))


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Every run of four bytes in ``text``, which is set between spaces, as a number
    of four digits to the base 256; in pieces of bounded size."""
    plain = (text or "").lower().encode("utf-8", "replace").translate(_ALIKE)
    data = np.frombuffer(b" " * (ORDER - 1) + plain + b" ", np.uint8)
    count = len(data) - ORDER + 1
    for at in range(0, count, _PIECE):
        stop = min(at + _PIECE, count)
        codes = data[at:stop].astype(np.int64)
        for i in range(1, ORDER):
            codes <<= 8
            codes |= data[at + i:stop + i]
        yield codes


def _tallied(pieces: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different n-grams in ``pieces`` and how often each occurs, in tables of
    bounded size; an n-gram may be in several."""
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting, size = [], 0
    for codes in pieces:
        waiting.append(codes)
        size += len(codes)
        if size >= _PIECE:
            keys, counts = _added(keys, counts, np.concatenate(waiting))
            waiting, size = [], 0
            if len(keys) > _MOST_HELD:
                yield keys, counts
                keys, counts = keys[:0], counts[:0]
    yield _added(keys, counts, np.concatenate([keys[:0], *waiting]))


def _added(keys: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, times = np.unique(codes, return_counts=True)
    every, place = np.unique(np.concatenate((keys, found)), return_inverse=True)
    total = np.zeros(len(every), np.int64)
    total[place[:len(keys)]] += counts
    total[place[len(keys):]] += times
    return every, total


def count_ngrams(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``ngram`` and ``n``, the number of texts that hold it, so that no text makes
    itself familiar by repetition. (Texts of over a million bytes count once for
    each million.) Each task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in small_batches(batches) for text in batch.column(0))
        for keys, counts in _tallied(distinct(codes) for text in texts for codes in ngrams(text)):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["ngram", "n"])

    return df.select(text_col).mapInArrow(run, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))


def smoothed(counts: DataFrame) -> DataFrame:
    """``ngram`` and ``log_p``, the log probability of its last byte after the others,
    for the n-grams in ``counts`` (a stored table, as it is read several times).

    Shorter n-grams count how many different bytes they follow. Each count gives up
    a discount, which its context hands on to the next shorter n-grams. A count of
    one is given up whole: the texts to score are counted too, and one that is like
    no other would else seem familiar. At most 256 n-grams share a context.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        levels.insert(0, levels[0].groupBy(_last(order).alias("ngram")).agg(F.count("*").alias("n")))
    rare = reduce(DataFrame.union, [level.where("n <= 4").groupBy(F.lit(i).alias("level"), "n").agg(F.count("*").alias("times"))
                                    for i, level in enumerate(levels)])
    times = {(r["level"], r["n"]): r["times"] for r in rare.collect()}  # at most 4 rows for each order
    shorter = None
    for i, level in enumerate(levels):
        twice, more = discounts([times.get((i, n), 0) for n in (1, 2, 3, 4)])
        off = F.when(F.col("n") == 1, 1.0).when(F.col("n") == 2, twice).otherwise(more)
        context = Window.partitionBy(F.shiftright("ngram", 8))
        total = F.sum("n").over(context)
        level = level.select("ngram", ((F.col("n") - off) / total).alias("own"), (F.sum(off).over(context) / total).alias("left"))
        if shorter is None:
            shorter = level.select("ngram", (F.col("own") + F.col("left") / 256).alias("p"))
        else:
            shorter = (level.withColumn("suffix", _last(i)).join(shorter.toDF("suffix", "p"), "suffix")
                       .select("ngram", (F.col("own") + F.col("left") * F.col("p")).alias("p")))
    return shorter.select("ngram", F.log("p").cast("float").alias("log_p"))


def _last(order: int) -> Column:
    """The last ``order`` bytes of an n-gram."""
    return F.col("ngram").bitwiseAND(F.lit(256**order - 1).cast("bigint"))


@dataclass
class NgramTable:
    """A smoothed model in arrays sorted by the n-grams' hashes. ``first`` is where
    the hashes with each leading ``bits`` bits start."""

    hashes: np.ndarray
    log_p: np.ndarray
    first: np.ndarray
    bits: int

    @classmethod
    def of(cls, keys: np.ndarray, log_p: np.ndarray) -> NgramTable:
        hashes = keys.astype(np.uint64) * _SPREAD
        order = np.argsort(hashes)
        hashes, bits = hashes[order], len(keys).bit_length() + 1
        first = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)
        # The last entry ends every search, and stands for all that the model lacks.
        least = log_p.min() if len(log_p) else np.float32(0)
        return cls(np.append(hashes, np.uint64((1 << 64) - 1)), np.append(log_p[order], least), first, bits)

    def score(self, text: str | None) -> float:
        """Mean log probability of the n-grams in ``text``. One that the model lacks
        counts like its least likely one."""
        total, count = 0.0, 0
        for codes in ngrams(text):
            hashes = codes.view(np.uint64) * _SPREAD
            place = self.first[(hashes >> np.uint64(64 - self.bits)).view(np.int64)]
            todo = np.flatnonzero(self.hashes[place] < hashes)
            while len(todo):
                place[todo] += 1
                todo = todo[self.hashes[place[todo]] < hashes[todo]]
            place[self.hashes[place] != hashes] = len(self.hashes) - 1
            total += float(self.log_p[place].sum(dtype=np.float64))
            count += len(codes)
        return total / count


def scores_by_join(df: DataFrame, model: DataFrame) -> DataFrame:
    """``score`` of each text, as ``NgramTable.score`` gives it, for a model of any
    size. ``df`` has an id, a hash of the text, and the text; all texts must be
    among those that the model counts."""
    names = ["score_id", "score_key", "ngram", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for i, text in enumerate(batch.column(2)):
                for keys, counts in _tallied(ngrams(text.as_py())):
                    row = pa.array(np.full(len(keys), i))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), batch.column(1).take(row), pa.array(keys), pa.array(counts)], names)

    kind = df.schema[0].dataType.simpleString()
    met = df.mapInArrow(run, f"score_id {kind}, score_key bigint, ngram bigint, n bigint")
    return (met.join(model, "ngram").groupBy("score_id", "score_key")
            .agg((F.sum(F.col("n") * F.col("log_p").cast("double")) / F.sum("n")).alias("score")))


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in three-word
    windows that occur twice or more."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in text.split("\n") if line.encode("utf-8", "replace").split()]
    spaces = sum(map(data.count, (b" ", b"\t", b"\n", b"\r", b"\x0b", b"\x0c")))
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    repeated = 0
    if len(ids) > 3:
        pairs = ids[:-1] * len(ids) + ids[1:]
        if len(ids) > 2_000_000:  # so that a window's number stays below 2^63
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(ids) + ids[2:]
        ranked = np.sort(windows)
        twice = ranked[1:][ranked[1:] == ranked[:-1]]
        if len(twice):
            often = np.isin(windows, twice)
            covered = np.zeros(len(ids), bool)
            for i in range(3):
                covered[i:len(ids) - 2 + i] |= often
            repeated = int(covered.sum())
    return len(words), len(text) - spaces, sum(map(data.count, _SYMBOLS_EACH)), len(lines) - len(set(lines)), repeated


def judged(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", width: float = 3.0,
           most_sent: int = MOST_SENT) -> DataFrame:
    """Each row's id with its text measures, ``perplexity`` and verdict ``kept``.

    ``base_failed`` is set for texts of fewer than 50 words, or with more than half
    of their words in repeated windows. The models count all texts. For each
    language, the band of accepted perplexities reaches ``width`` times the middle
    half's range (on a log scale) beyond it on either side, copies of a text counting once. Perplexities of words
    have only an upper limit: low ones are those of texts with copies. A null language is one
    of its own; an empty table gives an empty result. ``text_key`` is a hash of the
    text, which tells apart rows that share an id. A model of more than
    ``most_sent`` runs of bytes is joined instead of sent to every task; results are the same.
    """
    model = stored(smoothed(stored(count_ngrams(df, text_col), "ngrams")), "model")
    texts = df.select(F.col(id_col), F.col(lang_col), F.xxhash64(text_col), F.col(text_col))
    table = None
    if model.count() <= most_sent:
        rows = model.toArrow()
        table = df.sparkSession.sparkContext.broadcast(NgramTable.of(rows["ngram"].to_numpy(), rows["log_p"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            column = batch.column(3)
            measures = np.array([text_measures(t.as_py()) for t in column], np.int64).reshape(-1, 5)
            scores = [table and -table.value.score(t.as_py()) for t in column]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, measures.T), pa.array(scores, pa.float64())], names)

    names = ["doc_id", "lang", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity"]
    kinds = [df.schema[id_col].dataType.simpleString(), df.schema[lang_col].dataType.simpleString(), *["bigint"] * 6, "double"]
    rows = texts.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))
    same = F.col("doc_id").eqNullSafe(F.col("score_id")) & (F.col("text_key") == F.col("score_key"))
    if table is None:
        scores = scores_by_join(texts.select(texts.columns[0], *texts.columns[2:]), model)
        rows = rows.join(scores, same).withColumn("log_perplexity", -F.col("score")).select(*names)
    rows = rows.join(word_scores(df, id_col, text_col), same).select(*names, (-F.col("score")).alias("log_word_perplexity"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed), "quality")
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.75)), 10000) for m in ("log_perplexity", "log_word_perplexity")]
    different = rows.where("not base_failed").groupBy("lang", "text_key").agg(
        F.first("log_perplexity").alias("log_perplexity"), F.first("log_word_perplexity").alias("log_word_perplexity"))
    reach = F.greatest(width * F.expr("_q[1] - _q[0]"), F.lit(LEAST_REACH))
    word_reach = F.greatest(width * F.expr("_w[1] - _w[0]"), F.lit(LEAST_WORD_REACH))
    bands = (different.groupBy(F.col("lang").alias("_lang")).agg(quartiles[0].alias("_q"), quartiles[1].alias("_w"))
             .select("_lang", (F.expr("_q[0]") - reach).alias("_low"), (F.expr("_q[1]") + reach).alias("_high"),
                     (F.expr("_w[1]") + word_reach).alias("_high_word")))
    joined = rows.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    inside = F.col("log_perplexity").between(F.col("_low"), F.col("_high")) & (F.col("log_word_perplexity") <= F.col("_high_word"))
    return joined.select(
        "doc_id", *names[3:8], "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), "lang", "text_key",
        F.exp("log_perplexity").alias("perplexity"), F.exp("_low").alias("lowest"), F.exp("_high").alias("highest"),
        F.exp("log_word_perplexity").alias("word_perplexity"), F.exp("_high_word").alias("highest_word"))


def accepted(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", width: float = 3.0) -> DataFrame:
    """The rows of ``df`` whose texts ``judged`` keeps, unchanged."""
    same_id, same_text = free_names(df, "id", "key")
    good = judged(df, id_col, text_col, lang_col, width).where("kept").select("doc_id", "text_key").toDF(same_id, same_text)
    return df.join(good, F.col(id_col).eqNullSafe(F.col(same_id)) & (F.xxhash64(text_col) == F.col(same_text)), "left_semi")
