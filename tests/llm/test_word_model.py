"""The word model against a plain version that holds all pairs in dictionaries."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import word_model


def plain_scores(texts: list[str | None]) -> list[float]:
    """Mean log probability of each text's words by a modified Kneser-Ney model."""
    rows = [[0, *word_model.word_hashes(t).tolist(), 0] for t in texts]
    counts = Counter(pair for row in rows for pair in set(zip(row, row[1:])))
    follows = Counter(word for _, word in counts)

    def steps(values) -> list[float]:
        n1, n2, n3, n4 = (max(1, sum(v == k for v in values)) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        return [0, 1, min(max(2 - 3 * y * n3 / n2, .1), 1.9), min(max(3 - 4 * y * n4 / n3, .1), 2.9)]

    off, word_off = steps(counts.values()), steps(follows.values())
    spare = sum(word_off[min(n, 3)] for n in follows.values()) / len(follows)
    total, left = Counter(), defaultdict(float)
    for (before, _), n in counts.items():
        total[before] += n
        left[before] += off[min(n, 3)]

    def p(before: int, word: int) -> float:
        n = counts[before, word]
        likely = (follows[word] - word_off[min(follows[word], 3)] + spare) / len(counts)
        return (n - off[min(n, 3)] + left[before] * likely) / total[before]

    assert sum(p(0, word) if (0, word) in counts else left[0] / total[0] * (
        follows[word] - word_off[min(follows[word], 3)] + spare) / len(counts) for word in follows) == pytest.approx(1)
    return [float(np.mean([np.log(p(*pair)) for pair in zip(row, row[1:])])) for row in rows]


@pytest.mark.parametrize("block_words, bucket_entries", [(1 << 22, 1 << 20), (300, 100)])
def test_scores_equal_a_plain_model(spark, block_words, bucket_entries):
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 120))) for _ in range(150)]
    texts += [texts[0], texts[0], "", None, "...", "猫が好き", "The CAT, the cat", "same " * 900]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    found = {r.score_id: r.score for r in word_model.word_scores(made, "doc_id", "text", block_words, bucket_entries).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain_scores(texts))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    made = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (1, "c")], "doc_id bigint, text string")
    rows = word_model.word_scores(made, "doc_id", "text").collect()
    assert sorted((r.score_id or 0) for r in rows) == [0, 0, 1, 1] and all(r.score <= 0 for r in rows)
    assert word_model.word_scores(made.where("false"), "doc_id", "text").count() == 0


def test_case_and_punctuation_do_not_count():
    assert word_model.word_hashes("The cat, the-cat").tolist() == word_model.word_hashes("the cat the cat").tolist()
    assert len(word_model.word_hashes("猫が好き")) == 4 and len(word_model.word_hashes(None)) == 0


def test_blocks_take_few_bytes_a_word():
    """Several tasks hold a block of millions of words at once."""
    rng, size = np.random.default_rng(6), 1 << 18
    texts = list(rng.integers(1, 1 << 17, size).astype(np.uint64).reshape(-1, 1024))
    tracemalloc.start()
    try:
        block = word_model._block(pa.int64(), list(range(len(texts))), list(range(len(texts))), texts).to_pylist()[0]
        packing = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        word_model._Pairs(block)
        pairing = tracemalloc.get_traced_memory()[1] - before
    finally:
        tracemalloc.stop()
    assert packing < 50 * size
    assert pairing < 55 * size
