"""Conversation repair against a search over all edits, and against plain sums.

All messages are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from reelrank.llm.conversations import _INITIALS, audited, cheapest_edits, digests, repaired

LEGAL = re.compile("(s?(ua)+)?")


def searched(codes):
    """The cheapest edits, and of those the first by alphabet, by trying all of them."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(codes) and LEGAL.fullmatch(roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        queue_more = [(cost + 3, audit + "I", at, roles + r) for r in "ua"]
        if at < len(codes):
            initial, fault = _INITIALS[codes[at] // 4], codes[at] % 4
            queue_more.append((cost + 4, audit + "D", at + 1, roles))
            if fault < 2:
                queue_more.append((cost + 3 * fault, audit + "K", at + 1, roles + initial))
                queue_more.extend((cost + 3 + 3 * fault, audit + "R", at + 1, roles + r) for r in "ua")
        for entry in queue_more:
            heapq.heappush(queue, entry)


@pytest.mark.parametrize("seed", range(60))
def test_edits_are_the_cheapest_and_first_by_alphabet(seed):
    rng = random.Random(seed)
    codes = bytes(rng.choice([0, 1, 3, 4, 4, 5, 6, 8, 8, 9, 12]) for _ in range(rng.randint(0, 6)))
    assert cheapest_edits(codes) == searched(codes)


def test_long_conversations_need_no_deep_recursion():
    codes = bytes([0] + [4, 8] * 5000 + [4])
    cost, audit = cheapest_edits(codes)
    assert cost == 3 and audit == "K" * 10002 + "I"


SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"


def made_up(spark):
    return spark.createDataFrame([
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
        (2, 0, "user", "One.", "x"), (2, 0, "user", "One.", "x"), (2, 3, "assistant", "Two", "x"),
        (3, 0, "assistant", " \n", "x"), (3, None, None, None, "x"),
        (None, 5, "user", "No id!", "x"), (4, 1, "critic", "Who am I?", None)], SCHEMA).repartition(4)


def test_faults_and_repairs(spark):
    df = made_up(spark)
    audits = audited(df)
    rows = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert rows == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"),
                    None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 0, 0, 0, 0, 4, "D")}
    messages = repaired(df, audits)
    texts = {}
    for r in messages.orderBy("conv_id", "place").collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts == {1: ["system:Be brief.", "user:Hello?", "assistant:Hi."], 2: ["user:One.", "assistant:Two"], None: ["user:No id!", "assistant:"]}
    assert {r["conv_id"]: r["repaired_sha256"] for r in digests(messages).collect()} == {
        i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in texts.items()}


def test_an_empty_table_gives_an_empty_result(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert audited(df).count() == 0
    assert digests(repaired(df, audited(df))).count() == 0
