"""Corpus operators on small made-up texts, against plain versions of each."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import bpe, fingerprint, lengths, packing, personal_data, quality, repeats, simhash, token_files, warc
from reelrank.llm.common import tokenizer_file
from reelrank.llm.components import connected_components
from reelrank.llm.encoding import TextEncoder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", " ", "a", "one two", "  lead", "tail  ", "a  b\n \n c", "x\n\ny \tz", "don't I'LL 's", "<|endoftext|> x", "Café ÉTÉ naïve",
             "é combining", "no break space", "emoji 👩‍👩‍👧 𝒳", "!!!??? ...", "12345678901234567890", "日本語のテキスト"]


def words(rng: random.Random, n: int) -> str:
    made = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", ", ", ". ", ".\n"]) for w in made).strip()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: odd texts, plain ones, copies, a near copy, a very long
    text, a repeated row, a null id, and extra columns named like internal ones."""
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(words(rng, rng.randint(40, 300)) for _ in range(60))]
    texts += [texts[30], texts[30], texts[31] + " more", words(rng, 9000)]
    rows = [(i, t, rng.choice(["en", "fr", None]), "s", None) for i, t in enumerate(texts)]
    rows += [rows[40], (None, texts[41], "en", None, 1)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit(1)).withColumn("ids", F.lit("x")).withColumn("spans", F.lit(2))


def test_every_operator_accepts_an_empty_table(spark, docs):
    none, ranks = docs.limit(0), tokenizer_file("byte_bpe_50k.tiktoken")
    assert repeats.without_repeats(none).count() == quality.judged(none).count() == simhash.near_duplicates(none).count() == 0
    assert bpe.encode(none, ranks).count() == personal_data.masked(none).count() == 0
    assert lengths.length_table(lengths.length_histogram(none, ranks)).count() == 0
    assert packing.packed(none, tokenizer_file("byte_bpe_50k.json"), 1).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_encoding_whole_texts(docs, name):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_file(name))
    plain.encode_special_tokens = True
    texts = [r.text for r in docs.collect()]
    for limit in (1, 1000):  # one forgets all words before each batch
        encoder = TextEncoder(tokenizer_file(name), max_words=limit)
        for part in (texts[:50], texts[50:], texts):
            ids, offsets = encoder.encode(pa.array(part, pa.string()))
            for i, text in enumerate(part):
                assert ids[offsets[i]:offsets[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("chunk, overlap", [(1 << 15, 1 << 10), (40, 12), (16, 4)])
def test_chunked_encoding_equals_whole_and_decodes(docs, chunk, overlap):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = bpe.encoding(ranks)
    rows = bpe.decode(bpe.encode(docs, ranks, chunk_chars=chunk, overlap_chars=overlap), ranks).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in rows)
    want = sorted((r.doc_id is None, r.doc_id or 0, tuple(plain.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect())
    assert got == want


def test_fingerprints_tell_edited_texts_from_others():
    rng = random.Random(5)
    texts = [words(rng, 300) for _ in range(20)]
    for a, b in zip(texts, texts[1:]):
        near = fingerprint.likeness(fingerprint.digest(a), fingerprint.digest(a[:-200] + b[:200]))
        far = fingerprint.likeness(fingerprint.digest(a), fingerprint.digest(b))
        assert 0 <= far < near < 1
    assert fingerprint.likeness(fingerprint.digest(None), fingerprint.digest("")) == 1


def test_simhash_groups_equal_brute_force(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        value = sum(1 << b for b in range(64) if hashes and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert {x.fingerprint for x in rows if x.doc_id == r.doc_id} == {f"{value:016x}"}
    assert len(rows) == docs.count() and {r.component_id for r in rows if r.doc_id in (0, 1, 2)} == {0}


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(12)
    a, b, c, d = (words(rng, 200) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (None, b), (None, d), (None, d), (None, None), (None, None)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.length("text").cast("bigint"))
    got = corpus_pipeline.one_of_each(spark, made, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(1, a), (3, b), (3, c), (None, d), (None, None)])


def test_close_pairs_connect_what_all_pairs_connect(spark):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) & (1 << 64) - 1 for _ in range(3000)}
    values = np.array(sorted(values | {rng.getrandbits(64) for _ in range(200)}), np.uint64)
    links = connected_components(simhash.close_pairs(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "f bigint")))
    got = {r.node: r.component for r in links.collect()}
    group = np.arange(len(values))
    while True:  # smallest neighbour's label, until nothing changes
        new = np.array([group[np.bitwise_count(values ^ v) <= 3].min() for v in values])
        if (new == group).all():
            break
        group = new
    signed = values.view(np.int64).tolist()
    for g in set(group):
        assert len({got.get(signed[i], signed[i]) for i in np.flatnonzero(group == g)}) == 1
    assert len({got.get(s, s) for s in signed}) == len(set(group))


def test_components_of_a_path_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def test_repeated_lines_and_sentences_stay_once(spark):
    line = "This line has more than six words. And so does this second sentence here."
    rows = [(2, f"own words here\n{line}\nend"), (1, line.upper()), (3, f"Before it comes something else entirely new. {line.split('. ')[1]}"),
            (None, line), (4, None), (5, f"{line}\n{line}"), (6, "too short\ntoo short")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("start", F.lit(0))
    got = {r.doc_id: r for r in repeats.without_repeats(made).collect()}
    assert got[1].text == line.upper() and got[2].text == "own words here\nend" and got[5].text == "" and got[None].text == ""
    assert got[3].text == "Before it comes something else entirely new. " and got[4].text is None and got[6].text == "too short\ntoo short"
    for doc_id, text in rows:
        assert "".join(text[s.start:s.end] for s in got[doc_id].kept_spans) == got[doc_id].text if text else True


def test_repeated_text_without_spaces_stays_once(spark):
    line, other = "昔々ある所にお爺さんとお婆さんが住んでいました。", "今日はとても良い天気なので散歩に行きます！"
    thai = "กาลครั้งหนึ่งนานมาแล้วมีชายชราคนหนึ่ง"
    rows = [(1, line + other), (2, f"短い。{line}"), (3, other), (4, thai), (5, f"{thai}\n短い。"), (6, "短い。")]
    got = {r.doc_id: r.text for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: line + other, 2: "短い。", 3: "", 4: thai, 5: "短い。", 6: "短い。"}


def test_personal_data_is_found_and_masked(spark):
    # Addresses and numbers are made up; the card and account numbers are public test values.
    text = "é write a.b@x.example_c@y.example or 10.0.0.256, 10.0.0.1; card 4111 1111 1111 1111 not 4111 1111 1111 1112; +1 (202) 555-0100."
    iban = "my account DE89 3704 0044 0532 0130 00 and ssn 123-45-6789, code 123-45-6789"
    made = spark.createDataFrame([(1, text), (2, iban), (3, None), (4, "9" * 50_000 + "a" * 50_000)], "doc_id int, text string")
    found = {r.doc_id: [(s.kind, (text, iban)[r.doc_id - 1][s.start:s.end]) for s in r.found] for r in personal_data.with_personal_data(made).collect()}
    assert found[1] == [("email", "a.b@x.example"), ("email", "_c@y.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0100")]
    assert ("iban", "DE89 3704 0044 0532 0130 00") in found[2] and ("id_number", "123-45-6789") in found[2] and found[3] == found[4] == []
    masked = {r.doc_id: r.text for r in personal_data.masked(made).collect()}
    assert masked[1] == "é write <email><email> or 10.0.0.256, <ip>; card <card> not 4111 1111 1111 1112; <phone>." and masked[3] is None


def test_labels_count_for_lists_and_on_both_sides(spark):
    # All numbers are made up.
    column = "\n".join(f"{i}-45-6789" for i in range(100, 140))
    far = "and nothing else is said about it in this long text, " * 3
    texts = ["Social security numbers: 123-45-6789, 987-65-4321", "123-45-6789 (SSN)", f"SSN\n{column}", f"{column}\nare SSNs",
             f"ssn 123-45-6789 {far} 987-65-4321", f"123-45-6789 {far} ssn", "part 123-45-6789"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.found] for r in personal_data.with_personal_data(made).collect()}
    assert found == {0: ["123-45-6789", "987-65-4321"], 1: ["123-45-6789"], 2: column.split(), 3: column.split(), 4: ["123-45-6789"], 5: [], 6: []}


def test_account_numbers_must_pass_their_check(spark):
    # The first is a public test value, the second the same with a wrong digit.
    made = spark.createDataFrame([("bank account DE89370400440532013000 or DE89370400440532013001",)], "text string")
    assert personal_data.masked(made).first().text == "bank account <iban> or DE89370400440532013001"


def test_text_measures_equal_plain_counts():
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *("".join(rng.choice(["a", "b", "c#", "é|"]) + rng.choice(" \n\t") for _ in range(n)) for n in range(40)), words(rng, 500)]
    for text in texts:
        found = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        assert quality.text_measures(text) == (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text or "")),
                                               len(lines) - len(set(lines)), len(repeated))


def plain_probability(texts: list[str | None]):
    """Modified Kneser-Ney by its definition, with dictionaries, for runs of four
    bytes; what occurs once is left to shorter runs."""
    framed = [b"   " + (t or "").lower().encode() + b" " for t in texts]
    levels = {4: Counter(gram for f in framed for gram in {f[i:i + 4] for i in range(len(f) - 3)})}
    for order in (3, 2, 1):
        levels[order] = Counter(gram[1:] for gram in levels[order + 1])

    def p(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        counts = levels[len(gram)]
        n1, n2, n3, n4 = (max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        steps = [0, 1, min(max(2 - 3 * y * n3 / n2, .1), 1.9), min(max(3 - 4 * y * n4 / n3, .1), 2.9)]
        alike = [c for other, c in counts.items() if other[:-1] == gram[:-1]]
        if not alike:
            return p(gram[1:])
        own = max(counts[gram] - steps[min(counts[gram], 3)], 0)
        return (own + sum(steps[min(c, 3)] for c in alike) * p(gram[1:])) / sum(alike)

    return levels[4], p


def test_ngram_model_equals_its_definition(spark):
    texts = ["the cat sat on the mat and the hat", "The dog ate the cat's hat", "été", "", None, "a"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counts, p = plain_probability(texts)
    found = {r.ngram.to_bytes(4): r.log_p for r in quality.smoothed(quality.count_ngrams(made)).collect()}
    assert found.keys() == counts.keys()
    assert [found[g] for g in counts] == pytest.approx([np.log(p(g)) for g in counts], abs=1e-5)
    assert sum(p(b"he " + bytes([b])) for b in range(256)) == pytest.approx(1)
    table = quality.NgramTable.of(np.array([int.from_bytes(g) for g in found]), np.array(list(found.values()), np.float32))
    assert table.score(None) == pytest.approx(found[b"    "])
    assert table.score("zzzzzzzzzzzz" * 10**5) < max(found.values())


def test_perplexity_rejects_noise_whether_the_model_is_sent_or_joined(spark, docs):
    rng = random.Random(9)
    noise = "#%$ " * 30 + "".join(chr(rng.randrange(33, 127)) + " " for _ in range(400))
    made = spark.createDataFrame([*((i, words(rng, 200), "en") for i in range(100)), (500, noise, "en")], "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in quality.judged(made).where("kept").collect()}
    assert 500 not in kept and len(kept) >= 98
    sent, joined = ({(r.doc_id, r.text_key): (r.kept, r.n_words, round(r.perplexity, 4)) for r in quality.judged(docs, most_sent=m).collect()}
                    for m in (quality.MOST_SENT, 0))
    assert len(sent) > 60 and sent == joined and quality.judged(docs, most_sent=0).count() == docs.count()


def chained(rng: random.Random, n: int) -> str:
    """Made-up text in which each of 150 words is followed by one of five."""
    made, at = [], rng.randrange(150)
    for _ in range(n):
        made.append(WORDS[at])
        at = (7 * at + 3 + 11 * rng.randrange(5)) % 150
    return " ".join(made)


WORDS = sorted(set(words(random.Random(2), 400).lower().translate({ord(c): " " for c in ",."}).split()))[:150]


def test_ordinary_words_in_random_order_are_rejected(spark):
    rng = random.Random(8)
    texts = [chained(rng, 300) for _ in range(120)]
    texts += [" ".join(rng.sample(t.split(), 300)) for t in texts[:2]]
    made = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    rows = {r.doc_id: r for r in quality.judged(made).collect()}
    assert not rows[120].kept and not rows[121].kept and sum(r.kept for r in rows.values()) >= 115


def test_copies_do_not_shut_out_other_texts(spark):
    rng = random.Random(6)
    texts = [chained(rng, 300) for _ in range(40)]
    made = spark.createDataFrame([(i, texts[i] if i < 40 else texts[0], "fr") for i in range(200)], "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in quality.judged(made).where("kept").collect()}
    assert len(kept & set(range(1, 40))) >= 37


def test_length_table_answers_every_limit(spark, docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    sizes = [len(bpe.encoding(ranks).encode_ordinary(r.text or "")) for r in docs.collect()]
    table = lengths.length_table(lengths.length_histogram(docs, ranks)).persist()
    for r in table.collect():
        assert (r.n_docs, r.docs_from) == (sizes.count(r.n_tokens), sum(s >= r.n_tokens for s in sizes))
        assert r.tokens_from == sum(s for s in sizes if s >= r.n_tokens) and r.kept_tokens == sum(min(s, r.n_tokens) for s in sizes)
    limits = {r.context_limit: r.kept_tokens for r in lengths.kept_tokens(table, [1, 77, 10**6]).collect()}
    assert limits == {limit: sum(min(s, limit) for s in sizes) for limit in (1, 77, 10**6)}


def test_token_files_read_back_in_order(spark, docs, tmp_path):
    path = token_files.write_token_files(docs, str(tmp_path / "orc"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    rows = token_files.read_token_files(spark, path).where("doc_id is not null")
    stored = sorted((r.doc_id, tuple(r.ids)) for r in rows.collect())
    index = sorted(token_files.token_index(rows.dropDuplicates(["doc_id"])).collect())
    at = 0
    for r, (doc_id, ids) in zip(index, sorted(dict(stored).items()), strict=True):
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) and ids[-1] == 2
        at += len(ids)


def test_archives_round_trip_and_damage_is_noticed(spark, tmp_path):
    page = "<p>é</p>" * 300
    rows = [(1, "u v", page), (9, "u", page), (5, None, page), (2, "u", None), (3, "u", "small"), (4, "u", "small"), (None, "u", "x"), (9, "u", page)]
    folder = f"file://{tmp_path}/w"
    paths = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to, r.payload_digest) for r in warc.read_archives(paths, folder).fillna(-1, "page_id").collect())
    sha = lambda t: hashlib.sha1(t.encode()).hexdigest()
    big = len(page.encode())
    assert got == [(-1, 1, "response", None, sha("x")), (1, big, "revisit", 9, sha(page)), (2, 0, "response", None, sha("")), (3, 5, "response", None, sha("small")),
                   (4, 5, "response", None, sha("small")), (5, big, "revisit", 9, sha(page)), *[(9, big, "response", None, sha(page))] * 2]
    name = next(r.path for r in paths.collect() if r.n_records)
    with open(name, "rb") as file:
        cut = file.read()[:-9]
    short = os.path.join(tmp_path, "short.warc.gz")
    with open(short, "wb") as file:
        file.write(cut)
    with open(short, "rb") as file, pytest.raises(warc.BadRecord):
        list(warc.read_records(file))


def test_a_payload_that_half_of_all_pages_share(spark, tmp_path):
    common = "x" * 2000
    rows = [(i, f"https://a.example/{i}", common if i % 2 else f"{i}" * 600) for i in range(60)] + [(1, "https://a.example/1", common)]
    folder = tmp_path.as_uri()
    paths = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    got = [(r.page_id, r.refers_to) for r in warc.read_archives(paths, folder).collect()]
    assert sorted(got, key=str) == sorted([(i, 59 if i % 2 and i != 59 else None) for i in [*range(60), 1]], key=str)


def test_folders_on_s3_get_the_name_that_arrow_knows():
    assert [warc.arrow_uri(f) for f in ("s3a://bucket/a", "hdfs://host/a", "/mnt/a")] == ["s3://bucket/a", "hdfs://host/a", "/mnt/a"]


def test_packing_places_every_token_once(spark, docs):
    many = docs.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.packed(many, tokenizer_file("byte_bpe_50k.json"), 1, length=256).collect()
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    for r in many.collect():
        ids = np.append(encoder.encode(pa.array([r.text], pa.string()))[0], 1).astype("<u4")
        at = 0
        for p in sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes()) and p.doc_tokens == len(ids)
            at += p.length
        assert at == len(ids)
    used = {}
    for p in sorted(rows, key=lambda p: p.offset):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    padded = sum(n if n & (n - 1) == 0 else 256 for n in used.values())
    assert max(used.values()) <= 256 and sum(used.values()) > 0.96 * padded


def test_packing_repeated_rows(spark, docs):
    rows = packing.packed(docs, tokenizer_file("byte_bpe_50k.json"), 1).collect()
    places = [(r.sequence_id, r.offset) for r in rows]
    assert len(set(places)) == len(places)
    assert sum(r.doc_tokens for r in rows if r.start == 0) == sum(r.length for r in rows)
