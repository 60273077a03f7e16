"""Corpus operators on small tables built here: brute force, round trips, odd rows."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import (decontamination, language, near_duplicates, packing, personal_data, sharding,
                           token_files, toxicity, url_rules, vector_search)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, rule string"


def prose(seed, words=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty, blank, very long and repeated texts, clashing column names."""
    base = prose(1)
    rows = [(1, base), (2, base.replace(base[:5], "zzzzz")), (3, prose(2)), (3, prose(2)), (4, None),
            (5, ""), (6, "  \n "), (None, prose(3)), (7, prose(4, 20_000)), (8, base), (9, "😀 é")]
    return spark.createDataFrame([(i, t, None, "s", None, 1, "r") for i, t in rows], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_join_copies_and_leave_others(odd, empty):
    got = {(r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_classes(odd).collect()}
    assert got == {(1, 1), (2, 1), (8, 1), (3, 3), (4, 4), (5, 5), (6, 6), (None, None), (7, 7), (9, 9)}
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7, 9]
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_unrelated_texts_under_one_id_all_stay(spark):
    rows = [(1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(4)), (2, prose(2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted(r.text for r in kept) == sorted(prose(i) for i in (1, 2, 3, 4))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_BYTES, 8_000])
def test_edited_copies_without_their_original_are_one_class(spark, monkeypatch, block):
    """Made-up copies of one text, each with one or two other words."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block)
    rng, words, texts = np.random.default_rng(8), prose(8, 100).split(), []
    for i in range(500):
        copy = list(words)
        for place in rng.choice(100, 1 + i % 2, replace=False):
            copy[place] = f"edit{i}x{place}"
        texts.append(" ".join(copy))
    parts = [near_duplicates.word_codes(t, {}) for t in texts]
    want = list(range(len(texts)))
    for i, a in enumerate(parts):
        for j in range(i):
            if want[i] != want[j] and near_duplicates.aligned_similarity(a, parts[j]) >= near_duplicates.SIMILARITY:
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_alignment_counts_moved_text_as_different():
    words = np.arange(200, dtype=np.uint16)
    assert near_duplicates.aligned_similarity(words, words) == 1.0
    assert near_duplicates.aligned_similarity(words, np.roll(words, 100)) < near_duplicates.SIMILARITY


def common_words(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_alignment_equals_the_longest_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(300):
        a = rng.integers(0, 8, rng.integers(1, 60)).astype(np.uint16)
        b = np.delete(a, rng.integers(0, len(a), rng.integers(0, 6)))
        b = np.insert(b, rng.integers(0, len(b) + 1, 2), 7).astype(np.uint16)
        want, got = 2 * common_words(a, b) / (len(a) + len(b)), near_duplicates.aligned_similarity(a, b)
        assert got == pytest.approx(want) if want >= near_duplicates.SIMILARITY else got < near_duplicates.SIMILARITY


def test_copies_with_every_twentieth_word_changed_are_found(spark):
    texts = [prose(i, 150).split() for i in range(40)]
    copies = [[f"new{i}" if i % 20 == 9 else w for i, w in enumerate(t)] for t in texts]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + copies)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(docs).where("class_id = doc_id % 40").count()
    assert got >= 0.95 * len(texts + copies)


FORMATS = {  # made-up addresses and numbers
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_matches_the_plain_formats(spark, odd):
    texts = ["😀 a.b@c.example.com_x@d.example.org ", "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255",
             "4111 1111-1111 1111 and 4111  1111 1111 1111, 5500005555555559-", "+1 (319) 555-5132. +12 +",
             "1 2 3 4 5 6 7 8 9 " * 3000, "9" * 5000, "a" * 20_000, "x@y", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        text = texts[r.doc_id] or ""
        want = [(k, m.start(), m.end()) for k, (p, valid) in FORMATS.items()
                for m in re.finditer(p, text if k != "email" or "@" in text else "") if valid(m.group())]
        assert [tuple(s) for s in r.base_spans] == want
    clean = personal_data.redact(docs.limit(4)).orderBy("doc_id").collect()
    assert clean[0].text == "😀 <email><email> " and "555" not in clean[3].text
    assert personal_data.redact(odd).exceptAll(odd).count() == 0


def test_languages_are_learned_and_empty_texts_undetermined(spark, odd, empty):
    words = {"xx": "the and with from that", "yy": "der und mit von dass", "zz": "el los para con que"}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words[g].split(), 12)), g) for i, g in enumerate(sorted(words) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify_languages(docs, docs.where("doc_id < 40")).join(docs, "doc_id").where("doc_id >= 40")
    assert got.where("lang = lang_pred").count() == 20
    blank = language.identify_languages(odd, docs).where("doc_id in (4, 5, 6)").collect()
    assert {(r.lang_pred, r.score) for r in blank} == {("und", 0.0)}
    assert language.identify_languages(docs, empty).select("lang_pred").distinct().first()[0] == "und"


def test_decontamination_catches_passages_with_other_values(spark, odd, empty):
    item = "a train leaves the old station with 40 people and after 3 stops there are 12 people left inside it"
    other = item.replace("40", "75").replace("12", "9")
    docs = spark.createDataFrame([(1, prose(5) + " " + item), (2, other + " " + prose(6)), (3, prose(7)),
                                  (4, item[:30]), (5, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "it is")], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]
    assert decontamination.without_benchmark_passages(odd, bench).count() == odd.count()
    assert decontamination.contaminated_documents(odd, empty.withColumn("item_id", F.col("doc_id"))).count() == 0


def test_token_files_round_trip_in_order(spark, odd, tmp_path):
    from tokenizers import Tokenizer
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(odd, str(tmp_path / "ids"), name)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(name), 0
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: i or 0)
    for r in got:
        assert r.ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens


def test_url_rules(spark):
    cases = {"http://Example.NET/en/1": ("example.net/en/", "allow"), "http://a.net/x": ("net/", "block"),
             "http://a.net": (None, "allow"), "http://b.example.com/de/?q": ("example.com/de/", "block"),
             "x://q.org/fr/#t": ("org/fr/", "allow"), "http://notexample.com/de/": (None, "allow"),
             "http://www.cheap-pills.example.com/": (None, "block"), "nothing": (None, "allow"),
             None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "own") for u in cases], "url string, rule string")
    assert {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()} == cases


def test_toxicity_learns_from_labels(spark, odd, empty):
    rows = [(i, prose(i, 30) + (" you are a worthless idiot" if i % 3 == 0 else "")) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    assert model.score(docs).where("(score >= 0.5) != (doc_id % 3 = 0)").count() == 0
    assert model.score(odd).where("score is null or score >= 0.5").count() == 0
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert none.score(odd).where("score = 0").count() == odd.count()


def test_packing_keeps_every_id_once(spark, odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.packed_documents(odd, path).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
    assert max(ends.values()) <= packing.SEQUENCE
    assert len(ends) <= -(-sum(r.length for r in rows) // packing.SEQUENCE) + 1
    assert sum(r.piece == 0 for r in rows) == odd.count()
    assert packing.packed_documents(empty, path).count() == 0


def test_shards_are_balanced_and_slots_gapless(spark, odd, empty):
    docs = spark.createDataFrame([(i, "same text" if i % 3 == 0 else prose(i, 20)) for i in range(3000)],
                                 "doc_id long, text string")
    shards = sharding.shard_documents(docs, 6).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"),
        F.countDistinct("slot").alias("slots")).collect()
    assert len(shards) == 6 and all(s.n == s.last + 1 == s.slots for s in shards)
    assert max(s["size"] for s in shards) < 1.02 * min(s["size"] for s in shards)
    assert sharding.shard_documents(odd).count() == odd.count()
    assert sharding.shard_documents(empty).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 8)), 1)
    vectors[10:20] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    table = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    got = vector_search.top_inner_products(table, table.where("vec_id % 50 = 0")).collect()
    for q in range(0, 300, 50):
        want = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == want
    assert vector_search.top_inner_products(table.limit(0), table.limit(0)).count() == 0
