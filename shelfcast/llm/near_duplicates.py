"""Near-duplicate classes by Order MinHash.

Every text becomes a sequence of word 5-grams labelled with their occurrence number.  A
sketch samples several minimum k-mers and keeps them in text order, so texts meet in a
bucket when they share k-mers *and* their order.  Each bucket member is first compared with
two texts of the bucket: the one that meets most texts over all its buckets, as the original
of many edited copies does, and the one with the least digest.  A banded alignment of their
words decides, so one changed word costs one word, not every k-mer over it.  Linked texts form classes (connected components).  Buckets that
then still hold several classes are compared in full, in blocks of bounded size, so every two
texts that meet in a bucket end in one class or have been compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import written
from shelfcast.sources.tables import read_table

WORDS = 5
#: Least share of the words of two near copies that stand in the same order in both.
SIMILARITY = 0.8
SKETCHES = 20
MINIMA = 3
#: Size of the blocks that a bucket with several classes is compared in.
BLOCK_BYTES = 256 << 10
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_codes(text: str, cache: dict[str, int]) -> np.ndarray:
    """16-bit code of every lower-cased word of a text, in order."""
    words = text.lower().split()
    for w in set(words):
        if w not in cache:
            cache[w] = zlib.crc32(w.encode("utf-8", "replace")) & 0xFFFF
    return np.fromiter((cache[w] for w in words), np.uint16, len(words))


def kmers(codes: np.ndarray, words: int = WORDS) -> np.ndarray:
    """Occurrence-labelled k-mers in text order; a shorter text is one k-mer."""
    c = codes.astype(np.uint64) + np.uint64(1)
    if len(c) < words:
        c = np.concatenate([c, np.zeros(words - len(c), np.uint64)])
    n = len(c) - words + 1
    h = np.zeros(n, np.uint64)
    for i in range(words):
        h = _mix(h * _ODD + c[i:i + n])
    order = np.argsort(h, kind="stable")
    ranked, at = h[order], np.arange(n)
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
    out = np.empty(n, np.uint64)
    out[order] = _mix(ranked + occurrence.astype(np.uint64) * _ODD)
    return out


def order_sketches(labelled: np.ndarray) -> np.ndarray:
    """One bucket key per sketch: its minimum k-mers, hashed in text order."""
    seeds = _mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * _ODD)
    values = _mix(labelled[None, :] ^ seeds[:, None])
    if labelled.size > MINIMA:
        places = np.sort(np.argpartition(values, MINIMA - 1, axis=1)[:, :MINIMA], axis=1)
    else:
        places = np.tile(np.arange(labelled.size), (SKETCHES, 1))
    key = seeds.copy()
    for column in labelled[places].T:
        key = _mix(key * _ODD + column)
    return key.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of both texts' words that the best banded alignment of their word codes pairs up.

    An alignment that reaches ``SIMILARITY`` leaves at most ``1 - SIMILARITY`` of all words
    unpaired, so no pair of it lies further off the diagonal than that.  The alignment's row
    of the dynamic program is one large integer: a cleared bit is a step up of its length.
    """
    total = len(a) + len(b)
    if total * SIMILARITY > 2 * min(len(a), len(b)):
        return 2 * min(len(a), len(b)) / total
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[head:][::-1][:short - head] != b[head:][::-1][:short - head])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    reach = int(total * (1 - SIMILARITY)) + 1
    whole = (1 << len(a)) - 1
    band, row = (1 << 2 * reach + 1) - 1, whole
    for i, word in enumerate(b):
        match = places.get(word, 0)
        if match:
            match &= band << i - reach if i >= reach else band >> reach - i
            step = row & match
            row = (row + step | row - step) & whole
    return 2 * (head + tail + len(a) - row.bit_count()) / total


def _sketch_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cache: dict[str, int] = {}
    for pdf in batches:
        if len(cache) > 500_000:
            cache.clear()
        codes = [word_codes(t, cache) for t in pdf["text"]]
        yield pd.DataFrame({"key": pdf["key"], "codes": [c.tobytes() for c in codes],
                            "buckets": [order_sketches(kmers(c)) for c in codes]})


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        keep = [aligned_similarity(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16)) >= SIMILARITY
                for x, y in zip(pdf["codes_a"], pdf["codes_b"])]
        yield pdf.loc[keep, ["a", "b"]]


def _link_classes(pdf: pd.DataFrame) -> pd.DataFrame:
    """Links between the classes of a block's texts; texts of one class are not compared."""
    texts = [np.frombuffer(c, np.uint16) for c in pdf["codes"]]
    roots = pdf["root"].tolist()
    label = np.unique(np.array([r.hex() for r in roots]), return_inverse=True)[1]
    sizes = np.array([len(t) for t in texts])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    ids = np.unique(np.concatenate([kmers(t, 1) for t in texts]), return_inverse=True)[1]
    marked, links = np.zeros(ids.max() + 1, bool), []
    for i, (start, size) in enumerate(zip(starts, sizes)):
        if np.all(label == label[0]):
            break
        own = ids[start:start + size]
        marked[own] = True
        shared = np.add.reduceat(marked[ids], starts, dtype=np.int64)
        marked[own] = False
        # An alignment never pairs more words than the texts share.
        for j in np.flatnonzero((2 * shared >= SIMILARITY * (size + sizes)) & (label != label[i])):
            if label[j] != label[i] and aligned_similarity(texts[i], texts[j]) >= SIMILARITY:
                label[label == label[j]] = label[i]
                links.append((roots[i], roots[j]))
    return pd.DataFrame(links, columns=["a", "b"])


def _with_open_buckets_compared(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Merge the classes in ``key, codes, root`` that have linked texts in a common bucket.

    Large buckets are dealt into blocks by the texts' digests.  Each block is compared by
    itself first, which joins large groups of copies; only buckets that hold several classes
    even then have every two of their blocks compared.
    """
    for across in (False, True):
        sizes = classes.select("key", "root", (F.length("codes") + 64).alias("size"))
        held = (buckets.select("bucket", "key").join(sizes, "key").groupBy("bucket").agg(
            F.min("root").alias("low"), F.max("root").alias("high"),
            (F.sum("size") / BLOCK_BYTES).cast("int").alias("more"))
            .where("low != high" + (" and more > 0" if across else "")).select("bucket", "more"))
        # Word codes travel only to the buckets that are still open.
        members = written(buckets.select("bucket", "key").join(held, "bucket"), "open-buckets").join(classes, "key")
        own = F.pmod(F.xxhash64("key"), F.col("more") + 1)
        block = F.struct(own.alias("x"), own.alias("y"))
        if across:
            block = F.explode(F.transform(F.sequence(F.lit(0), "more"), lambda o: F.struct(
                F.least(own, o).alias("x"), F.greatest(own, o).alias("y"))))
        links = written(members.select("bucket", "codes", "root", block.alias("block"))
                        .groupBy("bucket", "block").applyInPandas(_link_classes, "a binary, b binary"),
                        "class-links")
        if links.isEmpty():
            continue
        merged = components(links).toDF("root", "merged")
        classes = written(classes.join(merged, "root", "left").select(
            "key", "codes", F.coalesce("merged", "root").alias("root")), "classes")
    return classes


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; the root is its component's least node.

    Alternates large-star and small-star steps; every step only groups by node with
    partial minima, and each pass is written so that lineage stays short.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        edges = written(small, "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _text_classes(docs: DataFrame) -> DataFrame:
    """``key, least_id, root`` for every different text with a word; linked texts share a root."""
    wordy = docs.where(F.col("text").rlike(r"[^\p{Z}\s\p{Cc}]")).select(
        "doc_id", "text", F.unhex(F.md5("text")).alias("key"))
    sketched = written(wordy.select("key", "text").mapInPandas(
        _sketch_texts, "key binary, codes binary, buckets array<long>"), "sketches")
    buckets = written(sketched.select("key", F.explode("buckets").alias("bucket")).distinct(), "buckets")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = written(buckets.join(shared, "bucket"), "shared-buckets")
    met = buckets.groupBy("key").agg(F.sum("size").alias("met"))
    hubs = (buckets.join(met, "key").groupBy("bucket")
            .agg(F.max(F.struct("met", "key"))["key"].alias("central"), F.min("key").alias("first")))
    pairs = (buckets.join(hubs, "bucket")
             .select(F.col("key").alias("a"), F.explode(F.array("central", "first")).alias("b"))
             .where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    pairs = written(pairs, "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = written(sketched.select("key", "codes").join(paired, "key", "left_semi")
                    .dropDuplicates(["key"]), "texts")
    links = (pairs.join(texts.toDF("a", "codes_a"), "a").join(texts.toDF("b", "codes_b"), "b")
             .select("a", "b", "codes_a", "codes_b").mapInPandas(_verify, "a binary, b binary"))
    classes = written(texts.join(components(links).toDF("key", "root"), "key", "left")
                      .select("key", "codes", F.coalesce("root", "key").alias("root")), "classes")
    roots = _with_open_buckets_compared(buckets, classes).select(F.col("key").alias("node"), "root")
    ids = (wordy.groupBy("key").agg(F.min("doc_id").alias("least_id"))
           .join(roots, F.col("key") == F.col("node"), "left")
           .select("key", "least_id", F.coalesce("root", "key").alias("root")))
    return written(ids, "class-keys")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, class_id`` for every row of ``docs``.

    ``class_id`` is the least ``doc_id`` of all documents whose texts are equal or linked;
    ``text_key`` is the digest of the text.  Null texts and texts without a word are never
    duplicates: their class is their own ``doc_id``.  Repeated rows fall in one class;
    an empty table gives an empty result; further columns are ignored.
    """
    rows = docs.select("doc_id", F.unhex(F.md5("text")).alias("key"))
    ids = _text_classes(docs)
    classes = (ids.join(ids.groupBy("root").agg(F.min("least_id").alias("class_id")), "root")
               .select("key", "class_id"))
    return (rows.join(classes, "key", "left")
            .select("doc_id", F.lower(F.hex("key")).alias("text_key"),
                    F.coalesce("class_id", "doc_id").alias("class_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of every class: the one with the least ``doc_id``.

    Unrelated texts all stay, also under one ``doc_id`` or none, as do rows without words.
    Columns are unchanged.
    """
    keep = (_text_classes(docs).groupBy("root").agg(F.min(F.struct("least_id", "key")).alias("k"))
            .select("k.least_id", F.lower(F.hex("k.key"))))
    keyed = docs.withColumn("_key", F.md5("text"))
    wordy = F.coalesce(F.col("text").rlike(r"[^\p{Z}\s\p{Cc}]"), F.lit(False))
    kept = (keyed.where(wordy).join(
        keep.toDF("_id", "_text"), F.col("doc_id").eqNullSafe(F.col("_id"))
        & (F.col("_key") == F.col("_text")), "left_semi").dropDuplicates(["doc_id", "_key"]))
    return kept.union(keyed.where(~wordy)).drop("_key")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")
