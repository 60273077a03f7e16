"""Documents linked by the Jaccard similarity of their word 3-grams, joined by parity sketches.

A sketch deals a document's shingles into blocks and holds the XOR of their codes per block.  A
shingle that only one of two documents has changes one block at most, so the number of blocks
that differ is never more than the symmetric difference.  That difference is bounded by the
similarity sought and the sizes; with one block more than the bound, linked documents agree in
a block and meet in its bucket.

The bound depends on size, so this is done per size band.  Bands overlap as far as the sizes of
linked documents can differ.

Documents that meet are first compared by a second, longer sketch of single bits: every shingle
flips one.  Its Hamming distance is close to the symmetric difference and never above it, so
only pairs within the bound have their shingles compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import written
from shelfcast.llm.text_classes import with_links, with_open_buckets_compared
from shelfcast.sources.tables import read_table

WORDS = 3
#: Two documents are linked if this many of 100 shingles of their union are shared.
PERCENT = 90
#: Each band starts at this multiple of the one before.
BAND_GROWTH = 1.3
#: Blocks of so few shingles say little; one block in SPARE is added to be able to skip them.
LIGHT, SPARE = 2, 6
#: Passes that compare each document with one other of its buckets, before the exact comparison.
PASSES = 2
CACHED_WORDS = 500_000
#: Blocks of at most so many documents are compared together, so many pairs and words of sketches at a time.
SMALL_BLOCK, COMPARED_PAIRS, COMPARED_WORDS = 64, 500_000, 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(text: str, cache: dict[bytes, int]) -> np.ndarray:
    """32-bit code of every word; only A to Z are lower-cased, and ASCII blanks separate."""
    words = text.encode("utf-8", "replace").lower().split()
    for w in set(words):
        if w not in cache:
            cache[w] = xxhash.xxh32_intdigest(w)
    return np.fromiter(map(cache.__getitem__, words), np.uint32, len(words))


def shingles(codes: np.ndarray) -> np.ndarray:
    """Sorted distinct codes of all word 3-grams; fewer words are one shingle."""
    if not len(codes):
        return np.zeros(0, np.uint64)
    c = codes.astype(np.uint64) + np.uint64(1)
    c = np.concatenate([c, np.zeros(max(0, WORDS - len(c)), np.uint64)])
    h, n = np.zeros(len(c) - WORDS + 1, np.uint64), len(c) - WORDS + 1
    for i in range(WORDS):
        h = _mix(h * _ODD + c[i:i + n])
    return np.unique(h)


@lru_cache(maxsize=100_000)
def size_bands(n: int) -> tuple[tuple[int, int], ...]:
    """``(band, most)`` for every band of a set of ``n`` shingles; linked sets of a common band
    differ by ``most`` shingles or fewer."""
    found, low, band = [], 1, 0
    while low <= n:
        high = max(low + 1, int(low * BAND_GROWTH))
        # The smaller of two linked sets lies in [low, high), the larger within PERCENT of it.
        if PERCENT * n <= 100 * (high - 1):
            found.append((band, (high - 1) * (100 - PERCENT) // PERCENT))
        low, band = high, band + 1
    return tuple(found)


def parity_buckets(tokens: np.ndarray) -> np.ndarray:
    """Bucket of every block of the document's sketches, but for blocks that say little."""
    found, mixed = [], _mix(tokens ^ _ODD)
    for band, most in size_bands(len(tokens)):
        spare = (most + 1) // SPARE
        blocks = most + 1 + spare
        place = (mixed % np.uint64(blocks)).astype(np.int64)
        count = np.bincount(place, minlength=blocks)
        filled = np.flatnonzero(count)
        parity = np.zeros(blocks, np.uint64)
        parity[filled] = np.bitwise_xor.reduceat(tokens[np.argsort(place)], (np.cumsum(count) - count)[filled])
        keep = count > LIGHT
        if blocks - keep.sum() > spare:
            keep[:] = True
        number = np.arange(blocks, dtype=np.uint64) + np.uint64(band << 32)
        found.append(_mix(_mix(parity) + _mix(number * _ODD))[keep])
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def bit_sketch(tokens: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each of two to four bits per shingle, in words of 64
    bits; the size of the set comes first.  Halves of a sketch XOR to the sketch of half the bits."""
    bits = 64 << max(0, (2 * len(tokens) - 1).bit_length() - 6)
    flips = np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.concatenate([np.array([len(tokens)], np.uint64), np.packbits(flips.astype(np.uint8)).view(np.uint64)])


def may_link(sketches: list[bytes]) -> Iterator[np.ndarray]:
    """For every sketch, which of them are near enough to be linked with it."""
    parsed = [np.frombuffer(s, np.uint64) for s in sketches]
    sizes, width = np.array([int(p[0]) for p in parsed]), min(len(p) for p in parsed) - 1
    folded = np.array([np.bitwise_xor.reduce(p[1:].reshape(-1, width), axis=0) for p in parsed])
    for i, own in enumerate(folded):
        apart = np.bitwise_count(folded ^ own).sum(axis=1, dtype=np.int64)
        # Of a union u, at most (100 - PERCENT)% differ; u is the sizes' sum less what is shared.
        yield apart * (100 + PERCENT) <= (sizes + sizes[i]) * (100 - PERCENT)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cache: dict[bytes, int] = {}
    for pdf in batches:
        for start in range(0, len(pdf), 500):
            part = pdf.iloc[start:start + 500]
            if len(cache) > CACHED_WORDS:
                cache.clear()
            sets = [shingles(word_codes(t, cache)) for t in part["text"]]
            yield pd.DataFrame({"text_key": part["text_key"], "n_shingles": [len(s) for s in sets],
                                "sketch": [bit_sketch(s).tobytes() for s in sets],
                                "buckets": [parity_buckets(s) for s in sets]})


def _codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cache: dict[bytes, int] = {}
    for pdf in batches:
        if len(cache) > CACHED_WORDS:
            cache.clear()
        yield pd.DataFrame({"key": pdf["key"], "codes": [word_codes(t, cache).tobytes() for t in pdf["text"]]})


def near_pairs(sketches: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sketches numbered ``a[i]`` and ``b[i]`` are near enough to be linked."""
    words, lengths = np.frombuffer(b"".join(sketches), np.uint64), np.fromiter(map(len, sketches), np.int64) // 8
    first, width = np.cumsum(lengths) - lengths, lengths - 1
    a, b = np.where(width[a] >= width[b], a, b), np.where(width[a] >= width[b], b, a)
    total, near = words[first[a]].astype(np.int64) + words[first[b]].astype(np.int64), np.zeros(len(a), bool)
    shapes = width[a] << 32 | width[b]
    for shape in np.unique(shapes).tolist():
        wide, slim, alike = shape >> 32, shape & 0xFFFFFFFF, np.flatnonzero(shapes == shape)
        for at in range(0, len(alike), max(1, COMPARED_WORDS // wide)):
            who = alike[at:at + max(1, COMPARED_WORDS // wide)]
            x = np.bitwise_xor.reduce(words[first[a[who], None] + np.arange(1, wide + 1)].reshape(len(who), -1, slim), axis=1)
            apart = np.bitwise_count(x ^ words[first[b[who], None] + np.arange(1, slim + 1)]).sum(axis=1, dtype=np.int64)
            near[who] = apart * (100 + PERCENT) <= total[who] * (100 - PERCENT)
    return near


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        first = np.arange(len(pdf))
        yield pdf.loc[near_pairs([*pdf["sketch_a"], *pdf["sketch_b"]], first, first + len(pdf)), ["a", "b"]]


def may_link_across(sketches: list[bytes], roots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which rows may be linked with a row of another class in their block; block i ends before
    row ``ends[i + 1]``.  Small blocks are compared many at a time."""
    keep, sizes = np.zeros(len(sketches), bool), np.diff(ends)
    for n in np.unique(sizes).tolist():
        starts = ends[:-1][sizes == n]
        if n > SMALL_BLOCK:
            for start in starts.tolist():
                own = roots[start:start + n]
                keep[start:start + n] = [bool(np.any(near & (own != root)))
                                         for near, root in zip(may_link(sketches[start:start + n]), own)]
            continue
        x, y = np.triu_indices(n, 1)
        at_once = max(1, COMPARED_PAIRS // max(1, len(x)))
        for at in range(0, len(starts), at_once):
            some = starts[at:at + at_once, None]
            a, b = (some + x).ravel(), (some + y).ravel()
            apart = roots[a] != roots[b]
            a, b = a[apart], b[apart]
            rows, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            near = near_pairs([sketches[r] for r in rows.tolist()], place[:len(a)], place[len(a):])
            keep[a[near]] = keep[b[near]] = True
    return keep


def _screen_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of blocks that may be linked with a row of another class."""
    for batch in batches:
        rows, ends = batch["rows"].flatten(), np.cumsum([0, *batch["rows"].value_lengths().to_pylist()])
        keep = np.flatnonzero(may_link_across(rows.field("sketch").to_pylist(), rows.field("root").to_numpy(), ends))
        block = pa.array(np.searchsorted(ends, keep, side="right") - 1)
        kept = rows.take(pa.array(keep))
        yield pa.RecordBatch.from_arrays([*[batch[c].take(block) for c in ("bucket", "x", "y")], kept.field("key"),
                                          kept.field("root")], ["bucket", "x", "y", "key", "root"])


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        keep = [linked(shingles(np.frombuffer(x, np.uint32)), shingles(np.frombuffer(y, np.uint32)))
                for x, y in zip(pdf["codes_a"], pdf["codes_b"])]
        yield pdf.loc[keep, ["a", "b"]]


def _link_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Links between the classes of a block's documents; those of one class are not compared."""
    sets = [shingles(np.frombuffer(c, np.uint32)) for c in pdf["codes"]]
    roots, links = pdf["root"].to_numpy(), []
    label, sizes = np.unique(roots, return_inverse=True)[1], np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(ids.max() + 1, bool)
    for i, (start, size) in enumerate(zip(starts, sizes)):
        if np.all(label == label[0]):
            break
        own = ids[start:start + size]
        marked[own] = True
        shared = np.add.reduceat(marked[ids], starts, dtype=np.int64)
        marked[own] = False
        for j in np.flatnonzero((100 * shared >= PERCENT * (size + sizes - shared)) & (label != label[i])):
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((roots[i], roots[j]))
    return pd.DataFrame(links, columns=["a", "b"])


def _best_partners(buckets: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """For every text, the text of another class that heads most of its buckets this turn."""
    members = buckets.join(classes, "key")
    order = F.xxhash64("key", F.lit(turn))
    heads = members.groupBy("bucket").agg(F.min(F.struct(order.alias("o"), "key", "root")).alias("head"))
    return (members.join(heads, "bucket").where("root != head.root")
            .groupBy("key", F.col("head.key").alias("b")).agg(F.count("*").alias("met"))
            .groupBy(F.col("key").alias("a")).agg(F.max(F.struct("met", "b"))["b"].alias("b")))


def jaccard_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A document's set holds its distinct word 3-grams; a document of one or two words has one
    shingle.  Documents are linked if at least 90% of the union of their sets is shared.
    ``component_id`` is the least ``doc_id`` that links lead to, the document's own included.

    Null texts and texts without a word have no shingles and are linked with nothing.  Repeated
    rows are linked.  A row without an id takes the component of its text, if that has one.  An
    empty table gives an empty result, and further columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_key"))
    known = keyed.where("text is not null").select("text_key", "text")
    texts = written(known.mapInPandas(_sketch, "text_key binary, n_shingles long, sketch binary, buckets array<long>")
                    .where("n_shingles > 0").dropDuplicates(["text_key"])
                    .withColumn("key", F.monotonically_increasing_id()), "shingle-sketches")
    bucket = Window.partitionBy("bucket")
    buckets = written(texts.select(F.explode("buckets").alias("bucket"), "key")
                      .withColumn("low", F.min("key").over(bucket)).withColumn("high", F.max("key").over(bucket))
                      .where("low != high").select("bucket", "key"), "shared-buckets")
    meeting = texts.select("text_key", "key").join(buckets.select("key").distinct(), "key")
    codes = written(known.join(meeting, "text_key").dropDuplicates(["key"])
                    .select("key", "text").mapInPandas(_codes, "key long, codes binary"), "word-codes")
    sketches = texts.select("key", "sketch")
    classes = written(codes.select("key", F.length("codes").alias("size"), F.col("key").alias("root")), "classes")
    for turn in range(PASSES):
        pairs = written(_best_partners(buckets, classes, turn).join(sketches.toDF("a", "sketch_a"), "a")
                        .join(sketches.toDF("b", "sketch_b"), "b").mapInPandas(_near, "a long, b long"), "pairs")
        links = (pairs.join(codes.toDF("a", "codes_a"), "a").join(codes.toDF("b", "codes_b"), "b")
                 .mapInPandas(_verify, "a long, b long"))
        roots = classes.select("key", "root")
        links = written(links.join(roots.toDF("a", "x"), "a").join(roots.toDF("b", "y"), "b")
                        .select(F.col("x").alias("a"), F.col("y").alias("b")), "class-links")
        classes = with_links(classes, links)
    compared = codes.join(sketches, "key")
    classes = with_open_buckets_compared(buckets, compared, classes, _link_block, _screen_blocks)
    found = texts.select("text_key", "key", "n_shingles").join(classes.select("key", "root"), "key", "left").select(
        "text_key", "n_shingles", F.coalesce("root", "key").alias("root"))
    ids = keyed.select("doc_id", "text_key").join(found, "text_key", "left")
    least = ids.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return ids.join(least, "root", "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document of the ``documents`` table."""
    return jaccard_components(read_table(spark, data_dir, "documents"))
