"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a question with other values keeps
its template.  Windows of template words are looked up by hash; along an alignment every
placeholder value of the benchmark item must always map to the same value in the document.
A capitalised word that opens a sentence may be a name or not, so texts are looked up both ways.
Passages copied word for word are looked up by their words as well, since a list of names or
numbers has no template to speak of.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

WINDOW = 8
#: Words of one alignment that make a document contaminated (or the whole item, if shorter).
PASSAGE = 13
BLOCK_BYTES = 8 << 20
UNITS = frozenset("""
    mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hours minutes seconds days weeks
    months years percent dollars euros pounds cents usd eur gbp meters metres miles feet inches
    grams kilograms liters litres""".split())
#: Sentence openers that are never names.
OPENERS = frozenset("""
    what who whom whose when where why how which the this that these those an it its he she they we you his
    her their our your my if in on at by for from to of with after before during while since until as
    and but or so then there here each every all some many most both one two three is are was were do
    does did can could should would has have had given suppose find calculate let not no""".split())
_EDGE = re.compile(r"^\W+|\W+$")
_NUMBER, _UNIT, _NAME = 1, 2, 3
#: Ways to read a text: sentence openers as words, or as names; every word as it is; also its
#: capitals and punctuation, for items too short to tell from ordinary prose otherwise.
_PLAIN, _NAMED, _LITERAL, _WRITTEN = range(4)
_SHORT = 5
_CHUNK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Vocabulary(dict):
    """Number of every different word as written, with its properties in ``columns``."""

    def __init__(self):
        super().__init__()
        self.columns = np.zeros(1 << 12, [("word", "u8"), ("written", "u8"), ("kind", "i1"), ("blank", "?"),
                                          ("closes", "?"), ("opener", "?")])

    def __missing__(self, raw: str) -> int:
        at = self[raw] = len(self)
        if at == len(self.columns):
            self.columns = np.concatenate([self.columns, np.zeros_like(self.columns)])
        word, bare = _EDGE.sub("", raw), raw.strip()
        low = word.lower()
        kind = (_NUMBER if any(map(str.isdigit, word)) else _UNIT if low in UNITS or bare and bare in "%$€£"
                else _NAME if word.istitle() and len(word) > 1 else 0)
        self.columns[at] = (zlib.crc32(low.encode("utf-8", "replace")) + 10,
                            zlib.crc32(bare.encode("utf-8", "replace")) + 10, kind, not low and not kind,
                            raw[-1:] in (*".!?:|\n",), low in OPENERS)
        return at


class Templates:
    """All words of some texts, one after the other, in the four ways to read them."""

    def __init__(self, texts: list[str], vocabulary: Vocabulary):
        split = [[w for w in t.replace("\n", "\n ").split(" ") if w] for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in split])
        numbers = np.fromiter((vocabulary[w] for words in split for w in words), np.int64, len(owner))
        found = vocabulary.columns[numbers]
        first = np.r_[True, owner[1:] != owner[:-1]][:len(owner)]
        opening = first | np.r_[True, found["closes"][:-1]][:len(owner)]
        keep = ~found["blank"]
        found, opening, self.owner = found[keep], opening[keep], owner[keep]
        self.word, name = found["word"], (found["kind"] == _NAME) & opening
        nothing = np.zeros(len(found), np.int8)
        self.kinds = [np.where(name, 0, found["kind"]), np.where(name & found["opener"], 0, found["kind"]),
                      nothing, nothing]
        self.codes = [np.where(k > 0, k.astype(np.uint64), self.word) for k in self.kinds[:3]] + [found["written"]]
        steps = np.full(len(found) + 1, _BASE, np.uint64), np.full(len(found) + 1, _INVERSE, np.uint64)
        steps[0][0] = steps[1][0] = 1
        self._power, self._inverse = np.cumprod(steps[0]), np.cumprod(steps[1])
        self._sums: dict[int, np.ndarray] = {}

    def windows(self, view: int, size: int) -> np.ndarray:
        """Hash of the ``size`` words from every place on; 0 where the text ends before or
        placeholders outnumber the words between them."""
        n = len(self.owner) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        if view not in self._sums:
            c = self.codes[view] * np.uint64(0xBF58476D1CE4E5B9)
            c = (c ^ (c >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            self._sums[view] = np.r_[np.uint64(0), np.cumsum((c ^ (c >> np.uint64(29))) * self._power[:-1])]
        sums = self._sums[view]
        h = (sums[size:] - sums[:n]) * self._inverse[:n] + np.uint64(size + 64 * max(view, _NAMED))
        h = (h ^ (h >> np.uint64(32))) * np.uint64(_BASE)
        slots = np.r_[0, np.cumsum(self.kinds[view] > 0)]
        whole = self.owner[size - 1:] == self.owner[:n]
        return np.where(whole & ((slots[size:] - slots[:n]) * 2 <= size), h, np.uint64(0))


def _matcher(items: list[tuple[int, str]]):
    """Function from texts to their contaminating items: ``(place of the text, item_id, words matched)``."""
    vocabulary = Vocabulary()
    parsed: list[tuple[int, int, Templates]] = []
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: set[tuple[int, int]] = set()
    for item_id, text in items:
        item = Templates([text], vocabulary)
        n = len(item.owner)
        for view in (_PLAIN, _NAMED, _LITERAL) if n >= _SHORT else (_WRITTEN,) if n else ():
            size = min(WINDOW if view < _LITERAL else PASSAGE, n)
            if view == _NAMED and np.array_equal(item.codes[_PLAIN], item.codes[_NAMED]):
                continue
            sizes.update((v, size) for v in ({_PLAIN, _NAMED} if view < _LITERAL else {view}))
            for place, h in enumerate(item.windows(view, size).tolist()):
                if h:
                    index[h].append((len(parsed), place))
            parsed.append((item_id, view, item))
    known = np.array(sorted(index), np.uint64)
    likely = np.zeros(1 << 20, bool)
    likely[known >> np.uint64(44)] = True

    def match(texts: list[str]) -> list[tuple[int, int, int]]:
        if len(vocabulary) > 500_000:
            vocabulary.clear()
        docs = Templates(texts, vocabulary)
        lines: dict[tuple[int, int, int], set[int]] = defaultdict(set)
        for view, size in sorted(sizes):
            hashes = docs.windows(view, size)
            places = np.flatnonzero(likely[hashes >> np.uint64(44)] & (hashes > 0))
            places = places[np.isin(hashes[places], known)]
            for at, h in zip(places.tolist(), hashes[places].tolist()):
                for item, place in index[h]:
                    lines[int(docs.owner[at]), item, at - place].update(range(place, place + size))
        found: dict[tuple[int, int], int] = {}
        for (text, at, shift), places in lines.items():
            item_id, view, item = parsed[at]
            slots: dict[tuple[int, int], int] = {}
            consistent = all(slots.setdefault((item.kinds[view][p], item.word[p]), docs.word[p + shift])
                             == docs.word[p + shift] for p in sorted(places) if item.kinds[view][p])
            if consistent and len(places) >= min(PASSAGE, len(item.owner)):
                found[text, item_id] = max(found.get((text, item_id), 0), len(places))
        return sorted((text, item_id, n) for (text, item_id), n in found.items())

    return match if len(known) else lambda texts: []


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about ``_CHUNK_CHARS`` together, with the place of the first."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= _CHUNK_CHARS or i == len(texts) - 1:
            yield start, texts[start:i + 1]
            start, held = i + 1, 0


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_key, item_id, n_words``: every document with a passage of an item.

    The benchmark is taken in blocks of about ``BLOCK_BYTES`` of text, each against all
    documents.  Null and empty texts match nothing.  Items of fewer than 5 words, which
    ordinary prose contains by chance, match only with their capitals and punctuation.
    Repeated rows are reported each.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    schema = "doc_id long, text_key string, item_id long, n_words int"
    found = docs.sparkSession.createDataFrame([], schema)
    for b in range(blocks):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            match = _matcher(shared.value)
            for pdf in batches:
                ids, keys = pdf["doc_id"].astype("Int64"), pdf["text_key"]
                rows = [(ids[start + at], keys[start + at], item, n)
                        for start, texts in _chunks(pdf["text"].tolist()) for at, item, n in match(texts)]
                yield pd.DataFrame(rows, columns=["doc_id", "text_key", "item_id", "n_words"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        found = found.union(docs.where("text != ''").select("doc_id", F.md5("text").alias("text_key"), "text")
                            .mapInPandas(search, schema))
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    bad = contaminated_documents(docs, benchmark).select(F.col("text_key").alias("_bad")).distinct()
    return docs.join(bad, F.md5(docs["text"]) == F.col("_bad"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of ``benchmark``, with the items."""
    return contaminated_documents(read_table(spark, data_dir, "documents"),
                                  read_table(spark, data_dir, "benchmark")).drop("text_key")
