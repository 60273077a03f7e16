"""Periodic runs: stretches of words that repeat one unit four times or more.

Periods are searched by octave: ``[P/2, P)`` for P = 2, 4, 8 and so on.  Per octave, a text is
cut into overlapping tiles around boundaries that lie P words apart.  Every tile is solved by
itself: Z-functions at its boundaries give how far each period holds to both sides.  A run that
is longer than a tile leaves one fragment per boundary, and neighbouring fragments overlap by
at least one period.  A shuffle by text and period brings them together to be joined.

Only stretches where every word returns within P words can hold a run of the octave, so texts
without such a stretch give no tiles.  Work on the others is n log n, whatever the periods, and
a very long text spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import written

#: A run repeats its unit this often, and has at least this many words.
REPEATS = 4
LEAST_WORDS = 6
#: Words between the first and the last boundary of a tile (one boundary at least).
TILE_WORDS = 4096
TILES = "key binary, octave int, origin int, first int, last int, codes binary"
RUNS = "array<struct<start: long, length: long, period: long>>"


def word_codes(words: list[bytes]) -> np.ndarray:
    """Number of every word, equal for equal words of the text."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int32, len(words))


def candidate_stretches(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(octave, start, end)`` of all stretches that may hold a run of the octave."""
    n = len(codes)
    if n < LEAST_WORDS:
        return
    order = np.argsort(codes, kind="stable")
    again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    returns = np.full(n, n)
    returns[order[again]] = order[again + 1] - order[again]
    octave = 2
    while REPEATS * octave // 2 <= n:
        least = max((REPEATS - 1) * octave // 2, LEAST_WORDS - octave + 1)
        breaks = np.concatenate([[-1], np.flatnonzero(returns >= octave), [n]])
        for i in np.flatnonzero(np.diff(breaks) > least):
            yield octave, int(breaks[i]) + 1, int(breaks[i + 1])
        octave *= 2


def z_function(s: list[int]) -> list[int]:
    """For every position, the length of the common prefix of ``s`` and its rest from there."""
    n, left, right = len(s), 0, 0
    z = [n] + [0] * (n - 1)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def boundary_fragments(words: list[int], b: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """``(period, start, end)`` of what repeats around boundary ``b``, within P words before
    and 2P words after it, for the primitive periods of the octave."""
    after, before = words[b:b + 2 * octave], words[max(0, b - octave):b]
    ahead = z_function(after)
    back = before[::-1]
    behind = z_function(back + [-1] + after[:octave][::-1] + back)
    at, top = len(back) + 1 + min(octave, len(after)), min(octave, len(after))
    powers = set()
    for p in range(1, octave // 2):
        if ahead[p:p + 1] and ahead[p] >= p:
            powers.update(range(2 * p, p + ahead[p] + 1, p))
    for q in range(octave // 2, top):
        left = behind[at - q]
        if ahead[q] + left >= q and q not in powers:
            yield q, b - left, b + q + ahead[q]


def _changed(batches: Iterator[pd.DataFrame], candidates: bool) -> Iterator[pd.DataFrame]:
    """Texts with candidate stretches as they are, or the others with single blanks."""
    for pdf in batches:
        keep, texts = [], []
        for text in pdf["text"]:
            words = text.encode("utf-8", "replace").split()
            found = next(candidate_stretches(word_codes(words)), None) is not None
            keep.append(found == candidates)
            if keep[-1]:
                texts.append(text if candidates else b" ".join(words).decode())
        yield pdf[keep].assign(text=pd.Series(texts, pdf.index[keep], object))


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, held = [], 0
    for pdf in batches:
        for key, text in zip(pdf["key"], pdf["text"]):
            codes = word_codes(text.encode("utf-8", "replace").split())
            for octave, start, end in candidate_stretches(codes):
                step = max(1, TILE_WORDS // octave) * octave
                for first in range(-(-start // octave) * octave, end, step):
                    last = min(first + step, end)
                    origin = max(0, first - octave)
                    part = codes[origin:last + 2 * octave].tobytes()
                    rows.append((key, octave, origin, first, last, part))
                    held += len(part) + 64
                    if held > 8 << 20:
                        yield pd.DataFrame(rows, columns=["key", "octave", "origin", "first", "last", "codes"])
                        rows, held = [], 0
    yield pd.DataFrame(rows, columns=["key", "octave", "origin", "first", "last", "codes"])


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for key, octave, origin, first, last, codes in pdf.itertuples(index=False):
            words = np.frombuffer(codes, np.int32).tolist()
            rows += {(key, q, origin + s, origin + e) for b in range(first - origin, last - origin, octave)
                     for q, s, e in boundary_fragments(words, b, octave)}
        yield pd.DataFrame(rows, columns=["key", "period", "start", "end"])


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        texts = []
        for text, runs in zip(pdf["text"], pdf["runs"]):
            words = text.encode("utf-8", "replace").split()
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            texts.append(b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)).decode())
        yield pdf.assign(text=pd.Series(texts, pdf.index, object))


def runs_by_text(texts: DataFrame) -> DataFrame:
    """``key, runs`` for every ``key, text`` that holds a run; equal texts share a key."""
    tiles = texts.select("key", "text").mapInPandas(_tiles, TILES).dropDuplicates(["key", "octave", "first"])
    fragments = tiles.mapInPandas(_solve, "key binary, period long, start long, end long")
    one = Window.partitionBy("key", "period").orderBy("start", "end")
    reached = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") > reached - F.col("period")).cast("int"), F.lit(1))
    joined = (fragments.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(one))
              .groupBy("key", "period", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return (joined.select("key", "start", (F.col("end") - F.col("start")).alias("length"), "period")
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period")))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` for every row of ``docs``.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` lists every run by
    start and period: ``period`` is the smallest distance at which its words repeat, and no
    neighbouring word extends it.  Runs have at least six words and four repeats.  In ``text``,
    each run keeps its first unit only, and single blanks separate the words.

    Null and blank texts have no runs and an empty text.  Repeated rows give repeated results,
    an empty table an empty one, and further columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    candidates = written(texts.mapInPandas(lambda x: _changed(x, True), texts.schema)
                         .withColumn("key", F.unhex(F.md5("text"))), "run-candidates")
    found = candidates.join(runs_by_text(candidates), "key", "left").select(
        "doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    plain = texts.mapInPandas(lambda x: _changed(x, False), texts.schema).select(
        "doc_id", F.array().cast(RUNS).alias("runs"), "text")
    return found.mapInPandas(_collapse, found.schema).select("doc_id", "runs", "text").union(plain)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most repeats, and SHA-256 digests of all runs
    and of the collapsed text.  Ties go to the smallest start, then to the smallest period."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    # Quotients of whole numbers under 2^26 are equal as doubles only if they are equal.
    ranked = F.transform("runs", lambda r: F.struct(
        (-r.length / r.period).alias("order"), r.start.alias("start"), r.period.alias("period"),
        r.length.alias("length")))
    top = F.try_element_at(F.array_sort(ranked), F.lit(1))
    rows = collapse_periodic_runs(docs).withColumn("top", top)
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
