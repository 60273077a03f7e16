"""Packing of tokenised documents into fixed-length sequences by a grouping genetic algorithm.

Pieces are dealt into blocks of bounded size.  Several islands evolve packings of the same
block: crossover injects whole well-filled sequences of one parent into the other, removes
the pieces that are now there twice and best-fits the displaced ones.  Between epochs every
island receives the elite packings of its block's other islands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import written
from shelfcast.llm.token_files import END_ID, encoder
from shelfcast.sources.tables import read_table

SEQUENCE = 1024
BLOCK_PIECES = 8192
CUT_ROWS = 64
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
_ISLAND = "block int, island int, sizes array<int>, elites array<array<int>>"


@dataclass(frozen=True)
class Packing:
    """``bin_of`` every piece, and the ``room`` left in every bin."""
    bin_of: np.ndarray
    room: np.ndarray

    @property
    def quality(self) -> tuple[int, float]:
        """Less is better: few bins, and among as many, full ones next to empty ones."""
        return len(self.room), -float((((SEQUENCE - self.room) / SEQUENCE) ** 2).sum())


def best_fit(sizes: np.ndarray, order: np.ndarray, start: Packing | None = None) -> Packing:
    """Put the pieces of ``order`` into the fullest open bin that still takes them."""
    bin_of = np.zeros(len(sizes), np.int32) if start is None else start.bin_of.copy()
    room = [] if start is None else start.room.tolist()
    wanted = sizes[order].tolist()
    least = min(wanted, default=SEQUENCE)
    open_bins: list[list[int]] = [[] for _ in range(SEQUENCE + 1)]
    mask, found = 0, []
    for i, left in enumerate(room):
        if left >= least:
            open_bins[left].append(i)
            mask |= 1 << left
    for size in wanted:
        fitting = mask >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            same = open_bins[left]
            i = same.pop()
            if not same:
                mask ^= 1 << left
        else:
            i, left = len(room), SEQUENCE
            room.append(left)
        found.append(i)
        left -= size
        room[i] = left
        if left >= least:
            open_bins[left].append(i)
            mask |= 1 << left
    bin_of[order] = found
    return Packing(bin_of, np.array(room, np.int64))


def crossed(sizes: np.ndarray, a: Packing, b: Packing, rng: np.random.Generator) -> Packing:
    """Well-filled bins of ``b``, the bins of ``a`` that share no piece with them, and the other
    pieces put where they fit best."""
    fullest = np.argsort(b.room, kind="stable")[:max(1, len(b.room) // 2)]
    injected = np.zeros(len(b.room), bool)
    injected[fullest[rng.random(len(fullest)) < 0.7]] = True
    moved = injected[b.bin_of]
    whole = np.ones(len(a.room), bool)
    whole[a.bin_of[moved]] = False
    number_b, number_a = np.cumsum(injected) - 1, np.cumsum(whole) - 1 + injected.sum()
    start = Packing(np.where(moved, number_b[b.bin_of], number_a[a.bin_of]).astype(np.int32),
                    np.concatenate([b.room[injected], a.room[whole]]))
    displaced = np.flatnonzero(~moved & ~whole[a.bin_of])
    return best_fit(sizes, displaced[np.argsort(-sizes[displaced], kind="stable")], start)


def evolve(sizes: np.ndarray, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """Best packing found: the bin number of every piece."""
    rng = np.random.default_rng(seed)
    bound = -(-int(sizes.sum()) // SEQUENCE)
    population = [best_fit(sizes, np.argsort(-sizes, kind="stable"))]
    if len(population[0].room) > bound:
        population += [Packing(e, SEQUENCE - np.bincount(e, sizes).astype(np.int64)) for e in elites]
    while bound < len(population[0].room) and len(population) < 6:
        noisy = -sizes * rng.uniform(0.8, 1.2, len(sizes))
        population.append(best_fit(sizes, np.argsort(noisy, kind="stable")))
    population.sort(key=lambda p: p.quality)
    for _ in range(GENERATIONS):
        if len(population[0].room) <= bound:
            break
        a, b = (population[i] for i in rng.choice(len(population), 2, replace=False))
        population = sorted([*population, crossed(sizes, a, b, rng)], key=lambda p: p.quality)[:6]
    return population[0].bin_of


def _evolve_islands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        pdf["elites"] = [[evolve(np.asarray(s, np.int64), [np.asarray(e) for e in elites], 1000 * b + i)]
                         for b, i, s, elites in zip(pdf["block"], pdf["island"], pdf["sizes"], pdf["elites"])]
        yield pdf


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``uid, doc_id, piece, start, length, ids_crc32, ids`` of every piece of every document.

    Only documents of more than ``SEQUENCE`` ids are cut; their first piece takes the
    remainder.  A null text holds only the end id; repeated rows are packed each.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, uid = encoder(tokenizer_path, end_id), TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, CUT_ROWS):
                rows = batch.slice(at, CUT_ROWS)
                ids = list(ids_of(rows["text"].to_pylist()))
                sizes = np.array([len(x) for x in ids])
                pieces = -(-sizes // SEQUENCE)
                doc = np.repeat(np.arange(len(ids)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = sizes[doc] - (pieces[doc] - 1 - piece) * SEQUENCE
                start = np.maximum(end - SEQUENCE, 0)
                flat, ends = np.concatenate(ids), np.cumsum([0, *(end - start)])
                sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(uid + np.arange(len(doc))), rows["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(end - start), pa.array(sums, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int32)))],
                    ["uid", "doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                uid += len(doc)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, "uid long, doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """``uid, sequence_id, offset`` for every piece (``uid, length``).

    Full-length pieces fill a sequence alone.  An empty input gives an empty result.
    """
    short = pieces.where(F.col("length") < SEQUENCE).select("uid", F.col("length").cast("int").alias("size"))
    blocks = -(-max(short.count(), 1) // BLOCK_PIECES)
    dealt = written(short.groupBy(F.pmod(F.xxhash64("uid"), F.lit(blocks)).cast("int").alias("block"))
                    .agg(F.sort_array(F.collect_list(F.struct("size", "uid"))).alias("items")), "blocks")
    state = dealt.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                         F.col("items.size").alias("sizes"),
                         F.array().cast("array<array<int>>").alias("elites"))
    for _ in range(EPOCHS):
        state = written(state.repartition("block", "island").mapInPandas(_evolve_islands, _ISLAND), "islands")
        elites = state.groupBy("block").agg(F.flatten(F.collect_list("elites")).alias("elites"))
        state = state.drop("elites").join(elites, "block")
    fewest = F.array_min(F.transform("elites", lambda e: F.struct(F.array_max(e).alias("bins"), e.alias("bin_of"))))
    best = elites.select("block", fewest["bin_of"].alias("bin_of"))
    placed = (dealt.join(best, "block").select("block", F.explode(F.arrays_zip("items", "bin_of")).alias("x"))
              .select("x.items.*", (F.col("block").cast("long") * BLOCK_PIECES + F.col("x.bin_of")).alias("sequence_id")))
    before = Window.partitionBy("sequence_id").orderBy("uid").rowsBetween(Window.unboundedPreceding, -1)
    mixed = placed.select("uid", "sequence_id", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    alone = pieces.where(F.col("length") >= SEQUENCE).select(
        "uid", (-1 - F.col("uid")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return mixed.union(alone)


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of ``docs`` with its ids and its place in a sequence."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = written(token_pieces(docs, path), "pieces")
    return pieces.join(pack_pieces(pieces), "uid").drop("uid")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of all ``documents``."""
    return packed_documents(read_table(spark, data_dir, "documents")).drop("ids")
