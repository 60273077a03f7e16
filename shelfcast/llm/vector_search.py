"""Exact top-k inner-product search with vector-approximation files.

Every component is quantised to one of 256 cells.  Cell borders bound each score from
above and below; exact vectors are read in the order of their bounds until no unread
vector can enter a query's best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import written
from shelfcast.sources.tables import read_table

TOP = 10
QUERY_BLOCK = 2048
CELLS = 256
_CHUNK = 4096


def _padded(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
        for pdf in batches:
            for at in range(0, len(pdf), _CHUNK):
                part = pdf.iloc[at:at + _CHUNK]
                ids = part["vec_id"].to_numpy(np.int64)
                exact = _padded(part["vector"].tolist(), queries.shape[1])
                low, step = exact.min(0), np.ptp(exact, 0) / CELLS + 1e-9
                cells = np.minimum((exact - low) / step, CELLS - 1).astype(np.uint8)
                floor = low + cells * step - 1e-6 * (1 + np.abs(exact))
                ceiling = low + (cells + 1.0) * step + 1e-6 * (1 + np.abs(exact))
                bounds = up @ ceiling.T + down @ floor.T
                for q, row in enumerate(bounds):
                    top = best[q]
                    limit = -top[-1][0] if len(top) == k else -np.inf
                    near = np.flatnonzero((row >= limit) & (ids != query_ids[q]))
                    near = near[np.argsort(-row[near], kind="stable")]
                    for start in range(0, len(near), 4 * k):
                        block = near[start:start + 4 * k]
                        if len(top) == k and row[block[0]] < -top[-1][0]:
                            break
                        scores = exact[block] @ queries[q]
                        top = sorted(top + [(-int(s), int(i)) for s, i in zip(scores, ids[block])])[:k]
                    best[q] = top
        rows = [(int(query_ids[q]), i, -s) for q, top in enumerate(best) for s, i in top]
        yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    return scan


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` highest scores of every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer-valued ``vector array<double>``.  A query
    never finds its own id; ties go to the smaller ``vec_id``.  Missing trailing
    components count as 0.  Queries are taken in blocks of about ``QUERY_BLOCK`` rows, each
    against all vectors, so neither the driver nor a task holds more than one block.
    """
    spark = vectors.sparkSession
    queries = written(queries.select("vec_id", "vector").distinct(), "queries")
    facts = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(facts["width"] or 0, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks = -(-facts["n"] // QUERY_BLOCK)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for b in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toPandas()
        if len(part):
            scan = _search(part["vec_id"].to_numpy(np.int64), _padded(part["vector"].tolist(), width), k)
            found = found.union(vectors.select("vec_id", "vector").mapInPandas(scan, found.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``floor(scale * x)`` of every component; null or non-finite vectors are left out."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches of every hundredth vector among all ``embeddings``."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
