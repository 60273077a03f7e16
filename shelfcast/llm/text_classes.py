"""Classes of linked texts: connected components, and texts that share buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import written

#: Size of the blocks that a bucket with several classes is compared in.
BLOCK_BYTES = 256 << 10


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


def with_links(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the classes in ``key, size, root`` whose roots are linked by ``a, b``."""
    if links.isEmpty():
        return classes
    merged = components(links).toDF("root", "merged")
    return written(classes.join(merged, "root", "left").select(
        "key", "size", F.coalesce("merged", "root").alias("root")), "classes")


def with_open_buckets_compared(buckets: DataFrame, texts: DataFrame, classes: DataFrame,
                               link: Callable[[pd.DataFrame], pd.DataFrame],
                               screen: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """Merge the classes in ``key, size, root`` that have linked texts in a common bucket.

    ``buckets`` holds ``bucket, key``, ``texts`` holds ``key, codes``, and ``link`` returns the
    linked roots ``a, b`` of a block of ``codes, root``.  Only the texts in buckets that hold
    several classes are sent there.  If ``texts`` also holds short ``sketch`` columns, these are
    sent first, and ``screen`` gets a row per block, with its ``rows`` of ``key, root, sketch``, and returns
    those that may have links to other classes, with their ``bucket, x, y``.  Large buckets are dealt into blocks by the texts' keys.
    Each block is compared by itself first, which joins large groups of copies; only buckets
    that hold several classes even then have every two of their blocks compared.
    """
    node = dict(classes.dtypes)["root"]
    for across in (False, True):
        members = buckets.select("bucket", "key").join(classes, "key")
        held = (members.groupBy("bucket").agg(
            F.min("root").alias("low"), F.max("root").alias("high"),
            (F.sum(F.col("size") + 64) / BLOCK_BYTES).cast("int").alias("more"))
            .where("low != high" + (" and more > 0" if across else "")).select("bucket", "more"))
        own = F.pmod(F.xxhash64("key"), F.col("more") + 1)
        block = F.struct(own.cast("int").alias("x"), own.cast("int").alias("y"))
        if across:
            block = F.explode(F.transform(F.sequence(F.lit(0), "more"), lambda o: F.struct(
                F.least(own, o).cast("int").alias("x"), F.greatest(own, o).cast("int").alias("y"))))
        rows = (members.join(held, "bucket").select("bucket", "key", "root", block.alias("block"))
                .select("bucket", "block.x", "block.y", "key", "root"))
        if screen:
            rows = rows.join(texts.select("key", "sketch"), "key").groupBy("bucket", "x", "y").agg(
                F.collect_list(F.struct("key", "root", "sketch")).alias("rows")).mapInArrow(screen, rows.schema)
        rows = written(rows, "open-buckets")
        if rows.isEmpty():
            continue
        links = written(rows.join(texts.select("key", "codes"), "key")
                        .groupBy("bucket", "x", "y").applyInPandas(link, f"a {node}, b {node}"), "class-links")
        classes = with_links(classes, links)
    return classes
