"""Balanced shards by vector bin packing.

Rows with equal texts form a group that stays together unless it is too large for one
shard's share.  A group goes where the dot product of its (bytes, tokens, rows) with the
shards' residual capacities is highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import written
from shelfcast.sources.tables import read_table

SHARDS = 24
BLOCK_GROUPS = 50_000
CHUNKS_PER_SHARD = 64
#: Weight of bytes, tokens and rows in the dot product.
WEIGHTS = np.array([8.0, 1.0, 1.0])


def place_groups(loads: np.ndarray, shards: int, turn: int = 0) -> np.ndarray:
    """Shard of every group, largest bytes first; ``loads`` has one row per group.

    ``turn`` rotates which shard wins ties.
    """
    share = loads.sum(0) / shards
    scaled = loads / np.maximum(share, 1)
    residual = np.ones((shards, loads.shape[1]))
    out = np.empty(len(loads), np.int32)
    for g in np.argsort(-loads[:, 0], kind="stable").tolist():
        s = int(np.argmax(residual @ (WEIGHTS * scaled[g])))
        residual[s] -= scaled[g]
        out[g] = (s + turn) % shards
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS, carry: list[str] | None = None) -> DataFrame:
    """``size, shard, slot`` of every row, with near equal bytes per shard.

    ``carry`` names the columns that travel along (default: all of them).

    ``size`` is the text's UTF-8 bytes plus 8 (null text: 8).  Slots count from 0 without
    gaps in every shard.  Groups above ``1 / CHUNKS_PER_SHARD`` of a shard's share are
    split by ``doc_id``.  Repeated rows are placed each.
    """
    rows = (docs.drop("size", "shard", "slot")
            .withColumn("size", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long"))
            .withColumn("_text", F.coalesce(F.md5("text"), F.lit("")))
            .withColumn("_tokens", F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", " ")))))
    carried = [c for c in carry or docs.columns if c not in ("size", "shard", "slot")]
    rows = rows.select(*dict.fromkeys(["doc_id", *carried]), "size", "_text", "_tokens")
    load = (F.sum("size").alias("bytes"), F.sum("_tokens").alias("tokens"), F.count("*").alias("rows"))
    groups = written(rows.groupBy("_text").agg(*load), "groups")
    facts = groups.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")).first()
    limit = max(1, (facts["bytes"] or 0) // (shards * CHUNKS_PER_SHARD))
    parts = F.when(F.col("rows") > 1, F.least("rows", F.ceil(F.col("bytes") / limit))).otherwise(1)
    # At most shards * CHUNKS_PER_SHARD groups can exceed the limit, so this side is small.
    large = groups.withColumn("_parts", parts.cast("int")).where("_parts > 1").select("_text", "_parts")
    rows = (rows.join(F.broadcast(large), "_text", "left")
            .withColumn("_chunk", F.when(F.col("_parts").isNull(), 0)
                        .otherwise(F.pmod(F.xxhash64("doc_id"), F.col("_parts"))).cast("int")))
    chunks = (rows.join(F.broadcast(large.select("_text")), "_text", "left_semi").groupBy("_text", "_chunk")
              .agg(*load)
              .union(groups.join(F.broadcast(large), "_text", "left_anti")
                     .select("_text", F.lit(0), "bytes", "tokens", "rows")))
    blocks = -(-(facts["n"] + shards * CHUNKS_PER_SHARD) // BLOCK_GROUPS)

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_text", "_chunk"], ignore_index=True)
        shard = place_groups(pdf[["bytes", "tokens", "rows"]].to_numpy(float), shards, int(pdf["block"].iloc[0]))
        return pdf[["_text", "_chunk"]].assign(shard=shard)

    places = written(chunks.withColumn("block", F.pmod(F.xxhash64("_text", "_chunk"), F.lit(blocks)))
                     .groupBy("block").applyInPandas(place, "_text string, _chunk int, shard int"), "places")
    placed = written(rows.join(places, ["_text", "_chunk"]).drop("_text", "_tokens", "_chunk", "_parts")
                     .withColumn("_bin", F.spark_partition_id())
                     .withColumn("_row", F.monotonically_increasing_id()), "placed")
    order = Window.partitionBy("shard", "_bin").orderBy("_row")
    counts = placed.groupBy("shard", "_bin").count()
    before = Window.partitionBy("shard").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (placed.withColumn("_at", F.row_number().over(order) - 1).join(offsets, ["shard", "_bin"])
            .withColumn("slot", F.col("_at") + F.col("_before")).drop("_bin", "_row", "_at", "_before"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_documents(docs, carry=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
