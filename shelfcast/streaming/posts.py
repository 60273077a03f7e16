"""Streaming collaboration history over posts read in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import campaigns as C
from shelfcast.sources.tables import SCHEMAS
from shelfcast.streaming.common import (latest_batch_rows, read_log, run_to_end, stream_source,
                                        write_batch)

GROUP = ["influencer_handle", "product_id"]


def collaborations_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Earlier brand posts per creator and product, revised for every group a batch
    touches; double scrapes count once even across batches."""
    posts_root, counts_root = f"{root}/posts", f"{root}/counts"
    reader = spark.readStream.schema(SCHEMAS["posts"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(C.distinct_posts(batch), posts_root, batch_id)
        log = spark.read.option("basePath", posts_root).parquet(posts_root).drop("batch_id")
        posts = C.distinct_posts(log)
        groups = batch.select(*GROUP).where(F.col("product_id").isNotNull()).distinct()
        touched = posts.join(groups, GROUP, "left_semi")
        counted = C.prior_collaborations(touched).select("post_id", *GROUP, "prior_brand_posts")
        nulls = C.distinct_posts(batch).where(F.col("product_id").isNull()).select(
            "post_id", *GROUP, F.lit(None).cast("long").alias("prior_brand_posts"))
        write_batch(counted.unionByName(nulls), counts_root, batch_id)
    run_to_end(reader.parquet(stream_source(spark, source)), handle, checkpoint, "prior_collaborations")
    return read_counts(spark, counts_root)


def read_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    log = read_log(spark, counts_root)
    keyed = log.withColumn("_g", F.coalesce(F.concat_ws("\u0001", *GROUP), F.col("post_id")))
    return latest_batch_rows(keyed, ["post_id"]).select("post_id", "prior_brand_posts")
