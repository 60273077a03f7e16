"""Streaming interest spikes over the signal table read in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import signals as G
from shelfcast.sources.tables import SCHEMAS
from shelfcast.streaming.common import (latest_batch_rows, read_log, run_to_end, stream_source,
                                        write_batch)


def spikes_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Per SKU and day, the 14-day sliding spike test, revised for every SKU a batch
    touches.  Rows are logged by batch; touched SKUs are re-evaluated from the log
    (exact repeats once, across batches too) and their results appended."""
    rows_root, spikes_root = f"{root}/rows", f"{root}/spikes"
    reader = spark.readStream.schema(SCHEMAS["demand_signals"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(), rows_root, batch_id)
        skus = batch.select("sku_id").distinct()
        log = spark.read.option("basePath", rows_root).parquet(rows_root).drop("batch_id")
        mine = log.join(skus, "sku_id", "left_semi")
        write_batch(G.rolling_spikes(mine), spikes_root, batch_id)
    run_to_end(reader.parquet(stream_source(spark, source)), handle, checkpoint, "signal_spikes")
    return read_spikes(spark, spikes_root)


def read_spikes(spark: SparkSession, spikes_root: str) -> DataFrame:
    log = read_log(spark, spikes_root)
    return latest_batch_rows(log, ["sku_id"]).select("sku_id", "window_end", "recent_mean",
                                                     "prior_mean", "is_spike")
