"""Streaming sell-through: the clean sales table, daily totals and the risk
register, kept current as records arrive in ``recorded_at`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import inventory as I
from shelfcast.operators import sales as S
from shelfcast.sources.tables import SCHEMAS
from shelfcast.streaming.common import (latest_batch_rows, read_log, read_newest_batch, run_to_end,
                                        stream_source, write_batch)

RUN_RATE_DAYS = 28
RECENT_DAYS = RUN_RATE_DAYS + 6


def sales_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Raw records of ``source`` (a folder or file of Parquet) as a stream."""
    reader = spark.readStream.schema(SCHEMAS["unit_sales"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source(spark, source))


def upsert_changes(batch: DataFrame, log_root: str, batch_id: int) -> DataFrame:
    """Write a batch's latest version per natural key into the change log, folded
    by month so that date filters prune folders without creating a file per day."""
    changes = S.latest_versions(batch).withColumn("month", F.date_format("date", "yyyy-MM"))
    write_batch(changes, log_root, batch_id, ["month"])
    return changes.drop("month")


def read_clean_sales(spark: SparkSession, log_root: str, dates: DataFrame | None = None) -> DataFrame:
    """The clean sales table: the latest version of every natural key across the log
    (re-deliveries change nothing, later corrections win), null units quarantined."""
    log = read_log(spark, log_root)
    if log is None:
        return spark.createDataFrame([], S.latest_versions(
            spark.createDataFrame([], SCHEMAS["unit_sales"])).schema)
    if dates is not None:
        log = log.join(dates, "date", "left_semi")
    return S.clean_sales(log.drop("batch_id", "month"))


def read_quarantine(spark: SparkSession, log_root: str) -> DataFrame:
    """Records whose latest version has no units."""
    log = read_log(spark, log_root)
    if log is None:
        return S.quarantine(spark.createDataFrame([], SCHEMAS["unit_sales"]))
    return S.quarantine(log.drop("batch_id", "month"))


def ingest_stream(spark: SparkSession, source: str, log_root: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Upsert the records of ``source`` into the clean sales table at ``log_root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_changes(batch, log_root, batch_id)
    run_to_end(sales_stream(spark, source, max_files), handle, checkpoint, "sales_ingest")
    return read_clean_sales(spark, log_root)


def totals_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Daily unit totals, revised for every date a batch touches.

    Each batch upserts its records into the change log, then recomputes the totals
    of the dates it touched from the log (partition-pruned by date) and appends them
    to the totals log; the latest batch per date is the current total.
    """
    log_root, totals_root = f"{root}/changes", f"{root}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = upsert_changes(batch, log_root, batch_id)
        dates = [r["date"] for r in changes.select("date").distinct().collect()]
        if not dates:
            return
        months = sorted({d.strftime("%Y-%m") for d in dates})
        touched = spark.read.option("basePath", log_root).parquet(log_root) \
            .where(F.col("month").isin(months) & F.col("date").isin(dates))
        clean = S.clean_sales(touched.drop("batch_id", "month"))
        totals = clean.groupBy("date").agg(F.sum("units_sold").alias("units"),
                                           F.count(F.lit(1)).alias("records"))
        touched_dates = spark.createDataFrame([(d,) for d in dates], "date date")
        totals = touched_dates.join(totals, "date", "left")
        write_batch(totals, totals_root, batch_id)
    run_to_end(sales_stream(spark, source, max_files), handle, checkpoint, "daily_totals")
    return read_totals(spark, totals_root)


def read_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    log = read_log(spark, totals_root)
    return latest_batch_rows(log, ["date"]).where(F.col("records").isNotNull()) \
        .select("date", F.col("units").cast("long"), F.col("records").cast("long"))


def register_from_log(spark: SparkSession, log_root: str, positions: DataFrame) -> DataFrame:
    """Risk register from the clean sales log: the run rate reads only the recent slice
    of the log (pruned by date) plus each SKU's first date."""
    log = spark.read.option("basePath", log_root).parquet(log_root).drop("batch_id", "month")
    clean = S.clean_sales(log)
    rates = I.run_rate(S.with_moving_average(I.recent_panel(clean, RECENT_DAYS)), RUN_RATE_DAYS)
    return I.risk_register(I.stock_cover(positions, rates))


def register_stream(spark: SparkSession, source: str, positions: DataFrame, root: str,
                    checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Keep the risk register current: each batch upserts its records and writes the
    register as of that batch; positions that stop being at risk drop out."""
    log_root, reg_root = f"{root}/changes", f"{root}/register"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_changes(batch, log_root, batch_id)
        write_batch(register_from_log(spark, log_root, positions), reg_root, batch_id)
    run_to_end(sales_stream(spark, source, max_files), handle, checkpoint, "risk_register")
    return read_register(spark, reg_root)


def read_register(spark: SparkSession, reg_root: str) -> DataFrame:
    """The register as of the newest batch; it is empty when nothing is at risk any more."""
    return read_newest_batch(spark, reg_root)
