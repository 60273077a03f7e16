"""Social and search interest signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import norm_text


def clean_signals(signals: DataFrame) -> DataFrame:
    """Signal rows with normalised type; exact repeated rows once; several rows of
    one (sku, date, type, source) key averaged over non-null volumes."""
    typed = signals.select("sku_id", "date", norm_text("signal_type").alias("signal_type"),
                           "source", "volume", F.col("signal_type").alias("_raw_type"))
    distinct = typed.dropDuplicates(["sku_id", "date", "_raw_type", "source", "volume"])
    return distinct.groupBy("sku_id", "date", "signal_type", "source").agg(
        F.avg("volume").alias("volume"))


def period_means(signals: DataFrame, days: int = 7) -> DataFrame:
    """Per SKU, mean volume in (end - d, end] and (end - 2d, end - d], with end the
    latest date of the table; signal types and sources pooled, null volumes ignored.
    Only SKUs with rows in both periods are returned."""
    rows = signals.dropDuplicates()
    end = rows.agg(F.max("date")).scalar()
    age = F.datediff(F.lit(end), F.col("date"))
    vol = F.col("volume")
    recent = F.avg(F.when((age >= 0) & (age < days), vol))
    prior = F.avg(F.when((age >= days) & (age < 2 * days), vol))
    return (rows.where(vol.isNotNull() & (F.col("date") > F.date_sub(F.lit(end), 2 * days)))
            .groupBy("sku_id").agg(recent.alias("recent_mean"), prior.alias("prior_mean"))
            .where(F.col("recent_mean").isNotNull() & F.col("prior_mean").isNotNull()))


def flag_spikes(means: DataFrame, ratio: float = 1.5, floor: float = 100.0) -> DataFrame:
    return means.withColumn("is_spike", (F.col("recent_mean") > ratio * F.col("prior_mean"))
                            & (F.col("recent_mean") > floor))


def rolling_spikes(signals: DataFrame, days: int = 7, ratio: float = 1.5,
                   floor: float = 100.0) -> DataFrame:
    """Spike test for every SKU and day from its first to its last signal date.

    Volumes are summed and counted per SKU and day, then two range windows over the
    day number give the recent and prior sums; rows where either window is empty are
    dropped.  The work is per SKU-day, never per row pair.
    """
    rows = signals.dropDuplicates().where(F.col("volume").isNotNull())
    daily = rows.groupBy("sku_id", "date").agg(F.sum("volume").alias("v"),
                                               F.count(F.lit(1)).alias("c"))
    span = signals.dropDuplicates(["sku_id", "date"]).groupBy("sku_id").agg(
        F.min("date").alias("d0"), F.max("date").alias("d1"))
    grid = span.select("sku_id", F.explode(F.sequence("d0", "d1")).alias("date"))
    dense = grid.join(daily, ["sku_id", "date"], "left").fillna({"v": 0.0, "c": 0})
    from pyspark.sql import Window
    day = F.unix_date("date")
    w = Window.partitionBy("sku_id").orderBy(day)
    rv, rc = (F.sum("v").over(w.rangeBetween(-(days - 1), 0)),
              F.sum("c").over(w.rangeBetween(-(days - 1), 0)))
    pv, pc = (F.sum("v").over(w.rangeBetween(-(2 * days - 1), -days)),
              F.sum("c").over(w.rangeBetween(-(2 * days - 1), -days)))
    out = dense.select("sku_id", F.col("date").alias("window_end"),
                       (rv / rc).alias("recent_mean"), (pv / pc).alias("prior_mean"),
                       rc.alias("rc"), pc.alias("pc"))
    out = out.where((F.col("rc") > 0) & (F.col("pc") > 0)).drop("rc", "pc")
    return flag_spikes(out, ratio, floor)
