"""Streaming jobs over the input folder: each reads its table as a stream, runs to
the end of the available input and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import inventory as I
from shelfcast.plans.common import load
from shelfcast.sources.tables import table_path, write_new_version
from shelfcast.streaming import posts as P
from shelfcast.streaming import sales as SS
from shelfcast.streaming import signals as G
from shelfcast.streaming.common import stream_folder


def incremental_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert unit_sales, read as a stream, into the clean sales table by natural key;
    records without units go to a quarantine table beside it."""
    src = table_path(data_dir, "unit_sales")
    root = stream_folder(spark, "incremental_sales_ingest", src)
    clean = SS.ingest_stream(spark, src, f"{root}/changes", f"{root}/checkpoint")
    write_new_version(spark, SS.read_quarantine(spark, f"{root}/changes"), f"{root}/quarantine")
    return clean.select("date", "store_id", "sku_id", "segment_id", "record_id", "units_sold",
                        "recorded_at")


def streaming_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily unit totals maintained from the sales stream."""
    src = table_path(data_dir, "unit_sales")
    root = stream_folder(spark, "streaming_daily_totals", src)
    return SS.totals_stream(spark, src, root, f"{root}/checkpoint")


def streaming_risk_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock risk register kept current as sales stream in."""
    src = table_path(data_dir, "unit_sales")
    root = stream_folder(spark, "streaming_risk_register", src)
    positions = I.current_positions(load(spark, data_dir, "stock_positions"))
    reg = SS.register_stream(spark, src, positions, root, f"{root}/checkpoint")
    return reg.select("sku_id", "warehouse_id", "risk_type", "severity", "weeks_cover",
                      "expected", "available")


def streaming_signal_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU daily spike tests on a sliding fourteen-day window of the signal stream."""
    src = table_path(data_dir, "demand_signals")
    root = stream_folder(spark, "streaming_signal_spikes", src)
    return G.spikes_stream(spark, src, root, f"{root}/checkpoint")


def streaming_prior_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier brand posts per creator and product as posts stream in."""
    src = table_path(data_dir, "posts")
    root = stream_folder(spark, "streaming_prior_collaborations", src)
    return P.collaborations_stream(spark, src, root, f"{root}/checkpoint")


# Reference SQL: the streamed tables equal these batch results.
def _sql():
    from shelfcast.plans.campaigns import PRIOR_COLLABORATIONS_SQL
    from shelfcast.plans.demand import CLEAN_SALES_CTE
    from shelfcast.plans.inventory import REGISTER_CTE
    return (
        "WITH " + CLEAN_SALES_CTE + """
SELECT date, store_id, sku_id, segment_id, record_id, units_sold, recorded_at FROM clean""",
        "WITH " + CLEAN_SALES_CTE + """
SELECT date, sum(units_sold) AS units, count(*) AS records FROM clean GROUP BY date""",
        "WITH " + REGISTER_CTE + """
SELECT sku_id, warehouse_id, risk_type, round(severity_raw, 4) AS severity, round(weeks_cover, 2) AS weeks_cover,
       round(expected, 2) AS expected, round(available, 2) AS available FROM register""",
        "SELECT post_id, prior_brand_posts FROM (" + PRIOR_COLLABORATIONS_SQL + ")")


(INCREMENTAL_SALES_INGEST_SQL, STREAMING_DAILY_TOTALS_SQL, STREAMING_RISK_REGISTER_SQL,
 STREAMING_PRIOR_COLLABORATIONS_SQL) = _sql()
