"""Forecasts beyond the last sales day, how good they would have been, and when to order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import inventory as I
from shelfcast.operators import models as M
from shelfcast.operators import outlook as O
from shelfcast.plans.common import load, output_path, panel
from shelfcast.plans.events import calendar
from shelfcast.sources.tables import write_new_version

CUTOFFS = ("2023-12-31", "2024-03-31", "2024-06-30", "2024-09-30")
BACKTEST_DAYS = 90


def future_demand_forecast(spark: SparkSession, data_dir: str, last_known: str | None = None,
                           horizon: int = O.HORIZON) -> DataFrame:
    """Daily units of every SKU after ``last_known`` (default: the last sales day), written as
    the forecast table.  Sales after that day play no part."""
    known = panel(spark, data_dir)
    if last_known:
        known = known.where(F.col("date") <= F.lit(last_known).cast("date"))
    found = O.forecast(known, calendar(spark, data_dir), horizon)
    return write_new_version(spark, found, output_path(spark, "future_demand_forecast", data_dir, "forecast"))


def forecast_backtest(spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = CUTOFFS) -> DataFrame:
    """Errors the forecast would have had at past cutoffs, by how far ahead it looked, next to
    those of each SKU's mean so far."""
    sales = write_new_version(spark, panel(spark, data_dir), output_path(spark, "forecast_backtest", data_dir, "panel"))

    def at_cutoff(cutoff: str) -> DataFrame:
        known = sales.where(F.col("date") <= F.lit(cutoff).cast("date"))
        means = known.groupBy("sku_id").agg(F.avg("units_sold").alias("mean_units"))
        return O.forecast(known, calendar(spark, data_dir), BACKTEST_DAYS).join(means, "sku_id").withColumn(
            "cutoff", F.lit(dt.date.fromisoformat(cutoff)))

    found = M.side_by_side(at_cutoff, cutoffs)
    forecasts = found[0]
    for f in found[1:]:
        forecasts = forecasts.unionByName(f)
    return O.forecast_errors(forecasts, sales)


def order_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stock position: the day it runs out under the forecast, and the last day to
    order so that the goods arrive by then."""
    positions = I.current_positions(load(spark, data_dir, "stock_positions"))
    return I.order_deadlines(positions, future_demand_forecast(spark, data_dir))
