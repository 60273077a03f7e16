"""Management tables over clean sales: subtotals, completeness, plan accuracy and leading signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import round_half_up
from shelfcast.operators.sales import NATURAL_KEY

CUBE = ["month", "category", "brand_id", "store_id"]
MICROS_PER_DAY = 86_400_000_000
AGES = (1, 7, 30, 60)
LAGS = 14


def sales_cube(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Units, returns, revenue and distinct SKUs for every subset of month, category, brand and store.

    Sales are first summed per SKU and finest group, so the subtotals are built from that much
    smaller table.  ``level`` names the subset, which tells a subtotal from a group whose value is
    null.
    """
    catalog = products.select("sku_id", "category", "brand_id", "price_usd")
    rows = clean.select("sku_id", "store_id", "units_sold", F.date_format("date", "yyyy-MM").alias("month")).groupBy(
        "month", "store_id", "sku_id").agg(
        F.sum("units_sold").alias("units"), F.sum(F.greatest(-F.col("units_sold"), F.lit(0))).alias("returned"))
    rows = rows.join(catalog, "sku_id", "left").withColumn("revenue", F.col("units") * F.coalesce("price_usd", F.lit(0.0)))
    level = F.array_join(F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])), ",")
    return rows.cube(*CUBE).agg(
        level.alias("level"), F.sum("units").alias("units"), F.sum("returned").alias("returned_units"),
        F.sum("revenue").alias("revenue"), F.count_distinct("sku_id").alias("skus")).select(
        F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *CUBE, "units", "returned_units",
        "revenue", "skus")


def sales_as_reported(raw: DataFrame, ages: tuple[int, ...] = AGES) -> DataFrame:
    """How complete each day's sales were ``ages`` days later.

    One aggregate finds the newest version of every natural key as of each age, and of now.  An age
    that lies after the newest record gives no row.
    """
    version = F.struct("recorded_at", "record_id", "units_sold")
    seen = F.unix_micros("recorded_at")

    def moment(age: int) -> Column:
        return (F.unix_date("date") + age + 1).cast("long") * MICROS_PER_DAY

    keys = raw.groupBy(*NATURAL_KEY).agg(
        F.max(version)["units_sold"].alias("final"),
        *[F.max(F.when(seen < moment(a), version))["units_sold"].alias(f"known_{a}") for a in ages])
    days = keys.groupBy("date").agg(F.sum("final").alias("final"), *[c for a in ages for c in (
        F.sum(f"known_{a}").alias(f"known_{a}"), F.count_if(~F.equal_null(f"known_{a}", "final")).alias(f"revised_{a}"))])
    newest = raw.agg(F.max(seen)).scalar()
    rows = days.select("date", F.coalesce("final", F.lit(0)).alias("final"), F.explode(F.array(*[F.struct(
        F.lit(a).alias("age"), F.coalesce(f"known_{a}", F.lit(0)).alias("known"), F.col(f"revised_{a}").alias("revised"),
        moment(a).alias("moment")) for a in ages])).alias("x"))
    return rows.where(F.col("x.moment") <= newest).select(
        "date", "x.age", F.col("x.known").alias("units_known"), F.col("final").alias("units_final"),
        F.when(F.col("final") != 0, 100 * F.col("x.known") / F.col("final")).alias("pct_known"),
        F.col("x.revised").alias("revised_keys"))


def plan_accuracy(plan: DataFrame, panel: DataFrame) -> DataFrame:
    """Errors of planned daily units per SKU and month, over the days that both tables have."""
    p, y = F.col("planned_units"), F.col("units_sold")
    return plan.join(panel, ["sku_id", "date"]).groupBy("sku_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum(p).alias("planned_units"), F.sum(y).alias("actual_units"),
        (100 * F.sum(F.abs(p - y)) / (F.sum(F.abs(y)) + 1e-9)).alias("wmape"), F.avg(p - y).alias("bias"))


def lead_lag(signals: DataFrame, panel: DataFrame, lags: int = LAGS) -> DataFrame:
    """Correlation of a SKU's interest on a day with the units it sold 0 to ``lags`` days later.

    Repeated signal rows count once and a day's volume is the mean of its rows; days without a
    volume are left out.
    """
    interest = signals.dropDuplicates().where("volume is not null").groupBy("sku_id", "date").agg(
        F.avg("volume").alias("volume"))
    later = interest.select("sku_id", "volume", F.posexplode(F.sequence("date", F.date_add("date", lags))).alias("lag", "date"))
    known = later.join(panel.select("sku_id", "date", "units_sold"), ["sku_id", "date"], "left").withColumn(
        "volume", F.when(F.col("units_sold").isNotNull(), F.col("volume")))
    v, u = F.col("volume"), F.col("units_sold").cast("double")
    varied = (F.min(v) < F.max(v)) & (F.min(u) < F.max(u))
    corr = F.try_divide(F.covar_pop(v, u), F.stddev_pop(F.when(u.isNotNull(), v)) * F.stddev_pop(u))
    found = known.groupBy("sku_id", "lag").agg(
        F.count(u).alias("n"), F.when(varied, round_half_up(corr, 6)).alias("corr"))
    return found.join(panel.select("sku_id").distinct(), "sku_id", "left_semi")
