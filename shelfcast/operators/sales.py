"""Sell-through cleaning and the daily demand panel.

Raw records arrive re-delivered (same ``record_id``), corrected (same natural key,
later ``recorded_at``) and late.  Cleaning keeps the latest version of every natural
key with one hash aggregate: ``max`` over a struct whose leading fields are the
ordering columns.  That aggregate combines map-side, so a hot SKU or store never
lands whole in one task, and a re-delivered record cannot change the winner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NATURAL_KEY = ["date", "store_id", "sku_id", "segment_id"]
_PAYLOAD = ["record_id", "units_sold", "brand_id", "category"]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per natural key: the version with the latest ``recorded_at``
    (tie: larger ``record_id``), whatever its units.  Null segments form one key."""
    win = F.max(F.struct("recorded_at", *_PAYLOAD)).alias("w")
    return (raw.groupBy(*NATURAL_KEY).agg(win)
            .select(*NATURAL_KEY, *[F.col(f"w.{c}").alias(c) for c in _PAYLOAD],
                    F.col("w.recorded_at").alias("recorded_at")))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Latest version per natural key, dropping keys whose latest units are null."""
    return latest_versions(raw).where(F.col("units_sold").isNotNull())


def ingest_counts(raw: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """One-row report of an ingest: rows read, re-delivered duplicates, superseded
    versions, quarantined keys and rows written.  One pass over the raw records plus
    one over the resolved keys (pass ``resolved`` when it is already materialised)."""
    per_record = raw.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies"))
    resolved = latest_versions(raw) if resolved is None else resolved
    keys = resolved.agg(F.count(F.lit(1))).scalar()
    quarantined = resolved.agg(F.count_if(F.col("units_sold").isNull())).scalar()
    return (per_record
            .agg(F.sum("copies").cast("long").alias("rows_read"),
                 F.sum(F.col("copies") - 1).cast("long").alias("duplicates"),
                 F.count(F.lit(1)).alias("distinct_records"))
            .select("rows_read", "duplicates",
                    (F.col("distinct_records") - keys).alias("superseded"),
                    quarantined.alias("quarantined"), (keys - quarantined).alias("written")))


def quarantine(raw: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Keys whose latest version has null units, with the reason."""
    resolved = latest_versions(raw) if resolved is None else resolved
    return (resolved.where(F.col("units_sold").isNull())
            .withColumn("reason", F.lit("latest version has null units_sold")))


def with_catalog(sales: DataFrame, products: DataFrame,
                 cols: tuple[str, ...] = ("brand_id", "category")) -> DataFrame:
    """Attach catalog attributes by ``sku_id``; unknown SKUs get nulls.

    The catalog is one row per SKU; the join is left to the optimizer, which
    broadcasts it at run time while it stays under the broadcast threshold and
    shuffles otherwise.
    """
    cat = products.select("sku_id", *cols)
    base = sales.drop(*[c for c in cols if c in sales.columns])
    return base.join(cat, "sku_id", "left")


def daily_panel(clean: DataFrame, last_date: Column | None = None) -> DataFrame:
    """Gap-free daily units per SKU.

    Every date from the SKU's first clean date to the latest clean date of the whole
    table is present; days without a record carry 0 units and ``filled = true``.
    Every sold day brings the empty days up to the next one with it, so sales are read once.
    The latest date is a scalar subquery, so nothing passes through the driver; pass
    ``last_date`` when ``clean`` holds only some of the table's SKUs.
    """
    daily = clean.groupBy("sku_id", "date").agg(F.sum("units_sold").alias("units"))
    last_date = clean.agg(F.max("date")).scalar() if last_date is None else last_date
    next_sold = F.lead("date").over(Window.partitionBy("sku_id").orderBy("date"))
    until = F.coalesce(F.date_sub(next_sold, 1), last_date)
    days = daily.where("date is not null").withColumn("until", until).select(
        "sku_id", "units", F.posexplode(F.sequence("date", "until")).alias("gap", "date"))
    return days.select("sku_id", "date",
                       F.when(F.col("gap") == 0, F.col("units")).otherwise(0).cast("long").alias("units_sold"),
                       (F.col("gap") > 0).alias("filled"))


def refreshed_panel(panel: DataFrame, days: DataFrame) -> DataFrame:
    """``panel`` after the units of some days became known anew.

    ``days`` has ``sku_id, date, units``, null units where a day no longer has a clean record.
    Only the series of SKUs in ``days`` are built again.  All others are kept, cut or
    continued with zero days where the latest date of the whole table has moved.
    """
    renewed = days.select("sku_id").distinct()
    sold = (panel.where(~F.col("filled")).select("sku_id", "date", "units_sold")
            .join(days, ["sku_id", "date"], "left_anti")
            .union(days.where("units is not null").select("sku_id", "date", "units")))
    last, before = sold.agg(F.max("date")).scalar(), panel.agg(F.max("date")).scalar()
    kept = panel.select("sku_id", "date", "units_sold", "filled").join(renewed, "sku_id", "left_anti")
    longer = (kept.where((F.col("date") == before) & (last > before))
              .select("sku_id", F.explode(F.sequence(F.date_add("date", 1), last)).alias("date"),
                      F.lit(0).cast("long"), F.lit(True)))
    return (daily_panel(sold.join(renewed, "sku_id", "left_semi"), last)
            .union(kept.where(F.col("date") <= last)).union(longer))


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two panels that differ: ``sku_id, date, change, old_units, new_units``."""
    old = old.select("sku_id", "date", F.col("units_sold").alias("old_units"), F.col("filled").alias("_old"))
    new = new.select("sku_id", "date", F.col("units_sold").alias("new_units"), F.col("filled").alias("_new"))
    same = F.col("old_units").eqNullSafe(F.col("new_units")) & F.col("_old").eqNullSafe(F.col("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (old.join(new, ["sku_id", "date"], "full").where(~same)
            .select("sku_id", "date", change.alias("change"), "old_units", "new_units"))


def series_window(key: str = "sku_id", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def with_moving_average(panel: DataFrame, rows: int = 7, value: str = "units_sold",
                        out: str = "predicted_units") -> DataFrame:
    """Fallback prediction: mean of the row and up to ``rows - 1`` earlier rows."""
    w = series_window().rowsBetween(-(rows - 1), 0)
    return panel.withColumn(out, F.avg(value).over(w))


def lag_rolling_columns(value: str = "units_sold", lags=(7, 30, 365),
                        rolling=((7, 3), (30, 7))) -> list[Column]:
    """Lags and trailing means counted in rows of the same SKU, today excluded.

    ``rolling`` pairs are (rows, minimum rows present); with fewer rows the mean is
    null.  All columns share one window ordering, so Spark sorts once.
    """
    w = series_window()
    cols = [F.lag(value, n).over(w).alias(f"lag_{n}") for n in lags]
    for n, min_rows in rolling:
        frame = w.rowsBetween(-n, -1)
        cols.append(F.when(F.count(value).over(frame) >= min_rows,
                           F.avg(value).over(frame)).alias(f"rolling_{n}"))
    return cols


def with_lag_features(panel: DataFrame) -> DataFrame:
    """Lags 7/30/365, rolling 7/30 and the short-to-long trend ratio."""
    out = panel.select("*", *lag_rolling_columns())
    return out.withColumn("trend_ratio", F.try_divide("rolling_7", "rolling_30"))


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Month, weekday (Monday 0), ISO week, quarter, weekend and fourth-quarter flags,
    day of month and day of year."""
    d = F.col(date_col)
    return df.select(
        "*",
        F.month(d).alias("month"), F.weekday(d).alias("weekday"),
        F.weekofyear(d).alias("iso_week"), F.quarter(d).alias("quarter"),
        (F.weekday(d) >= 5).cast("int").alias("is_weekend"),
        (F.month(d) >= 10).cast("int").alias("is_q4"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"))


def sequence_samples(panel: DataFrame, length: int = 30, cutoff: str = "2024-10-01") -> DataFrame:
    """Pair each day's units with the previous ``length`` days, oldest first.

    Only rows with a full window are kept, so a SKU with n rows gives max(n - length, 0)
    samples.  The split follows the label date; windows may reach into training days.
    """
    w = series_window().rowsBetween(-length, -1)
    return (panel
            .select("sku_id", "date", F.col("units_sold").alias("target"),
                    F.collect_list(F.col("units_sold").cast("double")).over(w).alias("window"))
            .where(F.size("window") == length)
            .select("sku_id", "date", "window", "target",
                    F.when(F.col("date") >= F.lit(cutoff).cast("date"), "test")
                    .otherwise("train").alias("split")))
