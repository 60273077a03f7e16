"""Demand jobs: sales ingest, the daily panel and its features, the moving-average
fallback forecast and its accuracy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import round_half_up
from shelfcast.operators import evaluation as V
from shelfcast.operators import sales as S
from shelfcast.plans.common import clean_sales, load, output_path, panel, scored_panel, write_by_key
from shelfcast.sources.tables import (latest_version, new_version, write_metrics, write_new_version,
                                      write_table)

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) shared by the demand jobs.
CLEAN_SALES_CTE = """
dedup AS (SELECT DISTINCT * FROM unit_sales),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, store_id, sku_id, segment_id
                               ORDER BY recorded_at DESC, record_id DESC) AS rn
  FROM dedup),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
clean AS (SELECT * FROM latest WHERE units_sold IS NOT NULL)"""

PANEL_CTE = CLEAN_SALES_CTE + """,
daily AS (SELECT sku_id, date, sum(units_sold) AS units FROM clean GROUP BY sku_id, date),
bounds AS (SELECT sku_id, min(date) AS first_date FROM daily GROUP BY sku_id),
maxd AS (SELECT max(date) AS max_date FROM clean),
grid AS (
  SELECT sku_id, CAST(unnest(generate_series(CAST(first_date AS TIMESTAMP),
                                             CAST(max_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM bounds, maxd),
panel AS (
  SELECT g.sku_id, g.date, CAST(coalesce(d.units, 0) AS BIGINT) AS units_sold, d.units IS NULL AS filled
  FROM grid g LEFT JOIN daily d ON g.sku_id = d.sku_id AND g.date = d.date)"""

SCORED_CTE = PANEL_CTE + """,
scored AS (
  SELECT *, avg(units_sold) OVER (PARTITION BY sku_id ORDER BY date
                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS predicted_units
  FROM panel),
ev AS (
  SELECT *, CAST(units_sold AS DOUBLE) AS y, greatest(predicted_units, 0) AS p,
         greatest(predicted_units, 0) - units_sold AS e
  FROM scored WHERE date >= DATE '2024-10-01')"""

METRICS_SQL = """count(*) AS n,
  round(100 * sum(abs(e)) / (sum(abs(y)) + 1e-9), 4) AS wmape,
  round(100 * avg(CASE WHEN y > 0 THEN abs(e) / y END), 4) AS mape,
  round(sqrt(avg(e * e)), 4) AS rmse,
  round(avg(abs(e)), 4) AS mae,
  round(1 - sum(e * e) / (count(*) * var_pop(y) + 1e-9), 4) AS r2,
  round(avg(e), 4) AS bias,
  round(quantile_cont(abs(e), 0.9), 4) AS p90_abs_error"""


# ---------------------------------------------------------------------------
INGEST_UNIT_SALES_SQL = "WITH " + CLEAN_SALES_CTE + """
SELECT c.record_id, c.date, c.store_id, c.sku_id, c.segment_id, p.brand_id, p.category,
       c.units_sold, c.recorded_at
FROM clean c LEFT JOIN products p ON c.sku_id = p.sku_id"""


def ingest_unit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sell-through records and write the clean table.

    Re-deliveries are dropped, late corrections replace earlier versions, keys whose
    latest version has null units go to a quarantine table with a reason, and the
    counts read, duplicate, superseded, quarantined and written are reported as JSON.
    Catalog brand and category replace the free-text ones on the record.
    """
    raw = load(spark, data_dir, "unit_sales")
    products = load(spark, data_dir, "products")
    job = "ingest_unit_sales"
    # Resolve every natural key once; the clean table, quarantine and counts all
    # read the resolved keys instead of the raw records again.
    resolved = write_new_version(spark, S.latest_versions(raw), output_path(spark, job, data_dir, "resolved"))
    clean = S.with_catalog(resolved.where(F.col("units_sold").isNotNull()), products)
    clean = clean.select("record_id", "date", "store_id", "sku_id", "segment_id", "brand_id",
                         "category", "units_sold", "recorded_at")
    clean = write_new_version(spark, clean, output_path(spark, job, data_dir, "clean_sales"))
    write_table(S.quarantine(raw, resolved), output_path(spark, job, data_dir, "quarantine"))
    write_metrics(S.ingest_counts(raw, resolved), output_path(spark, job, data_dir, "counts"))
    return clean


DAILY_DEMAND_PANEL_SQL = "WITH " + PANEL_CTE + "\nSELECT sku_id, date, units_sold, filled FROM panel"


def daily_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily units per SKU, written laid out for per-SKU reads."""
    path = output_path(spark, "daily_demand_panel", data_dir, "panel")
    path = write_by_key(panel(spark, data_dir), path, "sku_id", ["date"])
    return spark.read.parquet(path).select("sku_id", "date", "units_sold", "filled")


KNOWN_UNTIL = "2024-12-01 00:00:00"

REFRESH_DEMAND_PANEL_SQL = f"""
WITH old AS (WITH {PANEL_CTE.replace("FROM unit_sales", f"FROM unit_sales WHERE recorded_at < '{KNOWN_UNTIL}'")}
             SELECT * FROM panel),
new AS (WITH {PANEL_CTE} SELECT * FROM panel)
SELECT sku_id, date,
  CASE WHEN o.filled IS NULL THEN 'added' WHEN n.filled IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.units_sold AS old_units, n.units_sold AS new_units
FROM old o FULL JOIN new n USING (sku_id, date)
WHERE o.units_sold IS DISTINCT FROM n.units_sold OR o.filled IS DISTINCT FROM n.filled"""


def update_stored_panel(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Bring the panel stored under ``root`` up to date with newly arrived ``records`` and return it.

    The latest version of every record is kept beside the panel, so only the days that the new
    records name are resolved again.  Late corrections, re-deliveries and any split into
    deliveries end in the same panel; an update that died half-way can be repeated.
    """
    versions = f"{root}/versions"
    stored = latest_version(spark, f"{root}/panel")
    S.latest_versions(records).write.mode("append").parquet(versions)
    known = spark.read.parquet(versions)
    if stored is None:
        fresh = S.daily_panel(S.clean_sales(known))
    else:
        named = records.select("sku_id", "date").distinct()
        if named.isEmpty():
            return stored
        days = (S.latest_versions(known.join(named, ["sku_id", "date"], "left_semi"))
                .groupBy("sku_id", "date").agg(F.sum("units_sold").alias("units")))
        fresh = S.refreshed_panel(stored, write_new_version(spark, days, f"{root}/days"))
    return spark.read.parquet(write_by_key(fresh, f"{root}/panel", "sku_id", ["date"]))


def refresh_demand_panel(spark: SparkSession, data_dir: str, known_until: str = KNOWN_UNTIL) -> DataFrame:
    """What the sales records that arrived from ``known_until`` on change in the daily panel."""
    sales = load(spark, data_dir, "unit_sales")
    early = F.col("recorded_at") < F.lit(known_until).cast("timestamp")
    root = new_version(output_path(spark, "refresh_demand_panel", data_dir, "store"))
    old = update_stored_panel(spark, sales.where(early), root)
    return S.panel_changes(old, update_stored_panel(spark, sales.where(~early), root))


MOVING_AVERAGE_FORECAST_SQL = "WITH " + SCORED_CTE + """
SELECT sku_id, date, units_sold, predicted_units FROM scored"""


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback prediction: trailing seven-row mean per SKU including the day."""
    return scored_panel(spark, data_dir).select("sku_id", "date", "units_sold", "predicted_units")


LAG_ROLLING_FEATURES_SQL = "WITH " + PANEL_CTE + """,
f AS (
  SELECT sku_id, date, units_sold,
    lag(units_sold, 7) OVER w AS lag_7, lag(units_sold, 30) OVER w AS lag_30,
    lag(units_sold, 365) OVER w AS lag_365,
    CASE WHEN count(units_sold) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 3
         THEN avg(units_sold) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_7,
    CASE WHEN count(units_sold) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) >= 7
         THEN avg(units_sold) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS rolling_30
  FROM panel WINDOW w AS (PARTITION BY sku_id ORDER BY date))
SELECT *, CASE WHEN rolling_30 <> 0 THEN rolling_7 / rolling_30 END AS trend_ratio FROM f"""


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged units, trailing means and the trend ratio per SKU and day."""
    return S.with_lag_features(panel(spark, data_dir).drop("filled"))


CALENDAR_FEATURES_SQL = "WITH " + PANEL_CTE + """
SELECT sku_id, date, CAST(month(date) AS INT) AS month, CAST(isodow(date) - 1 AS INT) AS weekday,
  CAST(weekofyear(date) AS INT) AS iso_week, CAST(quarter(date) AS INT) AS quarter,
  CAST(isodow(date) >= 6 AS INT) AS is_weekend, CAST(month(date) >= 10 AS INT) AS is_q4,
  CAST(day(date) AS INT) AS day_of_month, CAST(dayofyear(date) AS INT) AS day_of_year
FROM panel"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every panel row."""
    return S.with_calendar(panel(spark, data_dir).select("sku_id", "date"))


HOLDOUT_SPLIT_SQL = "WITH " + PANEL_CTE + """
SELECT sku_id, date, CASE WHEN date < DATE '2024-10-01' THEN 'train' ELSE 'test' END AS role FROM panel"""


def holdout_split(spark: SparkSession, data_dir: str, cutoff: str = V.EVAL_START) -> DataFrame:
    """Train rows are dated before the cutoff, test rows on or after it."""
    return panel(spark, data_dir).select(
        "sku_id", "date",
        F.when(F.col("date") < F.lit(cutoff).cast("date"), "train").otherwise("test").alias("role"))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day sequence samples per SKU, written by split with the target scale.

    The target scale (min and max of training targets) is stored beside the samples
    so that a model's scaled outputs can be inverted.
    """
    samples = S.sequence_samples(panel(spark, data_dir))
    job = "sequence_windows"
    written = spark.read.parquet(
        write_table(samples, output_path(spark, job, data_dir, "samples"), partition_by=["split"]))
    scale = (written.where(F.col("split") == "train")
             .agg(F.min("target").cast("double").alias("target_min"),
                  F.max("target").cast("double").alias("target_max")))
    write_metrics(scale, output_path(spark, job, data_dir, "target_scale"))
    return written.select("sku_id", "date", "window", "target", "split")


SALES_EXTRACT_SQL = "WITH " + PANEL_CTE + """
SELECT p.date, p.sku_id, p.units_sold, c.brand_id, c.category, 'DC1' AS store_id
FROM panel p LEFT JOIN products c ON p.sku_id = c.sku_id"""


def sales_extract(spark: SparkSession, data_dir: str, store: str = "DC1") -> DataFrame:
    """Daily SKU extract with catalog brand and category and a fixed store label."""
    out = (S.with_catalog(panel(spark, data_dir), load(spark, data_dir, "products"))
           .select("date", "sku_id", "units_sold", "brand_id", "category",
                   F.lit(store).alias("store_id")))
    path = output_path(spark, "sales_extract", data_dir, "extract")
    path = write_table(out, path)
    return spark.read.parquet(path)


SKU_CATALOG_SQL = "WITH " + CLEAN_SALES_CTE + """
SELECT s.sku_id, p.category FROM (SELECT DISTINCT sku_id FROM clean) s
LEFT JOIN products p ON s.sku_id = p.sku_id"""


def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct SKUs that sold, with their catalog category."""
    skus = clean_sales(spark, data_dir).select("sku_id").distinct()
    return S.with_catalog(skus, load(spark, data_dir, "products"), ("category",))


SEASONAL_TOTALS_SQL = "WITH " + CLEAN_SALES_CTE + """,
m AS (SELECT CAST(month(date) AS INT) AS month, sum(units_sold) AS units FROM clean GROUP BY 1)
SELECT month, units, units / max(units) OVER () AS share_of_peak FROM m"""


def seasonal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units by month of year with years pooled, relative to the peak month."""
    monthly = (clean_sales(spark, data_dir).groupBy(F.month("date").alias("month"))
               .agg(F.sum("units_sold").alias("units")))
    peak = monthly.agg(F.max("units")).scalar()
    return monthly.select("month", "units", (F.col("units") / peak).alias("share_of_peak"))


BRAND_SHARE_SQL = "WITH " + CLEAN_SALES_CTE + """,
b AS (SELECT p.brand_id, sum(c.units_sold) AS units FROM clean c
      LEFT JOIN products p ON c.sku_id = p.sku_id GROUP BY p.brand_id)
SELECT brand_id, units, 100.0 * units / sum(units) OVER () AS pct FROM b"""


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and percent of all units per catalog brand (unknown SKUs: null brand)."""
    sales = S.with_catalog(clean_sales(spark, data_dir), load(spark, data_dir, "products"),
                           ("brand_id",))
    per_brand = sales.groupBy("brand_id").agg(F.sum("units_sold").alias("units"))
    total = per_brand.agg(F.sum("units")).scalar()
    return per_brand.select("brand_id", "units", (100 * F.col("units") / total).alias("pct"))


SEGMENT_VALUE_COUNTS_SQL = "WITH " + CLEAN_SALES_CTE + """
SELECT segment_id, count(*) AS records FROM clean GROUP BY segment_id"""


def segment_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records per segment value, null included."""
    return clean_sales(spark, data_dir).groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("records"))


DAILY_TOTALS_SQL = "WITH " + SCORED_CTE + """
SELECT date, sum(units_sold) AS actual, sum(predicted_units) AS predicted FROM scored GROUP BY date"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted units summed over SKUs per day."""
    return scored_panel(spark, data_dir).groupBy("date").agg(
        F.sum("units_sold").alias("actual"), F.sum("predicted_units").alias("predicted"))


def demand_series(spark: SparkSession, data_dir: str, skus: list[str] | None = None,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Actual and predicted daily units for chosen SKUs in an inclusive date range.

    With no SKU list every SKU is returned.  The SKU and date filters are applied
    after the moving average, so the first days of a range keep their history.
    """
    rows = scored_panel(spark, data_dir)
    if skus is not None:
        rows = rows.where(F.col("sku_id").isin(list(skus)))
    if start:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    return rows.select("sku_id", "date", F.col("units_sold").alias("actual"),
                       F.col("predicted_units").alias("predicted"))


DEMAND_SERIES_SQL = "WITH " + SCORED_CTE + """
SELECT sku_id, date, units_sold AS actual, predicted_units AS predicted FROM scored"""


# ---------------------------------------------------------------------------
# Accuracy of the moving-average forecast on the evaluation period.
def _eval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.evaluation_rows(scored_panel(spark, data_dir))


FORECAST_RESIDUALS_SQL = "WITH " + SCORED_CTE + """
SELECT sku_id, date, units_sold AS actual, p AS predicted, e AS error, abs(e) AS abs_error,
       CASE WHEN y > 0 THEN 100 * abs(e) / y END AS pct_error FROM ev"""


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row errors of the prediction on the evaluation period."""
    return _eval_rows(spark, data_dir).select("sku_id", "date", *V.residual_columns())


FORECAST_ACCURACY_SQL = "WITH " + SCORED_CTE + "\nSELECT " + METRICS_SQL + " FROM ev"


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall accuracy on the evaluation period, also written as a JSON document."""
    out = V.accuracy(_eval_rows(spark, data_dir))
    path = output_path(spark, "forecast_accuracy", data_dir, "metrics_overall")
    return spark.read.schema(out.schema).json(write_metrics(out, path))


ACCURACY_BY_GROUP_SQL = "WITH " + SCORED_CTE + """,
evp AS (SELECT ev.*, p2.brand_id, p2.category FROM ev LEFT JOIN products p2 ON ev.sku_id = p2.sku_id)
SELECT 'brand' AS level, brand_id AS group_value, """ + METRICS_SQL + """ FROM evp GROUP BY brand_id
UNION ALL SELECT 'category', category, """ + METRICS_SQL + """ FROM evp GROUP BY category
UNION ALL SELECT 'sku', sku_id, """ + METRICS_SQL + " FROM evp GROUP BY sku_id"


def accuracy_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy by catalog brand, by category and by SKU, in one grouping-sets pass."""
    rows = S.with_catalog(_eval_rows(spark, data_dir), load(spark, data_dir, "products"))
    return V.accuracy_by_levels(rows, {"brand": "brand_id", "category": "category",
                                       "sku": "sku_id"})


WEEKLY_ACCURACY_SQL = "WITH " + SCORED_CTE + """
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, """ + METRICS_SQL + """
FROM ev GROUP BY 1"""


def weekly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per Monday-starting week; partial weeks are kept."""
    return V.accuracy(_eval_rows(spark, data_dir),
                      [F.date_trunc("week", "date").cast("date").alias("week_start")])


CALIBRATION_BINS_SQL = "WITH " + SCORED_CTE + """,
edges AS (SELECT list_distinct(list_sort(quantile_cont(p, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM ev),
b AS (SELECT ev.*, greatest(1, len(list_filter(edges.e, lambda x: x < ev.p))) AS bin FROM ev, edges),
m AS (SELECT CAST(bin AS INT) AS bin, count(*) AS count, round(avg(p), 2) AS mean_predicted,
             round(avg(y), 2) AS mean_actual FROM b GROUP BY bin)
SELECT *, CASE WHEN mean_actual <> 0 THEN round(mean_predicted / mean_actual, 3) END AS ratio FROM m"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the prediction in predicted-value deciles."""
    return V.calibration(_eval_rows(spark, data_dir))


ACCURACY_LEADERBOARD_SQL = "WITH " + SCORED_CTE + """,
s AS (SELECT sku_id, 100 * sum(abs(e)) / (sum(abs(y)) + 1e-9) AS w, count(*) AS n FROM ev GROUP BY sku_id),
r AS (SELECT *, row_number() OVER (ORDER BY w, sku_id) AS rank FROM s)
SELECT CAST(rank AS INT) AS rank, sku_id, round(w, 4) AS wmape, n FROM r WHERE rank <= 10"""


def accuracy_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k SKUs with the lowest WMAPE, best first (ties by SKU)."""
    per_sku = _eval_rows(spark, data_dir).groupBy("sku_id").agg(
        (100 * F.sum(F.abs("e")) / (F.sum(F.abs("y")) + 1e-9)).alias("w"),
        F.count(F.lit(1)).alias("n"))
    top = per_sku.orderBy("w", "sku_id").limit(k)
    from pyspark.sql import Window
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("w", "sku_id")))
    return ranked.select(F.col("rank").cast("int"), "sku_id",
                         round_half_up("w", 4).alias("wmape"), "n")


def approx_error_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of |error| per SKU (bounded memory)."""
    rows = _eval_rows(spark, data_dir)
    return rows.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.abs("e"), [0.5, 0.9], accuracy).alias("q")).select(
        "sku_id", "n", F.col("q")[0].alias("p50_abs_error"), F.col("q")[1].alias("p90_abs_error"))


def approx_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration deciles from approximate percentile edges."""
    return V.approx_calibration(_eval_rows(spark, data_dir))
