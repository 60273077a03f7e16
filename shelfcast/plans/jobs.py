"""End-to-end jobs that chain the others and write every table they produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import evaluation as V
from shelfcast.operators.models import DEMAND_CANDIDATES
from shelfcast.plans import demand, features, inventory, models
from shelfcast.plans.common import load, output_path
from shelfcast.plans.events import HOLIDAY_KEYS, calendar
from shelfcast.sources.tables import newest_version, write_metrics, write_table


def _summary(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per written table: name, path and rows (counted from the files)."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
        for name, path in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write(df: DataFrame, path: str, tables: dict[str, str], name: str) -> DataFrame:
    path = write_table(df, path)
    tables[name] = path
    return df.sparkSession.read.parquet(path)


def offline_demand_job(spark: SparkSession, data_dir: str, candidates=DEMAND_CANDIDATES) -> DataFrame:
    """Ingest sales, build the panel and features, train and compare the demand
    models, evaluate the winner on the evaluation period, score all history and
    write every report.  Returns the list of written tables with row counts."""
    job = "offline_demand_job"
    tables: dict[str, str] = {}
    demand.ingest_unit_sales(spark, data_dir)
    tables["clean_sales"] = newest_version(
        spark, output_path(spark, "ingest_unit_sales", data_dir, "clean_sales"))
    demand.daily_demand_panel(spark, data_dir)
    features.demand_feature_table(spark, data_dir)
    comparison = models.train_demand_models(spark, data_dir, candidates)
    _write(comparison, output_path(spark, job, data_dir, "model_comparison"), tables,
           "model_comparison")
    scored = models.score_demand_history(spark, data_dir)
    tables["scored_demand"] = newest_version(
        spark, output_path(spark, "score_demand_history", data_dir, "scored_demand"))
    rows = V.evaluation_rows(scored).join(
        load(spark, data_dir, "products").select("sku_id", "brand_id", "category"), "sku_id", "left")
    reports = {
        "metrics_overall": V.accuracy(rows),
        "metrics_by_group": V.accuracy_by_levels(rows, {"brand": "brand_id",
                                                        "category": "category", "sku": "sku_id"}),
        "metrics_by_week": V.accuracy(rows, [F.date_trunc("week", "date").cast("date")
                                             .alias("week_start")]),
        "calibration": V.calibration(rows),
        "daily_totals": scored.groupBy("date").agg(F.sum("units_sold").alias("actual"),
                                                   F.sum("predicted_units").alias("predicted")),
        "feature_importance": models.feature_importance(spark, data_dir),
    }
    last = rows.agg(F.max("date")).scalar()
    occ = calendar(spark, data_dir).where(
        F.col("event_key").isin(*HOLIDAY_KEYS) & (F.col("event_date") >= F.lit(V.EVAL_START).cast("date"))
        & (F.col("event_date") <= last))
    reports["event_window_accuracy"] = V.window_accuracy(rows, occ)
    for name, df in reports.items():
        _write(df, output_path(spark, job, data_dir, name), tables, name)
    write_metrics(reports["metrics_overall"], output_path(spark, job, data_dir, "metrics_overall_json"))
    return _summary(spark, tables)


def serving_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving tables: sales extract, current positions, signals, scored
    demand, campaign model metrics and sample, and the risk register."""
    job = "serving_tables_job"
    tables: dict[str, str] = {}
    built = {
        "sales_extract": demand.sales_extract(spark, data_dir),
        "current_positions": inventory.current_stock_positions(spark, data_dir),
        "signals": inventory.signal_series(spark, data_dir),
        "scored_demand": models.score_demand_history(spark, data_dir),
        "campaign_metrics": models.lift_model_accuracy(spark, data_dir),
        "campaign_sample": models.scored_post_sample(spark, data_dir),
        "risk_register": inventory.risk_register(spark, data_dir),
    }
    for name, df in built.items():
        _write(df, output_path(spark, job, data_dir, name), tables, name)
    return _summary(spark, tables)
