"""Demand feature jobs: segment and registry attributes, identity codes and the full
training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import features as X
from shelfcast.operators import sales as S
from shelfcast.plans.common import clean_sales, load, output_path, panel
from shelfcast.plans.demand import CLEAN_SALES_CTE, PANEL_CTE
from shelfcast.plans.events import calendar
from shelfcast.sources.tables import write_new_version, write_table

SEGMENT_FEATURES_SQL = "WITH " + CLEAN_SALES_CTE + """
SELECT c.record_id, c.segment_id,
  CAST(CASE lower(trim(s.ltv_tier)) WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS INT) AS ltv_tier_code,
  CAST(CASE lower(trim(s.channel)) WHEN 'catalog' THEN 0 WHEN 'store' THEN 1 WHEN 'online' THEN 2 END AS INT) AS channel_code,
  CAST(s.is_gift_buyer AS INT) AS is_gift_buyer, CAST(s.is_registry_buyer AS INT) AS is_registry_buyer, s.conversion_rate
FROM clean c LEFT JOIN segments s ON c.segment_id = s.segment_id"""


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded customer-segment attributes of every clean sales record."""
    return X.segment_attributes(clean_sales(spark, data_dir), load(spark, data_dir, "segments")) \
        .select("record_id", "segment_id", *X.SEGMENT_FEATURES)


REGISTRY_FEATURES_SQL = "WITH " + PANEL_CTE + """,
r AS (SELECT sku_id, replace(trim(year_month), '/', '-') AS ym, sum(active_registries) AS a,
             sum(coalesce(items_fulfilled_this_month, 0)) AS f
      FROM (SELECT DISTINCT * FROM registry) GROUP BY 1, 2)
SELECT p.sku_id, p.date, CAST(coalesce(r.a, 0) AS INT) AS active_registries, CAST(coalesce(r.f, 0) AS INT) AS items_fulfilled
FROM panel p LEFT JOIN r ON r.sku_id = p.sku_id AND r.ym = strftime(p.date, '%Y-%m')"""


def registry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registry activity attached to each panel day, zero when absent."""
    return X.with_registry(panel(spark, data_dir).select("sku_id", "date"),
                           load(spark, data_dir, "registry"))


LABEL_CODES_SQL = "WITH " + PANEL_CTE + """,
j AS (SELECT p.sku_id, p.date, c.brand_id, c.category FROM panel p JOIN products c ON p.sku_id = c.sku_id),
b AS (SELECT brand_id AS value, min((sku_id, date)) AS f FROM j WHERE brand_id IS NOT NULL GROUP BY 1),
c AS (SELECT category AS value, min((sku_id, date)) AS f FROM j WHERE category IS NOT NULL GROUP BY 1)
SELECT 'brand_id' AS column_name, value, CAST(row_number() OVER (ORDER BY f) - 1 AS INT) AS code FROM b
UNION ALL
SELECT 'category', value, CAST(row_number() OVER (ORDER BY f) - 1 AS INT) FROM c"""


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and category codes in order of first appearance, stored for scoring."""
    codes = X.label_codes(panel(spark, data_dir), load(spark, data_dir, "products"))
    path = output_path(spark, "label_codes", data_dir, "codes")
    path = write_table(codes, path)
    return spark.read.parquet(path)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand features.  Several of them read the clean sales, which are therefore written first
    instead of being cleaned anew for each."""
    sales = clean_sales(spark, data_dir).select("sku_id", "date", "segment_id", "units_sold")
    sales = write_new_version(spark, sales, output_path(spark, "demand_feature_table", data_dir, "sales"))
    return X.demand_features(sales, load(spark, data_dir, "products"),
                             calendar(spark, data_dir), load(spark, data_dir, "segments"),
                             load(spark, data_dir, "registry"))


def demand_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 51-feature daily demand training table, written for reuse."""
    path = output_path(spark, "demand_feature_table", data_dir, "features")
    path = write_table(feature_table(spark, data_dir), path)
    return spark.read.parquet(path)


