"""Campaign impact jobs: measured extra sales, credit to creators, and effects on stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import impact as P
from shelfcast.operators import inventory as I
from shelfcast.operators import models as M
from shelfcast.plans import forecasting, inventory
from shelfcast.plans.common import load, panel
from shelfcast.plans.demand import PANEL_CTE
from shelfcast.plans.models import lift_bundles

BRAND_POSTS_CTE = """
bp AS (SELECT *, CAST(post_timestamp AS DATE) AS day FROM (
         SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY post_timestamp) AS rn FROM posts WHERE is_brand_post = 1)
       WHERE rn = 1)"""

CAMPAIGN_SEASON_REPORT_SQL = "WITH " + BRAND_POSTS_CTE + """
SELECT CASE WHEN month(day) <= 2 THEN 'winter' WHEN month(day) <= 5 THEN 'spring' WHEN month(day) <= 8 THEN 'summer'
            WHEN month(day) <= 10 THEN 'fall' ELSE 'holiday' END AS season,
       lower(trim(platform)) AS platform, count(*) AS posts, avg(peak_lift_pct) AS mean_peak_lift,
       avg(lift_96h) AS mean_lift_96h, avg(decay_lambda) AS mean_decay
FROM bp GROUP BY 1, 2"""


def campaign_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measured lift and decay of brand posts by season and platform."""
    return P.season_report(load(spark, data_dir, "posts"))


CAMPAIGN_SALES_IMPACT_SQL = "WITH " + PANEL_CTE + "," + BRAND_POSTS_CTE + """,
m AS (
  SELECT b.post_id, b.product_id, b.peak_lift_pct, b.day,
         avg(CASE WHEN p.date < b.day THEN p.units_sold END) AS before_mean,
         CAST(sum(CASE WHEN p.date >= b.day THEN p.units_sold END) AS BIGINT) AS after_units
  FROM bp b JOIN panel p ON p.sku_id = b.product_id AND p.date BETWEEN b.day - 7 AND b.day + 3
  GROUP BY ALL HAVING count(*) = 11)
SELECT post_id, product_id, before_mean, after_units, after_units - 4 * before_mean AS uplift_units,
       CASE WHEN before_mean > 0 THEN 100 * (after_units - 4 * before_mean) / (4 * before_mean) END AS uplift_pct, peak_lift_pct,
       (SELECT count(*) FROM bp o WHERE o.product_id = m.product_id AND o.post_id <> m.post_id
                                    AND o.day BETWEEN m.day - 7 AND m.day + 3) AS overlapping_posts
FROM m"""


def campaign_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold in the four days from each brand post, against the week before."""
    return P.sales_impact(load(spark, data_dir, "posts"), panel(spark, data_dir))


CREATOR_SALES_CREDIT_SQL = "WITH " + PANEL_CTE + "," + BRAND_POSTS_CTE + """,
run AS (
  SELECT post_id, influencer_handle, product_id AS sku_id, CAST(day + a AS DATE) AS date,
         greatest(coalesce(peak_lift_pct, 0), 0) * exp(-coalesce(decay_lambda, 0) * a) AS weight
  FROM bp, (SELECT CAST(unnest(range(4)) AS INT) AS a) WHERE product_id IS NOT NULL),
usual AS (
  SELECT sku_id, date_trunc('month', date) AS month, avg(units_sold) AS usual FROM panel p
  WHERE NOT EXISTS (SELECT 1 FROM run r WHERE r.sku_id = p.sku_id AND r.date = p.date) GROUP BY 1, 2),
share AS (
  SELECT r.influencer_handle, r.post_id, (p.units_sold - u.usual) * CASE
           WHEN sum(r.weight) OVER d > 0 THEN r.weight / sum(r.weight) OVER d ELSE 1.0 / count(*) OVER d END AS units
  FROM run r JOIN panel p ON p.sku_id = r.sku_id AND p.date = r.date
  JOIN usual u ON u.sku_id = p.sku_id AND u.month = date_trunc('month', p.date)
  WINDOW d AS (PARTITION BY r.sku_id, r.date))
SELECT influencer_handle, count(DISTINCT post_id) AS posts, sum(units) AS credited_units,
       sum(units) / count(DISTINCT post_id) AS units_per_post
FROM share GROUP BY influencer_handle"""


def creator_sales_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra units sold while campaigns ran, credited to the creators whose posts were running."""
    return P.creator_credit(load(spark, data_dir, "posts"), panel(spark, data_dir))


def campaign_stock_impact(spark: SparkSession, data_dir: str, followers: float = 1_000_000) -> DataFrame:
    """Stock of every requested product over fourteen days, with and without a campaign that
    reaches ``followers`` people.  Lifts come from the saved campaign models; without one, a day's
    lift is 0."""
    requests = load(spark, data_dir, "forecast_requests").where(forecasting.has_creator()).select(
        "request_id", F.col("product_id").alias("sku_id"))
    models = lift_bundles(spark, data_dir, train_if_absent=False)
    labels = [f"lift_{24 * day}h" for day in range(1, 5)]
    for label in labels:
        lift = requests.select("request_id", F.lit(0.0).alias(label))
        if label in models:
            model, manifest = models[label]
            inputs = forecasting.campaign_model_inputs(spark, data_dir, manifest["features"], manifest["means"], followers)
            lift = M.predict(model, inputs, label).select("request_id", label)
        requests = requests.join(lift, "request_id")
    demand = I.projection_demand(inventory.recent_demand(spark, data_dir))
    positions = I.current_positions(load(spark, data_dir, "stock_positions"))
    return P.stock_impact(requests.select("request_id", "sku_id", F.array(*labels).alias("lifts")), positions, demand)
