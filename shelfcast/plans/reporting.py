"""Management reports: the sales cube, completeness of late data, plan accuracy and leading signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import reporting as Q
from shelfcast.plans.common import clean_sales, load, output_path, panel
from shelfcast.plans.demand import CLEAN_SALES_CTE, PANEL_CTE
from shelfcast.plans.events import DEMAND_PLAN_SQL, demand_plan
from shelfcast.sources.tables import write_new_version

SALES_CUBE_SQL = "WITH " + CLEAN_SALES_CTE + """,
s AS (SELECT strftime(c.date, '%Y-%m') AS month, p.category, p.brand_id, c.store_id, c.sku_id, c.units_sold,
             c.units_sold * coalesce(p.price_usd, 0) AS revenue
      FROM clean c LEFT JOIN products p ON p.sku_id = c.sku_id)
SELECT CASE WHEN grouping(month, category, brand_id, store_id) = 15 THEN 'all' ELSE concat_ws(',',
         CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
         CASE WHEN grouping(brand_id) = 0 THEN 'brand_id' END, CASE WHEN grouping(store_id) = 0 THEN 'store_id' END) END AS level,
       month, category, brand_id, store_id, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(sum(greatest(-units_sold, 0)) AS BIGINT) AS returned_units, sum(revenue) AS revenue, count(DISTINCT sku_id) AS skus
FROM s GROUP BY CUBE (month, category, brand_id, store_id)"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, returns and revenue by month, category, brand and store with every subtotal, written."""
    cube = Q.sales_cube(clean_sales(spark, data_dir), load(spark, data_dir, "products"))
    return write_new_version(spark, cube, output_path(spark, "sales_cube", data_dir, "cube"))


SALES_AS_REPORTED_SQL = """
WITH ages AS (SELECT CAST(unnest([1, 7, 30, 60]) AS INT) AS age),
r AS (SELECT DISTINCT date, store_id, sku_id, segment_id, record_id, recorded_at, units_sold FROM unit_sales),
fin AS (SELECT date, store_id, sku_id, segment_id, arg_max(coalesce(units_sold, -999999), (recorded_at, record_id)) AS u FROM r GROUP BY ALL),
kn AS (SELECT a.age, r.date, r.store_id, r.sku_id, r.segment_id, arg_max(coalesce(r.units_sold, -999999), (r.recorded_at, r.record_id)) AS u
       FROM r, ages a WHERE r.recorded_at < (r.date + a.age + 1)::TIMESTAMP AT TIME ZONE 'UTC' GROUP BY ALL),
j AS (SELECT a.age, f.date, nullif(f.u, -999999) AS f, nullif(k.u, -999999) AS k
      FROM fin f CROSS JOIN ages a LEFT JOIN kn k ON k.age = a.age AND k.date = f.date AND k.store_id IS NOT DISTINCT FROM f.store_id
       AND k.sku_id IS NOT DISTINCT FROM f.sku_id AND k.segment_id IS NOT DISTINCT FROM f.segment_id)
SELECT date, age, CAST(coalesce(sum(k), 0) AS BIGINT) AS units_known, CAST(coalesce(sum(f), 0) AS BIGINT) AS units_final,
       CASE WHEN coalesce(sum(f), 0) <> 0 THEN 100.0 * coalesce(sum(k), 0) / sum(f) END AS pct_known,
       count(*) FILTER (k IS DISTINCT FROM f) AS revised_keys
FROM j WHERE (date + age + 1)::TIMESTAMP AT TIME ZONE 'UTC' <= (SELECT max(recorded_at) FROM unit_sales) GROUP BY date, age"""


def sales_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each day's sales were 1, 7, 30 and 60 days later."""
    return Q.sales_as_reported(load(spark, data_dir, "unit_sales"))


DEMAND_PLAN_ACCURACY_SQL = "WITH " + PANEL_CTE + ", plan AS (" + DEMAND_PLAN_SQL + """)
SELECT q.sku_id, strftime(q.date, '%Y-%m') AS month, count(*) AS days, CAST(sum(planned_units) AS BIGINT) AS planned_units,
       CAST(sum(units_sold) AS BIGINT) AS actual_units,
       100 * sum(abs(planned_units - units_sold)) / (sum(abs(units_sold)) + 1e-9) AS wmape, avg(planned_units - units_sold) AS bias
FROM plan q JOIN panel p ON p.sku_id = q.sku_id AND p.date = q.date GROUP BY 1, 2"""


def demand_plan_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the demand plan against clean sales per SKU and month."""
    return Q.plan_accuracy(demand_plan(spark, data_dir), panel(spark, data_dir))


SIGNAL_LEAD_LAG_SQL = "WITH " + PANEL_CTE + """,
i AS (SELECT sku_id, date, avg(volume) AS v FROM (SELECT DISTINCT * FROM demand_signals) WHERE volume IS NOT NULL GROUP BY 1, 2),
lags AS (SELECT CAST(unnest(range(15)) AS INT) AS lag),
j AS (SELECT i.sku_id, lags.lag, p.units_sold AS u, CASE WHEN p.units_sold IS NOT NULL THEN i.v END AS v
      FROM i CROSS JOIN lags LEFT JOIN panel p ON p.sku_id = i.sku_id AND p.date = i.date + lags.lag
      WHERE i.sku_id IN (SELECT sku_id FROM panel))
SELECT sku_id, lag, count(u) AS n, CASE WHEN min(v) < max(v) AND min(u) < max(u) THEN round(corr(v, u), 6) END AS corr
FROM j GROUP BY 1, 2"""


def signal_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily interest with units sold 0 to 14 days later, per SKU."""
    return Q.lead_lag(load(spark, data_dir, "demand_signals"), panel(spark, data_dir))
