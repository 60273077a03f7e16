"""Profiling jobs over the input and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import profiling as P
from shelfcast.operators import sales as S
from shelfcast.plans.common import load, panel
from shelfcast.plans.demand import PANEL_CTE
from shelfcast.sources.tables import SCHEMAS

AUDITED = ["unit_sales", "posts", "city_demand"]


def _null_audit_sql() -> str:
    parts = []
    for t in AUDITED:
        for f in SCHEMAS[t].fields:
            cond = f"{f.name} IS NULL"
            if f.dataType.typeName() == "double":
                cond += f" OR isnan({f.name})"
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {cond}) AS missing, "
                         f"count(*) FILTER (WHERE {cond}) > 0 AS has_missing FROM {t}")
    return "\nUNION ALL ".join(parts)


NULL_AUDIT_SQL = _null_audit_sql()


def null_audit(spark: SparkSession, data_dir: str, fail_on_missing: bool = False) -> DataFrame:
    """Missing values per column of the sales, post and regional tables; optionally
    fails when any column has some."""
    out = None
    for t in AUDITED:
        a = P.null_audit(load(spark, data_dir, t), t)
        out = a if out is None else out.unionByName(a)
    if fail_on_missing:
        P.assert_complete(out)
    return out


TABLE_PROFILE_SQL = """
SELECT 'unit_sales' AS table_name, count(*) AS rows, min(date) AS min_date, max(date) AS max_date,
       count(DISTINCT sku_id) AS distinct_keys, count(*) FILTER (WHERE units_sold < 0) / count(*) AS flagged_share
FROM unit_sales
UNION ALL
SELECT 'posts', count(*), CAST(min(post_timestamp) AS DATE), CAST(max(post_timestamp) AS DATE),
       count(DISTINCT influencer_handle), count(*) FILTER (WHERE is_brand_post = 1) / count(*)
FROM posts"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range, distinct keys and flagged share of the sales and post tables."""
    sales = P.profile(load(spark, data_dir, "unit_sales"), "unit_sales", F.col("date"), "sku_id",
                      F.col("units_sold") < 0)
    posts = P.profile(load(spark, data_dir, "posts"), "posts", F.to_date("post_timestamp"),
                      "influencer_handle", F.col("is_brand_post") == 1)
    return sales.unionByName(posts)


LAG_CORRELATIONS_SQL = "WITH " + PANEL_CTE + """,
f AS (
  SELECT units_sold,
    lag(units_sold, 7) OVER w AS lag_7, lag(units_sold, 30) OVER w AS lag_30, lag(units_sold, 365) OVER w AS lag_365,
    CASE WHEN count(units_sold) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 3
         THEN avg(units_sold) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_7,
    CASE WHEN count(units_sold) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) >= 7
         THEN avg(units_sold) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS rolling_30
  FROM panel WINDOW w AS (PARTITION BY sku_id ORDER BY date)),
u AS (UNPIVOT (SELECT units_sold, CAST(lag_7 AS DOUBLE) AS lag_7, CAST(lag_30 AS DOUBLE) AS lag_30,
                      CAST(lag_365 AS DOUBLE) AS lag_365, rolling_7, rolling_30 FROM f)
      ON lag_7, lag_30, lag_365, rolling_7, rolling_30 INTO NAME feature VALUE x),
c AS (SELECT feature, count(*) AS n, covar_samp(x, units_sold) AS cv, var_samp(x) AS vx, var_samp(units_sold) AS vy
      FROM u WHERE x IS NOT NULL AND units_sold IS NOT NULL GROUP BY feature)
SELECT feature, n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr FROM c"""

LAGS = ["lag_7", "lag_30", "lag_365", "rolling_7", "rolling_30"]


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each lag and rolling mean with same-day units."""
    rows = panel(spark, data_dir).select("*", *S.lag_rolling_columns())
    y = F.col("units_sold")
    aggs = []
    for c in LAGS:
        n, corr = P.pearson(F.col(c), y)
        aggs.append(F.struct(F.lit(c).alias("feature"), n.alias("n"), corr.alias("corr")).alias(c))
    return rows.agg(*aggs).select(F.explode(F.array(*LAGS)).alias("s")).select("s.*")
