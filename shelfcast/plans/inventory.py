"""Inventory jobs: current positions, run rates, cover, the risk register and the
reports built on it, stock projections and interest spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import inventory as I
from shelfcast.operators import sales as S
from shelfcast.operators import signals as G
from shelfcast.plans.common import clean_sales, load, output_path, panel
from shelfcast.plans.demand import PANEL_CTE, SCORED_CTE
from shelfcast.sources.tables import latest_version, write_new_version

RUN_RATE_DAYS = 28
# Recent slice that run rates need: 28 rows plus 6 earlier rows for the moving average.
RECENT_DAYS = RUN_RATE_DAYS + 6

POSITIONS_CTE = """
pos_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY snapshot_at DESC,
           stock_on_hand DESC, on_order DESC NULLS LAST, lead_time_days DESC NULLS LAST) AS rn
  FROM stock_positions),
positions AS (
  SELECT sku_id, warehouse_id, stock_on_hand, on_order, lead_time_days, snapshot_at,
         stock_on_hand + coalesce(on_order, 0) AS available
  FROM pos_ranked WHERE rn = 1)"""

RUN_RATE_CTE = SCORED_CTE + """,
last_rows AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) AS rn FROM scored),
rates AS (
  SELECT sku_id, greatest(avg(units_sold), avg(predicted_units), 0.01) AS rate,
    CASE WHEN count(*) < 15 OR avg(CASE WHEN rn BETWEEN 8 AND 14 THEN units_sold END) <= 0 THEN 1.0
         ELSE avg(CASE WHEN rn <= 7 THEN units_sold END) / avg(CASE WHEN rn BETWEEN 8 AND 14 THEN units_sold END)
    END AS trend,
    CAST(count(*) AS INT) AS rows_used
  FROM last_rows WHERE rn <= 28 GROUP BY sku_id)"""

COVER_CTE = RUN_RATE_CTE + "," + POSITIONS_CTE + """,
cover AS (
  SELECT p.sku_id, p.warehouse_id, r.rate, r.rate * p.lead_time_days AS expected, p.available,
         p.available / greatest(7 * r.rate, 0.01) AS weeks_cover, r.trend, p.lead_time_days
  FROM positions p JOIN rates r ON p.sku_id = r.sku_id WHERE p.lead_time_days IS NOT NULL)"""

REGISTER_CTE = COVER_CTE + """,
flagged AS (
  SELECT *, CASE WHEN expected > 1.15 * available THEN 'stockout'
                 WHEN weeks_cover > 10 AND trend < 0.92 THEN 'overstock' END AS risk_type FROM cover),
register AS (
  SELECT *, CASE WHEN risk_type = 'stockout' THEN least(1, expected / greatest(available, 1) - 1)
                 ELSE least(1, (weeks_cover - 10) / 10) END AS severity_raw
  FROM flagged WHERE risk_type IS NOT NULL)"""


def recent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent slice of the scored panel that run rates and projections read."""
    recent = I.recent_panel(clean_sales(spark, data_dir), RECENT_DAYS)
    return S.with_moving_average(recent)


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.current_positions(load(spark, data_dir, "stock_positions"))


CURRENT_STOCK_POSITIONS_SQL = "WITH " + POSITIONS_CTE + "\nSELECT * FROM positions"


def upsert_positions(spark: SparkSession, snapshots: DataFrame, table_root: str) -> DataFrame:
    """Merge new snapshots into the current-positions table by (sku_id, warehouse_id).

    The current table's rows compete with the new snapshots under the same latest-
    snapshot rule, and the result is written as the table's next version.
    """
    current = latest_version(spark, table_root)
    incoming = snapshots.select("sku_id", "warehouse_id", "stock_on_hand", "on_order",
                                "lead_time_days", "snapshot_at")
    if current is not None:
        incoming = incoming.unionByName(current.drop("available"))
    return write_new_version(spark, I.current_positions(incoming), table_root)


def current_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per SKU and warehouse, upserted into the positions table."""
    root = output_path(spark, "current_stock_positions", data_dir, "positions")
    return upsert_positions(spark, load(spark, data_dir, "stock_positions"), root)


RUN_RATE_SQL = "WITH " + RUN_RATE_CTE + "\nSELECT * FROM rates"


def run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent run rate and trend per SKU."""
    return I.run_rate(recent_demand(spark, data_dir), RUN_RATE_DAYS)


STOCK_COVER_SQL = "WITH " + COVER_CTE + """
SELECT sku_id, warehouse_id, rate, expected, available, weeks_cover FROM cover"""


def _cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.stock_cover(_positions(spark, data_dir), run_rate(spark, data_dir))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected lead-time demand and weeks of cover per position."""
    return _cover(spark, data_dir).select("sku_id", "warehouse_id", "rate", "expected",
                                          "available", "weeks_cover")


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk register with the unrounded severity and trend kept for ranking."""
    return I.risk_register(_cover(spark, data_dir))


RISK_REGISTER_SQL = "WITH " + REGISTER_CTE + """
SELECT sku_id, warehouse_id, risk_type, round(severity_raw, 4) AS severity,
       round(weeks_cover, 2) AS weeks_cover, round(expected, 2) AS expected,
       round(available, 2) AS available, lead_time_days,
       CASE WHEN risk_type = 'stockout' THEN list_filter([
              printf('Expected lead-time demand %.2f exceeds available stock %.2f', expected, available),
              CASE WHEN trend > 1.05 THEN printf('Demand is rising: last week runs at %.2f times the week before', trend) END],
              lambda r: r IS NOT NULL)
            ELSE [printf('%.2f weeks of cover while demand is falling (trend %.2f)', weeks_cover, trend)]
       END AS reasons
FROM register"""


def risk_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions at risk of stockout or overstock, written in register order."""
    reg = I.rank_risks(register(spark, data_dir))
    cols = ["sku_id", "warehouse_id", "risk_type", "severity", "weeks_cover", "expected",
            "available", "lead_time_days", "reasons"]
    path = output_path(spark, "risk_register", data_dir, "register")
    written = write_new_version(spark, reg.select(*cols, "severity_raw"), path)
    return I.rank_risks(written).select(*cols)


TOP_RISKS_SQL = "WITH " + REGISTER_CTE + """,
risk_ranked AS (SELECT *, row_number() OVER (PARTITION BY risk_type ORDER BY severity_raw DESC,
                                              sku_id, warehouse_id) AS rank FROM register)
SELECT risk_type, CAST(rank AS INT) AS rank, sku_id, warehouse_id, round(severity_raw, 4) AS severity
FROM risk_ranked WHERE (risk_type = 'stockout' AND rank <= 5) OR (risk_type = 'overstock' AND rank <= 3)"""


def top_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most severe stockouts and three most severe overstocks."""
    return I.top_risks(register(spark, data_dir))


SIGNAL_SERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM demand_signals)
SELECT sku_id, date, lower(trim(signal_type)) AS signal_type, source, avg(volume) AS volume
FROM d GROUP BY sku_id, date, lower(trim(signal_type)), source"""


def signal_series(spark: SparkSession, data_dir: str, skus: list[str] | None = None,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Cleaned daily signal series, optionally for chosen SKUs and an inclusive range.

    Filters are applied to the raw rows, so they reach the Parquet scan."""
    raw = load(spark, data_dir, "demand_signals")
    if skus is not None:
        raw = raw.where(F.col("sku_id").isin(list(skus)))
    if start:
        raw = raw.where(F.col("date") >= F.lit(start).cast("date"))
    if end:
        raw = raw.where(F.col("date") <= F.lit(end).cast("date"))
    return G.clean_signals(raw).select("sku_id", "date", "signal_type", "source", "volume")


SIGNAL_SPIKES_SQL = """
WITH d AS (SELECT DISTINCT * FROM demand_signals),
e AS (SELECT max(date) AS end_date FROM d),
m AS (
  SELECT sku_id,
    avg(CASE WHEN date > end_date - 7 AND date <= end_date THEN volume END) AS recent_mean,
    avg(CASE WHEN date > end_date - 14 AND date <= end_date - 7 THEN volume END) AS prior_mean
  FROM d, e WHERE volume IS NOT NULL GROUP BY sku_id)
SELECT sku_id, recent_mean, prior_mean,
       recent_mean > 1.5 * prior_mean AND recent_mean > 100 AS is_spike
FROM m WHERE recent_mean IS NOT NULL AND prior_mean IS NOT NULL"""


def signal_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs whose interest in the last week jumped against the week before."""
    return G.flag_spikes(G.period_means(load(spark, data_dir, "demand_signals")))


KPI_SUMMARY_SQL = "WITH " + REGISTER_CTE + """,
sp AS (""" + SIGNAL_SPIKES_SQL.replace("WITH d AS", "WITH d2 AS").replace("FROM d,", "FROM d2,").replace(
    "FROM d)", "FROM d2)") + """)
SELECT (SELECT count(*) FROM register WHERE risk_type = 'stockout') AS stockout_positions,
       (SELECT count(*) FROM register WHERE risk_type = 'overstock') AS overstock_positions,
       (SELECT count(*) FROM sp WHERE is_spike) AS spike_skus,
       (SELECT count(*) FROM positions) AS positions"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard counts; an empty input counts 0, and the row is always there."""
    reg = register(spark, data_dir)
    spikes = signal_spikes(spark, data_dir)
    positions = _positions(spark, data_dir)
    return spark.range(1).select(
        I.count_column(reg, F.col("risk_type") == "stockout").alias("stockout_positions"),
        I.count_column(reg, F.col("risk_type") == "overstock").alias("overstock_positions"),
        I.count_column(spikes, F.col("is_spike")).alias("spike_skus"),
        I.count_column(positions).alias("positions"))


def weekly_brief(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Buyer brief: a title, three counts, a summary and one sentence per top risk
    (stockouts first), or an all-clear line; one row.

    ``as_of`` names the brief's date (default: the latest sales date).
    """
    reg = register(spark, data_dir)
    top = I.top_risks(reg)
    spikes = signal_spikes(spark, data_dir)
    stockouts = I.count_column(reg, F.col("risk_type") == "stockout")
    overstocks = I.count_column(reg, F.col("risk_type") == "overstock")
    spiking = I.count_column(spikes, F.col("is_spike"))
    day = (F.lit(as_of).cast("date") if as_of
           else clean_sales(spark, data_dir).agg(F.max("date")).scalar())
    sentence = F.when(
        F.col("risk_type") == "stockout",
        F.format_string("Stockout risk: %s at %s, severity %.2f; reorder or rebalance.",
                        "sku_id", "warehouse_id", "severity")).otherwise(
        F.format_string("Overstock: %s at %s, severity %.2f; slow inbound or promote.",
                        "sku_id", "warehouse_id", "severity"))
    order = F.when(F.col("risk_type") == "stockout", 0).otherwise(1)
    lines = top.select(F.struct(order.alias("o"), F.col("rank"), sentence.alias("text")).alias("s")) \
        .agg(F.transform(F.array_sort(F.collect_list("s")), lambda s: s["text"])).scalar()
    all_clear = F.array(F.lit("No stock position needs action this week."))
    return spark.range(1).select(
        F.format_string("Weekly buyer brief for %s", F.date_format(day, "yyyy-MM-dd")).alias("title"),
        stockouts.alias("stockout_positions"), overstocks.alias("overstock_positions"),
        spiking.alias("spike_skus"),
        F.format_string("%d positions at stockout risk, %d overstocked, %d SKUs with an "
                        "interest spike.", stockouts, overstocks, spiking).alias("summary"),
        F.when(F.size(F.coalesce(lines, F.array().cast("array<string>"))) > 0, lines)
        .otherwise(all_clear).alias("lines"),
        F.current_timestamp().alias("generated_at"))


PROJECT_STOCK_SQL = "WITH " + SCORED_CTE + "," + POSITIONS_CTE + """,
lr AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) AS rn FROM scored),
fb AS (SELECT sku_id, avg(coalesce(predicted_units, units_sold)) AS m FROM lr WHERE rn <= 28 GROUP BY sku_id),
pr AS (SELECT sku_id, date, predicted_units,
              row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) AS prn
       FROM scored WHERE predicted_units IS NOT NULL),
pc AS (SELECT sku_id, count(*) AS c FROM pr WHERE prn <= 14 GROUP BY sku_id),
sc AS (
  SELECT s.scenario_id, s.sku_id, p.available + coalesce(s.extra_on_order, 0) AS opening,
         greatest(1, p.lead_time_days + coalesce(s.lead_time_delta_days, 0)) AS lead_days
  FROM stock_scenarios s JOIN positions p
    ON p.sku_id = s.sku_id AND p.warehouse_id = coalesce(s.warehouse_id, 'W1')
  WHERE p.lead_time_days IS NOT NULL),
days AS (SELECT CAST(unnest(range(1, 15)) AS INT) AS day),
g AS (
  SELECT sc.*, days.day,
    CASE WHEN coalesce(pc.c, 0) >= 14 THEN (SELECT predicted_units FROM pr WHERE pr.sku_id = sc.sku_id AND pr.prn = 15 - days.day)
         WHEN fb.m > 0 THEN fb.m ELSE 5 END AS demand,
    CASE WHEN coalesce(pc.c, 0) >= 14 THEN 'forecast' ELSE 'fallback' END AS source
  FROM sc CROSS JOIN days LEFT JOIN pc ON pc.sku_id = sc.sku_id LEFT JOIN fb ON fb.sku_id = sc.sku_id),
x AS (SELECT *, opening - sum(demand) OVER (PARTITION BY scenario_id ORDER BY day) AS x FROM g)
SELECT scenario_id, day, demand,
       round(x - least(0, min(x) OVER (PARTITION BY scenario_id ORDER BY day)), 2) AS stock,
       source, CAST(lead_days AS INT) AS lead_days
FROM x"""


def project_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-day stock projection for every what-if scenario."""
    demand = I.projection_demand(recent_demand(spark, data_dir))
    return I.project_stock(_positions(spark, data_dir), load(spark, data_dir, "stock_scenarios"),
                           demand)


FAST_SLOW_MOVERS_SQL = "WITH " + SCORED_CTE + """,
lr AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) AS rn FROM scored),
r AS (SELECT sku_id, greatest(avg(units_sold), avg(predicted_units), 0.5) AS rate FROM lr WHERE rn <= 30 GROUP BY sku_id),
f AS (SELECT 'fast' AS kind, row_number() OVER (ORDER BY rate DESC, sku_id) AS rank, sku_id, rate FROM r),
s AS (SELECT 'slow' AS kind, row_number() OVER (ORDER BY rate ASC, sku_id) AS rank, sku_id, rate FROM r),
u AS (SELECT * FROM f WHERE rank <= 3 UNION ALL SELECT * FROM s WHERE rank <= 4)
SELECT u.kind, CAST(u.rank AS INT) AS rank, u.sku_id, p.category, u.rate
FROM u LEFT JOIN products p ON u.sku_id = p.sku_id"""


def fast_slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three fastest and four slowest SKUs by planning run rate (30 rows)."""
    recent = S.with_moving_average(I.recent_panel(clean_sales(spark, data_dir), 30 + 6))
    rates = I.planning_rate(recent)
    out = I.movers(rates)
    return (S.with_catalog(out, load(spark, data_dir, "products"), ("category",))
            .select("kind", F.col("rank").cast("int"), "sku_id", "category", "rate"))


WAREHOUSE_SUMMARY_SQL = "WITH " + POSITIONS_CTE + """
SELECT warehouse_id, sum(available) AS available, count(DISTINCT sku_id) AS skus
FROM positions GROUP BY warehouse_id"""


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available units and distinct SKUs per warehouse."""
    return I.warehouse_summary(_positions(spark, data_dir))


POSITION_HISTORY_SQL = """
WITH r AS (
  SELECT *, CAST(snapshot_at AT TIME ZONE 'UTC' AS DATE) AS day, row_number() OVER (
           PARTITION BY sku_id, warehouse_id, CAST(snapshot_at AT TIME ZONE 'UTC' AS DATE) ORDER BY snapshot_at DESC,
           stock_on_hand DESC, on_order DESC NULLS LAST, lead_time_days DESC NULLS LAST) AS rn
  FROM stock_positions)
SELECT sku_id, warehouse_id, day, stock_on_hand, on_order, lead_time_days, snapshot_at,
       stock_on_hand + coalesce(on_order, 0) AS available
FROM r WHERE rn = 1"""


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available stock of every position on each day it was counted."""
    return I.position_history(load(spark, data_dir, "stock_positions"))


REPLENISHMENT_PLAN_SQL = "WITH " + COVER_CTE + """,
g AS (SELECT c.sku_id, c.warehouse_id, p.stock_on_hand, c.expected > 1.15 * c.available AS needs,
             round(c.expected - c.available, 6) AS gap
      FROM cover c JOIN positions p ON p.sku_id = c.sku_id AND p.warehouse_id = c.warehouse_id),
need AS (SELECT sku_id, warehouse_id, CAST(ceil(gap) AS BIGINT) AS units FROM g WHERE needs),
spare AS (SELECT sku_id, warehouse_id, CAST(floor(least(stock_on_hand, -gap)) AS BIGINT) AS units FROM g
          WHERE NOT needs AND gap < 0 AND floor(least(stock_on_hand, -gap)) > 0),
n AS (SELECT *, sum(units) OVER (PARTITION BY sku_id ORDER BY units DESC, warehouse_id ROWS UNBOUNDED PRECEDING) AS hi FROM need),
s AS (SELECT *, sum(units) OVER (PARTITION BY sku_id ORDER BY units DESC, warehouse_id ROWS UNBOUNDED PRECEDING) AS hi FROM spare),
moved AS (SELECT n.sku_id, n.warehouse_id AS to_warehouse, s.warehouse_id AS from_warehouse,
                 CAST(least(n.hi, s.hi) - greatest(n.hi - n.units, s.hi - s.units) AS BIGINT) AS units
          FROM n JOIN s ON s.sku_id = n.sku_id AND s.hi > n.hi - n.units AND n.hi > s.hi - s.units),
bought AS (SELECT n.sku_id, n.warehouse_id, NULL, CAST(n.units - coalesce(sum(m.units), 0) AS BIGINT) AS units
           FROM n LEFT JOIN moved m ON m.sku_id = n.sku_id AND m.to_warehouse = n.warehouse_id
           GROUP BY n.sku_id, n.warehouse_id, n.units)
SELECT * FROM moved UNION ALL SELECT * FROM bought WHERE units > 0"""


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which units to move between warehouses, and which to buy, to cover every stockout risk.
    The plan is written."""
    return write_new_version(spark, I.replenishment(_cover(spark, data_dir)),
                             output_path(spark, "replenishment_plan", data_dir, "plan"))


REORDER_POINTS_SQL = "WITH " + PANEL_CTE + "," + POSITIONS_CTE + """,
leads AS (SELECT DISTINCT sku_id, lead_time_days AS lead FROM positions WHERE lead_time_days >= 1),
spans AS (SELECT l.sku_id, l.lead, a.date, sum(b.units_sold) AS units, count(*) AS days
          FROM leads l JOIN panel a ON a.sku_id = l.sku_id
          JOIN panel b ON b.sku_id = a.sku_id AND b.date <= a.date AND b.date > a.date - l.lead
          GROUP BY l.sku_id, l.lead, a.date),
r AS (SELECT sku_id, lead, count(*) AS spans, avg(units) AS mean_demand, quantile_cont(CAST(units AS DOUBLE), 0.95) AS reorder_point
      FROM spans WHERE days = lead GROUP BY sku_id, lead)
SELECT p.sku_id, p.warehouse_id, r.spans, r.mean_demand, r.reorder_point, r.reorder_point - r.mean_demand AS safety_stock,
       p.available, p.available < r.reorder_point AS reorder
FROM positions p JOIN r ON r.sku_id = p.sku_id AND r.lead = p.lead_time_days"""


def reorder_points(spark: SparkSession, data_dir: str, service_level: float = 0.95) -> DataFrame:
    """Stock level at which each position must reorder to meet the service level."""
    return I.reorder_points(_positions(spark, data_dir), panel(spark, data_dir), service_level)
