"""Event calendar jobs and the date-to-event features built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import evaluation as V
from shelfcast.operators import events as E
from shelfcast.plans.common import load, panel, scored_panel
from shelfcast.plans.demand import PANEL_CTE, SCORED_CTE

PLAN_START, PLAN_END = "2022-01-01", "2024-12-31"

CAL_CTE = """
cal_rows AS (
  SELECT regexp_replace(lower(trim(event_name)), '[ '']', '', 'g') AS event_key, event_date,
         pre_impact_window AS pre_window, post_impact_window AS post_window,
         affected_brands, affected_categories,
         row_number() OVER (PARTITION BY regexp_replace(lower(trim(event_name)), '[ '']', '', 'g'), event_date
                            ORDER BY pre_impact_window DESC, post_impact_window DESC) AS crn
  FROM event_calendar),
cal AS (SELECT * EXCLUDE (crn) FROM cal_rows WHERE crn = 1)"""

DECAY_FROM = """
  SELECT d.date, c.event_key,
    round(max(CASE WHEN c.event_date - d.date BETWEEN 0 AND c.pre_window
                   THEN exp(-(c.event_date - d.date) / greatest(c.pre_window / 4.0, 1)) ELSE 0 END), 4) AS pre_decay,
    round(max(CASE WHEN c.event_date - d.date < 0 AND c.event_date - d.date >= -c.post_window
                   THEN exp((c.event_date - d.date) / greatest(c.post_window / 2.0, 1)) ELSE 0 END), 4) AS post_decay
  FROM dates d, cal c GROUP BY d.date, c.event_key"""


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.clean_calendar(load(spark, data_dir, "event_calendar"))


def _sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "unit_sales").select("date").distinct()


LOAD_EVENT_CALENDAR_SQL = "WITH " + CAL_CTE + """
SELECT event_key, event_date, pre_window, post_window,
  CASE WHEN upper(trim(affected_brands)) = 'ALL' THEN NULL
       ELSE list_filter(list_transform(string_split(affected_brands, ','), lambda x: trim(x)), lambda x: x <> '') END AS brands,
  CASE WHEN upper(trim(affected_categories)) = 'ALL' THEN NULL
       ELSE list_filter(list_transform(string_split(affected_categories, ','), lambda x: trim(x)), lambda x: x <> '') END AS categories
FROM cal"""


def load_event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event occurrence with a normalised key and parsed scopes."""
    return calendar(spark, data_dir)


EXPAND_EVENT_RULES_SQL = """
WITH years AS (SELECT DISTINCT CAST(year(date) AS INT) AS year FROM unit_sales),
tg AS (SELECT year, CAST(make_date(year, 11, 1) + CAST(((4 - isodow(make_date(year, 11, 1)) + 7) % 7) + 21 AS INT) AS DATE) AS d FROM years),
sun AS (SELECT year, m, CAST(make_date(year, m, 1) + CAST(((7 - isodow(make_date(year, m, 1))) % 7) + 7 AS INT) AS DATE) AS d
        FROM years, (VALUES (2), (5)) t(m))
SELECT year, 'thanksgiving' AS event_key, d AS event_date, 28 AS pre_window, 3 AS post_window FROM tg
UNION ALL SELECT year, 'blackfriday', CAST(d + 1 AS DATE), 21, 5 FROM tg
UNION ALL SELECT year, 'cybermonday', CAST(d + 4 AS DATE), 14, 3 FROM tg
UNION ALL SELECT year, 'christmas', make_date(year, 12, 25), 35, 10 FROM years
UNION ALL SELECT year, 'newyear', make_date(year + 1, 1, 1), 14, 5 FROM years
UNION ALL SELECT year, 'valentinesday', make_date(year, 2, 14), 14, 3 FROM years
UNION ALL SELECT year, 'mothersday', d, 21, 3 FROM sun WHERE m = 5
UNION ALL SELECT year, 'superbowl', d, 14, 2 FROM sun WHERE m = 2
UNION ALL SELECT year, 'weddingseason', make_date(year, 5, 15), 45, 14 FROM years
UNION ALL SELECT year, 'backtocollege', make_date(year, 8, 1), 35, 7 FROM years
UNION ALL SELECT year, 'laborday', make_date(year, 9, 7), 14, 3 FROM years"""


def expand_event_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default event calendar for every year present in the sales data."""
    years = load(spark, data_dir, "unit_sales").select(F.year("date").alias("year")).distinct()
    return E.expand_rules(years)


EVENT_DECAY_FEATURES_SQL = "WITH " + CAL_CTE + """,
dates AS (SELECT DISTINCT date FROM unit_sales)""" + DECAY_FROM


def event_decay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre- and post-event decay per sales date and event key."""
    return E.event_decays(_sales_dates(spark, data_dir), calendar(spark, data_dir))


EVENT_OVERLAP_FEATURES_SQL = "WITH " + CAL_CTE + """,
dates AS (SELECT DISTINCT date FROM unit_sales),
dec AS (""" + DECAY_FROM + """),
p AS (SELECT date,
  coalesce(max(CASE WHEN event_key = 'blackfriday' THEN pre_decay END), 0) AS bf,
  coalesce(max(CASE WHEN event_key = 'cybermonday' THEN pre_decay END), 0) AS cm,
  coalesce(max(CASE WHEN event_key = 'thanksgiving' THEN pre_decay END), 0) AS tg,
  coalesce(max(CASE WHEN event_key = 'christmas' THEN pre_decay END), 0) AS xm,
  coalesce(max(CASE WHEN event_key = 'mothersday' THEN pre_decay END), 0) AS md,
  coalesce(max(CASE WHEN event_key = 'weddingseason' THEN pre_decay END), 0) AS ws
  FROM dec GROUP BY date)
SELECT date, bf * cm AS bfcm_overlap, least(greatest(tg + xm + bf, 0), 3) / 3 AS holiday_pipeline,
       md * ws AS spring_gifting FROM p"""


def event_overlap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday-overlap signals per sales date."""
    return E.overlap_features(event_decay_features(spark, data_dir))


DAYS_TO_EVENT_SQL = "WITH " + CAL_CTE + """,
dates AS (SELECT DISTINCT date FROM unit_sales),
keys AS (SELECT DISTINCT event_key FROM cal),
c AS (SELECT d.date, k.event_key, c.event_date, CAST(c.event_date - d.date AS INT) AS delta
      FROM dates d CROSS JOIN keys k LEFT JOIN cal c ON c.event_key = k.event_key),
b AS (SELECT *, row_number() OVER (PARTITION BY date, event_key ORDER BY abs(delta), event_date) AS rn FROM c)
SELECT date, event_key, CAST(CASE WHEN delta IS NULL OR abs(delta) >= 999 THEN 999 ELSE delta END AS INT) AS days_to
FROM b WHERE rn = 1"""


def days_to_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed days from each sales date to the nearest occurrence of each event."""
    return E.days_to_event(_sales_dates(spark, data_dir), calendar(spark, data_dir))


EVENT_WINDOWS_SQL = "WITH " + CAL_CTE + """,
dates AS (SELECT DISTINCT date FROM unit_sales)
SELECT d.date, c.event_key, c.event_date, CAST(c.event_date - d.date AS INT) AS delta,
       CASE WHEN c.event_date - d.date >= 0 THEN 'pre' ELSE 'post' END AS phase
FROM dates d JOIN cal c ON c.event_date - d.date BETWEEN -c.post_window AND c.pre_window"""


def event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (sales date, occurrence) pair inside the occurrence's impact window."""
    return E.event_windows(_sales_dates(spark, data_dir), calendar(spark, data_dir))


SCOPE_CTE = CAL_CTE + """,
scal AS (
  SELECT event_key, event_date, pre_window, post_window,
    CASE WHEN upper(trim(affected_brands)) = 'ALL' THEN NULL
         ELSE list_transform(string_split(affected_brands, ','), lambda x: lower(trim(x))) END AS bl,
    CASE WHEN upper(trim(affected_categories)) = 'ALL' THEN NULL
         ELSE list_transform(string_split(affected_categories, ','), lambda x: lower(trim(x))) END AS cl
  FROM cal)"""

EVENTS_IN_SCOPE_SQL = "WITH " + SCOPE_CTE + """
SELECT DISTINCT p.sku_id, s.event_key, s.event_date FROM products p, scal s
WHERE (s.bl IS NULL OR list_contains(s.bl, lower(trim(p.brand_id))))
  AND (s.cl IS NULL OR list_contains(s.cl, lower(trim(p.category))))"""


def events_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product paired with the occurrences whose scope includes it."""
    products = load(spark, data_dir, "products").select("sku_id", "brand_id", "category")
    return E.in_scope(products, calendar(spark, data_dir)).select("sku_id", "event_key",
                                                                  "event_date")


MULTIPLIER_CTE = SCOPE_CTE + """,
pairs AS (SELECT DISTINCT brand_id, category FROM products),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
ps AS (SELECT DISTINCT p.brand_id, p.category, s.event_date, s.pre_window, s.post_window, s.event_key FROM pairs p, scal s
       WHERE (s.bl IS NULL OR list_contains(s.bl, lower(trim(p.brand_id))))
         AND (s.cl IS NULL OR list_contains(s.cl, lower(trim(p.category))))),
sums AS (
  SELECT ps.brand_id, ps.category, d.date,
    sum(CASE WHEN ps.event_date - d.date BETWEEN 0 AND ps.pre_window
             THEN exp(-(ps.event_date - d.date) / greatest(ps.pre_window / 4.0, 1)) ELSE 0 END) AS pre_sum,
    sum(CASE WHEN ps.event_date - d.date < 0 AND ps.event_date - d.date >= -ps.post_window
             THEN exp((ps.event_date - d.date) / greatest(ps.post_window / 2.0, 1)) ELSE 0 END) AS post_sum
  FROM ps JOIN days d ON ps.event_date - d.date BETWEEN -ps.post_window AND ps.pre_window
  GROUP BY 1, 2, 3),
mult AS (
  SELECT p.brand_id, p.category, d.date,
         greatest(0.1, 1 + 1.5 * coalesce(s.pre_sum, 0) - 0.3 * coalesce(s.post_sum, 0)) AS multiplier
  FROM pairs p CROSS JOIN days d
  LEFT JOIN sums s ON s.brand_id = p.brand_id AND s.category = p.category AND s.date = d.date)"""

EVENT_MULTIPLIER_SQL = "WITH " + MULTIPLIER_CTE + "\nSELECT * FROM mult"


def event_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event multiplier per catalog (brand, category) pair."""
    products = load(spark, data_dir, "products")
    return E.event_multiplier(products, calendar(spark, data_dir), PLAN_START, PLAN_END)


DEMAND_PLAN_SQL = "WITH " + MULTIPLIER_CTE + """
SELECT p.sku_id, m.date,
  CAST(greatest(round_even(p.base_demand
     * (CASE month(m.date) WHEN 10 THEN 1.3 WHEN 11 THEN 1.8 WHEN 12 THEN 2.5 ELSE 1.0 END)
     * (CASE WHEN lower(trim(p.category)) = 'furniture' AND month(m.date) IN (3, 4, 5) THEN 1.2 ELSE 1.0 END)
     * m.multiplier
     * ([1.0, 0.9, 0.9, 0.95, 1.1, 1.3, 1.2])[isodow(m.date)]
     * (1 + 0.07 * (year(m.date) - 2022)), 0), 0) AS BIGINT) AS planned_units
FROM products p JOIN mult m ON m.brand_id = p.brand_id AND m.category = p.category"""


def demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise-free expected daily units per product over the plan span."""
    return E.demand_plan(load(spark, data_dir, "products"), calendar(spark, data_dir),
                         PLAN_START, PLAN_END)


FEATURE_COVERAGE_SQL = "WITH " + PANEL_CTE + "," + CAL_CTE + """,
dates AS (SELECT DISTINCT date FROM panel),
dec AS (""" + DECAY_FROM + """),
pc AS (SELECT date, count(*) AS n FROM panel GROUP BY date)
SELECT dec.event_key, sum(pc.n) AS rows, sum(CASE WHEN dec.pre_decay > 0.01 THEN pc.n ELSE 0 END) AS active,
       sum(CASE WHEN dec.pre_decay > 0.01 THEN pc.n ELSE 0 END) / sum(pc.n) AS active_share
FROM dec JOIN pc ON dec.date = pc.date GROUP BY dec.event_key"""


def feature_coverage(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Panel rows with each event's pre-event decay above ``threshold``.

    Panel rows are counted per date first, so the decay table joins a per-date count
    rather than every panel row.
    """
    per_date = panel(spark, data_dir).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    decays = E.event_decays(per_date, calendar(spark, data_dir))
    return (decays.join(per_date, "date").groupBy("event_key")
            .agg(F.sum("n").alias("rows"),
                 F.sum(F.when(F.col("pre_decay") > threshold, F.col("n")).otherwise(0)).alias("active"))
            .withColumn("active_share", F.col("active") / F.col("rows")))


EVENT_COHORT_MEANS_SQL = "WITH " + PANEL_CTE + """,
near AS (SELECT DISTINCT CAST(unnest(generate_series(CAST(event_date - 5 AS TIMESTAMP), CAST(event_date + 5 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM event_calendar),
f AS (SELECT p.*, n.date IS NOT NULL AS near_event FROM panel p LEFT JOIN near n ON p.date = n.date)
SELECT 'near_event' AS cohort, count(*) AS n, avg(units_sold) AS mean_units FROM f WHERE near_event
UNION ALL SELECT 'q4', count(*), avg(units_sold) FROM f WHERE month(date) >= 10
UNION ALL SELECT 'q1', count(*), avg(units_sold) FROM f WHERE month(date) <= 3
UNION ALL SELECT 'all', count(*), avg(units_sold) FROM f"""


def event_cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily units near events, in the fourth and first quarters, and overall."""
    near = E.near_event_dates(load(spark, data_dir, "event_calendar"))
    rows = (panel(spark, data_dir).join(near.withColumn("near", F.lit(True)), "date", "left")
            .withColumn("cohorts", F.array_compact(F.array(
                F.when(F.col("near"), F.lit("near_event")),
                F.when(F.month("date") >= 10, F.lit("q4")),
                F.when(F.month("date") <= 3, F.lit("q1")), F.lit("all")))))
    return (rows.select(F.explode("cohorts").alias("cohort"), "units_sold")
            .groupBy("cohort").agg(F.count(F.lit(1)).alias("n"),
                                   F.avg("units_sold").alias("mean_units")))


EVENT_WINDOW_ACCURACY_SQL = "WITH " + SCORED_CTE + "," + CAL_CTE + """,
occ AS (SELECT event_key, event_date FROM cal
        WHERE event_key IN ('thanksgiving', 'blackfriday', 'cybermonday', 'christmas')
          AND event_date >= DATE '2024-10-01' AND event_date <= (SELECT max(date) FROM ev)),
tot AS (SELECT sum(abs(e)) AS te, sum(abs(y)) AS ty FROM ev),
w AS (SELECT o.event_key, o.event_date, count(ev.e) AS n, coalesce(sum(abs(ev.e)), 0) AS we,
             coalesce(sum(abs(ev.y)), 0) AS wy, avg(ev.e) AS wb
      FROM occ o LEFT JOIN ev ON ev.date BETWEEN o.event_date - 14 AND o.event_date + 3
      GROUP BY o.event_key, o.event_date)
SELECT event_key, event_date, n AS window_n, round(100 * we / (wy + 1e-9), 4) AS window_wmape,
       round(wb, 4) AS window_bias, round(100 * (te - we) / (ty - wy + 1e-9), 4) AS outside_wmape
FROM w, tot"""

HOLIDAY_KEYS = ("thanksgiving", "blackfriday", "cybermonday", "christmas")


def event_window_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy inside each key holiday window of the evaluation period against all
    other evaluation days."""
    rows = V.evaluation_rows(scored_panel(spark, data_dir))
    last = rows.agg(F.max("date")).scalar()
    occ = (calendar(spark, data_dir)
           .where(F.col("event_key").isin(*HOLIDAY_KEYS)
                  & (F.col("event_date") >= F.lit(V.EVAL_START).cast("date"))
                  & (F.col("event_date") <= last)))
    return V.window_accuracy(rows, occ)
