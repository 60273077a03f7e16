"""Regional jobs: city velocities, the surge rule, summaries, splits and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import norm_text
from shelfcast.operators import features as X
from shelfcast.operators import regional as R
from shelfcast.plans.common import load, output_path
from shelfcast.sources.tables import write_metrics, write_table

VELOCITY_CTE = """
cd AS (SELECT city, date, avg(median_income) AS income, avg(median_home_price) AS price FROM city_demand GROUP BY city, date),
fd AS (SELECT city, min(date) AS first_date FROM cd GROUP BY city),
vel AS (
  SELECT c.city, c.date, c.income, c.price,
    CASE WHEN c.date - f.first_date < 30 THEN 0.0 WHEN p.income = 0 THEN NULL ELSE (c.income - p.income) / p.income END AS income_velocity,
    CASE WHEN c.date - f.first_date < 30 THEN 0.0 WHEN p.price = 0 THEN NULL ELSE (c.price - p.price) / p.price END AS price_velocity,
    CASE WHEN c.income = 0 THEN NULL ELSE c.price / c.income END AS affordability
  FROM cd c JOIN fd f ON c.city = f.city LEFT JOIN cd p ON p.city = c.city AND p.date = c.date - 30)"""


def _regional(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "city_demand")


REGIONAL_VELOCITY_SQL = "WITH " + VELOCITY_CTE + "\nSELECT * FROM vel"


def regional_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day income and house-price velocity and affordability per city-day."""
    return R.with_velocity(R.city_days(_regional(spark, data_dir)))


SURGE_SCORE_SQL = "WITH " + VELOCITY_CTE + """,
k AS (SELECT DISTINCT city, lower(trim(category)) AS category, date FROM city_demand),
j AS (SELECT k.*, 0.6 * v.income_velocity + 0.4 * v.price_velocity AS v,
             coalesce(p.wealth, 1.0) AS wealth, coalesce(p.luxury_sensitivity, 1.0) AS sens
      FROM k LEFT JOIN vel v ON v.city = k.city AND v.date = k.date LEFT JOIN city_profiles p ON p.city = k.city)
SELECT city, category, date, v AS velocity_score,
  CASE WHEN v IS NULL THEN NULL ELSE least(greatest(
    (CASE WHEN v < 0.03 THEN 0 WHEN v < 0.08 THEN 20 * v ELSE 220 * v * v END)
    * (CASE WHEN category = 'luxury' THEN 1.5 ELSE 0.3 END) * sens + 2 * wealth, 0), 50) END AS surge_units
FROM j"""


def surge_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based extra units per city, category and day."""
    return R.surge_scores(_regional(spark, data_dir), load(spark, data_dir, "city_profiles"))


REGIONAL_GROUP_EFFECTS_SQL = """
SELECT 'city' AS dimension, city AS value, count(*) AS n, avg(extra_units_sold) AS mean_extra_units, avg(units_sold) AS mean_units
FROM city_demand GROUP BY city
UNION ALL
SELECT 'category', lower(trim(category)), count(*), avg(extra_units_sold), avg(units_sold)
FROM city_demand GROUP BY lower(trim(category))"""


def regional_group_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measured surge and units by city and by category, in one grouping-sets pass."""
    rows = _regional(spark, data_dir).withColumn("cat", norm_text("category"))
    g = rows.groupingSets([["city"], ["cat"]], "city", "cat").agg(
        F.count(F.lit(1)).alias("n"), F.avg("extra_units_sold").alias("mean_extra_units"),
        F.avg("units_sold").alias("mean_units"), F.grouping("city").alias("gc"))
    return g.select(F.when(F.col("gc") == 0, "city").otherwise("category").alias("dimension"),
                    F.when(F.col("gc") == 0, F.col("city")).otherwise(F.col("cat")).alias("value"),
                    "n", "mean_extra_units", "mean_units")


REGIONAL_DESCRIBE_SQL = """
WITH u AS (UNPIVOT (SELECT CAST(median_income AS DOUBLE) AS median_income, CAST(median_home_price AS DOUBLE) AS median_home_price,
                           CAST(units_sold AS DOUBLE) AS units_sold, CAST(extra_units_sold AS DOUBLE) AS extra_units_sold FROM city_demand)
           ON median_income, median_home_price, units_sold, extra_units_sold INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM u WHERE NOT isnan(v) GROUP BY column_name"""


def regional_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of the regional measures."""
    return R.describe(_regional(spark, data_dir))


SURGE_HISTOGRAM_SQL = """
WITH x AS (SELECT extra_units_sold AS v FROM city_demand WHERE extra_units_sold IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM x),
b AS (SELECT CAST(CASE WHEN s.hi = s.lo THEN 1 ELSE least(floor((x.v - s.lo) / s.w) + 1, 50) END AS INT) AS bin FROM x, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT CAST(unnest(range(1, 51)) AS INT) AS bin)
SELECT bins.bin, s.lo + (bins.bin - 1) * s.w AS lower, s.lo + bins.bin * s.w AS upper, coalesce(c.n, 0) AS count
FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin"""


def surge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of measured surge units in fifty equal-width bins."""
    return R.histogram(_regional(spark, data_dir), "extra_units_sold", 50)


SPLIT_BY_FRACTION_SQL = """
WITH r AS (SELECT city, category, date, row_number() OVER (ORDER BY date, city, category, units_sold) AS p FROM city_demand),
n AS (SELECT count(*) AS n FROM city_demand)
SELECT city, category, date, CASE WHEN p <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS role FROM r, n"""


def split_by_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """First eighty percent of rows in date order train, the rest test."""
    rows = _regional(spark, data_dir)
    out = R.fraction_split(rows, ["date", "city", "category", "units_sold"], fraction,
                           F.col("date"))
    return out.select("city", "category", "date", "role")


TRAIN_END = "2024-07-01"

MINMAX_REGIONAL_SQL = """
WITH s AS (SELECT """ + ", ".join(
    f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in R.MEASURES) + """
           FROM city_demand WHERE date < DATE '2024-07-01')
SELECT city, category, date, """ + ", ".join(
    f"({c} - {c}_lo) / (CASE WHEN {c}_hi - {c}_lo = 0 THEN 1 ELSE {c}_hi - {c}_lo END) AS {c}_scaled"
    for c in R.MEASURES) + """
FROM city_demand, s"""


def minmax_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled regional measures, fitted on training dates; lo and hi stored."""
    rows = _regional(spark, data_dir)
    stats = R.minmax_fit(rows.where(F.col("date") < F.lit(TRAIN_END).cast("date")), R.MEASURES)
    path = output_path(spark, "minmax_regional", data_dir, "scale")
    path = write_metrics(stats, path)
    saved = spark.read.schema(stats.schema).json(path)
    return R.minmax_apply(rows, saved, R.MEASURES).select(
        "city", "category", "date", *[f"{c}_scaled" for c in R.MEASURES])



def approx_regional_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each regional measure per city."""
    return R.approx_quartiles(_regional(spark, data_dir))


def one_hot_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and category indicators from a stored, sorted vocabulary, dropping the
    first level of each.  The vocabulary (one row per level, bounded by the number
    of cities and categories) is written beside the output and read back to name the
    indicator columns."""
    rows = _regional(spark, data_dir).withColumn("category", norm_text("category"))
    vocab = (rows.select(F.lit("city").alias("column_name"), F.col("city").alias("value"))
             .unionByName(rows.select(F.lit("category").alias("column_name"),
                                      F.col("category").alias("value")))
             .where(F.col("value").isNotNull()).distinct())
    path = output_path(spark, "one_hot_regional", data_dir, "vocabulary")
    path = write_table(vocab, path)
    levels: dict[str, list[str]] = {"city": [], "category": []}
    for r in spark.read.parquet(path).orderBy("column_name", "value").collect():
        levels[r["column_name"]].append(r["value"])
    cols = []
    for name in ("city", "category"):
        for level in sorted(levels[name])[1:]:
            cols.append((F.col(name) == level).cast("int").alias(f"{name}_{level}"))
    return rows.select("city", "category", "date", *cols)


ALIGNED_FEATURES = ["units_sold", "median_income", "median_home_price", "category_everyday", "category_luxury",
                    "category_outlet"]

ALIGN_FEATURES_SQL = """
SELECT city, category, date, [CAST(units_sold AS DOUBLE), median_income, median_home_price,
  CAST(coalesce(lower(trim(category)) = 'everyday', false) AS DOUBLE), CAST(coalesce(lower(trim(category)) = 'luxury', false) AS DOUBLE),
  CAST(coalesce(lower(trim(category)) = 'outlet', false) AS DOUBLE)] AS features
FROM city_demand"""


def align_features(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """Regional rows in a saved model's feature order; absent features are 0, extra ones dropped."""
    rows = _regional(spark, data_dir)
    values = X.aligned(rows, features or ALIGNED_FEATURES, {"category": norm_text("category")})
    return rows.select("city", "category", "date", values.alias("features"))
