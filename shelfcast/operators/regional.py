"""Regional demand: city-day economics, velocities, the rule-based surge score and
summaries of the regional measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import norm_text

MEASURES = ["median_income", "median_home_price", "units_sold", "extra_units_sold"]
# City profile used when a city has none.
DEFAULT_PROFILE = {"wealth": 1.0, "luxury_sensitivity": 1.0, "income": 40000.0,
                   "house_price": 300000.0}


def city_days(regional: DataFrame) -> DataFrame:
    """Per city and date: mean non-null income and house price over its rows."""
    return regional.groupBy("city", "date").agg(F.avg("median_income").alias("income"),
                                                F.avg("median_home_price").alias("price"))


def with_velocity(days: DataFrame, lag_days: int = 30) -> DataFrame:
    """Income and price velocity against the same city ``lag_days`` calendar days
    earlier (an equi-join on the shifted date, not a row offset); 0 within
    ``lag_days`` of the city's first date, null when the earlier day is missing,
    null or 0.  Affordability = price / income."""
    earlier = days.select("city", F.date_add("date", lag_days).alias("date"),
                          F.col("income").alias("income_prev"),
                          F.col("price").alias("price_prev"))
    first = days.groupBy("city").agg(F.min("date").alias("first_date"))
    rows = days.join(earlier, ["city", "date"], "left").join(first, "city", "left")
    young = F.datediff("date", "first_date") < lag_days

    def vel(cur: str, prev: str) -> Column:
        return F.when(young, F.lit(0.0)).otherwise(
            F.try_divide(F.col(cur) - F.col(prev), F.when(F.col(prev) != 0, F.col(prev))))
    return rows.select("city", "date", "income", "price",
                       vel("income", "income_prev").alias("income_velocity"),
                       vel("price", "price_prev").alias("price_velocity"),
                       F.try_divide("price", F.when(F.col("income") != 0, F.col("income")))
                       .alias("affordability"))


def with_profile(df: DataFrame, profiles: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Attach the city profile by exact city name, with defaults for unknown cities."""
    defaults = defaults or DEFAULT_PROFILE
    joined = df.join(profiles.select("city", *defaults), "city", "left")
    for c, v in defaults.items():
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return joined


def surge_units(v: Column, category: Column, sensitivity: Column, wealth: Column) -> Column:
    """0 below v = 0.03, 20 v below 0.08, else 220 v^2; x 1.5 for luxury or 0.3;
    x sensitivity; + 2 wealth; clipped to [0, 50]."""
    base = F.when(v < 0.03, F.lit(0.0)).when(v < 0.08, 20 * v).otherwise(220 * v * v)
    mult = F.when(category == "luxury", F.lit(1.5)).otherwise(F.lit(0.3))
    raw = base * mult * sensitivity + 2 * wealth
    return F.when(v.isNull(), F.lit(None)).otherwise(F.least(F.greatest(raw, F.lit(0.0)),
                                                             F.lit(50.0)))


def surge_scores(regional: DataFrame, profiles: DataFrame) -> DataFrame:
    vel = with_velocity(city_days(regional))
    keys = regional.select("city", norm_text("category").alias("category"), "date").distinct()
    rows = with_profile(keys.join(vel, ["city", "date"], "left"), profiles,
                        {"wealth": 1.0, "luxury_sensitivity": 1.0})
    v = 0.6 * F.col("income_velocity") + 0.4 * F.col("price_velocity")
    return rows.select("city", "category", "date", v.alias("velocity_score"),
                       surge_units(v, F.col("category"), F.col("luxury_sensitivity"),
                                   F.col("wealth")).alias("surge_units"))


def stacked_measures(regional: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, measure) with the value as double; nulls dropped."""
    stacked = regional.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in MEASURES])).alias("x")).select(*keys, "x.measure", "x.value")
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def describe(regional: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per measure."""
    rows = stacked_measures(regional, [])
    return rows.groupBy(F.col("measure").alias("column_name")).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.percentile("value", 0.25).alias("q25"),
        F.percentile("value", 0.5).alias("median"), F.percentile("value", 0.75).alias("q75"),
        F.max("value").alias("max"))


def approx_quartiles(regional: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per city and measure; memory per group stays bounded."""
    rows = stacked_measures(regional, ["city"])
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("city", "measure").agg(F.count("value").alias("n"), q.alias("q")).select(
        "city", "measure", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"))


def histogram(values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max (last bin closed); empty
    bins included.  Min and max are scalar subqueries."""
    x = F.col(col)
    rows = values.where(x.isNotNull())
    lo = rows.agg(F.min(col)).scalar()
    hi = rows.agg(F.max(col)).scalar()
    width = (hi - lo) / bins
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((x - lo) / width) + 1, F.lit(bins))).cast("int")
    counts = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = rows.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def fraction_split(rows: DataFrame, order: list[str], fraction: float, bucket: Column) -> DataFrame:
    """Role 'train' for the first floor(fraction n) rows in ``order``, else 'test'.

    Positions come from per-bucket counts and a row number inside each bucket, so no
    single task sorts the whole table.
    """
    from shelfcast.operators.campaigns import global_position
    pos = global_position(rows, order, bucket)
    n = rows.agg(F.count(F.lit(1))).scalar()
    return pos.withColumn("role", F.when(F.col("position") <= F.floor(n * fraction), "train")
                          .otherwise("test"))


def minmax_fit(train: DataFrame, cols: list[str]) -> DataFrame:
    """One row of (col_lo, col_hi) per column, over non-null training values."""
    return train.agg(*[a for c in cols for a in (F.min(c).cast("double").alias(f"{c}_lo"),
                                                  F.max(c).cast("double").alias(f"{c}_hi"))])


def minmax_apply(rows: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
    """(x - lo) / (hi - lo), a zero range taken as 1; values are not clipped."""
    out = []
    for c in cols:
        lo = stats.select(f"{c}_lo").scalar()
        hi = stats.select(f"{c}_hi").scalar()
        rng = F.when((hi - lo) == 0, F.lit(1.0)).otherwise(hi - lo)
        out.append(((F.col(c) - lo) / rng).alias(f"{c}_scaled"))
    return rows.select("*", *out)


def minmax_invert(scaled: Column, lo: Column, hi: Column) -> Column:
    rng = F.when((hi - lo) == 0, F.lit(1.0)).otherwise(hi - lo)
    return scaled * rng + lo


def rolling_units(regional: DataFrame, days: int = 30) -> DataFrame:
    """Mean units of the last ``days`` calendar days per city and category (today
    included), over the rows present."""
    w = (Window.partitionBy("city", "category").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return regional.withColumn("rolling_units", F.avg("units_sold").over(w))
