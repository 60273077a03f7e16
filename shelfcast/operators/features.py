"""Demand feature families at SKU-day grain and the assembled training table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions import norm_text
from shelfcast.operators import events as E
from shelfcast.operators import sales as S

# Ordinal codes, from 0, of customer value tier and channel.
LTV_LEVELS = ["low", "medium", "high"]
CHANNEL_LEVELS = ["catalog", "store", "online"]
# Events whose signed distance is a model feature.
DISTANCE_EVENTS = ["thanksgiving", "blackfriday", "cybermonday", "christmas"]
CALENDAR_FEATURES = ["month", "weekday", "iso_week", "quarter", "is_weekend", "is_q4",
                     "day_of_month"]
LAG_FEATURES = ["lag_7", "lag_30", "lag_365", "rolling_7", "rolling_30", "trend_ratio"]
SEGMENT_FEATURES = ["ltv_tier_code", "channel_code", "is_gift_buyer", "is_registry_buyer",
                    "conversion_rate"]
OVERLAP_FEATURES = ["bfcm_overlap", "holiday_pipeline", "spring_gifting"]
REGISTRY_FEATURES = ["active_registries", "items_fulfilled"]
CODE_FEATURES = ["brand_code", "category_code"]
# Segment values a day without records falls back to.
SEGMENT_DEFAULTS = {"ltv_tier_code": 1.0, "channel_code": 2.0, "is_gift_buyer": 0.0,
                    "is_registry_buyer": 0.0, "conversion_rate": 0.85}


def decay_feature_names(keys=None) -> list[str]:
    keys = keys or [r.key for r in E.DEFAULT_RULES]
    return [f"{p}_{k}" for k in keys for p in ("pre", "post")]


def demand_feature_names() -> list[str]:
    return (LAG_FEATURES + CALENDAR_FEATURES + decay_feature_names()
            + [f"days_to_{k}" for k in DISTANCE_EVENTS] + OVERLAP_FEATURES + SEGMENT_FEATURES
            + REGISTRY_FEATURES + CODE_FEATURES)


def level_code(c: Column, levels: list[str]) -> Column:
    m = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))])
    return F.try_element_at(m, norm_text(c))


def segment_attributes(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Coded segment attributes per clean record (left join; unknown segments null)."""
    seg = segments.select(
        "segment_id", level_code(F.col("ltv_tier"), LTV_LEVELS).alias("ltv_tier_code"),
        level_code(F.col("channel"), CHANNEL_LEVELS).alias("channel_code"),
        F.col("is_gift_buyer").cast("int").alias("is_gift_buyer"),
        F.col("is_registry_buyer").cast("int").alias("is_registry_buyer"), "conversion_rate")
    return clean.join(seg, "segment_id", "left")


def registry_monthly(registry: DataFrame) -> DataFrame:
    """Registry activity per (sku_id, month) with 'yyyy/MM' read as 'yyyy-MM'; exact
    repeats once, remaining duplicates summed."""
    rows = registry.dropDuplicates().withColumn(
        "month", F.regexp_replace(F.trim("year_month"), "/", "-"))
    return rows.groupBy("sku_id", "month").agg(
        F.sum("active_registries").cast("int").alias("active_registries"),
        F.sum(F.coalesce("items_fulfilled_this_month", F.lit(0))).cast("int")
        .alias("items_fulfilled"))


def with_registry(panel: DataFrame, registry: DataFrame) -> DataFrame:
    monthly = registry_monthly(registry)
    rows = panel.withColumn("month_key", F.date_format("date", "yyyy-MM"))
    joined = rows.join(monthly.withColumnRenamed("month", "month_key"), ["sku_id", "month_key"],
                       "left").drop("month_key")
    return (joined.withColumn("active_registries", F.coalesce("active_registries", F.lit(0)))
            .withColumn("items_fulfilled", F.coalesce("items_fulfilled", F.lit(0))))


def label_codes(panel: DataFrame, products: DataFrame, cols=("brand_id", "category")) -> DataFrame:
    """Codes from 0 per value in order of first appearance, rows sorted by SKU then
    date; rows of unknown SKUs are skipped.  One row per (column_name, value).

    Each value's first (sku_id, date) is a partial-aggregating ``min``; only the
    distinct values (a small set) are then ranked.
    """
    rows = panel.join(products.select("sku_id", *cols), "sku_id", "inner")
    out = None
    for c in cols:
        firsts = rows.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
            F.min(F.struct("sku_id", "date")).alias("first"))
        coded = firsts.select(F.lit(c).alias("column_name"), "value", (F.row_number().over(
            Window.orderBy("first")) - 1).cast("int").alias("code"))
        out = coded if out is None else out.unionByName(coded)
    return out


def segment_mix(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Per SKU-day: mean coded segment attributes over that day's clean records."""
    attrs = segment_attributes(clean, segments)
    return attrs.groupBy("sku_id", "date").agg(*[
        F.avg(c).cast("double").alias(c) for c in SEGMENT_FEATURES])


def event_feature_columns(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per date: pre/post decays of every default event key, signed days to
    the distance events and the overlap signals."""
    decays = E.event_decays(dates, calendar)
    keys = [r.key for r in E.DEFAULT_RULES]
    wide = decays.groupBy("date").agg(*[
        F.coalesce(F.max(F.when(F.col("event_key") == k, F.col(f"{p}_decay"))), F.lit(0.0))
        .alias(f"{p}_{k}") for k in keys for p in ("pre", "post")])
    dist = E.days_to_event(dates, calendar).groupBy("date").agg(*[
        F.coalesce(F.max(F.when(F.col("event_key") == k, F.col("days_to"))), F.lit(999))
        .alias(f"days_to_{k}") for k in DISTANCE_EVENTS])
    overlap = E.overlap_features(decays)
    return wide.join(dist, "date", "left").join(overlap, "date", "left")


def demand_features(clean: DataFrame, products: DataFrame, calendar: DataFrame,
                    segments: DataFrame, registry: DataFrame) -> DataFrame:
    """The 51-feature daily demand table; rows without a 365-row lag are dropped and
    missing 7- and 30-row lags fall back to the rolling mean of the same length.

    Per-date event features are computed once per date and joined by date; the
    catalog, codes and segment mix join by key.
    """
    panel = S.daily_panel(clean)
    rows = S.with_lag_features(panel.drop("filled"))
    rows = S.with_calendar(rows).drop("day_of_year")
    rows = rows.where(F.col("lag_365").isNotNull()).withColumn(
        "lag_7", F.coalesce(F.col("lag_7").cast("double"), "rolling_7")).withColumn(
        "lag_30", F.coalesce(F.col("lag_30").cast("double"), "rolling_30"))
    dates = rows.select("date").distinct()
    rows = rows.join(event_feature_columns(dates, calendar), "date", "left")
    rows = rows.join(segment_mix(clean, segments), ["sku_id", "date"], "left")
    for c, v in SEGMENT_DEFAULTS.items():
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    rows = with_registry(rows, registry)
    rows = rows.join(products.select("sku_id", "brand_id", "category"), "sku_id", "left")
    codes = label_codes(panel, products)
    for c, name in (("brand_id", "brand_code"), ("category", "category_code")):
        m = codes.where(F.col("column_name") == c).select(F.col("value").alias(c),
                                                          F.col("code").alias(name))
        rows = rows.join(m, c, "left")
    feats = demand_feature_names()
    return rows.select("sku_id", "date", "brand_id", "category", "units_sold",
                       *[F.col(f).cast(T.DoubleType()).alias(f) for f in feats])


def aligned(rows: DataFrame, features: list[str], indicators: dict[str, Column]) -> Column:
    """The row's values in the order of ``features``, as an array of doubles.

    ``indicators`` maps a name to a value; a feature ``<name>_<value>`` is 1 for rows with that
    value.  Features that ``rows`` does not have are 0, and null values stay null.
    """
    def value(feature: str) -> Column:
        if feature in rows.columns:
            return F.col(feature).cast("double")
        own = [F.lit(feature) == F.concat(F.lit(f"{name}_"), v) for name, v in indicators.items() if feature.startswith(f"{name}_")]
        return F.when(own[0], 1.0).otherwise(0.0) if own else F.lit(0.0)
    return F.array(*[value(f) for f in features])


def vocabulary(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, code`` for every value of the columns; codes are the positions of a
    sparse one-hot vector, counted per column in the order of the values."""
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("x")).select("x.*").distinct()
    return values.where("value is not null").withColumn("code", F.row_number().over(
        Window.partitionBy("column_name").orderBy("value")) - 1)


def encode(rows: DataFrame, codes: DataFrame, column: str, out: str) -> DataFrame:
    """Replace a column by the position of its one; null where the vocabulary lacks the value."""
    own = codes.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("code").alias(out))
    return rows.join(own, column, "left").drop(column)


def decode(encoded: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace ``column_name, code`` by ``column_name, value``."""
    return encoded.join(codes, ["column_name", "code"], "left").drop("code")
