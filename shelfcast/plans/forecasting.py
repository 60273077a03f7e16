"""Composite forecasts for a table of requests: baseline demand plus campaign lift
plus regional uplift, from saved models or stated fallbacks.

Requests are scored as a table: each component is a chain of joins and model
``transform`` calls over all requests at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import norm_text, round_half_up
from shelfcast.operators import campaigns as C
from shelfcast.operators import events as E
from shelfcast.operators import features as X
from shelfcast.operators import models as M
from shelfcast.operators import regional as R
from shelfcast.operators import sales as S
from shelfcast.plans import features as feature_plans
from shelfcast.plans import models as model_plans
from shelfcast.plans.common import clean_sales, load, output_path
from shelfcast.plans.events import calendar
from shelfcast.sources.tables import write_table

# Fallbacks when a component has no saved model.
NO_MODEL_BASELINE = 150.0
NO_MODEL_REGIONAL = 5.0
# Creator values used when a request's are missing or zero.
DEFAULT_FOLLOWERS = 50000.0
DEFAULT_ENGAGEMENT = 0.03
# Cold-start values of baseline features for SKU-days without history.
BASELINE_DEFAULTS = {"lag_7": 20.0, "lag_30": 20.0, "lag_365": 20.0, "rolling_7": 20.0,
                     "rolling_30": 20.0, "trend_ratio": 1.0, "ltv_tier_code": 1.0,
                     "channel_code": 2.0, "conversion_rate": 0.85}
DISTANCE_DEFAULT = 365.0


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "forecast_requests")


def has_creator(campaign: str = "campaign_active") -> Column:
    cid = F.trim(F.col("influencer.id"))
    return (F.col(campaign) & cid.isNotNull() & (cid != "")).alias("has_creator")


CAMPAIGN_INPUTS_SQL = """
WITH r AS (SELECT request_id, campaign_active, influencer,
  CASE WHEN influencer.followers IS NULL OR influencer.followers = 0 THEN 50000.0 ELSE influencer.followers END AS followers,
  CASE WHEN influencer.engagement_rate IS NULL OR influencer.engagement_rate = 0 THEN 0.03 ELSE influencer.engagement_rate END AS engagement
  FROM forecast_requests)
SELECT request_id, followers, engagement, log10(greatest(followers, 1000)) / 7 AS reach, 10 * engagement AS engagement_x10,
  CAST(coalesce(lower(trim(influencer.platform)) = 'instagram', false) AS INT) AS is_instagram, 1 AS is_brand_post,
  coalesce(campaign_active AND trim(influencer.id) IS NOT NULL AND trim(influencer.id) <> '', false) AS has_creator
FROM r"""


def campaign_input_columns() -> list[Column]:
    followers = F.coalesce(F.nullif(F.col("influencer.followers"), F.lit(0.0)),
                           F.lit(DEFAULT_FOLLOWERS))
    engagement = F.coalesce(F.nullif(F.col("influencer.engagement_rate"), F.lit(0.0)),
                            F.lit(DEFAULT_ENGAGEMENT))
    return [followers.alias("followers"), engagement.alias("engagement"),
            (F.log10(F.greatest(followers, F.lit(1000.0))) / 7).alias("reach"),
            (10 * engagement).alias("engagement_x10"),
            F.coalesce(norm_text("influencer.platform") == "instagram", F.lit(False))
            .cast("int").alias("is_instagram"), F.lit(1).alias("is_brand_post"),
            F.coalesce(has_creator(), F.lit(False)).alias("has_creator")]


def campaign_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign model inputs per request, with stated defaults for missing creators."""
    return _requests(spark, data_dir).select("request_id", *campaign_input_columns())


REGIONAL_INPUTS_SQL = """
SELECT r.request_id, CAST(dayofyear(r.date) AS INT) AS day_of_year, CAST(month(r.date) AS INT) AS month,
  coalesce(p.wealth, 1.0) AS wealth, coalesce(p.luxury_sensitivity, 1.0) AS luxury_sensitivity,
  coalesce(p.income, 40000.0) AS income, coalesce(p.house_price, 300000.0) AS house_price,
  coalesce(p.house_price, 300000.0) / coalesce(p.income, 40000.0) AS affordability,
  0.02 * coalesce(p.wealth, 1.0) AS income_velocity, 0.01 AS price_velocity, 15.0 AS rolling_units,
  'luxury' AS category
FROM forecast_requests r LEFT JOIN city_profiles p ON p.city = r.city"""


def regional_input_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = R.with_profile(_requests(spark, data_dir), load(spark, data_dir, "city_profiles"))
    return rows.select(
        "request_id", "city", F.dayofyear("date").alias("day_of_year"),
        F.month("date").alias("month"), "wealth", "luxury_sensitivity", "income",
        "house_price", F.try_divide("house_price", "income").alias("affordability"),
        (0.02 * F.col("wealth")).alias("income_velocity"), F.lit(0.01).alias("price_velocity"),
        F.lit(15.0).alias("rolling_units"), F.lit("luxury").alias("category"))


def regional_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional model inputs per request from the city profile and date."""
    return regional_input_frame(spark, data_dir).drop("city")


def baseline_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline demand model inputs per request: the real feature row for a known
    SKU-day, otherwise calendar and event features of the date with cold-start
    history and segment defaults, and identity codes from the stored vocabulary."""
    req = _requests(spark, data_dir).select("request_id", F.col("product_id").alias("sku_id"),
                                            "date")
    feats = X.demand_feature_names()
    known = feature_plans.feature_table(spark, data_dir).select("sku_id", "date", *feats)
    hit = req.join(known, ["sku_id", "date"], "inner")
    miss = req.join(known.select("sku_id", "date"), ["sku_id", "date"], "left_anti")
    cal = calendar(spark, data_dir)
    dates = miss.select("date").distinct()
    events = X.event_feature_columns(dates, cal)
    cold = S.with_calendar(miss).drop("day_of_year").join(events, "date", "left")
    products = load(spark, data_dir, "products").select("sku_id", "brand_id", "category")
    codes = X.label_codes(S.daily_panel(clean_sales(spark, data_dir)), load(spark, data_dir,
                                                                           "products"))
    cold = cold.join(products, "sku_id", "left")
    for c, name in (("brand_id", "brand_code"), ("category", "category_code")):
        m = codes.where(F.col("column_name") == c).select(F.col("value").alias(c),
                                                          F.col("code").alias(name))
        cold = cold.join(m, c, "left")
    cols = []
    for f in feats:
        if f in BASELINE_DEFAULTS:
            cols.append(F.lit(BASELINE_DEFAULTS[f]).alias(f))
        elif f.startswith("days_to_"):
            cols.append(F.coalesce(F.col(f).cast("double"), F.lit(DISTANCE_DEFAULT)).alias(f))
        elif f in cold.columns:
            cols.append(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f))
        else:
            cols.append(F.lit(0.0).alias(f))
    cold = cold.select("request_id", "sku_id", "date", *cols).withColumn("source", F.lit("default"))
    hit = hit.select("request_id", "sku_id", "date", *[F.col(f).cast("double") for f in feats]) \
        .withColumn("source", F.lit("history"))
    return hit.unionByName(cold)


def campaign_model_inputs(spark: SparkSession, data_dir: str, features: list[str],
                          means: dict[str, float], followers: float | None = None) -> DataFrame:
    """Request rows carrying every campaign feature a lift model needs: creator
    values where the request has them, training means otherwise.  ``followers`` replaces
    the creators' own."""
    req = _requests(spark, data_dir).select("request_id", "campaign_active", "influencer",
                                            *campaign_input_columns())
    reached = F.col("followers") if followers is None else F.lit(float(followers))
    log_f = F.log10(F.greatest(reached, F.lit(1000.0)))
    norm = F.least(F.col("engagement") * 10, F.lit(1.0))
    known = {"log_followers": log_f, "engagement_rate": F.col("engagement"),
             "norm_engagement_rate": norm, "reach_x_er": log_f * norm,
             "platform_code": F.coalesce(C.level_code(norm_text("influencer.platform"),
                                                      C.PLATFORM_LEVELS).cast("double"),
                                         F.lit(means.get("platform_code", 0.0)))}
    return req.select("request_id", "has_creator", *[
        (known[f] if f in known else F.lit(float(means.get(f, 0.0)))).cast("double").alias(f)
        for f in features])


def component_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: baseline, campaign peak percent and lift curve, regional uplift,
    and which of them came from a model.  Each saved model is loaded once; absent
    models fall back to the stated constants."""
    req = _requests(spark, data_dir).select("request_id", "campaign_active",
                                            has_creator().alias("has_creator"))
    out = req
    demand = model_plans.demand_winner(spark, data_dir, train_if_absent=False)
    if demand is not None:
        model, manifest = demand
        base = M.predict(model, M.sanitize(baseline_inputs(spark, data_dir), manifest["features"]),
                         "baseline")
        out = out.join(base.select("request_id", F.greatest("baseline", F.lit(0.0))
                                   .alias("baseline")), "request_id", "left")
    else:
        out = out.withColumn("baseline", F.lit(NO_MODEL_BASELINE))
    out = out.withColumn("baseline_source", F.lit("model" if demand else "fallback"))
    lifts = model_plans.lift_bundles(spark, data_dir, train_if_absent=False)
    for label in C.LIFT_LABELS:
        if label in lifts:
            model, manifest = lifts[label]
            frame = campaign_model_inputs(spark, data_dir, manifest["features"],
                                          manifest["means"])
            scored = M.predict(model, frame, label).select("request_id", label)
            out = out.join(scored, "request_id", "left")
        else:
            out = out.withColumn(label, F.lit(None).cast("double"))
    out = out.withColumn("campaign_source", F.lit(
        "model" if "peak_lift_pct" in lifts else "fallback"))
    regional = model_plans.regional_bundle(spark, data_dir, train_if_absent=False)
    if regional is not None:
        model, manifest = regional
        frame = regional_input_frame(spark, data_dir).withColumnRenamed("income", "profile_income") \
            .withColumn("income", F.col("profile_income")).withColumn("price", F.col("house_price")) \
            .withColumn("is_luxury", F.lit(1))
        feats = [f for f in manifest["features"] if not f.startswith("city_")]
        frame = M.sanitize(frame.select("request_id", "city", *[
            (F.col(f) if f in frame.columns else F.lit(0.0)).alias(f) for f in feats]), feats)
        scored = M.predict(model, frame, "regional", "city")
        out = out.join(scored.select("request_id", F.least(F.greatest("regional", F.lit(0.0)),
                                                           F.lit(50.0)).alias("regional")),
                       "request_id", "left")
    else:
        out = out.withColumn("regional", F.lit(NO_MODEL_REGIONAL))
    return out.withColumn("regional_source", F.lit("model" if regional else "fallback"))


def composite_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per request: baseline + campaign lift + regional uplift, written
    as the forecast table.  Lift counts only with an active campaign and a creator."""
    comp = component_predictions(spark, data_dir)
    active = F.coalesce(F.col("has_creator"), F.lit(False))
    peak = F.when(active, F.coalesce(F.col("peak_lift_pct"), F.lit(0.0))).otherwise(F.lit(0.0))
    lift = round_half_up(F.col("baseline") * peak / 100, 2)
    out = comp.select("request_id", F.col("baseline").cast("double"), lift.alias("lift"),
                      F.col("regional").cast("double"))
    out = out.withColumn("final_units", F.greatest(
        F.lit(0.0), F.col("baseline") + F.col("lift") + F.col("regional")))
    path = output_path(spark, "composite_forecast", data_dir, "forecasts")
    path = write_table(out, path)
    return spark.read.parquet(path)


def predicted_lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted lift at 6, 24, 48, 72 and 96 hours, peak and decay rate per request."""
    comp = component_predictions(spark, data_dir)
    active = F.coalesce(F.col("has_creator"), F.lit(False))
    curve = F.array(*[F.struct(F.lit(h).alias("hour"), F.when(
        active, F.coalesce(round_half_up(f"lift_{h}h", 3), F.lit(0.0))).otherwise(F.lit(0.0))
        .alias("lift")) for h in C.LIFT_HOURS])
    return comp.select("request_id", curve.alias("curve"),
                       round_half_up("peak_lift_pct", 2).alias("peak_pct"),
                       round_half_up("decay_lambda", 4).alias("decay"))


def forecast_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three notes per request: whether baseline, campaign and regional components
    came from a model, a fallback or no campaign."""
    comp = component_predictions(spark, data_dir)
    active = F.coalesce(F.col("has_creator"), F.lit(False))
    notes = F.array(
        F.format_string("baseline: %s", F.when(F.col("baseline_source") == "model",
                                               "demand model").otherwise("fallback constant")),
        F.when(~active, F.lit("campaign: no active campaign with a creator"))
        .otherwise(F.format_string("campaign: %s", F.when(F.col("campaign_source") == "model",
                                                          "lift model")
                                   .otherwise("fallback, no lift"))),
        F.format_string("regional: %s", F.when(F.col("regional_source") == "model",
                                               "regional model").otherwise("fallback constant")))
    return comp.select("request_id", "baseline_source", "campaign_source", "regional_source",
                       notes.alias("notes"))


def component_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast component as a percent of the three components' sum."""
    fc = composite_forecast(spark, data_dir)
    total = F.col("baseline") + F.col("lift") + F.col("regional")
    rows = fc.select("request_id", total.alias("total"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("component"), F.col(c).alias("value"))
        for c in ("baseline", "lift", "regional")])).alias("x"))
    share = F.when(F.col("total") <= 0, F.lit(None)).when(F.col("x.value") <= 0, F.lit(0.0)) \
        .otherwise(100 * F.col("x.value") / F.col("total"))
    return rows.select("request_id", "x.component", "x.value", share.alias("share_pct"))


