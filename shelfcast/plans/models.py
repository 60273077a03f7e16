"""Model jobs: demand, campaign-lift and regional models, their scoring, reports and
attributions.

Consumers load the saved bundle of the same inputs and train it first when it is
absent, so every job can run on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions import norm_text
from shelfcast.operators import campaigns as C
from shelfcast.operators import evaluation as V
from shelfcast.operators import features as X
from shelfcast.operators import models as M
from shelfcast.operators import regional as R
from shelfcast.operators import sales as S
from shelfcast.operators.features import demand_feature_names
from shelfcast.plans import campaigns as campaign_plans
from shelfcast.plans import features as feature_plans
from shelfcast.plans.common import load, output_path, panel
from shelfcast.plans.regional import split_by_fraction
from shelfcast.session import checkpoint_root, job_dir
from shelfcast.sources.tables import latest_version, new_version, newest_version, write_new_version, write_table


def model_root(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "models", data_dir)


# ---------------------------------------------------------------------------
# Demand.
def _demand_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = demand_feature_names()
    return M.sanitize(feature_plans.feature_table(spark, data_dir), feats)


def train_demand_models(spark: SparkSession, data_dir: str,
                        candidates=M.DEMAND_CANDIDATES) -> DataFrame:
    """Fit the forest and two boosted candidates on feature rows before the cutoff,
    compare them on later rows and keep the lowest-WMAPE one.

    The training matrix is cached once; every model is saved with its ordered
    features; the comparison table is written beside them.
    """
    checkpoint_root(spark)
    feats = demand_feature_names()
    rows = _demand_inputs(spark, data_dir).cache()
    cutoff = F.lit(V.EVAL_START).cast("date")
    train, test = rows.where(F.col("date") < cutoff), rows.where(F.col("date") >= cutoff)
    root = model_root(spark, data_dir)
    rows.count()  # so that the fits, which run side by side, find the rows cached

    def fitted(cand: M.Candidate) -> M.TreeModel:
        model = M.fit(train, feats, "units_sold", cand)
        M.save_bundle(spark, model, f"{root}/demand/{cand.name}", feats, "units_sold",
                      f"{cand.kind}:{cand.name}")
        return model

    found = dict(zip([c.name for c in candidates], M.side_by_side(fitted, candidates)))
    scored = test.withColumn("y", F.col("units_sold").cast("double"))
    for name, model in found.items():
        scored = M.predict(model, scored, name)
    table = None
    for order, name in enumerate(found):
        report = scored.agg(*M.error_aggs("y", name)).select(
            F.lit(name).alias("candidate"), F.lit(order).alias("_order"), "*")
        table = report if table is None else table.unionByName(report)
    path = f"{root}/demand/comparison"
    path = write_table(table.coalesce(1), path)
    saved = spark.read.parquet(path)
    best = saved.orderBy("wmape", "_order").select("candidate").first()["candidate"]
    kind = next(c.kind for c in candidates if c.name == best)
    M.save_bundle(spark, found[best], f"{root}/demand/winner", feats, "units_sold", f"{kind}:{best}")
    rows.unpersist()
    return saved.select("candidate", "n", "wmape", "rmse", "mae", "r2",
                        (F.col("candidate") == best).alias("winner"))


def demand_winner(spark: SparkSession, data_dir: str, train_if_absent: bool = True):
    root = model_root(spark, data_dir)
    bundle = M.load_bundle(spark, f"{root}/demand/winner")
    if bundle is None and train_if_absent:
        train_demand_models(spark, data_dir)
        bundle = M.load_bundle(spark, f"{root}/demand/winner")
    return bundle


def score_demand(features: DataFrame, history: DataFrame, bundle) -> DataFrame:
    """Score feature rows with the model, floored at 0; without a model, or when a
    feature it needs is absent, the seven-row moving average of the SKU's history."""
    if bundle is not None and all(f in features.columns for f in bundle[1]["features"]):
        model, manifest = bundle
        clean = M.sanitize(features, manifest["features"])
        scored = M.predict(model, clean, "predicted_units")
        return scored.select("sku_id", "date", "units_sold",
                             F.greatest(F.col("predicted_units"), F.lit(0.0)).alias("predicted_units"))
    ma = S.with_moving_average(history).select("sku_id", "date", "predicted_units")
    return (features.select("sku_id", "date", "units_sold").join(ma, ["sku_id", "date"], "left")
            .select("sku_id", "date", "units_sold",
                    F.greatest(F.coalesce("predicted_units", F.lit(0.0)), F.lit(0.0))
                    .alias("predicted_units")))


def score_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the saved demand model (moving-average fallback)
    and write the scored demand table."""
    bundle = demand_winner(spark, data_dir, train_if_absent=False)
    scored = score_demand(feature_plans.feature_table(spark, data_dir),
                          panel(spark, data_dir), bundle)
    path = output_path(spark, "score_demand_history", data_dir, "scored_demand")
    path = write_table(scored, path)
    return spark.read.parquet(path)


def served_demand(spark: SparkSession, data_dir: str, skus: list[str] | None = None, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Daily demand with the saved scores, or without predictions while there is no scored table.

    Days without a year of history are not served.  A scored table that cannot be read is an error.
    """
    order = F.row_number().over(S.series_window())
    rows = panel(spark, data_dir).select("sku_id", "date", "units_sold", order.alias("row")).where("row > 365").drop("row")
    if skus is not None:
        rows = rows.where(F.col("sku_id").isin(list(skus)))
    if start:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    scored = latest_version(spark, output_path(spark, "score_demand_history", data_dir, "scored_demand"))
    if scored is None:
        return rows.select("*", F.lit(None).cast("double").alias("predicted_units"), F.lit("features").alias("source"))
    return rows.join(scored.select("sku_id", "date", "predicted_units"), ["sku_id", "date"], "left").select(
        "*", F.lit("scored").alias("source"))


def retrain_demand_model(spark: SparkSession, data_dir: str, candidates=M.DEMAND_CANDIDATES, holdout_days: int = 28) -> DataFrame:
    """Fit the kind of model in service anew on all rows before the last ``holdout_days`` dates, and
    put it into service if it predicts those dates with a lower error.

    The new model is saved with its training dates and errors in either case.  The model that it
    replaces stays as the earlier version of the one in service.
    """
    serving, manifest = demand_winner(spark, data_dir)
    candidate = next(c for c in candidates if c.name == manifest["model_type"].split(":")[1])
    feats = demand_feature_names()
    rows = _demand_inputs(spark, data_dir).cache()
    first = F.date_sub(panel(spark, data_dir).agg(F.max("date")).scalar(), holdout_days - 1)
    train = rows.where(F.col("date") < first)
    model = M.fit(train, feats, "units_sold", candidate)
    held_out = rows.where(F.col("date") >= first)
    y, reports = F.col("units_sold"), []
    for name, fitted in (("serving", serving), ("new", model)):
        e = F.greatest("p", F.lit(0.0)) - y
        reports.append(M.predict(fitted, held_out, "p").agg(
            F.count(F.lit(1)).alias("n"), (100 * F.sum(F.abs(e)) / (F.sum(F.abs(y)) + 1e-9)).alias("wmape"),
            F.avg(e).alias("bias")).select(F.lit(name).alias("model"), "*"))
    root = model_root(spark, data_dir)
    report = write_new_version(spark, reports[0].unionByName(reports[1]).coalesce(1), f"{root}/demand/retraining")
    errors = {r["model"]: r["wmape"] for r in report.collect()}
    better = errors["new"] is not None and errors["new"] < errors["serving"]
    dates = train.agg(F.min("date"), F.max("date")).first()
    facts = {"trained_from": str(dates[0]), "trained_to": str(dates[1]), "holdout_wmape": errors["new"]}
    for name in ["retrained"] + ["winner"] * better:
        M.save_bundle(spark, model, f"{root}/demand/{name}", feats, "units_sold", manifest["model_type"], facts=facts)
    rows.unpersist()
    return report.withColumn("in_service", F.col("model") == ("new" if better else "serving"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved demand model's features ranked by importance with percent share."""
    model, manifest = demand_winner(spark, data_dir)
    return M.importances(spark, model, manifest["features"])


# ---------------------------------------------------------------------------
# Campaign lift.
def _brand_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    table = campaign_plans.feature_table(spark, data_dir).where(F.col("is_brand_post") == 1)
    return M.sanitize(table, C.CAMPAIGN_FEATURES)


def train_lift_models(spark: SparkSession, data_dir: str, candidate=M.LIFT_MODEL,
                      labels=tuple(C.LIFT_LABELS)) -> DataFrame:
    """One regressor per lift label on brand posts, saved with its ordered features
    and the training means used to fill inputs a request does not carry.  The models are
    published together, by the report that is written last."""
    checkpoint_root(spark)
    rows = _brand_posts(spark, data_dir).cache()
    means = rows.agg(*[F.avg(c).alias(c) for c in C.CAMPAIGN_FEATURES]).first().asDict()
    root = new_version(f"{model_root(spark, data_dir)}/lift")

    def fitted(label: str) -> DataFrame:
        train = rows.where(F.col(label).isNotNull())
        model = M.fit(train, C.CAMPAIGN_FEATURES, label, candidate)
        M.save_bundle(spark, model, f"{root}/{label}", C.CAMPAIGN_FEATURES, label,
                      f"{candidate.kind}:{candidate.name}",
                      {k: float(v or 0.0) for k, v in means.items()})
        e = F.col("prediction") - F.col(label)
        return M.predict(model, train).agg(F.count(F.lit(1)).alias("n_train"),
                                           F.sqrt(F.avg(e * e)).alias("rmse"),
                                           F.avg(F.abs(e)).alias("mae")).select(
            F.lit(label).alias("label"), "n_train", "rmse", "mae",
            F.lit(f"{candidate.kind}:{candidate.name}").alias("model_type"))

    reports = M.side_by_side(fitted, labels)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    path = f"{root}/training_report"
    out.coalesce(1).write.parquet(path)
    rows.unpersist()
    return spark.read.parquet(path)


def lift_bundles(spark: SparkSession, data_dir: str, train_if_absent: bool = True) -> dict:
    """Lift models by label from the newest complete training run."""
    root, done = f"{model_root(spark, data_dir)}/lift", "training_report/_SUCCESS"
    run = newest_version(spark, root, done)
    if run is None and train_if_absent:
        train_lift_models(spark, data_dir)
        run = newest_version(spark, root, done)
    found = {l: M.load_bundle(spark, f"{run}/{l}") for l in C.LIFT_LABELS} if run else {}
    return {k: v for k, v in found.items() if v is not None}


def lift_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each saved lift model on brand posts."""
    rows = _brand_posts(spark, data_dir)
    out = None
    for label, (model, manifest) in lift_bundles(spark, data_dir).items():
        if label not in rows.columns:
            continue
        scored = M.predict(model, rows.where(F.col(label).isNotNull()))
        e = F.col("prediction") - F.col(label)
        r = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"),
                       F.avg(F.abs(e)).alias("mae")).select(
            F.lit(label).alias("label"), "n", "rmse", "mae",
            F.lit(manifest["model_type"]).alias("model_type"))
        out = r if out is None else out.unionByName(r)
    return out


def _peak_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = lift_bundles(spark, data_dir)["peak_lift_pct"]
    return M.predict(model, _brand_posts(spark, data_dir), "predicted_peak_lift")


def lift_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored, mean actual and mean predicted peak lift on brand posts."""
    return _peak_scored(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"), F.avg("peak_lift_pct").alias("mean_actual"),
        F.avg("predicted_peak_lift").alias("mean_predicted"))


def scored_post_sample(spark: SparkSession, data_dir: str, k: int = 2000) -> DataFrame:
    """The first ``k`` brand posts in time order with label and predicted peak lift."""
    scored = _peak_scored(spark, data_dir)
    return (scored.orderBy("post_timestamp", "post_id").limit(k)
            .select("post_id", "post_timestamp", "peak_lift_pct", "predicted_peak_lift"))


def select_lift_model_cv(spark: SparkSession, data_dir: str, candidates=M.LIFT_CV_CANDIDATES,
                         k: int = 3) -> DataFrame:
    """Pick the peak-lift model by expanding time-ordered cross-validation on brand
    posts (no fold trains on later rows), then refit the winner on all brand posts
    and save it."""
    checkpoint_root(spark)
    label = "peak_lift_pct"
    rows = _brand_posts(spark, data_dir).where(F.col(label).isNotNull())
    pos = C.global_position(rows, ["post_timestamp", "post_id"], F.to_date("post_timestamp"))
    n = rows.agg(F.count(F.lit(1))).scalar()
    folds = C.expanding_folds(pos, n, k).cache()
    folds.count()

    def validated(task: tuple[M.Candidate, int]) -> DataFrame:
        part = folds.where(F.col("fold") == task[1])
        model = M.fit(part.where(F.col("role") == "train"), C.CAMPAIGN_FEATURES, label, task[0])
        e = F.col("prediction") - F.col(label)
        return M.predict(model, part.where(F.col("role") == "validate")).agg(
            F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
            (1 - F.sum(e * e) / (F.count(F.lit(1)) * F.var_pop(label))).alias("r2"))

    per_fold = M.side_by_side(validated, [(c, fold) for c in candidates for fold in range(1, k + 1)])
    results = []
    for order, cand in enumerate(candidates):
        u = per_fold[order * k]
        for p in per_fold[order * k + 1:(order + 1) * k]:
            u = u.unionByName(p)
        results.append(u.agg(F.avg("rmse").alias("cv_rmse"), F.avg("mae").alias("cv_mae"),
                             F.avg("r2").alias("cv_r2")).select(
            F.lit(cand.name).alias("candidate"), F.lit(order).alias("_order"), "*"))
    table = results[0]
    for r in results[1:]:
        table = table.unionByName(r)
    root = model_root(spark, data_dir)
    path = f"{root}/lift_cv/comparison"
    path = write_table(table.coalesce(1), path)
    saved = spark.read.parquet(path)
    best = saved.orderBy("cv_rmse", "_order").first()["candidate"]
    chosen = next(c for c in candidates if c.name == best)
    refit = M.fit(rows, C.CAMPAIGN_FEATURES, label, chosen)
    M.save_bundle(spark, refit, f"{root}/lift_cv/{label}", C.CAMPAIGN_FEATURES, label,
                  f"{chosen.kind}:{chosen.name}")
    folds.unpersist()
    return saved.select("candidate", "cv_rmse", "cv_mae", "cv_r2",
                        (F.col("candidate") == best).alias("chosen"))


def lift_attributions(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The campaign features with the highest mean absolute Shapley value for the peak-lift
    model, over all brand posts.  The values are exact: a post's add up to its prediction less
    the model's mean."""
    model, manifest = lift_bundles(spark, data_dir)["peak_lift_pct"]
    names = manifest["features"]
    values = M.attributions(model, _brand_posts(spark, data_dir)).agg(F.array(*[
        F.struct(F.avg(F.abs(F.col("attributions")[i])).alias("mean_abs_shap"), F.lit(f).alias("feature"))
        for i, f in enumerate(names)]).alias("all"))
    top = values.select(F.explode("all").alias("x")).select("x.feature", "x.mean_abs_shap") \
        .orderBy(F.col("mean_abs_shap").desc(), "feature").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), "feature"))
                      .cast("int").alias("rank"), "feature", "mean_abs_shap")


# ---------------------------------------------------------------------------
# Regional.
REGIONAL_BASE_FEATURES = ["day_of_year", "month", "income", "price", "affordability",
                          "income_velocity", "price_velocity", "rolling_units", "wealth",
                          "luxury_sensitivity", "profile_income", "house_price", "is_luxury"]


def regional_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional model inputs per city_demand row, before city indicators."""
    raw = load(spark, data_dir, "city_demand").withColumn("category", norm_text("category"))
    vel = R.with_velocity(R.city_days(raw))
    rows = R.rolling_units(raw).join(vel.drop("income", "price"), ["city", "date"], "left") \
        .join(vel.select("city", "date", "income", "price"), ["city", "date"], "left")
    profiles = load(spark, data_dir, "city_profiles").withColumnRenamed("income", "profile_income")
    defaults = dict(R.DEFAULT_PROFILE)
    defaults["profile_income"] = defaults.pop("income")
    rows = R.with_profile(rows, profiles, defaults)
    return rows.select("*", F.dayofyear("date").alias("day_of_year"),
                       F.month("date").alias("month"),
                       (F.col("category") == "luxury").cast("int").alias("is_luxury"),
                       F.when(F.col("income_velocity") > 0.1, 3.0).otherwise(1.0).alias("weight"))


def _city_levels(spark: SparkSession, rows: DataFrame, path: str) -> list[str]:
    """Sorted city vocabulary (bounded by the number of cities), stored for scoring."""
    path = write_table(rows.select("city").where(F.col("city").isNotNull()).distinct(), path)
    return sorted(r["city"] for r in spark.read.parquet(path).collect())


def train_regional_model(spark: SparkSession, data_dir: str, candidate=M.REGIONAL_MODEL) -> DataFrame:
    """Fit the weighted surge regressor on the first 80% of rows by date and report
    test accuracy with predictions clipped to [0, 50]; saves the model with its
    feature list and writes feature importances."""
    checkpoint_root(spark)
    root = model_root(spark, data_dir)
    rows = regional_rows(spark, data_dir)
    levels = _city_levels(spark, rows, f"{root}/regional/cities")
    split = R.fraction_split(rows, ["date", "city", "category", "units_sold"], 0.8, F.col("date"))
    data = M.sanitize(split, REGIONAL_BASE_FEATURES).cache()
    train, test = data.where(F.col("role") == "train"), data.where(F.col("role") == "test")
    model = M.fit(train, REGIONAL_BASE_FEATURES, "extra_units_sold", candidate, "weight", "city", levels[1:])
    feats = model.features
    M.save_bundle(spark, model, f"{root}/regional/model", feats, "extra_units_sold",
                  f"{candidate.kind}:{candidate.name}")
    write_table(M.importances(spark, model, feats), f"{root}/regional/importances")
    scored = M.predict(model, test, indicators="city").withColumn(
        "p", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(50.0)))
    e = F.col("p") - F.col("extra_units_sold")
    n_train = train.agg(F.count(F.lit(1))).scalar()
    out = scored.agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(e * e)).alias("rmse"),
                     F.avg(F.abs(e)).alias("mae"),
                     (1 - F.sum(e * e) / (F.count(F.lit(1)) * F.var_pop("extra_units_sold")))
                     .alias("r2"))
    path = f"{root}/regional/report"
    path = write_table(out.select(n_train.alias("n_train"), "n_test", "rmse", "mae", "r2"), path)
    data.unpersist()
    return spark.read.parquet(path)


def regional_bundle(spark: SparkSession, data_dir: str, train_if_absent: bool = True):
    root = model_root(spark, data_dir)
    bundle = M.load_bundle(spark, f"{root}/regional/model")
    if bundle is None and train_if_absent:
        train_regional_model(spark, data_dir)
        bundle = M.load_bundle(spark, f"{root}/regional/model")
    return bundle


def _with_model_features(rows: DataFrame, feats: list[str]) -> DataFrame:
    """Finite values of the model's features besides the city indicators, absent ones as 0."""
    feats = [f for f in feats if not f.startswith("city_")]
    rows = M.sanitize(rows, [f for f in feats if f in rows.columns])
    return rows.select("*", *[F.lit(0.0).alias(f) for f in feats if f not in rows.columns])


def regional_group_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measured and predicted surge by city, by category and in income booms, on held-out rows.

    Groups are formed on the codes of a stored vocabulary and named from it afterwards, so every
    row counts under its own city and category, also if the model has no indicator for them.
    """
    model, manifest = regional_bundle(spark, data_dir)
    held_out = split_by_fraction(spark, data_dir).where("role = 'test'").select("city", norm_text("category").alias("category"), "date")
    rows = regional_rows(spark, data_dir).join(held_out, ["city", "category", "date"], "left_semi")
    codes = write_new_version(spark, X.vocabulary(rows, ["city", "category"]), f"{model_root(spark, data_dir)}/regional/vocabulary")
    boom = F.coalesce(F.col("income_velocity") > 0.1, F.lit(False)).alias("boom")
    scored = M.predict(model, _with_model_features(rows.select("*", boom), manifest["features"]), "p", "city").select(
        "city", "category", "boom", "extra_units_sold", _clip("p").alias("p"))
    scored = X.encode(X.encode(scored, codes, "city", "city_code"), codes, "category", "category_code")
    groups = F.explode(F.array_compact(F.array(
        F.struct(F.lit("city").alias("column_name"), F.col("city_code").alias("code")),
        F.struct(F.lit("category").alias("column_name"), F.col("category_code").alias("code")),
        F.when(F.col("boom"), F.struct(F.lit("boom").alias("column_name"), F.lit(None).cast("int").alias("code"))))))
    means = scored.select(groups.alias("g"), "extra_units_sold", "p").groupBy("g.column_name", "g.code").agg(
        F.count(F.lit(1)).alias("n"), F.avg("extra_units_sold").alias("mean_actual"), F.avg("p").alias("mean_predicted"))
    return X.decode(means, codes).select(
        F.col("column_name").alias("dimension"), F.when(F.col("column_name") == "boom", "yes").otherwise(F.col("value")).alias("value"),
        "n", "mean_actual", "mean_predicted")


def regional_overrides(spark: SparkSession, data_dir: str, income_velocity: float = 0.25,
                       price_velocity: float = 0.2) -> DataFrame:
    """Every regional row scored as is and under a boom scenario of income and price
    velocity, both clipped to [0, 50]."""
    model, manifest = regional_bundle(spark, data_dir)
    rows = _with_model_features(regional_rows(spark, data_dir), manifest["features"])
    plain = M.predict(model, rows, "predicted", "city")
    boom = M.predict(model, plain.withColumn("income_velocity", F.lit(income_velocity))
                     .withColumn("price_velocity", F.lit(price_velocity)), "boom_predicted", "city")
    return boom.select("city", "category", "date", _clip("predicted").alias("predicted"),
                       _clip("boom_predicted").alias("boom_predicted"))


def _clip(c: str, lo: float = 0.0, hi: float = 50.0):
    return F.least(F.greatest(F.col(c), F.lit(lo)), F.lit(hi))
