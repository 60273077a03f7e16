"""Models: a planted signal is learned, saved bundles reload and predict the same,
and time-ordered folds never train on later rows."""

import datetime as dt
import inspect
import os
import random
import tempfile

from pyspark.sql import functions as F

from shelfcast.operators import campaigns as C
from shelfcast.operators import models as M
from shelfcast.plans import models as jobs


def test_boosted_model_beats_mean_and_reloads(spark):
    rng = random.Random(3)
    # Made-up rows with a planted signal: y = 3 a - 2 b + noise.
    rows = [(float(a), float(b), 3 * a - 2 * b + rng.gauss(0, 0.1))
            for a, b in ((rng.random(), rng.random()) for _ in range(400))]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    train, test = df.limit(300), df.subtract(df.limit(300))
    cand = M.Candidate("boost", "boost", {"maxIter": 10, "maxDepth": 3, "stepSize": 0.3})
    model = M.fit(train, ["a", "b"], "y", cand)
    scored = M.predict(model, test)
    mean_y = train.agg(F.avg("y")).first()[0]
    err = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("y")) ** 2)).alias("m"),
                     F.sqrt(F.avg((F.lit(mean_y) - F.col("y")) ** 2)).alias("b")).first()
    assert err.m < 0.5 * err.b
    path = os.path.join(tempfile.mkdtemp(prefix="bundle-"), "m")
    M.save_bundle(spark, model, path, ["a", "b"], "y", "boost")
    loaded, manifest = M.load_bundle(spark, path)
    assert manifest == {"features": ["a", "b"], "label": "y", "model_type": "boost"}
    again = M.predict(loaded, test).select("a", "b", F.col("prediction").alias("p2"))
    joined = scored.join(again, ["a", "b"]).where(F.abs(F.col("prediction") - F.col("p2")) > 1e-9)
    assert joined.count() == 0
    assert M.load_bundle(spark, path + "-absent") is None


def test_indicators_of_a_text_column_equal_columns_of_ones_and_zeros(spark):
    rng = random.Random(4)
    # Made-up rows whose label depends on the city; None has no indicator.
    rows = [(rng.random(), rng.choice(["x", "y", "z", None])) for _ in range(400)]
    df = spark.createDataFrame([(a, c, 3.0 * (c == "y") + a) for a, c in rows], "a double, city string, y double").coalesce(1)
    cand = M.Candidate("boost", "boost", {"maxIter": 10, "maxDepth": 3, "stepSize": 0.3})
    short = M.fit(df, ["a"], "y", cand, indicators="city", levels=["y", "z"])
    wide = df.select("*", *[F.coalesce((F.col("city") == c).cast("int"), F.lit(0)).alias(f"city_{c}") for c in "yz"])
    names = ["a", "city_y", "city_z"]
    assert short.features == names
    both = M.predict(M.fit(wide, names, "y", cand), M.predict(short, wide, "p", "city"), "q")
    assert both.where("abs(p - q) > 1e-9").count() == 0 and both.where("abs(p - y) > 1").count() == 0


def test_rows_that_fit_one_worker_are_not_dealt_out():
    # Workers that share rows wait a second for each other at every level of every tree.
    assert M.training_workers(1_300_000, 51) == 1
    assert M.training_workers(100_000_000, 51) > 5


def test_folds_never_train_on_later_rows(spark):
    rows = [(f"p{i:03d}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i)) for i in range(41)]
    df = spark.createDataFrame(rows, "post_id string, post_timestamp timestamp_ntz")
    pos = C.global_position(df, ["post_timestamp", "post_id"], F.to_date("post_timestamp"))
    folds = C.expanding_folds(pos, F.lit(41), 3).collect()
    by_fold = {}
    for r in folds:
        by_fold.setdefault(r.fold, {"train": [], "validate": []})[r.role].append(r.position)
    assert sorted(by_fold) == [1, 2, 3]
    for f, parts in by_fold.items():
        assert max(parts["train"]) < min(parts["validate"])
        assert len(parts["train"]) == 10 * f and len(parts["validate"]) == 10


def test_training_jobs_fit_all_trees_and_rounds():
    def sizes(job, name):
        chosen = inspect.signature(job).parameters[name].default
        return [c.params.get("numTrees") or c.params["maxIter"]
                for c in (chosen if isinstance(chosen, tuple) else [chosen])]

    assert sizes(jobs.train_demand_models, "candidates") == [200, 500, 500]
    assert sizes(jobs.train_lift_models, "candidate") == [120]
    assert sizes(jobs.select_lift_model_cv, "candidates") == [300, 300]
    assert sizes(jobs.train_regional_model, "candidate") == [700]
